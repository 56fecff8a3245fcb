import random

from postlens.llm import passages

SYLLABLES = ["ta", "re", "mi", "on", "the", "ing", "er", "st", "lo", "qua", "ve", "ble", "sh", "un", "es", "or"]


def prose(seed, words):
    rng = random.Random(seed)
    out = []
    for i in range(words):
        word = "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(2, 4)))
        out.append(word + (rng.choice([".", ","]) if i % 6 == 5 else ""))
    return " ".join(out)


def test_passages_inside_other_text_go_but_for_the_first(spark):
    #: Made up for the test.
    shared, clean = prose(1, 70), prose(2, 200)
    docs = [(3, prose(3, 50) + " " + shared + " " + prose(4, 50)), (1, shared), (2, clean),
            (4, prose(5, 40) + "\n" + shared.upper().replace(", ", ",  ") + "\n" + prose(6, 40)), (5, None), (6, ""),
            (7, clean + "\nA short line."), (8, "A short line.\n" + prose(7, 60)), (9, clean), (9, clean)]
    table = spark.createDataFrame([(k, t, "x") for k, t in docs], "doc_id long, text string, removed string")
    got = {}
    for r in passages.remove_repeated(table).collect():
        source = dict(docs)[r.doc_id]
        rest, at = "", 0
        for span in r.removed:
            rest, at = rest + source[at:span.start], span.end
        assert r.text == (rest + source[at:] if source else source)
        got[r.doc_id] = r
    assert [got[i].removed for i in (1, 2, 5, 6, 8)] == [[]] * 5
    for key in (3, 4):
        assert len(got[key].text.split()) <= len(dict(docs)[key].split()) - 58
        assert all(w in got[key].text for w in prose(key + 1 if key == 4 else 3, 30).split()[:20])
    assert got[7].text == "A short line." and got[9].text == ""


def test_passages_without_punctuation_go(spark):
    #: Made up for the test: 52 shared words in the middle of other text, and no marks at all.
    def plain(seed, words):
        return prose(seed, words).replace(".", "").replace(",", "")

    docs = [(2 * i + j, " ".join([plain(1000 + 2 * i + j, 45), plain(i, 52), plain(2000 + 2 * i + j, 45)]))
            for i in range(40) for j in range(2)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    for r in passages.remove_repeated(table).collect():
        left = len(r.text.split())
        assert left == 142 if r.doc_id % 2 == 0 else 90 <= left <= 142 - passages.MIN_WORDS


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert passages.remove_repeated(none).count() == 0


def test_clashing_columns_and_empty_table(spark):
    """Columns of the input keep their values, whatever they are called."""
    text = " ".join(f"word{i}" for i in range(200))
    names = "doc_id long, text string, _key int, _digests string, _cut int, doc string, digest int, `a.b` int"
    rows = [(i, text, 10 + i, "d", 20 + i, "x", 30 + i, 40 + i) for i in (1, 2)]
    docs = spark.createDataFrame(rows, names)
    got = sorted(passages.remove_repeated(docs).collect())
    assert [tuple(r)[2:8] for r in got] == [r[2:] for r in rows]
    assert got[0].text == text and len(got[1].text) < len(text) / 2
    assert passages.remove_repeated(docs.limit(0)).collect() == []
