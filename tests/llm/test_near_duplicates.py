import random
import tracemalloc
from itertools import combinations

import numpy as np
from postlens.llm import near_duplicates as near
from postlens.llm import normal_words

SYLLABLES = ["ta", "re", "mi", "on", "the", "ing", "er", "st", "lo", "qua", "ve", "ble", "sh", "un", "es", "or"]


def prose(seed, words):
    rng = random.Random(seed)
    return ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(words)]


def plain_similarity(a, b):
    first, second = (({tuple(t[i:i + 5]) for i in range(max(1, len(t) - 4))}) for t in (a, b))
    return len(first & second) / len(first | second)


def test_groups_equal_brute_force(spark):
    rng = random.Random(2)
    texts = {}
    for seed in range(12):
        original = prose(seed, rng.randint(120, 400))
        for _ in range(rng.choice([1, 2, 4, 9])):
            copy = list(original)
            for _ in range(rng.randint(0, max(1, len(copy) // 60))):
                copy[rng.randrange(len(copy))] = "other"
            texts[len(texts) * 3 % 101] = copy
    parent = {k: k for k in texts}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(sorted(texts), 2):
        if plain_similarity(texts[a], texts[b]) >= 0.8:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    rows = [(k, " ".join(t)) for k, t in texts.items()]
    #: Made up for the test: odd rows, a copy in other case and blanks, and a repeated row.
    odd = [(500, None), (501, ""), (502, "..."), (503, "one word"), (504, "One  word!"), (505, rows[0][1].upper()),
           (505, rows[0][1].upper()), (None, "no key")]
    table = spark.createDataFrame([(k, t, 1) for k, t in rows + odd], "doc_id long, text string, group_id int")
    got = near.near_duplicates(table).collect()
    groups = {r.doc_id: r.group_id for r in got}
    assert len(got) == len(rows + odd)
    assert {k: groups[k] for k in texts} == {k: root(k) for k in texts}
    assert [groups[k] for k in (500, 501, 502, 503, 504, 505)] == [500, 501, 502, 503, 503, root(rows[0][0])]
    assert groups[None] is None
    assert all(r.is_first == (r.doc_id is None or r.doc_id == r.group_id) for r in got)


def test_similar_pairs_among_many_texts_of_one_template(spark):
    #: Made up for the test: one form in which each text fills 200 places with one of two words, and some close copies.
    rng, form, texts = random.Random(9), prose(50, 2800), {}

    def filled(choices):
        out = list(form)
        out[::14] = [f"yes{i}" if c else f"no{i}" for i, c in enumerate(choices)]
        return out

    for i in range(100):
        choices = [rng.random() < 0.5 for _ in range(200)]
        texts[2 * i] = filled(choices)
        if i % 2 == 0:
            changed = set(rng.sample(range(200), 35))
            texts[2 * i + 1] = filled([c != (n in changed) for n, c in enumerate(choices)])
    assert plain_similarity(texts[0], texts[2]) < 0.75 and plain_similarity(texts[0], texts[1]) > 0.85
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    groups = {r.doc_id: r.group_id for r in near.near_duplicates(table).collect()}
    assert groups == {k: k - k % 2 for k in texts}


def test_similarity_follows_the_order_of_words():
    text = prose(1, 300)
    moved = text[150:] + text[:150]
    edited = text[:100] + ["new"] + text[101:200] + text[203:]
    words = [normal_words.words_of([" ".join(t)]).hashes for t in (text, moved, edited, prose(2, 300))]
    assert near.similarity(words[0], words[0]) == 1
    assert abs(near.similarity(words[0], words[2]) - plain_similarity(text, edited)) < 0.01
    assert near.similarity(words[0], words[1]) == 0
    assert near.similarity(words[0], words[3]) == 0
    assert near.shared_in_order(words[0], words[2], 20) == 99 + 100 + 97 - 3 * 4
    assert near.shared_in_order(words[0], words[2], 2) is None
    assert near.shared_in_order(np.arange(5), np.arange(5) + 9, 10) == 0


def test_outlines_never_rule_out_similar_texts():
    rng = np.random.default_rng(2)
    for _ in range(300):
        a, b = (rng.integers(0, 1 << 64, rng.integers(1, 400), np.uint64, endpoint=False) for _ in range(2))
        both = rng.integers(0, 1 << 64, rng.integers(1, 3000), np.uint64, endpoint=False)
        a, b = np.append(a, both), np.append(b, both)
        apart = np.bitwise_count((near.outline(a) ^ near.outline(b)).view(np.uint64)).sum()
        shared = len(both) / (len(a) + len(b) - len(both))
        assert apart <= near.most_apart(len(a) + len(b), shared)


def test_alignment_equals_the_longest_common_subsequence():
    rng = np.random.default_rng(6)
    for _ in range(200):
        a, b = (rng.integers(0, 3, rng.integers(1, 30)) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        unmatched = len(a) + len(b) - 2 * table[-1, -1]
        assert near.shared_in_order(a, b, unmatched) is not None
        assert unmatched == 0 or near.shared_in_order(a, b, unmatched - 1) is None


def test_long_near_copies_align_in_little_memory():
    rng = np.random.default_rng(7)
    text = rng.integers(0, 1 << 32, 20_000, np.uint64)
    copy = text.copy()
    copy[rng.choice(20_000, 350, replace=False)] = 7
    tracemalloc.start()
    found = near.similarity(text, copy)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 0.8 and peak < 50e6


def test_empty_table(spark):
    assert near.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
