"""Ranked search equals scores worked out document by document with plain Python."""

import math
import random
import re
from collections import Counter

from postlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Only A to Z are lower-cased, unlike with str.lower().
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def ranked(queries, docs, k):
    """Every query's best documents by the definition of the score."""
    held = {key: Counter(terms(text)) for key, text in docs}
    texts = sum(1 for c in held.values() if c)
    total = sum(sum(c.values()) for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    out = []
    for query, text in queries:
        scores = []
        for key, counts in held.items():
            m = 75 + 25 * sum(counts.values()) * texts // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * df[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text) if counts[t])
            if score > 0:
                scores.append((-score, key))
        out += [(query, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_search_equals_plain_scoring(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "é", "Straße", "x1", "日本"]
    common = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, common, k=rng.choice([1, 5, 40, 300]))) for _ in range(600)]
    # Odd rows made up for the test: nulls, no terms, repeats, a long text, upper case.
    texts += [None, "", " .,; ", *[texts[0]] * 30, "w1 " * 30000, "W1,w2;W3\x7fw4 É"]
    docs = list(enumerate(texts))
    queries = [(i, " ".join(rng.choices(vocabulary, k=12))) for i in range(40)] + [
        (100, None), (101, ""), (102, "nowhere found"), (103, "W1 w1 w1"), (104, texts[0]), (105, "é"), (106, "É w399")]
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 30)
    asked = spark.createDataFrame([(*q, "clash") for q in queries], "item_id long, text string, score string")
    found = lexical_search.search(
        asked.union(asked.limit(9)),
        spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, rank string").repartition(5), 7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert rows_of(found) == ranked(queries, docs, 7)


def test_documents_without_key_count_but_are_not_found(spark):
    docs = spark.createDataFrame([(1, "red fox"), (None, "red fox"), (3, "blue"), (4, "green")], "doc_id long, text string")
    asked = spark.createDataFrame([(7, "fox"), (None, "fox")], "item_id long, text string")
    found = lexical_search.search(asked, docs, 5).collect()
    assert [(r.item_id, r.doc_id) for r in found] == [(7, 1)]
    assert found[0].score == ranked([(7, "fox")], [(1, "red fox"), (2, "red fox"), (3, "blue"), (4, "green")], 5)[0][3]


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "red fox")], "doc_id long, text string")
    asked = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search(asked.limit(0), docs, 5).count() == 0
    assert lexical_search.search(asked, docs.limit(0), 5).count() == 0
    assert lexical_search.search(asked, docs.selectExpr("doc_id", "'' AS text"), 5).count() == 0
