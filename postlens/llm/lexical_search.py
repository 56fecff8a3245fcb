"""The best-matching documents of many queries by exact term scores, found through max-sketches.

The score of a document is the sum of term weight times term impact over the query's terms.  A
term weighs more the fewer documents hold it; its impact grows with its occurrences and falls
with the length of the document.  All parts are integers, so equal scores are equal anywhere.

Every document folds the impacts of its terms into a sketch of fixed width: a term's hash picks
a coordinate, and a coordinate keeps the largest impact that fell on it.  One matrix product of
sketches and query weights then bounds the scores of a batch of documents for all queries from
above.  Each query scores its documents exactly from the highest bound down, until no bound
reaches its worst kept score.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm import ragged
from postlens.llm.workers import prepare_workers
from postlens.operators.ranking import top_per_group

#: Coordinates of a sketch, as bits of a term's hash.
SKETCH_BITS = 11
#: Queries that are searched in one pass over the documents, about.
QUERY_BLOCK = 1000
#: Score parts: length influence in percent, and the saturation of repeated terms in thousandths.
LENGTH_SHARE, SATURATION = 25, 12


@functools.cache
def _term_points() -> np.ndarray:
    """Lower-case form of every ASCII letter or digit, 0 for other ASCII characters."""
    return np.array([ord(chr(i).lower()) if chr(i).isalnum() else 0 for i in range(128)], np.uint32)


def terms_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every term: runs of ASCII letters and digits and all other characters.

    Only the letters A to Z are lower-cased.
    """
    points = ragged.code_points("".join(texts))
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(lengths) - lengths
    points = np.where(points < 128, _term_points()[np.minimum(points, 127)], points)
    inside = np.concatenate([[False], points != 0, [False]])
    edge = inside[1:] != inside[:-1]
    edge[begins] = True
    starts, ends = np.flatnonzero(edge & inside[1:]), np.flatnonzero(edge & inside[:-1])
    return np.searchsorted(begins, starts, side="right") - 1, ragged.word_hashes(points, starts, ends)


class Postings(NamedTuple):
    """Distinct terms of a batch of documents, by row and hash, with their occurrences."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


def postings(texts: list[str]) -> Postings:
    rows, terms = terms_of(texts)
    order = np.lexsort((terms, rows))
    rows, terms = rows[order], terms[order]
    first = np.flatnonzero(np.append(True, (np.diff(rows) != 0) | (np.diff(terms) != 0))[:len(rows)])
    return Postings(rows[first], terms[first], np.diff(np.append(first, len(rows))),
                    np.bincount(rows, minlength=len(texts)))


class Queries(NamedTuple):
    """A block of queries: their ids, all their distinct terms, and each query's terms with repeats counted."""

    ids: list[int]
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def read_queries(rows: list[tuple[int, str]]) -> Queries:
    """Several texts of one id are one query with the terms of all."""
    found: dict[int, Counter] = {}
    for query, text in rows:
        found.setdefault(query, Counter()).update(terms_of([text])[1].tolist())
    found = {query: terms for query, terms in found.items() if terms}
    vocabulary = np.unique(np.fromiter((t for terms in found.values() for t in terms), np.uint64))
    places = [np.searchsorted(vocabulary, np.fromiter(terms, np.uint64, len(terms))) for terms in found.values()]
    return Queries(list(found), vocabulary, places,
                   [np.fromiter(terms.values(), np.int64, len(terms)) for terms in found.values()])


class Searcher:
    """The best documents of a block of queries among the batches that a task has seen."""

    def __init__(self, queries: Queries, weights: np.ndarray, texts: int, terms: int, k: int):
        self.queries, self.texts, self.terms, self.k = queries, texts, terms, k
        self.weights = [weights[at] * n for at, n in zip(queries.terms, queries.repeats, strict=True)]
        self.lookup = np.zeros((1 << SKETCH_BITS, len(queries.ids)))
        for column, (at, weight) in enumerate(zip(queries.terms, self.weights, strict=True)):
            np.add.at(self.lookup[:, column], self._coordinate(queries.vocabulary[at]), weight)
        self.floor = np.ones(len(queries.ids))
        self.best = [np.zeros((2, 0), np.int64)] * len(queries.ids)

    @staticmethod
    def _coordinate(terms: np.ndarray) -> np.ndarray:
        return (terms >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)

    def add(self, ids: np.ndarray, found: Postings) -> None:
        """Search a batch of documents."""
        longer = 100 - LENGTH_SHARE + LENGTH_SHARE * found.lengths * self.texts // self.terms
        impacts = 10**9 * found.counts // (1000 * found.counts + SATURATION * longer[found.rows])
        sketches = np.zeros((len(ids), 1 << SKETCH_BITS))
        np.maximum.at(sketches, (found.rows, self._coordinate(found.terms)), impacts)
        # Sums beyond 2^53 are rounded, so the bounds get a little room.
        bounds = sketches @ self.lookup * (1 + 1e-12)
        size = len(self.queries.vocabulary)
        place = np.minimum(np.searchsorted(self.queries.vocabulary, found.terms), size - 1)
        known = self.queries.vocabulary[place] == found.terms
        # Keys and impacts of the queries' terms in this batch, with an end mark.
        keys = np.append(found.rows[known] * size + place[known], len(ids) * size)
        values = np.append(impacts[known], 0)
        for query in np.flatnonzero((bounds >= self.floor).any(axis=0)).tolist():
            bound = bounds[:, query]
            rows = np.flatnonzero(bound >= self.floor[query])
            rows = rows[np.argsort(-bound[rows], kind="stable")]
            at, step = 0, self.k
            while at < len(rows) and bound[rows[at]] >= self.floor[query]:
                part = rows[at:at + step]
                wanted = part[:, None] * size + self.queries.terms[query]
                held = np.searchsorted(keys, wanted)
                scores = np.where(keys[held] == wanted, values[held], 0) @ self.weights[query]
                self._keep(query, ids[part[scores > 0]], scores[scores > 0])
                at, step = at + step, 2 * step

    def _keep(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        both = np.concatenate([self.best[query], np.stack([ids, scores])], axis=1)
        self.best[query] = both[:, np.lexsort((both[0], -both[1]))[:self.k]]
        if self.best[query].shape[1] == self.k:
            self.floor[query] = self.best[query][1, -1]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Postings]]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for part in ragged.text_groups(texts):
            yield batch.column(0).slice(part.start, part.stop - part.start), postings(texts[part])


def _weights(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int, int]:
    """The weight of every term of a vocabulary, the number of texts with terms, and of all their terms."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for _, found in _batches(batches):
            place = np.minimum(np.searchsorted(vocabulary, found.terms), size - 1)
            total[:size] += np.bincount(place[vocabulary[place] == found.terms], minlength=size)
            total[size:] += np.count_nonzero(found.lengths), found.lengths.sum()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "total"])

    found = docs.mapInArrow(count, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(size + 2, np.int64)
    total[found["place"].to_numpy()] = found["total"].to_numpy()
    texts = int(total[size])
    weights = [math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in total[:size].tolist()]
    return np.array(weights, np.int64), texts, int(total[size + 1])


def _search(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The ``k`` best documents of every query within each partition."""
    weights, texts, terms = _weights(docs, queries.vocabulary)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(queries, weights, texts, terms, k)
        for keys, found in _batches(batches):
            searcher.add(keys.to_numpy(), found)
        sizes = [best.shape[1] for best in searcher.best]
        ids, scores = np.concatenate(searcher.best, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(queries.ids, np.int64), sizes)), pa.array(ids),
                                          pa.array(scores)], ["query", "key", "score"])

    return docs.filter("key IS NOT NULL").mapInArrow(search, "query long, key long, score long")


def search(queries: DataFrame, docs: DataFrame, k: int, query_key: str = "item_id", key: str = "doc_id",
           text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every query: ``<query_key>, rank, <key>, score``.

    Equal scores rank by ascending key.  Both tables hold their texts in the column ``text``.
    Null and empty texts have no terms: such queries find nothing.  Texts that share a query key
    form one query with the terms of all, each distinct text once.  Queries without a key take no
    part; documents without one count in the statistics but are never found.  Keys are integers.

    Queries are searched in blocks of about ``QUERY_BLOCK``, each with two passes over the
    documents: one for the statistics, one for the scores.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    named = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    asked = (queries.select(F.col(query_key).cast("long").alias("query"), F.col(text).alias("text"))
             .dropna().dropDuplicates())
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    found = spark.createDataFrame([], "query long, key long, score long")
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).collect()
        part = read_queries([tuple(row) for row in rows])
        if part.ids:
            found = found.union(_search(named, part, k))
    best = top_per_group(found, ["query"], [F.desc("score"), F.asc("key")], k)
    return best.select(F.col("query").alias(query_key), "rank", F.col("key").alias(key), "score")
