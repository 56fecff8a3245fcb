"""Vectors for titles, learned from posts whose vectors are stored.

Every term has a vector, and a title's vector is the mean of its terms' vectors, moved to the
centre of the stored ones.  Training repeats one step: each term moves by the mean error of the
titles that hold it.  A step reads the posts once, in place.  Only sums per term are
shuffled, so it costs the same however often a term occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_importable, stored
from .vectors import distinct_vectors


class TitleModel(NamedTuple):
    """Term vectors by hash, and the mean of the vectors learned from."""

    terms: np.ndarray
    centre: np.ndarray

    def predict(self, titles: pd.Series) -> np.ndarray:
        """One row for each list of term numbers."""
        sizes = titles.map(len).to_numpy()
        owner = np.repeat(np.arange(len(titles)), sizes)
        out = np.zeros((len(titles), len(self.centre)))
        if len(owner):
            np.add.at(out, owner, self.terms[np.concatenate(titles.to_list()).astype(np.int64)])
        return out / np.maximum(sizes, 1)[:, None] + self.centre


def term_numbers(title: Column, size: int) -> Column:
    """The distinct words of a title, in lower case, each as a number below ``size``."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(title), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    return F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(size)).cast("int"))


def learn_titles(titles: DataFrame, vectors: DataFrame, size: int = 1 << 16, steps: int = 5,
                 shrink: float = 3.0) -> TitleModel | None:
    """Learn from titles (num, title) whose posts have a vector (num, embedding); None without any.

    The model holds ``size`` term vectors, whatever the number of posts; words beyond that share
    one.  ``shrink`` holds back terms that few titles have.  Rows with a null title or vector, and
    vectors with null or non-finite values, are not learned from.
    """
    spark = titles.sparkSession
    ensure_importable(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = stored(titles.filter(F.col("title").isNotNull()).join(distinct_vectors(vectors).filter(finite), "num")
                   .select(term_numbers(F.col("title"), size).alias("terms"), "embedding"))
    first = known.select(F.size("embedding")).first()
    if first is None:
        return None
    width = first[0]
    centre = np.array(known.agg(*(F.avg(F.col("embedding")[i]) for i in range(width))).first(), float)
    model = TitleModel(np.zeros((size, width), np.float32), centre)
    for _ in range(steps):
        moves = known.mapInPandas(_errors_by_term(model), "term int, titles long, error array<double>")
        sums = moves.groupBy("term").agg(F.sum("titles").alias("titles"),
                                         F.array(*(F.sum(F.col("error")[i]) for i in range(width))).alias("error")).toPandas()
        if len(sums):
            terms = model.terms.copy()
            terms[sums["term"]] += np.stack(sums["error"]) / (sums["titles"].to_numpy() + shrink)[:, None]
            model = TitleModel(terms, centre)
    return model


def _errors_by_term(model: TitleModel):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, sums = np.zeros(len(model.terms), np.int64), np.zeros(model.terms.shape)
        for batch in batches:
            batch = batch[batch["terms"].map(len) > 0]
            if len(batch):
                errors = np.stack(batch["embedding"]) - model.predict(batch["terms"])
                terms = np.concatenate(batch["terms"].to_list())
                np.add.at(counts, terms, 1)
                np.add.at(sums, terms, np.repeat(errors, batch["terms"].map(len), axis=0))
        seen = np.flatnonzero(counts)
        for part in np.array_split(seen, len(seen) // 4096 + 1):
            yield pd.DataFrame({"term": part, "titles": counts[part], "error": list(sums[part])})
    return run


def title_vector(title: Column, model: TitleModel) -> Column:
    """The vector of a title, of length 1.  Titles without a known word get the same one."""

    @F.pandas_udf("array<float>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for terms in batches:
            found = model.predict(terms)
            found[~found.any(axis=1), 0] = 1.0
            yield pd.Series(list((found / np.linalg.norm(found, axis=1, keepdims=True)).astype(np.float32)))

    return encoded(term_numbers(F.coalesce(title, F.lit("")), len(model.terms)))


def complete_vectors(titles: DataFrame, vectors: DataFrame, **settings: float) -> DataFrame:
    """The stored vectors as they are, and a learned one for every other post with a title."""
    have = distinct_vectors(vectors)
    model = learn_titles(titles, vectors, **settings)
    if model is None:
        return have
    missing = titles.filter(F.col("title").isNotNull()).join(have.select("num"), "num", "left_anti")
    return have.unionByName(missing.select("num", title_vector(F.col("title"), model).alias("embedding")))
