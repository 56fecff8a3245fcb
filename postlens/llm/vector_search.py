"""Exact nearest neighbours of a set of query vectors as a block matrix join.

Queries and candidates are dealt into blocks, and every tile of one query block and one
candidate block is a group of bounded size.  A tile multiplies vectors rounded to eight
bits.  The lengths of the rounding errors bound the true distances from both sides, so
only pairs that can still be among the nearest are computed in double precision.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.workers import prepare_workers

#: Vectors in a block, about.
BLOCK = 2048
#: Dimensions whose products of 8-bit codes add up exactly in single precision.
EXACT_DIMS = 1024


def usable(vector: Column) -> Column:
    """Whether a vector has no null or non-finite component and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantize(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, the step of each vector, and the length of each rounding error."""
    step = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
    codes = np.rint(vectors / step[:, None])
    return codes.astype(np.int8), step, np.linalg.norm(vectors - codes * step[:, None], axis=1)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer products of 8-bit codes, through single-precision matrix products."""
    out = np.zeros((len(left), len(right)))
    for at in range(0, left.shape[1], EXACT_DIMS):
        out += left[:, at:at + EXACT_DIMS].astype(np.float32) @ right[:, at:at + EXACT_DIMS].astype(np.float32).T
    return out


def distance_bounds(queries: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all Euclidean distances of a tile."""
    (a, step_a, error_a), (b, step_b, error_b) = quantize(queries), quantize(vectors)
    square_a = (a.astype(np.float64) ** 2).sum(axis=1) * step_a ** 2
    square_b = (b.astype(np.float64) ** 2).sum(axis=1) * step_b ** 2
    total = square_a[:, None] + square_b
    rounded = total - 2 * _products(a, b) * step_a[:, None] * step_b
    # Room for the rounding of the sums themselves, which counts most where they cancel out.
    slack = np.sqrt(1e-14 * total)
    middle = np.sqrt(np.maximum(rounded, 0))
    error = error_a[:, None] + error_b + slack
    return middle - error, middle + error


def search_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                k: int) -> list[tuple[int, int, float]]:
    """The ``k`` nearest vectors of each query within a tile, as (query, vector, distance)."""
    out = []
    low, high = distance_bounds(queries, vectors)
    own = query_ids[:, None] == ids
    high[own] = np.inf
    limit = np.partition(high, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(queries), np.inf)
    for row, query in enumerate(query_ids.tolist()):
        near = np.flatnonzero((low[row] <= limit[row]) & ~own[row])
        exact = np.sqrt(((vectors[near] - queries[row]) ** 2).sum(axis=1))
        best = heapq.nsmallest(k, zip(exact.tolist(), ids[near].tolist(), strict=True))
        out += [(query, vector, distance) for distance, vector in best]
    return out


def nearest(queries: DataFrame, vectors: DataFrame, k: int, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for every query: ``query_id, rank, <key>, score``.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller key.  A
    query is no neighbour of its own key, and finds only vectors of its own dimension.
    Vectors that are not ``usable`` take no part.  Queries with fewer candidates get all.
    """
    prepare_workers(vectors.sparkSession)
    clean = {}
    for name, rows in (("query", queries), ("vector", vectors)):
        clean[name] = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")) \
            .filter(F.col("id").isNotNull() & usable(F.col("v"))).withColumn("dims", F.size("v"))
    blocks = {name: max(1, math.ceil(rows.count() / BLOCK)) for name, rows in clean.items()}
    sides = []
    for name, other in (("query", "vector"), ("vector", "query")):
        block = F.pmod(F.xxhash64("id"), F.lit(blocks[name])).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1)))
        sides.append(clean[name].select("*", block.alias(name)).select("*", every.alias(other))
                     .groupBy("query", "vector", "dims"))

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if left.num_rows and right.num_rows:
            dims = left["dims"][0].as_py()
            (a, x), (b, y) = ((t["id"].to_numpy(), t["v"].combine_chunks().flatten().to_numpy().reshape(-1, dims))
                              for t in (left, right))
            found = search_tile(a, x, b, y, k)
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), key: pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    found = sides[0].cogroup(sides[1]).applyInArrow(tile, f"query_id long, `{key}` long, score double")
    order = Window.partitionBy("query_id").orderBy("score", key)
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))
