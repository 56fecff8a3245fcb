"""Ordered positions within groups, computed without gathering a group in one task.

A plain ``row_number()`` window sends every row of a group to one task, so a hot group
(the noise topic can hold a third of all posts) becomes one huge sort.  ``positions``
instead range-partitions the rows on (group, order), which splits a hot group over many
tasks, numbers rows inside each sorted partition, and adds the counts of the group's
rows in earlier partitions.  Only a table of one row per (partition, group) is shuffled
for the offsets, and the sorted rows are checkpointed so that their partition numbers
stay fixed if a task is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def positions(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
              name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group under ``order``.

    ``order`` must be a total order inside each group (end it with a unique key) so that
    positions are deterministic.  Group columns may hold NULL; NULL forms its own group.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [F.col(g).asc_nulls_last() for g in group_cols] + list(order)
    tagged = (df.repartitionByRange(n, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_pos", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col("_pos"), _PART_BITS)
    stats = (tagged.groupBy(part.alias("_part"), *[F.col(g) for g in group_cols])
                   .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    if group_cols:
        earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    stats = stats.select("_part", "_first", "_before",
                         *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group_cols)])
    left = tagged.withColumn("_part", part)
    cond = [left["_part"] == stats["_part"]]
    cond += [left[g].eqNullSafe(stats[f"_g{i}"]) for i, g in enumerate(group_cols)]
    joined = left.join(stats, reduce(lambda a, b: a & b, cond), "inner")
    return (joined.withColumn(name, (F.col("_before") + F.col("_pos") - F.col("_first") + 1))
                  .select(*[left[c] for c in df.columns], F.col(name)))


def top_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
                  name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered 1..n in ``name``.

    Spark plans ``row_number() <= n`` as a window group limit, which keeps only the
    top ``n`` rows of each group in every map task before the shuffle, so a hot group
    sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)


def rank_small(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Rank the rows of a small table (one row per topic) 1..n under ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
