"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import shared_path


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component: ``node, component``.

    ``edges`` has the long columns ``a`` and ``b``.  Every round, a node takes the smallest
    label around it and then the label of its label, so the rounds grow with the logarithm
    of the longest path.  Labels are stored in the shared folder after each round.
    """
    spark = edges.sparkSession
    path = shared_path(spark)
    edges.select("a", "b").union(edges.select("b", "a")).write.parquet(path)
    both = spark.read.parquet(path)
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")) \
        .withColumn("component", F.least("node", "component"))
    changed = 1
    while changed:
        path = shared_path(spark)
        labels.write.parquet(path)
        labels = spark.read.parquet(path)
        around = (both.join(labels.withColumnRenamed("node", "b"), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(around, "node").select("node", F.col("component").alias("old"),
                                                   F.least("component", "near").alias("middle"))
        further = labels.select(F.col("node").alias("middle"), F.col("component").alias("far"))
        path = shared_path(spark)
        lower.join(further, "middle").select("node", "old", F.least("middle", "far").alias("component")) \
            .write.parquet(path)
        labels = spark.read.parquet(path)
        changed = labels.filter("old != component").limit(1).count()
        labels = labels.select("node", "component")
    return labels
