"""Session settings for jobs that hand whole texts to Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from postlens.session import ensure_importable

#: Texts can be long, so a batch of Spark's usual 10,000 rows could fill a worker's memory.
ROWS_PER_BATCH = "1000"


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable in tasks and keep the batches of texts small."""
    ensure_importable(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
