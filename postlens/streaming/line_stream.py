"""Continuous ingest of dump lines with Structured Streaming.

Lines may arrive in any grouping and order, but ids are dense in (file order, line
order), so a line's id is only known once every earlier line has arrived.  The stream
therefore does the per-line work as it arrives: each micro-batch is parsed, classified
and projected, and written to a staging table under a folder named by its batch id.
The query's checkpoint records which input was processed, and a replayed batch
overwrites its own folder, so a stop and restart neither loses nor repeats a line.
Publishing numbers and appends the staged files through the journaled loader, which
appends each file exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.records import classify_lines
from ..plans.ingest import load_classified
from ..schemas import KINDS


def start_staging(lines: DataFrame, kind: str, staging_path: str, checkpoint_path: str,
                  strict: bool = True, available_now: bool = True) -> StreamingQuery:
    """Start a query that classifies a stream of (file_name, line_no, line) into staging."""

    def stage(batch: DataFrame, batch_id: int) -> None:
        (classify_lines(batch, kind, strict)
         .write.mode("overwrite").parquet(f"{staging_path}/batch_id={batch_id}"))

    writer = (lines.writeStream.foreachBatch(stage)
                   .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def staged(spark: SparkSession, staging_path: str) -> DataFrame:
    """Classified lines staged so far, one row per (file_name, line_no)."""
    try:
        rows = spark.read.parquet(staging_path)
    except AnalysisException:
        columns = {f.name: f.dataType.simpleString() for k in KINDS.values() for f in k["schema"].fields if f.name != "num"}
        return spark.createDataFrame([], "file_name string, line_no long, status string, "
                                     + ", ".join(f"{name} {kind}" for name, kind in columns.items()))
    return rows.drop("batch_id").dropDuplicates(["file_name", "line_no"])


def running_counts(spark: SparkSession, staging_path: str) -> DataFrame:
    """Lines seen so far per file and status."""
    return staged(spark, staging_path).groupBy("file_name", "status").agg(
        F.count(F.lit(1)).alias("lines"))


def publish(spark: SparkSession, staging_path: str, kind: str, table_path: str,
            files: Sequence[str]) -> DataFrame:
    """Append the staged lines of ``files`` (complete files, in order) to the table."""
    return load_classified(spark, staged(spark, staging_path), kind, table_path, files)
