"""Tables whose loads become visible all at once.

A table is a folder of Parquet files.  A load writes its rows to a folder of its own below
``_loads``; one journal record file then makes them part of the table.  A load that stops before
that leaves the table as it was, and readers never see a part of it.  A load may also replace all
earlier rows.  Rows that other tools wrote straight into the folder belong to the table until then.

Loads of one table must run one after the other.  Folders that a stopped or replaced load left
behind are ignored, not deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

JOURNAL, LOADS = "_load_journal", "_loads"
JOURNAL_SCHEMA = ("version bigint, folder string, replaces boolean, file_name string, lines bigint, bad bigint, "
                  "filtered bigint, kept bigint")


@dataclass(frozen=True)
class FileCounts:
    """What became of the lines of one source file."""

    file_name: str
    lines: int
    bad: int
    filtered: int
    kept: int


def read_journal(spark: SparkSession, path: str) -> DataFrame:
    """One row per load and source file; empty for a table without loads."""
    try:
        return spark.read.schema(JOURNAL_SCHEMA).parquet(f"{path}/{JOURNAL}")
    except AnalysisException:
        return spark.createDataFrame([], JOURNAL_SCHEMA)


def read_versioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all complete loads; an empty table when nothing was written there yet."""
    loads = sorted({(r.version, r.folder, r.replaces)
                    for r in read_journal(spark, path).select("version", "folder", "replaces").distinct().collect()})
    replaced = max((version for version, _, replaces in loads if replaces), default=None)
    folders = [f"{path}/{LOADS}/{folder}" for version, folder, _ in loads if replaced is None or version >= replaced]
    try:
        return spark.read.schema(schema).parquet(*([path] if replaced is None else []), *folders)
    except AnalysisException:
        if folders:
            raise
        return spark.createDataFrame([], schema)


def publish(rows: DataFrame, path: str, files: Sequence[FileCounts], replaces: bool = False) -> DataFrame:
    """Add ``rows``, made from ``files``, to the table in one step; returns them as stored."""
    if not files:
        raise ValueError("a load needs at least one source file")
    spark = rows.sparkSession
    folder = f"load-{uuid.uuid4().hex}"
    rows.write.parquet(f"{path}/{LOADS}/{folder}")
    last = read_journal(spark, path).agg({"version": "max"}).first()[0]
    record = [(1 + (last or 0), folder, replaces, *astuple(f)) for f in files]
    # A single file, so that the record appears whole or not at all.
    spark.createDataFrame(record, JOURNAL_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/{JOURNAL}")
    return spark.read.schema(rows.schema).parquet(f"{path}/{LOADS}/{folder}")
