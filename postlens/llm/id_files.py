"""Token ids of a document collection as binary shards with keyed access.

A shard is one row of a Parquet folder, so it lives on any file system that Spark
reads, and a lost task only repeats its own file.  Its raw payload holds the ids of its
documents back to back as little-endian unsigned integers, in ascending key order across
all shards.  A minimal perfect hash maps a document key to its place in the shard, and a
stored fingerprint tells keys that are not there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm import perfect_hash
from postlens.llm.encoding import byte_encoder
from postlens.llm.workers import prepare_workers

SHARD_IDS = 1 << 20
SHARD_SCHEMA = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("first_key", pa.int64()), ("last_key", pa.int64()),
    ("unkeyed", pa.int64()), ("n_ids", pa.int64()), ("id_bytes", pa.int32()), ("keys", pa.binary()),
    ("bounds", pa.binary()), ("bits", pa.binary()), ("levels", pa.binary()), ("slots", pa.binary()),
    ("payload", pa.binary())])
SHARD_TYPES = ("part int, shard int, first_key long, last_key long, unkeyed long, n_ids long, id_bytes int, "
               "keys binary, bounds binary, bits binary, levels binary, slots binary, payload binary")
SLOT = np.dtype([("fingerprint", "<u4"), ("copies", "<u4"), ("row", "<u4")])


def shard_row(part: int, shard: int, keys: list[int | None], sizes: np.ndarray, ids: np.ndarray,
              id_bytes: int) -> dict:
    """One shard of documents that are sorted by key, nulls first."""
    unkeyed = sum(k is None for k in keys)
    known = np.array(keys[unkeyed:], np.int64)
    distinct, rows, copies = np.unique(known, return_index=True, return_counts=True)
    bits, levels = perfect_hash.build(distinct)
    slots = np.zeros(len(distinct), SLOT)
    slots[perfect_hash.find(distinct, bits, levels)] = np.rec.fromarrays(
        [perfect_hash.fingerprints(distinct), copies, rows + unkeyed], dtype=SLOT)
    return {"part": part, "shard": shard, "first_key": int(known[0]) if len(known) else None,
            "last_key": int(known[-1]) if len(known) else None, "unkeyed": unkeyed, "n_ids": len(ids),
            "id_bytes": id_bytes, "keys": distinct.astype("<i8").tobytes(),
            "bounds": np.append(0, np.cumsum(sizes)).astype("<i8").tobytes(), "bits": bits.astype("<u8").tobytes(),
            "levels": levels.astype("<i8").tobytes(), "slots": slots.tobytes(),
            "payload": ids.astype(f"<u{id_bytes}").tobytes()}


class Shard:
    """A shard row opened for lookups."""

    def __init__(self, row: dict):
        self.row = row
        self.bounds = np.frombuffer(row["bounds"], "<i8")
        self.bits, self.levels = np.frombuffer(row["bits"], "<u8"), np.frombuffer(row["levels"], "<i8")
        self.slots = np.frombuffer(row["slots"], SLOT)
        self.payload = np.frombuffer(row["payload"], f"<u{row['id_bytes']}")

    def keys(self) -> np.ndarray:
        return np.frombuffer(self.row["keys"], "<i8")

    def ids(self, row: int) -> np.ndarray:
        return self.payload[self.bounds[row]:self.bounds[row + 1]]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of every key that is here, once per stored copy, and its row."""
        number = perfect_hash.find(keys, self.bits, self.levels)
        at = np.flatnonzero(number >= 0)
        at = at[self.slots["fingerprint"][number[at]] == perfect_hash.fingerprints(keys[at])]
        found = self.slots[number[at]]
        copies = found["copies"].astype(np.int64)
        step = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        return np.repeat(at, copies), np.repeat(found["row"].astype(np.int64), copies) + step


def write_id_shards(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                    key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the shards to ``path``.

    Null texts are empty and hold the end id alone.  Repeated keys keep all their rows, next
    to each other.  Rows without a key come first and can be scanned but not looked up.
    An empty table gives a folder without shards.
    """
    prepare_workers(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer_path)
        id_bytes = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        keys: list[int | None] = []
        sizes: list[np.ndarray] = []
        parts: list[np.ndarray] = []
        held, shard, part = 0, 0, 0

        def flush() -> pa.RecordBatch:
            row = shard_row(part, shard, keys, np.concatenate(sizes), np.concatenate(parts), id_bytes)
            return pa.RecordBatch.from_pylist([row], SHARD_SCHEMA)

        for whole in batches:
            for begin in range(0, whole.num_rows, 256):
                batch = whole.slice(begin, 256)
                part = batch.column(2)[0].as_py()
                ids, counts = encoder.encode(batch.column(1).to_pylist())
                parts.append(np.insert(ids, np.cumsum(counts), end_id))
                sizes.append(counts + 1)
                keys += batch.column(0).to_pylist()
                held += len(parts[-1])
                if held >= SHARD_IDS:
                    yield flush()
                    keys, sizes, parts, held, shard = [], [], [], 0, shard + 1
        if keys:
            yield flush()

    (docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key")
     .withColumn("part", F.spark_partition_id())
     .mapInArrow(encode, SHARD_TYPES)
     .write.option("parquet.block.size", 32 << 20).parquet(path))


def read_ids(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """Ids of the documents with the given keys, one row per stored copy: ``key, ids``.

    Parquet statistics of the shards' key ranges skip the other shards.
    """
    prepare_workers(spark)
    wanted = np.unique(np.array(keys, np.int64))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                at, rows = shard.find(wanted)
                yield pa.RecordBatch.from_pydict({"key": wanted[at], "ids": [shard.ids(r).astype("i8") for r in rows]},
                                                 pa.schema([("key", pa.int64()), ("ids", pa.list_(pa.int64()))]))

    shards = spark.read.schema(SHARD_TYPES).parquet(path)
    near = F.lit(False)
    for low, high in _ranges(wanted):
        near |= (F.col("first_key") <= int(high)) & (F.col("last_key") >= int(low))
    return shards.filter(near).mapInArrow(look_up, "key long, ids array<long>")


def _ranges(keys: np.ndarray, most: int = 64) -> list[tuple[int, int]]:
    """At most ``most`` ranges that cover the sorted keys, cut at the widest gaps."""
    if not len(keys):
        return []
    cuts = np.sort(np.argsort(-np.diff(keys), kind="stable")[:most - 1]) + 1
    return [(run[0], run[-1]) for run in np.split(keys, cuts)]


def document_digests(spark: SparkSession, path: str) -> DataFrame:
    """Place and checksum of every stored document: ``key, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it.  The checksum is the CRC-32 of the
    ids as little-endian unsigned 32-bit integers.  Every keyed document is read through
    its shard's index.
    """
    prepare_workers(spark)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                shard = Shard(row)
                keys = shard.keys()
                at, rows = shard.find(keys)
                rows = np.append(np.arange(row["unkeyed"]), rows)
                named = pa.array([None] * row["unkeyed"] + keys[at].tolist(), pa.int64())
                start, end = shard.bounds[rows], shard.bounds[rows + 1]
                data = shard.payload.astype("<u4").tobytes()
                sums = [zlib.crc32(memoryview(data)[4 * s:4 * e]) for s, e in
                        zip(start.tolist(), end.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), row["part"], np.int32)),
                     pa.array(np.full(len(rows), row["shard"], np.int32)),
                     named, pa.array(start), pa.array(end - start), pa.array(sums, pa.int64())],
                    ["part", "shard", "key", "start", "n_tokens", "ids_crc32"])

    shards = spark.read.schema(SHARD_TYPES).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per output file
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(ahead), F.lit(0)).alias("part_before"))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    places = (shards.select("part", "shard", "n_ids").join(parts, "part")
              .select("part", "shard", (F.col("part_before") + F.coalesce(F.sum("n_ids").over(within), F.lit(0)))
                      .alias("before")))
    digests = shards.mapInArrow(digest, "part int, shard int, key long, start long, n_tokens long, ids_crc32 long")
    return digests.join(places, ["part", "shard"]).select(
        "key", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
