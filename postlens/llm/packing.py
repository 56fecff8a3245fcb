"""Packing of tokenized documents into fixed-length training sequences.

Best-fit decreasing places the longest pieces first, each in the open sequence with the
least room that still fits.  Pieces of equal length are alike, and so are sequences with
equal room.  The plan is therefore made for the counts of each length, over one segment
tree of open sequences by remaining room, and its size depends on the sequence length
only.  Every piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.encoding import byte_encoder
from postlens.llm.workers import prepare_workers
from postlens.session import shared_path

#: Pieces of one length that are ranked together in one task, about.
RANK_GROUP = 1000
PLACES = "sequence_id long, offset long"


class RoomTree:
    """Segment tree over remaining room: finds the smallest room of at least a given size."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.width)

    def add(self, room: int, sequences: int) -> None:
        node = room + self.width
        while node:
            self.open[node] += sequences
            node >>= 1

    def tightest(self, least: int) -> int | None:
        node = least + self.width
        if self.open[node]:
            return least
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.width:
                    node = 2 * node if self.open[2 * node] else 2 * node + 1
                return node - self.width
            node >>= 1
        return None


def plan_packing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place all pieces, given how many there are of each length.

    Returns sorted rows ``(length, first rank, first sequence, offset)``: from that rank
    on, the pieces of this length go to consecutive sequences at that offset, up to the
    next row.
    """
    tree = RoomTree(capacity)
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> (first sequence, sequences)
    rows: list[tuple[int, int, int, int]] = []
    used = 0

    def put(length: int, rank: int, first: int, size: int, room: int) -> None:
        rows.append((length, rank, first, capacity - room))
        if room > length:
            runs[room - length].append((first, size))
            tree.add(room - length, size)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                # New sequences take as many pieces of this length as fit.
                full = capacity // length
                size = max(1, left // full)
                for nth in range(min(full, left)):
                    rows.append((length, rank, used, nth * length))
                    rank, left = rank + size, left - size
                    rest = capacity - (nth + 1) * length
                if rest:
                    runs[rest].append((used, size))
                    tree.add(rest, size)
                used += size
                continue
            first, size = runs[room].pop()
            tree.add(room, -size)
            take = min(size, left)
            if take < size:
                runs[room].append((first + take, size - take))
                tree.add(room, size - take)
            put(length, rank, first, take, room)
            rank, left = rank + take, left - take
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, capacity: int, keys: list[str], length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``keys`` name columns that tell pieces apart; rows that agree in them share a task and are
    ranked in any order.  The pieces are read three times, so pass a stored table.
    """
    spark = pieces.sparkSession
    prepare_workers(spark)
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}  # one row per length
    plan = plan_packing(counts, capacity)
    groups = F.ceil(F.count("*") / RANK_GROUP).cast("int")
    by_length = pieces.groupBy(F.col(length).alias("_length")).agg(groups.alias("_groups"))
    dealt = (pieces.join(F.broadcast(by_length), F.col(length) == F.col("_length"))  # at most ``capacity`` rows
             .withColumn("_group", F.pmod(F.xxhash64(*keys), F.col("_groups")).cast("int")))
    ahead = Window.partitionBy("_length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy("_length", "_group").agg(F.count("*").alias("_n"))
              .select("_length", "_group", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_before")))
    within = Window.partitionBy("_length", "_group").orderBy(*keys)
    ranked = (dealt.withColumn("_nth", F.row_number().over(within))
              .join(before, ["_length", "_group"])
              .withColumn("_rank", F.col("_before") + F.col("_nth") - 1)
              .select(*pieces.columns, "_rank"))
    first_of = plan[:, 0] << 40 | plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column(batch.num_columns - 1).to_numpy()
            size = batch.column(batch.schema.get_field_index(length)).to_numpy().astype(np.int64)
            row = plan[np.searchsorted(first_of, size << 40 | rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{kinds}, {PLACES}")


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                 key: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Encode texts, append ``end_id`` and cut what is longer than ``capacity``.

    Returns ``<key>, piece, start, length, ids_crc32`` and, on request, ``ids``.  Null texts
    are empty, so they give one piece with the end id.  A cut document has full pieces but
    for its first one.  The checksum covers little-endian unsigned 32-bit ids.
    """
    prepare_workers(docs.sparkSession)
    kinds = "key long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer_path)
        for whole in batches:
            for begin in range(0, whole.num_rows, 256):
                batch = whole.slice(begin, 256)
                ids, counts = encoder.encode(batch.column(1).to_pylist())
                ids = np.insert(ids, np.cumsum(counts), end_id)
                sizes = counts + 1
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = (sizes - 1) % capacity + 1
                start = np.where(nth == 0, 0, first[row] + (nth - 1) * capacity)
                length = np.where(nth == 0, first[row], capacity)
                at = (np.cumsum(sizes) - sizes)[row] + start
                data = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * a:4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist(), strict=True)]
                columns = [batch.column(0).take(pa.array(row)), pa.array(nth.astype(np.int32)), pa.array(start),
                           pa.array(length), pa.array(sums, pa.int64())]
                names = ["key", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    # The pieces of a batch follow each other without gaps.
                    edges = np.append(at, len(ids)).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(edges), pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return (docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .mapInArrow(cut, kinds).withColumnRenamed("key", key))


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int = 1024,
                   end_id: int = 2, key: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` tokens as best fit finds.

    Returns the columns of ``token_pieces`` plus ``sequence_id`` and ``offset``.  The pieces of
    a sequence follow each other without gaps from offset 0.  Encoded pieces are stored in
    the shared folder, so texts are encoded once and lost executors repeat single tasks.
    """
    path = shared_path(spark)
    token_pieces(docs, tokenizer_path, capacity, end_id, key, text, keep_ids).write.parquet(path)
    return pack_pieces(spark.read.parquet(path), capacity, [key, "piece"])
