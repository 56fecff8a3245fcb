"""zstd-compressed, newline-delimited dump files.

Reading: a zstd file cannot be split, so each file is one task that streams it through
``zstandard`` (windows up to 2 GiB, which Spark's text reader cannot decode) and emits
Arrow batches of (file_name, line_no, line).  Lines are split on LF bytes before UTF-8
decoding, so a multi-byte character that straddles a decoder block comes out whole, and
a last line without LF is kept.

Writing: each file's lines are cut into chunks of consecutive line numbers; every chunk
is compressed in its own task as an independent zstd frame, and one task per file then
appends the frames in order into the final file.  Concatenated frames decompress to the
concatenated text, so no task ever holds a whole file.  Both run Python file APIs, so
paths must be on a file system mounted on every worker.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_importable, local_path

LINES_SCHEMA = "file_name string, line_no long, line string"
#: Bytes of text that are read, and passed on, at once.
_READ_CHUNK = 1 << 22
MAX_WINDOW = 1 << 31


def _emit(name, start, lines):
    return pa.RecordBatch.from_arrays(
        [pa.array([name] * len(lines), pa.string()),
         pa.array(range(start, start + len(lines)), pa.int64()),
         pa.array(lines, pa.string())], names=["file_name", "line_no", "line"])


def _read_files(batches):
    import zstandard

    for batch in batches:
        for name, path in zip(batch.column("file_name").to_pylist(), batch.column("path").to_pylist()):
            dctx = zstandard.ZstdDecompressor(max_window_size=MAX_WINDOW)
            line_no, pending = 0, b""
            with open(local_path(path), "rb") as fh, \
                    dctx.stream_reader(fh, read_across_frames=True) as reader:
                while True:
                    chunk = reader.read(_READ_CHUNK)
                    if not chunk:
                        break
                    parts = (pending + chunk).split(b"\n")
                    pending = parts.pop()
                    if parts:
                        yield _emit(name, line_no, [p.decode("utf-8") for p in parts])
                        line_no += len(parts)
            if pending:
                yield _emit(name, line_no, [pending.decode("utf-8")])


def read_dump_files(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """(file_name, line_no, line) for every line of the given files ({name: path})."""
    ensure_importable(spark)
    rows = sorted(files.items())
    paths = spark.createDataFrame(rows, "file_name string, path string")
    return paths.repartition(max(1, len(rows)), "file_name").mapInArrow(_read_files, LINES_SCHEMA)


def _parameters(level: int, window_log: int | None):
    """Compression settings.  A chunk is far smaller than a large window, so its table of far matches is small."""
    import zstandard

    far = {"enable_ldm": True, "ldm_hash_log": 16} if window_log and window_log > 27 else {}
    return zstandard.ZstdCompressionParameters.from_level(level, window_log=window_log or 0, **far)


def _compress(data: bytes, params) -> bytes:
    """One zstd frame of unknown size, so the frame keeps the requested window."""
    import zstandard

    cobj = zstandard.ZstdCompressor(compression_params=params).compressobj()
    return cobj.compress(data) + cobj.flush()


@contextmanager
def _replacing(target: str) -> Iterator[BinaryIO]:
    """A file that takes its name once it is complete, so that repeated tasks do no harm."""
    draft = f"{target}.{uuid.uuid4().hex}"
    with open(draft, "wb") as fh:
        yield fh
    os.replace(draft, target)


def _file_key(name: str) -> str:
    return hashlib.sha1(name.encode("utf-8")).hexdigest()[:16]


def _compress_chunks(parts_dir: str, window_log: int | None, level: int):
    def run(chunk: pa.Table) -> pa.Table:
        import zstandard

        chunk = chunk.sort_by("line_no")
        name, nth = chunk["file_name"][0].as_py(), chunk["_chunk"][0].as_py()
        folder = os.path.join(local_path(parts_dir), _file_key(name))
        os.makedirs(folder, exist_ok=True)
        target = os.path.join(folder, f"{nth:010d}.zst")
        # One frame of unknown size, so it keeps the requested window.
        frame = zstandard.ZstdCompressor(compression_params=_parameters(level, window_log)).compressobj()
        with _replacing(target) as fh:
            for batch in chunk.select(["line"]).to_batches(max_chunksize=1000):
                fh.write(frame.compress("".join(line + "\n" for line in batch.column(0).to_pylist()).encode("utf-8")))
            fh.write(frame.flush())
        return pa.table({"file_name": [name], "chunk": [nth], "lines": [len(chunk)], "part": [target]})
    return run


def _concatenate(out_dir: str, unterminated: frozenset):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        import zstandard

        pdf = pdf.sort_values("chunk")
        name = pdf["file_name"].iloc[0]
        target = os.path.join(local_path(out_dir), name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        parts = list(pdf["part"])
        with _replacing(target) as out:
            for i, part in enumerate(parts):
                if name not in unterminated or i < len(parts) - 1:
                    with open(part, "rb") as fh:
                        shutil.copyfileobj(fh, out)
                else:
                    with open(part, "rb") as fh:
                        data = fh.read()
                    # Re-encode the last frame without its final LF.
                    text = zstandard.ZstdDecompressor(max_window_size=MAX_WINDOW) \
                        .stream_reader(data, read_across_frames=True).read()
                    wl = max(10, (zstandard.get_frame_parameters(data).window_size - 1).bit_length())
                    out.write(_compress(text[:-1], _parameters(3, wl)))
        return pd.DataFrame({"file_name": [name], "lines": [int(pdf["lines"].sum())],
                             "path": [target]})
    return run


def write_dump_files(lines: DataFrame, out_dir: str, window_log: int | None = None,
                     level: int = 3, chunk_lines: int = 20_000,
                     unterminated: tuple[str, ...] = ()) -> DataFrame:
    """Write every file_name's lines, in line_no order and LF-terminated, as one zstd file
    ``out_dir/<file_name>``; returns the manifest (file_name, lines, path).

    ``window_log`` sets the compression window (up to 31, a 2 GiB window);
    files named in ``unterminated`` end without a final LF.
    """
    spark = lines.sparkSession
    ensure_importable(spark)
    parts_dir = f"{out_dir.rstrip('/')}/_parts-{uuid.uuid4().hex}"
    chunked = lines.select("file_name", "line_no", "line",
                           F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("long").alias("_chunk"))
    parts = (chunked.groupBy("file_name", "_chunk")
                    .applyInArrow(_compress_chunks(parts_dir, window_log, level),
                                  "file_name string, chunk long, lines long, part string"))
    manifest = (parts.groupBy("file_name")
                     .applyInPandas(_concatenate(out_dir, frozenset(unterminated)),
                                    "file_name string, lines long, path string"))
    # Writing is a side effect, so it runs once here; the manifest has one row per file.
    rows = manifest.collect()
    # Only now, as a repeated task may need its parts again.
    shutil.rmtree(local_path(parts_dir), ignore_errors=True)
    return spark.createDataFrame([tuple(r) for r in rows], "file_name string, lines long, path string")
