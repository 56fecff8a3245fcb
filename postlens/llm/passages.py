"""Removal of passages that repeat across documents.

Lines are split into short units, since repeated passages often stand in the middle of a
line.  A unit ends after the word with the smallest hash among its neighbours, so units fall
into step inside every shared passage, whatever its punctuation.  A digest covers the words
of three units in a row, in lower case.  Digests are grouped over all documents, and the
earliest occurrence by document key and position is the original.  A run of units that all
have an earlier original is removed if it is long enough, so common short phrases stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm import normal_words, ragged
from postlens.llm.workers import prepare_workers
from postlens.session import shared_path

#: Of this many words in a row within a line, at least one ends a unit.
WINDOW = 5
#: Units that a digest covers; fewer would mark common phrases.
COVERED = 3
#: A repeated passage of 50 words in the middle of other text loses up to nine words at either end.
MIN_WORDS = 30
SPANS = "array<struct<start:int,end:int>>"


class Units(NamedTuple):
    """Units of a group of texts: row of the text, span within it, number of words, and digest.

    The digest covers the unit and the next two; ``whole`` tells whether the text has these.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    digests: np.ndarray
    whole: np.ndarray


def unit_ends(hashes: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Which words end a unit: the last of each line, and the smallest hash of any window in a line.

    ``lines`` numbers the line of each word, from 0 without gaps.
    """
    # Gaps of the largest value keep windows from reaching into other lines.
    at = np.arange(len(hashes)) + (lines + 1) * (WINDOW - 1)
    spread = np.full(at[-1] + WINDOW, np.iinfo(np.uint64).max)
    spread[at] = hashes
    least = np.lib.stride_tricks.sliding_window_view(spread, WINDOW).min(axis=1)
    highest = np.lib.stride_tricks.sliding_window_view(least, WINDOW).max(axis=1)
    return (highest[at - WINDOW + 1] == hashes) | np.append(np.diff(lines) > 0, True)


def units_of(texts: list[str]) -> Units:
    """Split texts into units that hold at least one word."""
    words = normal_words.words_of(texts)
    if not len(words.rows):
        none = np.zeros(0, np.int64)
        return Units(none, none, none, none, none.view(np.uint64), none > 0)
    breaks = np.cumsum(ragged.code_points("".join(texts)) == 10)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(lengths) - lengths
    before = breaks[begins[words.rows] + words.starts]
    lines = np.cumsum(np.append(False, (np.diff(before) > 0) | (np.diff(words.rows) > 0)))
    last = np.flatnonzero(unit_ends(words.hashes, lines)) + 1
    first = np.append(0, last[:-1])
    rows = words.rows[first]
    until = np.minimum(np.arange(len(first)) + COVERED - 1, len(first) - 1)
    whole = (rows[until] == rows) & (until - np.arange(len(first)) == COVERED - 1)
    return Units(rows, words.starts[first], words.ends[last - 1], last - first,
                 ragged.hash_spans(words.hashes, first, last[until]), whole)


def repeated_inside(units: Units) -> np.ndarray:
    """Which digests repeat an earlier one of the same text."""
    order = np.lexsort((units.digests, units.rows))  # stable, so equal units stay in text order
    same = (np.diff(units.rows[order]) == 0) & (np.diff(units.digests[order]) == 0)
    out = np.zeros(len(order), bool)
    out[order[1:][same]] = True
    return out


def repeated_spans(units: Units, repeated: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Spans of the runs of repeated units of one text that have enough words."""
    out = []
    edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
    for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        if units.words[begin:end].sum() >= min_words:
            # The punctuation and blanks up to the next unit go with the run.
            after = units.starts[end] if end < len(units.starts) else None
            out.append((int(units.starts[begin]), after))
    return out


def cut_spans(text: str, spans: list[tuple[int, int | None]]) -> tuple[str, list[dict]]:
    """The text without the spans, and the spans with their ends filled in."""
    kept, at, found = [], 0, []
    for start, end in spans:
        end = len(text) if end is None else end
        kept.append(text[at:start])
        found.append({"start": start, "end": end})
        at = end
    return "".join([*kept, text[at:]]), found


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                    spans: str = "removed") -> DataFrame:
    """The documents with repeated passages cut out of ``text``.

    Adds a column ``spans`` with the character offsets in the original text that were removed; a
    column of that name is replaced.  Null and empty texts stay as they are.  Keys are
    integers; null keys rank last.  Rows with the same key count as one document.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    # Packed into one column, the input's names can't clash with those used here.
    named = docs.select(F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)).alias("_key"),
                        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != spans)).alias("doc"))

    def list_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in ragged.text_groups(texts):
                units = units_of(texts[part])
                new = units.whole & ~repeated_inside(units)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(units.rows[new] + part.start)),
                     pa.array(units.digests[new].view(np.int64))], ["_key", "digest"])

    units = named.select("_key", F.coalesce(F.col("doc")[text], F.lit("")).alias("text")).mapInArrow(list_units, "_key long, digest long")
    path = shared_path(spark)
    (units.groupBy("digest").agg(F.min("_key").alias("first"), F.max("_key").alias("last"))
     .filter("first < last").select("digest", "first").write.parquet(path))
    repeats = (units.join(spark.read.parquet(path), "digest").filter("_key > first")
               .groupBy("_key").agg(F.collect_set("digest").alias("_digests")))  # at most the units of one document

    @F.arrow_udf(f"struct<text:string,spans:{SPANS}>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, marks in batches:
            out = []
            for value, digests in zip(texts, marks, strict=True):
                value, found = value.as_py(), []
                if value:
                    units = units_of([value])
                    repeated = repeated_inside(units)
                    if digests.is_valid:
                        repeated |= np.isin(units.digests, digests.values.to_numpy().view(np.uint64))
                    begins = np.flatnonzero(repeated & units.whole)
                    repeated = np.zeros(len(repeated), bool)
                    repeated[(begins[:, None] + np.arange(COVERED)).ravel()] = True
                    value, found = cut_spans(value, repeated_spans(units, repeated, min_words))
                out.append({"text": value, "spans": found})
            yield pa.array(out, pa.struct([("text", pa.string()), ("spans", pa.list_(
                pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    done = named.join(repeats, "_key", "left").withColumn("_cut", cut(F.col("doc")[text], F.col("_digests")))
    return done.select(*(F.col("_cut.text").alias(text) if c == text else F.col("doc")[c].alias(c)
                         for c in docs.columns if c != spans), F.col("_cut.spans").alias(spans))
