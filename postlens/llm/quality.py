"""Quality rules for documents: word rules and compression bands.

Prose compresses within a narrow band that widens slowly with the length of the text.
Repetitive text and text interspersed with symbols compress better, random strings worse.
The whole document is held against limits for its length.  Chunks of a fixed size are
held against one band, since equal lengths make their ratios comparable.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.llm import ragged

#: Characters between words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
SIGNALS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
           "n_repeat_words": "long", "n_bytes": "long", "ratio": "double", "chunk_ratio": "double"}


class Bands(NamedTuple):
    """Limits of bytes divided by zstandard-compressed bytes.

    ``highest`` and ``lowest`` hold (bytes, limit) pairs for whole documents; limits between
    two lengths are interpolated on a logarithmic scale.  ``chunks`` gives the band of the
    mean ratio over full chunks, by chunk size; the largest size that the text fills counts.

    The upper limits widen beyond 10,000 bytes.  Licences, manuals and reports of that length
    repeat their terms and phrases, and compress better than stories or news.
    """

    highest: tuple = ((100, 1.45), (200, 1.54), (300, 1.64), (450, 1.79), (700, 1.94), (1000, 2.04), (1500, 2.11),
                      (2000, 2.15), (3000, 2.22), (4000, 2.27), (6000, 2.33), (8000, 2.37), (10000, 2.4),
                      (12000, 3.1), (1000000, 3.5))
    lowest: tuple = ((200, 0.0), (300, 1.05), (700, 1.25), (2000, 1.5), (1000000, 1.6))
    chunks: tuple = ((10240, 1.5, 3.1), (2048, 1.5, 2.16), (1024, 1.35, 2.02))


BANDS = Bands()


def word_signals(texts: list[str]) -> pd.DataFrame:
    """Counts over the words, symbols and lines of each text."""
    size = len(texts)
    out = {name: np.zeros(size, np.int64) for name in list(SIGNALS)[:5]}
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    symbols = np.array([ord(c) for c in SYMBOLS], np.uint32)
    for numbers, pieces in ragged.chunks(texts):
        points = ragged.code_points("".join(pieces))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        row = np.repeat(numbers, lengths)
        inside = (points != 32) & ((points < 9) | (points > 13))
        start = inside.copy()
        start[1:] &= ~inside[:-1] | (row[1:] != row[:-1])
        end = inside.copy()
        end[:-1] &= ~inside[1:] | (row[1:] != row[:-1])
        starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
        hashes.append(ragged.word_hashes(points, starts, ends))
        rows.append(row[starts])
        np.add.at(out["n_words"], row[starts], 1)
        np.add.at(out["word_chars"], row[starts], ends - starts)
        marked = (points < 128) & np.isin(points, symbols)
        np.add.at(out["n_symbols"], row[marked], 1)
    np.add.at(out["n_repeat_words"], *repeated_words(np.concatenate(hashes), np.concatenate(rows)))
    for i, text in enumerate(texts):
        lines = [line for line in text.split("\n") if line.strip(BLANKS)]
        out["n_dup_lines"][i] = len(lines) - len(set(lines))
    return pd.DataFrame(out)


def repeated_words(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, int]:
    """The row of every word that lies in a window found twice or more in its row, and 1."""
    count = len(words) - WINDOW + 1
    if count < 1:
        return np.zeros(0, np.int64), 1
    begin = np.flatnonzero(rows[:count] == rows[WINDOW - 1:])
    keys = ragged.hash_spans(words, begin, begin + WINDOW) + rows[begin].astype(np.uint64) * np.uint64(ragged._BASE)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = begin[counts[inverse] > 1]
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + WINDOW, -1)
    return rows[np.cumsum(edges)[:-1] > 0], 1


def compression(texts: list[str], bands: Bands) -> pd.DataFrame:
    """Compression ratios of whole texts and, on average, of their full chunks."""
    from zstandard import ZstdCompressor

    packer = ZstdCompressor(level=3, write_content_size=True)
    whole, chunked, sizes = [], [], []
    for text in texts:
        data = memoryview(text.encode(errors="replace"))
        sizes.append(len(data))
        whole.append(len(data) / len(packer.compress(data)))
        step = next((s for s, _, _ in bands.chunks if s <= len(data)), 0)
        ratios = [step / len(packer.compress(data[i:i + step])) for i in range(0, len(data) - step + 1, step)] \
            if step else []
        chunked.append(float(np.mean(ratios)) if ratios else None)
    return pd.DataFrame({"n_bytes": np.array(sizes, np.int64), "ratio": np.array(whole, float),
                         "chunk_ratio": np.array(chunked, float)})


def quality_signals(text: Column, bands: Bands = BANDS) -> Column:
    """A struct with the counts and ratios of a text, as ``SIGNALS`` lists them.

    Null texts are empty.  ``chunk_ratio`` is null for texts shorter than a chunk.
    """

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in SIGNALS.items()))
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            yield pd.concat([pd.concat([word_signals(texts[part]), compression(texts[part], bands)], axis=1)
                             for part in ragged.text_groups(texts)] or [pd.DataFrame(columns=list(SIGNALS))],
                            ignore_index=True)

    return measured(F.coalesce(text, F.lit("")))


def base_failed(signals: Column) -> Column:
    """Whether a text is too short or mostly made of repeated passages."""
    return (signals["n_words"] < 20) | (100 * signals["n_repeat_words"] > 30 * signals["n_words"])


def _limit(size: Column, knots: tuple) -> Column:
    """Interpolate limits over the logarithm of the size."""
    out = F.lit(float(knots[-1][1]))
    for (low, at_low), (high, at_high) in reversed(list(zip(knots, knots[1:]))):
        share = (F.log(size) - float(np.log(low))) / float(np.log(high / low))
        out = F.when(size < high, at_low + share * (at_high - at_low)).otherwise(out)
    return F.when(size <= knots[0][0], F.lit(float(knots[0][1]))).otherwise(out)


def in_bands(signals: Column, bands: Bands = BANDS) -> Column:
    """Whether the compression ratios of a text lie within their bands."""
    size, chunk = signals["n_bytes"], signals["chunk_ratio"]
    inside = signals["ratio"].between(_limit(size, bands.lowest), _limit(size, bands.highest))
    band = F.lit(True)
    for step, low, high in sorted(bands.chunks):
        band = F.when(size >= step, chunk.between(low, high)).otherwise(band)
    return inside & band


def keeps(signals: Column, bands: Bands = BANDS) -> Column:
    """Whether a document passes the word rules and the compression bands."""
    return ~base_failed(signals) & in_bands(signals, bands)
