"""Exact token counts of whole texts by rank-synchronous BPE merging.

Distinct words of a batch are held as one ragged array of symbols.  Each round looks up
the rank of every adjacent pair, and every word applies its own lowest-ranked pair at the
same time, until no word has a pair left.  The surviving symbols are the tokens.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.llm import ragged

NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class PairMerger:
    """Merge table of a BPE vocabulary with word-end symbols, as sorted arrays."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]], word_end: str):
        self.width = len(vocab) + 1
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64)
        keys = pairs[:, 0] * self.width + pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.results = keys[order], order, pairs[order, 2]
        # A merge is settled if its result takes part in later merges only.  Then all its
        # occurrences in a word can be applied in one round.
        earliest = np.full(self.width, NO_RANK)
        for side in (0, 1):
            np.minimum.at(earliest, pairs[:, side], np.arange(len(pairs)))
        self.settled = earliest[self.results] > self.ranks
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.final = np.array([vocab[c + word_end] for c in letters], np.int64)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words, one word after the other, and the number in each word."""
        data = [w.encode() for w in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        octets = np.frombuffer(b"".join(data), np.uint8)
        symbols = self.inner[octets]
        ends = np.cumsum(sizes)
        symbols[ends[sizes > 0] - 1] = self.final[octets[ends[sizes > 0] - 1]]
        rows = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            found, settled, results = self._ranks(symbols, rows)
            heads = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            counts = np.diff(np.append(heads, len(rows)))
            lowest = np.minimum.reduceat(found, heads)
            over = np.repeat(lowest == NO_RANK, counts)
            if over.any():
                done.append((rows[over], symbols[over]))
            chosen = (found == np.repeat(lowest, counts)) & ~over
            chosen = self._apart(chosen, settled, rows)
            symbols[chosen] = results[chosen]
            keep = ~over
            keep[1:] &= ~chosen[:-1]
            symbols, rows = symbols[keep], rows[keep]
        if not done:
            return np.zeros(0, np.uint32), np.zeros(len(words), np.int64)
        rows, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbols[np.argsort(rows, kind="stable")].astype(np.uint32), np.bincount(rows, minlength=len(words))

    def _ranks(self, symbols: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per symbol: rank, settledness and result of its merge with the next symbol of the word."""
        wanted = symbols[:-1] * self.width + symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        known = (self.keys[at] == wanted) & (rows[:-1] == rows[1:])
        return (np.append(np.where(known, self.ranks[at], NO_RANK), NO_RANK), np.append(self.settled[at], False),
                np.append(self.results[at], 0))

    @staticmethod
    def _apart(chosen: np.ndarray, settled: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Drop chosen pairs that overlap an applied one, and all but the first of unsettled merges."""
        at = np.flatnonzero(chosen)
        if not len(at):
            return chosen
        index = np.arange(len(at))
        begins = np.append(True, np.diff(at) > 1)
        in_run = index - np.maximum.accumulate(np.where(begins, index, 0))
        first = np.append(True, np.diff(rows[at]) > 0)
        out = np.zeros(len(chosen), bool)
        out[at[first | (settled[at] & (in_run % 2 == 0))]] = True
        return out


class TokenCounter:
    """Token counts equal to the library's for a lower-casing BPE file with word ends."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as source:
            model = json.load(source)["model"]
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        merger = PairMerger(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.cache = ragged.RunCache(merger.merge)

    def _plain(self, text: str) -> str | None:
        """The text as the file's normalizer gives it, or None where only the library can tell."""
        if text.isascii():
            return None if any(s in text for s in self.special) else text.lower()
        if any(s in text for s in self.special) or \
                (ragged.char_classes()[ragged.code_points(text)] == ragged.UNASSIGNED).any():
            return None
        # Lower-casing works on single characters, without the rule for a final sigma.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def count(self, texts: list[str]) -> np.ndarray:
        totals = np.zeros(len(texts), np.int64)
        plain = [self._plain(t) for t in texts]
        for row, text in enumerate(plain):
            if text is None:
                totals[row] = len(self.tokenizer.encode(texts[row], add_special_tokens=False).ids)
        for rows, pieces in ragged.chunks([t or "" for t in plain]):
            text = "".join(pieces)
            points = ragged.code_points(text)
            lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
            begins = np.cumsum(lengths) - lengths
            starts, ends = ragged.split_words(points, begins, spaced=False)
            _, runs = self.cache.runs(text, points, starts, ends)
            before = np.append(0, np.cumsum(runs))
            np.add.at(totals, rows, np.diff(before[np.searchsorted(starts, np.append(begins, len(points)))]))
        return totals


@functools.cache
def token_counter(path: str) -> TokenCounter:
    """The counter of a tokenizer file, kept for the life of a Python worker."""
    return TokenCounter(path)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text; 0 for null and empty texts.

    ``tokenizer_path`` names a BPE file of the tokenizers library with word-end symbols,
    which every worker can open.  Begin and end tokens are not counted.  Strings of
    special tokens inside a text count as one token each, as the library reads them.
    """

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(tokenizer_path)
        for batch in batches:
            yield pd.Series(counter.count(batch.tolist()))

    return counted(F.coalesce(text, F.lit("")))
