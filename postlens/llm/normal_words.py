"""Words of texts without regard to case, punctuation and white space, as hash arrays."""

from __future__ import annotations

import functools
import sys
from typing import NamedTuple

import numpy as np

from postlens.llm import ragged


class Words(NamedTuple):
    """The words of a group of texts: row of the text, span within it, and 64-bit hash."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def edges(self, texts: int) -> np.ndarray:
        """Index of the first word of each text, and of the end."""
        return np.searchsorted(self.rows, np.arange(texts + 1))


@functools.cache
def _lower() -> np.ndarray:
    """Lower-case form of every code point that has one of a single character."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for i in range(sys.maxunicode + 1):
        if not 0xD800 <= i < 0xE000 and (c := chr(i)).isupper() and len(low := c.lower()) == 1:
            table[i] = ord(low)
    return table


def words_of(texts: list[str]) -> Words:
    """Runs of letters and digits; everything else only separates them."""
    points = ragged.code_points("".join(texts))
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(lengths) - lengths
    kinds = ragged.char_classes()[points]
    inside = np.concatenate([[False], (kinds == ragged.LETTER) | (kinds == ragged.NUMBER), [False]])
    change = inside[1:] != inside[:-1]
    first = np.zeros(len(points) + 1, bool)
    first[begins] = True
    starts = np.flatnonzero((change | first) & inside[1:])
    ends = np.flatnonzero((change | first) & inside[:-1])
    rows = np.searchsorted(begins, starts, side="right") - 1
    hashes = ragged.word_hashes(_lower()[points], starts, ends)
    return Words(rows, starts - begins[rows], ends - begins[rows], hashes)
