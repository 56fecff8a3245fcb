"""Text batches as flat NumPy arrays of words, shared by the tokenizing operators.

A batch of texts becomes one array of code points.  Word boundaries follow the split
patterns of byte-level BPE tokenizers, found from character classes with array
operations, and every word gets a 64-bit hash.  A cache maps hashes to the symbol runs
that a tokenizer gave for the word, so each distinct word is tokenized once per task
while common words cost one array lookup.
"""

from __future__ import annotations

import functools
import re
import sys
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np

CHUNK_CHARS = 1 << 18
LETTER, NUMBER, SPACE, OTHER, UNASSIGNED = range(5)
#: Code points with the White_Space property.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
               0x202F, 0x205F, 0x3000]
_SAFE_CUT = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")
_BASE = 0x9E3779B97F4A7C15 | 1


@functools.cache
def char_classes() -> np.ndarray:
    """Class of every code point; code points this Python does not know are UNASSIGNED."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((UNASSIGNED if (c := unicodedata.category(chr(i))) == "Cn" else kinds.get(c[0], OTHER)
                         for i in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    table[WHITE_SPACE] = SPACE
    return table


@functools.cache
def _char_codes() -> np.ndarray:
    return np.random.default_rng(20).integers(1, 1 << 63, sys.maxunicode + 1, dtype=np.uint64)


@functools.cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64 and of its inverse."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        both.append(np.multiply.accumulate(table))
    return both[0], both[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(2 * CHUNK_CHARS, 1 << int(size).bit_length()))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans of a sequence; equal content gives equal hashes anywhere.

    ``codes`` holds one 64-bit value per element.  The hash is a difference of prefix sums
    of codes times powers of an odd base, shifted back to the span's start.
    """
    up, down = powers(len(codes) + 1)
    prefix = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=prefix[1:])
    out = (prefix[ends] - prefix[starts]) * down[starts]
    out += (ends - starts).astype(np.uint64)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def word_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return hash_spans(_char_codes()[points], starts, ends)


def chunks(texts: list[str], size: int = CHUNK_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """Group texts into chunks of about ``size`` characters.

    Longer texts are cut before a space between two letters, where every split pattern
    here starts a new word.  Yields text positions and pieces; the pieces of a text follow
    each other.
    """
    rows: list[int] = []
    pieces: list[str] = []
    held = 0
    for row, text in enumerate(texts):
        at = 0
        while True:
            cut = len(text)
            if cut - at > size and (found := _SAFE_CUT.search(text, at + size)):
                cut = found.start()
            rows.append(row)
            pieces.append(text[at:cut] if at or cut < len(text) else text)
            held += cut - at
            if held >= size:
                yield rows, pieces
                rows, pieces, held = [], [], 0
            at = cut
            if at >= len(text):
                break
    if rows:
        yield rows, pieces


def _contractions(points: np.ndarray, kinds: np.ndarray, start: np.ndarray, first: np.ndarray) -> None:
    """Apply the alternatives 's 't 're 've 'm 'll 'd, which win where a word starts at an apostrophe."""
    marks = np.flatnonzero((points == 39) & start)
    size = len(points)
    marks = marks[marks + 1 < size]
    marks = marks[(kinds[marks + 1] == LETTER) & ~first[marks + 1]]
    if not len(marks):
        return
    first = points[marks + 1]
    second = np.where(marks + 2 < size, points[np.minimum(marks + 2, size - 1)], 0)
    second = np.where((marks + 2 < size) & ~start[np.minimum(marks + 2, size - 1)], second, 0)
    short = np.isin(first, [ord(c) for c in "stmd"])
    long = ((first == ord("r")) & (second == ord("e"))) | ((first == ord("v")) & (second == ord("e"))) \
        | ((first == ord("l")) & (second == ord("l")))
    for which, width in ((short, 2), (long, 3)):
        at = marks[which]
        start[at + 1] = False
        after = at + width
        start[after[after < size]] = True


def split_words(points: np.ndarray, text_starts: np.ndarray, spaced: bool) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of concatenated texts.

    With ``spaced``, words are those of the pattern
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    Without it, white space is dropped and digits stand alone:
    ``'s|'t|'re|'ve|'m|'ll|'d|\\p{L}+|\\p{N}|[^\\s\\p{L}\\p{N}]+``.
    """
    size = len(points)
    if not size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kinds = char_classes()[points]
    first = np.zeros(size + 1, bool)
    first[text_starts] = True
    first = first[:size]
    start = np.ones(size, bool)
    start[1:] = kinds[1:] != kinds[:-1]
    start |= first
    space = kinds == SPACE
    if spaced:
        # The last white space before a word leaves its run; a blank joins the word.
        last = np.zeros(size, bool)
        last[:-1] = space[:-1] & ~space[1:] & ~first[1:]
        start |= last
        start[np.flatnonzero(last & (points == 32)) + 1] = False
    else:
        start |= kinds == NUMBER
    _contractions(points, kinds, start, first)
    starts = np.flatnonzero(start)
    ends = np.append(starts[1:], size)
    if not spaced:
        keep = ~space[starts]
        starts, ends = starts[keep], ends[keep]
    return starts, ends


def take_runs(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``pool[start:start + size]``."""
    total = int(sizes.sum())
    shift = starts - (np.cumsum(sizes) - sizes)
    return pool[np.repeat(shift, sizes) + np.arange(total)]


class RunCache:
    """Symbol runs of words by hash, in a table of fixed size.

    ``encode`` takes distinct words and returns their symbols as one array plus the number
    of symbols of each word.  A word that meets another in its slot takes the slot over,
    and the table starts anew once the stored symbols pass ``limit``.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 bits: int = 20, limit: int = 1 << 22):
        self.encode, self.shift, self.limit = encode, np.uint64(64 - bits), limit
        self.keys = np.zeros(1 << bits, np.uint64)
        self.starts = np.zeros(1 << bits, np.int64)
        self.sizes = np.zeros(1 << bits, np.int64)
        self.pool = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def _store(self, symbols: np.ndarray) -> int:
        while self.used + len(symbols) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used:self.used + len(symbols)] = symbols
        self.used += len(symbols)
        return self.used - len(symbols)

    def runs(self, text: str, points: np.ndarray, starts: np.ndarray,
             ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start in the pool and length of every word's symbols."""
        if self.used > self.limit:
            self.keys[:] = 0
            self.used = 0
        hashes = word_hashes(points, starts, ends)
        slots = hashes >> self.shift
        missing = np.flatnonzero(self.keys[slots] != hashes)
        at, sizes = self.starts[slots], self.sizes[slots]
        if len(missing):
            new, which, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
            which = missing[which]
            symbols, counts = self.encode([text[s:e] for s, e in
                                           zip(starts[which].tolist(), ends[which].tolist(), strict=True)])
            begin = self._store(symbols) + np.cumsum(counts) - counts
            at[missing], sizes[missing] = begin[inverse], counts[inverse]
            slots = new >> self.shift
            self.keys[slots], self.starts[slots], self.sizes[slots] = new, begin, counts
        return at, sizes


def text_groups(texts: list[str], size: int = CHUNK_CHARS) -> Iterator[slice]:
    """Runs of whole texts with about ``size`` characters together."""
    begin = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= size:
            yield slice(begin, i + 1)
            begin, held = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))
