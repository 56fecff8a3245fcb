"""Minimal perfect hashing of integer keys with array operations.

Keys are thrown into a bit array of twice their number.  Keys alone in their slot stay
there, the others go on to a smaller array, until none is left.  A key's number is the
count of set bits before its own, so n keys get the numbers 0 to n - 1.
"""

from __future__ import annotations

import numpy as np

MAX_LEVELS = 64


def mix(keys: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit hash of 64-bit keys."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32-bit check values, independent of the slots."""
    return (mix(keys, MAX_LEVELS) >> np.uint64(32)).astype(np.uint32)


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits of all levels as 64-bit words, and the number of words of each level.

    Keys must be distinct.
    """
    levels: list[np.ndarray] = []
    rest = np.asarray(keys, np.int64)
    while len(rest):
        if len(levels) == MAX_LEVELS:
            raise ValueError("keys of a perfect hash must be distinct")
        words = -(-2 * len(rest) // 64)
        slots = mix(rest, len(levels)) % np.uint64(64 * words)
        alone = np.bincount(slots.astype(np.int64), minlength=64 * words) == 1
        levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
        rest = rest[~alone[slots]]
    return np.concatenate([np.zeros(0, np.uint64), *levels]), np.array([len(x) for x in levels], np.int64)


def find(keys: np.ndarray, bits: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Numbers of the keys; -1 for keys that meet no set bit.

    A key that was not in the built set may get another key's number, so compare its
    fingerprint with the stored one.
    """
    out = np.full(len(keys), -1, np.int64)
    before = np.append(0, np.cumsum(np.bitwise_count(bits).astype(np.int64)))
    rest, base = np.arange(len(keys)), 0
    for level, words in enumerate(levels.tolist()):
        slots = mix(keys[rest], level) % np.uint64(64 * words)
        word, bit = base + (slots >> np.uint64(6)).astype(np.int64), slots & np.uint64(63)
        hit = (bits[word] >> bit) & np.uint64(1) == 1
        below = bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
        out[rest[hit]] = (before[word] + np.bitwise_count(below))[hit]
        rest, base = rest[~hit], base + words
    return out
