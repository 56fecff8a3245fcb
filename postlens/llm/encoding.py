"""Batched encoding with byte-level BPE tokenizer files of the tokenizers library."""

from __future__ import annotations

import functools
import os

import numpy as np

from postlens.llm import ragged


class ByteEncoder:
    """Ids of whole texts, equal to the library's, at one library call per distinct word.

    Texts that hold a special token's string, or characters newer than this Python's
    Unicode tables, are encoded by the library as a whole.  The file must describe a
    byte-level BPE tokenizer without normalizer that splits by the usual pattern.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache = ragged.RunCache(self._encode_words)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum())), sizes

    def _whole(self, text: str) -> bool:
        return any(s in text for s in self.special)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the number of ids of each text."""
        parts: list[np.ndarray] = []
        totals = np.zeros(len(texts), np.int64)
        apart = {i for i, t in enumerate(texts) if self._whole(t)}
        for rows, pieces in ragged.chunks(["" if i in apart else t for i, t in enumerate(texts)]):
            text = "".join(pieces)
            points = ragged.code_points(text)
            lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
            begins = np.cumsum(lengths) - lengths
            if len(points) and (ragged.char_classes()[points] == ragged.UNASSIGNED).any():
                ids, sizes = self._encode_words(pieces)
            else:
                starts, ends = ragged.split_words(points, begins, spaced=True)
                at, runs = self.cache.runs(text, points, starts, ends)
                ids = ragged.take_runs(self.cache.pool, at, runs)
                before = np.append(0, np.cumsum(runs))
                edges = before[np.searchsorted(starts, np.append(begins, len(points)))]
                sizes = np.diff(edges)
            parts.append(ids)
            np.add.at(totals, rows, sizes)
        flat = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
        if apart:
            runs = np.split(flat, np.cumsum(totals)[:-1])
            for i in apart:
                runs[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32)
                totals[i] = len(runs[i])
            flat = np.concatenate(runs)
        return flat, totals


@functools.cache
def byte_encoder(path: str) -> ByteEncoder:
    """The encoder of a tokenizer file, kept for the life of a Python worker."""
    return ByteEncoder(path)
