"""Byte-level BPE ids of texts and back, through a SentencePiece model built from a rank file.

A rank file lists the byte strings of a vocabulary by the order in which they were merged.
Every byte string becomes a piece of printable characters, one for each byte, scored by its
negative rank.  A BPE model of SentencePiece that changes nothing in its input then merges
the same pairs in the same order.  Texts are split into words by the pattern of byte-level
vocabularies, and every distinct word is encoded once.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.llm import ragged
from postlens.llm.token_counts import byte_letters

#: A letter, a digit and a mark that stand for characters newer than this Python's tables.
STAND_INS = {r"\p{L}": 0xAA, r"\p{N}": 0xBC}
OTHER_MARK = 0xA7


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, by rank.  Ranks must run from 0 without gaps."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, filter(bytes.strip, lines))}
    if sorted(ranks) != list(range(len(ranks))) or len({p for p in ranks.values() if len(p) == 1}) < 256:
        raise ValueError(f"{path} must rank all single bytes and leave no rank out")
    return [ranks[i] for i in range(len(ranks))]


def piece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised SentencePiece model whose ids are the ranks of the vocabulary."""
    from sentencepiece import sentencepiece_model_pb2 as formats

    letters = str.maketrans(dict(enumerate(byte_letters())))
    model = formats.ModelProto()
    model.trainer_spec.model_type = formats.TrainerSpec.BPE
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    for rank, piece in enumerate(vocabulary):
        model.pieces.add(piece=piece.decode("latin-1").translate(letters), score=-rank)
    # The format needs a piece for unknown characters.  No word holds one, as all bytes are known.
    model.pieces.add(piece=" unknown ", score=0, type=formats.ModelProto.SentencePiece.UNKNOWN)
    return model.SerializeToString()


class ByteCodec:
    """Encodes texts to ranks and decodes ranks to bytes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.vocabulary = read_ranks(path)
        self.model = SentencePieceProcessor(model_proto=piece_model(self.vocabulary))
        self.letters = str.maketrans(dict(enumerate(byte_letters())))
        # A word that is in the vocabulary has one id, even where merging would not lead to it.
        found = self.model.encode([self._shown(p) for p in self.vocabulary], num_threads=1)
        self.whole = {self._shown(p): [i] for i, (p, ids) in enumerate(zip(self.vocabulary, found, strict=True))
                      if ids != [i]}
        self.cache = ragged.RunCache(self._encode_words)
        self.sizes = np.fromiter(map(len, self.vocabulary), np.int64, len(self.vocabulary))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.octets = np.frombuffer(b"".join(self.vocabulary), np.uint8)

    def _shown(self, word: bytes) -> str:
        return word.decode("latin-1").translate(self.letters)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        shown = [self._shown(w.encode()) for w in words]
        found = self.model.encode(shown, num_threads=1)
        if self.whole:
            found = [self.whole.get(word, ids) for word, ids in zip(shown, found, strict=True)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum())), sizes

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        runs: list[np.ndarray] = []
        counts = np.zeros(len(texts), np.int64)
        for rows, parts in ragged.chunks(texts):
            text = "".join(parts)
            points = ragged.code_points(text)
            lengths = np.fromiter(map(len, parts), np.int64, len(parts))
            begins = np.cumsum(lengths) - lengths
            starts, ends = ragged.split_words(_known_points(points), begins, spaced=True)
            at, sizes = self.cache.runs(text, points, starts, ends)
            runs.append(ragged.take_runs(self.cache.pool, at, sizes))
            before = np.append(0, np.cumsum(sizes))
            np.add.at(counts, rows, np.diff(before[np.searchsorted(starts, np.append(begins, len(points)))]))
        return np.split(np.concatenate([np.zeros(0, np.uint32), *runs]), np.cumsum(counts)[:-1]) if texts else []

    def decode(self, ids: np.ndarray) -> bytes:
        return ragged.take_runs(self.octets, self.starts[ids], self.sizes[ids]).tobytes()


@functools.cache
def _classifier(pattern: str):
    import tiktoken

    return tiktoken.Encoding("characters", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)},
                             special_tokens={})


def _known_points(points: np.ndarray) -> np.ndarray:
    """Code points with stand-ins of the same class for characters that Python's tables lack."""
    new = ragged.char_classes()[points] == ragged.UNASSIGNED
    if not new.any():
        return points
    out = points.copy()
    out[new] = OTHER_MARK
    text = "".join(map(chr, np.unique(points[new]).tolist()))
    for pattern, stand_in in STAND_INS.items():
        matched = _classifier(pattern).decode(_classifier(pattern).encode_ordinary(text))
        out[np.isin(points, ragged.code_points(matched)) & new] = stand_in
    return out


@functools.cache
def byte_codec(path: str) -> ByteCodec:
    """The codec of a rank file, kept for the life of a Python worker."""
    return ByteCodec(path)


def encode_bytes(text: Column, ranks_path: str) -> Column:
    """Ids of a text as the rank file's BPE gives them; none for null and empty texts.

    ``ranks_path`` names a file that every worker can open, with one base64 byte string and
    its rank on each line.  Special tokens are not known: their strings are ordinary text.
    """

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = byte_codec(ranks_path)
        for batch in batches:
            yield pd.Series([ids.astype(np.int32) for ids in codec.encode(batch.tolist())], dtype=object)

    return encoded(F.coalesce(text, F.lit("")))


def decode_bytes(ids: Column, ranks_path: str) -> Column:
    """The bytes that ids stand for; none for null and empty lists.

    Bytes, not text, as single ids may hold parts of a character.  Ids outside the rank file
    or null ids inside a list end the job with an error.
    """

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = byte_codec(ranks_path)
        for batch in batches:
            yield pd.Series([codec.decode(np.asarray(ids, np.uint32)) for ids in batch], dtype=object)

    return decoded(F.coalesce(ids, F.array().cast("array<int>")))
