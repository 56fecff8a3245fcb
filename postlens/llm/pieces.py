"""SentencePiece encoding and decoding with forward results shared between words.

Blanks become marks, and no piece reaches over the start of a marked word, so distinct
words can be encoded alone.  They are sorted, which lays them out as a depth-first walk of
their trie, and a word resumes the forward pass where it leaves the one before it.

For a BPE model the best last piece of every prefix is unique: it is the piece that may
follow the last piece of the shorter prefix.  Two pieces may follow each other if merging
their joined text by score never merges across their border.  So the forward pass of a
Viterbi search, with that rule in place of added scores, gives exactly the model's
segmentation.
"""

from __future__ import annotations

import functools
import os.path
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.llm import ragged

MARK = "▁"
NEVER = float("inf")
#: Steps of the walk that are remembered.
STEPS = 1 << 20


class PieceModel:
    """A BPE model file of the sentencepiece library with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        names = [self.model.id_to_piece(i) for i in range(size)]
        reserved = [i for i in range(size) if self.model.is_control(i) or self.model.is_unknown(i)
                    or self.model.is_byte(i)]
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.octets = [name.encode() for name in names]
        for value, i in enumerate(self.bytes):
            self.octets[i] = bytes([value])
        for i in set(reserved) - set(self.bytes):
            self.octets[i] = b""
        self.names = names
        self.ids = {name: i for i, name in enumerate(names) if i not in set(reserved)}
        self.ranks = {name: -self.model.get_score(i) for name, i in self.ids.items()}
        self.beginnings = {name[:size] for name in self.ids for size in range(1, len(name) + 1)}
        self.steps: dict[str, tuple[str, tuple[tuple[int, int], ...]]] = {}
        self.known = np.zeros(0x110000, bool)
        self.known[[ord(c) for c in {c for name in self.ids for c in name}]] = True
        self.spines: dict[int, tuple[list, list]] = {}
        self.follows: dict[tuple[int, int], bool] = {}
        self.cache = ragged.RunCache(self._encode_words)

    def _merged(self, text: str) -> tuple[list, list]:
        """Merge a piece's characters by score; the symbols at its left and right border.

        Each symbol comes with the rank of the merge that takes it up.
        """
        parts = list(text)
        left, right = [], []
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            if at == 0:
                left.append((parts[0], rank))
            if at == len(parts) - 2:
                right.append((parts[-1], rank))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        left.append((parts[0], NEVER))
        right.append((parts[-1], NEVER))
        return left, right

    def may_follow(self, first: int, second: int) -> bool:
        """Whether merging the joined text of two pieces gives these two pieces again."""
        pair = first, second
        if pair not in self.follows:
            for i in pair:
                if i not in self.spines:
                    self.spines[i] = self._merged(self.names[i])
            right, left = self.spines[first][1], self.spines[second][0]
            a = b = 0
            apart = True
            while apart and a < len(right) and b < len(left):
                (end, end_taken), (begin, begin_taken) = right[a], left[b]
                rank = self.ranks.get(end + begin, NEVER)
                # Of equal ranks the leftmost pair goes first.
                apart = rank == NEVER or not (rank < end_taken and rank <= begin_taken)
                if end_taken <= begin_taken:
                    a += 1
                else:
                    b += 1
            if len(self.follows) >= 1 << 21:
                self.follows.clear()
            self.follows[pair] = apart
        return self.follows[pair]

    def _step(self, seen: str) -> tuple[str, tuple[tuple[int, int], ...]]:
        """The longest end of ``seen`` that begins a piece, and all pieces that end it, longest first.

        This end is all that the walk must know of a word to find the pieces that end with the
        next character.
        """
        held = next(seen[at:] for at in range(len(seen)) if seen[at:] in self.beginnings)
        pieces = tuple((self.ids[held[at:]], len(held) - at) for at in range(len(held)) if held[at:] in self.ids)
        if len(self.steps) >= STEPS:
            self.steps.clear()
        self.steps[seen] = held, pieces
        return held, pieces

    def _walk(self, word: str, path: list[tuple[int, int, str]]) -> None:
        """Extend ``path``, the last piece, its length and the held end of each prefix, to the whole word."""
        steps, follows = self.steps, self.follows
        held = path[-1][2]
        for end in range(len(path), len(word) + 1):
            seen = held + word[end - 1]
            held, pieces = steps.get(seen) or self._step(seen)
            for piece, size in pieces:
                if size == end:
                    break
                pair = path[end - size][0], piece
                fits = follows.get(pair)
                if self.may_follow(*pair) if fits is None else fits:
                    break
            else:
                raise AssertionError("every known character is a piece")
            path.append((piece, size, held))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found: list[list[int]] = [[]] * len(words)
        before, path = "", [(-1, 0, "")]
        ids = self.ids
        for row in sorted(range(len(words)), key=words.__getitem__):
            word = words[row]
            if len(word) == 1:
                found[row] = [ids[word]] if word in ids else [self.bytes[b] for b in word.encode()]
                continue
            if word[:2] == MARK * 2:
                # The scores of mark runs tie, so their merges depend on the whole run.
                found[row] = self.model.encode(word[1:])
                continue
            shared = len(os.path.commonprefix((before, word)))
            del path[shared + 1:]
            self._walk(word, path)
            before = word
            at, pieces = len(word), []
            while at:
                piece, size, _ = path[at]
                pieces.append(piece)
                at -= size
            found[row] = pieces[::-1]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for run in found for i in run), np.uint32, int(sizes.sum())), sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the number of ids of each text."""
        parts = [np.zeros(0, np.uint32)]
        totals = np.zeros(len(texts), np.int64)
        for rows, pieces in ragged.chunks([MARK + t.replace(" ", MARK) if t else t for t in texts]):
            text = "".join(pieces)
            if not text:
                continue
            points = ragged.code_points(text)
            lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
            begins = np.cumsum(lengths) - lengths
            marks, known = points == ord(MARK), self.known[points]
            start = marks | ~known
            start[1:] |= ~known[:-1]
            start[1:] &= ~(marks[1:] & marks[:-1])
            start[begins[lengths > 0]] = True
            starts = np.flatnonzero(start)
            at, runs = self.cache.runs(text, points, starts, np.append(starts[1:], len(points)))
            parts.append(ragged.take_runs(self.cache.pool, at, runs))
            before = np.append(0, np.cumsum(runs))
            np.add.at(totals, rows, np.diff(before[np.searchsorted(starts, np.append(begins, len(points)))]))
        return np.concatenate(parts), totals

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.octets.__getitem__, ids)).decode(errors="replace")
        return text.replace(MARK, " ").removeprefix(" ")


@functools.cache
def piece_model(path: str) -> PieceModel:
    """The model of a file, kept for the life of a Python worker."""
    return PieceModel(path)


def piece_ids(text: Column, model_path: str) -> Column:
    """Piece ids of a text, without begin and end ids; none for null and empty texts."""

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = piece_model(model_path)
        for batch in batches:
            ids, sizes = model.encode(batch.to_pylist())
            yield pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)),
                                           pa.array(ids.astype(np.int32)))

    return encoded(F.coalesce(text, F.lit("")))


def piece_text(ids: Column, model_path: str) -> Column:
    """The text of piece ids; null for null.  Bytes that are no UTF-8 become U+FFFD.

    A text that holds the mark character itself comes back with blanks in its place.
    """

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = piece_model(model_path)
        for batch in batches:
            yield pa.array([None if run is None else model.decode(run) for run in batch.to_pylist()], pa.string())

    return decoded(ids)
