"""Ids from rank files equal those of a plain library encoder, and decode to the text."""

import os
import random

import pytest
import tiktoken
from postlens.llm import byte_pieces
from pyspark.sql import functions as F

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Made up for the test: contractions, white space, rare scripts, new characters, long runs.
TEXTS = [None, "", " ", "a", "The cat's 'sat, they've 're-done!", "  x\n\n y\t z   ", "12ab 3 ½ <|endoftext|>x",
         "É ñ　k \xa0\x85 ΑΣ İ", "\U0001F600 hi!!  ..", "a" * 3000, " " * 999 + "b", "ha" * 700 + "!" * 50,
         "new Ᲊx ᲊ1 \U00010d40\U00010d41 \U0001fae9!", "\x00\x01 null", "same", "same", "word " * 40000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_ids_equal_the_library_and_decode_to_the_text(spark, name):
    path = os.path.join(FOLDER, name)
    rng = random.Random(8)
    letters = "  's tdmrevl\n\t1.!éÉTHE-=日本語نصك́"
    texts = TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randint(0, 90))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    ids = byte_pieces.encode_bytes(F.col("text"), path)
    rows = docs.repartition(5).select("doc_id", ids.alias("found")).select(
        "doc_id", "found", byte_pieces.decode_bytes(F.col("found"), path).alias("back")).collect()
    ranks = {piece: rank for rank, piece in enumerate(byte_pieces.read_ranks(path))}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.found == library.encode_ordinary(text), row.doc_id
        assert bytes(row.back) == text.encode()
    none = docs.limit(0).select(ids.alias("found"))
    assert none.select(byte_pieces.decode_bytes(F.col("found"), path)).count() == 0


def test_words_that_merging_cannot_reach_keep_their_id(tmp_path):
    import base64

    pieces = [bytes([i]) for i in range(256)] + [b"abc", b"ab", b"bc"]
    path = tmp_path / "small.ranks"
    path.write_bytes(b"".join(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate([*pieces, b"xyz"])))
    codec = byte_pieces.ByteCodec(str(path))
    library = tiktoken.Encoding("test", pat_str=PATTERN, special_tokens={},
                                mergeable_ranks={p: i for i, p in enumerate([*pieces, b"xyz"])})
    for text in ("xyz", "abc", "xyzabc", " xyz", "abcbcab"):
        assert codec.encode([text])[0].tolist() == library.encode_ordinary(text)


def test_gaps_in_ranks_are_refused(tmp_path):
    path = tmp_path / "gap.ranks"
    path.write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="leave no rank out"):
        byte_pieces.read_ranks(str(path))
