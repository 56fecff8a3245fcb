import os
import random
import zlib

import numpy as np
import pytest
from postlens.llm import id_files, packing, pieces, token_counts
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

FOLDER = os.environ.get("TOKENIZER_DIR", "")
WORD_FILE, BYTE_FILE, PIECE_FILE = (os.path.join(FOLDER, n) for n in
                                    ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))
#: Made up for the test: odd white space, contractions, special strings, rare scripts, long runs.
TEXTS = [None, "", " ", "a", "The cat's 'sat, they've 're-done!", "  x\n\n y\t z   ", "12ab 3 ½ <|endoftext|>x",
         "ÉX ñ　k \xa0\x85 ΑΣ İ", "\U0001F600 hi!!  ..", "a" * 3000, "ha" * 700 + "!" * 50, "new Ɤ letter",
         "end\n  two   three", "same text", "same text", "word " * 4000]


def noise(count, letters, most):
    rng = random.Random(5)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, most))) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = TEXTS + noise(300, "  's tdmrevl\n\t1.!éÉTHE-=", 60) + noise(50, "abehtinoing", 300)
    rows = [(i, t, i * 7 % 5, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, length int, piece string").repartition(5)


def texts_of(df):
    return {r.doc_id: r.text or "" for r in df.collect()}


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(WORD_FILE)
    got = {r.doc_id: r.n for r in docs.select("doc_id", token_counts.token_count(F.col("text"), WORD_FILE)
                                              .alias("n")).collect()}
    assert got == {k: len(library.encode(t, add_special_tokens=False).ids) for k, t in texts_of(docs).items()}


def test_pieces_equal_the_library_and_decode_back(docs):
    library = SentencePieceProcessor(model_file=PIECE_FILE)
    ids = docs.select("doc_id", "text", pieces.piece_ids(F.col("text"), PIECE_FILE).alias("ids"))
    rows = ids.select("*", pieces.piece_text(F.col("ids"), PIECE_FILE).alias("back")).collect()
    for r in rows:
        assert r.ids == library.encode(r.text or "")
        assert r.back == (r.text or "")


def test_id_shards_round_trip(spark, docs, scratch):
    path = f"{scratch}/ids"
    both = docs.select("doc_id", "text").union(docs.select(F.lit(None).cast("long"), "text").limit(2)) \
        .union(docs.filter("doc_id = 4").select("doc_id", F.lit("a second row of this key")))
    id_files.write_id_shards(both, path, BYTE_FILE, end_id=0)
    library = Tokenizer.from_file(BYTE_FILE)
    want = {k: [*library.encode(t, add_special_tokens=False).ids, 0] for k, t in texts_of(docs).items()}
    got = id_files.document_digests(spark, path).collect()
    assert len(got) == len(want) + 3
    spans = sorted((r.start, r.n_tokens) for r in got)
    assert [s for s, _ in spans] == [0, *np.cumsum([n for _, n in spans])[:-1]]
    keyed = sorted((r for r in got if r.key is not None), key=lambda r: r.start)
    assert [r.key for r in keyed] == sorted([*want, 4])
    for r in keyed:
        if r.key != 4:
            assert r.ids_crc32 == zlib.crc32(np.array(want[r.key], "<u4").tobytes())
    found = id_files.read_ids(spark, path, [7, 4, 10, 10**12]).collect()
    assert sorted(r.key for r in found) == [4, 4, 7, 10]
    assert all(r.ids == want[r.key] for r in found if r.key != 4)


def test_empty_tables(spark, docs, scratch):
    none = docs.limit(0)
    id_files.write_id_shards(none, f"{scratch}/none", BYTE_FILE, end_id=0)
    assert id_files.document_digests(spark, f"{scratch}/none").count() == 0
    assert packing.pack_documents(spark, none, BYTE_FILE).count() == 0
    assert none.select(token_counts.token_count(F.col("text"), WORD_FILE)).count() == 0


def test_packing_keeps_every_token_and_wastes_little(spark, docs):
    capacity = 64
    rows = packing.pack_documents(spark, docs, BYTE_FILE, capacity, keep_ids=True).collect()
    library = Tokenizer.from_file(BYTE_FILE)
    sequences, documents = {}, {}
    for r in rows:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append((r.piece, r.start, r.ids))
    for key, text in texts_of(docs).items():
        parts = sorted(documents[key])
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert [i for p in parts for i in p[2]] == ids
        assert [p[0] for p in parts] == list(range(-(-len(ids) // capacity)))
        assert all(len(p[2]) == capacity for p in parts[1:])
    for places in sequences.values():
        ends = [o + n for o, n in sorted(places)]
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity
    total = sum(r.length for r in rows)
    assert len(sequences) <= 1.02 * total / capacity + 1


def test_plan_equals_plain_best_fit_decreasing():
    rng = random.Random(3)
    for capacity in (10, 64):
        lengths = [rng.randint(1, capacity) for _ in range(500)]
        room = []
        for length in sorted(lengths, reverse=True):
            fits = [i for i, r in enumerate(room) if r >= length]
            if fits:
                room[min(fits, key=room.__getitem__)] -= length
            else:
                room.append(capacity - length)
        counts = {n: lengths.count(n) for n in set(lengths)}
        plan = packing.plan_packing(counts, capacity)
        used = set()
        for length, count in counts.items():
            own = plan[plan[:, 0] == length]
            for rank in range(count):
                row = own[np.searchsorted(own[:, 1], rank, side="right") - 1]
                used.add(row[2] + rank - row[1])
        assert len(used) == len(room)
