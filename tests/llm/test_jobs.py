"""The jobs over stored tables, and the pipeline from documents to packed sequences."""

import corpus_pipeline
import pytest
from postlens.llm import queries
from pyspark.sql import functions as F

COLUMNS = {
    "count_tokens": "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    "judge_quality": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                     "n_repeat_words bigint, base_failed boolean, kept boolean",
    "store_token_ids": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "score_toxicity": "doc_id bigint, held_out boolean, score double, predicted int",
    "encode_bytes": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
}


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    """The smallest tables, with odd documents added for the test: null, empty, blank, and copies of one text."""
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    top = docs.agg(F.max("doc_id")).first()[0]
    text = docs.filter(F.length("text") > 500).orderBy("doc_id").first().text
    odd = spark.createDataFrame([(top + i, t) for i, t in enumerate([None, "", " \n\t ", text, text + " End."], 1)],
                                "doc_id bigint, text string")
    docs.unionByName(odd, allowMissingColumns=True).write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("name", COLUMNS)
def test_one_row_for_every_document(spark, folder, name):
    rows = getattr(queries, name)(spark, folder)
    want = COLUMNS[name].split(", ")
    assert [f"{column} {kind}" for column, kind in rows.dtypes][:len(want)] == want
    rows = rows.collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    for r in rows:
        assert all(r[c.split()[0]] is not None for c in want)
        if name == "count_tokens":
            assert r.n_bytes == len((docs[r.doc_id] or "").encode()) and r.over_limit == (r.n_tokens > 2048)
        if name == "score_toxicity":
            assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
        if name == "judge_quality":
            assert not (r.base_failed and r.kept)


def test_pipeline_keeps_and_packs(spark, folder, tmp_path):
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{i}")
        kept = spark.read.parquet(f"{tmp_path}/{i}")
        if name != "packing":
            assert kept.dtypes == first.dtypes
            assert kept.join(docs, "doc_id", "left_anti").count() == 0
            assert 0 < kept.count() == kept.select("doc_id").distinct().count()
            docs = kept
    texts = [r.text for r in docs.collect()]
    assert all(t and t.strip() for t in texts) and len(set(texts)) == len(texts)
    pieces = kept.collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in docs.select("doc_id").collect()}
    used = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 1024
