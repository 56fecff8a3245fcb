"""Vector store, quantization and PCA."""

import numpy as np
import pytest

from conftest import duck_rows, duck_with, spark_rows
from postlens.operators import selection, vectors


@pytest.fixture(scope="module")
def stored(spark, sf01):
    return spark.read.parquet(f"{sf01}/post_vectors.parquet")


@pytest.mark.parametrize("precision,sql", [
    ("int8", vectors.QUANTIZE_INT8_SQL), ("uint8", vectors.QUANTIZE_UINT8_SQL),
    ("ubinary", vectors.QUANTIZE_UBINARY_SQL), ("binary", vectors.QUANTIZE_BINARY_SQL)])
def test_quantize_matches_sql(stored, sf01, precision, sql):
    con = duck_with({"post_vectors": f"{sf01}/post_vectors.parquet"})
    assert spark_rows(vectors.quantize(stored, precision)) == duck_rows(con, sql)


def test_quantize_worked_example(spark):
    df = spark.createDataFrame([(1, [0.0]), (2, [100.5]), (3, [255.0])], "num long, embedding array<float>")
    i8 = {r.num: r.codes[0] for r in vectors.quantize(df, "int8").collect()}
    u8 = {r.num: r.codes[0] for r in vectors.quantize(df, "uint8").collect()}
    assert i8 == {1: -128, 2: -27, 3: 127}
    assert u8 == {1: 0, 2: 100, 3: 255}


def test_store_round_trip(spark, stored, scratch):
    vectors.write_vector_store(stored, f"{scratch}/store")
    back = vectors.read_vector_store(spark, f"{scratch}/store")
    assert spark_rows(back) == spark_rows(stored.dropDuplicates(["num"]))


def test_vectors_for_ids(spark, sf01, stored):
    posts = spark.read.parquet(f"{sf01}/submissions.parquet")
    got = selection.vectors_for_ids(stored, selection.ids_by_engagement(posts))
    con = duck_with({"post_vectors": f"{sf01}/post_vectors.parquet",
                     "submissions": f"{sf01}/submissions.parquet"})
    assert spark_rows(got) == duck_rows(con, selection.ENGAGED_POST_VECTORS_SQL)
