"""Vectors learned from titles."""

import numpy as np
from pyspark.sql import functions as F

from postlens.operators import title_vectors as T


def test_held_out_titles_lie_near_their_vectors(spark, sf01):
    posts = spark.read.parquet(f"{sf01}/submissions.parquet").select("num", "title")
    vectors = spark.read.parquet(f"{sf01}/post_vectors.parquet")
    held_out = F.col("num") % 10 == 3
    model = T.learn_titles(posts.filter(~held_out), vectors)
    rows = (posts.filter(held_out & F.col("title").isNotNull()).join(T.distinct_vectors(vectors), "num")
            .select("embedding", T.title_vector(F.col("title"), model).alias("made")).collect())
    real, made = (np.array([r[c] for r in rows]) for c in ("embedding", "made"))
    assert np.allclose(np.linalg.norm(made, axis=1), 1, atol=1e-3)
    away = np.linalg.norm(made[:, None] - real[None], axis=2)
    farther = (away > np.diag(away)[:, None]).sum(axis=1) / (len(rows) - 1)
    assert farther.mean() > 0.7


def test_missing_vectors_are_added(spark):
    titles = spark.createDataFrame([(1, "red apple"), (2, "blue sea"), (3, "Red, red APPLE!"), (4, None), (5, ""), (6, "sea"),
                                    (7, "odd")], "num long, title string")
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (6, None), (7, [float("nan"), 1.0]),
                                     (9, [0.6, 0.8])], "num long, embedding array<float>")
    rows = T.complete_vectors(titles, vectors, steps=20, shrink=0.1).collect()
    got = {r.num: r.embedding for r in rows}
    assert len(rows) == len(got) and sorted(got) == [1, 2, 3, 5, 6, 7, 9]
    assert got[1] == [1.0, 0.0] and got[2] == [0.0, 1.0]
    assert got[3][0] > 0.95 and got[6][1] > 0.9
    assert np.allclose(got[5], [0.5 ** 0.5] * 2, atol=1e-6)


def test_nothing_to_learn_from(spark):
    titles = spark.createDataFrame([(1, "a")], "num long, title string")
    none = spark.createDataFrame([], "num long, embedding array<float>")
    assert T.learn_titles(titles, none) is None
    assert T.complete_vectors(titles, none).count() == 0
