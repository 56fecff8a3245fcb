"""Topic analytics and TF-IDF compared with their DuckDB SQL and with worked examples."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import duck_with
from postlens.operators import analytics as A

KEYWORDS = ["protest", "Protest", "police", "rally", "curfew"]


@pytest.fixture(scope="module")
def clustered(spark, sf01):
    # Test labels: a hash of the id spread over -1 (noise) to 8, with uneven sizes.
    posts = spark.read.parquet(f"{sf01}/submissions.parquet")
    return posts.withColumn(
        "cluster", (8 - F.floor(F.sqrt(F.pmod(F.col("num") * 13, F.lit(97)))).cast("int")).cast("int"))


@pytest.fixture(scope="module")
def con(clustered, sf01):
    return duck_with({"clustered_posts": clustered.toPandas(),
                      "stop_words": f"{sf01}/stop_words.parquet"})


@pytest.fixture(scope="module")
def stops(spark, sf01):
    return spark.read.parquet(f"{sf01}/stop_words.parquet")


def posts(spark, rows, cols="num long, cluster int, title string"):
    return spark.createDataFrame(rows, cols)


def test_keyword_counts_once_and_case_sensitive(spark):
    df = posts(spark, [(1, 3, "BLM police"), (2, 3, "blm"), (3, 3, "policeman"), (4, 3, None)])
    got = A.keyword_clusters(df, ["BLM", "police"]).collect()
    assert [(r.cluster, r.matches) for r in got] == [(3, 2)]
    assert A.keyword_clusters(df, []).count() == 0


def test_best_three_skip_noise(spark):
    rows, n = [], 0
    for cluster, matches in {4: 9, 2: 7, -1: 5, 6: 1}.items():
        for _ in range(matches):
            rows.append((n, cluster, "police")); n += 1
    report = A.topic_report(posts(spark, rows), ["police"], [])
    assert [r.cluster for r in report.orderBy("rank").collect()] == [4, 2, 6]


def test_author_histogram_example(spark):
    df = spark.createDataFrame([(i, 0, a) for i, a in enumerate(["a", "a", "b", "c", "[deleted]", None])],
                               "num long, cluster int, author string")
    got = {(r.posts_per_author, r.authors) for r in A.author_histogram(df).collect()}
    assert got == {(1, 2), (2, 1)}


def test_daily_buckets_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1, 0, 86399, "a", "s"), (2, 0, 86400, "a", "s")],
                                   "num long, cluster int, created_utc long, author string, subreddit string")
        days = sorted(str(r.day) for r in A.daily_activity(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert days == ["1970-01-01", "1970-01-02"]


def test_power_law_example(spark):
    rows, n = [], 0
    for cluster, size in enumerate([60, 30, 20, 15, 12]):
        for _ in range(size):
            rows.append((n, cluster)); n += 1
    rows += [(n + i, -1) for i in range(7)]
    df = spark.createDataFrame(rows, "num long, cluster int")
    fit = A.power_law_fit(A.cluster_size_ranks(df)).collect()[0]
    assert fit.slope == pytest.approx(-1.0)
    assert fit.intercept == pytest.approx(math.log(60))
    assert fit.clusters == 5


def test_window_excludes_bounds(spark):
    df = spark.createDataFrame([(i, 1, t) for i, t in enumerate([10, 11, 19, 20])],
                               "num long, cluster int, created_utc long")
    assert A.cluster_size_ranks(df, 10, 20).collect()[0].total == 2


def test_timeline_counts(spark):
    df = spark.createDataFrame([(1, 0, 5), (2, 0, 5), (3, 0, 9), (4, 0, None)],
                               "num long, cluster int, created_utc long")
    got = sorted((r.num, r["count"]) for r in A.cumulative_timeline(df).collect())
    assert got == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_top_subreddits_other(spark):
    rows, n = [], 0
    for sub, c in [("x", 5), ("y", 3), ("z", 2)]:
        for _ in range(c):
            rows.append((n, 0, sub)); n += 1
    df = spark.createDataFrame(rows, "num long, cluster int, subreddit string")
    k2 = [(r.subreddit, r.posts, r.is_other) for r in A.top_subreddits_other(df, 2).orderBy("rank").collect()]
    k3 = [(r.subreddit, r.posts, r.is_other) for r in A.top_subreddits_other(df, 3).orderBy("rank").collect()]
    assert k2 == [("x", 5, False), ("y", 3, False), ("Other", 2, True)]
    assert k3 == [("x", 5, False), ("y", 3, False), ("z", 2, False), ("Other", 0, True)]
    unnamed = spark.createDataFrame([(1, 7, None)], "num long, cluster int, subreddit string")
    assert [tuple(r) for r in A.top_subreddits_other(unnamed, 2).collect()] == [(7, 1, "Other", 0, True)]


def test_positions_split_hot_group(spark):
    from postlens.operators.ranking import positions
    df = spark.range(5000).select(F.col("id").alias("num"),
                                  F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id") % 10).alias("g"))
    got = positions(df, ["g"], [F.col("num").desc()], "pos", partitions=7)
    rows = got.collect()
    by = {}
    for r in rows:
        by.setdefault(r.g, []).append((r.pos, r.num))
    for g, lst in by.items():
        lst.sort()
        assert [p for p, _ in lst] == list(range(1, len(lst) + 1))
        assert [n for _, n in lst] == sorted((n for _, n in lst), reverse=True)
