"""Periods in which topics stand out."""

import pandas as pd

from conftest import duck_rows, duck_with, spark_rows
from postlens.operators.bursts import BURST_PERIODS_SQL, burst_periods

DAY = 86400


def test_periods_match_sql(spark):
    # Posts made up for the test: topic 0 peaks on days 5 and 6, topic 1 is even, topic 2 has two
    # equal peaks, and days 8 to 11 have no posts.
    posts = [(0, d, 9 if d in (5, 6) else 1) for d in range(8)] + [(1, d, 3) for d in (*range(8), 12)]
    posts += [(2, 0, 4), (2, 7, 4), (-1, 3, 5), (-1, 12, 2)]
    rows = [(cluster, day * DAY + i) for cluster, day, n in posts for i in range(n)] + [(1, None), (4, None)]
    got = burst_periods(spark.createDataFrame(rows, "cluster int, created_utc long"))
    con = duck_with({"clustered_posts": pd.DataFrame(rows, columns=["cluster", "created_utc"]).astype("Int64")})
    assert spark_rows(got) == duck_rows(con, BURST_PERIODS_SQL)


def test_topic_that_never_stands_out(spark):
    rows = burst_periods(spark.createDataFrame([(0, 5), (0, DAY)], "cluster int, created_utc long")).collect()
    assert [tuple(r) for r in rows] == [(0, None, None, None, None, None)]
