"""The period in which a topic stood out most from all topics together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import utc_day
from ..session import ensure_importable
from .analytics import NOISE


def _strongest_period(posts: np.ndarray, everyone: np.ndarray, days: np.ndarray) -> tuple[int, int, int, float, float] | None:
    """First and last index, posts, expected posts and excess; None if the topic never stands out."""
    own, site = (np.concatenate([[0], np.cumsum(x)]) for x in (posts, everyone))
    total, best = own[-1], None
    for first in range(len(days)):
        inside = own[first + 1:] - own[first]
        expected = total * (site[first + 1:] - site[first]) / site[-1]
        counts = np.flatnonzero(inside > expected)
        if not len(counts):
            continue
        inside, expected, outside = inside[counts], expected[counts], total - inside[counts]
        excess = inside * np.log(inside / expected)
        some = outside > 0
        excess[some] += outside[some] * np.log(outside[some] / (total - expected[some]))
        at = int(np.argmax(excess))  # the first, and so the shortest, of equals
        last = first + int(counts[at])
        rank = (excess[at], days[first] - days[last])
        if best is None or rank > best[0]:
            best = rank, (first, last, int(inside[at]), float(expected[at]), float(excess[at]))
    return best and best[1]


def burst_periods(clustered: DataFrame) -> DataFrame:
    """For every topic, the days between which it had most posts beyond its usual share.

    ``expected`` is what the topic would have in the period at its share of all clustered posts, noise
    included.  ``excess`` is the log-likelihood gain of a separate rate inside the period, as in a scan
    statistic.  Of equal periods the shortest, then the earliest counts.  Posts without a time are
    left out; a topic that never stands out has nulls.
    """
    ensure_importable(clustered.sparkSession)
    daily = (clustered.filter(F.col("created_utc").isNotNull())
             .groupBy("cluster", F.datediff(utc_day("created_utc"), F.lit("1970-01-01").cast("date")).alias("day"))
             .agg(F.count(F.lit(1)).alias("posts")))
    # One row per day: this grows with the calendar, not with the posts.
    site = daily.groupBy("day").agg(F.sum("posts").alias("posts")).orderBy("day").toPandas()
    days, everyone = site["day"].to_numpy(np.int64), site["posts"].to_numpy(np.int64)

    def strongest(topic: pd.DataFrame) -> pd.DataFrame:
        posts = np.zeros(len(days), np.int64)
        posts[np.searchsorted(days, topic["day"])] = topic["posts"]
        found = _strongest_period(posts, everyone, days)
        first, last, *rest = found or (None,) * 5
        row = [topic["cluster"].iloc[0], *(None if i is None else int(days[i]) for i in (first, last)), *rest]
        return pd.DataFrame([row], columns=["cluster", "first", "last", "posts", "expected", "excess"], dtype=object)

    found = daily.filter(F.col("cluster") != NOISE).groupBy("cluster").applyInPandas(
        strongest, "cluster int, first int, last int, posts bigint, expected double, excess double")
    return found.select("cluster", F.date_from_unix_date("first").alias("first_day"),
                        F.date_from_unix_date("last").alias("last_day"), "posts", "expected", "excess")


BURST_PERIODS_SQL = """
WITH daily AS (
  SELECT cluster, CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS posts
  FROM clustered_posts WHERE created_utc IS NOT NULL GROUP BY ALL),
days AS (SELECT day, sum(posts) AS posts FROM daily GROUP BY day),
topics AS (SELECT cluster, sum(posts) AS total FROM daily WHERE cluster <> -1 GROUP BY cluster),
spans AS (
  SELECT a.day AS first_day, b.day AS last_day, sum(d.posts) AS everyone
  FROM days a JOIN days b ON a.day <= b.day JOIN days d ON d.day BETWEEN a.day AND b.day GROUP BY ALL),
periods AS (
  SELECT t.cluster, first_day, last_day, total, sum(d.posts) AS posts,
         total * everyone / (SELECT sum(posts) FROM days) AS expected
  FROM topics t CROSS JOIN spans s JOIN daily d ON d.cluster = t.cluster AND d.day BETWEEN first_day AND last_day
  GROUP BY t.cluster, first_day, last_day, total, everyone),
scored AS (
  SELECT *, posts * ln(posts / expected) +
            CASE WHEN posts = total THEN 0 ELSE (total - posts) * ln((total - posts) / (total - expected)) END AS excess
  FROM periods WHERE posts > expected),
best AS (
  SELECT * FROM scored
  QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY excess DESC, last_day - first_day, first_day) = 1)
SELECT cluster, first_day, last_day, CAST(posts AS BIGINT) AS posts, expected, excess
FROM topics LEFT JOIN best USING (cluster)
"""
