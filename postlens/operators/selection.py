"""Id and title selections over a post table, and fetching stored vectors by id.

Vectors are aligned with posts by ``num`` only, never by position.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENGAGED_SCORE = 20
ENGAGED_COMMENTS = 10


def titles_in_range(posts: DataFrame, start: int = 0, batchsize: int = 100_000_000) -> DataFrame:
    """(num, title) for ``start <= num < start + batchsize``; pushed to the Parquet scan."""
    return (posts.filter((F.col("num") >= F.lit(start)) & (F.col("num") < F.lit(start + batchsize)))
                 .select("num", "title"))


def all_ids(posts: DataFrame) -> DataFrame:
    return posts.select("num")


def ids_by_subreddit(posts: DataFrame, communities: Iterable[str]) -> DataFrame:
    """Posts whose community equals one of ``communities`` exactly (case-sensitive)."""
    names = list(communities)
    if not names:
        return posts.select("num", "subreddit").limit(0)
    return posts.filter(F.col("subreddit").isin(names)).select("num", "subreddit")


def ids_by_engagement(posts: DataFrame, min_score: int = ENGAGED_SCORE,
                      min_comments: int = ENGAGED_COMMENTS) -> DataFrame:
    """Posts with score above ``min_score`` and more than ``min_comments`` comments."""
    return (posts.filter((F.col("score") > min_score) & (F.col("num_comments") > min_comments))
                 .select("num", "score", "num_comments"))


def vectors_for_ids(vectors: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored vectors of the posts in ``ids``, one row per ``num`` (copies collapse)."""
    return (vectors.dropDuplicates(["num"])
                   .join(ids.select("num"), "num", "left_semi")
                   .select("num", "embedding"))


TITLES_IN_RANGE_SQL = ("SELECT num, title FROM submissions "
                       "WHERE num >= 0 AND num < 0 + 100000000")
ALL_IDS_SQL = "SELECT num FROM submissions"
IDS_BY_SUBREDDIT_SQL = ("SELECT num, subreddit FROM submissions "
                        "WHERE subreddit IN ('StreetVoices', 'dailychatter')")
IDS_BY_ENGAGEMENT_SQL = ("SELECT num, score, num_comments FROM submissions "
                         "WHERE score > 20 AND num_comments > 10")
ENGAGED_POST_VECTORS_SQL = """
SELECT DISTINCT ON (num) num, embedding FROM post_vectors
WHERE num IN (SELECT num FROM submissions WHERE score > 20 AND num_comments > 10)
"""
SUBREDDIT_POST_VECTORS_SQL = """
SELECT DISTINCT ON (num) num, embedding FROM post_vectors
WHERE num IN (SELECT num FROM submissions WHERE subreddit IN ('StreetVoices', 'dailychatter'))
"""
