"""Tracing comments to the post they were written under, through any number of replies.

A comment names its parent, a post (``t3_`` and its id) or another comment (``t1_`` and its
id).  Every comment keeps a pointer up its thread.  In each round it takes over the pointer of
the comment it points to, so the distance doubles and deep threads need few rounds.  Comments
in a circle never arrive: once a round settles no more comments, all others are in circles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

POST, COMMENT = "t3_", "t1_"
#: Keys with more than this share of the rows are looked up in a table of their own.
HOT_SHARE = 1000


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` to a table with unique keys, however often a key occurs in ``rows``.

    There are at most ``HOT_SHARE`` keys with more than that share of all rows.  Their entries are
    broadcast, so those rows stay where they are and no task gathers a hot key.
    """
    total = rows.count()
    hot = stored(rows.filter(F.col(key).isNotNull()).groupBy(key).count()
                 .filter(F.col("count") * HOT_SHARE > total).select(key))
    added = [F.lit(None).cast(field.dataType).alias(field.name) for field in table.schema if field.name != key]
    found = rows.join(F.broadcast(hot.join(table, key, "left")), key)
    rest = rows.filter(F.col(key).isNotNull()).join(F.broadcast(hot), key, "left_anti").join(table, key, "left")
    return found.unionByName(rest).unionByName(rows.filter(F.col(key).isNull()).select("*", *added))


def _points_to(kind: str, pointer: str) -> Column:
    """The id that a pointer names, null where it names something else."""
    return F.when(F.col(pointer).startswith(kind), F.substring(pointer, len(kind) + 1, 1 << 30))


def thread_tops(comments: DataFrame) -> DataFrame:
    """(id, top): the parent name above the first comment of every comment's thread.

    ``top`` names a post or something that is no comment of the table; it is null for comments
    without parent and for those that only lead into a circle.  Of rows that share an ``id``, the
    one with the smallest ``num`` counts.
    """
    state = stored(comments.filter("id IS NOT NULL").groupBy("id")
                   .agg(F.min(F.struct("num", "parent_id")).alias("first"))
                   .select("id", F.col("first.parent_id").alias("top"), F.lit(True).alias("open")))
    waiting = -1
    while True:
        still = state.filter("open").count()
        if still in (0, waiting):
            break
        waiting = still
        above = state.select(F.col("id").alias("next"), F.col("top").alias("further"), F.col("open").alias("still_open"),
                             F.lit(True).alias("known"))
        moved = look_up(state.filter("open").withColumn("next", _points_to(COMMENT, "top")), above, "next")
        state = stored(state.filter("NOT open").unionByName(moved.select(
            "id", F.when(F.col("known"), F.col("further")).otherwise(F.col("top")).alias("top"),
            F.coalesce("still_open", F.lit(False)).alias("open"))))
    return state.select("id", F.when(~F.col("open"), F.col("top")).alias("top"))


def topic_discussion(clustered: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts, comments, replies to comments and distinct authors of comments for every topic.

    ``clustered`` has the columns ``num, id, cluster``.  Comments count for the topic of the post
    that their thread leads to; those that lead to no post are left out.  Every row counts, also
    when a comment was loaded twice.  Topics without comments have zeros.
    """
    posts = clustered.filter("id IS NOT NULL").groupBy("id").agg(F.min(F.struct("num", "cluster")).alias("first")).select(
        F.col("id").alias("post"), F.col("first.cluster").alias("cluster"))
    rows = comments.select("author", "parent_id", _points_to(COMMENT, "parent_id").alias("parent"))
    traced = stored(look_up(rows, thread_tops(comments).withColumnRenamed("id", "parent"), "parent")
                    .withColumn("top", F.when(F.col("parent").isNull(), F.col("parent_id")).otherwise(F.col("top")))
                    .select("author", F.col("parent").isNotNull().alias("reply"), _points_to(POST, "top").alias("post")))
    counts = (look_up(traced.filter("post IS NOT NULL"), posts, "post").filter("cluster IS NOT NULL").groupBy("cluster")
              .agg(F.count("*").alias("comments"), F.count_if("reply").alias("replies"),
                   F.countDistinct("author").alias("authors")))
    sizes = clustered.groupBy("cluster").agg(F.count("*").alias("posts"))
    zero = F.lit(0).cast("long")
    return sizes.join(counts, "cluster", "left").select(
        "cluster", "posts", *(F.coalesce(c, zero).alias(c) for c in ("comments", "replies", "authors")))


# DuckDB SQL stating the same over views ``clustered_posts`` and ``comments``.
TOPIC_DISCUSSION_SQL = """
WITH RECURSIVE post AS (SELECT id, arg_min(cluster, num) AS cluster FROM clustered_posts GROUP BY id),
named AS (SELECT id, first(parent_id ORDER BY num) AS parent_id FROM comments GROUP BY id),
reached AS (
  SELECT n.id, p.cluster FROM named n JOIN post p ON n.parent_id = 't3_' || p.id
  UNION ALL
  SELECT n.id, r.cluster FROM named n JOIN reached r ON n.parent_id = 't1_' || r.id),
counted AS (
  SELECT c.author, p.cluster, 0 AS reply FROM comments c JOIN post p ON c.parent_id = 't3_' || p.id
  UNION ALL
  SELECT c.author, r.cluster, 1 FROM comments c JOIN reached r ON c.parent_id = 't1_' || r.id)
SELECT s.cluster, s.posts, coalesce(c.comments, 0) AS comments, coalesce(c.replies, 0) AS replies,
       coalesce(c.authors, 0) AS authors
FROM (SELECT cluster, count(*) AS posts FROM clustered_posts GROUP BY cluster) s
LEFT JOIN (SELECT cluster, count(*) AS comments, sum(reply)::BIGINT AS replies, count(DISTINCT author) AS authors
           FROM counted GROUP BY cluster) c ON s.cluster = c.cluster
"""
