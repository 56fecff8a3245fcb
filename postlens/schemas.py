"""Declared schemas of the post tables, vector stores and dump-line tables."""

from __future__ import annotations

from pyspark.sql import types as T

SUBMISSION_COLUMNS = ["num", "subreddit", "score", "author", "created_utc", "title", "id",
                      "num_comments", "upvote_ratio"]
COMMENT_COLUMNS = ["num", "score", "subreddit", "author", "created_utc", "title", "id",
                   "parent_id"]

SUBMISSIONS = T.StructType([
    T.StructField("num", T.LongType(), False),
    T.StructField("subreddit", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("author", T.StringType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("num_comments", T.IntegerType()),
    T.StructField("upvote_ratio", T.DoubleType()),
])

COMMENTS = T.StructType([
    T.StructField("num", T.LongType(), False),
    T.StructField("score", T.IntegerType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
])

DUMP_LINES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

VECTORS = T.StructType([
    T.StructField("num", T.LongType(), False),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

COORDINATES = T.StructType([
    T.StructField("num", T.LongType(), False),
    T.StructField("coords", T.ArrayType(T.FloatType())),
])

# Post kinds: the table schema and the JSON key that holds the text of each kind.
KINDS = {
    "submissions": {"schema": SUBMISSIONS, "text_key": "title"},
    "comments": {"schema": COMMENTS, "text_key": "body"},
}
