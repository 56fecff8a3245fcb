"""Comments are traced to their posts as following parents one by one does."""

import random

from conftest import duck_rows, duck_with, spark_rows
from postlens.operators import threads


def plain_counts(posts, comments):
    first_post, first_comment = {}, {}
    for num, post, cluster in sorted(posts):
        first_post.setdefault(post, cluster)
    for num, comment, parent, _ in sorted(comments, key=lambda c: c[0]):
        first_comment.setdefault(comment, parent)
    out = {c: [0, 0, 0, set()] for _, _, c in posts}
    for _, _, c in posts:
        out[c][0] += 1
    for _, _, parent, author in comments:
        at, seen = parent, set()
        while at and at.startswith("t1_") and at not in seen:
            seen.add(at)
            at = first_comment.get(at[3:])
        if at and at.startswith("t3_") and at[3:] in first_post:
            row = out[first_post[at[3:]]]
            row[1] += 1
            row[2] += parent.startswith("t1_")
            row[3] |= {author} - {None}
    return sorted((c, p, n, r, len(a)) for c, (p, n, r, a) in out.items())


def test_deep_threads_circles_and_repeated_ids(spark):
    rng = random.Random(1)
    posts = [(i, f"p{i % 45}", rng.randint(-1, 6)) for i in range(50)] + [(99, "P1", 40)]
    # Threads made up for the test: one of 300 replies, a busy comment, unknown parents, circles.
    comments = [(i, f"c{i}", f"t1_c{i - 1}" if i else "t3_p3", f"a{i % 7}") for i in range(300)]
    comments += [(1000 + i, f"d{i}", rng.choice([f"t3_p{rng.randint(0, 60)}", f"t1_d{rng.randint(0, 400)}", "t1_c5", None]),
                  rng.choice([None, "[deleted]", "A", "a"])) for i in range(400)]
    comments += [(2000, "e0", "t1_e1", "x"), (2001, "e1", "t1_e0", "x"), (2002, "e2", "t1_e0", "x"), (2003, "e3", "t1_e3", "x"),
                 (2004, "c7", "t3_p9", "x"), (2005, "f", "t3_P1", "y"), (2006, "C1", "t1_C1x", "y"), (2007, None, "t1_c3", "z")]
    comments += [(n + 5000, *rest) for n, *rest in comments[100:130]]
    rng.shuffle(comments)
    found = threads.topic_discussion(
        spark.createDataFrame(posts, "num long, id string, cluster int"),
        spark.createDataFrame(comments, "num long, id string, parent_id string, author string"))
    assert sorted(tuple(r) for r in found.collect()) == plain_counts(posts, comments)


def test_counts_equal_sql(spark, sf01):
    clustered = spark.read.parquet(f"{sf01}/submissions.parquet").selectExpr("num", "id", "int(num % 9) AS cluster")
    comments = spark.read.parquet(f"{sf01}/comments.parquet")
    views = duck_with({"comments": f"{sf01}/comments.parquet", "clustered_posts": clustered.toPandas()})
    assert spark_rows(threads.topic_discussion(clustered, comments)) == duck_rows(views, threads.TOPIC_DISCUSSION_SQL)


def test_no_comments(spark):
    posts = spark.createDataFrame([(1, "a", 0)], "num long, id string, cluster int")
    none = spark.createDataFrame([], "num long, id string, parent_id string, author string")
    assert [tuple(r) for r in threads.topic_discussion(posts, none).collect()] == [(0, 1, 0, 0, 0)]
