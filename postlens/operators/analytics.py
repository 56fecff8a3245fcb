"""Topic analytics over clustered posts.

Every function takes a clustered-posts DataFrame: post columns (``num``, ``subreddit``,
``author``, ``created_utc``, ``title`` ...) plus an integer ``cluster`` where -1 is noise.
All per-topic analyses cover every topic at once; aggregations combine partial counts in
each task before shuffling, and ranks inside a topic never gather the topic in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import utc_day
from ..functions.text import contains_any
from .ranking import positions, rank_small, top_per_group
from .topics import TOP_TERMS_SQL, cluster_tfidf, terms_by_topic, top_terms

NOISE = -1


def _n(col: str = "posts"):
    return F.count(F.lit(1)).alias(col)


def topic_sizes(clustered: DataFrame, name: str = "posts") -> DataFrame:
    """Posts per topic, noise included."""
    return clustered.groupBy("cluster").agg(_n(name))


def keyword_clusters(clustered: DataFrame, keywords: Iterable[str], text_col: str = "title",
                     include_noise: bool = True) -> DataFrame:
    """Per topic, the posts whose text contains any keyword (case-sensitive substring,
    a post counted once), ranked by matches descending, then by topic."""
    rows = clustered.filter(contains_any(text_col, list(keywords)))
    if not include_noise:
        rows = rows.filter(F.col("cluster") != NOISE)
    counts = rows.groupBy("cluster").agg(_n("matches"))
    return rank_small(counts, [F.col("matches").desc(), F.col("cluster").asc()])


def best_keyword_cluster(clustered: DataFrame, keywords: Iterable[str],
                         text_col: str = "title") -> DataFrame:
    """The non-noise topic with most keyword matches (ties: smaller topic); no row if none."""
    ranked = keyword_clusters(clustered, keywords, text_col, include_noise=False)
    return ranked.filter(F.col("rank") == 1).select("cluster", "matches")


def _winner_posts(clustered: DataFrame, keywords: Iterable[str], text_col: str) -> DataFrame:
    winner = best_keyword_cluster(clustered, keywords, text_col).select("cluster")
    # ``winner`` has at most one row, so this join is a broadcast of one key.
    return clustered.join(F.broadcast(winner), "cluster", "inner")


def subreddit_clusters(clustered: DataFrame, subreddit: str) -> DataFrame:
    """How one community's posts spread over topics (exact name), largest topic first."""
    counts = (clustered.filter(F.col("subreddit") == F.lit(subreddit))
                       .groupBy("cluster").agg(_n()))
    return rank_small(counts, [F.col("posts").desc(), F.col("cluster").asc()])


def cluster_subreddits(clustered: DataFrame) -> DataFrame:
    """Posts per (topic, community), ranked inside each topic by posts, then name."""
    counts = clustered.groupBy("cluster", "subreddit").agg(_n())
    return positions(counts, ["cluster"],
                     [F.col("posts").desc(), F.col("subreddit").asc_nulls_last()], "rank") \
        .select("cluster", "subreddit", "posts", F.col("rank").cast("int"))


def best_cluster_subreddits(clustered: DataFrame, keywords: Iterable[str],
                            text_col: str = "title") -> DataFrame:
    """The communities of the best keyword topic's posts, most posts first."""
    counts = _winner_posts(clustered, keywords, text_col).groupBy("cluster", "subreddit").agg(_n())
    return positions(counts, [], [F.col("posts").desc(), F.col("subreddit").asc_nulls_last()],
                     "rank").select("cluster", "subreddit", "posts", F.col("rank").cast("int"))


def cluster_authors(clustered: DataFrame) -> DataFrame:
    """Posts per (topic, author), ``[deleted]`` and NULL kept, ranked inside each topic."""
    counts = clustered.groupBy("cluster", "author").agg(_n())
    return positions(counts, ["cluster"],
                     [F.col("posts").desc(), F.col("author").asc_nulls_last()], "rank") \
        .select("cluster", "author", "posts", F.col("rank").cast("int"))


def author_histogram(clustered: DataFrame, deleted: str = "[deleted]") -> DataFrame:
    """Per topic, how many real authors wrote exactly k posts in it."""
    per_author = (clustered.filter(F.col("author").isNotNull() & (F.col("author") != deleted))
                           .groupBy("cluster", "author").agg(_n("posts_per_author")))
    return per_author.groupBy("cluster", "posts_per_author").agg(_n("authors"))


def daily_activity(clustered: DataFrame, approximate: bool = False,
                   rsd: float = 0.01) -> DataFrame:
    """Per (topic, UTC day): posts, distinct authors and distinct communities.

    With ``approximate`` the distinct counts are HyperLogLog++ estimates (relative standard
    deviation ``rsd``), capped by the exact post count; they need no per-value shuffle.
    """
    rows = clustered.filter(F.col("created_utc").isNotNull()) \
                    .withColumn("day", utc_day("created_utc"))
    if approximate:
        agg = rows.groupBy("cluster", "day").agg(
            _n(), F.approx_count_distinct("author", rsd).alias("_a"),
            F.approx_count_distinct("subreddit", rsd).alias("_c"))
        return agg.select("cluster", "day", "posts",
                          F.least("_a", "posts").alias("authors"),
                          F.least("_c", "posts").alias("communities"))
    return rows.groupBy("cluster", "day").agg(
        _n(), F.count_distinct("author").alias("authors"),
        F.count_distinct("subreddit").alias("communities"))


def daily_activity_long(clustered: DataFrame) -> DataFrame:
    """``daily_activity`` in long form: one (cluster, day, type, count) row per measure."""
    wide = daily_activity(clustered).select(
        "cluster", "day", F.col("posts").alias("submissions"), "authors",
        F.col("communities").alias("unique subreddits"))
    return wide.unpivot(["cluster", "day"], ["submissions", "authors", "unique subreddits"],
                        "type", "count")


def keyword_cluster_daily_activity(clustered: DataFrame, keywords: Iterable[str],
                                   text_col: str = "title") -> DataFrame:
    """Daily activity of the best keyword topic, over all its posts."""
    return daily_activity(_winner_posts(clustered, keywords, text_col))


def cumulative_timeline(clustered: DataFrame) -> DataFrame:
    """Every post with its running count 1..n inside its topic, in (time, num) order;
    posts without a time come last."""
    rows = clustered.select("num", "cluster", "created_utc")
    return positions(rows, ["cluster"],
                     [F.col("created_utc").asc_nulls_last(), F.col("num").asc()], "count")


def top_subreddits_other(clustered: DataFrame, k: int = 40) -> DataFrame:
    """Each topic's ``k`` largest communities, then one ``Other`` row summing the rest.

    Posts without a community are not counted; a topic of such posts only has an ``Other`` row of 0.
    """
    counts = clustered.groupBy("cluster", "subreddit").agg(_n())
    named = F.col("subreddit").isNotNull()
    top = top_per_group(counts.filter(named), ["cluster"], [F.col("posts").desc(), F.col("subreddit").asc()], k)
    totals = counts.groupBy("cluster").agg(F.coalesce(F.sum(F.when(named, F.col("posts"))), F.lit(0)).alias("_all"),
                                           F.count("subreddit").alias("_communities"))
    shown = top.groupBy("cluster").agg(F.sum("posts").alias("_shown"))
    other = (totals.join(shown, "cluster", "left")
                   .select("cluster",
                           (F.least(F.col("_communities"), F.lit(k)) + 1).cast("int").alias("rank"),
                           F.lit("Other").alias("subreddit"),
                           (F.col("_all") - F.coalesce("_shown", F.lit(0))).alias("posts"),
                           F.lit(True).alias("is_other")))
    return (top.select("cluster", F.col("rank").cast("int"), "subreddit", "posts",
                       F.lit(False).alias("is_other"))
               .unionByName(other))


def cluster_size_ranks(clustered: DataFrame, after: int | None = None,
                       before: int | None = None) -> DataFrame:
    """Non-noise topics ranked 1..K by size; with bounds, only posts strictly between them."""
    rows = clustered.filter(F.col("cluster") != NOISE)
    if after is not None:
        rows = rows.filter(F.col("created_utc") > F.lit(after))
    if before is not None:
        rows = rows.filter(F.col("created_utc") < F.lit(before))
    totals = rows.groupBy("cluster").agg(_n("total"))
    return rank_small(totals, [F.col("total").desc(), F.col("cluster").asc()]) \
        .select("cluster", "total", F.col("rank").cast("int"))


def size_distribution(clustered: DataFrame, after: int, before: int) -> DataFrame:
    """Both rank-size tables: period ``all`` and period ``window`` (strictly between bounds)."""
    whole = cluster_size_ranks(clustered).withColumn("period", F.lit("all"))
    window = cluster_size_ranks(clustered, after, before).withColumn("period", F.lit("window"))
    return whole.unionByName(window).select("period", "rank", "cluster", "total")


def power_law_fit(ranks: DataFrame) -> DataFrame:
    """Least squares of ln(rank) on ln(total) over a rank-size table.

    slope and intercept as fitted (the exponent is the slope itself), r_squared, the
    number of topics and the slope's standard error (NULL under three topics).
    """
    x = F.log(F.col("total").cast("double"))
    y = F.log(F.col("rank").cast("double"))
    agg = ranks.agg(F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
                    F.regr_r2(y, x).alias("r_squared"), F.count(F.lit(1)).alias("clusters"),
                    F.regr_sxx(y, x).alias("_sxx"), F.regr_syy(y, x).alias("_syy"),
                    F.regr_sxy(y, x).alias("_sxy"))
    ssr = F.greatest(F.lit(0.0), F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"))
    stderr = F.when((F.col("clusters") >= 3) & (F.col("_sxx") > 0),
                    F.sqrt(ssr / (F.col("clusters") - 2) / F.col("_sxx")))
    return agg.select("slope", "intercept", "r_squared", "clusters",
                      stderr.alias("slope_stderr"))


def topic_report(clustered: DataFrame, keywords: Iterable[str],
                 stop_words: DataFrame | Sequence[str] | None = None, n_topics: int = 3,
                 n_terms: int = 50, text_col: str = "title") -> DataFrame:
    """The ``n_topics`` non-noise topics with most keyword matches, with size, top terms,
    the number of topics present and the noise size; all looked up by topic."""
    best = (keyword_clusters(clustered, keywords, text_col, include_noise=False)
            .filter(F.col("rank") <= n_topics))
    sizes = topic_sizes(clustered, "size")
    n_clusters = clustered.select(F.count_distinct("cluster")).scalar()
    noise = clustered.filter(F.col("cluster") == NOISE).select(F.count(F.lit(1))).scalar()
    chosen = best.select("cluster")
    # Document frequencies need every topic; only the chosen topics' terms are kept.
    terms = terms_by_topic(top_terms(cluster_tfidf(clustered, stop_words, text_col), n_terms)
                           .join(F.broadcast(chosen), "cluster"))
    return (best.join(sizes, "cluster", "left").join(terms, "cluster", "left")
                .select(F.col("rank").cast("int"), "cluster", "matches", "size",
                        n_clusters.alias("clusters"), noise.alias("noise_size"),
                        F.coalesce("terms", F.array().cast("array<string>")).alias("top_terms")))


# DuckDB SQL stating the same results over a view ``clustered_posts``; the tests compare
# the DataFrame jobs with it.  Keyword lists and names below are those of one study.
STUDY_KEYWORDS_SQL = ("(title LIKE '%protest%' OR title LIKE '%Protest%' OR title LIKE '%police%'"
                      " OR title LIKE '%rally%' OR title LIKE '%curfew%')")

TOPIC_SIZES_SQL = "SELECT cluster, count(*) AS posts FROM clustered_posts GROUP BY cluster"

KEYWORD_CLUSTERS_SQL = f"""
SELECT cluster, matches,
       CAST(row_number() OVER (ORDER BY matches DESC, cluster) AS INTEGER) AS rank
FROM (SELECT cluster, count(*) AS matches FROM clustered_posts
      WHERE {STUDY_KEYWORDS_SQL} GROUP BY cluster)
"""

BEST_KEYWORD_CLUSTER_SQL = f"""
SELECT cluster, count(*) AS matches FROM clustered_posts
WHERE {STUDY_KEYWORDS_SQL} AND cluster <> -1
GROUP BY cluster ORDER BY matches DESC, cluster LIMIT 1
"""

BEST_CLUSTER_SUBREDDITS_SQL = f"""
WITH w AS ({BEST_KEYWORD_CLUSTER_SQL}),
c AS (SELECT p.cluster, p.subreddit, count(*) AS posts
      FROM clustered_posts p JOIN w USING (cluster) GROUP BY p.cluster, p.subreddit)
SELECT cluster, subreddit, posts,
       CAST(row_number() OVER (ORDER BY posts DESC, subreddit ASC NULLS LAST) AS INTEGER) AS rank
FROM c
"""

KEYWORD_CLUSTER_DAILY_ACTIVITY_SQL = f"""
WITH w AS ({BEST_KEYWORD_CLUSTER_SQL})
SELECT p.cluster, CAST(to_timestamp(floor(created_utc / 86400) * 86400) AS DATE) AS day,
       count(*) AS posts, count(DISTINCT author) AS authors,
       count(DISTINCT subreddit) AS communities
FROM clustered_posts p JOIN w USING (cluster)
WHERE created_utc IS NOT NULL GROUP BY ALL
"""

FOCUS_SUBREDDIT_CLUSTERS_SQL = """
SELECT cluster, posts, CAST(row_number() OVER (ORDER BY posts DESC, cluster) AS INTEGER) AS rank
FROM (SELECT cluster, count(*) AS posts FROM clustered_posts
      WHERE subreddit = 'StreetVoices' GROUP BY cluster)
"""

CLUSTER_SUBREDDITS_SQL = """
SELECT cluster, subreddit, posts,
       CAST(row_number() OVER (PARTITION BY cluster ORDER BY posts DESC, subreddit ASC NULLS LAST)
            AS INTEGER) AS rank
FROM (SELECT cluster, subreddit, count(*) AS posts FROM clustered_posts GROUP BY cluster, subreddit)
"""

CLUSTER_AUTHORS_SQL = """
SELECT cluster, author, posts,
       CAST(row_number() OVER (PARTITION BY cluster ORDER BY posts DESC, author ASC NULLS LAST)
            AS INTEGER) AS rank
FROM (SELECT cluster, author, count(*) AS posts FROM clustered_posts GROUP BY cluster, author)
"""

AUTHOR_HISTOGRAM_SQL = """
SELECT cluster, posts_per_author, count(*) AS authors FROM (
  SELECT cluster, author, count(*) AS posts_per_author FROM clustered_posts
  WHERE author IS NOT NULL AND author <> '[deleted]' GROUP BY cluster, author)
GROUP BY cluster, posts_per_author
"""

DAILY_ACTIVITY_SQL = """
SELECT cluster, CAST(to_timestamp(floor(created_utc / 86400) * 86400) AS DATE) AS day,
       count(*) AS posts, count(DISTINCT author) AS authors,
       count(DISTINCT subreddit) AS communities
FROM clustered_posts WHERE created_utc IS NOT NULL GROUP BY ALL
"""

DAILY_ACTIVITY_LONG_SQL = f"""
WITH d AS ({DAILY_ACTIVITY_SQL})
SELECT cluster, day, 'submissions' AS type, posts AS count FROM d
UNION ALL SELECT cluster, day, 'authors', authors FROM d
UNION ALL SELECT cluster, day, 'unique subreddits', communities FROM d
"""

CUMULATIVE_TIMELINE_SQL = """
SELECT num, cluster, created_utc,
       row_number() OVER (PARTITION BY cluster ORDER BY created_utc ASC NULLS LAST, num) AS count
FROM clustered_posts
"""

TOP_SUBREDDITS_OTHER_SQL = """
WITH c AS (SELECT cluster, subreddit, count(*) AS posts FROM clustered_posts
           WHERE subreddit IS NOT NULL GROUP BY cluster, subreddit),
r AS (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY posts DESC, subreddit) AS rank FROM c)
SELECT cluster, CAST(rank AS INTEGER) AS rank, subreddit, posts, false AS is_other FROM r WHERE rank <= 40
UNION ALL
SELECT t.cluster, CAST(least(count(r.rank), 40) + 1 AS INTEGER), 'Other',
       CAST(coalesce(sum(r.posts) FILTER (WHERE r.rank > 40), 0) AS BIGINT), true
FROM (SELECT DISTINCT cluster FROM clustered_posts) t LEFT JOIN r ON r.cluster = t.cluster GROUP BY t.cluster
"""

CLUSTER_SIZE_RANKS_SQL = """
SELECT cluster, total, CAST(row_number() OVER (ORDER BY total DESC, cluster) AS INTEGER) AS rank
FROM (SELECT cluster, count(*) AS total FROM clustered_posts WHERE cluster <> -1 GROUP BY cluster)
"""

CLUSTER_SIZE_RANKS_WINDOW_SQL = """
SELECT cluster, total, CAST(row_number() OVER (ORDER BY total DESC, cluster) AS INTEGER) AS rank
FROM (SELECT cluster, count(*) AS total FROM clustered_posts
      WHERE cluster <> -1 AND created_utc > 1590425826 AND created_utc < 1592006399
      GROUP BY cluster)
"""

SIZE_DISTRIBUTION_SQL = f"""
SELECT 'all' AS period, rank, cluster, total FROM ({CLUSTER_SIZE_RANKS_SQL})
UNION ALL SELECT 'window', rank, cluster, total FROM ({CLUSTER_SIZE_RANKS_WINDOW_SQL})
"""

POWER_LAW_FIT_SQL = f"""
WITH r AS ({CLUSTER_SIZE_RANKS_SQL}),
xy AS (SELECT ln(total) AS x, ln(rank) AS y FROM r),
f AS (SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
             regr_r2(y, x) AS r_squared, count(*) AS clusters, regr_sxx(y, x) AS sxx,
             regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy FROM xy)
SELECT slope, intercept, r_squared, clusters,
       CASE WHEN clusters >= 3 AND sxx > 0
            THEN sqrt(greatest(0, syy - sxy * sxy / sxx) / (clusters - 2) / sxx) END AS slope_stderr
FROM f
"""

TOPIC_REPORT_SQL = f"""
WITH k AS (SELECT * FROM ({KEYWORD_CLUSTERS_SQL.replace("WHERE", "WHERE cluster <> -1 AND")})
           WHERE rank <= 3),
t AS ({TOP_TERMS_SQL})
SELECT k.rank, k.cluster, k.matches,
       (SELECT count(*) FROM clustered_posts p WHERE p.cluster = k.cluster) AS size,
       (SELECT count(DISTINCT cluster) FROM clustered_posts) AS clusters,
       (SELECT count(*) FROM clustered_posts WHERE cluster = -1) AS noise_size,
       coalesce((SELECT list(term ORDER BY t.rank) FROM t WHERE t.cluster = k.cluster), [])
         AS top_terms
FROM k
"""
