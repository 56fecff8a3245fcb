"""Jobs over a folder of tables stored as ``<folder>/<name>.parquet``.

Each job takes (spark, tables_dir), reads the tables it needs, and returns a DataFrame;
jobs that write a store put it under the session's shared checkpoint folder unless an
output path is given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import hdbscan, neighbors, pca, selection, title_vectors, umap, vectors
from ..schemas import KINDS
from ..session import shared_path
from ..sources.versioned import read_journal, read_versioned

STUDY_COMMUNITIES = ["StreetVoices", "dailychatter"]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder, with the rows of all loads if dumps were loaded into it."""
    path = f"{tables_dir}/{name}.parquet"
    if name in KINDS and not read_journal(spark, path).isEmpty():
        return read_versioned(spark, path, KINDS[name]["schema"])
    return spark.read.parquet(path)


def _out(spark: SparkSession, name: str, out: str | None) -> str:
    return out or shared_path(spark, "postlens-out", f"{name}-{uuid.uuid4().hex}")


def titles_in_range(spark: SparkSession, tables_dir: str, start: int = 0,
                    batchsize: int = 100_000_000) -> DataFrame:
    return selection.titles_in_range(table(spark, tables_dir, "submissions"), start, batchsize)


def all_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.all_ids(table(spark, tables_dir, "submissions"))


def ids_by_subreddit(spark: SparkSession, tables_dir: str,
                     communities=tuple(STUDY_COMMUNITIES)) -> DataFrame:
    return selection.ids_by_subreddit(table(spark, tables_dir, "submissions"), communities)


def ids_by_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.ids_by_engagement(table(spark, tables_dir, "submissions"))


def engaged_post_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = selection.ids_by_engagement(table(spark, tables_dir, "submissions"))
    return selection.vectors_for_ids(table(spark, tables_dir, "post_vectors"), ids)


def subreddit_post_vectors(spark: SparkSession, tables_dir: str,
                           communities=tuple(STUDY_COMMUNITIES)) -> DataFrame:
    ids = selection.ids_by_subreddit(table(spark, tables_dir, "submissions"), communities)
    return selection.vectors_for_ids(table(spark, tables_dir, "post_vectors"), ids)


def store_vectors(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    path = _out(spark, "vector-store", out)
    vectors.write_vector_store(table(spark, tables_dir, "post_vectors"), path)
    return vectors.read_vector_store(spark, path)


def quantize_embeddings(spark: SparkSession, tables_dir: str, precision: str = "int8",
                        out: str | None = None) -> DataFrame:
    path = _out(spark, f"quantized-{precision}", out)
    return vectors.quantize_to_store(table(spark, tables_dir, "post_vectors"), path, precision)


def quantize_embeddings_int8(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantize_embeddings(spark, tables_dir, "int8")


def quantize_embeddings_uint8(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantize_embeddings(spark, tables_dir, "uint8")


def quantize_embeddings_ubinary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantize_embeddings(spark, tables_dir, "ubinary")


def quantize_embeddings_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantize_embeddings(spark, tables_dir, "binary")


def pca_reduce(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return pca.reduce(table(spark, tables_dir, "post_vectors"), k)


def pca_explained_variance(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return pca.explained_variance_frame(table(spark, tables_dir, "post_vectors"), k)


def knn_graph(spark: SparkSession, tables_dir: str, k: int = 60) -> DataFrame:
    return neighbors.knn_graph(table(spark, tables_dir, "post_vectors"), k)


def core_distances(spark: SparkSession, tables_dir: str, min_samples: int = 75) -> DataFrame:
    return neighbors.core_distances(table(spark, tables_dir, "post_coords"), min_samples)


def umap_fuzzy_graph(spark: SparkSession, tables_dir: str, k: int = 60) -> DataFrame:
    return umap.pair_weights(neighbors.neighbor_lists(table(spark, tables_dir, "post_vectors"), k), k)


def mutual_reachability_mst(spark: SparkSession, tables_dir: str, min_samples: int = 75) -> DataFrame:
    return hdbscan.mutual_reachability_mst(table(spark, tables_dir, "post_coords"), min_samples)


def hdbscan_cluster(spark: SparkSession, tables_dir: str, min_cluster_size: int = 200,
                    min_samples: int = 75, max_cluster_size: int = 10_000) -> DataFrame:
    return hdbscan.hdbscan_labels(table(spark, tables_dir, "post_coords"), min_cluster_size,
                                  min_samples, max_cluster_size)


def hdbscan_cluster_planted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density clusters of a layout whose groups are known, to check the labels of a whole run."""
    return hdbscan.hdbscan_labels(table(spark, tables_dir, "planted_coords"))


def approx_knn_graph(spark: SparkSession, tables_dir: str, k: int = 60) -> DataFrame:
    return neighbors.approx_knn_graph(table(spark, tables_dir, "post_vectors"), k)


def umap_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    return umap.reduce(table(spark, tables_dir, "post_vectors"), n_components=5, n_neighbors=60,
                       min_dist=0.01)


def umap_sampled(spark: SparkSession, tables_dir: str, sample_size: int = 4_000_000) -> DataFrame:
    return umap.reduce_sampled(table(spark, tables_dir, "post_vectors"), sample_size,
                               n_components=5, n_neighbors=60, min_dist=0.01)


def umap_trustworthiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the stored layout keeps the neighbourhoods of the stored vectors."""
    return umap.score_layout(table(spark, tables_dir, "post_vectors"), table(spark, tables_dir, "post_coords"))


def embed_titles(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                 out: str | None = None) -> DataFrame:
    """Encode every title (ONNX model when ``model_dir`` is given) and overwrite the store."""
    from ..operators import embed
    factory = (lambda: embed.OnnxEncoder(model_dir)) if model_dir else embed.HashingEncoder
    path = _out(spark, "title-vectors", out)
    vectors.write_vector_store(embed.embed_text(table(spark, tables_dir, "submissions"), factory), path)
    return vectors.read_vector_store(spark, path)


def embed_comment_bodies(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                         out: str | None = None) -> DataFrame:
    from ..operators import embed
    factory = (lambda: embed.OnnxEncoder(model_dir)) if model_dir else embed.HashingEncoder
    path = _out(spark, "comment-vectors", out)
    vectors.write_vector_store(embed.embed_text(table(spark, tables_dir, "comments"), factory), path)
    return vectors.read_vector_store(spark, path)


def discover_topics(spark: SparkSession, tables_dir: str, out: str | None = None,
                    **kwargs) -> DataFrame:
    from . import discover
    return discover.discover_topics(spark, table(spark, tables_dir, "submissions"),
                                    table(spark, tables_dir, "post_vectors"),
                                    _out(spark, "discover", out), **kwargs)


def discover_subreddit_topics(spark: SparkSession, tables_dir: str,
                              communities=tuple(STUDY_COMMUNITIES), out: str | None = None,
                              **kwargs) -> DataFrame:
    from . import discover
    posts = table(spark, tables_dir, "submissions")
    chosen = selection.ids_by_subreddit(posts, communities)
    vecs = selection.vectors_for_ids(table(spark, tables_dir, "post_vectors"), chosen)
    return discover.discover_topics(spark, posts.join(chosen.select("num"), "num", "left_semi"),
                                    vecs, _out(spark, "discover-subreddits", out), **kwargs)


def discover_comment_topics(spark: SparkSession, tables_dir: str, out: str | None = None,
                            **kwargs) -> DataFrame:
    from . import discover
    return discover.discover_comment_topics(spark, table(spark, tables_dir, "comments"),
                                            _out(spark, "discover-comments", out), **kwargs)


def encode_missing_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors for all titles, learned from posts with stored vectors.

    A tenth of the posts is held out from learning, to measure how close the new vectors come.
    """
    held_out = F.col("num") % 10 == 3
    titles = table(spark, tables_dir, "submissions").select("num", "title").filter(F.col("title").isNotNull())
    model = title_vectors.learn_titles(titles.filter(~held_out), table(spark, tables_dir, "post_vectors"))
    if model is None:
        return spark.createDataFrame([], "num bigint, embedding array<float>, held_out boolean")
    return titles.select("num", title_vectors.title_vector(F.col("title"), model).alias("embedding"), held_out.alias("held_out"))
