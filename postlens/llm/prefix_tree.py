"""The tree of common beginnings of conversations, with totals over every subtree.

A node is a distinct sequence of first turns.  Its id combines digests of its turns and their
places, so it follows from the turns alone and no two tasks have to agree on it.

Work that runs along a conversation or up the tree goes by bands of fixed height.  Within a
band, every node adds its figures to its few ancestors there.  The nodes at the tops of bands
form a smaller tree, which is handled in the same way, and their finished totals go to the
ancestors in the band above.  So each node is copied to at most as many rows as a band is
high, and the number of rounds grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.workers import prepare_workers
from postlens.operators.ranking import positions
from postlens.session import stored

BAND = 16
#: Members of a node that are joined to one text before its digest is taken.
ID_CHUNK = 1000
#: A parent of more than this share of all nodes is joined apart, so there are few of them.
WIDE_SHARE = 1000


def _deepest(rows: DataFrame) -> int:
    return rows.agg(F.max("depth")).first()[0] or 0


def _prefixes(turns: DataFrame) -> DataFrame:
    """``a`` and ``b`` of ``conv, depth, a, b`` combined over all turns up to each depth, from depth 1 on."""
    band = F.expr(f"(depth - 1) div {BAND}")
    before = Window.partitionBy("conv", "band").orderBy("depth")
    within = turns.withColumn("band", band).withColumns({c: F.bit_xor(c).over(before) for c in "ab"})
    if _deepest(turns) <= BAND:
        return within.drop("band")
    whole = stored(within)
    ends = whole.filter(F.col("depth") % BAND == 0).select("conv", F.expr(f"depth div {BAND}").alias("depth"), "a", "b")
    earlier = _prefixes(ends).select("conv", F.col("depth").alias("band"), F.col("a").alias("a0"), F.col("b").alias("b0"))
    return whole.join(earlier, ["conv", "band"], "left").withColumns(
        {c: F.col(c).bitwiseXOR(F.coalesce(f"{c}0", F.lit(0))) for c in "ab"}).select(turns.columns)


def _places(paths: DataFrame) -> DataFrame:
    """Depth, parent and ancestors of every node within its band: ``node, depth, parent, up``.

    ``paths`` has the nodes of every conversation: ``conv, depth, node``.  ``up`` includes the
    node itself.
    """
    band = F.expr(f"depth div {BAND}")
    # The last node of a band is also the parent of the first one of the next.
    shown = F.when(F.col("depth") % BAND == BAND - 1, F.array(band, band + 1)).otherwise(F.array(band))
    lines = (paths.select("conv", F.explode(shown).alias("band"), "depth", "node").groupBy("conv", "band")
             .agg(F.sort_array(F.collect_list(F.struct("depth", "node"))).alias("line")))

    def place(step: Column, at: Column) -> Column:
        inside = F.filter(F.slice("line", F.lit(1), at + 1), lambda s: s["depth"] >= F.col("band") * BAND)
        return F.struct(step["node"].alias("node"), step["depth"].alias("depth"),
                        F.get("line", at - 1)["node"].alias("parent"), F.transform(inside, lambda s: s["node"]).alias("up"))

    return (lines.select(F.explode(F.transform("line", place)).alias("p")).select("p.*").filter(F.size("up") > 0)
            .groupBy("node").agg(*(F.first(c).alias(c) for c in ("depth", "parent", "up"))))


def _raised(values: DataFrame, places: DataFrame) -> DataFrame:
    """Sums of ``node, leaves, saved`` over each node's part of its subtree within the band."""
    return _summed(values.join(places.select("node", "up"), "node")
                   .select(F.explode("up").alias("node"), "leaves", "saved"))


def _summed(values: DataFrame) -> DataFrame:
    return values.groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _subtree_sums(paths: DataFrame, places: DataFrame, values: DataFrame) -> DataFrame:
    """Sums of ``node, leaves, saved`` over the whole subtree of every node."""
    within = _raised(values, places)
    if _deepest(places) < BAND:
        return within
    within = stored(within)
    tops = places.filter(F.col("depth") % BAND == 0)
    top_paths = paths.filter(F.col("depth") % BAND == 0).withColumn("depth", F.expr(f"depth div {BAND}"))
    finished = _subtree_sums(top_paths, stored(_places(top_paths)), within.join(tops.select("node"), "node"))
    below = _summed(finished.join(tops.select("node", "parent").dropna(), "node")
                    .select(F.col("parent").alias("node"), "leaves", "saved"))
    return _summed(within.unionByName(_raised(below, places)))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv`` of every node: ``a, b, ends_sha256``.

    A node with very many rows is sorted and joined to longer texts by several tasks; only
    these texts are then read one after the other.
    """
    def runs(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        a, b = (batch.column(c).to_numpy() for c in (0, 1))
        edges = np.flatnonzero(np.append(True, (np.diff(a) != 0) | (np.diff(b) != 0))[:len(a)]).tolist()
        return zip(edges, [*edges[1:], len(a)], strict=True)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2).to_pylist()
            parts = [(s, ids[s], ",".join(map(str, ids[s:min(e, s + ID_CHUNK)])))
                     for start, e in runs(batch) for s in range(start, e, ID_CHUNK)]
            at, first, text = zip(*parts, strict=True) if parts else ([], [], [])
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(at, pa.int64())) for c in (0, 1)),
                                              pa.array(first, pa.int64()), pa.array(text, pa.string())],
                                             ["a", "b", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"a": [node[0]], "b": [node[1]], "ends_sha256": [state.hexdigest()]})

        for batch in batches:
            done = []
            for start, end in runs(batch):
                key = batch.column(0)[start].as_py(), batch.column(1)[start].as_py()
                texts = ",".join(batch.column(3).slice(start, end - start).to_pylist()).encode()
                if key == node:
                    state.update(b"," + texts)
                    continue
                if node:
                    done.append(finished())
                node, state = key, hashlib.sha256(texts)
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if node:
            yield finished()

    joined = (ends.select("a", "b", "conv").repartitionByRange("a", "b", "conv").sortWithinPartitions("a", "b", "conv")
              .mapInArrow(join, "a long, b long, first long, ids string"))
    return (joined.repartition("a", "b").sortWithinPartitions("a", "b", "first")
            .mapInArrow(digest, "a long, b long, ends_sha256 string"))


def _named_parents(nodes: DataFrame) -> DataFrame:
    """Adds the smallest member of the parent.  Parents of very many nodes are joined as a small table."""
    total = nodes.count()
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                           (F.col("n_children") * WIDE_SHARE > total).alias("wide"))
    wide = F.broadcast(parents.filter("wide").drop("wide"))
    return nodes.join(wide, "parent").unionByName(
        nodes.join(wide, "parent", "left_anti").join(parents.filter("NOT wide").drop("wide"), "parent", "left"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has the columns ``conv_id, turn, role, text``; ``conversations`` may list further
    values of ``conv_id`` that have no turns.  Turns are ordered by ``turn``, null first, then by
    role and text.  Null roles and texts count as empty.  Rows without ``conv_id`` take no part.
    Without conversations there are no rows.

    Returns ``conv_id``, the smallest conversation with this beginning; ``depth``, its turns;
    ``parent_conv_id``, the ``conv_id`` of the beginning that is one turn shorter (null for the
    empty one); ``n_convs``, the conversations that begin so; ``n_children``, the beginnings that
    are one turn longer; over these and all longer ones, itself included, ``n_leaves``, those that
    nothing continues, and ``saved_tokens``, the characters of last turns that need not be stored
    again for further conversations; ``ends_sha256``, a digest of the conversations that end here,
    as ascending ids joined by commas.  ``conv_id`` and ``depth`` together are unique.
    """
    prepare_workers(turns.sparkSession)
    text = {c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")}
    ordered = positions(
        turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv"), "turn", *text.values()),
        ["conv"], [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()], "depth")
    coded = stored(ordered.select("conv", "depth", *(F.xxhash64(F.lit(c), "depth", "role", "text").alias(c) for c in "ab"),
                                  F.length("text").cast("long").alias("chars")))
    ids = coded.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).dropna())
    zero = F.lit(0).cast("long")
    roots = ids.distinct().select("conv", *(zero.alias(c) for c in ("depth", "a", "b", "chars")))
    rows = stored(_prefixes(coded).select(roots.columns).union(roots))
    paths = rows.select("conv", "depth", F.struct("a", "b").alias("node"))
    places = stored(_places(paths))
    children = places.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(
        rows.groupBy(F.struct("a", "b").alias("node"))
        .agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.first("chars").alias("chars"))
        .join(places.select("node", "depth", "parent"), "node").join(children, "node", "left")
        .withColumn("n_children", F.coalesce("n_children", zero)))
    sums = _subtree_sums(paths, places, nodes.select(
        "node", (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")))
    last = rows.groupBy("conv").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("conv", "end.a", "end.b")
    ends = _digests(last).select(F.struct("a", "b").alias("node"), "ends_sha256")
    return (_named_parents(nodes).join(sums, "node").join(ends, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
                    F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
