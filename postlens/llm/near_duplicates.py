"""Near-duplicate documents by order MinHash and banded alignment.

A document is the sequence of its five-word shingles, each labelled with the number of its
occurrence.  For several hash functions, a sketch keeps the few labelled shingles with the
smallest hashes in text order, so equal sketches point to texts that agree in content and
order.  Documents with equal text count as one.  The others are compared with the first document
of a sketch, which joins most groups with few comparisons.  Short outlines of the texts rule out
most pairs that are not similar before their words are read.

Documents that still share a sketch with one of another group, such as pages of one template,
are then matched by their rarest shingles.  Two texts that are similar enough share one among
these, at places that leave room for the overlap they need, so no similar pair is passed over
however many texts share a sketch.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm import normal_words, ragged
from postlens.llm.components import connected_components
from postlens.llm.workers import prepare_workers
from postlens.session import shared_path, stored

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 10
KEPT = 3
#: Counters for how common shingles are.  Any order of shingles finds all pairs; rare ones first is fastest.
COUNTERS = 1 << 18
#: Texts with a shingle in common that are matched against the others in one block.
BLOCK = 1000
#: The outline of a text has a bit for each of 2^9 classes of shingles.
OUTLINE_BITS = 9
OUTLINE = [f"outline_{i}" for i in range((1 << OUTLINE_BITS) // 64)]
#: Texts before another, in the order of a sketch, that it is compared with.
NEIGHBOURS = 3
#: Words that are compared at a time when two texts are aligned, about.
STEP_WORDS = 1 << 18
_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) | np.uint64(1)


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words; shorter texts are one shingle."""
    if not len(words):
        return np.zeros(0, np.uint64)
    begin = np.arange(max(1, len(words) - SHINGLE + 1))
    return ragged.hash_spans(words.astype(np.uint64), begin, np.minimum(begin + SHINGLE, len(words)))


def _labelled(found: np.ndarray) -> np.ndarray:
    """Shingles with the number of their occurrence mixed in."""
    order = np.argsort(found, kind="stable")
    first = np.append(True, np.diff(found[order]) != 0)
    index = np.arange(len(found))
    number = np.empty(len(found), np.uint64)
    number[order] = index - np.maximum.accumulate(np.where(first, index, 0))
    return found + number * np.uint64(0x9E3779B97F4A7C15)


def sketches(words: np.ndarray) -> np.ndarray:
    """One 64-bit value for each hash function: its smallest labelled shingles in text order."""
    found = _labelled(shingles(words))
    mixed = found * _SEEDS[:, None]
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    kept = min(KEPT, len(found))
    lowest = np.sort(np.argpartition(mixed, kept - 1, axis=1)[:, :kept], axis=1)
    flat = found[lowest].ravel()
    begin = np.arange(SKETCHES) * kept
    return ragged.hash_spans(flat, begin, begin + kept)


def _run_ends(a: np.ndarray, b: np.ndarray, at: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """Where the equal words end that begin at ``a[at]`` and ``b[at + shift]``, for many places at once."""
    at = at.copy()
    limit = np.minimum(len(a), len(b) - shift)
    active, width = np.flatnonzero(at < limit), 16
    while len(active):
        reach = at[active, None] + np.arange(width)
        same = reach < limit[active, None]
        same &= a[np.minimum(reach, len(a) - 1)] == b[np.minimum(reach + shift[active, None], len(b) - 1)]
        run = np.where(same.all(axis=1), width, same.argmin(axis=1))
        at[active] += run
        active = active[run == width]
        # Long runs are read in longer steps, within a fixed amount of memory.
        width = max(16, min(2 * width, STEP_WORDS // max(1, len(active))))
    return at


def shared_in_order(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """Shingles within the equal runs of a shortest alignment, or None beyond ``most`` unmatched words.

    Follows the furthest point on each diagonal, for one more unmatched word at a time, so the
    band of diagonals is never wider than the texts differ.  Each point carries the shingles
    found on its way, so memory grows with the width of the band alone.
    """
    n, m = len(a), len(b)
    middle = most + 1
    ends, found = np.full(2 * most + 3, -2), np.zeros(2 * most + 3, np.int64)
    ends[middle + 1] = -1
    for d in range(most + 1):
        k = np.arange(-d, d + 1, 2)
        k = k[(k >= -n) & (k <= m)]
        # A word of ``a`` goes unmatched from diagonal k + 1, one of ``b`` from k - 1.
        skip_a, skip_b = ends[middle + k + 1] + 1, ends[middle + k - 1]
        begin = np.maximum(skip_a, skip_b)
        before = np.where(skip_a >= skip_b, found[middle + k + 1], found[middle + k - 1])
        valid = (begin >= 0) & (begin <= n) & (begin + k <= m)
        k, begin, before = k[valid], begin[valid], before[valid]
        ends[middle - d:middle + d + 1:2] = -2
        stop = _run_ends(a, b, begin, k)
        ends[middle + k], found[middle + k] = stop, before + np.maximum(0, stop - begin - SHINGLE + 1)
        if abs(m - n) <= d and ends[middle + m - n] >= n:
            return int(found[middle + m - n])
    return None


def outline(found: np.ndarray) -> np.ndarray:
    """A few 64-bit numbers whose bits tell for each class of shingles whether their number is odd.

    Every shingle that only one of two texts has changes one bit, so the outlines of similar texts
    differ in few bits.
    """
    classes = (np.unique(found) >> np.uint64(64 - OUTLINE_BITS)).astype(np.int64)
    return np.packbits(np.bincount(classes, minlength=1 << OUTLINE_BITS).astype(np.uint8) & 1).view(np.int64)


def most_apart(sizes: np.ndarray | Column, least: float) -> np.ndarray | Column:
    """Shingles that one of two similar texts may have alone, from the sum of their distinct shingles."""
    return sizes * ((1 - least) / (1 + least)) + 1e-6


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared shingles of two aligned texts over all their shingles; 0 where below ``least``.

    Shingles count as shared if they lie in equal runs of the alignment, so the same words in
    another order do not count.
    """
    first, second = np.unique(shingles(a)), np.unique(shingles(b))
    both = len(np.intersect1d(first, second, assume_unique=True))
    if both < least * (len(first) + len(second) - both):
        return 0.0
    total = max(1, len(a) - SHINGLE + 1) + max(1, len(b) - SHINGLE + 1)
    needed = least / (1 + least) * total
    shared = shared_in_order(a, b, int(len(a) + len(b) - 2 * needed) + 1) or 0
    found = shared / (total - shared) if total > shared else 1.0
    return found if found >= least else 0.0


def _sketched(docs: DataFrame) -> DataFrame:
    """Digest, sketches, distinct shingles and outline of every text with words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in ragged.text_groups(texts):
                words = normal_words.words_of(texts[part])
                edges = words.edges(part.stop - part.start)
                full = np.flatnonzero(np.diff(edges))
                content = ragged.hash_spans(words.hashes, edges[full], edges[full + 1])
                values = [sketches(words.hashes[edges[i]:edges[i + 1]]) for i in full]
                found = [np.unique(shingles(words.hashes[edges[i]:edges[i + 1]])) for i in full]
                outlines = np.array([outline(x) for x in found], np.int64).reshape(-1, len(OUTLINE))
                flat = np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(full + part.start)), pa.array(content.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * SKETCHES),
                                              pa.array(flat)),
                     pa.array([len(x) for x in found], pa.int64()), *map(pa.array, outlines.T.copy())],
                    ["key", "content", "sketches", "size", *OUTLINE])

    numbers = "".join(f", {name} long" for name in ["size", *OUTLINE])
    return docs.mapInArrow(sketch, "key long, content long, sketches array<long>" + numbers)


def _candidates(texts: DataFrame, least: float) -> DataFrame:
    """Pairs of texts that share a sketch and may be similar: ``text, other, is_head``.

    A text is paired with the first text of each of its sketches, and with the few before it
    among those of the sketch, in the order of another sketch.  Rows are sorted for this instead
    of joined, so a sketch that very many texts share is spread over several tasks.
    """
    order = ["bucket", "next", "content"]
    rows = texts.select("content", F.posexplode("sketches").alias("nth", "value"), "sketches", "size", *OUTLINE).select(
        F.xxhash64("nth", "value").alias("bucket"),
        F.element_at("sketches", (F.col("nth") + 1) % SKETCHES + 1).alias("next"), "content", "size", *OUTLINE)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The first and last bucket may go on in other partitions, so their first texts are
        # passed on with the bucket to be linked there.
        held = np.zeros((0, 3 + len(OUTLINE)), np.int64)
        heads: list[tuple[int, int]] = []
        for batch in batches:
            new = np.stack([batch.column(c).to_numpy() for c in (0, 2, 3, *range(4, 4 + len(OUTLINE)))], axis=1)
            if not len(new):
                continue
            # The first text of the open bucket and the last texts go before the new ones.
            at = np.arange(len(held), len(held) + len(new))
            table = np.concatenate([held, new])
            head = np.searchsorted(table[:, 0], table[at, 0])
            found = []
            for other in [head, *(at - n for n in range(1, NEIGHBOURS + 1))]:
                inside = (other >= 0) & (other < at)
                one, two = table[at[inside]], table[other[inside]]
                apart = np.bitwise_count((one[:, 3:] ^ two[:, 3:]).view(np.uint64)).sum(axis=1)
                near = (one[:, 0] == two[:, 0]) & (one[:, 1] != two[:, 1]) & (apart <= most_apart(one[:, 2] + two[:, 2], least))
                found.append(np.stack([one[near, 1], two[near, 1], np.full(near.sum(), other is head)], axis=1))
            text, other, is_head = np.concatenate(found).T
            yield pa.RecordBatch.from_arrays([pa.array(text), pa.array(other), pa.array(is_head.astype(bool)),
                                              pa.nulls(len(text), pa.int64())], names)
            first = int(head[-1])
            heads = [*(heads[:1] or [(int(table[0, 0]), int(table[0, 1]))]), (int(table[first, 0]), int(table[first, 1]))]
            held = table[[first, *range(max(first + 1, len(table) - NEIGHBOURS), len(table))]]
        ends = dict([heads[0], heads[-1]] if heads else [])
        yield pa.RecordBatch.from_arrays([pa.array(list(ends.values()), pa.int64()), pa.nulls(len(ends), pa.int64()),
                                          pa.nulls(len(ends), pa.bool_()), pa.array(list(ends), pa.int64())], names)

    names = ["text", "other", "is_head", "bucket"]
    found = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(pair, "text long, other long, is_head boolean, bucket long"))
    borders = found.filter("bucket IS NOT NULL").select("bucket", "text")
    across = borders.join(borders.groupBy("bucket").agg(F.min("text").alias("other")), "bucket").filter("text != other")
    return (found.filter("bucket IS NULL").select("text", "other", "is_head")
            .union(across.select("text", "other", F.lit(True))).groupBy("text", "other").agg(F.max("is_head").alias("is_head")))


def _word_lists(docs: DataFrame) -> DataFrame:
    """32-bit word hashes of ``key, content, text`` rows: ``content, words``."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in ragged.text_groups(texts):
                words = normal_words.words_of(texts[part])
                edges = words.edges(part.stop - part.start)
                data = (words.hashes >> np.uint64(32)).astype("<u4").tobytes()
                runs = [data[4 * s:4 * e] for s, e in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.start, len(runs)), pa.array(runs)],
                                                 ["content", "words"])

    return docs.select("content", "text").mapInArrow(listed, "content long, words binary")


def _similar(pairs: DataFrame, words: DataFrame, least: float) -> DataFrame:
    """The pairs whose word lists reach the similarity."""

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [similarity(*(np.frombuffer(batch.column(c)[i].as_buffer(), "<u4") for c in (2, 3)), least) > 0
                    for i in range(batch.num_rows)]
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    return (pairs.join(words.select(F.col("content").alias("a"), F.col("words").alias("words_a")), "a")
            .join(words.select(F.col("content").alias("b"), F.col("words").alias("words_b")), "b")
            .select("a", "b", "words_a", "words_b").mapInArrow(verified, "a long, b long"))


def _counter(found: np.ndarray) -> np.ndarray:
    """The counter of each shingle."""
    return (found * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64)


def _commonness(texts: DataFrame) -> np.ndarray:
    """Number of texts by counter of their shingles, from a column ``words``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                np.add.at(total, _counter(np.unique(shingles(np.frombuffer(value.as_buffer(), "<u4")))), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "texts"])

    found = (texts.select("words").mapInArrow(count, "counter long, texts long")
             .groupBy("counter").agg(F.sum("texts").alias("texts")).toArrow())
    out = np.zeros(COUNTERS, np.int64)
    out[found["counter"].to_numpy()] = found["texts"].to_numpy()
    return out


def rarest(found: np.ndarray, common: np.ndarray, least: float) -> np.ndarray:
    """The distinct shingles of a text, rarest first, of which a similar text must share one."""
    found = np.unique(found)
    kept = len(found) - int(np.ceil(least * len(found) - 1e-9)) + 1
    return found[np.lexsort((found, common[_counter(found)]))[:kept]]


def _across(texts: DataFrame, words: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """Pairs of texts in different groups that may be similar: ``a, b``.

    Only texts that share a sketch with a text of another group take part.
    """
    spark = texts.sparkSession
    placed = words.select("content").join(groups.withColumnRenamed("node", "content"), "content", "left").select(
        "content", F.coalesce("component", "content").alias("component"))
    rows = texts.join(placed, "content").select("content", "component", F.posexplode("sketches").alias("nth", "value"))
    mixed = (rows.groupBy("nth", "value").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low < high").select("nth", "value"))
    path = shared_path(spark)
    rows.join(mixed, ["nth", "value"]).select("content", "component").distinct().join(words, "content").join(
        texts.select("content", *OUTLINE), "content").write.parquet(path)
    mixed_texts = spark.read.parquet(path)
    common = _commonness(mixed_texts)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_found = [np.unique(shingles(np.frombuffer(v.as_buffer(), "<u4"))) for v in batch.column(2)]
            kept = [rarest(found, common, least) for found in all_found]
            sizes = np.array([len(x) for x in kept], np.int64)
            row = np.repeat(np.arange(len(kept)), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            total = np.array([len(x) for x in all_found], np.int64)[row]
            flat = np.concatenate([np.zeros(0, np.uint64), *kept]).view(np.int64)
            kept_columns = [batch.column(c).take(pa.array(row)) for c in (0, 1, *range(3, 3 + len(OUTLINE)))]
            yield pa.RecordBatch.from_arrays([pa.array(flat), pa.array(total), pa.array(total - place), *kept_columns],
                                             ["shingle", "size", "room", *carried])

    path = shared_path(spark)
    carried = ["content", "component", *OUTLINE]
    columns = ["size", "room", *carried]
    (mixed_texts.select("content", "component", "words", *OUTLINE)
     .mapInArrow(index, "shingle long" + "".join(f", {c} long" for c in columns)).write.parquet(path))
    indexed = spark.read.parquet(path)
    # Every pair across groups has a text outside the largest group of its shingle.
    shared = (indexed.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle")
              .agg(F.max_by("component", "n").alias("largest"), F.sum("n").alias("n"), F.count("*").alias("groups"))
              .filter("groups > 1").select("shingle", "largest", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    path = shared_path(spark)
    indexed.join(shared, "shingle").write.parquet(path)
    members = spark.read.parquet(path)
    one = members.filter("component != largest").select(
        "shingle", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        *(F.col(c).alias(f"{c}_a") for c in columns))
    other = members.select("shingle", F.pmod(F.xxhash64("content"), "blocks").alias("block"), "largest",
                           *(F.col(c).alias(f"{c}_b") for c in columns))
    apart = functools.reduce(Column.__add__, (F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in OUTLINE))
    needed = (F.col("size_a") + F.col("size_b")) * (least / (1 + least)) - 1e-6
    return (one.join(other, ["shingle", "block"])
            .filter((F.col("component_a") != F.col("component_b")) & (F.least("room_a", "room_b") >= needed)
                    & (apart <= most_apart(F.col("size_a") + F.col("size_b"), least))
                    & ((F.col("component_b") == F.col("largest")) | (F.col("content_a") < F.col("content_b"))))
            .select(F.least("content_a", "content_b").alias("a"), F.greatest("content_a", "content_b").alias("b"))
            .distinct())


def _with_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Adds ``group_a`` and ``group_b`` to pairs ``a, b``."""
    for side in "ab":
        named = groups.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}"))
        pairs = pairs.join(named, side, "left")
    return pairs


def _groups(texts: DataFrame, pairs: DataFrame, words: DataFrame, least: float) -> DataFrame:
    """Components of the similar pairs among the texts of ``words``: ``node, component``.

    Most groups hold together through the first texts of their sketches, so every text is
    compared with one of these at first.  Other pairs are only compared if their texts are still
    in different groups.  What they link are groups, so only those are searched for components.
    """
    first = pairs.filter("is_head").groupBy(F.col("text").alias("a")).agg(F.min("other").alias("b"))
    others = pairs.select(F.least("text", "other").alias("a"), F.greatest("text", "other").alias("b")).distinct()
    groups = words.select(F.col("content").alias("node"), F.col("content").alias("component"))
    for further in (lambda groups: first,
                    lambda groups: _with_groups(others, groups).filter("group_a != group_b").select("a", "b"),
                    lambda groups: _across(texts, words, groups, least)):
        links = _with_groups(_similar(further(groups), words, least), groups)
        joined = connected_components(links.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
        joined = joined.select(F.col("node").alias("component"), F.col("component").alias("larger"))
        groups = stored(groups.join(joined, "component", "left").select("node", F.coalesce("larger", "component").alias("component")))
    return groups


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    least: float = SIMILARITY) -> DataFrame:
    """The group of every document: ``<key>, group_id, is_first``.

    ``group_id`` is the smallest key among documents linked by a similarity of ``least`` or
    more, directly or through others; case, punctuation and white space do not count.
    Texts without words, null ones included, stay in groups of their own.  Keys are
    integers; rows without a key have a null group and count as first.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    named = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    path = shared_path(spark)
    _sketched(named.filter("key IS NOT NULL")).write.parquet(path)
    sketched = spark.read.parquet(path)
    path = shared_path(spark)
    (sketched.groupBy("content").agg(F.min("key").alias("first")).join(
        sketched.withColumnRenamed("key", "first"), ["content", "first"]).dropDuplicates(["content"])
     .write.parquet(path))
    texts = spark.read.parquet(path)
    path = shared_path(spark)
    _candidates(texts, least).write.parquet(path)
    pairs = spark.read.parquet(path)
    involved = pairs.select(F.col("text").alias("content")).union(pairs.select("other")).distinct()
    chosen = texts.select("content", "first").join(involved, "content")
    path = shared_path(spark)
    _word_lists(named.join(chosen, F.col("key") == F.col("first")).dropDuplicates(["content"])).write.parquet(path)
    words = spark.read.parquet(path)
    groups = _groups(texts, pairs, words, least)
    members = texts.select("content", "first").join(groups.withColumnRenamed("node", "content"), "content")
    smallest = members.groupBy("component").agg(F.min("first").alias("group"))
    by_content = members.join(smallest, "component").select("content", "group")
    path = shared_path(spark)
    (texts.select("content", "first").join(by_content, "content", "left")
     .select("content", F.coalesce("group", "first").alias("group")).write.parquet(path))
    found = sketched.select("key", "content").join(spark.read.parquet(path), "content").select("key", "group").distinct()
    group = F.coalesce("group", "key")
    return named.select("key").join(found, "key", "left").select(
        F.col("key").alias(key), group.alias("group_id"), F.coalesce(group == F.col("key"), F.lit(True)).alias("is_first"))
