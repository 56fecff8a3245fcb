"""Toxicity scores from a classifier that is trained not to react to identity terms.

A text is the set of its words and word beginnings, so inflected forms share features.  The
classifier is a sparse logistic regression.  For every labelled text that names a group of
people, training also looks at the text with that group swapped for another one of its
kind, and penalises the change of the score.  Words that only name a group so lose the
weight that they would gain from standing next to insults.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm import normal_words, ragged
from postlens.llm.workers import prepare_workers

#: Names of groups of people, by kind.  A term is swapped for the next one of its kind.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"), ("female", "male"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "queer"),
    ("immigrants", "refugees", "foreigners", "natives"), ("disabled", "deaf", "blind"), ("old", "young"),
)
#: Labelled texts that the classifier learns from, about.  More are thinned out by a hash of their key.
MAX_LABELLED = 12000
PREFIXES = (4, 5, 6)
MIN_TEXTS = 3
#: Standard errors by which a feature's share of toxic texts must stand out to be used.
MIN_EVIDENCE = 4.0


class Model(NamedTuple):
    """Sorted feature hashes, their weights, and the constant term."""

    features: np.ndarray
    weights: np.ndarray
    constant: float


def features_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the words and word beginnings of each text, with repeats."""
    points = normal_words._lower()[ragged.code_points("".join(texts))]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    words = normal_words.words_of(texts)
    starts = words.starts + (np.cumsum(lengths) - lengths)[words.rows]
    size = words.ends - words.starts
    rows, hashes = [words.rows], [words.hashes]
    codes = ragged._char_codes()[points]
    for length in PREFIXES:
        long = size > length
        rows.append(words.rows[long])
        # Shifted, so that a word and the same beginning of a longer one differ.
        hashes.append(ragged.hash_spans(codes, starts[long], starts[long] + length) + np.uint64(length))
    return np.concatenate(rows), np.concatenate(hashes)


def swap_terms(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str | None:
    """The text with every identity term swapped, or None if it has none."""
    following = {t: kind[(i + 1) % len(kind)] for kind in terms for i, t in enumerate(kind)}
    swapped, count = re.subn(rf"\b({'|'.join(following)})\b", lambda m: following[m[0].lower()], text,
                             flags=re.IGNORECASE)
    return swapped if count else None


def _matrix(sets: list[np.ndarray], features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the known features of each set."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    flat = np.concatenate([np.zeros(0, np.uint64), *sets])
    at = np.minimum(np.searchsorted(features, flat), max(0, len(features) - 1))
    known = features[at] == flat if len(features) else np.zeros(len(flat), bool)
    return rows[known], at[known]


def fit(features: np.ndarray, sets: list[np.ndarray], labels: np.ndarray, swapped: dict[int, np.ndarray],
        invariance: float = 5.0, sparsity: float = 1e-5, rounds: int = 400) -> Model:
    """Fit the weights of sorted ``features`` by accelerated proximal gradient steps.

    ``sets`` holds the features of each text, ``swapped`` those of the counterpart of some
    texts.  ``invariance`` weighs the squared score changes between them.
    """
    if not len(labels) or labels.min() == labels.max():
        return Model(np.zeros(0, np.uint64), np.zeros(0), 20.0 * float(labels.mean()) - 10 if len(labels) else -10.0)
    share = labels.mean()
    rows, columns = _matrix(sets, features)
    keys = sorted(swapped)
    minus = _matrix([sets[k] for k in keys], features)
    plus = _matrix([swapped[k] for k in keys], features)
    n, width = len(labels), len(features)

    def scores(w: np.ndarray) -> np.ndarray:
        return np.bincount(rows, weights=w[columns], minlength=n)

    def changes(w: np.ndarray) -> np.ndarray:
        return np.bincount(plus[0], w[plus[1]], len(keys)) - np.bincount(minus[0], w[minus[1]], len(keys))

    def gradient(w: np.ndarray, b: float) -> tuple[np.ndarray, float]:
        rest = 1 / (1 + np.exp(-np.clip(scores(w) + b, -30, 30))) - labels
        out = np.bincount(columns, weights=rest[rows], minlength=width) / n
        if keys:
            moved = changes(w) * (invariance / len(keys))
            out += np.bincount(plus[1], moved[plus[0]], width) - np.bincount(minus[1], moved[minus[0]], width)
        return out, float(rest.mean())

    # The largest curvature bounds the step; a few power iterations find it.
    w = np.ones(width)
    curvature = 1.0
    for _ in range(20):
        again = np.bincount(columns, weights=scores(w)[rows], minlength=width) / (4 * n)
        if keys:
            moved = changes(w) * (invariance / len(keys))
            again += np.bincount(plus[1], moved[plus[0]], width) - np.bincount(minus[1], moved[minus[0]], width)
        curvature = max(np.linalg.norm(again), 1e-9)
        w = again / curvature
    step = 1 / (1.1 * curvature + 0.25)
    w, b, ahead_w, ahead_b, pace = np.zeros(width), float(np.log(share / (1 - share))), np.zeros(width), 0.0, 1.0
    ahead_b = b
    for _ in range(rounds):
        slope, slope_b = gradient(ahead_w, ahead_b)
        new = ahead_w - step * slope
        new = np.sign(new) * np.maximum(np.abs(new) - step * sparsity, 0)
        new_b = ahead_b - step * slope_b
        faster = (1 + np.sqrt(1 + 4 * pace ** 2)) / 2
        ahead_w, ahead_b = new + (pace - 1) / faster * (new - w), new_b + (pace - 1) / faster * (new_b - b)
        w, b, pace = new, new_b, faster
    return Model(features[w != 0], w[w != 0], b)


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          max_labelled: int = MAX_LABELLED, invariance: float = 5.0) -> Model:
    """Learn from labelled texts, at most about ``max_labelled`` of them.

    Rows without a label are left out; null texts are empty.  Without labels of both kinds, all
    texts score the same.
    """
    prepare_workers(labelled.sparkSession)
    rows = labelled.filter(F.col(label).isNotNull())
    share = min(1.0, max_labelled / max(1, rows.count()))
    rows = (rows.filter(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20)))
            .select(F.col(label).cast("double").alias("label"), F.coalesce(text, F.lit("")).alias("text")))
    known = _telling_features(rows)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, swapped = [], []
            for value in batch.column(1).to_pylist():
                other = swap_terms(value)
                own.append(np.intersect1d(features_of([value])[1], known).tobytes())
                swapped.append(None if other is None else np.intersect1d(features_of([other])[1], known).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.binary()),
                                              pa.array(swapped, pa.binary())], ["label", "own", "swapped"])

    found = rows.mapInArrow(featured, "label double, own binary, swapped binary").collect()
    sets = [np.frombuffer(r.own, np.uint64) for r in found]
    swapped = {i: np.frombuffer(r.swapped, np.uint64) for i, r in enumerate(found) if r.swapped is not None}
    return fit(known, sets, np.array([r.label for r in found]), swapped, invariance)


def _telling_features(rows: DataFrame) -> np.ndarray:
    """Sorted features whose texts are toxic more or less often than chance explains."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for part in ragged.text_groups(texts):
                sets = [np.unique(features_of([t])[1]) for t in texts[part]]
                features, column = np.unique(np.concatenate(sets), return_inverse=True)
                toxic = np.bincount(column, np.repeat(labels[part], [len(s) for s in sets]), len(features))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(features.view(np.int64)), pa.array(np.bincount(column, minlength=len(features))),
                     pa.array(toxic)], ["feature", "texts", "toxic"])

    share = rows.agg(F.avg("label")).first()[0] or 0.0
    spread = F.sqrt(F.col("texts") * share * (1 - share))
    found = (rows.mapInArrow(counted, "feature long, texts long, toxic double")
             .groupBy("feature").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
             .filter((F.col("texts") >= MIN_TEXTS)
                     & (F.abs(F.col("toxic") - F.col("texts") * share) >= MIN_EVIDENCE * spread))
             .select("feature"))
    if not 0 < share < 1:
        return np.zeros(0, np.uint64)
    return np.sort(np.array([r.feature for r in found.collect()], np.int64).view(np.uint64))


def score_texts(model: Model, texts: list[str]) -> np.ndarray:
    """Probability that each text is toxic."""
    rows, hashes = features_of(texts)
    if len(model.features):
        at = np.minimum(np.searchsorted(model.features, hashes), len(model.features) - 1)
        known = model.features[at] == hashes
        pairs = np.unique(rows[known] * len(model.features) + at[known])
        rows, at = np.divmod(pairs, len(model.features))
        total = np.bincount(rows, weights=model.weights[at], minlength=len(texts))
    else:
        total = np.zeros(len(texts))
    return 1 / (1 + np.exp(-np.clip(total + model.constant, -30, 30)))


def toxicity(text: Column, model: Model) -> Column:
    """Score of a text from 0 to 1; null texts score as empty ones."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.tolist()
            yield pd.Series(np.concatenate([np.zeros(0), *(score_texts(model, texts[part])
                                                           for part in ragged.text_groups(texts))]))

    return scored(F.coalesce(text, F.lit("")))
