"""Classify text quality by comparing how well two Zstandard dictionaries compress it.

One dictionary is built from text labelled good and the other from text labelled bad. Platt scaling
(Platt 1999) converts the normalized difference between the compressed sizes into a probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    length,
    struct,
    xxhash64,
)

from starweigh.llm.frames import spread, store
from starweigh.llm.kernels.compression import build_dictionary, logistic, measure
from starweigh.storage.scratch import scratch_scope

SAMPLE_ROWS = 3000
SAMPLE_BYTES = 16 * 2**20
DICTIONARY_BYTES = 110 * 2**10

_N_FOLDS = 5
_RIDGE_PENALTY = 0.05
_NEWTON_ITERATIONS = 50


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted classifier: one compression dictionary per class, plus the calibration weights."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full text is good, and ``predicted``.

        ``predicted`` is 1 if the score is at least 0.5, and 0 otherwise. Null text is scored as
        empty text, and identical texts get identical scores.
        """
        good_dictionary = self.good
        bad_dictionary = self.bad
        weights = self.weights

        @arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            contents = (text.as_py() or b"" for text in texts)
            return pa.array(
                logistic(measure(contents, good_dictionary, bad_dictionary), weights)
            )

        # Marked nondeterministic so that a filter on the score does not compress every text twice.
        score = predict_proba.asNondeterministic()(col("text").cast("binary"))
        scored = spread(docs, "doc_id").withColumn("score", score)
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows predicted to be good, with their columns unchanged."""
        wrapped = docs.select("doc_id", "text", struct("*").alias("row"))
        return self.score(wrapped).filter("predicted = 1").select("row.*")


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> CompressionClassifier:
    """Fit a classifier on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Each class is sampled by hash, up to ``sample_rows`` full texts and ``sample_bytes`` bytes.
    Texts are deduplicated. Empty texts, null labels and conflicting labels are excluded.
    Calibration uses out-of-fold features, so each text is compressed with dictionaries built
    without it. If either class is missing, every score is the smoothed fraction of good labels,
    which is 0.5 when there are no labels.
    """
    with scratch_scope(docs.sparkSession):
        valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
            "quality IN (0, 1)"
        )
        valid_labels = store(
            _deduplicate_consistent_labels(valid_labels, "doc_id").join(
                docs.select("doc_id"), "doc_id", "left_semi"
            )
        )
        class_counts = dict(valid_labels.groupBy("quality").count().collect())
        sample = _sample_per_class(docs, valid_labels, sample_rows, sample_bytes)
    texts = sample["text"].to_pylist()
    is_good = sample["quality"].to_numpy() == 1

    def build_dictionaries(train_mask: np.ndarray) -> list[bytes]:
        return [
            build_dictionary(
                _filter_by_mask(texts, train_mask & class_mask), dictionary_bytes
            )
            for class_mask in (is_good, ~is_good)
        ]

    n_good = class_counts.get(1, 0)
    n_bad = class_counts.get(0, 0)
    if is_good.all() or not is_good.any():
        return CompressionClassifier(
            b"", b"", (float(np.log((n_good + 1) / (n_bad + 1))), 0, 0)
        )
    folds = np.arange(len(texts)) % _N_FOLDS
    features = np.empty((len(texts), 2))
    for fold in np.unique(folds):
        held_out = folds == fold
        features[held_out] = measure(
            _filter_by_mask(texts, held_out), *build_dictionaries(~held_out)
        )
    # Weight each class by its total label count, regardless of how many rows were sampled.
    sample_weights = np.where(is_good, n_good / is_good.sum(), n_bad / (~is_good).sum())
    weights = _calibrate(features, is_good, sample_weights / sample_weights.mean())
    return CompressionClassifier(
        *build_dictionaries(np.ones(len(texts), bool)), weights
    )


def _deduplicate_consistent_labels(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, dropping keys with conflicting labels."""
    label_ranges = df.groupBy(key).agg(
        F.min("quality").alias("quality"), F.max("quality").alias("top")
    )
    return label_ranges.filter("quality = top").drop("top")


def _sample_per_class(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample (text, quality) within the per-class row and byte limits, in deterministic order."""
    good_labels, bad_labels = (
        labels.filter(col("quality") == quality)
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
        for quality in (1, 0)
    )
    texts = docs.select("doc_id", col("text").cast("binary"))
    sampled = texts.join(broadcast(good_labels.union(bad_labels)), "doc_id")
    sampled = _deduplicate_consistent_labels(
        sampled.filter(length("text").between(1, max_bytes)), "text"
    )
    cumulative_window = Window.partitionBy("quality").orderBy("hash")
    within_limits = (count("*").over(cumulative_window) <= max_rows) & (
        F.sum(length("text")).over(cumulative_window) <= max_bytes
    )
    flagged = sampled.withColumn("hash", xxhash64("text")).withColumn(
        "within", within_limits
    )
    sort_keys = [("quality", "ascending"), ("hash", "ascending")]
    return flagged.filter("within").toArrow().sort_by(sort_keys)


def _filter_by_mask(texts: Sequence[bytes], mask: np.ndarray) -> list[bytes]:
    return [texts[index] for index in np.flatnonzero(mask)]


def _calibrate(
    features: np.ndarray, is_good: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, ...]:
    """Fit a weighted logistic regression with a small ridge penalty using Newton's method."""
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 1e-9)
    design = np.column_stack([np.ones(len(features)), (features - mean) / scale])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_ITERATIONS):
        fitted = logistic(design[:, 1:], weights)
        gradient = (
            design.T @ (sample_weights * (fitted - is_good)) + _RIDGE_PENALTY * weights
        )
        hessian = (design.T * (sample_weights * fitted * (1 - fitted))) @ design
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        weights -= step / max(1.0, np.abs(step).max())
    coefficients = weights[1:] / scale
    return (float(weights[0] - coefficients @ mean), *coefficients.tolist())
