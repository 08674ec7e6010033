"""Score document quality with kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, 2007), which makes the regression linear:
each partition sums its normal equations, and a small system is solved once. Isotonic regression then calibrates ridge
scores into probabilities. It is fitted on leave-one-out scores, so both steps can use every example without bias.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.llm.arrays import is_run_start, group_sums, make_list_array
from wattmill.llm.blocks import (
    Columns,
    split_into_blocks,
    map_blocks,
    sum_over_partitions,
    with_computed_columns,
)
from wattmill.llm.words import Words, to_byte_buffer
from wattmill.workspace import discarding_scratch, materialize

_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = (
    string.ascii_lowercase + "".join(map(chr, range(128, 256))),
    string.ascii_uppercase,
    string.digits,
    _PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _PUNCTUATION),
    " \t\v\f\r",
    "\n",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in members for members in _BYTE_CLASSES] for byte in range(256)], float
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 8

# The regression targets are 0 and 1. For calibration, scores are clipped to this range and binned in steps of 0.001.
_SCORE_RANGE = -1.0, 2.0
_SCORE_DECIMALS = 3


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text: length statistics, byte entropy, and byte-class, word-length and repetition ratios."""
    data, offsets = to_byte_buffer(texts)
    histograms = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    frequencies = histograms / np.maximum(np.diff(offsets), 1)[:, None]
    entropy = -(frequencies * np.log(np.maximum(frequencies, 1e-12))).sum(axis=1)

    words = Words.of(texts)
    lengths = words.end - words.start
    counts = words.counts

    def mean(values: np.ndarray) -> np.ndarray:
        return group_sums(values.astype(np.int64), words.offsets) / np.maximum(
            counts, 1
        )

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        ngram_counts = np.maximum(counts - n + 1, counts > 0)
        return (ngram_counts - np.diff(words.shingles(n)[1])) / np.maximum(
            ngram_counts, 1
        )

    repeats_previous = ~is_run_start(
        words.hashes(), np.repeat(np.arange(len(texts)), counts)
    )
    ratios = [
        frequencies @ _BYTE_CLASS_MATRIX,
        mean(lengths <= 3),
        mean(lengths >= 20),
        mean(repeats_previous),
        duplicate_ngram_ratio(1),
        duplicate_ngram_ratio(3),
    ]
    return np.column_stack(
        [np.log1p(counts), np.log1p(mean(lengths)), entropy, *map(np.sqrt, ratios)]
    )


@dataclass(frozen=True)
class QualityModel:
    """Random Fourier feature parameters, ridge weights, and a monotonic score-to-probability calibration curve."""

    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, statistics: np.ndarray) -> np.ndarray:
        fourier_features = np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )
        return np.column_stack([fourier_features, np.ones(len(fourier_features))])

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return np.interp(
            self.features(compute_text_statistics(texts)) @ self.weights, *self.curve
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: int = 512,
    bandwidth: float = 1.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on every document listed in ``labels`` (``doc_id``, ``quality`` 0 or 1), using only its text.

    The kernel width is ``bandwidth`` times the typical distance of standardized statistics from their mean. Null labels
    are ignored, duplicate rows count once, and conflicting labels are averaged. With no training examples, the model
    gives every text a score of 1, so that nothing is rejected without evidence.
    """
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((_NUM_STATISTICS, features)) / (
        bandwidth * np.sqrt(_NUM_STATISTICS)
    )
    model = QualityModel(
        directions,
        rng.uniform(0, 2 * np.pi, features),
        np.zeros(features + 1),
        (np.ones(1),) * 2,
    )
    with discarding_scratch():
        examples = materialize(_build_training_examples(docs, labels)).withColumn(
            "weight", F.lit(features)
        )
        stddevs = examples.agg(
            *(F.stddev_pop(F.col("statistics")[i]) for i in range(_NUM_STATISTICS))
        ).first()
        if stddevs[0] is None:
            return model
        # Floor the standard deviation so a near-constant statistic cannot dominate the distance to unseen texts.
        model = replace(
            model, frequencies=directions / np.maximum(stddevs, 0.05)[:, None]
        )
        gram, moments = _build_normal_equations(examples, model)
        inverse = _invert_matrix(gram + np.diag([ridge] * features + [1e-6]))
        model = replace(model, weights=(inverse * moments).sum(axis=1))
        return replace(model, curve=_fit_calibration(examples, model, inverse))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (the probability of good quality) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Every row is scored on its full text; a null text is treated as empty.
    """

    def score_block(block: pa.RecordBatch) -> Columns:
        return {"score": model.probabilities(block["text"])}

    scored_df = with_computed_columns(
        docs, score_block, "score double", text=F.col("text")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join document statistics to labels. Statistics are computed before the join to avoid shuffling the text."""

    def compute_statistics(block: pa.RecordBatch) -> Columns:
        return {
            "statistics": make_list_array(
                compute_text_statistics(block["text"]).ravel(),
                np.arange(len(block) + 1) * _NUM_STATISTICS,
            )
        }

    stats_df = with_computed_columns(
        docs.select("doc_id", "text"),
        compute_statistics,
        "statistics array<double>",
        text=F.col("text"),
    )
    labels = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
        .dropna()
    )
    return (
        stats_df.drop("text")
        .distinct()
        .join(labels, "doc_id")
        .select("statistics", "label")
    )


def _extract_features_and_labels(
    block: pa.RecordBatch, model: QualityModel
) -> tuple[np.ndarray, np.ndarray]:
    return (
        model.features(
            block["statistics"].flatten().to_numpy().reshape(-1, _NUM_STATISTICS)
        ),
        block["label"].to_numpy(),
    )


def _build_normal_equations(
    examples: DataFrame, model: QualityModel
) -> tuple[np.ndarray, np.ndarray]:
    size = len(model.weights) + 1

    def compute_partition_gram(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        gram = np.zeros((size, size))
        for block in split_into_blocks(batches):
            augmented = np.column_stack(_extract_features_and_labels(block, model))
            gram += augmented.T @ augmented
        return gram[np.triu_indices(size)] if gram.any() else None

    gram = np.zeros((size, size))
    gram[np.triu_indices(size)] = sum_over_partitions(
        examples, compute_partition_gram, size * (size + 1) // 2
    )
    gram += np.triu(gram, 1).T
    return gram[:-1, :-1], gram[:-1, -1]


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix by Gauss-Jordan elimination.

    NumPy's built-in inverse uses a thread pool and can hang in a process that has forked to start Spark.
    """
    inverse = matrix.copy()
    identity = np.eye(len(matrix))
    for pivot, unit_vector in enumerate(identity):
        column = inverse[:, pivot].copy()
        inverse[:, pivot] = unit_vector
        inverse[pivot] /= column[pivot]
        column[pivot] = 0
        inverse -= np.outer(column, inverse[pivot])
    return inverse


def _fit_calibration(
    examples: DataFrame, model: QualityModel, inverse: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def score_leave_one_out(block: pa.RecordBatch) -> Columns:
        features, label = _extract_features_and_labels(block, model)
        leverage = ((features @ inverse) * features).sum(axis=1)
        score = (features @ model.weights - leverage * label) / np.maximum(
            1 - leverage, 1e-9
        )
        return {
            "score": score.clip(*_SCORE_RANGE).round(_SCORE_DECIMALS),
            "label": label,
        }

    scores_df = map_blocks(examples, score_leave_one_out, "score double, label double")
    return fit_isotonic_regression(
        *np.array(
            sorted(
                scores_df.groupBy("score").agg(F.sum("label"), F.count("*")).collect()
            )
        ).T
    )


def fit_isotonic_regression(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-decreasing positive rates to ascending scores with the pool adjacent violators algorithm (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([positives, counts, np.ones(len(counts))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    positives, counts, pool_sizes = np.array(pools).T
    return scores, np.repeat(positives / counts, pool_sizes.astype(int))
