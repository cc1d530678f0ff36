"""Score document quality from text statistics using Gaussian kernel ridge regression, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel with a fixed-size linear model. Each
partition of labelled rows accumulates its normal equations, and only the total is collected and solved.
Sums are tracked per fold, so every labelled row gets an out-of-fold score. These scores select the ridge
penalty, and isotonic regression on their histogram maps scores to probabilities.

A score depends only on the full text, so identical texts score the same and other columns are unaffected.
Texts with no words, including nulls, score 0 and are excluded from training. Duplicate rows count once per
occurrence in training, and empty input produces empty output.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrow_text import (
    TextTokens,
    matrix_to_lists,
    lists_to_matrix,
    map_texts,
    get_bytes_and_offsets,
    find_run_starts,
)
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.selection import split_possible_matches
from tillhouse.sources.scratch import materialize, materialize_with_count

DEFAULT_QUALITY_THRESHOLD = 0.7

_NUM_FOLDS = 5
_RIDGE_PENALTIES = (0.01, 0.03, 0.1, 0.3, 1, 3, 10)
_BINS_PER_UNIT = 500

# Character classes whose proportions are measured in each text. All other bytes count as letters.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
    "\"'()-/:;[]",
)
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute length, repetition and composition statistics per text. Column 0 is zero only for texts with no words."""
    words = TextTokens.words(texts)
    lines = TextTokens.of(pc.split_pattern(texts, "\n"))
    word_count = np.maximum(words.per_text(), 1)
    line_count = np.maximum(lines.per_text(), 1)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    distinct_words, max_word_frequency = _count_distinct_and_max_frequency(
        words.owners, words.codes, len(texts)
    )
    distinct_lines, _ = _count_distinct_and_max_frequency(
        lines.owners, lines.codes, len(texts)
    )
    distinct_trigrams, _ = _count_distinct_and_max_frequency(
        *words.ngrams(3), len(texts)
    )

    data, offsets = get_bytes_and_offsets(texts)
    byte_classes = _CLASS_OF_BYTE[data]
    class_counts = [
        np.diff(np.searchsorted(np.flatnonzero(byte_classes == class_id), offsets))
        for class_id in range(1, len(_CHARACTER_CLASSES) + 1)
    ]
    return np.column_stack(
        [
            np.log1p(words.per_text()),
            np.log1p(words.per_text(word_lengths) / word_count),
            np.log(word_count / line_count),
            words.per_text(word_lengths <= 3) / word_count,
            words.per_text(pc.utf8_is_alpha(pc.utf8_rtrim(words.distinct, ".,")))
            / word_count,
            lines.per_text(pc.match_substring_regex(lines.distinct, r"[.!?\"]\s*$"))
            / line_count,
            distinct_words / word_count,
            (max_word_frequency - 1) / word_count,
            distinct_lines / line_count,
            distinct_trigrams / np.maximum(word_count - 2, 1),
            *np.sqrt(class_counts / np.maximum(np.diff(offsets), 1)),
        ]
    )


@dataclass(frozen=True)
class FourierFeatureMap:
    """Random Fourier features whose inner products approximate a Gaussian kernel on standardised statistics."""

    low: np.ndarray
    high: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls,
        low: np.ndarray,
        high: np.ndarray,
        bandwidths: np.ndarray,
        num_features: int,
        seed: int,
    ) -> FourierFeatureMap:
        """Sample a feature map for the given kernel bandwidths. Its inputs are clipped to ``low`` and ``high``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(bandwidths), num_features)) / bandwidths[:, None]
        )
        return cls(low, high, frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return each row's features, with a trailing 1 for the intercept."""
        cosines = np.cos(
            np.clip(statistics, self.low, self.high) @ self.frequencies + self.phases
        )
        return np.column_stack(
            [cosines * np.sqrt(2 / len(self.phases)), np.ones(len(cosines))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights with a monotonic calibration curve defined by ``knots`` and ``probabilities``."""

    features: FourierFeatureMap
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        statistics = compute_text_statistics(texts)
        scores = np.interp(
            (self.features(statistics) * self.weights).sum(axis=1),
            self.knots,
            self.probabilities,
        )
        return pa.array(np.where(statistics[:, 0] > 0, scores, 0.0))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    features: int = 384,
    bandwidth: float = 1.5,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all documents with a ``quality`` of 0 or 1 in ``labels`` (doc_id, quality).

    The kernel width is ``bandwidth`` times the typical distance of a document from the mean. Null labels and
    ids are ignored, and multiple labels for one id are averaged. With no training examples, every text
    containing at least one word scores 1.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col("quality").cast("double")
    ).dropna()
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label")), "labels"
    )
    candidates, _ = split_possible_matches(
        documents.select(F.col("doc_id").cast("bigint"), "text"), valid_labels, "doc_id"
    )
    stats_df = candidates.select(
        "doc_id",
        map_texts(
            lambda texts: matrix_to_lists(compute_text_statistics(texts)),
            "array<double>",
        ).alias("statistics"),
        # Assign duplicate texts to the same fold to prevent data leakage.
        F.pmod(F.hash(text_or_empty()), F.lit(_NUM_FOLDS)).alias("fold"),
    )
    has_words = F.col("statistics")[0] > 0
    examples, count = materialize_with_count(
        stats_df.join(valid_labels, "doc_id").drop("doc_id"), "examples", has_words
    )
    if not count:
        (empty_stats,) = compute_text_statistics(pa.array([""]))
        return QualityModel(
            FourierFeatureMap.draw(
                empty_stats, empty_stats, np.ones_like(empty_stats), 1, seed
            ),
            *np.ones((3, 2)),
        )

    # Each partition emits a full set of partial sums, so limit the partition count to the number of cores.
    examples = examples.filter(has_words).coalesce(
        documents.sparkSession.sparkContext.defaultParallelism
    )
    summary = examples.agg(
        Summarizer.metrics("min", "max", "std").summary(array_to_vector("statistics"))
    ).first()[0]
    low, high, stddev = (vector.toArray() for vector in summary)
    # Floor the standard deviation so that near-constant statistics do not dominate the distances.
    bandwidths = np.maximum(stddev, 0.05) * bandwidth * np.sqrt(len(stddev))
    feature_map = FourierFeatureMap.draw(low, high, bandwidths, features, seed)
    weights, fold_weights = _solve_ridge_cv(
        _build_normal_equations(examples, feature_map)
    )
    return QualityModel(
        feature_map,
        weights,
        *fit_isotonic_curve(
            _build_held_out_histogram(examples, feature_map, fold_weights)
        ),
    )


def quality_score(model: QualityModel) -> Column:
    """Return the probability, from 0 to 1, that ``text`` would be labelled high quality."""
    return map_texts(model, "double")


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged and without a shuffle."""
    return documents.filter(quality_score(model) >= threshold)


def fit_isotonic_curve(
    histogram: list[tuple[float, int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic knots and probabilities to (score, count, positives) bins by pooling adjacent violators."""
    pools: list[tuple[float, float, int, float]] = []
    for score, count, positives in sorted(histogram):
        start = score
        while pools and pools[-1][3] * count >= positives * pools[-1][2]:
            start, _, previous_count, previous_positives = pools.pop()
            count, positives = count + previous_count, positives + previous_positives
        pools.append((start, score, count, positives))
    probability_by_knot = {
        score: positives / count
        for start, end, count, positives in pools
        for score in (start, end)
    }
    return np.array(list(probability_by_knot)), np.clip(
        list(probability_by_knot.values()), 0, 1
    )


def _count_distinct_and_max_frequency(
    text_indices: np.ndarray, values: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct value count and maximum value frequency, comparing only the low 40 bits."""
    keys = np.sort(text_indices << 40 | values.astype(np.int64) & (1 << 40) - 1)
    starts = find_run_starts(keys)
    max_frequency = np.zeros(num_texts, np.int64)
    np.maximum.at(max_frequency, keys[starts] >> 40, np.diff(starts, append=len(keys)))
    return np.bincount(keys[starts] >> 40, minlength=num_texts), max_frequency


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatureMap
) -> np.ndarray:
    """Compute each fold's Gram matrix [Z y]'[Z y] of features and labels, which contains Z'Z, Z'y and y'y."""
    dim = len(feature_map.phases) + 2

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_NUM_FOLDS, dim, dim))
        for batch in batches:
            rows = np.column_stack(
                [feature_map(lists_to_matrix(batch["statistics"])), batch["label"]]
            )
            for fold in range(_NUM_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows.T @ fold_rows
        yield pa.record_batch(
            {
                "line": np.arange(_NUM_FOLDS * dim),
                "sums": matrix_to_lists(sums.reshape(-1, dim)),
            }
        )

    partial_sums = examples.mapInArrow(
        compute_partial_sums, "line bigint, sums array<double>"
    )
    totals = dict(
        partial_sums.groupBy("line")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    )
    return np.array(
        [totals[row_index].toArray() for row_index in sorted(totals)]
    ).reshape(_NUM_FOLDS, dim, dim)


def _solve_ridge_cv(fold_grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the full-data and leave-one-fold-out weights for the penalty with the lowest cross-validation error."""
    total_gram = fold_grams.sum(axis=0)

    def solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
        return np.linalg.solve(
            gram[:-1, :-1] + penalty * np.eye(len(gram) - 1), gram[:-1, -1]
        )

    def compute_cv_error(penalty: float) -> float:
        residual_coefs = (
            np.append(solve_ridge(total_gram - gram, penalty), -1)
            for gram in fold_grams
        )
        return sum(
            coefs @ gram @ coefs
            for coefs, gram in zip(residual_coefs, fold_grams, strict=True)
        )

    best_penalty = min(_RIDGE_PENALTIES, key=compute_cv_error)
    return solve_ridge(total_gram, best_penalty), np.array(
        [solve_ridge(total_gram - gram, best_penalty) for gram in fold_grams]
    )


def _build_held_out_histogram(
    examples: DataFrame, feature_map: FourierFeatureMap, fold_weights: np.ndarray
) -> list[tuple[float, int, float]]:
    """Aggregate the labelled rows' out-of-fold scores into at most 1,001 bins of (score, count, positives)."""

    @F.arrow_udf("double")
    def compute_binned_score(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = (
            feature_map(lists_to_matrix(statistics)) * fold_weights[folds.to_numpy()]
        ).sum(axis=1)
        return pa.array(
            np.round(np.clip(scores, -0.5, 1.5) * _BINS_PER_UNIT) / _BINS_PER_UNIT
        )

    bins = examples.select(
        compute_binned_score("statistics", "fold").alias("score"), "label"
    ).groupBy("score")
    return [tuple(row) for row in bins.agg(F.count("*"), F.sum("label")).collect()]
