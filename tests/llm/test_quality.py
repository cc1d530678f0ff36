import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_and_check_passthrough,
    words,
)
from tillhouse.llm.quality import (
    FourierFeatureMap,
    drop_low_quality,
    fit_quality_model,
    fit_isotonic_curve,
    quality_score,
    compute_text_statistics,
)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def example(seed):
    """Return a (text, label) pair: clean prose (1) or one of three kinds of deliberately corrupted text (0)."""
    length = random.Random(seed).randint(40, 400)
    corrupted_texts = (
        "!! ".join(words(seed, length)).upper(),
        " | ".join(words(seed, length)),
        f"{generate_text(seed, 10)}\n" * 20,
    )
    return (
        (corrupted_texts[seed % 6], 0)
        if seed % 6 < 3
        else (generate_text(seed, length), 1)
    )


@pytest.fixture(scope="module")
def model(spark):
    """Quality model trained with label noise: every 23rd label is flipped."""
    rows = [(seed, example(seed)[0]) for seed in range(600)]
    labels = [(seed, example(seed)[1] ^ (seed % 23 == 0)) for seed in range(600)]
    return fit_quality_model(documents(spark, rows), create_labels_df(spark, labels))


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatureMap.draw(
        np.full(3, -9), np.full(3, 9), bandwidths, 20_000, 0
    )(points)[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_isotonic_calibration_matches_min_max_formula():
    rng = random.Random(6)
    bins = [(i, (count := rng.randint(1, 9)), rng.randint(0, count)) for i in range(25)]

    def positive_rate(first, last):
        return sum(positives for _, _, positives in bins[first : last + 1]) / sum(
            count for _, count, _ in bins[first : last + 1]
        )

    expected = [
        max(
            min(positive_rate(first, last) for last in range(i, 25))
            for first in range(i + 1)
        )
        for i in range(25)
    ]
    assert np.interp(range(25), *fit_isotonic_curve(bins)) == pytest.approx(expected)


def test_model_classifies_unseen_documents(model):
    texts, labels = zip(*map(example, range(1000, 1300)), strict=True)
    assert np.mean((model(pa.array(texts)).to_numpy() >= 0.7) == labels) >= 0.98


def test_score_uses_full_text_and_is_independent_of_other_rows(model):
    clean_text = generate_text(1, 300)
    corrupted_text = clean_text + " | ".join(words(2, 30_000))
    scores = model(pa.array([corrupted_text, "", clean_text])).to_pylist()
    assert scores[0] < 0.7 <= scores[2] == model(pa.array([clean_text]))[0].as_py()
    assert np.isfinite(
        compute_text_statistics(pa.array([text or "" for _, text in EDGE_CASE_ROWS]))
    ).all()


def test_scores_are_between_0_and_1_for_edge_case_rows_and_labels(spark, odd_documents):
    labels_df = create_labels_df(
        spark,
        [
            (1, 1),
            (4, 1),
            (5, 0),
            (5, 1),
            (5, 1),
            (6, None),
            (None, 0),
            (99, 0),
            (2**63 - 1, 0),
        ],
    )
    scored_df = odd_documents.withColumn(
        "score", quality_score(fit_quality_model(odd_documents, labels_df))
    )
    rows = collect_and_check_passthrough(scored_df, "score")
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert [row["score"] for row in rows if not (row["text"] or "").strip()] == [0] * 4


def test_drops_only_blank_texts_when_there_are_no_labels(spark, odd_documents):
    filtered_df = drop_low_quality(
        odd_documents, fit_quality_model(odd_documents, create_labels_df(spark, []))
    )
    assert len(collect_and_check_passthrough(filtered_df)) == len(EDGE_CASE_ROWS) - 4


def test_keeps_all_documents_when_all_labels_are_positive(spark):
    docs_df = documents(spark, [(1, generate_text(1)), (2, generate_text(2))])
    assert (
        drop_low_quality(
            docs_df, fit_quality_model(docs_df, create_labels_df(spark, [(1, 1)]))
        ).count()
        == 2
    )


def test_empty_input_returns_no_rows(spark, no_documents):
    assert (
        drop_low_quality(
            no_documents,
            fit_quality_model(no_documents, create_labels_df(spark, [(1, 1)])),
        ).count()
        == 0
    )
