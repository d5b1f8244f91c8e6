"""Test the quality classifier's kernel approximation, ridge regression, calibration and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from cardloom.llm.quality_model import (
    FourierMap,
    compute_document_statistics,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from cardloom.llm.queries import quality_scores
from cardloom.operators.joins import create_small_df
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns
from tests.support import read_table_rows, values

# Odd IDs are high quality; even IDs are synthetic junk (uppercase with excessive punctuation).
TEXTS = [
    (
        generate_prose(n, 40 + n)
        if n % 2
        else generate_prose(n, 40 + n).upper().replace(" ", "!! ")
    )
    for n in range(60)
]


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).standard_normal((20, 3))
    features = FourierMap.draw(np.full(3, 2.0), 20_000, seed=0).apply(points)
    squared_distances = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_isotonic_curve_pools_violators_by_weight():
    _, curve = fit_isotonic_curve(
        np.arange(5.0), np.array([0, 1, 1, 0, 2]), np.array([1, 1, 3, 1, 2])
    )
    assert curve == pytest.approx([0, 0.4, 0.4, 0.4, 1])


def test_distributed_fit_matches_local_ridge_regression(spark, monkeypatch):
    monkeypatch.setattr("cardloom.llm.quality_model._EXAMPLES_PER_TASK", 10)
    docs = documents(spark, enumerate(TEXTS)).repartition(5)
    model = fit_quality_model(
        docs, labels(spark, [(n, n % 2) for n in range(60)]), features=32, ridge=0.5
    )
    features = model.fourier.apply(compute_document_statistics(pa.array(TEXTS)))
    targets = np.arange(60) % 2 - 0.5
    assert model.weights == pytest.approx(
        np.linalg.solve(features.T @ features + 0.5 * np.eye(32), features.T @ targets)
    )


def test_handles_edge_case_rows(spark):
    edge_case_rows = [
        (100, None),
        (101, ""),
        (102, generate_prose(7, 800_000)),
        (None, TEXTS[1]),
        (1, TEXTS[1]),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(TEXTS), *edge_case_rows])
    )
    label_rows = [(n, n % 2) for n in range(40)] + [
        (1, 1),
        (41, None),
        (43, 7),
        (None, 0),
        (999, 0),
    ]
    scored_df = score_quality(
        docs,
        fit_quality_model(docs, with_conflicting_columns(labels(spark, label_rows))),
    )
    actual = values(scored_df, "doc_id", "score", "predicted")
    scores = {doc_id: score for doc_id, score, _ in actual}
    assert len(actual) == 65 and all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in actual
    )
    assert [scores[n] >= 0.5 for n in range(60)] == [n % 2 == 1 for n in range(60)]
    assert scores[100] == pytest.approx(scores[101]) and scores[None] == pytest.approx(
        scores[1]
    )


@pytest.mark.parametrize(
    ("marks", "expected"),
    [([], (0.5, 1)), ([(1, 0)], (0.0, 0)), ([(1, 0), (1, 1)], (0.5, 1))],
)
def test_handles_empty_single_class_and_conflicting_labels(spark, marks, expected):
    docs = documents(spark, [(1, "one text")])
    model = fit_quality_model(docs, labels(spark, marks))
    assert values(score_quality(docs, model), "score", "predicted") == [expected]


def test_handles_empty_table(spark):
    docs = documents(spark, [])
    assert score_quality(
        docs, fit_quality_model(docs, labels(spark, [(1, 1)]))
    ).isEmpty()


def test_held_out_accuracy(spark, data_dir):
    predictions = {row.doc_id: row for row in quality_scores(spark, data_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    labelled = [
        (row["quality"], predictions[row["doc_id"]])
        for row in read_table_rows(data_dir, "labels")
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for label, row in labelled
                    if label == quality and row.held_out
                ]
            )
            > 0.9
        )
