import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keelwatch.llm import queries
from keelwatch.llm.quality_classifier import (
    RIDGE,
    STATISTICS,
    QualityClassifier,
    describe,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_df, generate_text
from tests.support import assert_same_rows, index_by_key, records, read_table_records

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def ring(spark):
    """Return (statistics, labels, model, scored rows by doc_id) for a model trained on the first 600 rows.

    Positive examples lie inside a circle, so the classes are not linearly separable.
    """
    statistics = np.zeros((900, len(STATISTICS)))
    statistics[:, :2] = np.random.default_rng(0).normal(size=(900, 2)) * [1, 50]
    labels = (np.hypot(statistics[:, 0], statistics[:, 1] / 50) < 1.2).astype(int)
    stats_df = make_df(
        spark, enumerate(statistics.tolist()), "doc_id bigint, statistics array<double>"
    )
    model = QualityClassifier.fit(
        stats_df,
        make_df(spark, enumerate(labels[:600].tolist()), LABEL_SCHEMA),
        bandwidth=1.5,
    )
    return statistics, labels, model, index_by_key(model.score(stats_df), "doc_id")


def test_features_approximate_gaussian_kernel(ring):
    statistics, _, model, _ = ring
    points = (statistics[:, :2] / statistics[:, :2].std(axis=0))[:80]
    features = model.features(statistics[:80])
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 1.5**2))
    assert np.abs(features @ features.T - kernel).mean() < 0.05


def test_aggregated_normal_equations_match_closed_form_ridge_solution(ring):
    statistics, labels, model, _ = ring
    features = model.features(statistics[:600])
    centred_labels = labels[:600] - labels[:600].mean()
    expected_weights = features.T @ np.linalg.solve(
        features @ features.T + RIDGE * np.eye(600), centred_labels
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-7)


def test_calibrated_scores_are_monotonic_and_predict_holdout_labels(ring):
    _, labels, _, scored_by_id = ring
    scores = [
        row["score"]
        for row in sorted(scored_by_id.values(), key=lambda row: row["ridge_score"])
    ]
    assert scores == sorted(scores) and (scores[0], scores[-1]) == (0, 1)
    holdout_scores = np.array(
        [scored_by_id[doc_id]["score"] for doc_id in range(600, 900)]
    )
    assert ((holdout_scores >= 0.5) == labels[600:]).mean() > 0.95
    assert holdout_scores.mean() == pytest.approx(labels[600:].mean(), abs=0.03)


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([(0, None), (1, 7), (None, 1), (99, 1)], 0.5),
        ([(0, 1), (3, 1)], 1),
        ([(3, 0), (3, 1)], 0.5),
    ],
)
def test_handles_edge_case_texts_and_degenerate_labels(spark, labels, score):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 200_000)]),
        (3, EDGE_CASE_TEXTS[3]),
        (None, "no id"),
    ]
    stats_df = describe(documents(spark, rows))
    scored_df = QualityClassifier.fit(
        stats_df, make_df(spark, labels, LABEL_SCHEMA), n_features=16
    ).score(stats_df)
    assert [row["score"] for row in records(scored_df)] == pytest.approx(
        [score] * len(rows)
    )


def test_handles_empty_table(spark):
    stats_df = describe(documents(spark, []))
    assert (
        QualityClassifier.fit(stats_df, make_df(spark, [], LABEL_SCHEMA))
        .score(stats_df)
        .count()
        == 0
    )


def test_quality_scores_query_predicts_holdout_labels_without_leakage(
    spark, sample, tmp_path
):
    scored_by_id = index_by_key(queries.quality_scores(spark, sample), "doc_id")
    labels = read_table_records(sample, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scored_by_id.items()
    )
    for quality in (0, 1):
        class_rows = [
            scored_by_id[row["doc_id"]] for row in labels if row["quality"] == quality
        ]
        assert (
            np.mean(
                [row["predicted"] == quality for row in class_rows if row["held_out"]]
            )
            >= 0.95
        )

    flipped_labels = [
        row | {"quality": row["quality"] ^ scored_by_id[row["doc_id"]]["held_out"]}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    docs_table = pq.read_table(
        f"{sample}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)), scored_by_id.values()
    )
