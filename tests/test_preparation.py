import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from keelwatch.operators import sampling
from keelwatch.operators.preprocessing.encoding import LabelEncoder
from keelwatch.operators.preprocessing.isolation import IsolationForests
from keelwatch.operators.preprocessing.preprocessor import (
    NotFittedError,
    Preprocessor,
    RowScreen,
    Settings,
)
from keelwatch.operators.preprocessing.steps import Imputer, OutlierBounds, Scaler
from keelwatch.operators.staging import create_literal_df
from keelwatch.plans import preparation
from keelwatch.plans.defaults import MEASURES
from tests.brute_force import group_rows, is_number
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    index_by_key,
    records,
    read_table_records,
)

COLUMNS = ["a.b", "visits", "sparse", "flat", "tag"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with 60 regular rows, one outlier row and two rows with missing or non-finite values."""
    data = [
        (i, float(i % 20), i % 7, None, 0.1, "xyz"[i % 3], datetime(2025, 3, 1))
        for i in range(60)
    ]
    data += [
        (60, 900.0, 3, 1.0, 0.1, "x", None),
        (61, NAN, None, None, 0.1, None, None),
        (62, INF, 2, None, 0.1, "y", None),
    ]
    schema = "id long, `a.b` double, visits long, sparse double, flat double, tag string, seen timestamp_ntz"
    return create_literal_df(spark, data, schema)


@pytest.mark.parametrize(
    ("settings", "least_rows", "most_rows"),
    [
        (Settings(), 63, 63),
        (
            Settings(
                missing_strategy="mode",
                encode_text=True,
                outlier_method="zscore",
                assess_quality=False,
            ),
            63,
            63,
        ),
        (
            Settings(
                missing_strategy="drop", outlier_action="remove", assess_quality=False
            ),
            60,
            60,
        ),
        (
            Settings(
                missing_strategy="knn",
                key="id",
                outlier_method=None,
                assess_quality=False,
            ),
            63,
            63,
        ),
        (
            Settings(
                outlier_method="isolation_forest",
                outlier_action="remove",
                key="id",
                assess_quality=False,
            ),
            49,
            62,
        ),
    ],
    ids=["default", "encoded", "strict", "neighbours", "forest"],
)
def test_reloaded_preprocessor_produces_same_standardised_rows(
    spark, rows, tmp_path, settings, least_rows, most_rows
):
    fitted = Preprocessor(settings).fit(rows, COLUMNS)
    fitted.save(spark, str(tmp_path))
    transformed = records(Preprocessor.load(spark, str(tmp_path)).transform(rows))
    assert_same_rows(transformed, fitted.transform(rows))
    assert least_rows <= len(transformed) <= most_rows
    assert list(transformed[0]) == ["id", "a.b", "visits", "flat", "tag", "seen"]
    assert {row["flat"] for row in transformed} == {0}
    for name in ["a.b", "visits"] + ["tag"] * settings.encode_text:
        values = [row[name] for row in transformed]
        assert (np.mean(values), np.std(values)) == pytest.approx((0, 1), abs=1e-9)


def test_reloaded_preprocessor_retains_column_summary_and_quality_report(
    spark, rows, tmp_path
):
    Preprocessor().fit(rows, COLUMNS).save(spark, str(tmp_path))
    loaded = Preprocessor.load(spark, str(tmp_path))
    summary = index_by_key(loaded.describe(spark), "column_name")
    assert [name for name in COLUMNS if not summary[name]["is_kept"]] == ["sparse"]
    assert (summary["visits"]["low"], summary["visits"]["high"]) == (
        1 - 1.5 * 3.5,
        4.5 + 1.5 * 3.5,
    )
    quality = index_by_key(loaded.quality, "column_name")["a.b"]
    assert (
        quality["missing_count"],
        quality["outlier_count"],
        quality["max_value"],
    ) == (1, 2, 900)


def test_unfitted_preprocessor_raises_on_transform_and_save(spark, rows, tmp_path):
    with pytest.raises(NotFittedError):
        Preprocessor().transform(rows)
    with pytest.raises(NotFittedError):
        Preprocessor().save(spark, str(tmp_path))


@pytest.mark.parametrize(
    "settings",
    [
        {"scaling": "log"},
        {"missing_strategy": "knn"},
        {"outlier_method": "isolation_forest", "key": "id"},
    ],
)
def test_invalid_config_is_rejected(settings):
    with pytest.raises(ValueError):
        Settings(**settings)


def test_steps_fitted_on_insufficient_data_leave_values_unchanged_or_null(rows):
    empty_df = rows.where("id < 0")
    single_row_df = rows.where("id = 5")
    assert (
        Preprocessor(Settings(assess_quality=False)).fit(empty_df, COLUMNS).kept == []
    )
    assert Imputer.fit(empty_df, ["visits", "tag"], "mode").values == {
        "visits": None,
        "tag": None,
    }
    assert (
        Scaler.fit(empty_df, ["visits"])
        .transform(rows)
        .where("visits IS NOT NULL")
        .isEmpty()
    )
    assert (
        OutlierBounds.fit(single_row_df, ["a.b"], "zscore").remove(rows).count() == 63
    )


def test_mode_imputation_breaks_ties_by_smallest_value(rows):
    assert Imputer.fit(rows, ["a.b", "tag"], "mode").values == {"a.b": 0.0, "tag": "x"}


def test_strict_encoding_raises_on_unseen_category(rows):
    encoder = LabelEncoder.fit(rows.where("tag <> 'y'"), ["tag"])
    assert {row.tag for row in encoder.transform(rows).collect()} == {0, 1, None}
    assert (
        len(
            encoder.transform(
                rows.where("tag IS DISTINCT FROM 'y'"), strict=True
            ).collect()
        )
        == 42
    )
    with pytest.raises(PySparkException, match="Unseen category 'y' in column tag"):
        encoder.transform(rows, strict=True).collect()


def test_row_screen_drops_invalid_rows_and_sparse_columns(rows):
    screen = RowScreen.fit(rows, COLUMNS[:4])
    assert_same_rows(screen.transform(rows), rows.where("id < 60").drop("sparse"))


def test_isolation_forests_flag_distribution_tails(spark, sample):
    examples = read_table_records(sample, "churn_examples")
    cells_by_column = group_rows(
        records(preparation.isolation_outliers(spark, sample)), "column_name"
    )
    for name in MEASURES:
        cells = cells_by_column[name]
        assert {(c["row_id"], c["value"]) for c in cells} == {
            (r["row_id"], r[name]) for r in examples if is_number(r[name])
        }
        assert len({(c["value"], c["score"]) for c in cells}) == len(
            {c["value"] for c in cells}
        )
        cutoff = np.quantile([cell["score"] for cell in cells], 0.9)
        assert all(
            0 < cell["score"] < 1 and cell["is_outlier"] == (cell["score"] > cutoff)
            for cell in cells
        )
    for name in ("income", "monthly_usage_gb"):
        values = [cell["value"] for cell in cells_by_column[name]]
        outliers, (q1, q3) = [
            c["value"] for c in cells_by_column[name] if c["is_outlier"]
        ], np.quantile(values, [0.25, 0.75])
        assert len(outliers) >= 0.08 * len(values) and max(values) in outliers
        assert not any(q1 <= value <= q3 for value in outliers)


def test_isolation_forests_ignore_partitioning_and_constant_columns(rows):
    forests = IsolationForests.fit(rows, "id", ["a.b", "flat", "sparse"])
    assert forests == IsolationForests.fit(
        rows.repartition(3, "tag"), "id", ["a.b", "flat", "sparse"]
    )
    outliers = records(forests.score_cells(rows, ["id"]).where("is_outlier"))
    assert {cell["column_name"] for cell in outliers} == {"a.b"}
    assert {row.id for row in forests.remove(rows).collect()} == set(range(63)) - {
        cell["id"] for cell in outliers
    }


def test_splits_have_exact_sizes(spark, dirty):
    assignments = list(
        index_by_key(preparation.train_test_split(spark, dirty), "row_id").values()
    )
    size = sum(
        row["churn"] is not None for row in read_table_records(dirty, "churn_examples")
    )
    test_size = math.ceil(size / 5)
    for name in ("plain", "stratified"):
        assert Counter(row[name] for row in assignments) == {
            "test": test_size,
            "train": size - test_size,
        }
        first_half = sorted(assignments, key=lambda row: row["row_id"])[: size // 2]
        assert np.mean([row[name] == "test" for row in first_half]) == pytest.approx(
            0.2, abs=0.03
        )
    for stratum in group_rows(assignments, "churn").values():
        assert (
            abs(
                sum(row["stratified"] == "test" for row in stratum)
                - test_size * len(stratum) / size
            )
            < 1
        )


@pytest.mark.parametrize(
    ("size", "share", "wanted"),
    [(1, 0.2, 1), (15, 0.2, 3), (100, 0.07, 7), (101, 0.5, 51)],
)
def test_stratified_split_is_proportional_and_independent_of_partitioning(
    spark, size, share, wanted
):
    df = spark.range(size).withColumn(
        "stratum", F.nullif(F.floor(F.sqrt("id")), F.lit(2))
    )
    assignments = records(
        sampling.with_split(df, "id", test_share=share, strata=["stratum"])
    )
    assert_same_rows(
        sampling.with_split(
            df.repartition(3, "stratum"), "id", test_share=share, strata=["stratum"]
        ),
        assignments,
    )
    assert sum(row["split"] == "test" for row in assignments) == wanted
    for stratum in group_rows(assignments, "stratum").values():
        assert (
            abs(
                sum(row["split"] == "test" for row in stratum)
                - wanted * len(stratum) / size
            )
            < 1
        )


def test_folds_are_balanced_and_shuffled(spark, dirty):
    assignments = records(preparation.assign_folds(spark, dirty).orderBy("row_id"))
    groups = [
        ("fold", assignments),
        *(
            ("stratified_fold", group)
            for group in [assignments, *group_rows(assignments, "churn").values()]
        ),
    ]
    for name, group in groups:
        folds = [row[name] for row in group]
        assert np.ptp(np.bincount(folds, minlength=5)) <= 1
        assert np.bincount(np.diff(folds) % 5).max() < len(folds) / 5 + 4 * math.sqrt(
            0.16 * len(folds)
        )
