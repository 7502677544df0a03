import json
import math
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelwatch.operators.drift import detectors, verdicts
from keelwatch.operators.drift.rolling import rolling_baseline_drift
from keelwatch.operators.drift.samples import Samples
from keelwatch.operators.drift.windows import count_window_drift
from keelwatch.operators.staging import create_literal_df
from keelwatch.plans import drift, drift_sql
from keelwatch.plans.defaults import NUMERIC_COLUMNS
from keelwatch.sources.catalog import read_table
from tests import brute_force
from tests.brute_force import SEVERITIES, group_rows
from tests.support import (
    assert_same_rows,
    index_by_key,
    run_sql,
    table,
    read_table_records,
)

DETECTORS = [
    detectors.KolmogorovSmirnov(),
    detectors.PopulationStabilityIndex(),
    detectors.EqualWidthPSI(),
    detectors.ChiSquare(),
    detectors.JensenShannon(),
    drift.Wasserstein(),
]


def make_samples(spark, pairs):
    """Build ``Samples`` from ``{feature: (baseline values, current values)}``."""

    def build_df(index):
        values = [
            (name, value) for name, pair in pairs.items() for value in pair[index]
        ]
        rows = [
            (
                (name, None, value)
                if isinstance(value, str)
                else (name, float(value), None)
            )
            for name, value in values
        ]
        return create_literal_df(
            spark, rows, "feature string, number double, text string"
        )

    return Samples.of(build_df(0), build_df(1), ["feature"])


@pytest.fixture(scope="module")
def made_up(spark):
    rng = np.random.default_rng(42)
    normal = rng.normal(0, 1, 1000).round(1)
    return make_samples(
        spark,
        {
            "identical": (normal, normal),
            "alike": (normal, rng.normal(0, 1, 1000).round(1)),
            "shifted": (normal, rng.normal(2, 1, 1000).round(1)),
            "constant": ([3] * 20, [3.0] * 7),
            "unobserved": ([1, 2, 3], ["4"]),
            "new": ([], [1, 2]),
            "letters": (
                ["a"] * 500 + ["b"] * 300 + ["c"] * 200,
                ["a"] * 200 + ["b"] * 300 + ["c"] * 500,
            ),
            "long_notes": (["x" * 999 + "a"] * 30, ["x" * 999 + "b"] * 30),
        },
    )


@pytest.fixture(scope="module")
def baselines(dirty):
    return group_rows(
        (
            row
            for row in read_table_records(dirty, "reference_rows")
            if row["is_active"]
        ),
        "model_id",
    )


@pytest.fixture(scope="module")
def logs(dirty):
    return group_rows(read_table_records(dirty, "prediction_log"), "model_id")


@pytest.fixture(scope="module")
def pairs(baselines, logs):
    return [
        (
            {
                "model_id": model_id,
                "feature": name,
                "reference_size": len(reference),
                "current_size": len(current),
            },
            reference,
            current,
        )
        for model_id, rows in baselines.items()
        for name, (reference, current) in brute_force.pair_feature_samples(
            rows, logs.get(model_id, [])
        ).items()
    ]


def group_by_day(rows):
    return group_rows(rows, lambda row: row["prediction_time"].date())


@pytest.fixture(scope="module")
def daily_reports(dirty, baselines, logs):
    reports = []
    for model_id in (
        row["model_id"]
        for row in read_table_records(dirty, "model_registry")
        if row["status"] == "active"
    ):
        for day, rows in group_by_day(logs.get(model_id, [])).items():
            status = (
                "no_reference_data"
                if model_id not in baselines
                else "insufficient_data" if len(rows) < 10 else "completed"
            )
            metrics = dict.fromkeys(
                [
                    "features_tested",
                    "drifted_features",
                    "drift_score",
                    "drift_detected",
                    "alert_severity",
                ]
            )
            if status == "completed":
                results = brute_force.run_applicable_drift_tests(
                    baselines[model_id], rows
                )
                drifted = brute_force.drifted_features(results)
                score = len(drifted) / max(len(results), 1)
                severity = None if not drifted else "high" if score > 0.1 else "medium"
                metrics = dict(
                    zip(
                        metrics,
                        [len(results), ",".join(drifted), score, score > 0, severity],
                    )
                )
            reports.append(
                {
                    "model_id": model_id,
                    "day": day,
                    "status": status,
                    "num_samples": len(rows),
                    **metrics,
                }
            )
    return reports


@pytest.mark.parametrize("detector", DETECTORS, ids=lambda detector: detector.name)
def test_detectors_distinguish_stable_and_drifted_features(made_up, detector):
    actual = index_by_key(detector.detect(made_up), "feature")
    for stable_feature in ("identical", "constant", "unobserved"):
        assert actual[stable_feature]["statistic"] == pytest.approx(0, abs=1e-9)
        assert (
            actual[stable_feature]["is_drift"],
            actual[stable_feature]["severity"],
        ) == (False, "none")
    assert actual["unobserved"]["current_size"] == 0
    assert actual["shifted"]["is_drift"]
    if detector.name == "jensen_shannon":
        # With 1,000 values in 50 bins, sampling noise alone is close to the threshold.
        assert actual["alike"]["statistic"] == pytest.approx(
            math.sqrt(50 / 4_000), rel=0.2
        )
    else:
        assert not actual["alike"]["is_drift"]
    assert "new" not in actual
    for text_feature in ("letters", "long_notes"):
        assert (
            text_feature not in actual
            if detector.numbers_only
            else actual[text_feature]["is_drift"]
        )


@pytest.mark.parametrize("detector", DETECTORS, ids=lambda detector: detector.name)
@pytest.mark.parametrize("threshold", [0, 1, -0.1, math.nan])
def test_rejects_threshold_outside_open_unit_interval(detector, threshold):
    with pytest.raises(ValueError, match="strictly between"):
        type(detector)(threshold=threshold)


def test_jensen_shannon_aggregates_baseline_into_bins_before_sorting(
    spark, monkeypatch
):
    sort_inputs, original = [], detectors.running
    monkeypatch.setattr(
        detectors,
        "running",
        lambda df, spec: sort_inputs.append(df) or original(df, spec),
    )
    detectors.JensenShannon(bins=10).detect(
        make_samples(spark, {"x": (range(5_000), [-7, 30])})
    )
    assert [df.where("n > 0").count() for df in sort_inputs] == [11]


def test_jensen_shannon_edge_cases_match_with_and_without_periods(spark):
    pairs = {
        None: ([1, 1, 2, 3], [2, 2]),
        "constant": ([4, 4], [4]),
        "unobserved": ([1, 2], []),
        "on_edges": ([index / 100 for index in range(101)], [0.3, 0.31]),
        "at_the_tolerance": (
            [0, 50, *(7 - 1e-9 + step * 1e-15 for step in range(-3, 4))],
            [6.5],
        ),
        "far_from_zero": ([1e15 + index / 8 for index in range(200)], [1e15 - 3]),
        "overflowing": ([-1e308, 0, 1, 1e308], [5]),
        "infinite_high": ([1, 2, math.inf], [1]),
        "infinite_low": ([-math.inf, 1, 2], [1]),
        "infinite_now": ([1, 2, 3], [-math.inf, 2]),
    }
    samples = make_samples(spark, pairs)
    detector = detectors.JensenShannon()
    daily_samples = Samples(
        samples.baseline,
        samples.current.withColumn("day", F.lit(1)),
        samples.texts,
        ("day",),
    )
    actual = index_by_key(detector.test(samples), "feature")
    assert actual.keys() == pairs.keys() - {"unobserved"}
    assert_same_rows(actual.values(), detector.test(daily_samples).drop("day"))


def test_ks_supports_one_sided_alternatives_and_min_statistic(made_up):
    def detect_shift(**settings):
        return index_by_key(
            detectors.KolmogorovSmirnov(**settings).detect(made_up), "feature"
        )["shifted"]

    assert detect_shift(alternative="greater")["is_drift"]
    assert not detect_shift(alternative="less")["is_drift"]
    assert not detect_shift(min_statistic=0.9)["is_drift"]


def test_long_categories_are_not_truncated(spark):
    text_a, text_b = "x" * 1000, "x" * 999 + "y"
    counts_df = detectors.ChiSquare().table(
        make_samples(spark, {"note": ([text_a, text_a, "short"], [text_a, text_b])})
    )
    counts = {
        text: (row["reference_count"], row["current_count"])
        for text, row in index_by_key(counts_df, "text").items()
    }
    assert counts == {text_a: (2, 1), text_b: (0, 1), "short": (1, 0)}


def test_custom_detector_runs_with_built_in_detectors(made_up):
    samples = made_up.staged()
    results_df = verdicts.run_tests(
        [
            (detectors.PopulationStabilityIndex(), samples),
            (drift.Wasserstein(), samples),
        ]
    )
    summary = verdicts.summarise_results(
        results_df, [], tests=["psi", "wasserstein"]
    ).first()
    assert (summary.psi_drifts, summary.wasserstein_drifts) == (3, 1)
    assert summary.drifted_features == ["letters", "long_notes", "shifted"]


def test_declared_types_select_tests_and_invalid_feature_does_not_mask_drift(spark):
    continuous = list(range(200))
    binary = [0, 1] * 100
    with_inf = [*continuous, math.inf, -math.inf]
    samples = make_samples(
        spark,
        {
            "spread": (continuous, continuous),
            "steps": (binary, [1] * 50),
            "bad": (with_inf, with_inf),
        },
    )
    results_df = verdicts.run_applicable_tests(
        samples, {"spread": "categorical", "steps": "continuous"}
    )
    tests = dict(
        results_df.groupBy("feature")
        .agg(F.sort_array(F.collect_list("test")))
        .collect()
    )
    assert tests["spread"] == ["chi_square", "psi"] and tests["steps"] == [
        "jensen_shannon",
        "ks",
        "psi",
    ]
    assert verdicts.summarise_results(results_df, []).first().drifted_features == [
        "steps"
    ]


def test_compare_tables_uses_common_columns(spark):
    rng = np.random.default_rng(42)

    def build_df(mean, probabilities):
        columns = (
            rng.normal(mean, 1, 5000),
            rng.normal(10, 2, 5000),
            rng.choice(list("ABC"), 5000, p=probabilities),
        )
        rows = [*zip(*(column.tolist() for column in columns)), (math.nan, None, None)]
        return create_literal_df(
            spark, rows, "`moved.x` double, steady double, kind string"
        )

    results_df = verdicts.compare_tables(
        build_df(0, [1 / 3] * 3).withColumn("gone", F.lit(1)),
        build_df(2, [0.7, 0.2, 0.1]),
    )
    assert {(row.reference_size, row.current_size) for row in results_df.collect()} == {
        (5000, 5000)
    }
    summary = verdicts.summarise_results(results_df, []).first()
    assert (
        summary.features_tested,
        summary.drifted_features,
        summary.severity_high,
    ) == (3, ["kind", "moved.x"], 2)


def test_psi_and_ks_match_known_values_for_mid_month_split(spark, sample):
    events_df = spark.read.parquet(f"{sample}/events.parquet")
    df = events_df.select(
        "event_type",
        "ts",
        F.col("value").alias("number"),
        F.lit(None).cast("string").alias("text"),
    )
    samples = Samples.of(
        df.where("ts < '2024-01-16'"), df.where("ts >= '2024-01-16'"), ["event_type"]
    )

    def compute_statistics(detector):
        return [
            row.statistic
            for row in detector.detect(samples).orderBy("event_type").collect()
        ]

    # The second event type has the value 4.76 at a bin edge that interpolates to 4.760000000000001. The value is
    # treated as equal to the edge; without that tolerance, the PSI would be 0.007600.
    psi = [0.009340, 0.007729, 0.014266, 0.035726, 0.016791]
    ks = [0.030316, 0.031687, 0.026422, 0.034458, 0.046371]
    assert compute_statistics(detectors.PopulationStabilityIndex()) == pytest.approx(
        psi, abs=1e-6
    )
    assert compute_statistics(detectors.KolmogorovSmirnov()) == pytest.approx(
        ks, abs=1e-6
    )


def test_ks_matches_brute_force(spark, dirty, pairs):
    expected = [
        {
            **metadata,
            **brute_force.ks_test(reference, current),
            "reference_mean": float(np.mean(reference)),
            "reference_std": float(np.std(reference)),
            "current_mean": float(np.mean(current)) if current else None,
            "current_std": float(np.std(current)) if current else None,
        }
        for metadata, reference, current in pairs
        if not isinstance(reference[0], str)
    ]
    assert_same_rows(drift.drift_ks(spark, dirty), expected)


def test_chi_square_matches_brute_force(spark, dirty, pairs):
    expected = [
        {
            **metadata,
            "categories": len({*reference, *current}),
            **brute_force.chi_square_test(reference, current),
        }
        for metadata, reference, current in pairs
        if brute_force.is_categorical(reference)
    ]
    assert_same_rows(drift.drift_chi_square(spark, dirty), expected)


def test_chi_square_applies_continuity_correction_for_two_categories(spark):
    cases = {
        "both": ([0] * 30 + [1] * 10, [0] * 11 + [1] * 14),
        "one_side": ([0] * 30, [0] * 20 + [1] * 4),
        "disjoint": (["a"] * 5, ["b"] * 9),
        "tiny_gap": ([0, 1] * 10, [0, 1, 1]),
    }
    actual_df = (
        detectors.ChiSquare()
        .detect(make_samples(spark, cases))
        .drop("reference_size", "current_size", "categories")
    )
    assert_same_rows(
        actual_df,
        [
            {"feature": name, **brute_force.chi_square_test(*pair)}
            for name, pair in cases.items()
        ],
    )


def test_auto_summary_matches_brute_force(spark, dirty, baselines, logs):
    expected = []
    for model_id, rows in baselines.items():
        results = brute_force.run_applicable_drift_tests(rows, logs.get(model_id, []))
        drifted = brute_force.drifted_features(results)
        severity_counts = Counter(
            max((t["severity"] for t in tests.values()), key=SEVERITIES.index)
            for tests in results.values()
        )
        drift_counts = Counter(
            name
            for tests in results.values()
            for name, test in tests.items()
            if test["is_drift"]
        )
        if results:
            expected.append(
                {
                    "model_id": model_id,
                    "features_tested": len(results),
                    "drift_count": len(drifted),
                    "drift_percent": 100 * len(drifted) / len(results),
                    "drifted_features": ",".join(drifted),
                    **{
                        f"severity_{level}": severity_counts[level]
                        for level in SEVERITIES
                    },
                    **{
                        f"{name}_drifts": drift_counts[name]
                        for name in ("ks", "psi", "chi_square", "jensen_shannon")
                    },
                    "overall_status": "drift_detected" if drifted else "no_drift",
                }
            )
    assert_same_rows(drift.drift_auto_summary(spark, dirty), expected)


def test_daily_check_matches_brute_force(spark, dirty, daily_reports):
    assert {report["status"] for report in daily_reports} == {
        "completed",
        "insufficient_data",
        "no_reference_data",
    }
    assert_same_rows(drift.drift_check_job(spark, dirty), daily_reports)


def test_trend_aggregates_completed_reports_by_day(spark, dirty, daily_reports):
    completed = [report for report in daily_reports if report["status"] == "completed"]
    expected = []
    for day, reports in group_rows(completed, "day").items():
        alert_counts = Counter(report["alert_severity"] for report in reports)
        drift_percent = 100 * (len(reports) - alert_counts[None]) / len(reports)
        expected.append(
            {
                "day": day,
                "reports": len(reports),
                "drifted": len(reports) - alert_counts[None],
                "drift_percent": drift_percent,
                "mean_score": float(
                    np.mean([report["drift_score"] for report in reports])
                ),
                "high_alerts": alert_counts["high"],
                "medium_alerts": alert_counts["medium"],
                "band": (
                    "error"
                    if drift_percent > 20
                    else "alert" if drift_percent > 10 else "success"
                ),
                "models_so_far": len(
                    {report["model_id"] for report in completed if report["day"] <= day}
                ),
            }
        )
    assert_same_rows(drift.drift_trend(spark, dirty), expected)


def test_applicable_test_results_match_brute_force(spark, dirty, baselines, logs):
    expected = [
        {
            "model_id": model_id,
            "feature": feature,
            "test": test,
            **{k: v for k, v in result.items() if k != "p_value"},
        }
        for model_id, rows in baselines.items()
        for feature, tests in brute_force.run_applicable_drift_tests(
            rows, logs.get(model_id, [])
        ).items()
        for test, result in tests.items()
    ]
    assert_same_rows(
        drift.drift_test_results(spark, dirty).select(*expected[0]), expected
    )


def test_overview_and_alerts_match_daily_reports(spark, dirty, daily_reports):
    completed = [report for report in daily_reports if report["status"] == "completed"]
    expected_alerts = {
        (r["model_id"], r["day"]): r["alert_severity"]
        for r in completed
        if r["drift_detected"]
    }
    expected_overview = {
        "reports": len(completed),
        "drifted": len(expected_alerts),
        "drift_percent": 100 * len(expected_alerts) / len(completed),
        "mean_score": float(np.mean([report["drift_score"] for report in completed])),
        "recent_reports": sum(
            str(report["day"]) >= "2025-04-04" for report in completed
        ),
        "models": len({report["model_id"] for report in completed}),
    }
    assert_same_rows(drift.drift_overview(spark, dirty), [expected_overview])
    alerts = index_by_key(drift.drift_alerts(spark, dirty), "model_id", "day")
    assert {key: alert["severity"] for key, alert in alerts.items()} == expected_alerts


def test_top_features_are_ranked_by_drift_count(spark, dirty, daily_reports):
    drift_events = [
        {**r, "feature": name}
        for r in daily_reports
        if r["drift_detected"]
        for name in r["drifted_features"].split(",")
    ]
    ranked = sorted(
        group_rows(drift_events, "feature").items(),
        key=lambda item: (-len(item[1]), item[0]),
    )
    expected = [
        {
            "feature": name,
            "rank": rank,
            "drift_count": len(reports),
            "models": len({report["model_id"] for report in reports}),
            "last_day": max(report["day"] for report in reports),
        }
        for rank, (name, reports) in enumerate(ranked[:10], 1)
    ]
    assert_same_rows(drift.top_drifting_features(spark, dirty), expected)


def test_approximate_ks_is_within_error_bound(spark, dirty, baselines, logs):
    actual = index_by_key(
        drift.drift_ks_approx(spark, dirty), "model_id", "feature", "day"
    )
    for model_id, rows in baselines.items():
        reference, _ = brute_force.extract_feature_samples(rows)
        for day, daily_rows in group_by_day(logs.get(model_id, [])).items():
            for name, current in brute_force.extract_feature_samples(daily_rows)[
                0
            ].items():
                if name in reference:
                    row = actual.pop((model_id, name, day))
                    assert (row["reference_size"], row["current_size"]) == (
                        len(reference[name]),
                        len(current),
                    )
                    assert row["statistic"] == pytest.approx(
                        max(
                            brute_force.one_sided_ks_statistics(
                                reference[name], current
                            )
                        ),
                        abs=0.005,
                    )
    assert not actual


def test_rolling_baseline_with_start_date_and_small_arrow_batches(spark, dirty):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    actual_df = rolling_baseline_drift(
        read_table(session, dirty, "prediction_log"), first_day=date(2025, 4, 3)
    )
    expected = run_sql(
        dirty,
        f"SELECT * FROM ({drift_sql.DRIFT_ROLLING_BASELINE}) WHERE day >= '2025-04-03'",
    )
    assert_same_rows(actual_df, expected)


def expected_count_windows(model_id, baseline, log):
    baseline = sorted(
        baseline, key=lambda row: (row["added_at"], row["reference_row_id"])
    )[-1000:]
    log = sorted(log, key=lambda row: (row["prediction_time"], row["prediction_id"]))
    reference = brute_force.extract_feature_samples(baseline)[0]
    streak = 0
    last_alert_time = datetime.min
    for index, start in enumerate(range(0, len(log) - 99, 50)):
        current, window_end = (
            brute_force.extract_feature_samples(log[start : start + 100])[0],
            log[start + 99]["prediction_time"],
        )
        max_psi = max(
            (
                brute_force.psi_test(reference[name], current[name])["statistic"]
                for name in reference
            ),
            default=0.0,
        )
        streak = streak + 1 if max_psi > 0.2 else 0
        alerted = streak >= 3 and window_end - last_alert_time >= timedelta(hours=1)
        last_alert_time = window_end if alerted else last_alert_time
        metrics = {
            "max_psi": max_psi,
            "is_drift": max_psi > 0.2,
            "streak": streak,
            "alerted": alerted,
        }
        yield {
            "model_id": model_id,
            "window_index": index,
            "window_end": window_end,
            **metrics,
        }


def test_count_windows_match_brute_force(spark, dirty, baselines, logs):
    expected = [
        row
        for model_id, rows in baselines.items()
        for row in expected_count_windows(model_id, rows, logs.get(model_id, []))
    ]
    assert_same_rows(drift.drift_count_windows(spark, dirty), expected)


def test_count_windows_use_latest_baseline_rows_and_alert_cooldown(spark):
    start = datetime(2025, 3, 30)
    baseline = [
        {
            "reference_row_id": i,
            "model_id": 1,
            "is_active": True,
            "added_at": start,
            "input_data": json.dumps({"x": x}),
        }
        for i, x in enumerate([-99] * 500 + list(range(50)) * 20)
    ]
    log = [
        {
            "prediction_id": i,
            "model_id": 1,
            "prediction_time": start + timedelta(minutes=30 * (i // 200)),
            "input_data": json.dumps(
                {"x": i % 50 + (0 if i < 300 or 1200 <= i < 1400 else 40)}
            ),
        }
        for i in range(2049)
    ]
    expected = list(expected_count_windows(1, baseline, log))
    assert (
        1
        < sum(row["alerted"] for row in expected)
        < sum(row["streak"] >= 3 for row in expected)
    )
    actual_df = count_window_drift(
        table(spark, "reference_rows", baseline), table(spark, "prediction_log", log)
    )
    assert_same_rows(actual_df, expected)


def test_cohort_suite_matches_brute_force(spark, dirty):
    cohorts = group_rows(read_table_records(dirty, "churn_examples"), "cohort")
    expected = []
    for cohort in ("test", "recent"):
        for name in NUMERIC_COLUMNS:
            binned = [
                [row[name] for row in cohorts[split]] for split in ("train", cohort)
            ]
            reference, current = (
                [x for x in split if brute_force.is_number(x)] for split in binned
            )
            if isinstance(reference[0], float):
                low, high = min(reference), max(reference)
                binned = [
                    [
                        min(int(10 * (x - low) / (high - low) + 1e-9), 9)
                        for x in split
                        if low <= x <= high
                    ]
                    for split in (reference, current)
                ]
            psi = brute_force.stability_index(*binned)
            ks = brute_force.ks_test(reference, current)
            psi_severity = brute_force.classify_severity(
                1 - psi / 0.2 < 0.001, 1 - psi / 0.2 < 0.01, psi > 0.1
            )
            expected.append(
                {
                    "cohort": cohort,
                    "column_name": name,
                    "reference_size": len(reference),
                    "current_size": len(current),
                    **dict(
                        zip(
                            ("ks_greater", "ks_less"),
                            brute_force.one_sided_ks_statistics(reference, current),
                        )
                    ),
                    "ks_statistic": ks["statistic"],
                    "ks_p_value": ks["p_value"],
                    "psi": psi,
                    "is_drift": ks["is_drift"] or psi > 0.2,
                    "severity": max(ks["severity"], psi_severity, key=SEVERITIES.index),
                }
            )
    assert_same_rows(drift.drift_suite(spark, dirty), expected)
