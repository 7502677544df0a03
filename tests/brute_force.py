"""Brute-force reference implementations of the statistics for small datasets, independent of the library code."""

import json
import math
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import accumulate

import numpy as np

SEVERITIES = ["none", "low", "medium", "high"]


def is_number(value):
    return (
        isinstance(value, (int, float))
        and not isinstance(value, bool)
        and math.isfinite(value)
    )


def parse_payload(payload):
    """Parse a JSON payload, returning ``None`` unless it is a valid JSON object."""
    try:
        value = json.loads(payload)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def extract_feature_samples(rows):
    """Collect the numeric and string values of each feature from the rows' payloads."""
    numbers = defaultdict(list)
    strings = defaultdict(list)
    for row in rows:
        for name, value in (parse_payload(row["input_data"]) or {}).items():
            if is_number(value):
                numbers[name].append(float(value))
            elif isinstance(value, str):
                strings[name].append(value)
    return numbers, strings


def pair_feature_samples(baseline_rows, current_rows):
    """Map each baseline feature to its (baseline, current) values: numbers if the baseline has any, else strings."""
    baseline_numbers, baseline_strings = extract_feature_samples(baseline_rows)
    current_numbers, current_strings = extract_feature_samples(current_rows)
    pairs = {
        name: (values, current_strings[name])
        for name, values in baseline_strings.items()
    }
    return pairs | {
        name: (values, current_numbers[name])
        for name, values in baseline_numbers.items()
    }


def classify_severity(is_high, is_medium, is_low):
    return "high" if is_high else "medium" if is_medium else "low" if is_low else "none"


def one_sided_ks_statistics(baseline, current):
    """Return both one-sided KS statistics: the maximum of baseline CDF minus current CDF, and the reverse."""
    if not len(baseline) or not len(current):
        return 0.0, 0.0
    points = np.concatenate([baseline, current])
    cdf = [
        np.searchsorted(np.sort(sample), points, side="right") / len(sample)
        for sample in (baseline, current)
    ]
    return max(float((cdf[0] - cdf[1]).max()), 0.0), max(
        float((cdf[1] - cdf[0]).max()), 0.0
    )


@cache
def ks_probability(statistic, n, m):
    """Compute the exact KS p-value by counting lattice paths, or the asymptotic p-value for large samples."""
    limit = round(statistic * n * m)
    if not limit:
        return 1.0
    n, m = sorted((n, m))
    if m > 10_000:
        z = statistic * math.sqrt(n * m / (n + m))
        return 2 * math.fsum(
            (-1) ** (k - 1) * math.exp(-2 * (k * z) ** 2) for k in range(1, 1000)
        )
    path_counts = {0: 1}
    for i in range(n + 1):
        band_indices = np.flatnonzero(
            np.abs(i * m - np.arange(m + 1) * n) < limit
        ).tolist()
        path_counts = dict(
            zip(band_indices, accumulate(path_counts.get(j, 0) for j in band_indices))
        )
    return float(1 - Fraction(path_counts.get(m, 0), math.comb(n + m, n)))


def ks_test(baseline, current):
    statistic = max(one_sided_ks_statistics(baseline, current))
    p = ks_probability(statistic, len(baseline), len(current))
    levels = ((0.001, 0.7), (0.01, 0.3), (0.05, 0.1))
    severity = classify_severity(
        *(
            p < alpha - 1e-9 or statistic > threshold + 1e-9
            for alpha, threshold in levels
        )
    )
    return {
        "statistic": statistic,
        "p_value": p,
        "is_drift": p < 0.05 - 1e-9,
        "severity": severity,
    }


def chi_square_p_value(statistic, dof):
    """Compute the chi-square p-value using the finite series for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half, start = statistic / 2, dof % 2 / 2
    terms = (
        math.exp((start + k) * math.log(half) - half - math.lgamma(start + k + 1))
        for k in range(dof // 2)
    )
    return (math.erfc(math.sqrt(half)) if dof % 2 else 0.0) + math.fsum(terms)


def chi_square_test(baseline, current):
    categories = list({*baseline, *current})
    statistic = 0.0
    p = 1.0
    if len(categories) > 1 and current:
        observed = np.array(
            [
                [counts[value] for value in categories]
                for counts in map(Counter, (baseline, current))
            ]
        )
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        deviations = np.maximum(
            np.abs(observed - expected) - (0.5 if len(categories) == 2 else 0), 0
        )
        statistic = float((deviations**2 / expected).sum())
        p = chi_square_p_value(statistic, len(categories) - 1)
    return {
        "statistic": statistic,
        "p_value": p,
        "is_drift": p < 0.05,
        "severity": classify_severity(p < 0.001, p < 0.01, p < 0.05),
    }


def stability_index(baseline_bins, current_bins):
    if not baseline_bins or not current_bins:
        return 0.0
    baseline_counts = Counter(baseline_bins)
    current_counts = Counter(current_bins)
    proportions = [
        (
            baseline_counts[key] / len(baseline_bins) or 1e-6,
            current_counts[key] / len(current_bins) or 1e-6,
        )
        for key in baseline_counts | current_counts
    ]
    return sum((c - r) * math.log(c / r) for r, c in proportions)


def psi_test(baseline, current):
    if not isinstance(baseline[0], str) and len(set(baseline)) > 10:
        edges = np.quantile(baseline, np.arange(1, 10) / 10)
        baseline, current = (
            np.searchsorted(edges, np.add(sample, 1e-8), "right").tolist()
            for sample in (baseline, current)
        )
    psi = stability_index(baseline, current)
    return {
        "statistic": psi,
        "is_drift": psi > 0.2,
        "severity": classify_severity(psi >= 0.25, psi >= 0.2, psi >= 0.1),
    }


def jensen_shannon_test(baseline, current):
    low = min(baseline + current)
    high = max(baseline + current)
    distance = 0.0
    if low < high:
        bins = (
            np.minimum(50 * (np.array(sample) - low) / (high - low) + 1e-9, 49).astype(
                int
            )
            for sample in (baseline, current)
        )
        p, q = (
            (np.bincount(sample, minlength=50) / len(sample) + 1e-10) / (1 + 50e-10)
            for sample in bins
        )
        distance = math.sqrt(
            max(
                (p * np.log(2 * p / (p + q)) + q * np.log(2 * q / (p + q))).sum() / 2, 0
            )
        )
    severity = classify_severity(distance >= 0.2, distance >= 0.1, distance >= 0.05)
    return {"statistic": distance, "is_drift": distance > 0.1, "severity": severity}


def is_categorical(baseline):
    return isinstance(baseline[0], str) or len(set(baseline)) < min(
        1000, len(baseline) / 10
    )


def run_applicable_drift_tests(baseline_rows, current_rows):
    """Return drift results keyed by feature and test, for features with both baseline and current values."""
    results = {}
    for name, (baseline, current) in pair_feature_samples(
        baseline_rows, current_rows
    ).items():
        if current:
            type_specific_tests = {"chi_square": chi_square_test}
            if not is_categorical(baseline):
                type_specific_tests = {
                    "ks": ks_test,
                    "jensen_shannon": jensen_shannon_test,
                }
            results[name] = {
                test: test_fn(baseline, current)
                for test, test_fn in {"psi": psi_test, **type_specific_tests}.items()
            }
    return results


def drifted_features(results):
    return sorted(
        name
        for name, tests in results.items()
        if any(test["is_drift"] for test in tests.values())
    )


def contributions(artifact, payload):
    """Return each term's contribution to a saved linear model's margin for the given payload."""
    values = parse_payload(payload) or {}
    inputs = [
        values[t["feature"]] if is_number(values.get(t["feature"])) else t["fill"]
        for t in artifact["terms"]
    ]
    return np.array(
        [
            t["weight"]
            * (min(max(x, t["low"]), t["high"]) - t["center"])
            / (t["spread"] or 1)
            for t, x in zip(artifact["terms"], inputs)
        ]
    )


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def as_matrix(rows, columns):
    return np.array(
        [
            [row[name] if is_number(row[name]) else np.nan for name in columns]
            for row in rows
        ]
    )


def fit_standardiser(training_rows, columns):
    """Return a function that imputes missing values with the training medians and standardises the result."""
    training_matrix = as_matrix(training_rows, columns)
    medians = np.nanmedian(training_matrix, axis=0)
    imputed = np.where(np.isnan(training_matrix), medians, training_matrix)

    def standardise(rows):
        values = as_matrix(rows, columns)
        return (
            np.where(np.isnan(values), medians, values) - imputed.mean(axis=0)
        ) / imputed.std(axis=0)

    return standardise


def roc_auc(actual, scores):
    actual = np.asarray(actual)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[actual == 1, None] - scores[actual == 0]).mean() + 1) / 2
    )


def r_squared(actual, predicted):
    return float(1 - np.mean(np.subtract(actual, predicted) ** 2) / np.var(actual))
