import itertools
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelwatch.functions import distributions
from tests import brute_force


@pytest.mark.parametrize(("n", "m"), [(1, 1), (1, 5), (3, 4), (5, 5), (4, 9)])
def test_exact_ks_probability_matches_all_orderings(n, m):
    ranks = set(range(n + m))
    statistics = [
        max(
            brute_force.one_sided_ks_statistics(list(subset), list(ranks - set(subset)))
        )
        for subset in itertools.combinations(ranks, n)
    ]
    for statistic in set(statistics):
        expected = np.mean([other >= statistic - 1e-12 for other in statistics])
        assert distributions.exact_ks_probability(statistic, n, m) == pytest.approx(
            expected, abs=1e-12
        )


@pytest.mark.parametrize("steps", [1, 30, 150, 300, 450, 560])
def test_exact_ks_probability_is_accurate_at_max_sample_size(steps):
    n = distributions.EXACT_KS_LIMIT
    # For equal sample sizes, the reflection principle gives a closed form.
    ratios = np.cumprod([(n - k) / (n + k + 1) for k in range(n)])[steps - 1 :: steps]
    expected = 2 * math.fsum(ratios * (-1.0) ** np.arange(len(ratios)))
    assert distributions.exact_ks_probability(steps / n, n, n) == pytest.approx(
        expected, abs=1e-10
    )


@pytest.mark.parametrize(
    ("statistic", "n", "m"), [(0.05, 700, 9000), (0.14, 700, 9000), (0.6, 7, 10_000)]
)
def test_exact_ks_probability_with_unequal_sizes(statistic, n, m):
    expected = brute_force.ks_probability(statistic, n, m)
    assert distributions.exact_ks_probability(statistic, m, n) == pytest.approx(
        expected, abs=1e-10
    )


def test_ks_tail_uses_asymptotic_distribution_for_large_samples(spark):
    n = 20_000
    z_values = [0.0, 0.05, 0.3, 0.7, 0.999, 1.0, 1.36, 2.5, 7.0]
    df = spark.createDataFrame(
        [(z / math.sqrt(n / 2),) for z in z_values], "statistic double"
    )
    actual = [
        row[0]
        for row in df.select(
            distributions.ks_tail(F.col("statistic"), F.lit(n), F.lit(n))
        ).collect()
    ]
    series = [
        2
        * math.fsum(
            (-1) ** (k - 1) * math.exp(-2 * (k * z) ** 2) for k in range(1, 500)
        )
        for z in z_values[1:]
    ]
    assert actual == pytest.approx([1.0, *series], abs=1e-12)


@settings(deadline=None, database=None)
@given(st.integers(1, 20_000), st.floats(0, 3))
def test_chi_square_probability_matches_finite_series(dof, ratio):
    expected = brute_force.chi_square_p_value(max(ratio * dof, 1e-300), dof)
    assert distributions.chi_square_probability(ratio * dof, dof) == pytest.approx(
        expected, abs=1e-10
    )


@settings(deadline=None, database=None)
@given(st.floats(0, 50), st.sampled_from([1, 2, 7, 100, 25_000, 10**6]))
def test_f_probability_matches_closed_form_for_three_classes(statistic, dof_within):
    expected = math.exp(-dof_within / 2 * math.log1p(2 * statistic / dof_within))
    assert distributions.f_probability(statistic, 2, dof_within) == pytest.approx(
        expected, abs=1e-10
    )


@pytest.mark.parametrize("statistic", [0.01, 1.0, 3.84, 30.0])
def test_f_probability_matches_cauchy_and_normal_limits_for_two_classes(statistic):
    cauchy_tail = 1 - 2 / math.pi * math.atan(math.sqrt(statistic))
    assert distributions.f_probability(statistic, 1, 1) == pytest.approx(
        cauchy_tail, abs=1e-12
    )
    normal_tail = math.erfc(math.sqrt(statistic / 2))
    assert distributions.f_probability(statistic, 1, 10**12) == pytest.approx(
        normal_tail, abs=1e-9
    )
