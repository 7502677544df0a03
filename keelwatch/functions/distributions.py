"""P-values of test statistics.

Spark has no gamma or beta function, so these run in Python. They process one row per test, never raw data.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Samples up to this size use the exact Kolmogorov-Smirnov (KS) p-value instead of the asymptotic one.
EXACT_KS_LIMIT = 10_000
# Above this scaled statistic both p-values are below 1e-13, so the exact computation is skipped.
_NEGLIGIBLE_KS = 4.0


def ks_asymptotic_p_value(statistic: Column, n: Column, m: Column) -> Column:
    """Return the asymptotic p-value of a two-sample Kolmogorov-Smirnov statistic."""
    z = _scaled_ks(statistic, n, m)
    small_z_sum = sum(
        F.exp(-((2 * k - 1) ** 2) * math.pi**2 / 8 / (z * z)) for k in range(1, 4)
    )
    large_z_sum = sum(
        2 * (-1) ** (k - 1) * F.exp(-2 * k * k * z * z) for k in range(1, 6)
    )
    return (
        F.when(z < 0.1, 1.0)
        .when(z < 1, 1 - math.sqrt(2 * math.pi) / z * small_z_sum)
        .otherwise(large_z_sum)
    )


def ks_tail(statistic: Column, n: Column, m: Column) -> Column:
    """Return the two-sided KS p-value: exact for small samples without ties, else :func:`ks_asymptotic_p_value`."""
    return F.coalesce(
        _ks_exact_p_value(statistic, n, m, one_sided=False),
        ks_asymptotic_p_value(statistic, n, m),
    )


def one_sided_ks_tail(statistic: Column, n: Column, m: Column) -> Column:
    """Return the one-sided KS p-value: exact for small samples, else Smirnov's asymptotic approximation."""
    return F.coalesce(
        _ks_exact_p_value(statistic, n, m, one_sided=True),
        F.exp(-2 * _scaled_ks(statistic, n, m) ** 2),
    )


def chi_square_p_value(statistic: Column, degrees: Column) -> Column:
    """Return the upper-tail probability of the chi-square distribution."""
    return _apply_scalar_function(chi_square_probability, statistic, degrees)


def f_test_p_value(statistic: Column, between: Column, within: Column) -> Column:
    """Return the upper-tail probability of the F distribution with the given degrees of freedom."""
    return _apply_scalar_function(f_probability, statistic, between, within)


def exact_ks_probability(
    statistic: float, n: float, m: float, one_sided: bool = False
) -> float:
    """Compute the exact KS p-value: the fraction of two-sample orderings with a statistic at least this large.

    Treats each ordering as a lattice path and counts the paths that stay inside the band (Hodges 1958).
    """
    n_min, n_max = sorted((int(n), int(m)))
    gap = round(statistic * n_min * n_max)
    if gap == 0:
        return 1.0
    # A one-sided band also gets a lower bound, far enough out that a negligible fraction of paths reaches it.
    lower_gap = (
        max(gap, math.ceil(_NEGLIGIBLE_KS * math.sqrt(n_min * n_max * (n_min + n_max))))
        if one_sided
        else gap
    )
    # Path counts across the band span hundreds of orders of magnitude, so scale them to stay near the top of
    # the floating-point range.
    path_counts = np.zeros(n_max + 1)
    log10_scale = -200
    path_counts[0] = 1e200
    for step in range(n_min + 1):
        band_start = max((step * n_max - lower_gap) // n_min + 1, 0)
        band = path_counts[band_start : (step * n_max + gap - 1) // n_min + 1]
        if band.size == 0:
            return 1.0
        np.add.accumulate(band, out=band)
        if band[-1] > 1e300:
            band *= 1e-100
            log10_scale += 100
    if path_counts[n_max] == 0:
        return 1.0
    log_total_paths = (
        math.lgamma(n_min + n_max + 1) - math.lgamma(n_min + 1) - math.lgamma(n_max + 1)
    )
    return max(
        0.0,
        -math.expm1(
            math.log(path_counts[n_max]) + log10_scale * math.log(10) - log_total_paths
        ),
    )


def chi_square_probability(statistic: float, degrees: float) -> float:
    """Compute the chi-square p-value using the regularised upper incomplete gamma function.

    See Abramowitz and Stegun 6.5.29 and 6.5.31.
    """
    a, x = degrees / 2, statistic / 2
    if a <= 0 or x <= 0:
        return 1.0
    prefactor = math.exp(
        a * math.log(x / a) + (a - x) - _stirling_error(a)
    ) * math.sqrt(a / (2 * math.pi))
    if x < a + 1:
        term = series = 1 / a
        for k in itertools.count(1):
            term *= x / (a + k)
            series += term
            if term < series * 1e-17:
                return max(0.0, 1 - prefactor * series)
    terms = ((k * (a - k), x + 2 * k + 1 - a) for k in itertools.count(1))
    return prefactor / _evaluate_continued_fraction(x + 1 - a, terms)


def f_probability(statistic: float, between: float, within: float) -> float:
    """Compute the F-test p-value using the regularised incomplete beta function.

    See Abramowitz and Stegun 26.5.8 and 26.6.2.
    """
    if statistic <= 0:
        return 1.0
    a = within / 2
    b = between / 2
    odds = statistic * between / within
    prefactor = math.sqrt(a * b / (2 * math.pi * (a + b))) * math.exp(
        b * math.log(statistic)
        + (a + b) * (math.log1p(b / a) - math.log1p(odds))
        + _stirling_error(a + b)
        - _stirling_error(a)
        - _stirling_error(b)
    )
    # For very large samples 1 / (1 + odds) loses precision near 1, so only the extreme tail is evaluated directly.
    if 1 / (1 + odds) < (a + 1) / (a + b + 2) and (odds > 1e-5 or prefactor < 1e-6):
        return (
            prefactor
            / a
            / _evaluate_continued_fraction(1.0, _beta_terms(a, b, 1 / (1 + odds)))
        )
    return max(
        0.0,
        1
        - prefactor
        / b
        / _evaluate_continued_fraction(1.0, _beta_terms(b, a, odds / (1 + odds))),
    )


def _scaled_ks(statistic: Column, n: Column, m: Column) -> Column:
    return statistic * F.sqrt(n.cast("double") * m / F.greatest(n + m, F.lit(1)))


def _ks_exact_p_value(
    statistic: Column, n: Column, m: Column, one_sided: bool
) -> Column:
    use_exact = (F.greatest(n, m) <= EXACT_KS_LIMIT) & (
        _scaled_ks(statistic, n, m) < _NEGLIGIBLE_KS
    )
    return _apply_scalar_function(
        partial(exact_ks_probability, one_sided=one_sided),
        F.when(use_exact, statistic),
        n,
        m,
    )


def _apply_scalar_function(func: Callable[..., float], *args: Column) -> Column:
    """Apply a scalar function as a pandas UDF, cached per batch. Null or non-finite arguments return null."""

    @F.pandas_udf("double")
    def probability(batch: pd.DataFrame) -> pd.Series:
        rows = batch.to_numpy(dtype=float).tolist()
        cached_func = cache(func)
        return pd.Series(
            [
                cached_func(*row) if all(map(math.isfinite, row)) else None
                for row in rows
            ],
            dtype=float,
        )

    return probability(
        F.struct(*(value.cast("double").alias(f"x{i}") for i, value in enumerate(args)))
    )


def _stirling_error(a: float) -> float:
    """Return ``lgamma(a)`` minus Stirling's approximation, used to avoid cancellation between large logarithms."""
    if a < 30:
        return (
            math.lgamma(a) - (a - 0.5) * math.log(a) + a - 0.5 * math.log(2 * math.pi)
        )
    return 1 / (12 * a) - 1 / (360 * a**3) + 1 / (1260 * a**5)


def _beta_terms(a: float, b: float, x: float) -> Iterator[tuple[float, float]]:
    for k in itertools.count():
        if k:
            yield k * (b - k) * x / ((a + 2 * k - 1) * (a + 2 * k)), 1.0
        yield -(a + k) * (a + b + k) * x / ((a + 2 * k) * (a + 2 * k + 1)), 1.0


def _evaluate_continued_fraction(
    b0: float, terms: Iterator[tuple[float, float]]
) -> float:
    """Evaluate ``b0 + a1/(b1 + a2/(b2 + ...))`` by Lentz's method."""
    tiny = 1e-300
    value = c = b0 or tiny
    d = 0.0
    for numerator, denominator in terms:
        d = 1 / ((denominator + numerator * d) or tiny)
        c = (denominator + numerator / c) or tiny
        value *= c * d
        if abs(c * d - 1) < 1e-15:
            break
    return value
