"""Deterministic pseudo-random values derived from a seed and a row's key columns.

Unlike ``rand()``, they are stable across repartitioning and task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_sort_key(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer for sorting rows into random order."""
    return F.xxhash64(F.lit(seed), *key_cols)


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """A uniform number strictly between 0 and 1."""
    return (F.shiftrightunsigned(random_sort_key(seed, *key_cols), 12) + 0.5) / 2.0**52


def normal(seed: int, *key_cols: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(seed, *key_cols, F.lit("radius"))))
    return radius * F.cos(2 * math.pi * uniform(seed, *key_cols, F.lit("angle")))


def fingerprint(*cols: Column | str) -> Column:
    """Return a 128-bit hash to use in place of wide columns in equality comparisons."""
    return F.struct(
        random_sort_key(1, *cols).alias("high"), random_sort_key(2, *cols).alias("low")
    )
