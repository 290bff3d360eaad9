"""Deterministic random values derived from a seed and a key.

``rand(seed)`` depends on partitioning and row order, so a retried task could produce
different values. Hashing the key makes them reproducible across runs and clusters.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 745623

_MANTISSA_BITS = 53


def random_bits(seed: int, *key_columns: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(seed), *key_columns)


def uniform(seed: int, *key_columns: Column | str) -> Column:
    """Sample uniformly from [0, 1)."""
    return (
        F.shiftrightunsigned(random_bits(seed, *key_columns), 64 - _MANTISSA_BITS)
        / 2.0**_MANTISSA_BITS
    )


def uniform_index(size: Column | int, seed: int, *key_columns: Column | str) -> Column:
    """Sample an integer uniformly from 0 to ``size - 1``."""
    return F.pmod(random_bits(seed, *key_columns), size)


def standard_normal(seed: int, *key_columns: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(1 - uniform(seed, F.lit("radius"), *key_columns)))
    return radius * F.cos(2 * math.pi * uniform(seed, F.lit("angle"), *key_columns))


def validate_sampling_rate(p: float) -> None:
    """Raise ValueError if the sampling rate is outside (0, 1]."""
    if not 0 < p <= 1:
        raise ValueError(f"the sampling probability must satisfy 0 < p <= 1, got {p}")
