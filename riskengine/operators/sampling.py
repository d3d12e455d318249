"""Deterministic sampling that depends only on the seed and data, not on row order or partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskengine.functions.numbers import deterministic_uniform


def required_sample_fraction(sample_size: int, total_rows: int) -> float:
    """Return a fraction that yields at least `sample_size` rows, with a ten-sigma margin."""
    return min(
        1.0, (sample_size + 10 * math.sqrt(sample_size) + 100) / max(total_rows, 1)
    )


def random_sample(
    df: DataFrame, key: Sequence[str], max_rows: int, seed: int, fraction: float = 1.0
) -> DataFrame:
    """Sample each row with probability `fraction`, then downsample uniformly to at most `max_rows`.

    Rows with the smallest random values are kept. The scan filters out rows that will not qualify,
    so the final sort sees little more than `max_rows` rows regardless of the partition count.
    """
    random_value = deterministic_uniform(seed, *key)
    threshold = min(fraction, required_sample_fraction(max_rows, df.count()))
    return (
        df.filter(random_value < threshold).orderBy(random_value, *key).limit(max_rows)
    )
