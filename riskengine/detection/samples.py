"""Sampling for manual review that retains every row of the rare confirmed-fraud class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskengine import policy
from riskengine.operators.sampling import random_sample
from riskengine.sources.scratch import materialize

NORMAL_SAMPLE_FRACTION = 0.1
MAX_NORMAL_ROWS = 50_000


def sample_for_review(
    df: DataFrame,
    key: Sequence[str],
    normal_fraction: float = 1.0,
    max_normal_rows: int = MAX_NORMAL_ROWS,
    seed: int = policy.SEED,
) -> DataFrame:
    """Return all `is_fraud = 1` rows plus a capped random sample of `is_fraud = 0` rows."""
    labelled_df = materialize(df.filter("is_fraud IN (0, 1)"))
    normal_df = random_sample(
        labelled_df.filter("is_fraud = 0"), key, max_normal_rows, seed, normal_fraction
    )
    return labelled_df.filter("is_fraud = 1").unionByName(normal_df)
