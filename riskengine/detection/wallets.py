"""Anomaly detection for mobile-money transfers with balance discrepancies."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskengine import policy
from riskengine.detection.model import (
    confidence_tier,
    fit_and_score,
    with_single_segment,
)
from riskengine.functions.numbers import as_flag
from riskengine.gold.wallets import DISCREPANCY_KEY
from riskengine.operators.quantiles import exact_quantiles
from riskengine.parallel import run_concurrently
from riskengine.sources.scratch import materialize

FEATURES = ("amount", "balance_gap", "gap_ratio", "dest_drain", "is_transfer")

# The rule fires when at least two of these features are at or above their upper quartile.
RULE_FEATURES = ["amount", "balance_gap", "gap_ratio"]
RULE_QUANTILE = 0.75
MIN_RULE_SIGNALS = 2

REPORTED_PERCENTILES = (20, 40, 60, 75, 80)


def features(discrepancies: DataFrame) -> DataFrame:
    dest_balance_change = F.zeroifnull("new_balance_dest") - F.zeroifnull(
        "old_balance_dest"
    )
    return discrepancies.select(
        *DISCREPANCY_KEY,
        "balance_gap",
        (F.col("balance_gap") / F.greatest("amount", F.lit(1.0))).alias("gap_ratio"),
        dest_balance_change.alias("dest_drain"),
        as_flag(F.col("txn_type") == "TRANSFER").alias("is_transfer"),
    )


def detect(
    discrepancies: DataFrame, contamination: float = policy.CONTAMINATION
) -> DataFrame:
    """Score every discrepancy with the model and the quartile rule. Labels are not used."""
    features_df = materialize(features(discrepancies))
    fit_model = partial(
        fit_and_score,
        with_single_segment(features_df),
        DISCREPANCY_KEY,
        FEATURES,
        features_df.columns,
        contamination,
    )
    unpivoted_df = features_df.unpivot([], RULE_FEATURES, "feature", "value")
    (_, scored_df), quartiles = run_concurrently(
        features_df.sparkSession,
        [
            fit_model,
            partial(exact_quantiles, unpivoted_df, "feature", "value", [RULE_QUANTILE]),
        ],
    )
    signal_count = sum(
        (as_flag(F.col(name) >= threshold) for name, [threshold] in quartiles.items()),
        F.lit(0),
    )
    return scored_df.withColumn(
        "rule_flag", as_flag(signal_count >= MIN_RULE_SIGNALS)
    ).select(
        *features_df.columns,
        "rule_flag",
        "raw_score",
        "anomaly_score",
        "ml_flag",
        confidence_tier().alias("confidence_tier"),
    )


def approximate_rule_percentiles(
    discrepancies: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate rule feature percentiles in one pass, with relative rank error at most 1/`accuracy`."""
    probabilities = [pct / 100 for pct in REPORTED_PERCENTILES]
    percentile_cols = [
        F.percentile_approx(name, probabilities, accuracy).alias(name)
        for name in RULE_FEATURES
    ]
    return (
        features(discrepancies)
        .agg(F.count("*").alias("row_count"), *percentile_cols)
        .unpivot("row_count", RULE_FEATURES, "feature", "cuts")
        .select(
            "*", F.posexplode(F.lit(list(REPORTED_PERCENTILES))).alias("index", "pct")
        )
        .select(
            "feature", "pct", "row_count", F.get("cuts", "index").alias("cut_value")
        )
    )
