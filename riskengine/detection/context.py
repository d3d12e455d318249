"""Enrich transfers with corridor risk and sender priority."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskengine.functions.labels import UNKNOWN
from riskengine.gold.activity import CORRIDOR_KEY
from riskengine.gold.senders import TRANSFER_KEY, to_sender_history
from riskengine.operators.joins import join_dimension

NUMERIC_FLAGS = ("is_fraud", "is_cross_currency", "is_high_value_wire")


def prepare_detector_input(indicators: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the detector's input columns from `aml_risk_indicators`, casting flags to 1 or 0."""
    flags = [
        F.coalesce(F.col(name).cast("int"), F.lit(0)).alias(name)
        for name in NUMERIC_FLAGS
    ]
    return indicators.select(
        *TRANSFER_KEY,
        "to_bank",
        "payment_format",
        "receiving_currency",
        *flags,
        *extra_cols,
    )


def corridor_records(corridors: DataFrame) -> DataFrame:
    """Select each corridor's laundering rate and count from `cross_bank_flow`."""
    return corridors.select(
        *CORRIDOR_KEY,
        F.col("laundering_rate_pct").alias("bank_pair_launder_rate"),
        F.col("laundering_count").alias("bank_pair_launder_count"),
    )


def with_corridor_risk(transfers: DataFrame, corridor_stats: DataFrame) -> DataFrame:
    """Join the `corridor_records` metrics, defaulting to 0 for bank pairs below the corridor threshold."""
    enriched = join_dimension(transfers, corridor_stats, CORRIDOR_KEY, TRANSFER_KEY)
    return enriched.fillna(0, ["bank_pair_launder_rate", "bank_pair_launder_count"])


def with_queue_priority(
    transfers: DataFrame, queue: DataFrame, silver: DataFrame
) -> DataFrame:
    """Join the sender's priority and names from the investigation queue, defaulting to 0 and 'Unknown'.

    Skewed sender keys are detected from the stored `silver` transfers with a single-column scan.
    """
    defaults = {
        "priority_score": 0,
        "indicator_count": 0,
        "entity_name": UNKNOWN,
        "bank_name": UNKNOWN,
    }
    queue_lookup = queue.select("account_id", *defaults)
    senders = to_sender_history(silver)
    return join_dimension(
        transfers, queue_lookup, ["account_id"], TRANSFER_KEY, counted_in=senders
    ).fillna(defaults)
