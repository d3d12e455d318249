"""Gold tables for high-risk sender accounts and their individual transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskengine.functions.numbers import exact_sum
from riskengine.operators.joins import join_dimension

# Composite key of a transfer, using the analyst-facing column names.
TRANSFER_KEY = ("account_id", "from_bank", "txn_time", "amount")
ANALYST_COLUMN_NAMES = {
    "account": "account_id",
    "ts": "txn_time",
    "amount_paid": "amount",
    "is_laundering": "is_fraud",
}


def to_sender_history(transfers: DataFrame) -> DataFrame:
    """Return all silver transfers with analyst-facing column names."""
    return transfers.withColumnsRenamed(ANALYST_COLUMN_NAMES).select(
        *TRANSFER_KEY,
        "to_bank",
        "payment_format",
        "payment_currency",
        "receiving_currency",
        "is_cross_currency",
        "is_high_value_wire",
        "is_fraud",
        "risk_flag",
    )


def aml_risk_indicators(transfers: DataFrame) -> DataFrame:
    """Build the anomaly detector's input, unfiltered because it needs normal rows to learn a baseline."""
    return to_sender_history(transfers).select(
        *TRANSFER_KEY,
        "to_bank",
        "payment_format",
        "receiving_currency",
        "payment_currency",
        "is_cross_currency",
        "is_high_value_wire",
        "is_fraud",
    )


def flagged_accounts(history: DataFrame) -> DataFrame:
    """Return the distinct non-null IDs of accounts that sent a risk-flagged transfer."""
    return (
        history.filter("risk_flag AND account_id IS NOT NULL")
        .select("account_id")
        .distinct()
    )


def flagged_account_transactions(transfers: DataFrame) -> DataFrame:
    """Return all transfers sent by flagged accounts, including their unflagged transfers."""
    history = to_sender_history(transfers)
    return join_dimension(
        history, flagged_accounts(history), ["account_id"], TRANSFER_KEY, "left_semi"
    )


def high_risk_accounts(transfers: DataFrame) -> DataFrame:
    """Aggregate risk-flagged transfers by sender, keeping senders with at least two."""
    return (
        transfers.filter("risk_flag")
        .groupBy(F.col("account").alias("account_id"))
        .agg(
            F.count("*").alias("total_transactions"),
            F.count("*").alias("indicator_count"),
            exact_sum("amount_paid").alias("total_amount_transacted"),
        )
        .filter(F.col("indicator_count") > 1)
    )
