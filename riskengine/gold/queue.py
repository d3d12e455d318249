"""Investigation queue: select and prioritize accounts for review.

The risk metrics are mergeable, so they can be aggregated in stages: per day as batches arrive, then
per account when the queue is scored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskengine.functions.numbers import as_flag, exact_sum

# Base priority for confirmed laundering and/or repeated risk flags.
CONFIRMED_AND_REPEATED = 90
CONFIRMED = 80
REPEATED = 70

# Exposure adds at most MAX_BOOST points, scaled logarithmically over BOOST_LOG10_RANGE.
MAX_BOOST = 20
BOOST_LOG10_RANGE = (4, 7)
MAX_PRIORITY = 100


def aggregate_flagged_transfers(transfers: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate risk-flagged transfers by sender and any additional `group_cols`."""
    return (
        transfers.filter("risk_flag")
        .groupBy(F.col("account").alias("account_id"), *group_cols)
        .agg(
            F.count("*").alias("indicator_count"),
            exact_sum("amount_paid").alias("total_amount"),
            F.max("amount_paid").alias("max_amount"),
            F.count_if("is_cross_currency").alias("cross_currency_count"),
            F.count_if("is_high_value_wire").alias("high_value_wire_count"),
            F.max(as_flag(F.col("is_laundering") == 1)).alias("is_laundering"),
            F.collect_set("payment_format").alias("txn_formats"),
        )
    )


def roll_up_by_account(partial_totals_df: DataFrame) -> DataFrame:
    """Merge partial aggregates from `aggregate_flagged_transfers` into one row per account."""
    return partial_totals_df.groupBy("account_id").agg(
        F.sum("indicator_count").alias("indicator_count"),
        exact_sum("total_amount").alias("total_amount"),
        F.max("max_amount").alias("max_amount"),
        F.sum("cross_currency_count").alias("cross_currency_count"),
        F.sum("high_value_wire_count").alias("high_value_wire_count"),
        F.max("is_laundering").alias("is_laundering"),
        F.array_distinct(F.flatten(F.collect_set("txn_formats"))).alias("txn_formats"),
    )


def scored(account_totals_df: DataFrame) -> DataFrame:
    """Filter to accounts with confirmed laundering or repeated risk flags and add a priority score."""
    is_confirmed = F.col("is_laundering") == 1
    is_repeated = F.col("indicator_count") >= 2
    base_priority = (
        F.when(is_confirmed & is_repeated, CONFIRMED_AND_REPEATED)
        .when(is_confirmed, CONFIRMED)
        .otherwise(REPEATED)
    )
    min_log10, max_log10 = BOOST_LOG10_RANGE
    exposure_score = (
        (F.log10("total_amount") - min_log10) / (max_log10 - min_log10) * MAX_BOOST
    )
    boost = F.least(F.greatest(exposure_score, F.lit(0)), F.lit(MAX_BOOST)).cast("int")
    return account_totals_df.filter(is_confirmed | is_repeated).withColumns(
        {
            "total_amount": F.round("total_amount", 2),
            "max_amount": F.round("max_amount", 2),
            "txn_formats": F.sort_array("txn_formats"),
            "flag_confirmed_fraud": as_flag(is_confirmed),
            "flag_multi_risk": as_flag(is_repeated),
            "priority_score": F.least(base_priority + boost, F.lit(MAX_PRIORITY)),
        }
    )


def with_owner_names(queue_df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add owner and bank name columns after `account_id`. The join key is unique on both sides."""
    owners_df = accounts.select(
        F.col("account_number").alias("account_id"), "entity_name", "bank_name"
    )
    return queue_df.join(owners_df, "account_id", "left").select(
        *owners_df.columns, *queue_df.columns[1:]
    )


def compute_priorities(transfers: DataFrame) -> DataFrame:
    """Build the queue without owner or bank names, for jobs that do not need the accounts table."""
    return scored(aggregate_flagged_transfers(transfers))


def investigation_queue(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    return with_owner_names(compute_priorities(transfers), accounts)
