"""Behavioural profiles of flagged accounts.

`history` is the output of `flagged_account_transactions` or `to_sender_history`. Unflagged accounts
are filtered out only after reducing each account to a few rows, so high-volume accounts cause no join skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskengine.functions.clock import is_off_hours, utc_hour
from riskengine.functions.labels import bank_label
from riskengine.functions.numbers import count_ones
from riskengine.gold.activity import CORRIDOR_KEY
from riskengine.gold.senders import TRANSFER_KEY, flagged_accounts
from riskengine.operators.joins import join_dimension
from riskengine.operators.ranking import ascending, top_n_per_key
from riskengine.sources.scratch import materialize_all

HISTORY_LENGTH = 100

# Minimum laundering rates, in percent, for classifying a corridor as high-risk or elevated.
HIGH_RISK_RATE, ELEVATED_RATE = 5, 2


def account_context(history: DataFrame) -> DataFrame:
    """Summarize each flagged account's totals, risk indicators, banks, currencies and primary corridor.

    Grouping sets count each account's transfers by sending bank, receiving bank and currency pair in
    one scan. This gives the distinct counts and most frequent banks without collecting a set of banks.
    """
    currency_cols = ["payment_currency", "receiving_currency"]
    count_exprs = {
        "cross_currency_count": F.count_if("is_cross_currency"),
        "high_value_wire_count": F.count_if("is_high_value_wire"),
        "laundering_count": count_ones("is_fraud"),
        "off_hours_count": F.count_if(is_off_hours(utc_hour("txn_time"))),
    }
    grouped_stats = history.groupingSets(
        [
            ["account_id", "from_bank"],
            ["account_id", "to_bank"],
            ["account_id", *currency_cols],
        ],
        "account_id",
        *CORRIDOR_KEY,
        *currency_cols,
    ).agg(
        (F.grouping("payment_currency") == 0).alias("by_currency"),
        F.count("*").alias("transfers"),
        F.sum("amount").alias("total"),
        F.max("amount").alias("largest"),
        F.bool_or("risk_flag").alias("flagged"),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )

    def sum_currency_groups(column: str) -> Column:
        return F.sum(F.when(F.col("by_currency"), F.col(column)))

    def most_frequent_bank(bank_col: str) -> Column:
        return F.min_by(
            bank_col,
            F.when(
                F.col(bank_col).isNotNull(), F.struct(-F.col("transfers"), bank_col)
            ),
        )

    return (
        grouped_stats.groupBy("account_id")
        .agg(
            sum_currency_groups("transfers").alias("transaction_count"),
            sum_currency_groups("total").alias("total_amount"),
            F.max("largest").alias("max_amount"),
            *(sum_currency_groups(name).alias(name) for name in count_exprs),
            F.count("from_bank").alias("from_bank_count"),
            F.count("to_bank").alias("to_bank_count"),
            F.sort_array(F.collect_set("payment_currency")).alias("currencies_paid"),
            F.sort_array(F.collect_set("receiving_currency")).alias(
                "currencies_received"
            ),
            most_frequent_bank("from_bank").alias("primary_from_bank"),
            most_frequent_bank("to_bank").alias("primary_to_bank"),
            F.bool_or("flagged").alias("flagged"),
        )
        .filter("flagged AND account_id IS NOT NULL")
        .drop("flagged")
    )


def activity_breakdown(history: DataFrame) -> DataFrame:
    """Aggregate each flagged account's transfers by hour of day and, separately, by payment format."""
    stacked_dimensions = F.stack(
        F.lit(2),
        F.lit("hour"),
        F.lpad(utc_hour("txn_time").cast("string"), 2, "0"),
        F.lit("format"),
        F.col("payment_format"),
    )
    return (
        history.select(
            "account_id",
            "is_fraud",
            "amount",
            "risk_flag",
            stacked_dimensions.alias("breakdown", "category"),
        )
        .dropna(subset=["account_id", "category"])
        .groupBy("account_id", "breakdown", "category")
        .agg(
            F.count("*").alias("transaction_count"),
            count_ones("is_fraud").alias("laundering_count"),
            F.sum("amount").alias("total_amount"),
            F.bool_or("risk_flag").alias("flagged"),
        )
        .withColumn(
            "flagged", F.bool_or("flagged").over(Window.partitionBy("account_id"))
        )
        .filter("flagged")
        .drop("flagged")
    )


def recent_history(
    history: DataFrame,
    accounts: DataFrame,
    corridors: DataFrame,
    limit: int = HISTORY_LENGTH,
) -> DataFrame:
    """Return each flagged account's latest transfers, enriched with bank names and corridor risk."""
    newest_first = [F.desc("txn_time"), F.desc("amount"), *ascending("from_bank")]
    recent = top_n_per_key(history, ["account_id"], newest_first, limit, "recency")
    risk_pct = F.col("corridor_risk_pct")
    risk_bucket = (
        F.when(risk_pct >= HIGH_RISK_RATE, "HIGH RISK")
        .when(risk_pct >= ELEVATED_RATE, "ELEVATED")
        .when(risk_pct > 0, "NORMAL")
        .otherwise("N/A")
    )
    return with_corridor_details(
        recent.join(flagged_accounts(history), "account_id"), accounts, corridors
    ).select(
        "account_id",
        "recency",
        "txn_time",
        "amount",
        *CORRIDOR_KEY,
        "from_bank_name",
        "to_bank_name",
        "payment_format",
        "payment_currency",
        "receiving_currency",
        "is_fraud",
        "corridor_risk_pct",
        risk_bucket.alias("corridor_bucket"),
        "is_off_hours",
    )


def with_corridor_details(
    history: DataFrame, accounts: DataFrame, corridors: DataFrame
) -> DataFrame:
    """Add sending and receiving bank names, the corridor's laundering rate and `is_off_hours`."""
    materialized_history, bank_names, corridor_rates = materialize_all(
        history,
        accounts.groupBy("bank_id").agg(F.min("bank_name").alias("name")),
        corridors.select(
            *CORRIDOR_KEY, F.col("laundering_rate_pct").alias("corridor_risk_pct")
        ),
    )
    enriched = join_dimension(
        materialized_history, corridor_rates, CORRIDOR_KEY, TRANSFER_KEY
    ).fillna(0, "corridor_risk_pct")
    for bank_col in CORRIDOR_KEY:
        name_col = f"{bank_col}_name"
        enriched = join_dimension(
            enriched,
            bank_names.toDF(bank_col, name_col),
            [bank_col],
            TRANSFER_KEY,
            counted_in=materialized_history,
        )
        enriched = enriched.withColumn(name_col, bank_label(name_col, bank_col))
    return enriched.withColumn("is_off_hours", is_off_hours(utc_hour("txn_time")))
