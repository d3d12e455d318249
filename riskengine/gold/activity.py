"""Gold tables that aggregate transfers by day, hour, payment format, owner and corridor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskengine import policy
from riskengine.functions.clock import utc_date, utc_hour
from riskengine.functions.labels import bank_label
from riskengine.functions.numbers import count_ones, rate_pct

CORRIDOR_KEY = ("from_bank", "to_bank")


def _laundering_count() -> Column:
    return count_ones("is_laundering")


def _laundering_rate() -> Column:
    return rate_pct(_laundering_count(), F.count("*"))


def daily_transaction_summary(transfers: DataFrame) -> DataFrame:
    """Aggregate count, volume, laundering and senders per UTC day. Currencies are not converted."""
    return transfers.groupBy(utc_date("ts").alias("transaction_date")).agg(
        F.count("*").alias("total_transactions"),
        F.sum("amount_paid").alias("total_volume_usd"),
        _laundering_count().alias("laundering_count"),
        _laundering_rate().alias("laundering_rate_pct"),
        F.count_distinct("account").alias("unique_senders"),
        F.count_if("is_cross_currency").alias("cross_currency_count"),
        F.count_if("is_high_value_wire").alias("high_value_wire_count"),
        F.count_if(F.col("payment_format") == policy.WIRE).alias("wire_transfer_count"),
    )


def hourly_pattern_analysis(transfers: DataFrame) -> DataFrame:
    """Aggregate count, mean amount and laundering count by UTC hour of day and payment format."""
    return transfers.groupBy(utc_hour("ts").alias("hour_of_day"), "payment_format").agg(
        F.count("*").alias("transaction_count"),
        F.avg("amount_paid").alias("avg_amount"),
        _laundering_count().alias("fraud_count"),
    )


def fraud_rate_by_type(transfers: DataFrame) -> DataFrame:
    """Compute the laundering rate per payment format, without normalizing format names."""
    return transfers.groupBy("payment_format").agg(
        F.count("*").alias("total_transactions"),
        _laundering_count().alias("fraud_count"),
        _laundering_rate().alias("fraud_rate_pct"),
    )


def entity_laundering_profile(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate transfers by owner name; senders not in `accounts` share one row with a null name.

    Transfers are pre-aggregated by account and bank so high-volume senders do not skew the join.
    """
    account_totals_df = transfers.groupBy(
        F.col("account").alias("account_number"), "from_bank"
    ).agg(
        F.count("*").alias("transfers"),
        F.count("account").alias("attributed"),
        F.sum("amount_paid").alias("volume"),
        _laundering_count().alias("laundering"),
    )
    return (
        account_totals_df.join(accounts, "account_number", "left")
        .groupBy("entity_type_encoded", "entity_name")
        .agg(
            F.sum("attributed").alias("transaction_count"),
            F.sum("volume").alias("total_volume_usd"),
            F.sum("laundering").alias("laundering_count"),
            rate_pct(F.sum("laundering"), F.sum("transfers")).alias(
                "laundering_rate_pct"
            ),
            F.count_distinct("from_bank").alias("banks_involved"),
        )
    )


def corridor_totals(
    transfers: DataFrame, min_transfers: int = policy.BUSY_CORRIDOR_TRANSFERS
) -> DataFrame:
    """Aggregate bank pairs above `min_transfers`, with a representative sender and receiver."""
    account_aggs = F.min("account").alias("sender"), F.min("account_1").alias(
        "receiver"
    )
    return aggregate_corridors(transfers, *account_aggs, min_transfers=min_transfers)


def aggregate_corridors(
    transfers: DataFrame,
    *extra_aggs: Column,
    min_transfers: int = policy.BUSY_CORRIDOR_TRANSFERS
) -> DataFrame:
    """Aggregate bank pairs above `min_transfers`, adding `extra_aggs`. Needs no account columns."""
    return (
        transfers.groupBy(*CORRIDOR_KEY)
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("amount_paid").alias("total_volume_usd"),
            _laundering_count().alias("laundering_count"),
            _laundering_rate().alias("laundering_rate_pct"),
            F.count_if("is_cross_currency").alias("cross_currency_count"),
            *extra_aggs,
        )
        .filter(F.col("transaction_count") > min_transfers)
    )


def cross_bank_flow(
    transfers: DataFrame,
    accounts: DataFrame,
    min_transfers: int = policy.BUSY_CORRIDOR_TRANSFERS,
) -> DataFrame:
    """Return high-volume corridors, looking up bank names by each side's minimum account number."""
    bank_names_df = accounts.select("account_number", "bank_name")
    return (
        corridor_totals(transfers, min_transfers)
        .join(bank_names_df.toDF("sender", "sender_bank"), "sender", "left")
        .join(bank_names_df.toDF("receiver", "receiver_bank"), "receiver", "left")
        .select(
            *CORRIDOR_KEY,
            bank_label("sender_bank", "from_bank").alias("from_bank_name"),
            bank_label("receiver_bank", "to_bank").alias("to_bank_name"),
            "transaction_count",
            "total_volume_usd",
            "laundering_count",
            "laundering_rate_pct",
            "cross_currency_count",
        )
    )
