"""Derive watchlist candidates from confirmed laundering to avoid maintaining the lists manually."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskengine import policy
from riskengine.silver.transactions import WatchLists
from riskengine.sources.scratch import materialize

MAX_BANK_CANDIDATES = 10


def find_watchlist_candidates(transfers: DataFrame, watched: WatchLists) -> DataFrame:
    """Return the top source banks of ACH laundering, and ACH laundering senders that also send large wires.

    Only ACH labels are used. Wire labels are derived from the watchlists and would create a feedback loop.
    """
    payment_format = F.col("payment_format")
    is_ach_laundering = (payment_format == policy.ACH) & (F.col("is_laundering") == 1)
    is_large_wire = (payment_format == policy.WIRE) & (
        F.col("amount_paid") > policy.EXAMINED_WIRE_THRESHOLD
    )
    sender_stats = materialize(
        transfers.filter(is_ach_laundering | is_large_wire)
        .groupBy("from_bank", "account")
        .agg(
            F.count_if(is_ach_laundering).alias("confirmed"),
            F.bool_or(is_large_wire).alias("wires"),
        )
    )
    laundering_count = F.sum("confirmed").alias("ach_laundering_count")
    bank_candidates = (
        sender_stats.filter("confirmed > 0 AND from_bank IS NOT NULL")
        .groupBy(F.col("from_bank").alias("candidate"))
        .agg(laundering_count)
        .orderBy(F.desc("ach_laundering_count"), "candidate")
        .limit(MAX_BANK_CANDIDATES)
    )
    account_candidates = (
        sender_stats.groupBy(F.col("account").alias("candidate"))
        .agg(laundering_count, F.bool_or("wires").alias("wires"))
        .filter("ach_laundering_count > 0 AND wires AND candidate IS NOT NULL")
    )
    return _format_candidates(
        "bank", bank_candidates, watched.banks.select("bank_id")
    ).unionByName(
        _format_candidates(
            "account", account_candidates, watched.accounts.select("account_number")
        )
    )


def _format_candidates(
    list_kind: str, candidates: DataFrame, watchlist: DataFrame
) -> DataFrame:
    existing_entries = (
        watchlist.toDF("candidate").distinct().withColumn("mark", F.lit(True))
    )
    return candidates.join(existing_entries, "candidate", "left").select(
        F.lit(list_kind).alias("list_kind"),
        F.col("candidate").cast("string"),
        "ach_laundering_count",
        F.col("mark").isNotNull().alias("already_listed"),
    )
