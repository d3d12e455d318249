"""Clean bank-to-bank transactions: validate, deduplicate, flag and label."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskengine import policy
from riskengine.functions.clock import parse_minute
from riskengine.functions.evaluation import with_pushdown_barrier
from riskengine.functions.labels import first_match
from riskengine.functions.numbers import as_flag, is_positive_amount, is_true
from riskengine.operators.joins import fits_broadcast, join_dimension
from riskengine.operators.ranking import ascending, deduplicate_by_key
from riskengine.sources.feeds import Feeds
from riskengine.sources.scratch import materialize

# The feed has no transaction ID, so these four columns form the composite key.
KEY = ("ts", "from_bank", "account", "amount_paid")
FIELDS = (
    "ts",
    "from_bank",
    "account",
    "to_bank",
    "account_1",
    "amount_received",
    "receiving_currency",
    "amount_paid",
    "payment_currency",
    "payment_format",
    "is_laundering",
)
COLUMNS = (*FIELDS, "is_cross_currency", "is_high_value_wire", "risk_flag")


@dataclass(frozen=True)
class WatchLists:
    """Bank (`bank_id`) and account (`account_number`) watchlists, maintained manually by compliance."""

    banks: DataFrame
    accounts: DataFrame

    @classmethod
    def read(cls, feeds: Feeds) -> "WatchLists":
        return cls(feeds["watched_banks"], feeds["watched_accounts"])


def rejection_conditions(timestamp: Column) -> dict[str, Column]:
    """Return the conditions that exclude a transaction from silver. They never evaluate to null."""
    return {
        "bad_amount": ~is_positive_amount(F.col("amount_paid")),
        "bad_timestamp": timestamp.isNull(),
        "bad_label": is_true(~F.col("is_laundering").isin(0, 1)),
    }


def raw_faults() -> dict[str, Column]:
    return rejection_conditions(parse_minute(F.col("txn_timestamp")))


def rejected(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, each with the first matching `reason`."""
    reason = first_match((condition, name) for name, condition in raw_faults().items())
    return raw_df.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def get_valid_records(raw_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the rows that pass validation, with parsed timestamps. Duplicates are not removed."""
    bad_amount, bad_timestamp, bad_label = rejection_conditions(F.col("ts")).values()
    return (
        raw_df.withColumn(
            "ts", with_pushdown_barrier(parse_minute(F.col("txn_timestamp")))
        )
        .select(*FIELDS, "ingestion_timestamp", *extra_cols)
        .filter(~bad_amount & ~bad_label & ~bad_timestamp)
    )


def deduplication_order(source_label: str = "is_laundering") -> list[Column]:
    """Return the sort order for duplicates: latest ingestion first, then non-key columns ascending."""
    detail_cols = [name for name in FIELDS if name not in (*KEY, "is_laundering")]
    return [F.desc("ingestion_timestamp"), *ascending(*detail_cols, source_label)]


def get_latest_records(df: DataFrame, source_label: str = "is_laundering") -> DataFrame:
    """Return the latest record for each transaction."""
    return deduplicate_by_key(df, KEY, deduplication_order(source_label))


def is_examined_wire() -> Column:
    """Match large cross-bank wires with a non-null sender account. Only these can be relabelled."""
    return (
        (F.col("payment_format") == policy.WIRE)
        & (F.col("amount_paid") > policy.EXAMINED_WIRE_THRESHOLD)
        & F.col("account").isNotNull()
        & (F.col("from_bank") != F.col("to_bank"))
    )


def is_cross_currency() -> Column:
    return F.col("receiving_currency") != F.col("payment_currency")


def is_risky() -> Column:
    """Match cross-currency transactions and large wire or ACH payments. Never evaluates to null."""
    is_wire_or_ach = F.col("payment_format").isin(policy.WIRE, policy.ACH)
    return is_true(
        is_cross_currency()
        | (is_wire_or_ach & (F.col("amount_paid") > policy.RISKY_AMOUNT_THRESHOLD))
    )


def _wire_signals() -> dict[str, Column]:
    amount = F.col("amount_paid")
    return {
        "watched_bank": is_true(F.col("watched_bank")),
        "round_amount": amount % policy.ROUND_AMOUNT_UNIT < 1,
        "very_large": amount > policy.VERY_LARGE_WIRE_THRESHOLD,
        "watched_account": is_true(F.col("watched_account")),
    }


def _with_watchlist_flags(transfers: DataFrame, watched: WatchLists) -> DataFrame:
    """Set `watched_bank` and `watched_account` on examined wires whose sender is on a watchlist.

    Watchlists too large to broadcast are joined only to this small subset, to avoid reshuffling the
    remaining transactions.
    """
    banks_df = watched.banks.selectExpr("bank_id AS from_bank").distinct()
    banks_df = banks_df.withColumn("watched_bank", F.lit(True))
    accounts_df = watched.accounts.selectExpr("account_number AS account").distinct()
    accounts_df = accounts_df.withColumn("watched_account", F.lit(True))
    if fits_broadcast(banks_df) and fits_broadcast(accounts_df):
        flagged_df = transfers.join(F.broadcast(banks_df), "from_bank", "left")
        return flagged_df.join(F.broadcast(accounts_df), "account", "left")
    wires_df = materialize(transfers.filter(is_examined_wire()))
    wires_df = join_dimension(
        join_dimension(wires_df, banks_df, ["from_bank"], KEY),
        accounts_df,
        ["account"],
        KEY,
    )
    remaining_df = transfers.filter(~is_true(is_examined_wire()))
    return wires_df.unionByName(remaining_df, allowMissingColumns=True)


def assess_risk(transfers: DataFrame, watched: WatchLists) -> DataFrame:
    """Add risk flags and wire signals, and relabel wires, keeping the original label in `source_label`.

    The feed rarely labels wires as laundering, so large wires are relabelled when enough signals fire.
    """
    payment_format = F.col("payment_format")
    amount = F.col("amount_paid")
    signals = _wire_signals()
    signal_count = sum(map(as_flag, signals.values()))
    should_relabel = is_examined_wire() & (signal_count >= policy.MIN_SIGNALS_FOR_LABEL)
    return _with_watchlist_flags(transfers, watched).withColumns(
        {
            **signals,
            "signal_count": signal_count,
            "source_label": F.col("is_laundering"),
            "is_laundering": F.when(should_relabel, 1).otherwise(
                F.col("is_laundering")
            ),
            "is_cross_currency": is_cross_currency(),
            "is_high_value_wire": (payment_format == policy.WIRE)
            & (amount > policy.HIGH_VALUE_WIRE_THRESHOLD),
            "risk_flag": is_risky(),
        }
    )


def clean(raw_df: DataFrame, watched: WatchLists) -> DataFrame:
    """Build silver transactions with a single shuffle."""
    return assess_risk(get_latest_records(get_valid_records(raw_df)), watched).select(
        *COLUMNS
    )


def wire_evidence(raw_df: DataFrame, watched: WatchLists) -> DataFrame:
    """Return the signals and the original and final labels for each examined wire."""
    wires_df = get_latest_records(get_valid_records(raw_df)).filter(is_examined_wire())
    return assess_risk(wires_df, watched).select(
        *KEY, *_wire_signals(), "signal_count", "source_label", "is_laundering"
    )
