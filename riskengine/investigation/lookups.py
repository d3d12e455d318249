"""Point lookups by account or corridor on stored tables. Filters are pushed down to the file scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskengine.investigation import behaviour, cases
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.scratch import materialize

DRILLDOWN_SOURCES = (
    "flagged_account_transactions",
    "investigation_queue",
    "cross_bank_flow",
    "entity_laundering_profile",
)


def get_case_file(lake: Lakehouse, account_id: str) -> DataFrame:
    """Return the account's `account_case_file` row, or no rows if it is not queued."""
    return lake["account_case_file"].filter(F.col("account_id") == account_id)


def get_owner_profile(lake: Lakehouse, account_id: str) -> DataFrame:
    """Return the laundering profile of a queued account's owner, covering all of the owner's accounts."""
    queue_entry = lake["investigation_queue"].filter(F.col("account_id") == account_id)
    owner = F.broadcast(queue_entry.select("entity_name").limit(1))
    return lake["entity_laundering_profile"].join(owner, "entity_name", "left_semi")


def corridor(lake: Lakehouse, from_bank: int, to_bank: int) -> DataFrame:
    """Return the bank pair's `cross_bank_flow` row, or no rows if it is below the corridor activity threshold."""
    matches_corridor = (F.col("from_bank") == from_bank) & (F.col("to_bank") == to_bank)
    return lake["cross_bank_flow"].filter(matches_corridor)


def get_account_drilldown(lake: Lakehouse, account_id: str | None) -> DataFrame:
    """Return all transfers sent by a flagged account, enriched with corridor and case file details."""
    matches_account = F.col("account_id") == account_id
    corridors = lake["cross_bank_flow"]
    history = materialize(lake["flagged_account_transactions"].filter(matches_account))
    queue_entry = lake["investigation_queue"].filter(matches_account)
    context = behaviour.account_context(history)
    case_file = cases.build_case_files(
        queue_entry, context, corridors, get_owner_profile(lake, account_id)
    ).select(
        "account_id",
        "priority_score",
        "entity_name",
        "entity_type",
        "entity_volume",
        "entity_rate_pct",
        "entity_banks",
        "primary_from_bank",
        "primary_to_bank",
        "corridor_rate_pct",
    )
    transfers = behaviour.with_corridor_details(
        history, lake["silver_accounts"], corridors
    ).select(
        "account_id",
        "from_bank",
        "txn_time",
        "amount",
        "to_bank",
        "from_bank_name",
        "to_bank_name",
        "payment_format",
        "payment_currency",
        "receiving_currency",
        "is_cross_currency",
        "is_high_value_wire",
        "is_fraud",
        "corridor_risk_pct",
        "is_off_hours",
    )
    return transfers.join(F.broadcast(case_file), "account_id", "left")
