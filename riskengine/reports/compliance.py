"""Compliance report with the required action for each account and summary metrics for filing."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskengine import policy
from riskengine.detection.model import is_alert
from riskengine.functions.numbers import sum_or_zero
from riskengine.investigation.findings import FINDINGS_TABLE, latest_per_transfer
from riskengine.plans.lineage import upstream
from riskengine.plans.tables import CHECKS, SCORES
from riskengine.silver.tables import ACCOUNTS
from riskengine.sources.feeds import SCHEMAS
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.landing import DatedFolders, FileFormat
from riskengine.sources.scratch import materialize

SOURCES = (FINDINGS_TABLE, SCORES, CHECKS, ACCOUNTS)

# The actions that keep a finding open, most urgent first.
OPEN_ACTIONS = ("FILE_SAR", "FREEZE", "MONITOR")

_JSON_FORMAT = FileFormat("json", {"ignoreNullFields": "false", "timeZone": "UTC"})


def due_actions(findings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's most urgent open finding, using only the latest finding per transfer."""
    action = F.col("recommended_action")
    action_rank = F.array_position(F.lit(list(OPEN_ACTIONS)), action)
    priority_key = F.struct(action_rank, -F.col("amount"), "txn_time", "from_bank")
    finding_columns = ("recommended_action", "transaction_type", "reasoning_summary")
    first_sar_finding_date = F.min(F.when(action == "FILE_SAR", F.col("run_date")))
    owners = accounts.select(F.col("account_number").alias("account_id"), "entity_name")
    return (
        latest_per_transfer(findings)
        .filter(action.isin(*OPEN_ACTIONS))
        .groupBy("account_id")
        .agg(
            F.min_by(F.struct(*finding_columns), priority_key).alias("leading"),
            F.count("*").alias("open_findings"),
            F.sum("amount").alias("amount_at_risk"),
            F.date_add(first_sar_finding_date, policy.DAYS_TO_FILE_REPORT).alias(
                "sar_due"
            ),
        )
        .join(owners, "account_id", "left")
        .select(
            *owners.columns, "leading.*", "open_findings", "amount_at_risk", "sar_due"
        )
    )


def export_compliance_report(lake: Lakehouse, report_date: date) -> DataFrame:
    """Export the action list and its summary as JSON, and return the list with the summary metrics.

    Both are written to dated folders under `exports/compliance`; only `report_date` is overwritten.
    """
    actions = materialize(due_actions(lake[FINDINGS_TABLE], lake[ACCOUNTS]))
    n_reviewed, n_flagged = (
        lake[SCORES].select(F.count("*"), F.count_if(is_alert())).first()
    )
    failed_checks = sorted(
        lake[CHECKS].filter("NOT passed").select("table_name", "check_name").collect()
    )
    metrics = {
        "total_at_risk": F.lit(
            actions.select(sum_or_zero("amount_at_risk")).first()[0]
        ),
        "reviewed_count": F.lit(n_reviewed).cast("bigint"),
        "flagged_count": F.lit(n_flagged).cast("bigint"),
        "failed_checks": F.lit(len(failed_checks)),
    }
    summary = actions.select(F.count("*").alias("accounts")).withColumns(
        {
            **metrics,
            "failures": F.lit([": ".join(check) for check in failed_checks]).cast(
                "array<string>"
            ),
            "data_sources": F.lit(
                [
                    source
                    for source in upstream(lake, FINDINGS_TABLE)
                    if source in SCHEMAS
                ]
            ),
            "reported_at": F.lit(datetime.now(UTC)),
        }
    )
    for section, df in (("actions", actions), ("headline", summary)):
        DatedFolders(
            lake.home / "exports" / "compliance" / section, _JSON_FORMAT
        ).replace(report_date, df)
    return actions.withColumns(metrics)
