"""Investigation jobs. Each reads the tables in `lake` if provided, otherwise the feeds in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from riskengine.gold.activity import corridor_totals
from riskengine.gold.senders import to_sender_history
from riskengine.investigation import behaviour, cases, findings, lookups, watchlists
from riskengine.investigation.findings import FINDINGS_TABLE
from riskengine.investigation.trail import findings_trail
from riskengine.plans.tables import QUEUE, SCORES, TableSpec, Tables
from riskengine.reports.serving import serve_report
from riskengine.silver.tables import ACCOUNTS, TRANSFERS
from riskengine.silver.transactions import WatchLists
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.scratch import materialize_all


def _corridors(tables: Tables) -> DataFrame:
    """Read corridors from the lakehouse if there is one; otherwise compute totals without the bank name lookup."""
    if tables.lake:
        return tables["cross_bank_flow"]
    return corridor_totals(tables[TRANSFERS]).drop("sender", "receiver")


def account_context(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Summarize each flagged account's totals, risk indicators, banks, currencies and primary corridor."""
    return behaviour.account_context(
        to_sender_history(Tables(spark, data_dir, lake)[TRANSFERS])
    )


def account_activity_breakdown(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Aggregate each flagged account's transfers by hour of day and by payment format."""
    return behaviour.activity_breakdown(
        to_sender_history(Tables(spark, data_dir, lake)[TRANSFERS])
    )


def account_history(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Return the latest 100 transfers per flagged account, with bank names and corridor risk."""
    tables = Tables(spark, data_dir, lake)
    history = to_sender_history(tables.stored(TRANSFERS))
    return behaviour.recent_history(history, tables[ACCOUNTS], _corridors(tables))


def account_drilldown(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    account: str | None = None,
) -> DataFrame:
    """Return an account's sent transfers, corridors, owner and priority (default: highest-exposure account)."""
    tables = Tables.storing(spark, data_dir, lake)
    tables.update(*lookups.DRILLDOWN_SOURCES)
    if account is None:
        peers = cases.peer_ranking(tables[QUEUE]).dropna(subset="account_id")
        account = next(
            (peer.account_id for peer in peers.orderBy("peer_rank").take(1)), None
        )
    return lookups.get_account_drilldown(tables.lake, account)


def peer_ranking(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Return the top 25 queued accounts by total flagged transfer amount."""
    return serve_report(Tables(spark, data_dir, lake), "peer_ranking")


def account_case_file(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write a case file for each queued account, sorted so that a point lookup reads one row group."""
    tables = Tables(spark, data_dir, lake)
    profile_table = "entity_laundering_profile"
    context = behaviour.account_context(to_sender_history(tables.stored(TRANSFERS)))
    inputs = materialize_all(
        tables[QUEUE], context, _corridors(tables), tables[profile_table]
    )
    case_files = cases.build_case_files(*inputs).orderBy("account_id")
    source_tables = (TRANSFERS, QUEUE, "cross_bank_flow", profile_table)
    return (lake or Lakehouse.temporary(spark)).replace(
        "account_case_file", case_files, built_from=source_tables
    )


def account_evidence(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Summarize a detection run per account: alert counts, scores, percentile and triggered risk signals."""
    return serve_report(Tables(spark, data_dir, lake), "account_evidence")


def account_worklist(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Merge the investigation queue and model alerts into a worklist with one score per account."""
    tables = Tables(spark, data_dir, lake)
    scored = tables[SCORES]
    return cases.build_worklist(tables[QUEUE], scored)


def watchlist_candidates(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Return candidate banks and accounts for the watchlists, marking those already listed."""
    tables = Tables(spark, data_dir, lake)
    return watchlists.find_watchlist_candidates(
        tables[TRANSFERS], WatchLists.read(tables.feeds)
    )


def risk_findings_writeback(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the assessor's valid replies to the findings table and quarantine the rest.

    Both tables are partitioned by run date, and only the dates present in the replies are overwritten.
    """
    stored_findings = Tables(spark, data_dir, lake).rebuild(FINDINGS_TABLE)
    return stored_findings.select(
        "run_date",
        *stored_findings.drop("run_date", *findings.REPLY_AUDIT_COLUMNS).columns
    )


def findings_lineage(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Trace each finding to its transfer's raw records and store the lineage for auditing."""
    table_spec = TableSpec(
        findings_trail, (FINDINGS_TABLE, SCORES, TRANSFERS, "raw_transactions")
    )
    return Tables.storing(spark, data_dir, lake).rebuild(
        "audit_findings_lineage", table_spec
    )


def _labelled_findings(tables: Tables) -> DataFrame:
    return findings.Assessments(
        tables["assessor_replies"], to_sender_history(tables[TRANSFERS])
    ).findings


def findings_daily_tracker(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Summarize the assessor's recommended actions and regulatory flags per day."""
    return findings.summarize_daily_findings(
        _labelled_findings(Tables(spark, data_dir, lake))
    )


def findings_vs_labels(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Compute the assessor's precision and recall by risk level and confidence band."""
    return findings.evaluate_against_labels(
        _labelled_findings(Tables(spark, data_dir, lake))
    )


def findings_confidence_histogram(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Build a histogram of assessor confidence per regulatory flag, in bins of width 0.1."""
    return findings.confidence_histogram(
        _labelled_findings(Tables(spark, data_dir, lake))
    )
