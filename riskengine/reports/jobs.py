"""Report jobs that read tables from `lake`, or use the feeds in `data_dir` if no lake is given."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskengine.gold import wallets
from riskengine.plans.refresh import GOLD_MODELS
from riskengine.plans.tables import SCORES, Tables
from riskengine.reports import compliance, overview
from riskengine.reports.serving import control_totals, serve_report
from riskengine.silver.load import today
from riskengine.silver.tables import ACCOUNTS, BALANCES
from riskengine.sources.lakehouse import Lakehouse


def dashboard_totals(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Return the overview KPIs: transfers, laundering and exposure of the highest-risk accounts."""
    return serve_report(Tables(spark, data_dir, lake), "dashboard_totals")


def top_risk_accounts(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Return the top 20 senders by risk-flagged transfer count, with abbreviated amounts."""
    return serve_report(Tables(spark, data_dir, lake), "top_risk_accounts")


def top_value_transactions(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Return the top 10 transfers by amount paid."""
    return serve_report(Tables(spark, data_dir, lake), "top_value_transactions")


def portfolio_summary(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Summarize risk and exposure across the investigation queue in a single row."""
    return serve_report(Tables(spark, data_dir, lake), "portfolio_summary")


def typology_breakdown(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rank payment formats by laundering rate and label each with its laundering stage."""
    return serve_report(Tables(spark, data_dir, lake), "typology_breakdown")


def hourly_trend(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Return the transfer count, mean amount and laundering rate by hour of day."""
    return overview.hourly_trend(
        Tables(spark, data_dir, lake)["hourly_pattern_analysis"]
    )


def peak_hours(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Return the top 5 hours of the day by laundering activity."""
    return serve_report(Tables(spark, data_dir, lake), "peak_hours")


def hottest_corridors(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Return the top 10 corridors by laundering rate in the high-volume and highest-volume groups."""
    return serve_report(Tables(spark, data_dir, lake), "hottest_corridors")


def entity_risk_distribution(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Compare laundering activity across the account owners' legal entity types."""
    return serve_report(Tables(spark, data_dir, lake), "entity_risk_distribution")


def entity_type_counts(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Count accounts and banks in the accounts table by legal entity type."""
    return overview.entity_type_counts(Tables(spark, data_dir, lake)[ACCOUNTS])


def ticker_summary(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Return trading day counts and price averages per ticker as a sanity check on a load."""
    return serve_report(Tables(spark, data_dir, lake), "ticker_summary")


def stress_uplift(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Return the uplift in laundering intensity on days when both benchmark bank stocks fall."""
    return serve_report(Tables(spark, data_dir, lake), "stress_uplift")


def recent_market_context(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Return laundering and market stress metrics for the last ten days."""
    return serve_report(Tables(spark, data_dir, lake), "recent_market_context")


def balance_type_heatmap(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Aggregate mobile-money activity, fraud and discrepancies by transaction type and hour."""
    return wallets.aggregate_activity(
        Tables(spark, data_dir, lake)[BALANCES], "txn_type", "hour_of_simulation"
    )


def balance_fraud_rate_by_type(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Aggregate mobile-money fraud and balance discrepancies by transaction type."""
    return wallets.aggregate_activity(
        Tables(spark, data_dir, lake)[BALANCES], "txn_type"
    )


def balance_daily_summary(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Aggregate mobile-money volume, fraud and discrepancies by day since the start of the feed."""
    return wallets.aggregate_activity(
        Tables(spark, data_dir, lake)[BALANCES], "day_of_simulation"
    )


def serve_stored_reports(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    contamination: float = 0.10,
) -> DataFrame:
    """Materialize silver, gold and score tables as needed, and return each report's control totals."""
    tables = Tables.storing(spark, data_dir, lake)
    tables.update(*GOLD_MODELS)
    if not tables.is_current(SCORES, contamination=contamination):
        tables.rebuild(SCORES, contamination=contamination)
    return control_totals(tables.lake)


def compliance_report(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    report_date: date | None = None,
) -> DataFrame:
    """List the required action for each account and export the list as JSON with summary metrics."""
    tables = Tables.storing(spark, data_dir, lake)
    tables.update(*compliance.SOURCES)
    return compliance.export_compliance_report(tables.lake, report_date or today())
