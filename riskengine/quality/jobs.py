"""Data quality jobs for the feeds in `data_dir`. Jobs that persist data accept a target `lake`."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskengine.bronze.layouts import LAYOUTS
from riskengine.bronze.records import parse_lines
from riskengine.gold import queue
from riskengine.plans.tables import Tables
from riskengine.quality import deliveries, monitors, scans
from riskengine.quality.types import detect_type_drift
from riskengine.silver import stocks, transactions
from riskengine.silver.tables import BALANCES, STOCKS, TRANSFERS, Silver
from riskengine.sources.feeds import DELIVERED_FEEDS, Feeds, time_span
from riskengine.sources.lakehouse import Lakehouse


def _read_feeds(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: Feeds(spark, data_dir)[name] for name in names}


def quality_scan_transactions(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    row_bounds: tuple[int, int] = scans.EXPECTED_TRANSFERS,
) -> DataFrame:
    """Validate the stored silver transfers and return each check's metric and status."""
    transfers = Tables.storing(spark, data_dir, lake)[TRANSFERS]
    return scans.scan_transactions(transfers, row_bounds).report(spark)


def quality_scan_balances(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    row_bounds: tuple[int, int] = scans.EXPECTED_TRANSFERS,
) -> DataFrame:
    """Validate the stored silver mobile-money table and return each check's metric and status."""
    balances = Tables.storing(spark, data_dir, lake)[BALANCES]
    return scans.scan_balances(balances, row_bounds).report(spark)


def quality_scan_stocks(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    expected_rows: int = scans.EXPECTED_PRICES,
    expected_tickers: int = scans.EXPECTED_TICKERS,
) -> DataFrame:
    """Validate the stored silver prices and write rows with high < low to an audit table."""
    tables = Tables.storing(spark, data_dir, lake)
    return scans.scan_stocks(
        tables[STOCKS], tables.lake, expected_rows, expected_tickers
    ).report(spark)


def landing_gate_report(
    spark: SparkSession, data_dir: str, fail_fast: bool = False
) -> DataFrame:
    """Report which deliveries contain rows that fail the silver quality gates."""
    return deliveries.gate_report(
        _read_feeds(spark, data_dir, *DELIVERED_FEEDS), fail_fast
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize landing and silver quarantine reasons for follow-up with feed owners."""
    feeds = Feeds(spark, data_dir)
    rejected = {
        feed: silver_module.rejected(feeds[feed]).select(
            "reason", deliveries.delivery_date()
        )
        for feed, silver_module in (
            ("raw_transactions", transactions),
            ("raw_stock_prices", stocks),
        )
    }
    lines = feeds["source_file_lines"].withColumnRenamed(
        "delivered_on", "delivery_date"
    )
    for layout in LAYOUTS:
        dataset_lines = lines.filter(F.col("dataset") == layout.dataset)
        rejected[f"{layout.dataset}_lines"] = parse_lines(dataset_lines, layout)
    return deliveries.summarize_rejections(rejected)


def doubled_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect deliveries that were ingested twice, and count duplicate and resent transfers."""
    return deliveries.count_duplicates_by_delivery(
        Feeds(spark, data_dir)["raw_transactions"]
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts and min/max values for every column of the transfer and account feeds."""
    return deliveries.profile_tables(
        _read_feeds(spark, data_dir, "raw_transactions", "raw_accounts")
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered files whose headers have added or missing columns."""
    return deliveries.detect_schema_drift(Feeds(spark, data_dir)["source_file_lines"])


def column_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the inferred and expected types of each numeric column in the delivered files."""
    return detect_type_drift(Feeds(spark, data_dir)["source_file_lines"])


def source_freshness(
    spark: SparkSession, data_dir: str, check_time: datetime | None = None
) -> DataFrame:
    """Report the hours since each feed's latest delivery, flagging feeds over a day old as stale."""
    return deliveries.check_freshness(
        _read_feeds(spark, data_dir, *DELIVERED_FEEDS), check_time
    )


def silver_reconciliation(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Reconcile raw transfers with the silver table and report overall and wire laundering rates."""
    tables = Tables.storing(spark, data_dir, lake)
    tables.update(TRANSFERS)
    return monitors.reconcile_row_counts(
        tables.lake, TRANSFERS, tables["raw_transactions"]
    )


def volume_anomalies(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Flag days whose transfer count deviates from the trailing two-week baseline."""
    return monitors.volume_anomalies(Tables(spark, data_dir, lake)[TRANSFERS])


def priority_score_drift(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Compare the queue's current priority scores with a baseline from one week earlier."""
    silver = Silver(spark, data_dir)
    week_ago = time_span(silver.feeds["raw_transactions"]).last - timedelta(days=7)
    return monitors.measure_score_drift(
        lake or Lakehouse.temporary(spark),
        baseline=queue.compute_priorities(silver.transactions_known_at(week_ago)),
        current=queue.compute_priorities(silver.transactions),
    )


def approx_unique_senders(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Estimate daily and rolling ten-day distinct sender counts using theta sketches."""
    return monitors.approx_unique_senders(Tables(spark, data_dir, lake)[TRANSFERS])
