"""Multi-table jobs that run against `lake`, or a temporary lakehouse if none is given.

Jobs use the silver data already in the lakehouse and build any that is missing from the feeds in `data_dir`.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskengine.functions.numbers import count_ones, round_half_up
from riskengine.parallel import run_concurrently
from riskengine.plans.audit import STEPS_TABLE, AuditLog
from riskengine.plans.daily import run_daily
from riskengine.plans.lineage import table_states
from riskengine.plans.observability import build_run_report
from riskengine.plans.publish import publish, publish_in_batches
from riskengine.plans.refresh import refresh_gold
from riskengine.plans.tables import Tables
from riskengine.quality import scans
from riskengine.quality.deliveries import STALE_AFTER_HOURS
from riskengine.silver import accounts, stocks, transactions
from riskengine.silver.load import (
    AUDIT_COLUMNS,
    silver_folders,
    with_audit_columns,
    today,
)
from riskengine.silver.tables import ACCOUNTS, SILVER_SOURCES, STOCKS, TRANSFERS, Silver
from riskengine.sources.feeds import Feeds
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.scratch import create_small_df, write_and_reread

_KEYS = {TRANSFERS: transactions.KEY, ACCOUNTS: accounts.KEY, STOCKS: stocks.KEY}


def _for_each_silver_table(
    spark: SparkSession, data_dir: str, action: Callable[[str, DataFrame], DataFrame]
) -> list[DataFrame]:
    silver = Silver(spark, data_dir)
    tables = {
        TRANSFERS: silver.transactions,
        ACCOUNTS: silver.accounts,
        STOCKS: silver.stocks,
    }
    return run_concurrently(
        spark, [partial(action, name, df) for name, df in tables.items()]
    )


def _ensure_silver_folder(lake: Lakehouse, table: str, df: DataFrame) -> None:
    folders = silver_folders(lake, table)
    if not folders.complete_dates():
        folder = folders.folder(today())
        write_and_reread(with_audit_columns(df), folder)
        folder.mark_complete()


def publish_silver_tables(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    publications: int = 2,
) -> DataFrame:
    """Publish the silver tables with a full overwrite and return metrics for each table.

    By default each table is published twice, so the metrics also show that publishing is idempotent.
    """
    lake = lake or Lakehouse.temporary(spark)

    def publish_and_summarize(table: str, df: DataFrame) -> DataFrame:
        _ensure_silver_folder(lake, table, df)
        for _ in range(publications):
            publish(lake, table)
        metrics = [
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*_KEYS[table])).alias("distinct_keys"),
        ]
        if table == TRANSFERS:
            metrics.append(count_ones("is_laundering").alias("laundering_count"))
            metrics.append(round_half_up(F.avg("amount_paid"), 2).alias("avg_amount"))
        return lake[table].agg(*metrics)

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union_by_name, _for_each_silver_table(spark, data_dir, publish_and_summarize)
    )


def publish_silver_append(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None, batches: int = 2
) -> DataFrame:
    """Publish the silver tables in resumable batches and return the null count of each column."""
    lake = lake or Lakehouse.temporary(spark)

    def publish_and_count_nulls(table: str, df: DataFrame) -> DataFrame:
        _ensure_silver_folder(lake, table, df)
        publish_in_batches(lake, table, batches)
        published_df = lake[table].drop(*AUDIT_COLUMNS)
        null_counts = [
            F.count_if(F.col(name).isNull()).alias(name)
            for name in published_df.columns
        ]
        return (
            published_df.agg(F.count("*").alias("row_count"), *null_counts)
            .unpivot("row_count", published_df.columns, "column_name", "null_count")
            .select(
                F.lit(table).alias("table_name"),
                "column_name",
                "row_count",
                "null_count",
            )
        )

    return reduce(
        DataFrame.unionByName,
        _for_each_silver_table(spark, data_dir, publish_and_count_nulls),
    )


def gold_refresh(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rebuild all fourteen gold tables from stored silver and return row counts for those in the catalog."""
    lake = lake or Lakehouse.temporary(spark)
    Tables(spark, data_dir, lake).update(*SILVER_SOURCES)
    row_counts = {step.name: step.figure for step in refresh_gold(AuditLog(lake))}
    summary_rows = [
        (table, row_counts[table])
        for table in lake.table_names()
        if table in row_counts
    ]
    return create_small_df(spark, summary_rows, "table_name string, row_count bigint")


def gold_schema_tests(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Run not-null and uniqueness tests on the gold tables, first building any missing or outdated ones."""
    audit_log = AuditLog(lake or Lakehouse.temporary(spark))
    Tables(spark, data_dir, audit_log.lake).update(*scans.REQUIRED_COLUMNS)
    results = scans.scan_gold(audit_log.lake)
    audit_log.record_column_tests(results)
    return create_small_df(spark, results, scans.COLUMN_TEST_SCHEMA)


def medallion_full_run(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    run_date: date | None = None,
    runs: int = 2,
) -> DataFrame:
    """Run the daily pipeline and return each stage's result. A second run shows which stages are skipped."""
    lake, run_date = lake or Lakehouse.temporary(spark), run_date or today()
    results = [
        (run_no, step.name, step.status, step.figure)
        for run_no in range(1, runs + 1)
        for step in run_daily(Feeds(spark, data_dir), lake, run_date)
    ]
    return create_small_df(
        spark, results, "run_no int, stage string, status string, figure bigint"
    )


def observability_report(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Report the lineage, status, check results and duration of every table and stage, per run.

    If the lakehouse has no recorded runs, the daily pipeline is run first.
    """
    lake = lake or Lakehouse.temporary(spark)
    if not lake.exists(STEPS_TABLE):
        run_daily(Feeds(spark, data_dir), lake, today())
    return build_run_report(lake)


def run_audit_history(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Return each silver and gold table's row count, growth and check results for every recorded run."""
    return (
        observability_report(spark, data_dir, lake)
        .filter("kind != 'stage'")
        .selectExpr(
            "run_no",
            "name AS table_name",
            "run_date",
            "figure AS row_count",
            "figure_change AS row_change",
            "checks_run",
            "checks_failed",
        )
    )


def stored_table_monitor(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    check_time: datetime | None = None,
    stale_after_hours: float = STALE_AFTER_HOURS,
) -> DataFrame:
    """Report each stored table's last write time, freshness and column type changes."""
    lake = lake or Lakehouse.temporary(spark)
    return table_states(lake, check_time or datetime.now(UTC), stale_after_hours)
