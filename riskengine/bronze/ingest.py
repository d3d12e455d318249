"""Ingest source data into date partitions. Loads are idempotent and can be rerun or resumed."""

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskengine import policy
from riskengine.bronze.layouts import STOCKS, DatasetLayout
from riskengine.bronze.records import parse_lines
from riskengine.functions.clock import utc_date
from riskengine.parallel import run_concurrently
from riskengine.sources.landing import CSV, DATE, DatedFolders, distinct_dates
from riskengine.sources.paths import SharedPath
from riskengine.sources.scratch import ScratchScope, write_and_reread

log = logging.getLogger(__name__)

CANONICAL_STOCK_FILE = "stocks_raw.csv"


class EmptyDeliveryError(Exception):
    """Raised when a delivery contains no valid rows."""


def ingest_csv(
    lines: DataFrame,
    layout: DatasetLayout,
    targets: Sequence[SharedPath],
    quarantine: SharedPath,
) -> DataFrame:
    """Write a dataset's valid rows to every target and return the contents of the first target.

    Invalid lines are quarantined with a reason. Dates that are complete in all targets are skipped.
    The quarantine is written first, so a completed partition is never missing its rejected lines.
    """
    lines = lines.filter(F.col("dataset") == layout.dataset).withColumnRenamed(
        "delivered_on", DATE
    )
    delivery_dates = distinct_dates(lines)
    landing_zones = [DatedFolders(target, CSV) for target in targets]
    missing_by_zone = [zone.missing(delivery_dates) for zone in landing_zones]
    pending_dates = sorted(set().union(*missing_by_zone))
    log.info(
        "%s: %d of %d dates to land",
        layout.dataset,
        len(pending_dates),
        len(delivery_dates),
    )

    parsed_df = parse_lines(
        lines.filter(F.col(DATE).isin(pending_dates)), layout
    ).persist()
    invalid_df = parsed_df.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "line_text", "reason", DATE
    )
    valid_df = parsed_df.filter("reason IS NULL").drop("dataset", "line_text", "reason")
    valid_df = valid_df.withColumns(_lineage_columns(layout))
    try:
        DatedFolders(quarantine).land(invalid_df, pending_dates)
        writes = [
            partial(zone.land, valid_df, dates)
            for zone, dates in zip(landing_zones, missing_by_zone)
        ]
        run_concurrently(lines.sparkSession, writes)
    finally:
        parsed_df.unpersist()
    return (
        landing_zones[0]
        .read(valid_df.drop(DATE).schema)
        .withColumnRenamed(DATE, "landing_date")
    )


def _lineage_columns(layout: DatasetLayout) -> dict[str, Column]:
    return {
        "ingestion_timestamp": F.lit(datetime.now(UTC)),
        "data_source": F.lit(layout.data_source),
        "job_version": F.lit(policy.JOB_VERSION),
    }


def ingest_ticker_files(
    lines: DataFrame,
    targets: Sequence[SharedPath],
    quarantine: SharedPath,
    report: SharedPath,
) -> DataFrame:
    """Ingest per-ticker price files as one dataset and write tickers with no rows to `report`.

    One empty ticker should not block the others, so the job fails only if all are empty.
    """
    lines = lines.filter(F.col("dataset") == STOCKS.dataset)
    lines = lines.withColumn("ticker", F.regexp_replace("file_name", r"\.csv\z", ""))
    prices = ingest_csv(lines, STOCKS, targets, quarantine)
    source_tickers = lines.select("ticker").distinct()
    loaded_tickers = prices.select("ticker").distinct()
    if empty_ticker_count := write_and_reread(
        source_tickers.exceptAll(loaded_tickers), report
    ).count():
        log.warning(
            "%d tickers have no rows; they are listed in %s", empty_ticker_count, report
        )
    if prices.isEmpty():
        raise EmptyDeliveryError("no ticker has any price")
    return prices


def land_feed(
    df: DataFrame, landing_zone: DatedFolders, *partition_cols: str
) -> list[date]:
    """Write a typed feed partitioned by ingestion date and return the newly written dates.

    Completed partitions are not rewritten; late-arriving rows only trigger a warning. Rows are
    shuffled only if `partition_cols` are given or a direct write would produce many small files.
    """
    dated_df = df.withColumn(DATE, utc_date("ingestion_timestamp"))
    counts_by_task = (
        dated_df.withColumn("task", F.spark_partition_id())
        .groupBy(DATE, "task")
        .count()
    )
    date_stats = (
        counts_by_task.groupBy(DATE)
        .agg(F.sum("count"), F.count("*"), F.max("task"))
        .collect()
    )
    source_counts = {day: row_count for day, row_count, _, _ in date_stats}
    new_dates = landing_zone.missing(source_counts)
    if len(new_dates) < len(source_counts):
        for day, target_count in sorted(
            landing_zone.read(df.schema).groupBy(DATE).count().collect()
        ):
            if source_counts.get(day, 0) > target_count:
                log.warning(
                    "%s lacks %d rows that came later",
                    landing_zone.folder(day),
                    source_counts[day] - target_count,
                )
    num_files = sum(
        num_writers for day, _, num_writers, _ in date_stats if day in new_dates
    )
    num_tasks = max(
        (max_partition_id + 1 for *_, max_partition_id in date_stats), default=0
    )
    is_fragmented = num_files > 2 * (num_tasks + len(new_dates))
    with ScratchScope(df.sparkSession):
        landing_zone.land(
            dated_df,
            new_dates,
            *partition_cols,
            gather=is_fragmented or bool(partition_cols),
        )
    return new_dates


def land_feed_by_file(df: DataFrame, landing_zone: DatedFolders) -> list[date]:
    """Like `land_feed`, but also partition by `file_name`, URL-encoded to be safe on any file system."""
    return land_feed(
        df.withColumn("file", F.url_encode("file_name")), landing_zone, "file"
    )


def read_latest_landing_file(
    landing_zone: DatedFolders,
    schema: StructType,
    preferred_file: str = CANONICAL_STOCK_FILE,
) -> DataFrame:
    """Read `preferred_file` from the latest complete date partition and add its `landing_date`.

    Falls back to the last file by name. Selection takes two directory listings and opens no other file.
    """

    def file_priority(partition_dir: str) -> tuple[bool, str]:
        encoded_name = partition_dir.removeprefix("file=").removeprefix(
            "__HIVE_DEFAULT_PARTITION__"
        )
        file_name = unquote_plus(unquote(encoded_name))
        return file_name == preferred_file, file_name

    latest_date = max(landing_zone.complete_dates(), default=None)
    paths = []
    if latest_date:
        date_dir = landing_zone.folder(latest_date)
        paths.append((date_dir / max(date_dir.names(), key=file_priority)).uri)
    df = landing_zone.root.spark.read.schema(schema).parquet(*paths)
    return df.withColumn("landing_date", F.lit(latest_date).cast("date"))
