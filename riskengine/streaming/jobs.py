"""Jobs that land new deliveries from `data_dir`, stream them into a live table, and return the table.

If another process lands the files, call `DeliveryStream.drain` whenever new files arrive.
"""

from pyspark.sql import DataFrame, SparkSession

from riskengine.detection.transfers import UNUSED_COLUMNS, Detector, fit_detector
from riskengine.silver.tables import Silver
from riskengine.sources.feeds import Feeds
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.scratch import ScratchScope, materialize
from riskengine.streaming.deliveries import DeliveryStream, LiveTable
from riskengine.streaming.prices import LiveIndicators
from riskengine.streaming.structuring import LiveStructuringAlerts
from riskengine.streaming.transfers import (
    LiveDailySummary,
    LiveQueue,
    LiveScores,
    LiveSilver,
)


def _catch_up_and_read(
    lake: Lakehouse, data_dir: str, sink: LiveTable, feed: str = "raw_transactions"
) -> DataFrame:
    stream = DeliveryStream(lake, feed, inbox=lake.home / "inbox" / feed)
    stream.catch_up(Feeds(lake.spark, data_dir)[feed], sink)
    return sink.read()


def stream_silver_transactions(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Upsert silver transfers, keeping exactly one row per transfer despite duplicate or late deliveries."""
    lake = lake or Lakehouse.temporary(spark)
    return _catch_up_and_read(
        lake, data_dir, LiveSilver(lake, Silver(spark, data_dir).watched)
    )


def stream_daily_summary(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Incrementally update the daily summary, revising earlier days for late rows and corrections."""
    lake = lake or Lakehouse.temporary(spark)
    transfers = LiveSilver(
        lake, Silver(spark, data_dir).watched, "live_daily_summary_transfers"
    )
    return _catch_up_and_read(lake, data_dir, LiveDailySummary(transfers))


def stream_investigation_queue(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Incrementally update the investigation queue by adding, rescoring and removing accounts."""
    lake = lake or Lakehouse.temporary(spark)
    silver = Silver(spark, data_dir)
    transfers = LiveSilver(lake, silver.watched, "live_investigation_queue_transfers")
    return _catch_up_and_read(
        lake, data_dir, LiveQueue(transfers, materialize(silver.accounts))
    ).select(
        "account_id",
        "entity_name",
        "bank_name",
        "indicator_count",
        "total_amount",
        "max_amount",
        "is_laundering",
        "priority_score",
    )


def stream_stock_indicators(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Incrementally update price changes and moving averages as new and restated prices arrive."""
    lake = lake or Lakehouse.temporary(spark)
    return _catch_up_and_read(
        lake, data_dir, LiveIndicators(lake), "raw_stock_prices"
    ).select(
        "ticker",
        "trade_date",
        "close_price",
        "daily_return",
        "price_change",
        "moving_avg_7d",
        "moving_avg_30d",
    )


def stream_structuring_alerts(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Maintain an alert for each burst of transfers just below the reporting threshold."""
    lake = lake or Lakehouse.temporary(spark)
    return _catch_up_and_read(lake, data_dir, LiveStructuringAlerts(lake))


def stream_anomaly_scoring(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Score incoming transfers with the saved detector, fitting one first if none exists."""
    lake = lake or Lakehouse.temporary(spark)
    silver = Silver(spark, data_dir)
    if not Detector.is_stored(lake):
        with ScratchScope(spark):
            fit_detector(materialize(silver.transactions.drop(*UNUSED_COLUMNS))).save(
                lake
            )
    return _catch_up_and_read(
        lake, data_dir, LiveScores(lake, silver.watched, Detector.load(lake))
    )
