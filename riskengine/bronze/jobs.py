"""Bronze ingestion jobs. Each reads the feeds in `data_dir` and writes to `lake` or a temporary lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from riskengine.bronze import ingest
from riskengine.bronze.layouts import ACCOUNTS, STOCKS, TRANSACTIONS, DatasetLayout
from riskengine.sources.feeds import Feeds
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.landing import DatedFolders
from riskengine.sources.paths import SharedPath

_SOURCE_COLUMNS = ("file_name", "line_no", "landing_date")


def _target_paths(lake: Lakehouse, layout: DatasetLayout) -> list[SharedPath]:
    return [lake.home / zone / layout.dataset for zone in ("bronze", "bronze_mirror")]


def _quarantine_path(lake: Lakehouse, layout: DatasetLayout) -> SharedPath:
    return lake.home / "quarantine" / f"{layout.dataset}_lines"


def _ingest(lake: Lakehouse, data_dir: str, layout: DatasetLayout) -> DataFrame:
    lines = Feeds(lake.spark, data_dir)["source_file_lines"]
    ingested_df = ingest.ingest_csv(
        lines, layout, _target_paths(lake, layout), _quarantine_path(lake, layout)
    )
    return ingested_df.select(*_SOURCE_COLUMNS, *layout.columns)


def bronze_ingest_transactions(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Ingest the transfer files into bronze and its mirror, and return the ingested rows."""
    return _ingest(lake or Lakehouse.temporary(spark), data_dir, TRANSACTIONS)


def bronze_ingest_accounts(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Ingest the account register files into bronze and its mirror, leaving text values unchanged."""
    return _ingest(lake or Lakehouse.temporary(spark), data_dir, ACCOUNTS)


def bronze_ingest_stocks(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Ingest all per-ticker price files into bronze and its mirror as one dataset."""
    lake = lake or Lakehouse.temporary(spark)
    ingested_df = ingest.ingest_ticker_files(
        Feeds(spark, data_dir)["source_file_lines"],
        _target_paths(lake, STOCKS),
        _quarantine_path(lake, STOCKS),
        report=lake.home / "reports" / "tickers_without_rows",
    )
    return ingested_df.select(*_SOURCE_COLUMNS, "ticker", *STOCKS.columns)


def latest_landing_file(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Ingest raw stock prices partitioned by file, then read only the latest date's preferred file."""
    lake = lake or Lakehouse.temporary(spark)
    raw_prices = Feeds(spark, data_dir)["raw_stock_prices"]
    landing_zone = DatedFolders(lake.home / "bronze" / "stock_pulls")
    ingest.land_feed_by_file(raw_prices, landing_zone)
    return ingest.read_latest_landing_file(landing_zone, raw_prices.schema).select(
        "landing_date",
        "file_name",
        "ticker",
        "trade_date",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
    )
