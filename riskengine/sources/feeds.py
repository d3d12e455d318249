"""Raw feeds and their explicit schemas. Schemas are never inferred, so schema drift fails visibly."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "raw_transactions": """
        txn_timestamp string, from_bank bigint, account string, to_bank bigint, account_1 string,
        amount_received double, receiving_currency string, amount_paid double,
        payment_currency string, payment_format string, is_laundering int,
        ingestion_timestamp timestamp, data_source string, job_version string""",
    "raw_accounts": """
        account_number string, bank_id bigint, bank_name string, entity_id string,
        entity_name string, entity_type string,
        ingestion_timestamp timestamp, data_source string, job_version string""",
    "raw_stock_prices": """
        ticker string, trade_date string, open_price double, high_price double, low_price double,
        close_price double, volume bigint, dividends double, stock_splits double,
        ingestion_timestamp timestamp, data_source string, file_name string""",
    "mobile_transactions": """
        step int, txn_type string, amount double,
        name_orig string, old_balance_orig double, new_balance_orig double,
        name_dest string, old_balance_dest double, new_balance_dest double,
        is_fraud int, is_flagged_fraud int""",
    "source_file_lines": """
        file_name string, line_no bigint, dataset string, delivered_on date, line_text string""",
    "assessor_replies": """
        reply_id bigint, assessed_at timestamp,
        ts timestamp, from_bank bigint, account string, amount_paid double, reply_text string""",
    "watched_banks": "bank_id bigint, listed_on date",
    "watched_accounts": "account_number string, listed_on date",
}

# Feeds that arrive in batches. Each row has its batch's `ingestion_timestamp`.
DELIVERED_FEEDS = ("raw_transactions", "raw_accounts", "raw_stock_prices")


@dataclass(frozen=True)
class Feeds:
    """Reader for feeds stored in `data_dir`, each as a Parquet file or folder named `<feed>.parquet`."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, feed: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[feed]).parquet(
            f"{self.data_dir}/{feed}.parquet"
        )


class TimeSpan(NamedTuple):
    first: datetime
    last: datetime


def time_span(df: DataFrame, column: str = "ingestion_timestamp") -> TimeSpan:
    """Return the column's min and max timestamps in UTC, or the Unix epoch if it has no values."""
    bounds_micros = df.select(
        F.unix_micros(F.min(column)), F.unix_micros(F.max(column))
    ).first()
    epoch = datetime.fromtimestamp(0, UTC)
    return TimeSpan(
        *(epoch + timedelta(microseconds=micros or 0) for micros in bounds_micros)
    )
