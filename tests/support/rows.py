"""Builders for raw test rows. All accounts, banks and prices are synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskengine.silver import transactions
from riskengine.silver.transactions import WatchLists
from riskengine.sources.feeds import SCHEMAS
from riskengine.sources.scratch import materialize, create_small_df

START = datetime(2025, 3, 3)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def day(offset: int) -> date:
    return START.date() + timedelta(days=offset)


def transfer(hours: float = 10, delivered_day: int = 1, **changes) -> dict:
    """Build a valid, non-suspicious transfer row timestamped `hours` after `START`."""
    return {
        "txn_timestamp": f"{at(hours):%Y/%m/%d %H:%M}",
        "from_bank": 1,
        "account": "A",
        "to_bank": 2,
        "account_1": "B",
        "amount_received": 100.0,
        "receiving_currency": "Euro",
        "amount_paid": 100.0,
        "payment_currency": "Euro",
        "payment_format": "Cash",
        "is_laundering": 0,
        "ingestion_timestamp": at(24 * delivered_day + 2),
        "data_source": "test",
        "job_version": "v0",
    } | changes


def account(number: str | None = "A", delivered_day: int = 0, **changes) -> dict:
    return {
        "account_number": number,
        "bank_id": 1,
        "bank_name": "First Bank",
        "entity_id": "E1",
        "entity_name": "Acme Corporation",
        "entity_type": None,
        "ingestion_timestamp": at(24 * delivered_day + 1),
        "data_source": "test",
        "job_version": "v0",
    } | changes


def price(
    day_offset: int = 0, close: float | None = 10.0, delivered_day: int = 50, **changes
) -> dict:
    return {
        "ticker": "T",
        "trade_date": day(day_offset).isoformat(),
        "open_price": 10.0,
        "high_price": 12.0,
        "low_price": 9.0,
        "close_price": close,
        "volume": 1000,
        "dividends": 0.0,
        "stock_splits": 0.0,
        "ingestion_timestamp": at(24 * delivered_day),
        "data_source": "test",
        "file_name": "stocks_raw.csv",
    } | changes


def mobile_transaction(**changes) -> dict:
    return {
        "step": 1,
        "txn_type": "PAYMENT",
        "amount": 10.0,
        "name_orig": "W1",
        "old_balance_orig": 100.0,
        "new_balance_orig": 90.0,
        "name_dest": "W2",
        "old_balance_dest": 0.0,
        "new_balance_dest": 10.0,
        "is_fraud": 0,
        "is_flagged_fraud": 0,
    } | changes


def file_lines(
    file_name: str, dataset: str, lines: list[str], day_offset: int = 0, first: int = 1
) -> list[dict]:
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "dataset": dataset,
            "delivered_on": day(day_offset),
            "line_text": text,
        }
        for line_no, text in enumerate(lines, first)
    ]


def create_feed_df(spark: SparkSession, feed: str, rows: list[dict]) -> DataFrame:
    column_names = _get_arrow_schema(feed).names
    return create_small_df(
        spark, [[row.get(name) for name in column_names] for row in rows], SCHEMAS[feed]
    )


def watch_lists(spark: SparkSession, banks=(), accounts=()) -> WatchLists:
    return WatchLists(
        create_feed_df(
            spark, "watched_banks", [{"bank_id": bank_id} for bank_id in banks]
        ),
        create_feed_df(
            spark,
            "watched_accounts",
            [{"account_number": number} for number in accounts],
        ),
    )


def silver_transfers(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return materialize(
        transactions.clean(
            create_feed_df(spark, "raw_transactions", rows), watch_lists(spark)
        )
    )


def write_feed(path: Path, feed: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, _get_arrow_schema(feed)), path)


def write_feeds(data_dir: Path, **rows_by_feed: list[dict]) -> str:
    """Write every feed to `data_dir` as Parquet and return the directory path. Omitted feeds are empty."""
    for feed in SCHEMAS:
        write_feed(data_dir / f"{feed}.parquet", feed, rows_by_feed.get(feed, []))
    return str(data_dir)


def _get_arrow_schema(feed: str) -> pa.Schema:
    columns = (column.split() for column in SCHEMAS[feed].split(","))
    return pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
