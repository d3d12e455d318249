"""Silver tables as lazy DataFrames over a feed directory, for jobs that start from raw data."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskengine.silver import accounts, balances, stocks, transactions
from riskengine.sources.feeds import Feeds
from riskengine.sources.scratch import materialize

TRANSFERS = "silver_transactions"
ACCOUNTS = "silver_accounts"
STOCKS = "silver_stocks"
BALANCES = "balance_silver"

# Source feeds for each silver table in the daily pipeline.
SILVER_SOURCES = {
    TRANSFERS: ("raw_transactions", "watched_banks", "watched_accounts"),
    ACCOUNTS: ("raw_accounts",),
    STOCKS: ("raw_stock_prices",),
}


class Silver:
    """Lazily evaluated silver tables. Only the columns that a query needs are computed."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.feeds = Feeds(spark, data_dir)

    @cached_property
    def watched(self) -> transactions.WatchLists:
        return transactions.WatchLists.read(self.feeds)

    @cached_property
    def transactions(self) -> DataFrame:
        return transactions.clean(self.feeds["raw_transactions"], self.watched)

    @cached_property
    def stored_transactions(self) -> DataFrame:
        """Transactions materialized to scratch storage, for jobs that read them more than once."""
        return materialize(self.transactions)

    def transactions_known_at(self, as_of: datetime) -> DataFrame:
        """Return a point-in-time view of transactions, ignoring rows and corrections ingested after `as_of`."""
        ingested_df = self.feeds["raw_transactions"].filter(
            F.col("ingestion_timestamp") <= F.lit(as_of)
        )
        return transactions.clean(ingested_df, self.watched)

    @cached_property
    def accounts(self) -> DataFrame:
        return accounts.clean(self.feeds["raw_accounts"])

    @cached_property
    def stocks(self) -> DataFrame:
        return stocks.clean(self.feeds["raw_stock_prices"])

    @cached_property
    def balances(self) -> DataFrame:
        return balances.clean(self.feeds["mobile_transactions"])
