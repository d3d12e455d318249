"""Streaming sink for the stock price feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskengine.silver import stocks
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.scratch import materialize
from riskengine.sources.upsert import MergedTable, RevisedTable

MONTH_COLUMN = "trade_month"


def _build_day_bitmaps(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ticker", MONTH_COLUMN, "trade_year").agg(
        F.bit_or("days").alias("days")
    )


@dataclass(frozen=True)
class LiveIndicators:
    """Incrementally maintained silver stock prices, partitioned by month.

    A new or restated price affects the ticker's rows from that date onward, so only those are
    written. A calendar table holds a bitmap of trading days per ticker and month, which determines
    how many earlier months must be read to fill the longest moving average window.
    """

    lake: Lakehouse
    name: str = "live_stocks"

    @property
    def table(self) -> RevisedTable:
        return RevisedTable(self.lake, self.name, MONTH_COLUMN, stocks.KEY)

    @property
    def _calendar(self) -> MergedTable:
        return MergedTable(
            self.lake,
            f"{self.name}_calendar",
            "trade_year",
            ["ticker", MONTH_COLUMN],
            _build_day_bitmaps,
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        valid_df = stocks.get_valid_records(batch).withColumn(
            MONTH_COLUMN, F.trunc("trade_date", "month")
        )
        prices_df = updates_df = materialize(stocks.get_latest_records(valid_df))
        start_dates_df = updates_df.groupBy("ticker").agg(
            F.min("trade_date").alias("first_revised")
        )
        if self._calendar.exists():
            existing_df = self.table.read(self._months_to_read(start_dates_df)).join(
                start_dates_df, "ticker", "left_semi"
            )
            prices_df = stocks.get_latest_records(
                existing_df.select(updates_df.columns).unionByName(updates_df)
            )
        revised_df = (
            stocks.with_indicators(prices_df)
            .join(start_dates_df, "ticker")
            .filter("trade_date >= first_revised")
        )
        self.table.revise(revised_df.drop("first_revised"))
        calendar_cols = {
            "trade_year": F.year(MONTH_COLUMN),
            "days": F.expr("shiftleft(1L, day(trade_date))"),
        }
        self._calendar.merge(updates_df.withColumns(calendar_cols))

    def read(self) -> DataFrame:
        return stocks.to_silver_schema(self.table.read())

    def _months_to_read(self, start_dates_df: DataFrame) -> list[str]:
        is_prior_month = F.col(MONTH_COLUMN) < F.trunc("first_revised", "month")
        prior_days = F.when(is_prior_month, F.bit_count("days")).otherwise(0)
        days_covered = (
            F.sum(prior_days).over(
                Window.partitionBy("ticker").orderBy(F.desc(MONTH_COLUMN))
            )
            - prior_days
        )
        months_df = (
            self._calendar.read()
            .join(start_dates_df, "ticker")
            .withColumn("nearer", days_covered)
        )
        return self.table.partitions_of(
            months_df.filter(F.col("nearer") < stocks.LONG_WINDOW - 1)
        )
