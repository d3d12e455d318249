"""Deduplicate overlapping price extracts into one daily time series per ticker."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskengine.functions.clock import parse_leading_date
from riskengine.functions.numbers import finite_or_null, is_true, round_half_up
from riskengine.operators.ranking import ascending, deduplicate_by_key

KEY = ("ticker", "trade_date")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
DETAIL_COLUMNS = (*PRICE_COLUMNS, "volume", "dividends", "stock_splits")
INDICATOR_COLUMNS = (
    "daily_return",
    "price_change",
    "is_positive_day",
    "price_range",
    "moving_avg_7d",
    "moving_avg_30d",
)
COLUMNS = (*KEY, *DETAIL_COLUMNS, *INDICATOR_COLUMNS)

SHORT_WINDOW, LONG_WINDOW = 7, 30


def series() -> WindowSpec:
    """Return a per-ticker window ordered by date. One row per day keeps partition sizes bounded."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def trailing_window(days: int) -> WindowSpec:
    """Return a per-ticker window over the last `days` trading days, including the current row."""
    return series().rowsBetween(1 - days, 0)


def faults() -> dict[str, Column]:
    """Return data quality violation conditions. Matching prices are reported, not dropped."""
    close_price = finite_or_null(F.col("close_price"))
    return {
        "null_close": close_price.isNull(),
        "non_positive_close": is_true(close_price <= 0),
    }


def rejected(raw: DataFrame) -> DataFrame:
    is_invalid_date = parse_leading_date(F.col("trade_date")).isNull()
    return raw.filter(is_invalid_date).withColumn("reason", F.lit("bad_date"))


def get_valid_records(raw: DataFrame) -> DataFrame:
    """Return rows with a parseable trade date, keeping the original string in `date_text`."""
    date_text = F.col("trade_date")
    parsed_df = raw.withColumns(
        {"date_text": date_text, "trade_date": parse_leading_date(date_text)}
    )
    return parsed_df.select(
        *KEY, "date_text", *DETAIL_COLUMNS, "ingestion_timestamp"
    ).dropna(subset="trade_date")


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest ingested record per ticker and date, breaking ties by ascending column values."""
    order_by = [F.desc("ingestion_timestamp"), *ascending("date_text", *DETAIL_COLUMNS)]
    return deduplicate_by_key(df, KEY, order_by)


def with_indicators(days: DataFrame) -> DataFrame:
    """Add returns and moving averages, treating non-finite prices as null."""
    open_price, high_price, low_price, close_price = (
        finite_or_null(F.col(name)) for name in PRICE_COLUMNS
    )
    indicators = {
        "daily_return": F.try_divide(close_price - open_price, open_price) * 100,
        "price_change": close_price - F.lag(close_price).over(series()),
        "price_range": high_price - low_price,
        "moving_avg_7d": F.avg(close_price).over(trailing_window(SHORT_WINDOW)),
        "moving_avg_30d": F.avg(close_price).over(trailing_window(LONG_WINDOW)),
    }
    operands = {"price_change": close_price, "price_range": high_price}
    rounded_cols = {
        name: round_half_up(F.col(name), 4, operands.get(name)) for name in indicators
    }
    return days.withColumns(indicators).withColumns(
        {**rounded_cols, "is_positive_day": is_true(close_price > open_price)}
    )


def to_silver_schema(days: DataFrame) -> DataFrame:
    """Select the silver columns, replacing non-finite prices with null."""
    return days.withColumns(
        {name: finite_or_null(F.col(name)) for name in PRICE_COLUMNS}
    ).select(*COLUMNS)


def clean(raw: DataFrame) -> DataFrame:
    """Build silver stock prices. Implausible prices are kept so the data quality scan can report them."""
    return to_silver_schema(with_indicators(get_latest_records(get_valid_records(raw))))
