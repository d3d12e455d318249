"""Gold tables for stock prices and for laundering metrics enriched with market data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskengine import policy
from riskengine.functions.numbers import is_true, round_half_up
from riskengine.gold.activity import daily_transaction_summary
from riskengine.operators.joins import join_dimension
from riskengine.operators.ranking import with_cumulative_weight
from riskengine.silver.stocks import (
    KEY,
    LONG_WINDOW,
    PRICE_COLUMNS,
    SHORT_WINDOW,
    trailing_window,
)
from riskengine.sources.scratch import materialize

STRONG_GAIN_PCT = 30
INTENSITY_DAYS = 10


def daily_stock_summary(stocks: DataFrame) -> DataFrame:
    return stocks.select(
        *KEY, *PRICE_COLUMNS, "volume", F.col("daily_return").alias("daily_return_pct")
    )


def _rolling_statistic(stocks: DataFrame, prefix: str, agg_expr: Column) -> DataFrame:
    window_sizes = (SHORT_WINDOW, LONG_WINDOW)
    rolling_cols = [
        agg_expr.over(trailing_window(days)).alias(f"{prefix}_{days}d")
        for days in window_sizes
    ]
    return stocks.select(*KEY, "close_price", *rolling_cols)


def moving_averages(stocks: DataFrame) -> DataFrame:
    """Compute the unrounded mean close over each ticker's last 7 and 30 trading days."""
    return _rolling_statistic(stocks, "ma", F.avg("close_price"))


def volatility_metrics(stocks: DataFrame) -> DataFrame:
    """Compute the sample standard deviation of the close over each ticker's last 7 and 30 trading days."""
    return _rolling_statistic(stocks, "volatility", F.stddev_samp("close_price"))


def stocks_performance_ranking(stocks: DataFrame) -> DataFrame:
    """Rank all tickers by total return. Ties share a rank, and null returns rank last."""
    start_price = F.min_by("close_price", "trade_date")
    latest_price = F.max_by("close_price", "trade_date")
    total_return = round_half_up(
        F.try_divide(latest_price - start_price, start_price) * 100, 4
    )
    ticker_stats_df = materialize(
        stocks.groupBy("ticker").agg(
            F.round(start_price, 2).alias("start_price"),
            F.round(latest_price, 2).alias("latest_price"),
            F.round(F.max("close_price"), 2).alias("peak_price"),
            F.round(F.min("close_price"), 2).alias("trough_price"),
            total_return.alias("total_return_pct"),
            F.avg("daily_return").alias("avg_daily_return_pct"),
            F.count("*").alias("trading_days"),
        )
    )
    return_pct = F.col("total_return_pct")
    keyed_df = ticker_stats_df.withColumn(
        "standing", F.coalesce(return_pct, F.lit(float("-inf")))
    )
    ranks_df = with_cumulative_weight(
        keyed_df.groupBy("standing").count(), [F.desc("standing")], F.col("count")
    )
    trend = (
        F.when(return_pct > STRONG_GAIN_PCT, "STRONG GAIN")
        .when(return_pct > 0, "MODERATE GAIN")
        .when(return_pct <= 0, "LOSS")
    )
    return join_dimension(keyed_df, ranks_df, ["standing"], ["ticker"]).select(
        *ticker_stats_df.columns,
        (F.col("rows_ahead") + 1).cast("int").alias("performance_rank"),
        trend.alias("trend"),
    )


def lead_bank_daily_prices(stocks: DataFrame) -> DataFrame:
    """Pivot the two lead bank stocks to one row per trading day and flag days when both fell."""
    metrics = {
        "close": "close_price",
        "daily_return_pct": "daily_return",
        "volatility": "price_range",
    }
    pivot_cols = [
        F.max(F.when(F.col("ticker") == ticker, F.col(source_col))).alias(
            f"{bank}_{metric}"
        )
        for bank, ticker in zip(("bank_a", "bank_b"), policy.LEAD_BANK_TICKERS)
        for metric, source_col in metrics.items()
    ]
    is_stress_day = (F.col("bank_a_daily_return_pct") < 0) & (
        F.col("bank_b_daily_return_pct") < 0
    )
    return (
        stocks.filter(F.col("ticker").isin(*policy.LEAD_BANK_TICKERS))
        .groupBy(F.col("trade_date").alias("transaction_date"))
        .agg(*pivot_cols)
        .withColumn("is_market_stress_day", is_stress_day)
    )


def with_market_context(df: DataFrame, stocks: DataFrame) -> DataFrame:
    """Left join `lead_bank_daily_prices` on `transaction_date`; days without prices are not stress days.

    The broadcast side is bounded: at most one row of seven values per calendar day.
    """
    joined_df = df.join(
        F.broadcast(lead_bank_daily_prices(stocks)), "transaction_date", "left"
    )
    return joined_df.withColumn(
        "is_market_stress_day", is_true(F.col("is_market_stress_day"))
    )


def transaction_market_context(transfers: DataFrame, stocks: DataFrame) -> DataFrame:
    """Enrich daily laundering counts with lead bank prices and the ratio to their 10-day moving average."""
    daily_df = daily_transaction_summary(transfers).drop(
        "unique_senders", "wire_transfer_count"
    )
    rolling_window = Window.orderBy("transaction_date").rowsBetween(
        1 - INTENSITY_DAYS, 0
    )
    intensity = F.try_divide(
        "laundering_count", F.avg("laundering_count").over(rolling_window)
    )
    return with_market_context(daily_df, stocks).withColumn(
        "laundering_intensity_vs_10d_avg", round_half_up(intensity, 4)
    )
