"""Reports on stock prices and their relationship to laundering activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INTENSITY_COLUMN = "laundering_intensity_vs_10d_avg"


def ticker_summary(stocks: DataFrame) -> DataFrame:
    return stocks.groupBy("ticker").agg(
        F.count("*").alias("trading_days"),
        F.avg("close_price").alias("avg_close"),
        F.avg("daily_return").alias("avg_daily_return_pct"),
        F.avg("price_range").alias("avg_daily_range"),
    )


def stress_uplift(market_context: DataFrame) -> DataFrame:
    """Compare laundering on stress and calm days; `uplift_pct` is null unless stress intensity is higher."""
    is_stress_day = F.col("is_market_stress_day")

    def avg_if(condition: Column, column: str) -> Column:
        return F.coalesce(F.avg(F.when(condition, F.col(column))), F.lit(0.0))

    stress_avg = avg_if(is_stress_day, INTENSITY_COLUMN)
    calm_avg = avg_if(~is_stress_day, INTENSITY_COLUMN)
    uplift_pct = F.when(
        stress_avg > calm_avg, (F.try_divide(stress_avg, calm_avg) - 1) * 100
    )
    return market_context.agg(
        F.count_if(is_stress_day).alias("stress_days"),
        F.count_if(~is_stress_day).alias("calm_days"),
        stress_avg.alias("stress_intensity"),
        calm_avg.alias("calm_intensity"),
        avg_if(is_stress_day, "laundering_count").alias("stress_laundering"),
        avg_if(~is_stress_day, "laundering_count").alias("calm_laundering"),
        uplift_pct.alias("uplift_pct"),
    )


def recent_days(market_context: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest `count` days, with the period's stress day count and mean intensity on each row."""
    return_columns = ["bank_a_daily_return_pct", "bank_b_daily_return_pct"]
    global_window = Window.partitionBy()
    return (
        market_context.select(
            "transaction_date",
            "laundering_count",
            "cross_currency_count",
            *return_columns,
            "is_market_stress_day",
            INTENSITY_COLUMN,
        )
        .fillna(0, [*return_columns, INTENSITY_COLUMN])
        .orderBy(F.desc("transaction_date"))
        .limit(count)
        .withColumns(
            {
                "recent_stress_days": F.count_if("is_market_stress_day").over(
                    global_window
                ),
                "recent_avg_intensity": F.avg(INTENSITY_COLUMN).over(global_window),
            }
        )
    )
