"""Smurfing detection: payments that fan out to, or fan in from, many counterparties within days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskengine import policy
from riskengine.functions.clock import HOUR
from riskengine.functions.numbers import count_ones

WINDOW_HOURS = 72
MIN_COUNTERPARTIES = 5

_FAN_KEY = ("account_id", "direction")


def smurfing_fans(
    transfers: DataFrame,
    window_hours: int = WINDOW_HOURS,
    min_counterparties: int = MIN_COUNTERPARTIES,
) -> DataFrame:
    """Return the earliest window with the most distinct ACH counterparties per account and direction.

    Uses a sweep line instead of collecting counterparty sets. A counterparty counts towards windows
    that start up to `window_hours` before any of its transfers, so it emits +1 where such an interval
    begins and -1 where it ends. The deltas are aggregated per timestamp, which bounds even a hot
    account's rows by the minutes in the date range. Their running sum is the exact distinct count.
    """
    window_seconds = window_hours * HOUR
    event_time = F.col("second")
    directions_expr = "stack(2, account, 'out', account_1, account_1, 'in', account) AS (account_id, direction, other)"
    counterparty_totals = (
        transfers.filter(
            (F.col("payment_format") == policy.ACH)
            & (F.col("account") != F.col("account_1"))
        )
        .selectExpr(
            directions_expr,
            "unix_seconds(ts) AS second",
            "is_laundering",
            "amount_paid",
        )
        .groupBy(*_FAN_KEY, "other", "second")
        .agg(
            F.count("*").alias("transfer_count"),
            count_ones("is_laundering").alias("laundering_count"),
            F.sum("amount_paid").alias("total_amount"),
        )
    )
    metric_cols = counterparty_totals.columns[-3:]
    previous_time = F.lag("second").over(
        Window.partitionBy(*_FAN_KEY, "other").orderBy("second")
    )
    deltas_expr = (
        "stack(3, counts_from, 1, second, 0, second + 1, -1) AS (second, change)"
    )
    events = (
        counterparty_totals.withColumn(
            "counts_from", F.greatest(event_time - window_seconds, previous_time + 1)
        )
        .selectExpr(*_FAN_KEY, *metric_cols, deltas_expr)
        .groupBy(*_FAN_KEY, "second")
        .agg(
            F.sum("change").alias("change"),
            *(
                F.sum(F.when(F.col("change") == 0, F.col(name))).alias(name)
                for name in metric_cols
            ),
        )
    )
    fan_window = Window.partitionBy(*_FAN_KEY)
    return (
        events.withColumn(
            "counterparties", F.sum("change").over(fan_window.orderBy("second"))
        )
        .filter("transfer_count > 0")
        .withColumn("counterparty_count", F.max("counterparties").over(fan_window))
        .withColumn(
            "peak",
            F.min_by("second", F.struct(-F.col("counterparties"), "second")).over(
                fan_window
            ),
        )
        .filter(F.col("counterparty_count") >= min_counterparties)
        .filter(event_time.between(F.col("peak"), F.col("peak") + window_seconds))
        .groupBy(*_FAN_KEY, "counterparty_count")
        .agg(
            F.timestamp_seconds(F.min("second")).alias("first_ts"),
            F.timestamp_seconds(F.max("second")).alias("last_ts"),
            *(F.sum(name).alias(name) for name in metric_cols),
        )
    )
