"""Structuring detection: per-account bursts of transfers just below the reporting threshold."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskengine import policy
from riskengine.functions import clock
from riskengine.functions.numbers import as_flag
from riskengine.silver import transactions
from riskengine.silver.merge import DATE_COLUMN
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.scratch import materialize
from riskengine.sources.upsert import (
    BUCKET_COLUMN,
    NUM_BUCKETS,
    MergedTable,
    RevisedTable,
    with_bucket,
)

MIN_BURST_TRANSFERS = 3


def filter_near_threshold(raw_df: DataFrame) -> DataFrame:
    """Return the key and date of valid records with a non-null account and an amount just below the threshold."""
    lower_bound, threshold = policy.STRUCTURING_RANGE
    amount = F.col("amount_paid")
    return (
        transactions.get_valid_records(raw_df)
        .filter(
            F.col("account").isNotNull()
            & (amount >= lower_bound)
            & (amount < threshold)
        )
        .select(*transactions.KEY, clock.utc_date("ts").alias(DATE_COLUMN))
    )


def daily_totals(transfers_df: DataFrame) -> DataFrame:
    """Aggregate transfers by account and day. Gaps within a day are under 24 hours, so no day spans two bursts."""
    return transfers_df.groupBy("account", DATE_COLUMN).agg(
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.count("*").alias("transfers"),
        F.sum("amount_paid").alias("amount"),
        F.count_if(clock.is_off_hours(clock.utc_hour("ts"))).alias("off_hours"),
    )


def detect_bursts(daily_df: DataFrame) -> DataFrame:
    """Sessionize `daily_totals` into bursts of three or more transfers with no gap over 24 hours."""
    account_window = Window.partitionBy("account").orderBy(DATE_COLUMN)
    gap_seconds = F.unix_seconds("first") - F.unix_seconds(
        F.lag("last").over(account_window)
    )
    return (
        daily_df.withColumn("starts_anew", as_flag(gap_seconds > clock.DAY))
        .withColumn("burst", F.sum("starts_anew").over(account_window))
        .groupBy("account", "burst")
        .agg(
            F.min("first").alias("burst_start"),
            F.max("last").alias("burst_end"),
            F.sum("transfers").alias("transfer_count"),
            F.sum("amount").alias("total_amount"),
            F.sum("off_hours").alias("off_hours_count"),
        )
        .filter(F.col("transfer_count") >= MIN_BURST_TRANSFERS)
        .drop("burst")
    )


@dataclass(frozen=True)
class LiveStructuringAlerts:
    """Recomputes the alerts each micro-batch can affect, so late-arriving rows can extend or merge bursts.

    A burst is affected if it ends no earlier than 24 hours before the account's first new transfer.
    Stored alerts provide the start of such bursts, and a burst too short to be stored started at
    most a day before that cutoff. Only weekly partitions from the earliest start onward are read.
    """

    lake: Lakehouse
    name: str = "live_structuring_alerts"
    buckets: int = NUM_BUCKETS

    @property
    def table(self) -> RevisedTable:
        return RevisedTable(
            self.lake, self.name, BUCKET_COLUMN, ["account", "burst_start"]
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        add_bucket = partial(with_bucket, key="account", buckets=self.buckets)
        # Partition by week: few transfers are near the threshold, so daily partitions would be tiny.
        incoming_df = materialize(
            filter_near_threshold(batch_df).withColumn(
                "week", F.trunc(DATE_COLUMN, "week")
            )
        )
        history = MergedTable(
            self.lake,
            f"{self.name}_transfers",
            "week",
            transactions.KEY,
            DataFrame.distinct,
        )
        history.merge(incoming_df)
        if not self.table.exists():
            self.table.revise(add_bucket(detect_bursts(daily_totals(history.read()))))
            return

        one_day = F.expr("INTERVAL 24 HOURS")
        senders_df = add_bucket(
            incoming_df.groupBy("account").agg((F.min("ts") - one_day).alias("since"))
        )

        def filter_affected(alerts_df: DataFrame) -> DataFrame:
            return (
                alerts_df.join(senders_df.drop(BUCKET_COLUMN), "account")
                .filter("burst_end >= since")
                .drop("since")
            )

        stale_df = filter_affected(
            self.table.read(self.table.partitions_of(senders_df))
        )
        starts_df = stale_df.select("burst_start").union(
            senders_df.select(F.col("since") - one_day)
        )
        first_week = F.trunc(clock.utc_date(F.min("burst_start")), "week").cast(
            "string"
        )
        weeks = history.partitions_from(starts_df.select(first_week).first()[0])
        self.table.revise(
            add_bucket(
                filter_affected(detect_bursts(daily_totals(history.read(weeks))))
            ),
            withdrawn=stale_df,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(BUCKET_COLUMN)
