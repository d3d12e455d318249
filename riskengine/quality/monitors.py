"""Monitors for cleaned data: row count reconciliation, volume anomalies, drift and cardinality."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskengine import policy
from riskengine.functions.clock import utc_date
from riskengine.functions.numbers import count_ones, is_true, percent
from riskengine.parallel import run_concurrently
from riskengine.silver import transactions
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.scratch import materialize

log = logging.getLogger(__name__)

BASELINE_DAYS = 14
Z_SCORE_LIMIT = 3
DRIFT_LIMIT_PCT = 10

# Sketches hold 2^14 hashes: exact up to that many senders, with about 0.8% error above that.
SKETCH_SIZE_LOG2 = 14


def reconcile_row_counts(lake: Lakehouse, table: str, raw_df: DataFrame) -> DataFrame:
    """Return one row reconciling the raw transfer count with rejected, duplicate and stored counts.

    Source counts are computed independently of the stored table, so data loss shows as a mismatch.
    """
    file_count, size_bytes = lake.location(table).data_files()
    log.info("%s: %d files, %.1f MB", table, file_count, size_bytes / 2**20)
    key_counts = (
        transactions.get_valid_records(raw_df).groupBy(*transactions.KEY).count()
    )
    valid_totals = key_counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*"))
    n_raw, (n_valid, n_distinct) = run_concurrently(
        lake.spark, [raw_df.count, valid_totals.first]
    )
    source_counts = {
        "raw_rows": n_raw,
        "rejected_rows": n_raw - n_valid,
        "duplicate_rows": n_valid - n_distinct,
    }

    is_wire = F.col("payment_format") == policy.WIRE
    n_stored = F.count("*")
    n_laundering = count_ones("is_laundering")
    n_wires = F.count_if(is_wire)
    n_wire_laundering = F.count_if(is_wire & (F.col("is_laundering") == 1))
    return lake[table].agg(
        *(
            F.lit(count).cast("bigint").alias(name)
            for name, count in source_counts.items()
        ),
        n_stored.alias("silver_rows"),
        n_laundering.alias("laundering_count"),
        percent(n_laundering, n_stored).alias("laundering_rate_pct"),
        F.count_if("is_cross_currency").alias("cross_currency_count"),
        F.count_if("is_high_value_wire").alias("high_value_wire_count"),
        n_wires.alias("wire_count"),
        n_wire_laundering.alias("wire_laundering_count"),
        percent(n_wire_laundering, n_wires).alias("wire_rate_pct"),
    )


def volume_anomalies(transfers: DataFrame) -> DataFrame:
    """Score daily transfer counts against a trailing two-week baseline, filling date gaps with 0."""
    day = F.col("transaction_date")
    daily_count = F.col("total_transactions")
    gap_end_date = F.date_sub(
        F.lead("active_day").over(Window.orderBy("active_day")), 1
    )
    baseline_window = Window.orderBy(day).rowsBetween(-BASELINE_DAYS, -1)
    z_score = F.try_divide(
        daily_count - F.col("baseline_mean"), F.col("baseline_stddev")
    )
    return (
        transfers.groupBy(utc_date("ts").alias("active_day"))
        .count()
        .withColumn("until", F.coalesce(gap_end_date, "active_day"))
        .withColumn("transaction_date", F.explode(F.sequence("active_day", "until")))
        .withColumn(
            "total_transactions",
            F.when(day == F.col("active_day"), F.col("count")).otherwise(0),
        )
        .select(
            day,
            daily_count,
            F.avg(daily_count).over(baseline_window).alias("baseline_mean"),
            F.stddev_samp(daily_count).over(baseline_window).alias("baseline_stddev"),
        )
        .withColumns(
            {"z_score": z_score, "is_anomaly": is_true(F.abs(z_score) > Z_SCORE_LIMIT)}
        )
    )


def measure_score_drift(
    lake: Lakehouse, baseline: DataFrame, current: DataFrame
) -> DataFrame:
    """Compare priority score statistics of two queue snapshots and append both to the audit table."""
    score = F.col("priority_score").cast("double")
    statistics = {
        "mean": F.avg(score),
        "stddev": F.stddev_samp(score),
        "minimum": F.min(score),
        "maximum": F.max(score),
        "null_rate": F.avg(score.isNull().cast("double")),
    }

    def compute_stats(queue: DataFrame, build_name: str) -> DataFrame:
        agg_exprs = [statistic.alias(name) for name, statistic in statistics.items()]
        return queue.agg(F.lit(build_name).alias("build"), *agg_exprs)

    build_stats = compute_stats(baseline, "baseline").unionByName(
        compute_stats(current, "current")
    )
    metrics = materialize(
        build_stats.unpivot("build", list(statistics), "metric_name", "value")
    )
    lake.append(
        "audit_priority_metrics",
        metrics.withColumn("recorded_at", F.lit(datetime.now(UTC))),
    )

    change_pct = 100 * (F.try_divide("current_value", "baseline_value") - 1)
    return (
        metrics.groupBy("metric_name")
        .pivot("build", ["baseline", "current"])
        .max("value")
        .toDF("metric_name", "baseline_value", "current_value")
        .withColumns(
            {
                "change_pct": change_pct,
                "has_drifted": is_true(F.abs(change_pct) > DRIFT_LIMIT_PCT),
            }
        )
    )


def approx_unique_senders(transfers: DataFrame, window_days: int = 10) -> DataFrame:
    """Estimate distinct senders per day and over the `window_days` calendar days ending on that day.

    Only one fixed-size sketch per day and partition is shuffled. A union of theta sketches keeps
    exactly the smallest hashes, so the estimates are independent of row order.
    """

    def estimate_distinct(sketch):
        return F.theta_sketch_estimate(F.theta_union_agg(sketch, SKETCH_SIZE_LOG2))

    is_same_day = F.col("age") == 0
    return (
        transfers.groupBy(utc_date("ts").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg("account", SKETCH_SIZE_LOG2).alias("senders"),
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .groupBy(F.date_add("day", F.col("age")).alias("transaction_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("total_transactions"),
            estimate_distinct(F.when(is_same_day, F.col("senders"))).alias(
                "senders_1d"
            ),
            estimate_distinct(F.col("senders")).alias(f"senders_{window_days}d"),
        )
        .dropna(subset="total_transactions")
    )
