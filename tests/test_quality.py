from collections import Counter
from datetime import UTC

import pytest
from pyspark.sql import functions as F

from riskengine.quality import deliveries, jobs, monitors, scans
from riskengine.quality.checks import QualityError, verify_row_count
from riskengine.silver import stocks
from riskengine.silver.load import with_audit_columns
from tests.support.compare import to_records, run_sql, run_crosscheck_sql, values
from tests.support.rows import (
    at,
    day,
    create_feed_df,
    price,
    silver_transfers,
    transfer,
)


def test_scan_passes_only_within_row_count_bounds(spark):
    silver_df = with_audit_columns(silver_transfers(spark, [transfer(1), transfer(2)]))
    assert scans.scan_transactions(silver_df, row_bounds=(2, 2)).passed
    failed_scan = scans.scan_transactions(silver_df, row_bounds=(3, 9))
    assert not failed_scan.passed
    assert failed_scan.failures == [("row_count", 2, False)]


def test_stock_scan_reports_all_failures_and_saves_inverted_prices(spark, lake):
    cleaned_df = with_audit_columns(
        stocks.clean(
            create_feed_df(
                spark, "raw_stock_prices", [price(0), price(1, low_price=13.0)]
            )
        )
    )
    duplicated_df = cleaned_df.unionByName(cleaned_df.filter("low_price < 13"))
    scan = scans.scan_stocks(duplicated_df, lake, expected_rows=3, expected_tickers=1)
    assert {name for name, _, _ in scan.failures} == {
        "high_above_low",
        "no_duplicate_ticker_dates",
    }
    assert values(lake["audit_inverted_prices"], "trade_date") == [day(1)]


def test_gate_report_raises_only_with_fail_fast(spark):
    valid_df, invalid_df = (
        create_feed_df(spark, "raw_transactions", [transfer(amount_paid=amount)])
        for amount in (1.0, 0.0)
    )
    assert values(
        deliveries.gate_report({"raw_transactions": invalid_df}), "passed"
    ) == [False, True, True]
    assert (
        deliveries.gate_report({"raw_transactions": valid_df}, fail_fast=True).count()
        == 3
    )
    with pytest.raises(QualityError, match="bad_amount"):
        deliveries.gate_report({"raw_transactions": invalid_df}, fail_fast=True)


def test_freshness_check_flags_feeds_older_than_24_hours(spark):
    feeds = {
        "feed": create_feed_df(
            spark,
            "raw_transactions",
            [transfer(delivered_day=0), transfer(), transfer()],
        )
    }
    for age_hours, is_stale in ((24, False), (24.5, True)):
        report_df = deliveries.check_freshness(
            feeds, at(26 + age_hours).replace(tzinfo=UTC)
        )
        assert values(report_df, "last_delivery_rows", "age_hours", "is_stale") == [
            (2, age_hours, is_stale)
        ]


def test_row_count_reconciliation_detects_missing_row(spark, lake):
    rows = [transfer(1), transfer(2), transfer(2), transfer(amount_paid=None)]
    silver_df = lake.replace("t", silver_transfers(spark, rows[:1]))
    report_df = monitors.reconcile_row_counts(
        lake, "t", create_feed_df(spark, "raw_transactions", rows)
    )
    assert values(
        report_df, "raw_rows", "rejected_rows", "duplicate_rows", "silver_rows"
    ) == [(4, 1, 1, 1)]
    with pytest.raises(QualityError):
        verify_row_count("t", silver_df, 2)


def test_score_drift_is_flagged_and_metrics_are_logged_on_every_run(spark, lake):
    baseline_df, current_df = (
        spark.range(start, start + 3).toDF("priority_score") for start in (70, 80)
    )
    for _ in range(2):
        drift_df = monitors.measure_score_drift(lake, baseline_df, current_df)
    assert values(drift_df.filter("has_drifted"), "metric_name") == [
        "maximum",
        "mean",
        "minimum",
    ]
    assert lake["audit_priority_metrics"].count() == 2 * 2 * 5


def test_approx_unique_senders_is_within_tolerance_and_independent_of_row_order(spark):
    sender_ranges = {0: (0, 90_000), 1: (60_000, 120_000), 10: (0, 3), 11: (0, 1)}
    transfers_df = spark.range(0).selectExpr(
        "'' AS account", "current_timestamp() AS ts"
    )
    for day_number, id_range in sender_ranges.items():
        sent_at = F.lit(at(24 * day_number).replace(tzinfo=UTC))
        transfers_df = transfers_df.union(
            spark.range(*id_range).select(F.col("id").cast("string"), sent_at)
        )

    estimates = values(monitors.approx_unique_senders(transfers_df))
    assert [row[:2] for row in estimates] == [
        (day(0), 90_000),
        (day(1), 60_000),
        (day(10), 3),
        (day(11), 1),
    ]
    assert [row[2] for row in estimates] == pytest.approx(
        [90_000, 60_000, 3, 1], rel=0.05
    )
    assert [row[3] for row in estimates] == pytest.approx(
        [90_000, 120_000, 60_003, 3], rel=0.05
    )
    assert (
        values(monitors.approx_unique_senders(transfers_df.repartition(1))) == estimates
    )


def test_quarantine_summary_counts_all_rejected_rows(spark, awkward_dir):
    rejected_counts = Counter()
    for row in to_records(jobs.quarantine_summary(spark, awkward_dir)):
        rejected_counts[row["table_name"]] += row["rejected_rows"]
    [reconciliation] = to_records(
        run_crosscheck_sql("silver_reconciliation", awkward_dir)
    )
    assert rejected_counts["raw_transactions"] == reconciliation["rejected_rows"]
    assert rejected_counts["raw_stock_prices"] > 0
    line_count_sql = (
        "SELECT dataset, count(*) FROM source_file_lines WHERE line_no > 1 GROUP BY 1"
    )
    for dataset, source_count in values(run_sql(line_count_sql, awkward_dir)):
        ingested_count = run_crosscheck_sql(
            f"bronze_ingest_{dataset}", awkward_dir
        ).num_rows
        assert rejected_counts[f"{dataset}_lines"] == source_count - ingested_count
