import pytest
from pyspark.sql import DataFrameWriter

from riskengine.plans import refresh
from riskengine.plans.audit import FAILED, OK, SKIPPED, AuditLog, Step
from riskengine.plans.daily import run_daily
from riskengine.plans.observability import audit_report, build_run_report
from riskengine.plans.publish import publish, publish_in_batches
from riskengine.quality.scans import ColumnTestResult
from riskengine.silver.load import SilverLoad, silver_folders
from riskengine.sources.feeds import Feeds
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.paths import SharedPath
from riskengine.sources.scratch import create_small_df, write_and_reread
from tests.support.compare import to_records, values
from tests.support.failures import stopping_in
from tests.support.rows import (
    account,
    day,
    price,
    silver_transfers,
    transfer,
    write_feeds,
)

TEXT_VALUES = ["", "a", "b", "c", "d", None]


def write_silver_partition(lake, day_number, texts, files=1):
    df = create_small_df(
        lake.spark, [[text] for text in texts], "text string"
    ).repartition(files)
    write_and_reread(df, silver_folders(lake, "t").folder(day(day_number)))


def test_publish_loads_only_latest_partition_regardless_of_staged_data(spark, lake):
    write_silver_partition(lake, 1, ["old"])
    assert publish(lake, "t") == 1
    write_silver_partition(lake, 2, TEXT_VALUES)
    assert publish(lake, "t") == publish(lake, "t") == len(TEXT_VALUES)
    assert values(lake["t"], "text") == TEXT_VALUES


def test_publish_skips_missing_or_empty_partition_with_warning(lake, caplog):
    assert publish(lake, "t") is None
    silver_folders(lake, "t").folder(day(1)).mark_complete()
    assert publish_in_batches(lake, "t") == []
    assert caplog.text.count("no finished folder") == 2
    assert not lake.exists("t")


@pytest.mark.parametrize(
    ("files", "batch_was_written"), [(1, True), (4, True), (4, False)]
)
def test_interrupted_batch_load_resumes_without_duplicates(
    lake, files, batch_was_written
):
    write_silver_partition(lake, 1, ["old"])
    publish_in_batches(lake, "t", 3)
    write_silver_partition(lake, 2, TEXT_VALUES, files)
    with stopping_in(Lakehouse, "append", after=batch_was_written):
        publish_in_batches(lake, "t", 3)
    files_before_resume = set(lake["t"].inputFiles())

    assert sum(publish_in_batches(lake, "t", 3)) == len(TEXT_VALUES)
    assert values(lake["t"], "text") == TEXT_VALUES
    assert files_before_resume <= set(lake["t"].inputFiles()) and lake["t"].columns == [
        "text"
    ]


def test_gold_refresh_audits_all_tables_before_raising_on_failure(spark, lake):
    lake.replace("silver_transactions", silver_transfers(spark, [transfer()]))
    with pytest.raises(refresh.RefreshError, match="moving_averages"):
        refresh.refresh_gold(AuditLog(lake), ["moving_averages", "fraud_rate_by_type"])
    assert values(lake["audit_steps"], "name", "status", "figure") == [
        ("fraud_rate_by_type", OK, 1),
        ("moving_averages", FAILED, None),
    ]


def test_daily_pipeline_recovers_from_interruption_and_loads_backdated_delivery(
    spark, lake, tmp_path, caplog
):
    def run_pipeline(folder, transfers, day_number):
        other_feeds = {"raw_accounts": [account()], "raw_stock_prices": [price()]}
        data_dir = write_feeds(
            tmp_path / folder, raw_transactions=transfers, **other_feeds
        )
        steps = run_daily(Feeds(spark, data_dir), lake, day(day_number))
        return {step.name: (step.status, step.figure) for step in steps}

    first_batch = [transfer(1, delivered_day=5)] * 2
    with stopping_in(SilverLoad, "stocks"):
        run_pipeline("first", first_batch, 60)
    results = run_pipeline("again", [*first_batch, transfer(4, delivered_day=5)], 60)
    assert "date=2025-03-08 lacks 1 rows that came later" in caplog.text
    assert (results["bronze"], results["silver"], results["publish"]) == (
        (SKIPPED, 4),
        (OK, 3),
        (OK, 3),
    )

    results = run_pipeline(
        "backdated", [*first_batch, transfer(2, delivered_day=3)], 61
    )
    assert (results["bronze"], results["silver"], results["publish"]) == (
        (OK, 5),
        (OK, 4),
        (OK, 4),
    )
    assert values(lake["daily_transaction_summary"], "total_transactions") == [2]
    assert values(
        audit_report(lake).filter("name = 'silver'"), "runs", "failed_runs"
    ) == [(3, 1)]
    with pytest.raises(ValueError, match="dated after"):
        run_pipeline("run date in the past", [transfer(3, delivered_day=9)], 59)


def test_audit_report_shows_lineage_history_and_slowdowns(lake):
    queue_table = "investigation_queue"
    flow_table = "cross_bank_flow"
    stage = "silver"
    history = [
        ([Step(queue_table, OK, 5, 10.0), Step(flow_table, OK, 1, 0.1)], OK, False),
        (
            [Step(queue_table, FAILED, None, 900.0), Step(flow_table, OK, 1, 0.1)],
            OK,
            True,
        ),
        ([Step(queue_table, OK, 7, 16.0), Step(flow_table, OK, 1, 0.5)], SKIPPED, True),
    ]
    for steps, status, not_null_passed in history:
        audit_log = AuditLog(lake)
        audit_log.record_steps("gold", steps)
        audit_log.record_steps(
            "stage", [Step(stage, status, 3, 0.0 if status == SKIPPED else 20.0)]
        )
        audit_log.record_column_tests(
            [
                ColumnTestResult(queue_table, "id", "not_null", 1, not_null_passed),
                ColumnTestResult(queue_table, "id", "unique", 1, False),
            ]
        )

    report = {row["name"]: row for row in to_records(audit_report(lake))}
    assert report[queue_table] | {"last_run_at": None} == {
        "name": queue_table,
        "kind": "gold",
        "runs": 3,
        "failed_runs": 1,
        "last_run_at": None,
        "last_status": OK,
        "last_figure": 7,
        "last_seconds": 16,
        "usual_seconds": 10,
        "is_slowing": True,
        "built_from": ["silver_transactions", "silver_accounts"],
        "source_feeds": [
            "raw_transactions",
            "watched_banks",
            "watched_accounts",
            "raw_accounts",
        ],
        "tests_run": 6,
        "tests_failed": 4,
        "failing_tests": ["unique(id)"],
    }
    assert not report[flow_table]["is_slowing"]
    assert (report[stage]["last_status"], report[stage]["last_seconds"]) == (
        SKIPPED,
        20,
    )

    columns = (
        "run_no",
        "figure_change",
        "previous_seconds",
        "is_slowing",
        "checks_run",
        "failed_checks",
    )
    assert values(
        build_run_report(lake).filter(f"name = '{queue_table}'"), *columns
    ) == [
        (1, None, None, False, 2, ["not_null(id)", "unique(id)"]),
        (2, None, 10, False, 2, ["unique(id)"]),
        (3, 2, 10, True, 2, ["unique(id)"]),
    ]


def test_publish_writes_rows_to_parquet_once(lake, monkeypatch):
    write_silver_partition(lake, 1, TEXT_VALUES, files=3)
    written_counts = []
    original_parquet = DataFrameWriter.parquet

    def write_and_count(writer, path, *args, **options):
        original_parquet(writer, path, *args, **options)
        written_counts.append(lake.spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    assert publish(lake, "t") == sum(written_counts) == len(TEXT_VALUES)
    assert values(lake["t"], "text") == TEXT_VALUES


def test_interrupted_publish_preserves_table_and_retry_adds_no_duplicates(lake):
    write_silver_partition(lake, 1, ["old"])
    publish(lake, "t")
    write_silver_partition(lake, 2, TEXT_VALUES, files=3)
    with stopping_in(SharedPath, "move_to", after=True):
        publish(lake, "t")
    assert values(lake["t"], "text") == ["old"]
    publish(lake, "t")
    assert values(lake["t"], "text") == TEXT_VALUES
