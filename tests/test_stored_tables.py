"""Test that jobs read from stored tables when given a lakehouse. The assessor replies are synthetic."""

import json
import re
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from riskengine.cli import discover_jobs
from riskengine.operators.ranking import ascending
from riskengine.plans.lineage import downstream, table_states, upstream
from riskengine.plans.tables import QUEUE, SCORES, Tables
from riskengine.reports.serving import REPORTS, serve_report
from riskengine.silver.tables import ACCOUNTS, TRANSFERS
from riskengine.sources.lakehouse import Lakehouse
from tests.support.compare import (
    assert_same_rows,
    to_records,
    run_crosscheck_sql,
    values,
)
from tests.support.rows import account, day, transfer, write_feeds

JOBS = discover_jobs()
MISSING_FEEDS_PATH = "/no/feeds/here"


@pytest.fixture(scope="module")
def served(spark, awkward_dir):
    """Return a lakehouse scored with contamination 0.1, and its report totals keyed by report name."""
    lake = Lakehouse.temporary(spark)
    totals = to_records(JOBS["serve_stored_reports"](spark, awkward_dir, lake))
    return lake, {row["report_name"]: row for row in totals}


@pytest.fixture
def stored(spark, served):
    """Reopen the `served` lakehouse in a new namespace to simulate a later session."""
    return Lakehouse(spark, served[0].home.uri, f"test_{uuid4().hex}")


@pytest.mark.parametrize(
    "name", [name for name, report in REPORTS.items() if SCORES not in report.sources]
)
def test_served_reports_and_totals_match_reference_sql(
    name, served, stored, awkward_dir
):
    expected = run_crosscheck_sql(name, awkward_dir)
    totals = served[1][name]
    assert_same_rows(serve_report(stored, name), expected)
    assert (totals["row_count"], totals["model_flags"]) == (expected.num_rows, None)
    assert totals["control_total"] == pytest.approx(
        sum(values(expected, REPORTS[name].control))
    )


def test_jobs_reuse_stored_scores_without_feed_scans_or_python_udfs(
    spark, served, stored, capsys
):
    scores_df = stored[SCORES]
    initial_metadata = stored.record(SCORES)
    alerts_df = scores_df.filter("confidence_tier != 'LOW'")
    flagged_df = scores_df.filter("ml_flag = 1")
    assert flagged_df.count() > 0.05 * scores_df.count()
    assert served[1]["detection_summary"]["model_flags"] == flagged_df.count()
    assert (
        served[1]["account_evidence"]["model_flags"]
        == flagged_df.dropna(subset="account_id").count()
    )
    export_df = JOBS["alert_search_export"](
        spark, MISSING_FEEDS_PATH, stored, text="", currencies=()
    )
    assert export_df.count() == alerts_df.count()
    max_scores_df = (
        alerts_df.dropna(subset="account_id")
        .groupBy("account_id")
        .agg(F.max("anomaly_score"))
    )
    worklist_df = JOBS["account_worklist"](spark, MISSING_FEEDS_PATH, stored)
    assert values(
        worklist_df.dropna(subset="max_score"), "account_id", "max_score"
    ) == values(max_scores_df)
    for job in (
        "detection_summary",
        "account_worklist",
        "top_alerts",
        "contamination_sweep",
        "peak_hours",
    ):
        JOBS[job](spark, MISSING_FEEDS_PATH, stored).explain()
    assert not re.search(f"Python|{MISSING_FEEDS_PATH}", capsys.readouterr().out)
    assert stored.record(SCORES) == initial_metadata


def test_builds_only_missing_or_stale_tables(spark, lake, tmp_path):
    def create_feeds(name, *hours):
        rows = [transfer(hour, payment_currency="Yen") for hour in hours]
        return write_feeds(
            tmp_path / name, raw_transactions=rows, raw_accounts=[account()]
        )

    JOBS["detect_anomalies"](
        spark, create_feeds("first", 1, 2), lake, contamination=0.05
    )
    assert lake.table_names() == [QUEUE, SCORES, ACCOUNTS, TRANSFERS]
    JOBS["silver_transactions"](spark, create_feeds("grown", 1, 2, 3), lake)
    assert values(
        JOBS["detection_summary"](spark, MISSING_FEEDS_PATH, lake), "scored_rows"
    ) == [3]
    assert lake.revisions(lake.table_names()) == {
        QUEUE: 2,
        SCORES: 2,
        ACCOUNTS: 1,
        TRANSFERS: 2,
    }
    assert lake.record(SCORES).settings == {"contamination": 0.05}


def test_format_alert_pagination_returns_each_alert_once_and_runs_detection_once(
    spark, stored
):
    def fetch_page(page_number, **options):
        page_df = JOBS["format_alert_page"](
            spark, MISSING_FEEDS_PATH, stored, page=page_number, **options
        )
        return to_records(page_df.orderBy("row_no"))

    scores_df = JOBS["detect_anomalies_by_format"](spark, MISSING_FEEDS_PATH, stored)
    sort_order = [
        F.desc("anomaly_score"),
        *ascending("txn_time", "from_bank", "account_id", "amount"),
    ]
    expected = to_records(
        scores_df.filter(
            "payment_format = 'Wire' AND confidence_tier != 'LOW'"
        ).orderBy(sort_order)
    )
    first_page = fetch_page(-3)
    pages = [
        first_page,
        *map(fetch_page, range(2, first_page[0]["total_pages"])),
        fetch_page(999),
    ]
    actual = [row for page in pages for row in page]
    columns = (
        "account_id",
        "from_bank",
        "txn_time",
        "amount",
        "anomaly_score",
        "confidence_tier",
    )
    assert [[row[name] for name in columns] for row in actual] == [
        [row[name] for name in columns] for row in expected
    ]
    assert [(row["row_no"], row["page_no"], row["total_alerts"]) for row in actual] == [
        (index + 1, index // 10 + 1, len(expected)) for index in range(len(expected))
    ]
    assert fetch_page(1, text="no such owner") == []
    assert stored.record("alerts_wire").revision == 1


def test_lineage_traces_findings_to_deliveries_and_tables_to_feeds(
    spark, stored, awkward_dir
):
    lineage_df = JOBS["findings_lineage"](spark, awkward_dir, stored)
    assert_same_rows(
        lineage_df.drop("anomaly_score"),
        run_crosscheck_sql("findings_trail", awkward_dir),
    )
    score_columns = ("reply_id", "anomaly_score")
    assert values(stored["audit_findings_lineage"], *score_columns) == values(
        stored["risk_findings"], *score_columns
    )
    assert upstream(stored, "risk_findings") == [
        "assessor_replies",
        QUEUE,
        "raw_accounts",
        "raw_stock_prices",
        "raw_transactions",
        SCORES,
        ACCOUNTS,
        "silver_stocks",
        TRANSFERS,
        "watched_accounts",
        "watched_banks",
    ]
    assert downstream(stored, SCORES) == ["audit_findings_lineage", "risk_findings"]


def test_compliance_report_overwrites_only_its_date_partition(
    spark, stored, awkward_dir
):
    def read_export(section, day_number):
        folder = Path(
            stored.home.uri.removeprefix("file:"),
            f"exports/compliance/{section}/date={day(day_number)}",
        )
        return [
            json.loads(line)
            for file in folder.glob("*.json")
            for line in file.read_text().splitlines()
        ]

    JOBS["compliance_report"](spark, awkward_dir, stored, day(1))
    [previous_headline] = read_export("headline", 1)
    for _ in range(2):
        report_df = JOBS["compliance_report"](spark, MISSING_FEEDS_PATH, stored, day(2))
    assert_same_rows(
        report_df.drop("flagged_count"), run_crosscheck_sql("due_actions", awkward_dir)
    )
    assert set(values(report_df, "flagged_count")) == {
        stored[SCORES].filter("confidence_tier != 'LOW'").count()
    }
    assert sorted(
        (row["account_id"], row["reasoning_summary"])
        for row in read_export("actions", 2)
    ) == values(report_df, "account_id", "reasoning_summary")
    [headline] = read_export("headline", 2)
    assert (
        read_export("headline", 1) == [previous_headline]
        and headline["reported_at"] > previous_headline["reported_at"]
    )
    assert "silver_transactions: row_count" in headline["failures"]
    assert "assessor_replies" in headline["data_sources"]


def test_drilldown_returns_all_account_transfers_and_none_for_unknown_account(
    spark, stored
):
    sent_count = stored[TRANSFERS].filter("account = 'HUB'").count()
    assert (
        JOBS["account_drilldown"](spark, MISSING_FEEDS_PATH, stored, "HUB").count()
        == sent_count
        > 100
    )
    assert JOBS["account_drilldown"](spark, MISSING_FEEDS_PATH, stored, "hub").isEmpty()


def test_table_states_reports_age_upstream_lag_and_schema_drift(spark, lake, tmp_path):
    data_dir = write_feeds(tmp_path / "feeds", raw_transactions=[transfer()])
    built_at = datetime(2025, 4, 1, tzinfo=UTC)
    rebuilt_at = built_at + timedelta(hours=1)
    Tables(spark, data_dir, lake.at(built_at)).update(
        "fraud_rate_by_type", "high_risk_accounts"
    )
    Tables(spark, data_dir, lake.at(rebuilt_at)).rebuild(TRANSFERS)
    columns = ("string(total_transactions)", "double(fraud_count)", "1 AS new")
    drifted_df = lake["fraud_rate_by_type"].selectExpr(*columns)
    lake.at(rebuilt_at).replace(
        "fraud_rate_by_type", drifted_df, built_from=[TRANSFERS]
    )

    reopened_lake = Lakehouse(spark, lake.home.uri, f"test_{uuid4().hex}")
    assert values(
        table_states(reopened_lake, rebuilt_at + timedelta(hours=24)).drop("updated_at")
    ) == [
        (
            "fraud_rate_by_type",
            1,
            24,
            False,
            False,
            ["fraud_count: bigint -> double", "total_transactions: bigint -> string"],
        ),
        ("high_risk_accounts", 0, 25, True, True, []),
        (TRANSFERS, 1, 24, False, False, []),
    ]
