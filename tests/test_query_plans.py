"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from riskengine.cli import discover_jobs
from riskengine.gold import market
from riskengine.silver.tables import Silver
from riskengine.sources.upsert import PartitionedTable


@pytest.fixture
def plan(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_silver_partially_deduplicates_transfers_before_single_shuffle(
    spark, sample_dir, plan
):
    plan_text = plan(Silver(spark, sample_dir).transactions)
    assert len(re.findall(r"hashpartitioning\(.*amount_paid", plan_text)) == 1
    assert "row_number(), 1, Partial" in plan_text
    assert "GreaterThan(amount_paid,0.0)" in plan_text
    assert "job_version" not in plan_text
    assert plan_text.count("RLIKE") == 1


def test_key_filters_are_pushed_down_through_deduplication(spark, sample_dir, plan):
    assert "GreaterThan(amount_paid,200000.0)" in plan(
        discover_jobs()["wire_label_evidence"](spark, sample_dir)
    )
    assert "In(ticker, [ZBNKA,ZBNKB])" in plan(
        market.lead_bank_daily_prices(Silver(spark, sample_dir).stocks)
    )


def test_jobs_that_ignore_labels_do_not_scan_watch_lists(spark, sample_dir, plan):
    assert "watched_" not in plan(
        discover_jobs()["top_risk_accounts"](spark, sample_dir)
    )


def test_upsert_reads_use_partition_pruning(spark, lake, plan):
    table = PartitionedTable(lake, "t", "part")
    table.overwrite(spark.range(4).selectExpr("id", "int(id) AS part"))
    assert re.search(
        r"PartitionFilters: \[part#\d+ IN \(1,2\)\]", plan(table.read([1, 2]))
    )


@pytest.mark.parametrize(
    "job", ["top_value_transactions", "top_risk_accounts", "peer_ranking"]
)
def test_top_n_rankings_avoid_global_sort(spark, sample_dir, plan, job):
    plan_text = plan(discover_jobs()[job](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan_text and "SinglePartition" not in plan_text


@pytest.mark.parametrize(
    "job",
    [
        "aml_rule_flags",
        "scaled_features",
        "dashboard_totals",
        "account_context",
        "findings_vs_labels",
    ],
)
def test_rules_and_reports_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, plan, job
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop",
        plan(discover_jobs()[job](spark, sample_dir)),
    )
