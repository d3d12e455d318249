"""Validate model scores against a reference isolation forest and downstream outputs against pandas."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from riskengine import policy
from riskengine.detection import alerts, jobs, transfers
from riskengine.detection.context import prepare_detector_input
from riskengine.gold import queue
from riskengine.gold.senders import aml_risk_indicators
from riskengine.investigation import cases
from riskengine.investigation.jobs import risk_findings_writeback
from riskengine.silver.tables import Silver
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.scratch import materialize
from tests.support import awkward
from tests.support.compare import (
    assert_same_rows,
    to_records,
    run_crosscheck_sql,
    values,
)
from tests.support.rows import silver_transfers, transfer, write_feeds

KEY = ["account_id", "from_bank", "txn_time", "amount"]
TIERS = {0: "LOW", 1: "MEDIUM", 2: "HIGH"}


def table(result) -> pd.DataFrame:
    return pd.DataFrame(to_records(result))


@pytest.fixture(scope="module")
def silver(spark, awkward_dir):
    return Silver(spark, awkward_dir)


@pytest.fixture(scope="module")
def scored(spark, awkward_dir):
    lake = Lakehouse.temporary(spark)
    jobs.detect_anomalies(spark, awkward_dir, lake)
    return lake["scored_transactions"]


@pytest.fixture(scope="module")
def rows(scored):
    return table(scored)


@pytest.fixture(scope="module")
def alert_rows(rows):
    sort_columns = ["anomaly_score", "txn_time", "from_bank", "account_id", "amount"]
    return rows[rows.confidence_tier != "LOW"].sort_values(
        sort_columns, ascending=[False] + [True] * 4
    )


def reference_isolation_scores(points: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(1)
    sample_size = min(256, len(points))

    def average_path_length(n):
        return (
            2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else n - 1
        )

    def path_lengths(sample, queries, depth):
        splittable_axes = np.flatnonzero(np.ptp(sample, axis=0))
        if depth >= math.log2(sample_size) or not splittable_axes.size:
            return np.full(len(queries), depth + average_path_length(len(sample)))
        axis = rng.choice(splittable_axes)
        split = rng.uniform(sample[:, axis].min(), sample[:, axis].max())
        lengths = np.empty(len(queries))
        for compare in (np.less_equal, np.greater):
            mask = compare(queries[:, axis], split)
            lengths[mask] = path_lengths(
                sample[compare(sample[:, axis], split)], queries[mask], depth + 1
            )
        return lengths

    lengths = [
        path_lengths(rng.choice(points, sample_size, replace=False), points, 0)
        for _ in range(300)
    ]
    return 2 ** (-np.mean(lengths, axis=0) / average_path_length(sample_size))


def assert_verdicts_match_scores(rows: pd.DataFrame, contamination: float = 0.013):
    raw = rows.raw_score
    assert np.allclose(
        rows.anomaly_score, (raw - raw.min()) / (raw.max() - raw.min()) * 100
    )
    assert list(rows.ml_flag) == list(raw > raw.quantile(1 - contamination))
    assert list(rows.confidence_tier) == list(
        (rows.ml_flag + rows.rule_flag).map(TIERS)
    )
    if "score_band" in rows:
        band_masks = [
            raw >= raw.quantile(quantile) - 1e-15 for quantile in (0.8, 0.6, 0.4, 0.2)
        ]
        bands = np.select(
            band_masks, ["Critical", "High", "Elevated", "Moderate"], "Low"
        )
        assert list(rows.score_band) == list(bands)


def test_scores_match_reference_isolation_forest(rows, awkward_dir):
    merged_df = table(run_crosscheck_sql("scaled_features", awkward_dir)).merge(
        rows, on=KEY, validate="1:1"
    )
    assert len(merged_df) == len(rows)
    features_df = merged_df.filter(like="z_")
    reference_scores = reference_isolation_scores(features_df.to_numpy())
    assert np.abs(merged_df.raw_score - reference_scores).mean() < 0.02
    assert np.corrcoef(merged_df.raw_score, reference_scores)[0, 1] > 0.98
    assert merged_df.groupby(list(features_df)).raw_score.nunique().max() == 1


def test_verdicts_are_consistent_with_scores_rules_and_context(
    scored, rows, awkward_dir
):
    assert_verdicts_match_scores(rows)
    for query_name in ("aml_rule_flags", "scoring_input"):
        expected = run_crosscheck_sql(query_name, awkward_dir)
        assert_same_rows(scored.select(expected.column_names), expected)


def test_scores_are_identical_after_repartitioned_refit_and_model_reload(
    silver, scored, lake
):
    detector = transfers.fit_detector(silver.stored_transactions)
    refit_detector = transfers.fit_detector(
        materialize(silver.stored_transactions.repartition(5, "account_1"))
    )
    assert values(detector.model.trees(lake.spark)) == values(
        refit_detector.model.trees(lake.spark)
    )

    refit_detector.save(lake)
    rescored_df = transfers.Detector.load(lake).score(
        prepare_detector_input(aml_risk_indicators(silver.transactions))
    )
    columns = [*KEY, "raw_score", "anomaly_score", "confidence_tier", "score_band"]
    assert values(rescored_df, *columns) == values(scored, *columns)


def test_forest_has_100_well_formed_trees(spark, awkward_dir):
    nodes = {
        (n["tree_id"], n["node_id"]): n
        for n in to_records(jobs.anomaly_model_fit(spark, awkward_dir))
    }
    assert [nodes[tree_id, 1]["sample_count"] for tree_id in range(100)] == [256] * 100
    assert len({nodes[tree_id, 1]["split_value"] for tree_id, _ in nodes}) == 100
    for (tree_id, node_id), node in nodes.items():
        child_keys = [(tree_id, 2 * node_id), (tree_id, 2 * node_id + 1)]
        child_sizes = [nodes[key]["sample_count"] for key in child_keys if key in nodes]
        assert node["depth"] == int(math.log2(node_id)) <= 8
        assert (
            (node["feature"] is None)
            == (node["split_value"] is None)
            == (not child_sizes)
        )
        assert not child_sizes or (len(child_sizes), sum(child_sizes)) == (
            2,
            node["sample_count"],
        )
        assert node["sample_count"] > 0


def test_flags_unseen_outlier_but_not_unseen_inlier(spark):
    training_rows = [
        transfer(amount_paid=float(amount))
        for amount in np.random.default_rng(4).normal(500, 50, 600)
    ]
    detector = transfers.fit_detector(silver_transfers(spark, training_rows))
    unseen_df = silver_transfers(
        spark, [transfer(amount_paid=501.0), transfer(amount_paid=1e7)]
    )
    predictions = values(
        detector.score(prepare_detector_input(aml_risk_indicators(unseen_df))),
        "ml_flag",
        "anomaly_score",
    )
    assert predictions == [(0, pytest.approx(5, abs=5)), (1, pytest.approx(90, abs=10))]


def test_rejects_out_of_range_contamination(silver):
    with pytest.raises(ValueError, match="contamination"):
        transfers.detect(silver.stored_transactions, contamination=0.5)


def test_payment_formats_are_scored_independently(spark, silver):
    single_row_df = silver_transfers(
        spark, [transfer(-5, payment_format="Reinvestment")]
    )
    input_df = silver.stored_transactions.unionByName(single_row_df)
    by_format_df = materialize(
        transfers.detect(input_df, 0.05, policy.PAYMENT_FORMATS).scored
    )
    wire_only_df = transfers.detect(
        input_df.where("payment_format = 'Wire'"), 0.05
    ).scored

    columns = [
        *KEY,
        "raw_score",
        "anomaly_score",
        "ml_flag",
        "rule2_flag",
        "score_band",
    ]
    assert values(by_format_df.where("payment_format = 'Wire'"), *columns) == values(
        wire_only_df, *columns
    )
    assert_verdicts_match_scores(
        table(by_format_df.where("payment_format = 'ACH'")), 0.05
    )
    assert values(
        by_format_df.where("payment_format = 'Reinvestment'"),
        "anomaly_score",
        "ml_flag",
    ) == [(0, 0)]
    assert by_format_df.where(
        "payment_format IS NULL OR payment_format = 'wire'"
    ).isEmpty()


def test_summary(scored, rows, alert_rows):
    tier_counts = rows.confidence_tier.value_counts()
    assert values(alerts.summary(scored)) == [
        (
            len(rows),
            tier_counts["HIGH"],
            tier_counts["MEDIUM"],
            tier_counts["LOW"],
            *rows[["rule_flag", "rule1_flag", "rule2_flag", "rule3_flag"]].sum(),
            sum(rows.ml_flag > rows.rule_flag),
            sum(rows.ml_flag < rows.rule_flag),
            alert_rows.is_fraud.sum(),
            alert_rows.anomaly_score.min(),
            alert_rows.anomaly_score.max(),
        )
    ]


def test_contamination_sweep(scored, rows):
    for contamination, *actual in values(alerts.contamination_sweep(scored)):
        threshold = rows.raw_score.quantile(1 - contamination)
        flagged_df = rows[rows.raw_score > threshold]
        true_positives = flagged_df.is_fraud.sum()
        positives = rows.is_fraud.sum()
        assert actual == pytest.approx(
            [
                len(rows),
                positives,
                threshold,
                len(flagged_df),
                true_positives,
                flagged_df.rule_flag.sum(),
                true_positives / len(flagged_df),
                true_positives / positives,
            ]
        )


def test_daily_trend(silver, scored, rows, awkward_dir):
    trend_df = alerts.daily_trend(scored, silver.stocks)
    columns = ("transaction_date", "is_market_stress_day")
    assert values(trend_df, *columns) == values(
        run_crosscheck_sql("transaction_market_context", awkward_dir), *columns
    )
    for actual in to_records(trend_df):
        day_df = rows[rows.txn_time.dt.date == actual["transaction_date"]]
        assert actual["score_histogram"] == list(
            np.histogram(day_df.anomaly_score, 10, (0, 100))[0]
        )
        assert actual["avg_score"] == pytest.approx(day_df.anomaly_score.mean())
        assert (actual["scored_rows"], actual["rule_rows"]) == (
            len(day_df),
            day_df.rule_flag.sum(),
        )
        for tier in TIERS.values():
            assert actual[f"{tier.lower()}_count"] == sum(
                day_df.confidence_tier == tier
            )


def test_stress_comparison(silver, scored, rows, awkward_dir):
    context = run_crosscheck_sql("transaction_market_context", awkward_dir)
    stress_flags = rows.txn_time.dt.date.map(
        dict(values(context, "transaction_date", "is_market_stress_day"))
    )
    comparison = values(
        alerts.compare_stress_days(alerts.daily_trend(scored, silver.stocks))
    )
    assert len(comparison) == 2
    for is_stress_day, *actual in comparison:
        group_df = rows[stress_flags == is_stress_day]
        rates = [
            100 * group_df.confidence_tier.isin(tiers).mean()
            for tiers in (["HIGH", "MEDIUM"], ["HIGH"])
        ]
        expected = [
            group_df.txn_time.dt.date.nunique(),
            len(group_df),
            group_df.anomaly_score.mean(),
            *rates,
        ]
        assert actual == pytest.approx(expected, abs=5e-5)


def test_top_alerts(spark, awkward_dir, alert_rows):
    top_df = table(jobs.top_alerts(spark, awkward_dir)).sort_values("alert_rank")
    columns = [*KEY, "entity_name", "anomaly_score", "confidence_tier"]
    expected_df = alert_rows[columns].head(20).reset_index(drop=True)
    pd.testing.assert_frame_equal(top_df[columns], expected_df, check_dtype=False)
    assert list(top_df.score_bucket) == [
        75 if s >= 75 else 50 if s >= 50 else 0 for s in top_df.anomaly_score
    ]


def test_search_results_are_paginated_and_fully_exported(
    spark, lake, awkward_dir, alert_rows
):
    actual_df = table(jobs.alert_search_export(spark, awkward_dir, lake)).sort_values(
        "row_no", ignore_index=True
    )
    name_mask = alert_rows.entity_name.str.lower().str.contains("corp")
    expected_df = alert_rows[
        name_mask & alert_rows.receiving_currency.isin(["US Dollar", "Euro"])
    ]
    pd.testing.assert_frame_equal(
        actual_df[KEY], expected_df[KEY].reset_index(drop=True), check_dtype=False
    )
    assert len(actual_df) > 20
    assert list(zip(actual_df.row_no, actual_df.page_no)) == [
        (n + 1, n // 10 + 1) for n in range(len(actual_df))
    ]
    files = Path(lake.home.uri.removeprefix("file:")).glob("exports/alerts/*.csv")
    assert sorted(pd.concat(map(pd.read_csv, files)).row_no) == list(actual_df.row_no)


def test_search_matches_text_literally_and_combines_filters(scored, alert_rows):
    assert alerts.search(scored, alerts.AlertFilter(text="%.*")).isEmpty()
    bank = alert_rows[alert_rows.account_id == "HUB"].bank_name.iloc[0]
    hub_mask = (alert_rows.account_id == "HUB") & (
        alert_rows.confidence_tier == "MEDIUM"
    )
    assert (
        alerts.search(scored, alerts.AlertFilter("hU", "MEDIUM", [bank])).count()
        == hub_mask.sum()
        > 0
    )
    assert alerts.search(
        scored, alerts.AlertFilter("hU", banks=["No such bank"])
    ).isEmpty()


def test_account_evidence(scored, rows, alert_rows):
    evidence = to_records(cases.evidence(scored))
    assert sorted(row["account_id"] for row in evidence) == sorted(
        rows.account_id.dropna().unique()
    )
    for actual in evidence:
        account_df = alert_rows[alert_rows.account_id == actual["account_id"]]
        counts = {
            "dual": sum(account_df.ml_flag & account_df.rule_flag),
            "cross_currency": account_df.is_cross_currency.sum(),
            "high_value_wire": account_df.is_high_value_wire.sum(),
            "ml": account_df.ml_flag.sum(),
            "rule": account_df.rule_flag.sum(),
        }
        assert actual["facts"] == [fact for fact, count in counts.items() if count]
        counts |= {
            "alert": len(account_df),
            **{f"rule{n}": account_df[f"rule{n}_flag"].sum() for n in (1, 2, 3)},
        }
        assert {name: actual[f"{name}_count"] for name in counts} == counts
        max_score = account_df.anomaly_score.max()
        percentile = 100 * sum(alert_rows.anomaly_score < max_score) // len(alert_rows)
        score_stats = [max_score, account_df.anomaly_score.mean(), percentile]
        expected = pytest.approx(score_stats) if len(account_df) else [None] * 3
        assert [
            actual["max_score"],
            actual["avg_score"],
            actual["score_percentile"],
        ] == expected


def test_worklist(silver, scored, alert_rows, awkward_dir):
    queue_entries = {
        row["account_id"]: row
        for row in to_records(run_crosscheck_sql("investigation_queue", awkward_dir))
    }
    del queue_entries[None], queue_entries["A01"]
    max_scores = (
        alert_rows[alert_rows.account_id != "A02"]
        .groupby("account_id")
        .anomaly_score.max()
        .to_dict()
    )
    expected = []
    for account_id in sorted(queue_entries.keys() | max_scores.keys()):
        entry = queue_entries.get(account_id, {})
        scores = (entry.get("priority_score"), max_scores.get(account_id))
        reasons = ["LAUNDERING"] * entry.get("is_laundering", 0)
        reasons += [f"{entry.get('indicator_count')}x indicators"] * entry.get(
            "flag_multi_risk", 0
        )
        expected.append(
            (account_id, *scores, max(score or 0 for score in scores), reasons)
        )

    partial_queue_df = queue.compute_priorities(silver.transactions).where(
        "NOT account_id <=> 'A01'"
    )
    assert (
        values(
            cases.build_worklist(
                partial_queue_df, scored.where("NOT account_id <=> 'A02'")
            )
        )
        == expected
    )


def test_findings_include_scores_and_single_date_rerun_preserves_other_dates(
    spark, lake, scored, awkward_dir, tmp_path
):
    findings_df = materialize(risk_findings_writeback(spark, awkward_dir, lake))
    unscored_df = findings_df.drop("anomaly_score")
    assert_same_rows(
        unscored_df,
        run_crosscheck_sql("final_findings", awkward_dir).select(unscored_df.columns),
    )
    assert findings_df.join(scored, [*KEY, "anomaly_score"], "left_anti").isEmpty()
    validation_results = values(
        run_crosscheck_sql("judged_replies", awkward_dir), "reply_id", "reason"
    )
    assert values(lake["quarantined_replies"], "reply_id", "reason") == [
        row for row in validation_results if row[1]
    ]

    feeds = awkward.feeds()
    last_day = max(reply["assessed_at"].date() for reply in feeds["assessor_replies"])
    feeds["assessor_replies"] = [
        r for r in feeds["assessor_replies"] if r["assessed_at"].date() == last_day
    ]
    assert_same_rows(
        risk_findings_writeback(spark, write_feeds(tmp_path, **feeds), lake),
        findings_df,
    )


def test_mobile_money_detection(spark, awkward_dir):
    join_keys = ["step", "account_id", "name_dest", "amount", "balance_gap"]
    source_df = table(run_crosscheck_sql("balance_discrepancy_summary", awkward_dir))
    actual_df = table(
        jobs.balance_detect_anomalies(
            spark, awkward_dir, lake := Lakehouse.temporary(spark)
        )
    )
    merged_df = actual_df.merge(source_df, on=join_keys, validate="1:1")
    assert len(merged_df) == len(actual_df) == len(source_df)
    assert np.allclose(
        merged_df.gap_ratio, merged_df.balance_gap / merged_df.amount.clip(lower=1)
    )
    assert np.allclose(
        merged_df.dest_drain,
        merged_df.new_balance_dest.fillna(0) - merged_df.old_balance_dest.fillna(0),
    )
    assert list(merged_df.is_transfer) == list(merged_df.txn_type == "TRANSFER")
    rule_features_df = actual_df[["amount", "balance_gap", "gap_ratio"]]
    assert list(actual_df.rule_flag) == list(
        (rule_features_df >= rule_features_df.quantile(0.75)).sum(axis=1) >= 2
    )
    reference_scores = reference_isolation_scores(
        actual_df[[*rule_features_df, "dest_drain", "is_transfer"]].to_numpy()
    )
    assert np.abs(actual_df.raw_score - reference_scores).mean() < 0.02
    assert_verdicts_match_scores(actual_df)
    assert lake["balance_alerts"].count() == sum(actual_df.confidence_tier != "LOW")

    for feature, pct, total, threshold in values(
        jobs.approx_balance_thresholds(spark, awkward_dir)
    ):
        assert total == len(actual_df)
        assert (
            sum(actual_df[feature] < threshold) - 1
            <= total * pct / 100
            <= sum(actual_df[feature] <= threshold) + 1
        )


def test_samples_include_all_positives_and_exclude_unlabelled_rows(spark, awkward_dir):
    sample_df = jobs.stratified_sample(spark, awkward_dir)
    population = values(
        run_crosscheck_sql("aml_risk_indicators", awkward_dir), *sample_df.columns
    )
    positives, negatives = (
        {row for row in population if row[-1] == label} for label in (1, 0)
    )
    sampled_rows = values(sample_df)
    assert (
        len(set(sampled_rows)) == len(sampled_rows)
        and positives < set(sampled_rows) < positives | negatives
    )
    assert abs(
        len(sampled_rows) - len(positives) - len(negatives) / 10
    ) < 4 * math.sqrt(len(negatives) * 0.09)

    sample_df = jobs.balance_random_sample(spark, awkward_dir)
    population = values(
        run_crosscheck_sql("balance_discrepancy_summary", awkward_dir),
        *sample_df.columns,
    )
    assert values(sample_df) == [row for row in population if row[-1] in (0, 1)]
