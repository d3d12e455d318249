"""Boundary tests for the business rules, with hand-calculated expected values.

The assessor replies and malformed file lines below are synthetic test data.
"""

import json
import logging
from itertools import count

import pytest

from riskengine.cli import discover_jobs
from riskengine.quality import monitors
from tests.support.compare import values
from tests.support.rows import (
    account,
    at,
    day,
    file_lines,
    create_feed_df,
    price,
    silver_transfers,
    transfer,
    write_feeds,
)


@pytest.fixture
def over(spark, tmp_path):
    """Provide a factory that writes input feeds and returns a job runner.

    The runner returns the job's sorted rows, optionally limited to the given columns.
    """
    dir_ids = count()

    def make_runner(**feeds):
        data_dir = write_feeds(tmp_path / str(next(dir_ids)), **feeds)
        return lambda job, *columns: values(
            discover_jobs()[job](spark, data_dir), *columns
        )

    return make_runner


def risky_transfer(
    hours: float, sender: str | None = "A", amount: float = 100.0, **overrides
) -> dict:
    return transfer(
        hours, account=sender, amount_paid=amount, payment_currency="Yen", **overrides
    )


def verdict(
    action: str = "FILE_SAR",
    confidence: float = 0.9,
    risk_level: str = "HIGH",
    why: str = "",
) -> str:
    payload = {
        "risk_level": risk_level,
        "regulatory_flag": "STRUCTURING",
        "recommended_action": action,
    }
    return json.dumps(payload | {"confidence": confidence, "reasoning": why})


def reply(
    reply_id: int, txn_hour: float, assessed_day: int, text: str, sender: str = "A"
) -> dict:
    return {
        "reply_id": reply_id,
        "assessed_at": at(24 * assessed_day),
        "reply_text": text,
        "ts": at(txn_hour),
        "from_bank": 1,
        "account": sender,
        "amount_paid": 100.0,
    }


def test_high_risk_accounts_require_two_flags_and_break_ties_by_amount_then_id(over):
    rows = [
        risky_transfer(hour, sender) for sender in ("B", "A", None) for hour in (1, 2)
    ]
    rows += [
        risky_transfer(1, "C", 500.0),
        risky_transfer(2, "C", 500.0, from_bank=7, is_laundering=1),
        risky_transfer(1, "once"),
    ]
    run = over(raw_transactions=[*rows, transfer(3, account="once")])
    assert run("high_risk_accounts") == [
        ("A", 2, 2, 200),
        ("B", 2, 2, 200),
        ("C", 2, 2, 1000),
        (None, 2, 2, 200),
    ]
    assert run("top_risk_accounts", "risk_rank", "account_id", "amount_label") == [
        (1, "C", "$1.0K"),
        (2, "A", "$200"),
        (3, "B", "$200"),
        (4, None, "$200"),
    ]
    assert run("dashboard_totals") == [(10, 1, 0.1, 4, 1600)]
    assert run("portfolio_summary") == [(4, 1, 1, 4, 75, 90, 1600, 8, 0, 25, 25)]
    assert run("top_value_transactions", "value_rank", "account")[:6] == [
        (1, "C"),
        (2, "C"),
        (3, "A"),
        (4, "B"),
        (5, "once"),
        (6, None),
    ]


def test_business_hours_include_0900_and_exclude_1700(over):
    hours = (8 + 59 / 60, 9, 16 + 59 / 60, 17, 24 + 17)
    rows = [
        risky_transfer(hour, is_laundering=1, to_bank=bank)
        for hour, bank in zip(hours, (3, 2, None, None, None))
    ]
    rows += [
        transfer(account="unflagged"),
        risky_transfer(9.5, payment_format=None, to_bank=4),
    ]
    run = over(raw_transactions=rows)
    assert run("peak_hours") == [
        (1, 17, 2, "OFF-HOURS"),
        (2, 8, 1, "OFF-HOURS"),
        (3, 9, 1, "business hours"),
        (4, 16, 1, "business hours"),
        (5, 10, 0, "business hours"),
    ]
    assert run("hourly_trend")[1] == (9, 2, 100, 1, 50, "business hours")
    columns = (
        "account_id",
        "transaction_count",
        "off_hours_count",
        "to_bank_count",
        "primary_to_bank",
    )
    assert run("account_context", *columns) == [("A", 6, 3, 3, 2)]
    assert run("account_activity_breakdown", "category", "transaction_count") == [
        ("08", 1),
        ("09", 2),
        ("16", 1),
        ("17", 2),
        ("Cash", 5),
    ]


def test_corridor_thresholds_are_exclusive_and_history_is_limited_to_100_rows(over):
    counts_by_bank = {2: (100, 50), 3: (101, 1), 4: (500, 25), 5: (501, 0), 6: (200, 4)}
    rows = [
        risky_transfer(
            i, amount=float(bank), to_bank=bank, is_laundering=int(i < laundering_count)
        )
        for bank, (transfer_count, laundering_count) in counts_by_bank.items()
        for i in range(transfer_count)
    ]
    rows = [row | {"account": f"to {row['to_bank']}"} for row in rows]
    run = over(
        raw_transactions=rows,
        raw_accounts=[account("to 4"), account("Z", bank_name="A Bank")],
    )
    assert run(
        "hottest_corridors", "min_transactions", "corridor_rank", "corridor"
    ) == [
        (100, 1, "First Bank to Institution 4"),
        (100, 2, "Institution 1 to Institution 6"),
        (100, 3, "Institution 1 to Institution 3"),
        (100, 4, "Institution 1 to Institution 5"),
        (500, 1, "Institution 1 to Institution 5"),
    ]
    buckets = {2: "N/A", 3: "NORMAL", 4: "HIGH RISK", 5: "N/A", 6: "ELEVATED"}
    assert run("account_history", "to_bank", "corridor_bucket", "from_bank_name") == [
        (*entry, "A Bank") for entry in buckets.items() for _ in range(100)
    ]


def test_format_ties_break_by_count_then_name_and_entities_are_weighted_equally(over):
    transfer_specs = zip(
        ["ACH", "Wire", "Wire", None, "wire", "wire"], [1, 1, 1, 1, 0, 0], "ABBBCX"
    )
    rows = [
        transfer(
            hour, payment_format=payment_format, is_laundering=label, account=sender
        )
        for hour, (payment_format, label, sender) in enumerate(transfer_specs)
    ]
    accounts = [
        account("A"),
        account("B"),
        account("C", entity_name="C Corporation", bank_name="Other"),
    ]
    run = over(
        raw_transactions=rows, raw_accounts=[*accounts, account("D", entity_name=None)]
    )
    assert run("typology_breakdown", "rate_rank", "payment_format", "aml_typology") == [
        (1, "Wire", "Integration"),
        (2, "ACH", "Layering"),
        (3, None, "Unknown"),
        (4, "wire", "Unknown"),
    ]
    assert run("entity_risk_distribution") == [
        (0, 2, 4, 50, 500, 1),
        (None, 1, 0, 0, 100, 1),
    ]
    assert run("entity_type_counts") == [
        (-1, "Unknown", 1, 1),
        (0, "Corporation", 3, 2),
    ]


def test_market_stress_requires_both_benchmark_stocks_to_fall(over):
    closes = {"ZBNKA": (9.0, 9.0), "ZBNKB": (10.0, 8.0)}
    prices = [
        price(n, close, ticker=ticker)
        for ticker in closes
        for n, close in enumerate(closes[ticker])
    ]
    rows = [transfer(hour, is_laundering=1) for hour in (1, 25, 26, 27)]
    run = over(raw_transactions=rows, raw_stock_prices=prices)
    assert run("stress_uplift") == [(1, 1, 1.5, 1, 3, 1, 50)]
    columns = ("transaction_date", "is_market_stress_day", "recent_avg_intensity")
    assert run("recent_market_context", *columns) == [
        (day(0), False, 1.25),
        (day(1), True, 1.25),
    ]
    assert run("ticker_summary") == [("ZBNKA", 2, 9, -10, 3), ("ZBNKB", 2, 9, -10, 3)]


def test_volatility_uses_row_based_window_and_requires_two_closes(over):
    closes = [0.0, 2.0, 4.0, *[None] * 6]
    run = over(raw_stock_prices=[price(3 * i, close) for i, close in enumerate(closes)])
    volatility_7d = [
        row[1] for row in run("volatility_metrics", "trade_date", "volatility_7d")
    ]
    assert volatility_7d == pytest.approx([None, 2**0.5, 2, 2, 2, 2, 2, 2**0.5, None])


def test_watchlist_account_candidates_require_wire_above_200000(over):
    rows = [
        transfer(
            1, account=sender, from_bank=bank, payment_format="ACH", is_laundering=1
        )
        for bank, sender in enumerate(["above", "at", *[None] * 9], start=2)
    ]
    rows += [
        transfer(2, account=sender, payment_format="Wire", amount_paid=amount)
        for sender, amount in (("above", 200_000.01), ("at", 200_000.0), (None, 1e6))
    ]
    run = over(
        raw_transactions=rows, watched_accounts=[{"account_number": "above"}] * 2
    )
    banks = sorted(("bank", str(bank), 1, False) for bank in range(2, 12))
    assert run("watchlist_candidates") == [("account", "above", 1, True), *banks]


def test_daily_volume_is_anomalous_only_beyond_three_standard_deviations(over):
    def get_fourth_day_result(volume):
        rows = [
            transfer(24 * n + k)
            for n, total in enumerate((9, 10, 11, volume, 1))
            for k in range(total)
        ]
        return over(raw_transactions=rows)("volume_anomalies")[3]

    assert get_fourth_day_result(13) == (day(3), 13, 10, 1, 3, False)
    assert get_fourth_day_result(0) == (day(3), 0, 10, 1, -10, True)


def test_duplicate_delivery_check_flags_two_rows_per_key_and_groups_null_keys(over):
    null_key_fields = {"account": None, "txn_timestamp": None}
    rows = [transfer(1, 1), transfer(1, 1, **null_key_fields)] * 2
    rows += [transfer(2, 4)] + [transfer(1, 4, **null_key_fields)] * 2
    assert over(raw_transactions=rows)("doubled_delivery_check") == [
        (day(1), 4, 2, 2, 0, 2, True, None),
        (day(4), 3, 2, 1, 1, 1.5, False, 0.75),
    ]


def test_detects_schema_and_column_type_drift(over):
    header = "VOLUME,Date,Open,High,Low,Close,Close,,Stock.Splits"
    lines = [
        header,
        "1,d,1,1.5,,N/A,,,1",
        header,
        f'{2**63},d,"2",2,,1,,,1',
        "1.0,d,3,2,,1,,, 1",
    ]
    lines += ["x,short", '"x']
    run = over(
        source_file_lines=file_lines("T.csv", "stocks", lines)
        + file_lines("headless.csv", "stocks", lines, first=2)
        + file_lines("other.csv", "other", lines)
    )
    assert run("schema_drift_report", "column_name", "drift_kind") == [
        ("close_1", "added"),
        ("dividends", "missing"),
    ]
    columns = (
        "column_name",
        "observed_type",
        "value_count",
        "misfit_count",
        "first_misfit_line",
    )
    assert run("column_type_drift", *columns) == [
        ("close", "string", 3, 1, 2),
        ("high", "double", 3, 0, None),
        ("low", None, 0, 0, None),
        ("open", "bigint", 3, 0, None),
        ("stock_splits", "string", 3, 1, 5),
        ("volume", "double", 3, 2, 4),
    ]


def test_fan_out_uses_inclusive_72_hour_window_and_counts_distinct_counterparties(over):
    def make_fan_out(sender, *payments):
        return [
            transfer(hour, account=sender, account_1=receiver, payment_format="ACH")
            for hour, receiver in payments
        ]

    rows = make_fan_out(
        "just", (0, "1"), (1, "2"), (2, "2"), (3, "3"), (4, "4"), (72, "5"), (73, "6")
    )
    rows += make_fan_out(
        "late", (0, "1"), (1, "2"), (2, "3"), (3, "4"), (4, "late"), (72 + 1 / 60, "5")
    )
    assert over(raw_transactions=rows)("smurfing_fans") == [
        ("just", "out", 5, at(0), at(72), 6, 0, 600)
    ]


def test_findings_use_latest_valid_reply_per_day_and_reject_multiple_json_objects(over):
    replies = [
        reply(1, 1, 5, verdict("FREEZE")),
        reply(2, 1, 5, f"```json\n{verdict(confidence=0.85, why='kept')}\n```"),
        reply(3, 1, 5, f'"draft": {verdict("MONITOR")}, "final": {verdict("CLEAR")}'),
        reply(4, 2, 5, verdict(confidence=1)),
        reply(5, 2, 6, verdict("FREEZE", 0.6)),
        reply(6, 3, 5, verdict(confidence=0.1), "B"),
        reply(7, 3, 6, verdict("CLEAR", 0.59, "LOW"), "B"),
        reply(8, 99, 6, verdict()),
    ]
    rows = [transfer(1, is_laundering=1), transfer(2), transfer(2, 6, is_laundering=1)]
    run = over(
        raw_transactions=[*rows, transfer(3, account="B")], assessor_replies=replies
    )
    assert run(
        "findings_daily_tracker",
        "run_date",
        "finding_count",
        "sar_count",
        "sar_accounts",
    ) == [
        (day(5), 3, 3, 2),
        (day(6), 2, 0, 0),
    ]
    assert run("findings_vs_labels") == [
        ("HIGH", "HIGH", 1, 1, 1, 0.5),
        ("HIGH", "MEDIUM", 1, 1, 1, 0.5),
        ("LOW", "LOW", 1, 0, 0, 0),
    ]
    assert run("findings_confidence_histogram", "confidence_from") == [
        0.1,
        0.5,
        0.6,
        0.8,
        0.9,
    ]
    columns = (
        "account_id",
        "recommended_action",
        "reasoning_summary",
        "open_findings",
        "sar_due",
    )
    assert run("compliance_report", *columns) == [("A", "FILE_SAR", "kept", 2, day(35))]
    assert run(
        "findings_lineage", "reply_id", "copy_count", "resent_after_assessment"
    ) == [
        (2, 1, False),
        (4, 2, True),
        (5, 2, True),
        (6, 1, False),
        (7, 1, False),
    ]


def test_reconciliation_logs_file_count_for_partitioned_table(spark, lake, caplog):
    caplog.set_level(logging.INFO, "riskengine")
    rows = [transfer(from_bank=1), transfer(from_bank=2)]
    lake.replace("t", silver_transfers(spark, rows), "from_bank")
    monitors.reconcile_row_counts(
        lake, "t", create_feed_df(spark, "raw_transactions", rows)
    )
    assert "t: 2 files" in caplog.text
