"""Tests for the gold tables, with hand-calculated expected values."""

from riskengine.gold import activity, market, queue
from riskengine.investigation import lookups
from riskengine.investigation.jobs import account_case_file
from riskengine.silver import accounts, stocks
from tests.support.compare import assert_same_rows, values
from tests.support.rows import (
    account,
    day,
    create_feed_df,
    price,
    silver_transfers,
    transfer,
)


def make_currency_switches(sender: str, *amounts: float, label: int = 0) -> list[dict]:
    """Build one cross-currency transfer per day. These are risk-flagged regardless of amount."""
    return [
        transfer(
            24 * i,
            account=sender,
            amount_paid=amount,
            payment_currency="Yen",
            is_laundering=label,
        )
        for i, amount in enumerate(amounts)
    ]


ALERT_QUEUE_TRANSFERS = [
    *make_currency_switches("once", 5e9),
    *make_currency_switches("confirmed", 0.5, label=1),
    *make_currency_switches("repeated", 5_000, 5_000.01),
    *make_currency_switches("repeated, 100k", 40_000, 60_000),
    *make_currency_switches("repeated, 10M", 4e6, 6e6),
    *make_currency_switches("both", 1, 2, label=1),
    *make_currency_switches("both, 10M", 4e6, 6e6, label=1),
    transfer(account="unflagged", is_laundering=1),
]


def test_priority_is_base_plus_truncated_boost(spark):
    scores = values(
        queue.compute_priorities(silver_transfers(spark, ALERT_QUEUE_TRANSFERS)),
        "account_id",
        "priority_score",
    )
    assert dict(scores) == {
        "confirmed": 80,
        "repeated": 70,
        "repeated, 100k": 76,
        "repeated, 10M": 90,
        "both": 90,
        "both, 10M": 100,
    }


def test_two_stage_aggregation_produces_same_priorities(spark):
    transfers_df = silver_transfers(spark, ALERT_QUEUE_TRANSFERS)
    rollup_df = queue.roll_up_by_account(
        queue.aggregate_flagged_transfers(transfers_df, "ts")
    )
    assert_same_rows(queue.scored(rollup_df), queue.compute_priorities(transfers_df))


def test_corridor_bank_names_are_looked_up_by_min_account_id_only(spark):
    rows = [transfer(1), transfer(2, account="C", account_1="C"), transfer(to_bank=3)]
    accounts_df = accounts.clean(
        create_feed_df(
            spark, "raw_accounts", [account("A"), account("C", bank_name="Other")]
        )
    )
    corridors_df = activity.cross_bank_flow(
        silver_transfers(spark, rows), accounts_df, min_transfers=1
    )
    assert values(corridors_df, "from_bank_name", "to_bank_name") == [
        ("First Bank", "Institution 2")
    ]


def test_tied_returns_share_rank_and_null_returns_rank_last(spark):
    closes = {
        "A": (10, 14),
        "B": (10, 13),
        "C": (20, 26),
        "D": (10, 10),
        "E": (0, 5),
        "F": (10, None),
    }
    rows = [
        price(n, close, ticker=ticker)
        for ticker in closes
        for n, close in enumerate(closes[ticker])
    ]
    ranking_df = market.stocks_performance_ranking(
        stocks.clean(create_feed_df(spark, "raw_stock_prices", rows))
    )
    assert values(ranking_df, "ticker", "performance_rank", "trend") == [
        ("A", 1, "STRONG GAIN"),
        ("B", 2, "MODERATE GAIN"),
        ("C", 2, "MODERATE GAIN"),
        ("D", 4, "LOSS"),
        ("E", 5, None),
        ("F", 5, None),
    ]


def test_market_stress_requires_both_stocks_to_fall_on_transaction_date(spark):
    price_drops = [
        price(0, 9.0, ticker="ZBNKA"),
        price(0, 9.0, ticker="ZBNKB"),
        price(1, 9.0, ticker="ZBNKA"),
    ]
    transfers_df = silver_transfers(
        spark, [transfer(0), transfer(24, is_laundering=1), transfer(24 * 5)]
    )
    prices_df = stocks.clean(create_feed_df(spark, "raw_stock_prices", price_drops))
    context_df = market.transaction_market_context(transfers_df, prices_df)
    assert values(
        context_df,
        "transaction_date",
        "is_market_stress_day",
        "laundering_intensity_vs_10d_avg",
    ) == [
        (day(0), True, None),
        (day(1), False, 2.0),
        (day(5), False, 0.0),
    ]


def test_account_and_corridor_lookups_read_stored_tables(spark, lake, awkward_dir):
    transfers_df = silver_transfers(
        spark,
        [
            *make_currency_switches("A", 1, 2),
            transfer(account="B"),
            transfer(account="X"),
        ],
    )
    accounts_df = accounts.clean(
        create_feed_df(spark, "raw_accounts", [account("A"), account("B")])
    )
    account_case_file(spark, awkward_dir, lake)
    lake.replace(
        "investigation_queue", queue.investigation_queue(transfers_df, accounts_df)
    )
    lake.replace(
        "entity_laundering_profile",
        activity.entity_laundering_profile(transfers_df, accounts_df),
    )
    lake.replace(
        "cross_bank_flow",
        activity.cross_bank_flow(transfers_df, accounts_df, min_transfers=1),
    )

    owner_df = lookups.get_owner_profile(lake, "A")
    assert values(owner_df, "entity_name", "transaction_count") == [
        ("Acme Corporation", 3)
    ]
    assert values(lookups.get_owner_profile(lake, "X")) == []
    assert values(lookups.corridor(lake, 1, 2), "transaction_count") == [4]
    assert values(lookups.corridor(lake, 2, 1)) == []
    assert values(lookups.get_case_file(lake, "HUB"), "account_id", "peer_rank") == [
        ("HUB", 1)
    ]
