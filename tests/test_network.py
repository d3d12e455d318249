from random import Random

import pytest

from riskengine.network.layering import layering_chains
from riskengine.network.round_trips import round_trip_accounts
from tests.support.compare import assert_same_rows, run_crosscheck_sql, values
from tests.support.rows import at, silver_transfers, transfer, write_feeds


def make_transfer_edge(
    sender: str,
    receiver: str,
    hours: float,
    from_currency: str = "Yen",
    to_currency: str = "Euro",
) -> dict:
    return transfer(
        hours,
        account=sender,
        account_1=receiver,
        amount_paid=float(sum(map(ord, receiver))),
        payment_currency=from_currency,
        receiving_currency=to_currency,
    )


def make_cycle_transfers(prefix: str, *hours: float) -> list[dict]:
    return [
        make_transfer_edge(f"{prefix}{n}", f"{prefix}{(n + 1) % len(hours)}", hour)
        for n, hour in enumerate(hours)
    ]


def test_round_trip_requires_at_most_five_strictly_ordered_hops_within_a_week(spark):
    rows = [
        *make_cycle_transfers("week", 0, 168),
        *make_cycle_transfers("late", 0, 168.5),
        *make_cycle_transfers("simultaneous", 5, 5),
        *make_cycle_transfers("five", 1, 2, 3, 4, 5),
        *make_cycle_transfers("six", 1, 2, 3, 4, 5, 6),
        *make_cycle_transfers("unordered", 1, 3, 2, 4),
        *make_cycle_transfers("self", 1),
    ]
    assert values(round_trip_accounts(silver_transfers(spark, rows))) == [
        ("five0", 5, at(1), at(5)),
        ("week0", 2, at(0), at(168)),
    ]


@pytest.mark.parametrize(("accounts", "transfers"), [(12, 150), (120, 900)])
def test_round_trips_with_hubs_match_brute_force_enumeration(
    spark, tmp_path, accounts, transfers
):
    rng = Random(accounts)
    account_ids = [f"N{i}" for i in range(accounts)]
    account_ids += ["HUB"] * (accounts // 3) + ["HUB2"] * (accounts // 6)
    rows = [
        make_transfer_edge(*rng.choices(account_ids, k=2), 12 * rng.randrange(200))
        for _ in range(transfers)
    ]
    expected = run_crosscheck_sql(
        "round_trip_accounts", write_feeds(tmp_path, raw_transactions=rows)
    )
    assert len(set(values(expected, "fewest_hops"))) > 1
    assert_same_rows(round_trip_accounts(silver_transfers(spark, rows)), expected)


def test_chain_links_transfers_within_72_hours_in_received_currency(spark):
    rows = [
        make_transfer_edge("Y", "B", 10),
        make_transfer_edge("X", "B", 10),
        make_transfer_edge("A", "B", 11),
        make_transfer_edge("B", "at once", 10, "Euro", "Yen"),
        make_transfer_edge("B", "last minute", 82, "Euro", "Yen"),
        make_transfer_edge("B", "only A", 83, "Euro", "Yen"),
        make_transfer_edge("B", "too late", 83.5, "Euro", "Yen"),
        make_transfer_edge("B", "other currency", 12, "Yen", "Euro"),
    ]
    chains_df = layering_chains(silver_transfers(spark, rows))
    assert values(chains_df, "account_1", "chain_length", "origin_account") == [
        ("last minute", 2, "X"),
        ("only A", 2, "A"),
    ]


def test_chain_traversal_has_no_depth_limit(spark):
    forward = ("A", "B", "Yen", "Euro")
    reverse = ("B", "A", "Euro", "Yen")
    rows = [
        make_transfer_edge(*edge[:2], 70 * step, *edge[2:])
        for step, edge in enumerate([forward, reverse] * 500)
    ]
    chains_df = layering_chains(silver_transfers(spark, rows))
    expected = [(at(70 * step), step + 1, at(0)) for step in range(1, 1000)]
    assert values(chains_df, "ts", "chain_length", "origin_ts") == expected


def test_chains_with_hub_across_partitions_match_brute_force_enumeration(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(8)
    account_ids = [f"N{i}" for i in range(20)] + ["HUB"] * 10
    rows = [
        make_transfer_edge(
            *rng.choices(account_ids, k=2),
            6 * rng.randrange(150),
            *rng.sample(["A", "B", "C"], 2),
        )
        for _ in range(1000)
    ]
    expected = run_crosscheck_sql(
        "layering_chains", write_feeds(tmp_path, raw_transactions=rows)
    )
    assert max(values(expected, "chain_length")) > 10
    assert_same_rows(layering_chains(silver_transfers(session, rows)), expected)
