import logging
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from riskengine.quality.checks import QualityError
from riskengine.silver import accounts, balances, stocks, transactions
from riskengine.silver.load import SilverLoad, load_balances, silver_folders
from riskengine.silver.merge import DeliveryMerge
from riskengine.sources.lakehouse import Lakehouse
from tests.support.compare import values
from tests.support.failures import stopping_in, stopping_in_swap
from tests.support.rows import (
    account,
    day,
    create_feed_df,
    mobile_transaction,
    price,
    silver_transfers,
    transfer,
    watch_lists,
)


def test_flags_require_amounts_strictly_above_thresholds(spark):
    cases = [
        ("ACH", 50_000.0, False, False),
        ("ACH", 50_000.01, False, True),
        ("Wire", 100_000.0, False, True),
        ("Wire", 100_000.01, True, True),
        ("wire", 150_000.0, False, False),
        (None, 1.0, False, False),
        (None, 160_000.0, None, False),
    ]
    rows = [transfer(payment_format=case[0], amount_paid=case[1]) for case in cases]
    columns = ("payment_format", "amount_paid", "is_high_value_wire", "risk_flag")
    assert values(silver_transfers(spark, rows), *columns) == cases


def test_large_cross_bank_wire_is_labelled_when_two_signals_match(spark):
    cases = [
        ({"amount_paid": 2_000_000.0}, 1),
        ({"amount_paid": 300_000.5, "from_bank": 7}, 1),
        ({"amount_paid": 300_500.0, "from_bank": 7, "account": "W"}, 1),
        ({"amount_paid": 300_001.0, "from_bank": 7}, None),
        ({"amount_paid": 200_000.0, "from_bank": 7}, None),
        ({"amount_paid": 2_000_000.0, "to_bank": 1}, None),
        ({"amount_paid": 2_000_000.0, "to_bank": None}, None),
        ({"amount_paid": 2_000_000.0, "account": None}, None),
    ]
    wire_fields = {"payment_format": "Wire", "is_laundering": None}
    rows = [
        transfer(hour, **wire_fields, **overrides)
        for hour, (overrides, _) in enumerate(cases)
    ]
    cleaned_df = transactions.clean(
        create_feed_df(spark, "raw_transactions", rows),
        watch_lists(spark, [7], ["W", "W"]),
    )
    assert [label for _, label in values(cleaned_df, "ts", "is_laundering")] == [
        label for _, label in cases
    ]


def test_deduplication_keeps_latest_valid_record_and_breaks_ties_by_smallest_value(
    spark,
):
    duplicates = [
        transfer(delivered_day=1, account=None, account_1="a first"),
        transfer(delivered_day=2, account=None, account_1=None),
        transfer(delivered_day=2, account=None, account_1="corrected"),
        transfer(delivered_day=2, account=None, account_1="other"),
        transfer(
            delivered_day=3, account=None, account_1="a bad label", is_laundering=2
        ),
    ]
    assert values(silver_transfers(spark, duplicates), "account_1") == ["corrected"]


def test_account_cleaning_trims_only_spaces_and_encodes_entity_type_from_name(spark):
    names = [
        " Partnership Corporation ",
        "\tA Partnership",
        "sole proprietorship",
        "  ",
        None,
    ]
    raw_df = create_feed_df(
        spark,
        "raw_accounts",
        [account(str(n), entity_name=name) for n, name in enumerate(names)],
    )
    assert values(
        accounts.clean(raw_df), "account_number", "entity_name", "entity_type_encoded"
    ) == [
        ("0", "Partnership Corporation", 0),
        ("1", "\tA Partnership", 1),
        ("2", "sole proprietorship", -1),
        ("3", "", -1),
        ("4", None, -1),
    ]


def test_missing_close_counts_toward_window_size_but_not_moving_average(spark):
    close_prices = [1.0001, 1.0002, None, *[float("nan")] * 6, 4.0]
    cleaned_df = stocks.clean(
        create_feed_df(
            spark,
            "raw_stock_prices",
            [price(*entry) for entry in enumerate(close_prices)],
        )
    )
    series = [
        row[1:]
        for row in values(cleaned_df, "trade_date", "price_change", "moving_avg_7d")
    ]
    assert series[:3] == [(None, 1.0001), (0.0001, 1.0002), (None, 1.0002)]
    assert series[-2:] == [(None, None), (None, 4.0)]


def test_balance_discrepancy_ignores_floating_point_error(spark):
    rows = [
        mobile_transaction(
            step=-1, old_balance_orig=0.3, amount=0.1, new_balance_orig=0.2
        ),
        mobile_transaction(step=24, new_balance_orig=90.01),
        mobile_transaction(step=25, new_balance_orig=None),
    ]
    cleaned_df = balances.clean(create_feed_df(spark, "mobile_transactions", rows))
    columns = (
        "day_of_simulation",
        "hour_of_simulation",
        "balance_gap",
        "is_balance_discrepancy",
    )
    assert values(cleaned_df, *columns) == [
        (-1, 23, 0, False),
        (1, 0, -0.01, True),
        (1, 1, None, None),
    ]


def test_load_adds_audit_columns_quarantines_invalid_rows_and_overwrites_on_rerun(
    spark, lake
):
    loader = SilverLoad(lake, day(9))
    invalid_rows = [
        transfer(amount_paid=0.0),
        transfer(txn_timestamp="soon"),
        transfer(is_laundering=2),
    ]
    loader.transactions(
        create_feed_df(
            spark, "raw_transactions", [transfer(1), transfer(2), *invalid_rows]
        ),
        watch_lists(spark),
    )
    loader.transactions(
        create_feed_df(spark, "raw_transactions", [transfer(3), *invalid_rows]),
        watch_lists(spark),
    )

    partition_df = spark.read.parquet(
        silver_folders(lake, "silver_transactions").folder(day(9)).uri
    )
    assert values(partition_df) == values(lake["silver_transactions"])
    assert values(partition_df.dropna(subset="silver_processed_at"), "job_version") == [
        "v2.0"
    ]
    quarantined_df = spark.read.parquet(
        (lake.home / "quarantine" / "silver_transactions").uri
    )
    assert values(quarantined_df, "reason") == [
        "bad_amount",
        "bad_label",
        "bad_timestamp",
    ]


def test_quality_gate_rejects_invalid_output_and_preserves_previous_load(spark, lake):
    loader = SilverLoad(lake, day(9))
    raw_df = create_feed_df(spark, "raw_transactions", [transfer()])
    loader.transactions(raw_df, watch_lists(spark))
    invalid_df = silver_transfers(spark, [transfer()]).withColumn(
        "amount_paid", -F.col("amount_paid")
    )
    with (
        patch.object(transactions, "clean", return_value=invalid_df),
        pytest.raises(QualityError, match="bad_amount"),
    ):
        loader.transactions(raw_df, watch_lists(spark))
    partitions_df = spark.read.parquet(
        silver_folders(lake, "silver_transactions").root.uri
    )
    assert (
        values(partitions_df, "amount_paid")
        == values(lake["silver_transactions"], "amount_paid")
        == [100]
    )


def test_invalid_accounts_are_logged_and_raise_only_with_fail_fast(spark, lake, caplog):
    raw_df = create_feed_df(spark, "raw_accounts", [account(None)])
    assert SilverLoad(lake).accounts(raw_df).count() == 1
    assert "'null_account': 1" in caplog.text
    with pytest.raises(QualityError):
        SilverLoad(lake, fail_fast=True).accounts(raw_df)


def test_balance_load_logs_invalid_and_duplicate_row_counts(spark, lake, caplog):
    caplog.set_level(logging.INFO, "riskengine")
    load_balances(
        lake,
        create_feed_df(
            spark,
            "mobile_transactions",
            [mobile_transaction()] * 3 + [mobile_transaction(amount=0.0)],
        ),
    )
    assert "dropped 1 rows for their amount and 2 as repeats" in caplog.text


@pytest.mark.parametrize(
    "stopping",
    [
        partial(stopping_in, Lakehouse, "replace_partitions"),
        stopping_in_swap,
        partial(stopping_in, Lakehouse, "append"),
    ],
    ids=["before any write", "in the swap", "before the ledger"],
)
def test_merge_recovers_from_interruption_and_is_idempotent(spark, lake, stopping):
    first_batch = [
        transfer(1, account="kept"),
        transfer(2, account="resent"),
        transfer(3, account="badly resent"),
    ]
    second_batch = [
        transfer(2, 5, account="resent", to_bank=9),
        transfer(3, 5, account="badly resent", is_laundering=2),
        transfer(4, 5, account="late"),
        transfer(30, 5, account="new"),
    ]
    table = DeliveryMerge(lake, watch_lists(spark))
    all_batches_df = create_feed_df(
        spark, "raw_transactions", first_batch + second_batch
    )
    table.merge(create_feed_df(spark, "raw_transactions", first_batch))
    with stopping():
        table.merge(all_batches_df)

    assert table.merge(all_batches_df) == ["2025-03-03", "2025-03-04"]
    assert table.merge(all_batches_df) == []
    assert values(table.read(), "account", "to_bank", "merge_action") == [
        ("badly resent", 2, "kept"),
        ("kept", 2, "kept"),
        ("late", 2, "inserted"),
        ("new", 2, "inserted"),
        ("resent", 9, "updated"),
    ]
