import os
import time
from functools import partial
from itertools import count
from pathlib import Path

import pytest

from riskengine.cli import discover_jobs
from riskengine.detection.transfers import Detector, detect
from riskengine.parallel import run_concurrently
from riskengine.silver import accounts, stocks
from riskengine.silver.tables import Silver
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.paths import SharedPath
from riskengine.sources.scratch import get_checkpoint_root
from riskengine.sources.upsert import MergedTable
from riskengine.streaming.deliveries import DeliveryStream
from riskengine.streaming.jobs import stream_anomaly_scoring, stream_silver_transactions
from riskengine.streaming.prices import LiveIndicators
from riskengine.streaming.structuring import LiveStructuringAlerts
from riskengine.streaming.transfers import LiveDailySummary, LiveQueue, LiveSilver
from tests.support.compare import assert_same_rows, run_crosscheck_sql, values
from tests.support.failures import stopping_in
from tests.support.rows import (
    account,
    at,
    day,
    create_feed_df,
    price,
    transfer,
    watch_lists,
    write_feed,
    write_feeds,
)


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Write each list of rows to an inbox file and restart the stream with one micro-batch per file."""
    file_ids = count()

    def run_stream(sink, *batches, feed="raw_transactions"):
        for rows in batches:
            write_feed(tmp_path / "inbox" / f"{next(file_ids)}.parquet", feed, rows)
        DeliveryStream(lake, feed, SharedPath(spark, str(tmp_path / "inbox")), 1).drain(
            sink
        )
        return sink.read()

    return run_stream


def test_upsert_keeps_latest_valid_record(spark, lake, deliver):
    silver = LiveSilver(lake, watch_lists(spark))
    stored_df = deliver(
        silver,
        [transfer(delivered_day=9, to_bank=9, is_laundering=2)],
        [transfer(delivered_day=3, to_bank=3), transfer(50, account="B")],
        [transfer(delivered_day=5, to_bank=5)],
        [transfer(delivered_day=4, to_bank=4)],
    )
    assert values(stored_df, "account", "to_bank") == [("A", 5), ("B", 2)]
    assert values(
        spark.read.parquet((lake.home / "quarantine" / silver.name).uri), "reason"
    ) == ["bad_label"]
    files_before = sorted(stored_df.inputFiles())
    assert sorted(deliver(silver).inputFiles()) == files_before


def test_rerun_ingests_only_new_deliveries(spark, lake, tmp_path):
    initial_rows = [transfer(1), transfer(2, amount_paid=0.0)]
    for folder, rows in (
        ("first", initial_rows),
        ("same", initial_rows),
        ("grown", [*initial_rows, transfer(30, 2)]),
    ):
        data_dir = write_feeds(tmp_path / folder, raw_transactions=rows)
        stored_df = stream_silver_transactions(spark, data_dir, lake)
    assert values(stored_df, "ts") == [at(1), at(30)]
    quarantine_dir = lake.home / "quarantine" / "live_transactions"
    assert quarantine_dir.names() == ["batch=0", "batch=1"]
    assert spark.read.parquet(quarantine_dir.uri).count() == 1


def test_all_streams_ingest_same_day_deliveries_and_backdated_files(spark, tmp_path):
    risky_transfer = partial(transfer, amount_paid=9000.0, payment_currency="Yen")
    afternoon = {"ingestion_timestamp": at(24 + 14)}
    nightly_delivery = {
        "raw_transactions": [risky_transfer(1)],
        "raw_stock_prices": [price(0, delivered_day=1)],
    }
    same_day_delivery = {
        "raw_transactions": [
            risky_transfer(1, is_laundering=1, **afternoon),
            risky_transfer(2, **afternoon),
        ],
        "raw_stock_prices": [price(0, 11.0, **afternoon), price(1, **afternoon)],
    }
    backfill = {
        "raw_transactions": [risky_transfer(3, 0)],
        "raw_stock_prices": [price(-1, 7.0, delivered_day=0)],
    }

    def write_dataset(name, *deliveries):
        rows_by_feed = {
            feed: [row for delivery in deliveries for row in delivery[feed]]
            for feed in nightly_delivery
        }
        return write_feeds(tmp_path / name, raw_accounts=[account()], **rows_by_feed)

    first_dir = write_dataset("first", nightly_delivery)
    second_dir = write_dataset("second", nightly_delivery, same_day_delivery)
    full_dir = write_dataset(
        "everything", nightly_delivery, same_day_delivery, backfill
    )

    def check_stream(name, job):
        lake = Lakehouse.temporary(spark)
        job(spark, first_dir, lake)
        [inbox] = Path(lake.home.uri.removeprefix("file:"), "inbox").iterdir()
        write_feed(inbox / "backfill.parquet", inbox.name, backfill[inbox.name])
        os.utime(inbox / "backfill.parquet", (time.time() - 30 * 86_400,) * 2)
        if name == "stream_anomaly_scoring":
            assert values(job(spark, second_dir, lake), "txn_time") == [
                at(1),
                at(2),
                at(3),
            ]
        else:
            assert_same_rows(
                job(spark, second_dir, lake), run_crosscheck_sql(name, full_dir)
            )

    streams = {
        name: job for name, job in discover_jobs().items() if name.startswith("stream_")
    }
    assert (
        len(
            run_concurrently(
                spark, [partial(check_stream, *stream) for stream in streams.items()]
            )
        )
        == 6
    )


def test_batch_reads_only_affected_partitions_and_cleans_up_checkpoints(
    lake, deliver, monkeypatch
):
    alerts = LiveStructuringAlerts(lake)
    indicators = LiveIndicators(lake)
    partitions_read = {}
    deliver(
        alerts, [transfer(24 * 7 * week + 90, amount_paid=9000.0) for week in range(4)]
    )
    indicators(
        create_feed_df(lake.spark, "raw_stock_prices", [price(i) for i in range(130)]),
        0,
    )
    checkpoints_before = get_checkpoint_root(lake.spark).names()
    original_read = MergedTable.read

    def spy_read(table, partitions=None):
        partitions_read.setdefault(table.settled.name, partitions)
        return original_read(table, partitions)

    monkeypatch.setattr(MergedTable, "read", spy_read)
    deliver(alerts, [transfer(24 * 7 * 3 + 91, amount_paid=9000.0)])
    assert get_checkpoint_root(lake.spark).names() == checkpoints_before
    indicators(create_feed_df(lake.spark, "raw_stock_prices", [price(130)]), 1)
    assert partitions_read["live_structuring_alerts_transfers_settled"] == [
        "2025-03-24"
    ]
    assert partitions_read["live_stocks_settled"] == ["2025-06-01", "2025-07-01"]
    assert lake["live_stocks_late"].count() == 1


def test_partially_written_batch_is_replayed_on_restart(spark, lake, deliver):
    summary = LiveDailySummary(LiveSilver(lake, watch_lists(spark)))
    deliver(summary, [transfer(1), transfer(25)])
    with stopping_in(
        Lakehouse, "replace", lambda _, table, *args: table == summary.name
    ):
        deliver(
            summary,
            [
                transfer(2, 30),
                transfer(3, 30, account="B"),
                transfer(1, 30, is_laundering=1),
            ],
        )
    columns = (
        "transaction_date",
        "total_transactions",
        "unique_senders",
        "laundering_count",
    )
    assert values(deliver(summary), *columns) == [(day(0), 3, 2, 1), (day(1), 1, 1, 0)]


def test_daily_summary_aggregates_each_sentinel_date_separately(spark, lake, deliver):
    sentinel_dates = ["0001/01/01", "1582/10/10", "9999/12/31"]
    batches = [
        [transfer(txn_timestamp=f"{day} {time}") for day in sentinel_dates]
        for time in ("08:00", "09:00")
    ]
    summary_df = deliver(
        LiveDailySummary(LiveSilver(lake, watch_lists(spark))), *batches
    )
    assert values(summary_df, "total_transactions") == [2, 2, 2]


def test_queue_adds_rescores_and_removes_accounts(spark, lake, deliver):
    accounts_df = accounts.clean(create_feed_df(spark, "raw_accounts", [account()]))
    queue = LiveQueue(LiveSilver(lake, watch_lists(spark)), accounts_df)

    def ingest_and_get_scores(*rows):
        return values(deliver(queue, list(rows)), "account_id", "priority_score")

    risky = {"payment_currency": "Yen"}
    assert ingest_and_get_scores(
        transfer(1, **risky), transfer(99, account=None, is_laundering=1, **risky)
    ) == [(None, 80)]
    assert ingest_and_get_scores(transfer(50, is_laundering=1, **risky)) == [
        ("A", 90),
        (None, 80),
    ]
    assert ingest_and_get_scores(
        transfer(50, 8, **risky), transfer(99, 8, account=None, is_laundering=1)
    ) == [("A", 70)]
    assert ingest_and_get_scores(transfer(1, 9)) == []


def test_late_transfer_merges_two_bursts_into_one_alert(lake, deliver):
    alerts = LiveStructuringAlerts(lake)

    def ingest_and_get_bursts(*hours):
        rows = [transfer(hour, amount_paid=9000.0) for hour in hours] + [
            transfer(26, amount_paid=10_000.0)
        ]
        return values(
            deliver(alerts, rows), "burst_start", "burst_end", "transfer_count"
        )

    assert ingest_and_get_bursts(0, 1, 1) == []
    assert ingest_and_get_bursts(2, 50, 51, 52, 76.5) == [
        (at(0), at(2), 3),
        (at(50), at(52), 3),
    ]
    assert ingest_and_get_bursts(26, 2) == [(at(0), at(52), 7)]
    assert ingest_and_get_bursts(*range(70, 500, 20)) == [(at(0), at(490), 30)]
    assert ingest_and_get_bursts(510, 660, 680) == [(at(0), at(510), 31)]
    assert ingest_and_get_bursts(700) == [(at(0), at(510), 31), (at(660), at(700), 3)]


def test_restated_price_updates_later_moving_averages_across_long_gaps(
    spark, lake, deliver
):
    batches = [
        [price(i * 5, 10.0 + i) for i in range(45)] + [price(0, ticker="quiet")],
        [
            price(180, 500.0, delivered_day=60),
            price(181, 1.0),
            price(185, 3.0, delivered_day=40),
        ],
    ]
    for batch in batches:
        streamed_df = deliver(LiveIndicators(lake), batch, feed="raw_stock_prices")
    assert_same_rows(
        streamed_df,
        stocks.clean(
            create_feed_df(spark, "raw_stock_prices", batches[0] + batches[1])
        ),
    )


def test_streaming_scores_match_batch_scores(spark, lake, awkward_dir):
    streamed_df = stream_anomaly_scoring(spark, awkward_dir, lake)
    assert Detector.is_stored(lake)
    batch_df = detect(Silver(spark, awkward_dir).stored_transactions).scored
    assert_same_rows(streamed_df, batch_df.select(streamed_df.columns))


def test_low_risk_transfers_on_new_day_do_not_trigger_rescoring(spark, lake, deliver):
    accounts_df = accounts.clean(create_feed_df(spark, "raw_accounts", [account()]))
    queue = LiveQueue(LiveSilver(lake, watch_lists(spark)), accounts_df)
    deliver(queue, [transfer(1, is_laundering=1, payment_currency="Yen")])
    files_before = sorted(queue.read().inputFiles())
    assert values(
        deliver(queue, [transfer(50, 3)]), "account_id", "priority_score"
    ) == [("A", 80)]
    assert sorted(queue.read().inputFiles()) == files_before
