"""Tests for bronze ingestion. The malformed lines in this file are synthetic."""

import csv
import io
from random import Random

import pytest

from riskengine.bronze import ingest, layouts
from riskengine.sources.landing import DatedFolders
from riskengine.sources.paths import SharedPath
from tests.support.compare import values
from tests.support.failures import stopping_in
from tests.support.rows import day, file_lines, create_feed_df, price
from tests.support.shuffles import get_query_plan

HEADER = "Bank Name,Bank ID"


@pytest.fixture
def land(spark, lake):
    def ingest_accounts(lines, targets=("one", "two")):
        target_dirs = [lake.home / target for target in targets]
        lines_df = create_feed_df(spark, "source_file_lines", lines)
        return ingest.ingest_csv(
            lines_df, layouts.ACCOUNTS, target_dirs, lake.home / "bad"
        )

    return ingest_accounts


def test_every_non_header_line_is_ingested_or_quarantined_with_a_reason(
    spark, lake, land
):
    lines = [
        HEADER,
        "ok,1",
        '"open,1',
        "short",
        "a,1,long",
        "",
        "a,1.5",
        f"a,{2**63}",
        HEADER,
    ]
    ingested_df = land(
        file_lines("f", "accounts", lines)
        + file_lines("g", "accounts", ["a,1"], first=2)
    )
    assert values(ingested_df, "file_name", "line_no") == [("f", 2)]
    assert values(
        spark.read.parquet((lake.home / "bad").uri), "file_name", "line_no", "reason"
    ) == [
        ("f", 3, "broken_quoting"),
        *(("f", line_no, "wrong_field_count") for line_no in (4, 5, 6)),
        *(("f", line_no, "bad_bank_id") for line_no in (7, 8, 9)),
        ("g", 2, "no_header"),
    ]


def test_arbitrary_text_round_trips_through_ingestion(land):
    rng = Random(2)
    fragments = [*" ,\"\\\t\n\r#;'é霧 ﻿", "null", "\\N", '""', "x" * 5000]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(400)]
    lines = [HEADER]
    for bank_id, text in enumerate(texts):
        csv.writer(buffer := io.StringIO()).writerow([text, bank_id])
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    ingested_df = land(file_lines("#f", "accounts", lines))
    assert values(ingested_df, "bank_id", "bank_name") == list(enumerate(texts))


def test_rows_are_written_as_csv_with_header_and_ingestion_metadata(tmp_path, land):
    land(file_lines("f", "accounts", [HEADER, "a,1"]))
    for target in ("one", "two"):
        [file] = (tmp_path / "lake" / target / f"date={day(0)}").glob("*.csv")
        [row] = csv.DictReader(file.read_text().splitlines())
        assert (row["bank_name"], row["data_source"], row["job_version"]) == (
            "a",
            "account_register",
            "v2.0",
        )
        assert row["ingestion_timestamp"]


def test_interrupted_ingestion_resumes_and_skips_completed_partitions(lake, land):
    lines = file_lines("f", "accounts", [HEADER, "a,1"], 0) + file_lines(
        "g", "accounts", [HEADER, "b,2"], 1
    )
    with stopping_in(
        SharedPath,
        "mark_complete",
        lambda path: path.uri.endswith(f"two/date={day(1)}"),
    ):
        land(lines)
    completed_partitions = [
        lake.home / f"one/date={day(1)}",
        lake.home / f"two/date={day(0)}",
    ]
    files_before = [partition.names() for partition in completed_partitions]

    assert (
        values(land(lines), "bank_name")
        == values(land(lines, ["two", "one"]), "bank_name")
        == ["a", "b"]
    )
    assert [partition.names() for partition in completed_partitions] == files_before


def test_empty_tickers_are_reported_and_job_fails_only_if_all_are_empty(spark, lake):
    def ingest_prices(lines):
        lines_df = create_feed_df(spark, "source_file_lines", lines)
        target_dir, quarantine_dir, report_dir = (
            lake.home / name for name in ("target", "bad", "silent")
        )
        return ingest.ingest_ticker_files(
            lines_df, [target_dir], quarantine_dir, report_dir
        )

    header_only = file_lines("MUTE.csv", "stocks", ["Date,Close"])
    with pytest.raises(ingest.EmptyDeliveryError):
        ingest_prices(header_only)
    ingested_df = ingest_prices(
        header_only + file_lines("LOUD.csv", "stocks", ["Close,Date", "2.5,today"], 1)
    )
    assert values(ingested_df, "ticker", "trade_date", "close_price") == [
        ("LOUD", "today", 2.5)
    ]
    assert values(spark.read.parquet((lake.home / "silent").uri), "ticker") == ["MUTE"]


@pytest.mark.parametrize(
    ("names", "chosen"),
    [
        (["z.csv", "stocks_raw.csv"], "stocks_raw.csv"),
        (["z.csv", "é 1/2*.csv", ""], "é 1/2*.csv"),
        ([""], ""),
    ],
)
def test_reads_only_current_file_from_latest_partition(spark, lake, names, chosen):
    prices = [
        price(delivered_day=1),
        *(price(delivered_day=2, file_name=name) for name in names),
    ]
    prices = create_feed_df(spark, "raw_stock_prices", prices)
    landing = DatedFolders(lake.home / "pulls")
    ingest.land_feed_by_file(prices, landing)
    latest_df = ingest.read_latest_landing_file(landing, prices.schema)
    assert values(latest_df, "landing_date", "file_name") == [(day(2), chosen)]
    assert len(latest_df.inputFiles()) == 1


@pytest.mark.parametrize(
    ("day_of_row", "is_shuffled"), [("id div 100", False), ("id % 8", True)]
)
def test_feed_is_shuffled_only_if_not_clustered_by_date(
    spark, lake, monkeypatch, day_of_row, is_shuffled
):
    timestamp_expr = f"timestamp_seconds(({day_of_row}) * 86400) AS ingestion_timestamp"
    df = spark.range(800, numPartitions=8).selectExpr("id", timestamp_expr)
    landing = DatedFolders(lake.home / "landed")
    plans = []
    original_write = DatedFolders._write

    def spy_write(folders, dated_df, *subfolders):
        plans.append(get_query_plan(dated_df))
        original_write(folders, dated_df, *subfolders)

    monkeypatch.setattr(DatedFolders, "_write", spy_write)
    assert len(ingest.land_feed(df, landing)) == landing.root.data_files()[0] == 8
    assert ["Exchange" in plan for plan in plans] == [is_shuffled]
    assert values(landing.read(df.schema), "id") == list(range(800))
