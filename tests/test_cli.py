from datetime import UTC, date, datetime

import pytest

from riskengine import cli
from tests.support.rows import account, price, transfer, write_feeds

JOBS = cli.discover_jobs()


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda master: spark)


def test_list_prints_every_job_with_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_job_options_are_parsed_by_parameter_type():
    search_options = cli.parse_job_options(
        JOBS["alert_search_export"], ["text=123", "tier=HIGH", 'banks=["a=b"]']
    )
    assert search_options == {"text": "123", "tier": "HIGH", "banks": ["a=b"]}
    assert cli.parse_job_options(
        JOBS["medallion_full_run"], ["run_date=2025-03-03", "runs=1"]
    ) == {
        "run_date": date(2025, 3, 3),
        "runs": 1,
    }
    assert cli.parse_job_options(
        JOBS["source_freshness"], ["check_time=2025-03-03T06:00"]
    ) == {"check_time": datetime(2025, 3, 3, 6, tzinfo=UTC)}


@pytest.mark.parametrize(
    ("job", "complaint"),
    [("peak_hours", "no option 'colour'"), ("peak", "no job 'peak'")],
)
def test_unknown_job_or_option_exits_with_usage_error(
    sample_dir, capsys, job, complaint
):
    with pytest.raises(SystemExit):
        cli.main(["run", job, "--data", sample_dir, "--set", "colour=red"])
    assert complaint in capsys.readouterr().err


def test_run_saves_table_and_writes_parquet_output(spark, sample_dir, tmp_path):
    path_args = ["--home", str(tmp_path / "home"), "--output", str(tmp_path / "out")]
    assert (
        cli.main(["run", "fraud_rate_by_type", "--data", sample_dir, *path_args]) == 0
    )
    stored_df = spark.table("riskengine.fraud_rate_by_type")
    assert spark.read.parquet(str(tmp_path / "out")).count() == stored_df.count() > 0


def test_strict_daily_run_fails_only_on_unmet_expectations(tmp_path, capsys):
    data_dir = write_feeds(
        tmp_path / "feeds",
        raw_transactions=[transfer(is_laundering=1)],
        raw_accounts=[account()],
        raw_stock_prices=[price()],
    )
    lake_args = ["--home", str(tmp_path / "home"), "--namespace", "strict"]
    daily_args = [
        "daily",
        "--data",
        data_dir,
        *lake_args,
        "--strict",
        "--prices",
        "1",
        "--tickers",
        "1",
    ]
    assert cli.main([*daily_args, "--transfers", "1", "9"]) == 0
    assert cli.main([*daily_args, "--transfers", "2", "9"]) == cli.EXIT_CHECKS_FAILED
    assert cli.main(["report", *lake_args]) == 0
    assert "[row_count]" in capsys.readouterr().out
    assert cli.main(["lineage", "moving_averages", *lake_args]) == 0
    assert "upstream: raw_stock_prices silver_stocks" in capsys.readouterr().out


def test_quality_scan_returns_failure_exit_code_when_check_fails(tmp_path):
    data_dir = write_feeds(tmp_path, raw_transactions=[transfer()])
    scan_args = ["run", "quality_scan_transactions", "--data", data_dir]
    assert cli.main([*scan_args, "--set", "row_bounds=[1, 9]"]) == 0
    assert cli.main(scan_args) == cli.EXIT_CHECKS_FAILED
