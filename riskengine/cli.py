"""Command-line interface: run the daily pipeline or a job, or print the audit report or table lineage."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame

from riskengine.plans.audit import WARN
from riskengine.plans.daily import run_daily
from riskengine.plans.lineage import downstream, upstream
from riskengine.plans.observability import audit_report
from riskengine.quality.scans import Expectations
from riskengine.session import start_session
from riskengine.silver.load import today
from riskengine.sources.feeds import Feeds
from riskengine.sources.lakehouse import Lakehouse

PACKAGES = (
    "bronze",
    "silver",
    "gold",
    "quality",
    "plans",
    "detection",
    "investigation",
    "reports",
    "network",
    "streaming",
)

EXIT_CHECKS_FAILED = 3


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's `jobs` module, keyed by name."""
    modules = [import_module(f"riskengine.{package}.jobs") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def _job_named(name: str) -> Callable[..., DataFrame]:
    if name not in discover_jobs():
        raise argparse.ArgumentTypeError(
            f"there is no job {name!r}; see `riskengine list`"
        )
    return discover_jobs()[name]


def parse_job_options(job: Callable, settings: Sequence[str]) -> dict:
    """Parse `name=value` settings using the job's type hints: as strings, ISO dates/datetimes or JSON."""
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    parameters.pop("lake", None)
    options = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it takes {list(parameters)}"
            )
        annotation = parameters[name].annotation
        if annotation in (str, str | None):
            options[name] = raw_value
        elif datetime in get_args(annotation):
            timestamp = datetime.fromisoformat(raw_value)
            options[name] = (
                timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
            )
        elif date in get_args(annotation):
            options[name] = date.fromisoformat(raw_value)
        else:
            options[name] = json.loads(raw_value)
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskengine", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    daily = subparsers.add_parser("daily", help="run the daily flow")
    run = subparsers.add_parser("run", help="run one job")
    report = subparsers.add_parser(
        "report", help="print the audit report over all past runs"
    )
    lineage = subparsers.add_parser(
        "lineage", help="list what lies upstream and downstream of a table"
    )
    lineage.add_argument("table", help="a stored table or a feed")
    for command in (daily, run):
        command.add_argument("--data", required=True, help="folder of the raw feeds")
    for command in (daily, run, report, lineage):
        command.add_argument(
            "--home", required=command is not run, help="folder of the lakehouse"
        )
        command.add_argument(
            "--namespace", default="riskengine", help="namespace of its tables"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
    daily.add_argument("--run-date", type=date.fromisoformat, default=today())
    defaults = Expectations()
    daily.add_argument(
        "--transfers",
        type=int,
        nargs=2,
        default=defaults.transfers,
        help="range expected",
    )
    daily.add_argument(
        "--prices", type=int, default=defaults.prices, help="price rows expected"
    )
    daily.add_argument(
        "--tickers", type=int, default=defaults.tickers, help="tickers expected"
    )
    daily.add_argument(
        "--strict",
        action="store_true",
        help=f"exit with {EXIT_CHECKS_FAILED} if any check failed",
    )
    run.add_argument("job", type=_job_named, help="a name from `list`")
    run.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="job option"
    )
    run.add_argument("--output", help="new folder for the whole result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    if args.command == "run":
        try:
            options = parse_job_options(args.job, args.set)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskengine").setLevel(logging.INFO)
    spark = start_session(args.master)
    lake = Lakehouse(spark, args.home, args.namespace) if args.home else None
    if args.command == "daily":
        expectations = Expectations(tuple(args.transfers), args.prices, args.tickers)
        steps = run_daily(Feeds(spark, args.data), lake, args.run_date, expectations)
        for step in steps:
            print(
                f"{step.name:10}{step.status:9}{step.figure:>14,}{step.seconds:9.1f} s"
            )
        return EXIT_CHECKS_FAILED if args.strict and steps[-1].status == WARN else 0
    if args.command == "report":
        audit_report(lake).orderBy("kind", "name").show(1000, truncate=60)
        return 0
    if args.command == "lineage":
        print("upstream:", *upstream(lake, args.table))
        print("downstream:", *downstream(lake, args.table))
        return 0
    if "lake" in inspect.signature(args.job).parameters:
        options["lake"] = lake
    result = args.job(spark, args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
    has_failed_checks = (
        "passed" in result.columns and not result.filter("NOT passed").isEmpty()
    )
    return EXIT_CHECKS_FAILED if has_failed_checks else 0
