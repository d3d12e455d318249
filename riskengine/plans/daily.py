"""The daily pipeline: ingest, clean, validate, publish, build gold, test and report.

Every stage is idempotent: it overwrites its output or skips completed work, so an interrupted run
can simply be restarted. Failed checks are recorded as warnings and do not stop the pipeline.
"""

import json
import logging
import time
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from riskengine.bronze.ingest import land_feed
from riskengine.parallel import run_concurrently
from riskengine.plans.audit import (
    FAILED,
    OK,
    SKIPPED,
    STEPS_TABLE,
    WARN,
    AuditLog,
    Step,
)
from riskengine.plans.observability import audit_report
from riskengine.plans.publish import find_latest_silver_folder, publish
from riskengine.plans.refresh import refresh_gold
from riskengine.quality import scans
from riskengine.silver.load import SilverLoad, silver_folders
from riskengine.silver.tables import ACCOUNTS, SILVER_SOURCES, STOCKS, TRANSFERS
from riskengine.silver.transactions import WatchLists
from riskengine.sources.feeds import DELIVERED_FEEDS, Feeds
from riskengine.sources.lakehouse import COMPRESSION, Lakehouse
from riskengine.sources.landing import DATE, DatedFolders, FileFormat
from riskengine.sources.scratch import ScratchScope

log = logging.getLogger(__name__)

FeedsByName = Feeds | Mapping[str, DataFrame]
StageResult = tuple[str, int]


def run_daily(
    feeds: FeedsByName,
    lake: Lakehouse,
    run_date: date,
    expected: scans.Expectations = scans.Expectations(),
) -> list[Step]:
    """Run all pipeline stages to load the feeds into the lakehouse, and return each stage's result."""
    return _DailyRun(feeds, lake, run_date, expected, AuditLog(lake, run_date)).run()


@dataclass
class _DailyRun:
    feeds: FeedsByName
    lake: Lakehouse
    run_date: date
    expected: scans.Expectations
    audit: AuditLog
    failed_checks: int = 0

    def run(self) -> list[Step]:
        stages = (
            self.bronze,
            self.silver,
            self.quality,
            self.publish,
            self.gold,
            self.tests,
            self.report,
        )
        return [self._audited(stage) for stage in stages]

    def _audited(self, stage: Callable[[], StageResult]) -> Step:
        """Run a stage and immediately write its result to the audit log, even if it raises."""
        start_time = time.monotonic()
        result = (FAILED, None)
        try:
            with ScratchScope(self.lake.spark):
                result = stage()
        finally:
            step = Step.ended(stage.__name__, *result, start_time)
            log.info("%s: %s, figure %s, %.1f s", *step)
            self.audit.record_steps("stage", [step])
        return step

    def bronze(self) -> StageResult:
        def ingest_feed(feed: str) -> tuple[bool, int]:
            new_dates = land_feed(self.feeds[feed], self._landing(feed))
            return bool(new_dates), self._landed(feed).count()

        has_new_data, row_counts = zip(*self._for_each(DELIVERED_FEEDS, ingest_feed))
        is_rerun = self.lake.exists(STEPS_TABLE) and not any(has_new_data)
        return SKIPPED if is_rerun else OK, sum(row_counts)

    def silver(self) -> StageResult:
        """Rebuild silver if bronze partitions differ from the checkpoint, which is updated only on success."""
        checkpoint_path = self.lake.home / "silver" / "_landings_loaded.json"
        landed_dates = {
            feed: self._landing(feed).complete_dates() for feed in DELIVERED_FEEDS
        }
        state = json.dumps(landed_dates, default=date.isoformat)
        if checkpoint_path.read_text() == state and all(
            find_latest_silver_folder(self.lake, t) for t in SILVER_SOURCES
        ):
            return self._silver_steps(SKIPPED, self._cleaned)

        if any(
            day > self.run_date for day in silver_folders(self.lake, TRANSFERS).dates()
        ):
            raise ValueError(
                f"silver dated after {self.run_date} would be published instead of this run's"
            )
        silver_loader = SilverLoad(self.lake, self.run_date, replace_tables=False)
        loaders = {
            TRANSFERS: partial(
                silver_loader.transactions, watched=WatchLists.read(self.feeds)
            ),
            ACCOUNTS: silver_loader.accounts,
            STOCKS: silver_loader.stocks,
        }
        result = self._silver_steps(
            OK, lambda table: loaders[table](self._landed(SILVER_SOURCES[table][0]))
        )
        checkpoint_path.write_text(state)
        return result

    def _silver_steps(
        self, status: str, load_table: Callable[[str], DataFrame]
    ) -> StageResult:
        def run_step(table: str) -> Step:
            start_time = time.monotonic()
            return Step.ended(table, status, load_table(table).count(), start_time)

        steps = self._for_each(SILVER_SOURCES, run_step)
        self.audit.record_steps("silver", steps)
        return status, sum(step.figure for step in steps)

    def quality(self) -> StageResult:
        expected_transfers, expected_prices, expected_tickers = self.expected
        results = run_concurrently(
            self.lake.spark,
            [
                partial(
                    scans.scan_transactions,
                    self._cleaned(TRANSFERS),
                    expected_transfers,
                ),
                partial(
                    scans.scan_stocks,
                    self._cleaned(STOCKS),
                    self.lake,
                    expected_prices,
                    expected_tickers,
                ),
            ],
        )
        self.audit.record_scans(results)
        return self._checked(sum(len(scan.failures) for scan in results))

    def publish(self) -> StageResult:
        return OK, sum(self._for_each(SILVER_SOURCES, partial(publish, self.lake)))

    def gold(self) -> StageResult:
        return OK, sum(step.figure for step in refresh_gold(self.audit))

    def tests(self) -> StageResult:
        results = scans.scan_gold(self.lake)
        self.audit.record_column_tests(results)
        return self._checked(sum(not result.passed for result in results))

    def report(self) -> StageResult:
        self.lake.replace("audit_report", audit_report(self.lake))
        return WARN if self.failed_checks else OK, self.failed_checks

    def _checked(self, failure_count: int) -> StageResult:
        self.failed_checks += failure_count
        return WARN if failure_count else OK, failure_count

    def _for_each(self, names: Iterable[str], action: Callable) -> list:
        return run_concurrently(
            self.lake.spark, [partial(action, name) for name in names]
        )

    def _landing(self, feed: str) -> DatedFolders:
        return DatedFolders(
            self.lake.home / "bronze" / feed, FileFormat("parquet", COMPRESSION)
        )

    def _landed(self, feed: str) -> DataFrame:
        return self._landing(feed).read(self.feeds[feed].schema).drop(DATE)

    def _cleaned(self, table: str) -> DataFrame:
        return self.lake.spark.read.parquet(
            find_latest_silver_folder(self.lake, table).uri
        )
