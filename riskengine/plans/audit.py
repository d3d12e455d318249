"""Append-only audit log of what each run built and tested."""

import time
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from typing import NamedTuple
from uuid import uuid4

from riskengine.quality.checks import ScanResult
from riskengine.quality.scans import ColumnTestResult, to_check_rows
from riskengine.silver.load import today
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.scratch import create_small_df

STEPS_TABLE = "audit_steps"
TESTS_TABLE = "audit_tests"
_RUN_SCHEMA = "run_id string, run_date date, recorded_at timestamp"
STEPS_SCHEMA = f"{_RUN_SCHEMA}, kind string, name string, status string, figure bigint, seconds double"
TESTS_SCHEMA = (
    f"{_RUN_SCHEMA}, table_name string, test_name string, metric double, passed boolean"
)

OK = "OK"
SKIPPED = "SKIPPED"
WARN = "WARN"
FAILED = "FAILED"


class Step(NamedTuple):
    """The result of a table build or pipeline stage. `figure` is its row or failed-check count."""

    name: str
    status: str
    figure: int | None
    seconds: float

    @classmethod
    def ended(
        cls, name: str, status: str, count: int | None, start_time: float
    ) -> "Step":
        """Create a step with the time elapsed since `start_time`, a `time.monotonic` value."""
        return cls(name, status, count, round(time.monotonic() - start_time, 3))


@dataclass(frozen=True)
class AuditLog:
    """Records the step and check results of a single run."""

    lake: Lakehouse
    run_date: date = field(default_factory=today)
    run_id: str = field(default_factory=lambda: uuid4().hex)

    def record_steps(self, kind: str, steps: Iterable[Step]) -> None:
        self._append(STEPS_TABLE, STEPS_SCHEMA, [(kind, *step) for step in steps])

    def record_scans(self, scans: Iterable[ScanResult]) -> None:
        self._append(TESTS_TABLE, TESTS_SCHEMA, to_check_rows(scans=scans))

    def record_column_tests(self, tests: Iterable[ColumnTestResult]) -> None:
        self._append(TESTS_TABLE, TESTS_SCHEMA, to_check_rows(tests=tests))

    def _append(self, table: str, schema: str, rows: list[tuple]) -> None:
        run_metadata = (self.run_id, self.run_date, datetime.now(UTC))
        entries_df = create_small_df(
            self.lake.spark, [(*run_metadata, *row) for row in rows], schema
        )
        self.lake.append(table, entries_df.coalesce(1))
