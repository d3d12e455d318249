"""Declarative data quality checks, evaluated in a single pass per table and reported in full."""

import logging
import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskengine.functions.labels import first_match
from riskengine.sources.scratch import create_small_df

log = logging.getLogger(__name__)

_GATE_MESSAGE = "stopped by a row with "


class QualityError(Exception):
    """Raised when data fails a blocking quality check."""


class Check(NamedTuple):
    """An aggregate metric and the predicate it must satisfy. A null metric always fails."""

    name: str
    metric: Column
    accepts: Callable[[float], bool]


class CheckResult(NamedTuple):
    check_name: str
    metric: float | None
    passed: bool


@dataclass(frozen=True)
class ScanResult:
    """The check results for one table."""

    table: str
    outcomes: list[CheckResult]

    @property
    def failures(self) -> list[CheckResult]:
        return [result for result in self.outcomes if not result.passed]

    @property
    def passed(self) -> bool:
        return not self.failures

    def report(self, spark: SparkSession) -> DataFrame:
        """Log the overall pass/fail status and return one row per check."""
        if self.passed:
            log.info("%s passed all %d checks", self.table, len(self.outcomes))
        else:
            log.warning(
                "%s failed %s",
                self.table,
                ", ".join(name for name, _, _ in self.failures),
            )
        return create_small_df(
            spark, self.outcomes, "check_name string, metric double, passed boolean"
        )


def expect_no_rows(name: str, condition: Column) -> Check:
    return Check(name, F.count_if(condition), operator.not_)


def expect_not_null(name: str, column: str) -> Check:
    return expect_no_rows(name, F.col(column).isNull())


def expect_accepted_values(name: str, column: str, accepted_values: Iterable) -> Check:
    return expect_no_rows(name, ~F.col(column).isin(*accepted_values))


def expect_unique(name: str) -> Check:
    """Build a check that counts duplicate keys. Run it on the output of `groupBy(key).count()`."""
    return expect_no_rows(name, F.col("count") > 1)


def measure(rows: DataFrame, checks: Sequence[Check]) -> list[CheckResult]:
    metrics = rows.agg(*(check.metric.cast("double") for check in checks)).first()
    return [
        CheckResult(check.name, value, value is not None and check.accepts(value))
        for check, value in zip(checks, metrics)
    ]


@contextmanager
def enforcing(rows: DataFrame, faults: Mapping[str, Column]) -> Iterator[DataFrame]:
    """Yield `rows` with inline validation against `faults`, avoiding an extra scan.

    The first invalid row aborts the action in the block before it commits and raises `QualityError`.
    """
    violation = first_match((condition, name) for name, condition in faults.items())
    error_expr = F.raise_error(F.concat(F.lit(_GATE_MESSAGE), violation))
    try:
        yield (
            rows.filter(F.when(violation.isNull(), True).otherwise(error_expr))
            if faults
            else rows
        )
    except (PySparkException, Py4JJavaError) as error:
        if gate_match := re.search(rf"{_GATE_MESSAGE}\w+", str(error)):
            raise QualityError(gate_match.group()) from error
        raise


def verify_row_count(
    table_name: str, stored_df: DataFrame, expected_count: int
) -> None:
    """Read back a written table and raise `QualityError` on a row count mismatch."""
    if (actual_count := stored_df.count()) != expected_count:
        raise QualityError(
            f"{table_name} holds {actual_count} rows instead of {expected_count}"
        )
