"""Full silver loads with quarantine, data quality checks, audit columns and row count verification."""

import logging
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from riskengine import policy
from riskengine.functions.numbers import is_positive_amount
from riskengine.parallel import run_concurrently
from riskengine.quality.checks import enforcing, verify_row_count
from riskengine.silver import accounts, balances, stocks, transactions
from riskengine.silver.tables import BALANCES, SILVER_SOURCES
from riskengine.silver.transactions import WatchLists
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.landing import DatedFolders
from riskengine.sources.scratch import write_and_reread

log = logging.getLogger(__name__)

AUDIT_COLUMNS = ("silver_processed_at", "job_version")


def today() -> date:
    return datetime.now(UTC).date()


def with_audit_columns(df: DataFrame) -> DataFrame:
    """Add the processing timestamp and job version as audit columns."""
    return df.withColumns(
        dict(zip(AUDIT_COLUMNS, map(F.lit, (datetime.now(UTC), policy.JOB_VERSION))))
    )


def silver_folders(lake: Lakehouse, table: str) -> DatedFolders:
    """Return the dated folders where each run stages a table's output for publishing."""
    return DatedFolders(lake.home / "silver" / table)


@dataclass(frozen=True)
class SilverLoad:
    """Load silver tables for one run. Each load writes the run date's folder and returns the stored rows.

    If `replace_tables` is false, the tables are not updated until these folders are published.
    Data quality violations in accounts and prices are only logged, unless `fail_fast` is set.
    """

    lake: Lakehouse
    run_date: date = field(default_factory=today)
    replace_tables: bool = True
    fail_fast: bool = False

    def transactions(self, raw_df: DataFrame, watched: WatchLists) -> DataFrame:
        cleaned_df = transactions.clean(raw_df, watched)
        checks = transactions.rejection_conditions(F.col("ts"))
        return self._load(
            "silver_transactions",
            cleaned_df,
            checks,
            transactions.rejected(raw_df),
            strict=True,
        )

    def accounts(self, raw_df: DataFrame) -> DataFrame:
        return self._load("silver_accounts", accounts.clean(raw_df), accounts.faults())

    def stocks(self, raw_df: DataFrame) -> DataFrame:
        stored_df = self._load(
            "silver_stocks",
            stocks.clean(raw_df),
            stocks.faults(),
            stocks.rejected(raw_df),
        )
        report_path = self.lake.home / "reports" / "tickers_present"
        ticker_counts_df = write_and_reread(
            stored_df.groupBy("ticker").count(), report_path
        )
        log.info(
            "silver_stocks: %d tickers, listed in %s",
            ticker_counts_df.count(),
            report_path,
        )
        return stored_df

    def _load(
        self,
        table: str,
        df: DataFrame,
        checks: dict[str, Column],
        rejected_df: DataFrame | None = None,
        strict: bool = False,
    ) -> DataFrame:
        actions = [
            partial(
                self._write,
                table,
                with_audit_columns(df),
                checks,
                strict or self.fail_fast,
            )
        ]
        if rejected_df is not None:
            quarantine = DatedFolders(self.lake.home / "quarantine" / table)
            actions.append(
                partial(write_and_reread, rejected_df, quarantine.folder(self.run_date))
            )
        return run_concurrently(self.lake.spark, actions)[0]

    def _write(
        self, table: str, df: DataFrame, checks: dict[str, Column], strict: bool
    ) -> DataFrame:
        """Clean, validate, count and write in a single pass. The table is copied from the output folder."""
        enforced_checks, warning_checks = (checks, {}) if strict else ({}, checks)
        observation = Observation()
        metrics = [
            F.count_if(warning_checks[name]).alias(name) for name in warning_checks
        ]
        with enforcing(df, enforced_checks) as validated_df:
            validated_df = validated_df.observe(
                observation, F.count("*").alias("rows"), *metrics
            )
            stored_df = silver_folders(self.lake, table).replace(
                self.run_date, validated_df
            )
        has_violations = any(observation.get[name] for name in warning_checks)
        log.log(
            logging.WARNING if has_violations else logging.INFO,
            "%s: %s",
            table,
            observation.get,
        )
        if self.replace_tables:
            stored_df = self.lake.replace(
                table, stored_df, built_from=SILVER_SOURCES[table]
            )
        verify_row_count(table, stored_df, observation.get["rows"])
        return stored_df


def load_balances(lake: Lakehouse, raw_df: DataFrame) -> DataFrame:
    """Overwrite the silver mobile-money table and log how many invalid and duplicate rows were dropped."""
    stored_df = lake.replace(
        BALANCES,
        with_audit_columns(balances.clean(raw_df)),
        built_from=["mobile_transactions"],
    )
    raw_count, valid_count = raw_df.agg(
        F.count("*"), F.count_if(is_positive_amount(F.col("amount")))
    ).first()
    log.info(
        "balance_silver: dropped %d rows for their amount and %d as repeats",
        raw_count - valid_count,
        valid_count - stored_df.count(),
    )
    return stored_df
