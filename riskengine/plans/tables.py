"""Registry of the tables that jobs depend on: silver, gold, scores, findings and check results."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskengine.detection.transfers import scored_transactions
from riskengine.gold import wallets
from riskengine.investigation.findings import FINDINGS_TABLE, store_findings
from riskengine.parallel import run_concurrently
from riskengine.plans.refresh import GOLD_MODELS
from riskengine.quality import scans
from riskengine.silver import accounts, balances, stocks, transactions
from riskengine.silver.load import with_audit_columns
from riskengine.silver.tables import (
    ACCOUNTS,
    BALANCES,
    SILVER_SOURCES,
    STOCKS,
    TRANSFERS,
)
from riskengine.sources.feeds import SCHEMAS, Feeds
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.scratch import ScratchScope, materialize

QUEUE = "investigation_queue"
SCORES = "scored_transactions"
CHECKS = "check_results"


class TableSpec(NamedTuple):
    """A table definition whose `build` function takes the `sources` in order.

    `rereads` means that `build` scans the first source multiple times. `writes` means that `build`
    also receives the lakehouse and does its own write, because it updates only part of the table.
    """

    build: Callable[..., DataFrame]
    sources: tuple[str, ...]
    rereads: bool = False
    writes: bool = False


def _clean_transfers(raw: DataFrame, *watched: DataFrame) -> DataFrame:
    return transactions.clean(raw, transactions.WatchLists(*watched))


def _silver_table_spec(
    clean: Callable[..., DataFrame], feeds: tuple[str, ...]
) -> TableSpec:
    return TableSpec(lambda *raw: with_audit_columns(clean(*raw)), feeds)


TABLE_SPECS = {
    TRANSFERS: _silver_table_spec(_clean_transfers, SILVER_SOURCES[TRANSFERS]),
    ACCOUNTS: _silver_table_spec(accounts.clean, SILVER_SOURCES[ACCOUNTS]),
    STOCKS: _silver_table_spec(stocks.clean, SILVER_SOURCES[STOCKS]),
    BALANCES: _silver_table_spec(balances.clean, ("mobile_transactions",)),
    **{
        name: TableSpec(*model, name == "flagged_account_transactions")
        for name, model in GOLD_MODELS.items()
    },
    "balance_discrepancy_summary": TableSpec(wallets.discrepancies, (BALANCES,)),
    "balance_high_risk_accounts": TableSpec(wallets.repeat_offenders, (BALANCES,)),
    SCORES: TableSpec(scored_transactions, (TRANSFERS, QUEUE), rereads=True),
    FINDINGS_TABLE: TableSpec(
        store_findings, ("assessor_replies", SCORES, STOCKS), writes=True
    ),
    CHECKS: TableSpec(
        scans.check_results, (TRANSFERS, STOCKS, *scans.REQUIRED_COLUMNS)
    ),
}


class Tables:
    """Resolves tables by name, reading them from `lake` after building any missing or outdated ones.

    A table is outdated once one of its source tables has been written again. New feed rows do not
    invalidate it, as they are ingested by the load jobs. Without a `lake`, each table is a lazy
    query plan over the feeds, so only the parts that are used get computed.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
    ):
        self.spark = spark
        self.lake = lake
        self.feeds = Feeds(spark, data_dir)
        self._in_scratch: dict[str, DataFrame] = {}

    @classmethod
    def storing(
        cls, spark: SparkSession, data_dir: str, lake: Lakehouse | None
    ) -> "Tables":
        """Create an instance that always persists tables, in a temporary lakehouse if none is given."""
        return cls(spark, data_dir, lake or Lakehouse.temporary(spark))

    def __getitem__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.feeds[name]
        if self.lake:
            self.update(name)
            return self.lake[name]
        if name in self._in_scratch:
            return self._in_scratch[name]
        spec = TABLE_SPECS[name]
        return self.rebuild(name) if spec.writes else spec.build(*self._sources(spec))

    def stored(self, name: str) -> DataFrame:
        """Return the materialized table, for jobs that scan it more than once."""
        if not self.lake and name not in self._in_scratch:
            self._in_scratch[name] = materialize(self[name])
        return self[name]

    def update(self, *names: str) -> None:
        """Rebuild these tables and their upstream tables if missing or outdated, reusing their last settings."""
        if sources := {
            source
            for name in names
            for source in TABLE_SPECS[name].sources
            if source in TABLE_SPECS
        }:
            self.update(*sorted(sources))
        outdated = {
            name: self.lake.record(name).settings
            for name in names
            if not self.is_current(name)
        }
        run_concurrently(
            self.spark,
            [
                partial(self.rebuild, name, **settings)
                for name, settings in outdated.items()
            ],
        )

    def is_current(self, name: str, **settings) -> bool:
        """Return whether the table is in the lakehouse, up to date and built with these settings."""
        metadata = self.lake.record(name)
        sources_unchanged = metadata.built_from == self.lake.revisions(
            metadata.built_from
        )
        return (
            metadata.revision > 0
            and sources_unchanged
            and settings.items() <= metadata.settings.items()
        )

    def rebuild(
        self, name: str, spec: TableSpec | None = None, **settings
    ) -> DataFrame:
        """Rebuild the table in the lakehouse, or in a temporary one, and return the stored result."""
        lake, spec = (
            self.lake or Lakehouse.temporary(self.spark),
            spec or TABLE_SPECS[name],
        )
        if self.lake:
            self.update(*(source for source in spec.sources if source in TABLE_SPECS))
        source_dfs = self._sources(spec)
        with ScratchScope(self.spark):
            if spec.writes:
                return spec.build(*source_dfs, lake=lake, built_from=spec.sources)
            df = spec.build(*source_dfs, **settings)
            return lake.replace(name, df, built_from=spec.sources, settings=settings)

    def _sources(self, spec: TableSpec) -> list[DataFrame]:
        if spec.rereads:
            self.stored(spec.sources[0])
        return [self[source] for source in spec.sources]
