"""Sinks for the transfer stream. Each is called with a micro-batch and exposes its table through `read`."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskengine.detection.context import prepare_detector_input
from riskengine.detection.transfers import Detector
from riskengine.functions.clock import utc_date
from riskengine.gold import activity, queue
from riskengine.gold.senders import ANALYST_COLUMN_NAMES, TRANSFER_KEY
from riskengine.parallel import run_concurrently
from riskengine.silver import transactions
from riskengine.silver.merge import DATE_COLUMN, prepare_merge_source, winning_copies
from riskengine.silver.transactions import WatchLists
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.scratch import materialize, write_and_reread
from riskengine.sources.upsert import (
    BUCKET_COLUMN,
    NUM_BUCKETS,
    MergedTable,
    RevisedTable,
    filter_by_keys,
    with_bucket,
)

# Batches spanning more days are repartitioned by date before writing to avoid many small files.
MAX_DAYS_WITHOUT_REPARTITION = 64


def _spans_many_days(batch_df: DataFrame) -> bool:
    return (
        batch_df.select(F.substring("txn_timestamp", 1, 10)).distinct().count()
        > MAX_DAYS_WITHOUT_REPARTITION
    )


@dataclass(frozen=True)
class LiveSilver:
    """Maintains the silver transfers table, partitioned by transaction date."""

    lake: Lakehouse
    watched: WatchLists
    name: str = "live_transactions"

    @property
    def table(self) -> MergedTable:
        return MergedTable(
            self.lake, self.name, DATE_COLUMN, transactions.KEY, winning_copies
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> list[str]:
        """Upsert valid rows, quarantine invalid ones, and return the affected date partitions."""
        quarantine_path = (
            self.lake.home / "quarantine" / self.name / f"batch={batch_id}"
        )
        source_df = prepare_merge_source(batch_df, self.watched)
        affected_dates, _ = run_concurrently(
            batch_df.sparkSession,
            [
                partial(self.table.merge, source_df, gather=_spans_many_days(batch_df)),
                partial(
                    write_and_reread, transactions.rejected(batch_df), quarantine_path
                ),
            ],
        )
        return affected_dates

    def read(self) -> DataFrame:
        return self.table.read().select(*transactions.COLUMNS)


@dataclass(frozen=True)
class LiveDailySummary:
    """Maintains the daily summary. Affected dates are fully recomputed to keep sender counts exact."""

    silver: LiveSilver
    name: str = "live_daily_summary"

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        lake = self.silver.lake
        affected_dates = self.silver(batch_df, batch_id)
        summary_df = activity.daily_transaction_summary(
            self.silver.table.read(affected_dates)
        )
        if lake.exists(self.name):
            summary_df = summary_df.unionByName(
                self.read().filter(~F.col(DATE_COLUMN).isin(affected_dates))
            )
        lake.replace(self.name, summary_df.hint("rebalance"))

    def read(self) -> DataFrame:
        return self.silver.lake[self.name]


@dataclass(frozen=True)
class LiveQueue:
    """Maintains the investigation queue by rescoring the senders in each micro-batch.

    Evidence is aggregated by (account, date) and replaced only for the keys a batch affects, so a
    correction retracts the earlier evidence. Rescoring reads these aggregates from the senders'
    buckets instead of scanning their transfers. A non-risky transfer on a new date neither adds
    nor corrects evidence, so it affects no key.
    """

    silver: LiveSilver
    accounts: DataFrame
    name: str = "live_investigation_queue"
    buckets: int = NUM_BUCKETS

    @property
    def table(self) -> RevisedTable:
        return RevisedTable(self.silver.lake, self.name, BUCKET_COLUMN, ["account_id"])

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        add_bucket = partial(with_bucket, key="account_id", buckets=self.buckets)
        settled_table = self.silver.table.settled
        may_be_correction = settled_table.falls_in(
            settled_table.lake.partitions(settled_table.name)
        )
        affected_dates = self.silver(batch_df, batch_id)
        valid_df = transactions.get_valid_records(batch_df).withColumn(
            DATE_COLUMN, utc_date("ts")
        )
        account_dates_df = valid_df.filter(
            transactions.is_risky() | may_be_correction
        ).select("account", DATE_COLUMN)
        keys_df = materialize(
            add_bucket(account_dates_df.toDF("account_id", DATE_COLUMN).distinct())
        )

        evidence = RevisedTable(
            self.silver.lake,
            f"{self.name}_evidence",
            BUCKET_COLUMN,
            ["account_id", DATE_COLUMN],
        )
        daily_evidence_df = queue.aggregate_flagged_transfers(
            self.silver.table.read(affected_dates), DATE_COLUMN
        )
        evidence.replace_keys(
            keys_df,
            add_bucket(filter_by_keys(daily_evidence_df, keys_df, evidence.key)),
        )

        sender_evidence_df = filter_by_keys(
            evidence.read(evidence.partitions_of(keys_df)), keys_df, ["account_id"]
        )
        entries_df = queue.with_owner_names(
            queue.scored(queue.roll_up_by_account(sender_evidence_df)), self.accounts
        )
        self.table.replace_keys(keys_df, add_bucket(entries_df))

    def read(self) -> DataFrame:
        return self.table.read().drop(BUCKET_COLUMN)


@dataclass(frozen=True)
class LiveScores:
    """Scores each transfer with a saved detector. A corrected record replaces the earlier version."""

    lake: Lakehouse
    watched: WatchLists
    detector: Detector
    name: str = "live_scores"

    VERDICT = ("anomaly_score", "ml_flag", "rule_flag", "confidence_tier")

    @property
    def table(self) -> MergedTable:
        return MergedTable(
            self.lake, self.name, DATE_COLUMN, transactions.KEY, winning_copies
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        source_df = prepare_merge_source(batch_df, self.watched).withColumn(
            "copy", F.struct("*")
        )
        scored_df = self.detector.score(
            prepare_detector_input(
                source_df.withColumnsRenamed(ANALYST_COLUMN_NAMES), "copy"
            )
        )
        self.table.merge(
            scored_df.select("copy.*", *self.VERDICT), gather=_spans_many_days(batch_df)
        )

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .withColumnsRenamed(ANALYST_COLUMN_NAMES)
            .select(*TRANSFER_KEY, *self.VERDICT)
        )
