"""Update silver transactions incrementally with upserts instead of full rebuilds."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskengine.functions.clock import utc_date
from riskengine.operators.joins import join_dimension
from riskengine.silver import transactions
from riskengine.silver.transactions import WatchLists
from riskengine.sources.feeds import time_span
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.scratch import materialize_with_count
from riskengine.sources.upsert import MergedTable

log = logging.getLogger(__name__)

DATE_COLUMN = "transaction_date"


def prepare_merge_source(raw_df: DataFrame, watched: WatchLists) -> DataFrame:
    """Convert valid records to silver rows, with the partition date and the deduplication columns."""
    return transactions.assess_risk(
        transactions.get_valid_records(raw_df), watched
    ).select(
        *transactions.COLUMNS,
        "source_label",
        "ingestion_timestamp",
        utc_date("ts").alias(DATE_COLUMN),
    )


def winning_copies(copies: DataFrame) -> DataFrame:
    """Deduplicate the same way as a full rebuild, so the result is independent of merge order."""
    return transactions.get_latest_records(copies, source_label="source_label")


def _deduplicate_with_load_range(rivals: DataFrame) -> DataFrame:
    """Deduplicate transactions, keeping the first and last load number for each key.

    Each load stores at most one record per transaction, so window partitions stay small.
    """
    key_window = Window.partitionBy(*transactions.KEY)
    load_range = {"first_load": F.min("first_load"), "last_load": F.max("last_load")}
    return winning_copies(
        rivals.withColumns(
            {name: load_range[name].over(key_window) for name in load_range}
        )
    )


@dataclass(frozen=True)
class DeliveryMerge:
    """A silver table partitioned by transaction date, with a ledger of processed batches.

    Each row tracks the first and last load that contained a valid record for its key. The ledger is
    written last, so an interrupted load can safely be rerun.
    """

    lake: Lakehouse
    watched: WatchLists
    name: str = "merged_transactions"

    @property
    def table(self) -> MergedTable:
        return MergedTable(
            self.lake,
            self.name,
            DATE_COLUMN,
            transactions.KEY,
            _deduplicate_with_load_range,
        )

    @property
    def _ledger(self) -> str:
        return f"{self.name}_deliveries"

    def merge(self, raw_df: DataFrame) -> list[str]:
        """Upsert batches that are not yet in the ledger and return the affected partition dates."""
        batches_df = raw_df.select("ingestion_timestamp").distinct()
        if self.lake.exists(self._ledger):
            batches_df = batches_df.exceptAll(
                self.lake[self._ledger].select("ingestion_timestamp")
            )
        batches_df, new_batch_count = materialize_with_count(batches_df)
        if not new_batch_count and self.lake.exists(self._ledger):
            log.info("%s: no new delivery", self.name)
            return []
        load_no = F.lit(self._last_load() + 1)
        # This predicate is pushed down to the scan, which can then skip files from older batches.
        recent_df = raw_df.filter(
            F.col("ingestion_timestamp") >= F.lit(time_span(batches_df).first)
        )
        unprocessed_df = join_dimension(
            recent_df, batches_df, ["ingestion_timestamp"], ["amount_paid"], "left_semi"
        )
        source_df = prepare_merge_source(unprocessed_df, self.watched)
        source_df = source_df.withColumns({"first_load": load_no, "last_load": load_no})
        affected_dates = self.table.merge(source_df, reduce=winning_copies)
        self.lake.append(self._ledger, batches_df.withColumn("load_no", load_no))
        return affected_dates

    def read(self) -> DataFrame:
        """Read the table, adding `merge_action` to show how the latest load affected each row."""
        last_load_no = self._last_load()
        merge_action = (
            F.when(F.col("last_load") < last_load_no, "kept")
            .when(F.col("first_load") < last_load_no, "updated")
            .otherwise("inserted")
        )
        return self.table.read().select(
            *transactions.COLUMNS, merge_action.alias("merge_action")
        )

    def _last_load(self) -> int:
        if not self.lake.exists(self._ledger):
            return 0
        return self.lake[self._ledger].agg(F.max("load_no")).first()[0] or 0
