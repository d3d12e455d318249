"""Read a directory of incoming deliveries as a file stream."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskengine.operators.joins import join_dimension
from riskengine.sources.feeds import SCHEMAS
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.paths import SharedPath
from riskengine.sources.scratch import ScratchScope, materialize, write_and_reread

# By default Spark ignores files over a week older than the newest one, which would skip backfills.
_MAX_FILE_AGE = "36500d"


class LiveTable(Protocol):
    """A table that acts as a micro-batch sink. Processing a batch must be idempotent."""

    name: str

    def __call__(self, batch: DataFrame, batch_id: int) -> object: ...

    def read(self) -> DataFrame: ...


@dataclass(frozen=True)
class DeliveryStream:
    """A stream of one feed's Parquet files under `inbox`. Each live table has its own checkpoint."""

    lake: Lakehouse
    feed: str
    inbox: SharedPath
    max_files_per_batch: int = 10_000

    def drain(self, sink: LiveTable) -> None:
        """Stream all unprocessed files, regardless of age, into `sink` in micro-batches, then stop.

        A batch is committed only after it is written, so an interrupted batch is replayed on restart.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with ScratchScope(batch.sparkSession):
                sink(batch, batch_id)

        stream_df = (
            self.lake.spark.readStream.schema(SCHEMAS[self.feed])
            .options(
                recursiveFileLookup=True, maxFilesPerTrigger=self.max_files_per_batch
            )
            .option("maxFileAge", _MAX_FILE_AGE)
            .parquet(self.inbox.uri)
        )
        (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", (self.lake.home / "progress" / sink.name).uri)
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )

    def catch_up(
        self, source_df: DataFrame, sink: LiveTable, num_chunks: int = 3
    ) -> None:
        """Land new deliveries in the inbox in chunks, oldest first, draining the stream after each chunk.

        A ledger table tracks the ingestion timestamp and row count of each landed delivery.
        A delivery whose row count has changed is landed again.
        """
        ts = F.unix_micros("ingestion_timestamp")
        with ScratchScope(self.lake.spark):
            pending_df = source_df.groupBy("ingestion_timestamp").count()
            if self.lake.exists(self._ledger):
                pending_df = pending_df.exceptAll(self.lake[self._ledger])
            pending_df = materialize(pending_df)
            min_ts, max_ts = pending_df.select(F.min(ts), F.max(ts)).first()
            if min_ts is not None:
                chunk_id = F.width_bucket(
                    ts - min_ts, F.lit(0), F.lit(max_ts - min_ts + 1), num_chunks
                )
                for _, *bounds in sorted(
                    pending_df.groupBy(chunk_id).agg(F.min(ts), F.max(ts)).collect()
                ):
                    start, end = (F.timestamp_micros(F.lit(bound)) for bound in bounds)
                    in_chunk = F.col("ingestion_timestamp").between(start, end)
                    self._land(source_df.filter(in_chunk), pending_df.filter(in_chunk))
                    self.drain(sink)
            elif self.lake.exists(self._ledger):
                self.drain(sink)
            else:
                # There are no files to trigger a batch, so call the sink directly to create the table.
                sink(source_df, 0)

    @property
    def _ledger(self) -> str:
        return f"{self.feed}_landed"

    def _land(self, df: DataFrame, pending_df: DataFrame) -> None:
        """Write to the inbox, then update the ledger, so a partial write is overwritten before a stream reads it."""
        folder = self.inbox / f"landing_{self.lake.record(self._ledger).revision:06}"
        write_and_reread(
            join_dimension(
                df, pending_df, ["ingestion_timestamp"], df.columns, "left_semi"
            ),
            folder,
        )
        self.lake.append(self._ledger, pending_df)
