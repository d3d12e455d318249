"""Upserts into partitioned Parquet tables with low write amplification."""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskengine.operators.joins import fits_broadcast, split_by_bloom_filter
from riskengine.operators.ranking import deduplicate_by_key
from riskengine.parallel import run_concurrently
from riskengine.sources.lakehouse import Lakehouse, observe_distinct_values
from riskengine.sources.paths import SharedPath
from riskengine.sources.scratch import ManagedFolder, materialize, write_and_reread

BUCKET_COLUMN = "bucket"
NUM_BUCKETS = 8

# A partition is compacted once its ratio of late rows to settled rows exceeds this value.
COMPACTION_THRESHOLD = 0.5

_APPLIED = "_APPLIED"

Resolver = Callable[[DataFrame], DataFrame]


def with_bucket(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Add a hash bucket column for tables that have no natural partition column."""
    return rows.withColumn(BUCKET_COLUMN, F.pmod(F.xxhash64(key), buckets).cast("int"))


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in `keys_df`, using a null-safe semi join."""
    lookup_df = keys_df.select(*(F.col(name).alias(f"_wanted_{name}") for name in key))
    return rows.join(
        lookup_df,
        [F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in key],
        "left_semi",
    )


def _split_by_keys(
    existing_df: DataFrame, late_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split existing rows into those that may share a key with a late row and the rest, which need no shuffle.

    Falls back to a size-bounded Bloom filter if there are too many late keys to broadcast.
    """
    key_hash = F.xxhash64(*key)
    late_keys_df = late_df.select(key_hash.alias("_late"))
    if not fits_broadcast(late_keys_df):
        return split_by_bloom_filter(existing_df, late_df, key)
    join_late_keys = partial(
        existing_df.join, F.broadcast(late_keys_df), key_hash == F.col("_late")
    )
    return join_late_keys("left_semi"), join_late_keys("left_anti")


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table partitioned by date or bucket number.

    Overwriting Parquet partitions is not atomic, so `swap` stages the new data in full first. An
    interrupted swap is replayed from the staged copy before the next change begins.
    """

    lake: Lakehouse
    name: str
    partition_by: str

    def read(self, partitions: Collection | None = None) -> DataFrame:
        df = self.lake[self.name]
        return df if partitions is None else df.filter(self.falls_in(partitions))

    def falls_in(self, partitions: Collection) -> Column:
        # Use strings because a sentinel date such as 0001-01-01 cannot be passed as a date literal.
        return F.col(self.partition_by).isin(list(map(str, partitions)))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in `rows`. Dates and buckets are few enough to collect."""
        return sorted(
            str(row[0]) for row in rows.select(self.partition_by).distinct().collect()
        )

    def append(self, rows: DataFrame) -> list[str]:
        """Append `rows` and return the affected partitions."""
        rows, observation = observe_distinct_values(
            self._clustered(rows), self.partition_by
        )
        self.lake.append(self.name, rows, self.partition_by)
        return observation.get["values"]

    def overwrite(
        self,
        rows: DataFrame,
        covering: Collection = (),
        built_from: Iterable = (),
        gather: bool = True,
    ) -> list[str]:
        """Overwrite via `Lakehouse.replace_partitions`. `rows` must be recomputable without this table."""
        rows = self._clustered(rows) if gather else rows
        return self.lake.replace_partitions(
            self.name, rows, self.partition_by, covering, built_from
        )

    def swap(self, rows: DataFrame, covering: Collection = ()) -> None:
        """Like `overwrite`, but stage `rows` first so they can be derived from this table."""
        change_dir = ManagedFolder(self._staging, "change")
        staged_df = write_and_reread(self._clustered(rows), change_dir)
        change_dir.mark_complete()
        self._apply(change_dir, staged_df, covering)
        change_dir.remove()

    def recover(self) -> None:
        """Replay any swap that an earlier run fully staged but did not finish applying."""
        for name in self._staging.names():
            change_dir = self._staging / name
            if change_dir.is_complete() and not (change_dir / _APPLIED).exists():
                self._apply(change_dir, self.lake.spark.read.parquet(change_dir.uri))

    @property
    def _staging(self) -> SharedPath:
        return self.lake.home / "changes" / self.name

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition column to avoid small files. Large partitions still span multiple tasks."""
        return rows.hint("rebalance", self.partition_by)

    def _apply(
        self, change_dir: SharedPath, staged_df: DataFrame, covering: Collection = ()
    ) -> None:
        self.lake.replace_partitions(self.name, staged_df, self.partition_by, covering)
        (change_dir / _APPLIED).write_text("")


class MergedTable:
    """A merge-on-read table that `resolve` deduplicates to one row per key.

    All rows for a key must be in the same partition. Most rows go to new partitions of
    `<name>_settled`. Late-arriving rows are appended to `<name>_late` and merged at read time to
    avoid rewriting their partition. `resolve` must tolerate exact duplicates, which makes every
    step idempotent.
    """

    def __init__(
        self,
        lake: Lakehouse,
        name: str,
        partition_by: str,
        key: Sequence[str],
        resolve: Resolver,
    ):
        self.lake = lake
        self.key = key
        self.resolve = resolve
        self.settled = PartitionedTable(lake, f"{name}_settled", partition_by)
        self.late = PartitionedTable(lake, f"{name}_late", partition_by)

    def exists(self) -> bool:
        return self.lake.exists(self.settled.name)

    def partitions_from(self, start_date: str | None) -> list[str]:
        """Return the date partitions on or after `start_date`, or an empty list if it is None."""
        return [
            day
            for day in self.lake.partitions(self.settled.name)
            if start_date and day >= start_date
        ]

    def read(self, partitions: Collection | None = None) -> DataFrame:
        settled_df = self.settled.read(partitions)
        if not (late_partitions := self._reopened(partitions)):
            return settled_df
        late_df = self.late.read(late_partitions)
        in_late_partition = self.settled.falls_in(late_partitions)
        candidates_df, unmatched_df = _split_by_keys(
            settled_df.filter(in_late_partition), late_df, self.key
        )
        resolved_df = self.resolve(candidates_df.unionByName(late_df))
        return (
            settled_df.filter(~in_late_partition)
            .unionByName(unmatched_df)
            .unionByName(resolved_df)
        )

    def merge(
        self, updates_df: DataFrame, reduce: Resolver | None = None, gather: bool = True
    ) -> list[str]:
        """Deduplicate the updates with `reduce` (default: `resolve`), upsert them and return affected partitions.

        With `gather=False`, rows for new partitions are not reshuffled: each task writes one file per partition.
        """
        self.settled.recover()
        reduce = reduce or self.resolve
        write_settled = partial(self.settled.overwrite, gather=gather)
        if not (existing_partitions := self.lake.partitions(self.settled.name)):
            return write_settled(reduce(updates_df))
        is_late = self.settled.falls_in(existing_partitions)
        new_partitions, late_partitions = run_concurrently(
            self.lake.spark,
            [
                partial(write_settled, reduce(updates_df.filter(~is_late))),
                partial(self.late.append, reduce(updates_df.filter(is_late))),
            ],
        )
        if late_partitions:
            self._fold_in(self._crowded(late_partitions))
        return sorted(new_partitions + late_partitions)

    def compact(self) -> None:
        """Merge all late rows into `<name>_settled`, which then holds the complete table."""
        self.settled.recover()
        self._fold_in(self._reopened(None))

    def _fold_in(self, partitions: list[str]) -> None:
        if partitions:
            self.settled.swap(self.read(partitions), covering=partitions)
            self.lake.empty_partitions(self.late.name, partitions)

    def _reopened(self, partitions: Collection | None) -> list[str]:
        return (
            self.late.partitions_of(self.late.read(partitions))
            if self.lake.exists(self.late.name)
            else []
        )

    def _crowded(self, partitions: list[str]) -> list[str]:
        """Return the partitions that exceed the compaction threshold. Counting reads no data columns."""
        column = self.settled.partition_by
        late_df, settled_df = (
            table.read(partitions).select(column, F.lit(weight).alias("weight"))
            for table, weight in (
                (self.late, 1.0),
                (self.settled, -COMPACTION_THRESHOLD),
            )
        )
        excess_df = (
            late_df.unionByName(settled_df)
            .groupBy(column)
            .agg(F.sum("weight").alias("excess"))
        )
        return self.settled.partitions_of(excess_df.filter("excess > 0"))


class RevisedTable:
    """A `MergedTable` of results in which later revisions update rows or delete them with tombstones."""

    def __init__(
        self, lake: Lakehouse, name: str, partition_by: str, key: Sequence[str]
    ):
        self.key, self.partition_by = key, partition_by
        self._rows = MergedTable(lake, name, partition_by, key, self._standing)
        self.exists, self.partitions_of = (
            self._rows.exists,
            self._rows.settled.partitions_of,
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        return self._rows.read(partitions).drop("revision", "withdrawn")

    def revise(self, rows: DataFrame, withdrawn: DataFrame | None = None) -> None:
        """Delete the keys in `withdrawn`, then upsert `rows`. Both may be derived from this table."""
        changes_df = rows.withColumn("withdrawn", F.lit(False))
        if withdrawn is not None:
            tombstones_df = withdrawn.select(
                *self.key, self.partition_by, F.lit(True).alias("withdrawn")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        tables = self._rows.settled, self._rows.late
        revision = sum(table.lake.record(table.name).revision for table in tables)
        changes_df = materialize(
            self._newest(changes_df.withColumn("revision", F.lit(revision)))
        )
        self._rows.merge(changes_df, reduce=lambda deduplicated_df: deduplicated_df)

    def replace_keys(self, keys_df: DataFrame, rows: DataFrame) -> None:
        """Upsert `rows` and delete any other keys in `keys_df`, which must include the partition column."""
        existing_df = (
            self.read(self.partitions_of(keys_df)) if self.exists() else rows.limit(0)
        )
        self.revise(rows, withdrawn=filter_by_keys(existing_df, keys_df, self.key))

    def _newest(self, rows: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            rows, self.key, [F.desc("revision"), F.asc("withdrawn")]
        )

    def _standing(self, rows: DataFrame) -> DataFrame:
        return self._newest(rows).filter("NOT withdrawn")
