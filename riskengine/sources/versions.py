"""Versioned tables that retain every snapshot for point-in-time audit queries."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.scratch import create_small_df

HISTORY_SCHEMA = (
    "version_no int, as_of timestamp, committed_at timestamp, operation string"
)


@dataclass(frozen=True)
class VersionedTable:
    """A table with one partition per version. A version is committed once the history table lists it."""

    lake: Lakehouse
    name: str

    @property
    def _history_table(self) -> str:
        return f"{self.name}_history"

    def history(self) -> DataFrame:
        if self.lake.exists(self._history_table):
            return self.lake[self._history_table]
        return create_small_df(self.lake.spark, [], HISTORY_SCHEMA)

    def commit(self, df: DataFrame, as_of: datetime) -> int:
        """Commit `df` as the next version, valid from `as_of`, and return its version number.

        Versions are immutable: if one exists for exactly `as_of`, its number is returned without writing.
        """
        if existing_version := self._latest(F.col("as_of") == F.lit(as_of)):
            return existing_version
        version_no = (self.history().agg(F.max("version_no")).first()[0] or 0) + 1
        versioned_df = df.withColumn("version_no", F.lit(version_no))
        self.lake.replace_partitions(
            self.name, versioned_df, "version_no", covering=[version_no]
        )
        entry = (
            version_no,
            as_of,
            datetime.now(UTC),
            "create" if version_no == 1 else "replace",
        )
        self.lake.append(
            self._history_table,
            create_small_df(self.lake.spark, [entry], HISTORY_SCHEMA),
        )
        return version_no

    def version(self, version_no: int) -> DataFrame:
        return self._rows(F.col("version_no") == version_no, f"numbered {version_no}")

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Read the version that was valid at `timestamp`, regardless of commit order."""
        return self._rows(F.col("as_of") <= F.lit(timestamp), f"as of {timestamp}")

    def _latest(self, condition: Column) -> int | None:
        latest_version = F.max_by("version_no", F.struct("as_of", "version_no"))
        return self.history().filter(condition).agg(latest_version).first()[0]

    def _rows(self, condition: Column, description: str) -> DataFrame:
        version_no = self._latest(condition)
        if version_no is None:
            raise LookupError(f"{self.name} has no version {description}")
        return (
            self.lake[self.name]
            .filter(F.col("version_no") == version_no)
            .drop("version_no")
        )
