"""Date-partitioned directories (`date=YYYY-MM-DD`) for landing data and passing it downstream."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskengine.sources.paths import SharedPath
from riskengine.sources.scratch import create_small_df

DATE = "date"


@dataclass(frozen=True)
class FileFormat:
    name: str
    options: Mapping[str, str] = field(default_factory=dict, hash=False)


PARQUET = FileFormat("parquet", {"compression": "snappy"})

# UTF-8 CSV with a header. Whitespace, quotes and line breaks survive a round trip.
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)


def distinct_dates(df: DataFrame, column: str = DATE) -> list[date]:
    """Return the column's distinct dates, sorted. Dates have low cardinality, so collecting is safe."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


@dataclass(frozen=True)
class DatedFolders:
    """A date-partitioned dataset whose partitions are visible to readers only once marked complete."""

    root: SharedPath
    file_format: FileFormat = PARQUET

    def folder(self, day: date) -> SharedPath:
        return self.root / f"{DATE}={day.isoformat()}"

    def dates(self) -> list[date]:
        """Return the sorted dates of all partitions, including incomplete ones."""
        parts = (name.partition("=") for name in self.root.names())
        return [date.fromisoformat(value) for key, _, value in parts if key == DATE]

    def complete_dates(self) -> list[date]:
        return [day for day in self.dates() if self.folder(day).is_complete()]

    def missing(self, days: Collection[date]) -> list[date]:
        """Return the dates in `days` that have no complete partition."""
        return sorted(set(days) - set(self.complete_dates()))

    def land(
        self,
        df: DataFrame,
        days: Collection[date],
        *subpartition_cols: str,
        gather: bool = True,
    ) -> None:
        """Write the rows whose `date` is in `days`, overwriting partial output from an interrupted run.

        Rebalancing avoids small files and spreads a skewed date across multiple tasks.
        Pass `gather=False` to skip that shuffle if the data is already clustered by date.
        """
        if not days:
            return
        pending_df = df.filter(F.col(DATE).isin(list(days)))
        self._write(
            (
                pending_df.hint("rebalance", DATE, *subpartition_cols)
                if gather
                else pending_df
            ),
            *subpartition_cols,
        )
        for day in days:
            self.folder(day).mark_complete()

    def replace(self, day: date, df: DataFrame) -> DataFrame:
        """Overwrite the partition for `day` with `df` and read it back.

        Existing data is kept until all rows are computed, so a failed job leaves it intact.
        """
        folder = self.folder(day)
        options = self.file_format.options
        files_before = folder.names()
        self._write(df.withColumn(DATE, F.lit(day)))
        # Dynamic partition overwrite is a no-op for an empty DataFrame.
        if folder.names() == files_before:
            empty_df = create_small_df(folder.spark, [], df.schema.toDDL())
            empty_df.write.save(
                folder.uri, self.file_format.name, "overwrite", **options
            )
        folder.mark_complete()
        return folder.spark.read.load(
            folder.uri, self.file_format.name, df.schema, **options
        )

    def _write(self, df: DataFrame, *subpartition_cols: str) -> None:
        writer = df.write.partitionBy(DATE, *subpartition_cols).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(
            self.root.uri,
            self.file_format.name,
            "overwrite",
            **self.file_format.options,
        )

    def read(self, schema: StructType) -> DataFrame:
        """Read all complete partitions, including the `date` partition column."""
        spark = self.root.spark
        schema_with_date = StructType([*schema.fields]).add(DATE, "date")
        reader = spark.read.schema(schema_with_date).options(**self.file_format.options)
        days = self.dates()
        df = reader.load([self.root.uri] if days else [], self.file_format.name)
        incomplete_days = [day for day in days if not self.folder(day).is_complete()]
        return df.filter(~F.col(DATE).isin(incomplete_days)) if incomplete_days else df
