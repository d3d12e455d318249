"""Parquet table storage for a deployment, backed by one root directory and one catalog namespace."""

import copy
import dataclasses
import json
import re
from collections.abc import Collection, Iterable, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskengine.parallel import run_concurrently
from riskengine.sources.paths import SharedPath
from riskengine.sources.scratch import create_scratch_folder

# Zstandard level 1 produces smaller files than Snappy at little extra CPU cost.
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

_OWNERSHIP_PREFIX = "riskengine tables in "
_registration_lock = Lock()


def validate_name(name: str) -> str:
    """Return the name if it is a safe SQL identifier and directory name, else raise `ValueError`."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"not a valid name: {name!r}")
    return name


@dataclass(frozen=True)
class TableMetadata:
    """Table state as of the last write. `columns` maps names to types; `built_from` maps sources to revisions."""

    revision: int = 0
    slot: int = 0
    partition_by: str | None = None
    written_at: str | None = None
    columns: dict[str, str] = field(default_factory=dict)
    earlier_columns: dict[str, str] = field(default_factory=dict)
    renamed: dict[str, str] = field(default_factory=dict)
    built_from: dict[str, int] = field(default_factory=dict)
    settings: dict = field(default_factory=dict)


class Lakehouse:
    """Parquet tables under `<home>/tables`, registered in a namespace that is created if missing.

    Each table alternates between two directories (slots), and a metadata file points to the active
    one. A full overwrite writes to the inactive slot and then updates the metadata, so a failure
    leaves the table unchanged. The metadata also lets sessions without a persistent metastore
    rediscover the tables.
    """

    def __init__(self, spark: SparkSession, home: str, namespace: str = "riskengine"):
        self.spark = spark
        self.home = SharedPath(spark, home).absolute()
        self.namespace = validate_name(namespace)
        self._run_time: datetime | None = None
        location = (self.home / "tables").uri
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} COMMENT :comment LOCATION :location",
            {"comment": _OWNERSHIP_PREFIX + location, "location": location},
        )
        comment = spark.catalog.getDatabase(namespace).description or ""
        if (
            comment.startswith(_OWNERSHIP_PREFIX)
            and comment != _OWNERSHIP_PREFIX + location
        ):
            raise ValueError(
                f"the namespace {namespace} already serves {comment.removeprefix(_OWNERSHIP_PREFIX)}"
            )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in scratch space. Its files are deleted on application exit."""
        return cls(
            spark,
            create_scratch_folder(spark, "lakehouse").uri,
            f"scratch_{uuid4().hex}",
        )

    def at(self, run_time: datetime) -> "Lakehouse":
        """Return a view of this lakehouse that timestamps writes with `run_time`, not the current time."""
        lake = copy.copy(self)
        lake._run_time = run_time
        return lake

    def full_name(self, table: str) -> str:
        return f"{self.namespace}.{validate_name(table)}"

    def record(self, table: str) -> TableMetadata:
        """Return the latest fully written metadata, with revision 0 if the table does not exist."""
        candidates = [TableMetadata()]
        for file_index in (0, 1):
            with suppress(json.JSONDecodeError):
                candidates.append(
                    TableMetadata(
                        **json.loads(
                            self._record_file(table, file_index).read_text() or ""
                        )
                    )
                )
        return max(candidates, key=lambda metadata: metadata.revision)

    def revisions(self, tables: Iterable[str]) -> dict[str, int]:
        return {table: self.record(table).revision for table in tables}

    def location(self, table: str) -> SharedPath:
        return self._slot(table, self.record(table).slot)

    def exists(self, table: str) -> bool:
        return self.record(table).revision > 0

    def table_names(self) -> list[str]:
        """Register all stored tables in the catalog, then list the tables in the namespace."""
        for table in filter(self.exists, (self.home / "tables").names()):
            self._register(table, self.record(table))
        catalog_tables = self.spark.sql(f"SHOW TABLES IN {self.namespace}").collect()
        return sorted(row.tableName for row in catalog_tables if not row.isTemporary)

    def __getitem__(self, table: str) -> DataFrame:
        """Read the latest revision of the table, including writes from other sessions."""
        metadata = self.record(table)
        if not metadata.revision:
            raise KeyError(f"no table {self.full_name(table)}")
        self._register(table, metadata)
        return self.spark.table(self.full_name(table))

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        built_from: Iterable[str] = (),
        settings: Mapping | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the stored table.

        For lineage, `built_from` lists the upstream feeds and tables, and `settings` holds the config used.
        """
        slot = 1 - self.record(table).slot
        source_revisions = self.revisions(built_from)
        writer = df.write.options(partitionOverwriteMode="static", **COMPRESSION)
        writer.parquet(self._slot(table, slot).uri, "overwrite", partition_by)
        layout = {
            "slot": slot,
            "partition_by": partition_by,
            "columns": dict(df.dtypes),
            "renamed": {},
        }
        self._record_write(
            table, **layout, built_from=source_revisions, settings=dict(settings or {})
        )
        return self.spark.table(self.full_name(table))

    def load(self, table: str, df: DataFrame, built_from: Iterable[str] = ()) -> int:
        """Overwrite the table via a cleared staging directory and return the staged row count.

        The staged files are moved into the table, so the data is encoded only once.
        """
        slot = 1 - self.record(table).slot
        source_revisions = self.revisions(built_from)
        staging_dir = self.home / "staging" / validate_name(table)
        target_dir = self._slot(table, slot)
        df.write.options(**COMPRESSION).parquet(staging_dir.uri, "overwrite")
        staged_count = (
            self.spark.read.schema(df.schema).parquet(staging_dir.uri).count()
        )
        df.limit(0).write.parquet(target_dir.uri, "overwrite")
        for name in staging_dir.names():
            (staging_dir / name).move_to(target_dir / name)
        layout = {
            "slot": slot,
            "partition_by": None,
            "columns": dict(df.dtypes),
            "renamed": {},
        }
        self._record_write(table, **layout, built_from=source_revisions, settings={})
        return staged_count

    def append(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        metadata = self.record(table)
        if not metadata.revision:
            self.replace(table, df, partition_by)
            return
        typed_df = df.select(
            *(F.col(name).cast(dtype) for name, dtype in metadata.columns.items())
        )
        writer = typed_df.write.options(**COMPRESSION)
        writer.parquet(
            self._slot(table, metadata.slot).uri, "append", metadata.partition_by
        )
        self._record_write(table)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: str,
        covering: Collection = (),
        built_from: Iterable[str] = (),
    ) -> list[str]:
        """Overwrite the partitions present in `df` and return their values as strings.

        Partitions in `covering` are truncated if `df` has no rows for them. All others are unchanged.
        """
        df, observation = observe_distinct_values(df, partition_by)
        if not self.exists(table):
            self.replace(table, df, partition_by, built_from)
            return sorted(observation.get["values"])
        writer = df.write.options(partitionOverwriteMode="dynamic", **COMPRESSION)
        writer.parquet(self.location(table).uri, "overwrite", partition_by)
        self._empty(table, set(map(str, covering)) - set(observation.get["values"]))
        self._record_write(table, built_from=self.revisions(built_from))
        return sorted(observation.get["values"])

    def partitions(self, table: str) -> list[str]:
        """Return the table's partition values as strings."""
        return (
            [name.partition("=")[2] for name in self.location(table).names()]
            if self.exists(table)
            else []
        )

    def empty_partitions(self, table: str, values: Iterable) -> None:
        """Truncate the partitions with the given integer or date values."""
        self._empty(table, set(map(str, values)))
        self._record_write(table)

    def amend(self, table: str, **changes) -> None:
        """Write the next metadata revision, keeping the previous one in case the write is interrupted."""
        metadata = self.record(table)
        metadata = dataclasses.replace(
            metadata, revision=metadata.revision + 1, **changes
        )
        self._record_file(table, metadata.revision % 2).write_text(
            json.dumps(asdict(metadata))
        )
        self._register(table, metadata)

    def _record_write(self, table: str, **changes) -> None:
        written_at = (self._run_time or datetime.now(UTC)).isoformat()
        self.amend(
            table,
            written_at=written_at,
            earlier_columns=self.record(table).columns,
            **changes,
        )

    def _slot(self, table: str, slot: int) -> SharedPath:
        return self.home / "tables" / validate_name(table) / f"slot_{slot}"

    def _record_file(self, table: str, file_index: int) -> SharedPath:
        return (
            self.home / "tables" / validate_name(table) / f"_record_{file_index}.json"
        )

    def _empty(self, table: str, values: set[str]) -> None:
        if values and (values := values.intersection(self.partitions(table))):
            column = self.record(table).partition_by
            location = self.location(table)
            empty_df = self[table].drop(column).limit(0)
            uris = [(location / f"{column}={value}").uri for value in values]
            run_concurrently(
                self.spark,
                [partial(empty_df.write.parquet, uri, "overwrite") for uri in uris],
            )

    def _register(self, table: str, metadata: TableMetadata) -> None:
        """Sync the catalog entry with the metadata. The table is external, so dropping it keeps the files."""
        name = self.full_name(table)
        catalog = self.spark.catalog
        sql_args = {
            "comment": f"revision {metadata.revision}",
            "location": self._slot(table, metadata.slot).uri,
        }
        with _registration_lock:
            if catalog.tableExists(name):
                if catalog.getTable(name).description == sql_args["comment"]:
                    catalog.refreshTable(name)
                    return
                self.spark.sql(f"DROP TABLE {name}")
            columns_ddl = ", ".join(
                f"`{column}` {dtype}" for column, dtype in metadata.columns.items()
            )
            partition_clause = (
                f"PARTITIONED BY ({metadata.partition_by})"
                if metadata.partition_by
                else ""
            )
            create_sql = (
                f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause}"
            )
            self.spark.sql(
                f"{create_sql} COMMENT :comment LOCATION :location", sql_args
            )
            if metadata.partition_by:
                catalog.recoverPartitions(name)


def observe_distinct_values(
    df: DataFrame, column: str
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects a low-cardinality column's distinct `values` as strings on write."""
    observation = Observation()
    return (
        df.observe(
            observation, F.collect_set(F.col(column).cast("string")).alias("values")
        ),
        observation,
    )
