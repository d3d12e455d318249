"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are materialized there as Parquet. They survive executor loss, truncate the
lineage of iterative jobs, and give the optimizer accurate sizes for choosing join strategies.
"""

import tempfile
from collections.abc import Iterable, Sequence
from contextvars import ContextVar
from functools import partial
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskengine.parallel import run_concurrently
from riskengine.sources.paths import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SCOPE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

_active_scope: ContextVar["ScratchScope | None"] = ContextVar(
    "scratch_scope", default=None
)


class ManagedFolder(SharedPath):
    """A uniquely named directory created by this run. This is the only path type that supports deletion."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid4().hex}").uri)
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def get_checkpoint_root(spark: SparkSession) -> SharedPath:
    """Return the checkpoint directory. Required except in local mode, which defaults to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return SharedPath(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskengine-"))
    return SharedPath(spark, sc.getCheckpointDir())


class ScratchScope:
    """Context manager that deletes its scratch directories on exit, except results saved with `keep`.

    Within the scope, shuffle files are cleaned up after each query instead of on JVM garbage
    collection. Tasks that write to a few partitions use concurrent file writers to avoid sort spills.
    """

    # Per-session stack of config values to restore, with one entry per open scope across all threads.
    _settings: WeakKeyDictionary[SparkSession, list[dict[str, str]]] = (
        WeakKeyDictionary()
    )
    _changing = Lock()

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: list[ManagedFolder] = []

    def __enter__(self) -> "ScratchScope":
        with self._changing:
            previous_settings = {
                name: self.spark.conf.get(name) for name in SCOPE_SETTINGS
            }
            self._settings.setdefault(self.spark, []).append(previous_settings)
            self._set(SCOPE_SETTINGS)
        self._outer = _active_scope.get()
        _active_scope.set(self)
        return self

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` so that the result outlives this scope."""
        return write_and_reread(rows, _create_folder(self.spark, "rows", self._outer))

    def __exit__(self, *exc_info) -> None:
        _active_scope.set(self._outer)
        with self._changing:
            self._set(self._settings[self.spark].pop())
        for folder in self.folders:
            folder.remove()

    def _set(self, settings: dict[str, str]) -> None:
        for name, value in settings.items():
            self.spark.conf.set(name, value)


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create a directory that is deleted when the active `ScratchScope` (or, if none, the application) exits."""
    return _create_folder(spark, prefix, _active_scope.get())


def _create_folder(
    spark: SparkSession, prefix: str, scope: ScratchScope | None
) -> ManagedFolder:
    folder = ManagedFolder(get_checkpoint_root(spark), prefix)
    if scope:
        scope.folders.append(folder)
    else:
        folder.remove_at_exit()
    return folder


def write_and_reread(rows: DataFrame, folder: SharedPath) -> DataFrame:
    """Overwrite `folder` with `rows` as Snappy-compressed Parquet and read it back."""
    rows.write.parquet(folder.uri, mode="overwrite", compression="snappy")
    return folder.spark.read.schema(rows.schema).parquet(folder.uri)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch space and read them back, so downstream steps avoid recomputation."""
    return write_and_reread(rows, create_scratch_folder(rows.sparkSession, "rows"))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count without a second pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence] | pd.DataFrame, schema: str
) -> DataFrame:
    """Create a DataFrame from local data via Arrow, so its size is known and no Python worker is needed."""
    spark_schema = StructType.fromDDL(schema)
    if isinstance(rows, pd.DataFrame):
        arrow_table = pa.Table.from_pandas(
            rows, to_arrow_schema(spark_schema), preserve_index=False
        )
    else:
        records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)
