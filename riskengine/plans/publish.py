"""Publish the latest silver folders to the warehouse tables that downstream consumers read."""

import hashlib
import json
import logging
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskengine.quality.checks import verify_row_count
from riskengine.silver.load import silver_folders
from riskengine.silver.tables import SILVER_SOURCES
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.paths import SharedPath

log = logging.getLogger(__name__)


def find_latest_silver_folder(lake: Lakehouse, table: str) -> SharedPath | None:
    """Return the table's latest silver folder, or warn and return None if missing or incomplete."""
    folders = silver_folders(lake, table)
    if dates := folders.dates():
        latest_folder = folders.folder(dates[-1])
        if latest_folder.is_complete() and latest_folder.file_sizes():
            return latest_folder
    log.warning("%s has no finished folder under %s", table, folders.root)
    return None


def publish(lake: Lakehouse, table: str) -> int | None:
    """Overwrite the table and return its row count, or None if there is nothing to publish.

    The table is loaded from a staged copy, so a silver rerun cannot modify its underlying files.
    """
    source_folder = find_latest_silver_folder(lake, table)
    if source_folder is None:
        return None
    row_count = lake.load(
        table,
        lake.spark.read.parquet(source_folder.uri),
        built_from=SILVER_SOURCES.get(table, ()),
    )
    verify_row_count(table, lake[table], row_count)
    return row_count


def publish_in_batches(lake: Lakehouse, table: str, num_batches: int = 2) -> list[int]:
    """Reload the table in batches, resuming an interrupted load, and return each batch's row count.

    Progress is inferred from the table's row count, so no batch is appended twice. The load restarts
    if the count does not match a batch boundary or the table was loaded from different files.
    """
    source_folder = find_latest_silver_folder(lake, table)
    if source_folder is None:
        return []
    files = [(source_folder / name).uri for name in source_folder.file_sizes()]
    load_settings = {
        "load_id": hashlib.sha256(json.dumps([num_batches, files]).encode()).hexdigest()
    }
    batch_dfs = list(_split_into_batches(lake, files, num_batches))
    row_counts = [df.count() for df in batch_dfs]
    running_totals = list(accumulate(row_counts))
    loaded_count = (
        lake[table].count() if lake.record(table).settings == load_settings else None
    )
    for batch_id in range(
        running_totals.index(loaded_count) + 1 if loaded_count in running_totals else 0,
        num_batches,
    ):
        if batch_id:
            lake.append(table, batch_dfs[batch_id])
        else:
            lake.replace(
                table,
                batch_dfs[0],
                built_from=SILVER_SOURCES.get(table, ()),
                settings=load_settings,
            )
        log.info("%s: batch %d holds %d rows", table, batch_id, row_counts[batch_id])
    verify_row_count(table, lake[table], sum(row_counts))
    log.info("%s: %d rows in all", table, sum(row_counts))
    return row_counts


def _split_into_batches(
    lake: Lakehouse, files: list[str], num_batches: int
) -> Iterator[DataFrame]:
    """Split the data into batches by file, or by row hash if there are fewer files than batches."""
    for batch_id in range(num_batches):
        if len(files) >= num_batches:
            yield lake.spark.read.parquet(*files[batch_id::num_batches])
        else:
            df = lake.spark.read.parquet(*files)
            yield df.filter(F.pmod(F.xxhash64(*df.columns), num_batches) == batch_id)
