"""Lineage and freshness of stored tables, derived from their metadata."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from riskengine.functions.clock import HOUR
from riskengine.parallel import run_concurrently
from riskengine.plans.refresh import GOLD_MODELS
from riskengine.quality.deliveries import STALE_AFTER_HOURS
from riskengine.silver.tables import SILVER_SOURCES
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.scratch import create_small_df

_STATE_SCHEMA = """
    table_name string, row_count bigint, updated_at timestamp, age_hours double,
    is_stale boolean, is_behind boolean, type_changes array<string>"""


def upstream(lake: Lakehouse, name: str) -> list[str]:
    """Return all feeds and tables that the table depends on, directly or transitively."""
    return _find_reachable(name, _list_dependencies(lake))


def downstream(lake: Lakehouse, name: str) -> list[str]:
    """Return all stored tables that depend on the feed or table, directly or transitively."""
    return _find_reachable(
        name, [(source, table) for table, source in _list_dependencies(lake)]
    )


def table_states(
    lake: Lakehouse, check_time: datetime, stale_after_hours: float = STALE_AFTER_HOURS
) -> DataFrame:
    """Return each stored silver and gold table's row count, age and type changes from its last write.

    `is_behind` is true if any of the table's source tables was written more recently than it was.
    """

    def get_last_write_time(table: str) -> datetime:
        return datetime.fromisoformat(lake.record(table).written_at)

    def get_table_state(table: str) -> tuple:
        metadata = lake.record(table)
        updated_at = get_last_write_time(table)
        age_hours = (check_time - updated_at).total_seconds() / HOUR
        is_behind = any(
            get_last_write_time(source) > updated_at
            for source in filter(lake.exists, metadata.built_from)
        )
        type_changes = [
            f"{column}: {metadata.earlier_columns[column]} -> {data_type}"
            for column, data_type in sorted(metadata.columns.items())
            if metadata.earlier_columns.get(column, data_type) != data_type
        ]
        return (
            table,
            lake[table].count(),
            updated_at,
            age_hours,
            age_hours > stale_after_hours,
            is_behind,
            type_changes,
        )

    existing_tables = filter(lake.exists, (*SILVER_SOURCES, *GOLD_MODELS))
    states = run_concurrently(
        lake.spark, [partial(get_table_state, table) for table in existing_tables]
    )
    return create_small_df(lake.spark, states, _STATE_SCHEMA)


def _list_dependencies(lake: Lakehouse) -> list[tuple[str, str]]:
    return [
        (table, source)
        for table in lake.table_names()
        for source in lake.record(table).built_from
    ]


def _find_reachable(start: str, edges: list[tuple[str, str]]) -> list[str]:
    visited, frontier = set(), {start}
    while frontier:
        frontier = {dst for src, dst in edges if src in frontier} - visited
        visited |= frontier
    return sorted(visited)
