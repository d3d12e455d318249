"""Compare results regardless of row order, with a tolerance only for floating-point error."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from riskengine import crosscheck
from riskengine.sources.feeds import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for feed in SCHEMAS:
            path = Path(data_dir) / f"{feed}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(feed)
        return connection.sql(query).to_arrow_table()


def run_crosscheck_sql(job_name: str, data_dir: str) -> pa.Table:
    return run_sql(crosscheck.build_query(job_name), data_dir)


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timezone-naive UTC timestamps."""
    return _to_arrow(result).to_pylist()


def values(result: DataFrame | pa.Table, *columns: str) -> list:
    """Collect the given columns (all by default), sorted with nulls last.

    Return scalars if exactly one column is requested, and tuples otherwise.
    """
    rows = [tuple(row[name] for name in columns or row) for row in to_records(result)]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    tz_naive_columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(tz_naive_columns, table.column_names)


def _to_sorted_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to a sorted pandas DataFrame, with indicator columns to distinguish null from NaN.

    Float columns come last in the sort key so that rounding error does not affect row order.
    """
    table = _to_arrow(result)
    exact_columns, float_columns = {}, {}
    for position, (name, column) in enumerate(zip(table.column_names, table.columns)):
        if pa.types.is_list(column.type):
            column = pa.array(map(repr, column.to_pylist()), pa.string())
        (float_columns if pa.types.is_floating(column.type) else exact_columns)[
            f"{position} {name}"
        ] = column
        exact_columns[f"{name} ({column.type}) is null"] = column.is_null()
    table = pa.table(exact_columns | float_columns)
    return table.sort_by(
        [(name, "ascending") for name in table.column_names]
    ).to_pandas()
