"""Helpers for inspecting shuffles in a DataFrame's query plan."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_shuffle_rows(df: DataFrame) -> float:
    """Execute the query and return the largest row count of any shuffle stage."""
    df.collect()
    row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)",
        get_query_plan(df),
    )
    return max(map(float, row_counts))
