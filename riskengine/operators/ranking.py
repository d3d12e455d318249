"""Ranking and deduplication operators that avoid sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskengine.sources.scratch import materialize


def ascending(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions, used to break ties in every ranking."""
    return [F.asc_nulls_last(column) for column in columns]


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows per key, ranked from 1 in `rank_col`. Null keys compare as equal.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most `n` rows from
    each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key. Unlike `dropDuplicates`, the sort order determines which row is kept."""
    existing_cols = {name.lower() for name in df.columns}
    rank_col = next(
        name
        for name in map("_copy{}".format, range(len(existing_cols) + 1))
        if name not in existing_cols
    )
    return top_n_per_key(df, key, order_by, 1, rank_col).drop(rank_col)


def top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows, ranked from 1 in a leading `rank_col` column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank_col), "*")


def with_cumulative_weight(
    df: DataFrame, order_by: Sequence[Column], weight: Column
) -> DataFrame:
    """Add `rows_ahead`, the cumulative weight of all preceding rows. `order_by` must have no ties.

    Range partitions are summed in parallel, and only their totals go to a single partition. Range
    boundaries are sampled, so the partitioned data is materialized before it is read twice.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(F.sum(weight).alias("_total"))
        .select(
            "_range",
            F.coalesce(F.sum("_total").over(offset_window), F.lit(0)).alias("_start"),
        )
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(F.broadcast(offsets_df), "_range")
        .withColumn(
            "rows_ahead",
            F.col("_start") + F.sum(weight).over(cumulative_window) - weight,
        )
        .drop("_range", "_start")
    )
