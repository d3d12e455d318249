"""Detect type drift in delivered files by inferring numeric column types without sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, NumericType, StructType

from riskengine.bronze.layouts import LAYOUTS, DatasetLayout
from riskengine.bronze.records import parse_file_headers
from riskengine.functions import csv_text
from riskengine.functions.evaluation import with_pushdown_barrier
from riskengine.functions.labels import first_match, mapped
from riskengine.operators.joins import join_dimension

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
TYPES = ("bigint", "double", "string")


def detect_type_drift(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type and count type mismatches for each numeric column in each file's header.

    Malformed lines, lines with the wrong field count and repeated headers are ignored.
    """
    expected_columns = mapped(
        F.col("dataset"),
        {layout.dataset: _numeric_columns(layout) for layout in LAYOUTS},
    )
    headers = parse_file_headers(lines).select(
        "file_name",
        "dataset",
        "delivered_on",
        F.col("line_text").alias("header"),
        F.array_size("names").alias("width"),
        F.filter(expected_columns, lambda column: column["at"] >= 0).alias("columns"),
    )
    is_valid_line = (F.array_size("fields") == F.col("width")) & (
        F.col("line_text") != F.col("header")
    )
    value = F.col("value")
    casts = [
        csv_text.cast_or_null(value, data_type)
        for data_type in (LongType(), DoubleType())
    ] + [value]
    is_mismatch = F.col("narrowest") > F.col("expected")
    return (
        join_dimension(
            lines.drop("dataset", "delivered_on"),
            headers,
            ["file_name"],
            ["line_no"],
            "inner",
        )
        .withColumn(
            "fields", with_pushdown_barrier(csv_text.split_record(F.col("line_text")))
        )
        .select("*", is_valid_line.alias("usable"), F.inline("columns"))
        .withColumn(
            "value", F.when(F.col("usable"), csv_text.field_text(F.get("fields", "at")))
        )
        .withColumn(
            "narrowest",
            first_match((cast.isNotNull(), rank) for rank, cast in enumerate(casts)),
        )
        .groupBy("file_name", "column_name", "dataset", "delivered_on", "expected")
        .agg(
            F.get(F.lit(list(TYPES)), "expected").alias("expected_type"),
            F.get(F.lit(list(TYPES)), F.max("narrowest")).alias("observed_type"),
            F.count("narrowest").alias("value_count"),
            F.count_if(is_mismatch).alias("misfit_count"),
            F.min(F.when(is_mismatch, F.col("line_no"))).alias("first_misfit_line"),
            (F.count_if(is_mismatch) > 0).alias("has_drifted"),
        )
        .drop("expected")
    )


def _numeric_columns(layout: DatasetLayout) -> Column:
    """Return the layout's numeric columns with their indexes in `TYPES` and the header's `names`."""
    column_specs = [
        F.struct(
            F.lit(layout.header_of(field.name)).alias("column_name"),
            F.lit(
                TYPES.index("double" if field.dataType == DoubleType() else "bigint")
            ).alias("expected"),
            (
                F.array_position("names", layout.header_of(field.name)).cast("int") - 1
            ).alias("at"),
        )
        for field in StructType.fromDDL(layout.schema)
        if isinstance(field.dataType, NumericType)
    ]
    return F.array(*column_specs)
