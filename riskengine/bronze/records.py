"""Parse lines from multiple CSV files into one typed DataFrame, using each file's own header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from riskengine.bronze.layouts import DatasetLayout
from riskengine.functions import csv_text
from riskengine.functions.evaluation import with_pushdown_barrier
from riskengine.functions.labels import first_match
from riskengine.operators.joins import join_dimension

HEADER_LINE = 1


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line with its normalized column `names` (null if malformed)."""
    return (
        lines.filter(F.col("line_no") == HEADER_LINE)
        .withColumn(
            "names",
            csv_text.normalize_header_names(csv_text.split_record(F.col("line_text"))),
        )
        .withColumn("names", csv_text.suffix_duplicate_names(F.col("names")))
    )


def parse_lines(lines: DataFrame, layout: DatasetLayout) -> DataFrame:
    """Parse non-header lines into the layout's columns, setting a rejection `reason` on invalid lines.

    Each file's column positions are joined in as a small lookup to avoid shuffling the lines.
    """
    columns = StructType.fromDDL(layout.schema).fields
    positions = [
        F.array_position("names", layout.header_of(c.name)).cast("int") - 1
        for c in columns
    ]
    headers = parse_file_headers(lines).select(
        "file_name",
        F.array_size("names").alias("width"),
        F.array(positions).alias("at"),
    )
    raw_cols = {
        column.name: csv_text.field_text(F.get("fields", F.col("at")[index]))
        for index, column in enumerate(columns)
    }
    numeric_cols = {
        column.name: csv_text.cast_or_null(F.col(column.name), column.dataType)
        for column in columns
        if not isinstance(column.dataType, StringType)
    }
    rejection_rules = [
        (F.col("width").isNull(), "no_header"),
        (F.col("fields").isNull(), "broken_quoting"),
        (F.array_size("fields") != F.col("width"), "wrong_field_count"),
        *(
            (F.col(name).isNotNull() & numeric_cols[name].isNull(), f"bad_{name}")
            for name in numeric_cols
        ),
    ]
    return (
        join_dimension(
            lines.filter(F.col("line_no") != HEADER_LINE),
            headers,
            ["file_name"],
            ["line_no"],
        )
        .withColumn(
            "fields", with_pushdown_barrier(csv_text.split_record(F.col("line_text")))
        )
        .withColumns(raw_cols)
        .withColumns({"reason": first_match(rejection_rules), **numeric_cols})
        .drop("fields", "width", "at")
    )
