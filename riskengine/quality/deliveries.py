"""Data quality monitors for raw deliveries, to be reviewed before any data is promoted."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, TimestampType

from riskengine.bronze.layouts import LAYOUTS
from riskengine.bronze.records import parse_file_headers
from riskengine.functions.clock import HOUR, utc_date, utc_text
from riskengine.functions.labels import mapped
from riskengine.functions.numbers import finite_or_null
from riskengine.quality.checks import QualityError
from riskengine.silver import accounts, stocks, transactions
from riskengine.sources.scratch import materialize

STALE_AFTER_HOURS = 24

GATES = {
    "raw_transactions": transactions.raw_faults,
    "raw_accounts": accounts.faults,
    "raw_stock_prices": stocks.faults,
}


def delivery_date() -> Column:
    return utc_date("ingestion_timestamp").alias("delivery_date")


def _union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table reports, prepending a `table_name` column."""
    labeled_dfs = [
        df.select(F.lit(name).alias("table_name"), "*") for name, df in reports.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)


def gate_report(feeds: Mapping[str, DataFrame], fail_fast: bool = False) -> DataFrame:
    """Count failing rows per delivery and silver quality gate. With `fail_fast`, raise on any failure."""

    def count_violations(df: DataFrame, violations: dict[str, Column]) -> DataFrame:
        counts = [
            F.count_if(condition).alias(name) for name, condition in violations.items()
        ]
        return (
            df.groupBy(delivery_date())
            .agg(F.count("*").alias("checked_rows"), *counts)
            .unpivot(
                ["delivery_date", "checked_rows"],
                list(violations),
                "check_name",
                "failing_rows",
            )
            .select("delivery_date", "check_name", "checked_rows", "failing_rows")
        )

    report = _union_reports(
        {name: count_violations(df, GATES[name]()) for name, df in feeds.items()}
    )
    report = report.withColumn("passed", F.col("failing_rows") == 0)
    if fail_fast:
        report = materialize(report)
        if failure := report.filter(~F.col("passed")).orderBy(*report.columns).first():
            raise QualityError(f"a delivery failed its gate: {failure.asDict()}")
    return report


def summarize_rejections(rejected: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and first and last `delivery_date` per table and non-null `reason`."""
    reasons = _union_reports(
        {name: df.select("reason", "delivery_date") for name, df in rejected.items()}
    )
    counts = reasons.groupBy("table_name", "reason").agg(
        F.count("reason").alias("rejected_rows"),
        F.min("delivery_date").alias("first_seen"),
        F.max("delivery_date").alias("last_seen"),
    )
    return counts.filter("rejected_rows > 0")


def count_duplicates_by_delivery(raw_df: DataFrame) -> DataFrame:
    """Count transfers duplicated within each delivery date or resent from an earlier one.

    Duplicates are pre-aggregated so that the window processes one row per key and date.
    """
    key_columns = ["txn_timestamp", "from_bank", "account", "amount_paid"]
    first_seen = F.min("delivery_date").over(Window.partitionBy(*key_columns))
    row_count = F.col("row_count")
    copies_per_key = F.col("row_count") / F.col("distinct_keys")
    return (
        raw_df.groupBy(*key_columns, delivery_date())
        .count()
        .withColumn("is_resent", F.col("delivery_date") > first_seen)
        .groupBy("delivery_date")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_keys"),
            F.count_if(F.col("count") > 1).alias("repeated_keys"),
            F.count_if("is_resent").alias("resent_keys"),
        )
        .withColumns(
            {
                "copies_per_key": copies_per_key,
                "is_doubled": copies_per_key >= 2,
                "ratio_to_previous": row_count
                / F.lag(row_count).over(Window.orderBy("delivery_date")),
            }
        )
    )


def _column_profile(field: StructField) -> Column:
    column = F.col(field.name)
    numeric_range = [F.lit(None)] * 2
    text_range = [F.lit(None)] * 2
    if isinstance(field.dataType, NumericType):
        finite_value = finite_or_null(column.cast("double"))
        value_kind = "number"
        numeric_range = [F.min(finite_value), F.max(finite_value)]
    elif isinstance(field.dataType, TimestampType):
        value_kind = "time"
        text_range = [utc_text(F.min(column)), utc_text(F.max(column))]
    else:
        value_kind = "text"
        text_range = [F.min(column), F.max(column)]
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(value_kind).alias("value_kind"),
        F.count("*").alias("row_count"),
        F.count_if(column.isNull()).alias("null_count"),
        numeric_range[0].cast("double").alias("min_number"),
        numeric_range[1].cast("double").alias("max_number"),
        text_range[0].cast("string").alias("min_text"),
        text_range[1].cast("string").alias("max_text"),
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the null count, minimum and maximum of every column in a single pass per table."""

    def profile_table(df: DataFrame) -> DataFrame:
        column_profiles = F.array(*map(_column_profile, df.schema.fields))
        return df.agg(column_profiles.alias("columns")).select(F.inline("columns"))

    return _union_reports({name: profile_table(df) for name, df in tables.items()})


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Return the added and missing columns of each delivered file relative to its expected layout."""
    expected_by_dataset = {
        layout.dataset: F.lit(layout.expected_headers) for layout in LAYOUTS
    }
    expected_columns = mapped(F.col("dataset"), expected_by_dataset)
    actual_columns = F.coalesce(F.array_compact("names"), F.array())
    schema_diff = F.create_map(
        F.lit("added"),
        F.array_except(actual_columns, expected_columns),
        F.lit("missing"),
        F.array_except(expected_columns, actual_columns),
    )
    return (
        parse_file_headers(lines.filter(F.col("dataset").isin(*expected_by_dataset)))
        .select("*", F.explode(schema_diff).alias("drift_kind", "columns"))
        .withColumn("column_name", F.explode("columns"))
        .select("file_name", "column_name", "dataset", "delivered_on", "drift_kind")
    )


def check_freshness(
    feeds: Mapping[str, DataFrame],
    check_time: datetime | None = None,
    stale_after_hours: float = STALE_AFTER_HOURS,
) -> DataFrame:
    """Return the age of each feed's latest delivery at `check_time` (default: the latest across feeds)."""

    def get_latest_delivery(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("ingestion_timestamp")
            .count()
            .agg(
                F.max("ingestion_timestamp").alias("last_ingested_at"),
                F.coalesce(F.max_by("count", "ingestion_timestamp"), F.lit(0)).alias(
                    "last_delivery_rows"
                ),
            )
        )

    as_of = (
        F.lit(check_time)
        if check_time
        else F.max("last_ingested_at").over(Window.partitionBy())
    )
    age_hours = (F.unix_micros(as_of) - F.unix_micros("last_ingested_at")) / (
        HOUR * 1e6
    )
    return (
        _union_reports({name: get_latest_delivery(df) for name, df in feeds.items()})
        .withColumn("age_hours", age_hours)
        .withColumn(
            "is_stale", F.coalesce(F.col("age_hours") > stale_after_hours, F.lit(True))
        )
    )
