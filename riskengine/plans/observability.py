"""Audit log reports covering lineage, run and test history, and build slowdowns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskengine.functions.numbers import is_true
from riskengine.plans import audit
from riskengine.plans.refresh import GOLD_MODELS
from riskengine.silver.tables import SILVER_SOURCES
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.scratch import create_small_df

# Flag a slowdown when a build exceeds its average duration by both this factor and this many seconds.
SLOWDOWN_FACTOR = 1.5
SLOWDOWN_SECONDS = 1.0


def audit_report(lake: Lakehouse) -> DataFrame:
    """Return one summary row per silver table, gold table and stage in the audit log."""
    steps_df = _read_audit_table(lake, audit.STEPS_TABLE, audit.STEPS_SCHEMA)
    tests_df = _read_audit_table(lake, audit.TESTS_TABLE, audit.TESTS_SCHEMA)
    empty_array = F.array().cast("array<string>")
    array_cols = ("built_from", "source_feeds", "failing_tests")
    return (
        _run_history(steps_df)
        .join(_build_lineage(lake), "name", "left")
        .join(_test_history(tests_df), "name", "left")
        .fillna(0, ["tests_run", "tests_failed"])
        .withColumns({name: F.coalesce(name, empty_array) for name in array_cols})
    )


def build_run_report(lake: Lakehouse) -> DataFrame:
    """Return one row per run and table or stage, with its status, checks and comparison to prior runs.

    Runs are numbered by start time. Only the audit tables are read.
    """
    steps_df = _read_audit_table(lake, audit.STEPS_TABLE, audit.STEPS_SCHEMA)
    is_failed = ~F.col("passed")
    checks_df = (
        _read_audit_table(lake, audit.TESTS_TABLE, audit.TESTS_SCHEMA)
        .groupBy("run_id", F.col("table_name").alias("name"))
        .agg(
            F.count("*").cast("int").alias("checks_run"),
            F.count_if(is_failed).cast("int").alias("checks_failed"),
            F.sort_array(F.collect_list(F.when(is_failed, F.col("test_name")))).alias(
                "failed_checks"
            ),
        )
    )
    run_starts_df = steps_df.groupBy("run_id").agg(
        F.min("recorded_at").alias("began_at")
    )
    runs_df = run_starts_df.withColumn(
        "run_no", F.row_number().over(Window.orderBy("began_at", "run_id"))
    )
    prior_runs_window = (
        Window.partitionBy("name")
        .orderBy("run_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    successful_duration = F.when(_is_successful(), F.col("seconds"))
    empty_array = F.array().cast("array<string>")
    array_cols = ("failed_checks", "built_from", "source_feeds")
    return (
        steps_df.join(runs_df, "run_id")
        .join(checks_df, ["run_id", "name"], "left")
        .join(_build_lineage(lake), "name", "left")
        .withColumn("usual_seconds", F.avg(successful_duration).over(prior_runs_window))
        .select(
            "run_no",
            "run_date",
            "kind",
            "name",
            "status",
            "figure",
            (
                F.col("figure")
                - F.last("figure", ignorenulls=True).over(prior_runs_window)
            ).alias("figure_change"),
            "seconds",
            F.last(successful_duration, ignorenulls=True)
            .over(prior_runs_window)
            .alias("previous_seconds"),
            "usual_seconds",
            _is_slowing(successful_duration, F.col("usual_seconds")).alias(
                "is_slowing"
            ),
            *(
                F.coalesce(name, F.lit(0)).alias(name)
                for name in ("checks_run", "checks_failed")
            ),
            *(F.coalesce(name, empty_array).alias(name) for name in array_cols),
        )
    )


def _is_successful() -> Column:
    return F.col("status").isin(audit.OK, audit.WARN)


def _is_slowing(seconds: Column, baseline: Column) -> Column:
    return is_true(
        seconds > F.greatest(baseline * SLOWDOWN_FACTOR, baseline + SLOWDOWN_SECONDS)
    )


def _read_audit_table(lake: Lakehouse, table: str, schema: str) -> DataFrame:
    return (
        lake[table] if lake.exists(table) else create_small_df(lake.spark, [], schema)
    )


def _build_lineage(lake: Lakehouse) -> DataFrame:
    silver_rows = [(table, feeds, feeds) for table, feeds in SILVER_SOURCES.items()]
    gold_rows = [
        (
            table,
            sources,
            [feed for source in sources for feed in SILVER_SOURCES[source]],
        )
        for table, (_, sources) in GOLD_MODELS.items()
    ]
    schema = "name string, built_from array<string>, source_feeds array<string>"
    return create_small_df(lake.spark, silver_rows + gold_rows, schema)


def _run_history(steps_df: DataFrame) -> DataFrame:
    """Summarize run counts and the latest result per step. Durations cover successful runs only."""
    succeeded = _is_successful()
    last_success_at = F.max(F.when(succeeded, F.col("recorded_at"))).over(
        Window.partitionBy("name")
    )
    return (
        steps_df.withColumn("is_last", F.col("recorded_at") == last_success_at)
        .groupBy("name", "kind")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("status") == audit.FAILED).alias("failed_runs"),
            F.max("recorded_at").alias("last_run_at"),
            F.max_by("status", "recorded_at").alias("last_status"),
            F.max_by("figure", "recorded_at").alias("last_figure"),
            F.max(F.when(F.col("is_last"), F.col("seconds"))).alias("last_seconds"),
            F.avg(F.when(succeeded & ~F.col("is_last"), F.col("seconds"))).alias(
                "usual_seconds"
            ),
        )
        .withColumn(
            "is_slowing", _is_slowing(F.col("last_seconds"), F.col("usual_seconds"))
        )
    )


def _test_history(tests_df: DataFrame) -> DataFrame:
    per_test_df = tests_df.groupBy(F.col("table_name").alias("name"), "test_name").agg(
        F.count("*").alias("runs"),
        F.count_if(~F.col("passed")).alias("failures"),
        F.max_by("passed", "recorded_at").alias("passes_now"),
    )
    failing_test_name = F.when(~F.col("passes_now"), F.col("test_name"))
    return per_test_df.groupBy("name").agg(
        F.sum("runs").alias("tests_run"),
        F.sum("failures").alias("tests_failed"),
        F.sort_array(F.collect_list(failing_test_name)).alias("failing_tests"),
    )
