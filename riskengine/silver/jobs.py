"""Silver jobs. They read feeds from `data_dir` and write to `lake` (a temporary lakehouse by default)."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from riskengine.functions.clock import utc_date
from riskengine.functions.numbers import count_ones
from riskengine.gold import queue
from riskengine.operators.joins import join_dimension
from riskengine.silver import transactions
from riskengine.silver.load import AUDIT_COLUMNS, SilverLoad, load_balances
from riskengine.silver.merge import DeliveryMerge
from riskengine.silver.tables import Silver
from riskengine.sources.evolution import EvolvingTable
from riskengine.sources.feeds import Feeds, time_span
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.versions import VersionedTable

WEEK = timedelta(days=7)


def silver_transactions(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Load the cleaned, deduplicated transactions used by all downstream transaction jobs."""
    silver = Silver(spark, data_dir)
    loader = SilverLoad(lake or Lakehouse.temporary(spark))
    return loader.transactions(silver.feeds["raw_transactions"], silver.watched).drop(
        *AUDIT_COLUMNS
    )


def silver_accounts(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Load the latest record for each account, with the owner's legal form encoded."""
    loader = SilverLoad(lake or Lakehouse.temporary(spark))
    return loader.accounts(Feeds(spark, data_dir)["raw_accounts"]).drop(*AUDIT_COLUMNS)


def silver_stocks(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Load one daily price series per ticker, with returns and moving averages."""
    loader = SilverLoad(lake or Lakehouse.temporary(spark))
    return loader.stocks(Feeds(spark, data_dir)["raw_stock_prices"]).drop(
        *AUDIT_COLUMNS
    )


def balance_silver(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Load the cleaned mobile-money transactions, with balance discrepancies flagged."""
    raw_df = Feeds(spark, data_dir)["mobile_transactions"]
    return load_balances(lake or Lakehouse.temporary(spark), raw_df).drop(
        *AUDIT_COLUMNS
    )


def wire_label_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show why each large cross-bank wire was, or was not, labelled as laundering."""
    silver = Silver(spark, data_dir)
    return transactions.wire_evidence(silver.feeds["raw_transactions"], silver.watched)


def silver_merge_deliveries(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Run an initial load without the last week of batches, then upsert that week into the table."""
    silver = Silver(spark, data_dir)
    raw_df = silver.feeds["raw_transactions"]
    table = DeliveryMerge(lake or Lakehouse.temporary(spark), silver.watched)
    table.merge(
        raw_df.filter(
            F.col("ingestion_timestamp") <= F.lit(time_span(raw_df).last - WEEK)
        )
    )
    table.merge(raw_df)
    return table.read()


def silver_as_of(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Commit three weekly snapshots, ending at the latest ingestion, and aggregate each by day."""
    silver = Silver(spark, data_dir)
    table = VersionedTable(lake or Lakehouse.temporary(spark), "versioned_transactions")
    latest_ingestion_time = time_span(silver.feeds["raw_transactions"]).last
    snapshot_times = [latest_ingestion_time - weeks * WEEK for weeks in (2, 1, 0)]
    versions = [
        table.commit(silver.transactions_known_at(as_of), as_of)
        for as_of in snapshot_times
    ]
    snapshot_dfs = [
        table.version(version).withColumns(
            {"version_no": F.lit(version), "as_of": F.lit(as_of)}
        )
        for version, as_of in zip(versions, snapshot_times)
    ]
    return (
        reduce(DataFrame.unionByName, snapshot_dfs)
        .groupBy("version_no", utc_date("ts").alias("transaction_date"), "as_of")
        .agg(
            F.count("*").alias("total_transactions"),
            count_ones("is_laundering").alias("laundering_count"),
            F.count_if("risk_flag").alias("flagged_count"),
            F.sum("amount_paid").alias("total_amount"),
        )
    )


def silver_schema_evolution(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Add a score column to a silver table and rename its risk flag, then append the last week."""
    lake = lake or Lakehouse.temporary(spark)
    transactions_df = Silver(spark, data_dir).stored_transactions
    is_last_week = F.col("ts") > F.lit(time_span(transactions_df, "ts").last - WEEK)

    table = EvolvingTable(lake, "evolved_transactions")
    lake.replace(table.name, transactions_df.filter(~is_last_week))
    table.add_column("aml_score", DoubleType())
    table.rename_column("risk_flag", "is_high_risk")

    priorities_df = queue.compute_priorities(transactions_df).selectExpr(
        "account_id AS account", "priority_score"
    )
    table.append(
        join_dimension(
            transactions_df.filter(is_last_week),
            priorities_df,
            ["account"],
            transactions.KEY,
        )
        .withColumn("aml_score", F.coalesce("priority_score", F.lit(0.0)))
        .withColumnRenamed("risk_flag", "is_high_risk")
    )
    return table.read().select(
        *transactions.KEY, "is_laundering", "is_high_risk", "aml_score"
    )
