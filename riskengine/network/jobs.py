"""Network analysis jobs. Each reads silver transfers from `lake` if given, else the feeds in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from riskengine.network import layering, rings, round_trips, smurfing
from riskengine.plans.tables import Tables
from riskengine.silver.tables import TRANSFERS
from riskengine.sources.lakehouse import Lakehouse


def laundering_rings(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Group accounts connected by laundering transfers, so that each ring becomes one case."""
    return rings.laundering_rings(Tables(spark, data_dir, lake)[TRANSFERS])


def bank_routing_rank(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Score banks by how much laundered money passes through them, directly or indirectly."""
    return rings.bank_routing_rank(Tables(spark, data_dir, lake)[TRANSFERS])


def layering_chains(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Trace chains of transfers that forward funds within 72 hours, switching currency at each hop."""
    return layering.layering_chains(Tables(spark, data_dir, lake)[TRANSFERS])


def round_trip_accounts(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Find the accounts whose funds return to them within a week and five transfers."""
    return round_trips.round_trip_accounts(Tables(spark, data_dir, lake)[TRANSFERS])


def smurfing_fans(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Find the accounts that pay, or are paid by, five or more counterparties via ACH within three days."""
    return smurfing.smurfing_fans(Tables(spark, data_dir, lake)[TRANSFERS])
