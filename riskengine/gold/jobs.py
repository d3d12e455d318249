"""Jobs that each build one gold table from silver in `lake`, or from `data_dir` feeds if no lake is given.

Each job overwrites the table of the same name in `lake` (or a temporary lakehouse) and returns the
stored rows. To rebuild all tables at once, see `riskengine.plans.refresh`.
"""

from pyspark.sql import DataFrame, SparkSession

from riskengine.gold import wallets
from riskengine.plans.tables import Tables
from riskengine.sources.lakehouse import Lakehouse


def daily_transaction_summary(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rebuild daily transfer counts, volume, laundering metrics and distinct sender counts."""
    return Tables(spark, data_dir, lake).rebuild("daily_transaction_summary")


def hourly_pattern_analysis(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rebuild activity and laundering metrics by hour of day and payment format."""
    return Tables(spark, data_dir, lake).rebuild("hourly_pattern_analysis")


def fraud_rate_by_type(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rebuild the laundering rate per payment format."""
    return Tables(spark, data_dir, lake).rebuild("fraud_rate_by_type")


def entity_laundering_profile(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rebuild volume, laundering rate and bank count per account owner."""
    return Tables(spark, data_dir, lake).rebuild("entity_laundering_profile")


def cross_bank_flow(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rebuild volume and laundering rate for high-volume bank corridors, including bank names."""
    return Tables(spark, data_dir, lake).rebuild("cross_bank_flow")


def high_risk_accounts(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rebuild the table of senders with more than one risk-flagged transfer."""
    return Tables(spark, data_dir, lake).rebuild("high_risk_accounts")


def aml_risk_indicators(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rebuild the table of all cleaned transfers in the schema used by detection jobs."""
    return Tables(spark, data_dir, lake).rebuild("aml_risk_indicators")


def flagged_account_transactions(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rebuild the table of all transfers for accounts that sent a risk-flagged transfer."""
    return Tables(spark, data_dir, lake).rebuild("flagged_account_transactions")


def investigation_queue(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rebuild the queue of accounts to investigate, with risk metrics and a priority from 70 to 100."""
    return Tables(spark, data_dir, lake).rebuild("investigation_queue")


def transaction_market_context(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rebuild daily laundering metrics and intensity, with lead bank stock prices and market stress."""
    return Tables(spark, data_dir, lake).rebuild("transaction_market_context")


def daily_stock_summary(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rebuild prices, volume and return per ticker and trading day."""
    return Tables(spark, data_dir, lake).rebuild("daily_stock_summary")


def moving_averages(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rebuild each ticker's moving average close over 7 and 30 trading days."""
    return Tables(spark, data_dir, lake).rebuild("moving_averages")


def volatility_metrics(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rebuild each ticker's rolling volatility over 7 and 30 trading days."""
    return Tables(spark, data_dir, lake).rebuild("volatility_metrics")


def stocks_performance_ranking(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rebuild the ranking of all tickers by total return over the full period."""
    return Tables(spark, data_dir, lake).rebuild("stocks_performance_ranking")


def balance_discrepancy_summary(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rebuild the table of mobile-money transfers whose sender balance does not reconcile."""
    return Tables(spark, data_dir, lake).rebuild("balance_discrepancy_summary")


def balance_high_risk_accounts(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rebuild the table of all wallets with repeated balance discrepancies and return the top 20."""
    return wallets.top_offenders(
        Tables(spark, data_dir, lake).rebuild("balance_high_risk_accounts")
    )
