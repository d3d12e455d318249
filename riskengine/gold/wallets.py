"""Gold tables for the mobile-money feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskengine.functions.numbers import count_ones, exact_sum, rate_pct
from riskengine.operators.ranking import top_n

DISCREPANCY_KEY = ("step", "account_id", "name_dest", "amount")


def discrepancies(balances: DataFrame) -> DataFrame:
    """Return transfers with a sender balance discrepancy of at least one cent."""
    return (
        balances.filter("is_balance_discrepancy")
        .withColumnRenamed("name_orig", "account_id")
        .select(
            *DISCREPANCY_KEY,
            "txn_type",
            "old_balance_orig",
            "new_balance_orig",
            "old_balance_dest",
            "new_balance_dest",
            "balance_gap",
            "is_fraud",
        )
    )


def repeat_offenders(balances: DataFrame) -> DataFrame:
    """Aggregate all transfers by non-null sender wallet, keeping wallets with at least two discrepancies."""
    return (
        balances.filter(F.col("name_orig").isNotNull())
        .groupBy(F.col("name_orig").alias("account_id"))
        .agg(
            F.count("*").alias("total_transactions"),
            F.count_if("is_balance_discrepancy").alias("discrepancy_count"),
            F.round(exact_sum("amount"), 2).alias("total_amount_transacted"),
        )
        .filter(F.col("discrepancy_count") >= 2)
    )


def top_offenders(offenders: DataFrame, count: int = 20) -> DataFrame:
    sort_order = [
        F.desc("discrepancy_count"),
        F.desc("total_amount_transacted"),
        F.asc("account_id"),
    ]
    return top_n(offenders, sort_order, count, "risk_rank")


def aggregate_activity(balances: DataFrame, *group_cols: str) -> DataFrame:
    """Compute transaction count, average amount, and fraud and discrepancy metrics per group."""
    total_count = F.count("*")
    fraud_count = count_ones("is_fraud")
    discrepancy_count = F.count_if("is_balance_discrepancy")
    return balances.groupBy(*group_cols).agg(
        total_count.alias("transaction_count"),
        F.avg("amount").alias("avg_amount"),
        fraud_count.alias("fraud_count"),
        discrepancy_count.alias("discrepancy_count"),
        rate_pct(fraud_count, total_count).alias("fraud_rate_pct"),
        rate_pct(discrepancy_count, total_count).alias("discrepancy_rate_pct"),
    )
