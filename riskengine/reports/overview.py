"""Portfolio-level summary metrics and rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskengine import policy
from riskengine.functions.clock import is_off_hours
from riskengine.functions.labels import UNKNOWN, amount_label, legal_form_name, mapped
from riskengine.functions.numbers import (
    count_ones,
    percent,
    rate_pct,
    round_half_up,
    sum_or_zero,
)
from riskengine.gold.activity import CORRIDOR_KEY
from riskengine.operators.ranking import ascending, top_n_per_key, top_n

CORRIDOR_SIZES = (100, 500)


def top_value_transactions(transfers: DataFrame, count: int = 10) -> DataFrame:
    selected_df = transfers.select(
        "ts",
        "from_bank",
        "account",
        "to_bank",
        "account_1",
        "amount_paid",
        "payment_currency",
        "payment_format",
        "is_laundering",
    )
    order_by = [F.desc("amount_paid"), *ascending("ts", "from_bank", "account")]
    return top_n(selected_df, order_by, count, "value_rank")


def top_risk_accounts(high_risk_accounts: DataFrame, count: int = 20) -> DataFrame:
    amount_col = "total_amount_transacted"
    selected_df = high_risk_accounts.select(
        "account_id", "indicator_count", F.round(amount_col, 2).alias(amount_col)
    )
    order_by = [F.desc("indicator_count"), F.desc(amount_col), *ascending("account_id")]
    ranked_df = top_n(selected_df, order_by, count, "risk_rank")
    return ranked_df.withColumn("amount_label", amount_label(F.col(amount_col)))


def dashboard_totals(fraud_rates: DataFrame, top_accounts_df: DataFrame) -> DataFrame:
    """One row from `fraud_rate_by_type` and `top_risk_accounts`, stacked and totalled."""
    return fraud_rates.unionByName(top_accounts_df, allowMissingColumns=True).agg(
        sum_or_zero("total_transactions").alias("total_transactions"),
        sum_or_zero("fraud_count").alias("total_fraud"),
        F.try_divide(F.sum("fraud_count"), F.sum("total_transactions")).alias(
            "fraud_rate"
        ),
        F.count("risk_rank").alias("flagged_accounts"),
        sum_or_zero("total_amount_transacted").alias("total_exposure"),
    )


def portfolio_summary(queue: DataFrame) -> DataFrame:
    account_count = F.count("*")
    confirmed_count = count_ones("is_laundering")
    sar_eligible_count = count_ones("flag_confirmed_fraud")
    return queue.agg(
        account_count.alias("total_flagged_accounts"),
        confirmed_count.alias("confirmed_laundering_accounts"),
        sar_eligible_count.alias("sar_eligible_accounts"),
        count_ones("flag_multi_risk").alias("multi_indicator_accounts"),
        F.round(F.avg("priority_score"), 2).alias("avg_priority_score"),
        F.max("priority_score").alias("max_priority_score"),
        sum_or_zero("total_amount").alias("total_exposure_usd"),
        sum_or_zero("cross_currency_count").alias("total_cross_currency_txns"),
        sum_or_zero("high_value_wire_count").alias("total_high_value_wires"),
        percent(confirmed_count, account_count).alias("confirmation_rate_pct"),
        percent(sar_eligible_count, account_count).alias("sar_rate_pct"),
    )


def typology_breakdown(fraud_rates: DataFrame) -> DataFrame:
    """Map the small set of payment formats to AML typologies and rank them by laundering rate."""
    order_by = [
        F.desc("fraud_rate_pct"),
        F.desc("fraud_count"),
        *ascending("payment_format"),
    ]
    return fraud_rates.select(
        "payment_format",
        mapped(F.col("payment_format"), policy.TYPOLOGIES, UNKNOWN).alias(
            "aml_typology"
        ),
        "total_transactions",
        F.col("fraud_count").alias("laundering_count"),
        F.col("fraud_rate_pct").alias("laundering_rate_pct"),
        F.row_number().over(Window.orderBy(*order_by)).alias("rate_rank"),
    )


def hourly_trend(hourly_patterns: DataFrame) -> DataFrame:
    """Aggregate `hourly_pattern_analysis` by hour of day across all payment formats."""
    transaction_count = F.sum("transaction_count")
    laundering_count = F.sum("fraud_count")
    hour_label = F.when(is_off_hours(F.col("hour_of_day")), "OFF-HOURS").otherwise(
        "business hours"
    )
    return hourly_patterns.groupBy("hour_of_day").agg(
        transaction_count.alias("transaction_count"),
        (
            F.sum(F.col("avg_amount") * F.col("transaction_count")) / transaction_count
        ).alias("avg_amount"),
        laundering_count.alias("laundering_count"),
        rate_pct(laundering_count, transaction_count).alias("laundering_rate_pct"),
        hour_label.alias("hour_label"),
    )


def peak_hours(hourly_patterns: DataFrame, count: int = 5) -> DataFrame:
    hourly_df = hourly_trend(hourly_patterns).select(
        "hour_of_day", "laundering_count", "hour_label"
    )
    return top_n(
        hourly_df,
        [F.desc("laundering_count"), F.asc("hour_of_day")],
        count,
        "hour_rank",
    )


def hottest_corridors(
    corridors: DataFrame, sizes: Sequence[int] = CORRIDOR_SIZES, count: int = 10
) -> DataFrame:
    """Return the top corridors by laundering rate above each transaction count threshold in `sizes`."""
    order_by = [
        F.desc("laundering_rate_pct"),
        F.desc("laundering_count"),
        *ascending(*CORRIDOR_KEY),
    ]
    eligible_df = corridors.withColumn(
        "min_transactions", F.explode(F.lit(list(sizes)))
    ).filter("transaction_count > min_transactions")
    return top_n_per_key(
        eligible_df, ["min_transactions"], order_by, count, "corridor_rank"
    ).select(
        "min_transactions",
        "corridor_rank",
        *CORRIDOR_KEY,
        F.concat("from_bank_name", F.lit(" to "), "to_bank_name").alias("corridor"),
        "transaction_count",
        "total_volume_usd",
        "laundering_count",
        "laundering_rate_pct",
        "cross_currency_count",
    )


def entity_risk_distribution(profiles: DataFrame) -> DataFrame:
    """Aggregate laundering metrics by legal form. Averages weight each entity equally."""
    return profiles.groupBy("entity_type_encoded").agg(
        F.count("*").alias("entity_count"),
        F.sum("laundering_count").alias("total_laundering"),
        round_half_up(F.avg("laundering_rate_pct"), 4).alias("avg_laundering_rate"),
        F.sum("total_volume_usd").alias("total_volume"),
        F.round(F.avg("banks_involved"), 2).alias("avg_banks_involved"),
    )


def entity_type_counts(accounts_df: DataFrame) -> DataFrame:
    return accounts_df.groupBy("entity_type_encoded").agg(
        legal_form_name(F.col("entity_type_encoded")).alias("entity_type"),
        F.count("*").alias("account_count"),
        F.count_distinct("bank_name").alias("bank_count"),
    )
