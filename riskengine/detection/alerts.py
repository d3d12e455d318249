"""Reporting on detection results: summary metrics, daily trends and ranked alerts."""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskengine.detection.model import is_alert, with_single_segment
from riskengine.detection.rules import SINGLE_RULES
from riskengine.functions.clock import utc_date
from riskengine.functions.labels import first_match
from riskengine.functions.numbers import count_ones, rate_pct
from riskengine.gold.market import with_market_context
from riskengine.gold.senders import TRANSFER_KEY
from riskengine.operators.quantiles import exact_quantiles
from riskengine.operators.ranking import ascending, top_n, with_cumulative_weight
from riskengine.operators.scaling import SEGMENT

SWEEP_LEVELS = (0.005, 0.013, 0.05, 0.1)
SCORE_BUCKETS = (75, 50)
HISTOGRAM_BINS = 10
PAGE_SIZE = 10


def _alert_sort_order() -> list[Column]:
    return [
        F.desc("anomaly_score"),
        *ascending("txn_time", "from_bank", "account_id", "amount"),
    ]


def _tier_counts() -> list[Column]:
    return [
        F.count_if(F.col("confidence_tier") == tier).alias(f"{tier.lower()}_count")
        for tier in ("HIGH", "MEDIUM", "LOW")
    ]


def summary(scored: DataFrame) -> DataFrame:
    """Return one row with counts by tier, rule and source (model or rules), and the alert score range."""
    ml_flagged = F.col("ml_flag") == 1
    rule_flagged = F.col("rule_flag") == 1
    alert_score = F.when(is_alert(), F.col("anomaly_score"))
    return scored.agg(
        F.count("*").alias("scored_rows"),
        *_tier_counts(),
        *(
            count_ones(rule).alias(rule.replace("flag", "count"))
            for rule in ("rule_flag", *SINGLE_RULES)
        ),
        F.count_if(ml_flagged & ~rule_flagged).alias("ml_only_count"),
        F.count_if(rule_flagged & ~ml_flagged).alias("rule_only_count"),
        F.count_if(is_alert() & (F.col("is_fraud") == 1)).alias("confirmed_count"),
        F.min(alert_score).alias("min_score"),
        F.max(alert_score).alias("max_score"),
    )


def contamination_sweep(
    scored: DataFrame, levels: Sequence[float] = SWEEP_LEVELS
) -> DataFrame:
    """Evaluate existing scores at each contamination level, aggregating all metrics in one pass."""
    quantiles = exact_quantiles(
        with_single_segment(scored), SEGMENT, "raw_score", [1 - c for c in levels]
    )
    thresholds = next(iter(quantiles.values()), [None] * len(levels))
    is_positive = F.col("is_fraud") == 1

    def build_metrics(level: float, threshold: float | None) -> Column:
        is_flagged = F.col("raw_score") > F.lit(threshold)
        true_positives = F.count_if(is_flagged & is_positive)
        return F.struct(
            F.lit(level).alias("contamination"),
            F.count("*").alias("scored_rows"),
            F.count_if(is_positive).alias("positives"),
            F.lit(threshold).cast("double").alias("score_cut"),
            F.count_if(is_flagged).alias("flagged"),
            true_positives.alias("true_positives"),
            F.count_if(is_flagged & (F.col("rule_flag") == 1)).alias("high_alerts"),
            F.try_divide(true_positives, F.count_if(is_flagged)).alias(
                "precision_rate"
            ),
            F.try_divide(true_positives, F.count_if(is_positive)).alias("recall_rate"),
        )

    return scored.agg(
        F.array(*map(build_metrics, levels, thresholds)).alias("all")
    ).select(F.inline("all"))


def daily_trend(scored: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return daily tier counts, mean score and score histogram, joined with the market stress flag."""
    score_bin = F.least(
        F.floor(F.col("anomaly_score") / (100 / HISTOGRAM_BINS)),
        F.lit(HISTOGRAM_BINS - 1),
    )
    histogram = F.array(
        *(F.count_if(F.col("bin") == index) for index in range(HISTOGRAM_BINS))
    )
    daily_stats = (
        scored.withColumn("bin", score_bin)
        .groupBy(utc_date("txn_time").alias("transaction_date"))
        .agg(
            F.count("*").alias("scored_rows"),
            count_ones("rule_flag").alias("rule_rows"),
            F.avg("anomaly_score").alias("avg_score"),
            *_tier_counts(),
            histogram.alias("score_histogram"),
        )
    )
    return with_market_context(daily_stats, stocks).select(
        "transaction_date",
        "scored_rows",
        "rule_rows",
        "is_market_stress_day",
        "avg_score",
        "high_count",
        "medium_count",
        "low_count",
        "score_histogram",
    )


def compare_stress_days(trend: DataFrame) -> DataFrame:
    """Aggregate `daily_trend` into one row for market stress days and one for non-stress days."""
    row_count = F.sum("scored_rows")
    alert_count = F.sum(F.col("high_count") + F.col("medium_count"))
    return trend.groupBy("is_market_stress_day").agg(
        F.count("*").alias("days"),
        row_count.alias("scored_rows"),
        (F.sum(F.col("avg_score") * F.col("scored_rows")) / row_count).alias(
            "avg_score"
        ),
        rate_pct(alert_count, row_count).alias("alert_rate_pct"),
        rate_pct(F.sum("high_count"), row_count).alias("high_alert_rate_pct"),
    )


def top_alerts(scored: DataFrame, limit: int = 20) -> DataFrame:
    """Return the highest-scoring alerts. `scored` must be enriched with investigation queue columns."""
    bucket = first_match(
        (
            (F.col("anomaly_score") >= min_score, min_score)
            for min_score in SCORE_BUCKETS
        ),
        0,
    )
    alerts = scored.filter(is_alert()).select(
        *TRANSFER_KEY,
        "entity_name",
        "anomaly_score",
        "confidence_tier",
        bucket.alias("score_bucket"),
    )
    return top_n(alerts, _alert_sort_order(), limit, "alert_rank")


@dataclass(frozen=True)
class AlertFilter:
    """Alert search criteria. An empty criterion matches all alerts."""

    text: str = ""
    tier: str | None = None
    banks: Sequence[str] = ()
    currencies: Sequence[str] = ()
    payment_format: str | None = None

    def matches(self) -> Column:
        predicates = [is_alert()]
        if self.text:
            term = F.lower(F.lit(self.text))
            predicates.append(
                F.lower("account_id").contains(term)
                | F.lower("entity_name").contains(term)
            )
        if self.tier:
            predicates.append(F.col("confidence_tier") == self.tier)
        if self.banks:
            predicates.append(F.col("bank_name").isin(*self.banks))
        if self.currencies:
            predicates.append(F.col("receiving_currency").isin(*self.currencies))
        if self.payment_format:
            predicates.append(F.col("payment_format") == self.payment_format)
        return reduce(operator.and_, predicates)


def search(
    scored: DataFrame, alert_filter: AlertFilter, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return all matching alerts with row and page numbers assigned by descending anomaly score."""
    alerts = scored.filter(alert_filter.matches()).select(
        *TRANSFER_KEY,
        "entity_name",
        "bank_name",
        "receiving_currency",
        "rule_flag",
        "anomaly_score",
        "confidence_tier",
    )
    return _with_page_numbers(alerts, page_size)


def get_alert_page(
    scored: DataFrame, alert_filter: AlertFilter, page: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of matching alerts with pagination totals, clamping `page` to the valid range."""
    alerts = scored.filter(alert_filter.matches()).select(
        *TRANSFER_KEY,
        "payment_format",
        "entity_name",
        "rule_flag",
        "anomaly_score",
        "confidence_tier",
    )
    num_alerts = alerts.count()
    num_pages = math.ceil(num_alerts / page_size)
    totals = {
        "total_alerts": F.lit(num_alerts).cast("bigint"),
        "total_pages": F.lit(num_pages).cast("bigint"),
    }
    return (
        _with_page_numbers(alerts, page_size)
        .filter(F.col("page_no") == max(min(page, num_pages), 1))
        .withColumns(totals)
    )


def _with_page_numbers(alerts: DataFrame, page_size: int) -> DataFrame:
    offset = F.col("rows_ahead")
    return with_cumulative_weight(alerts, _alert_sort_order(), F.lit(1)).select(
        *alerts.columns,
        (offset + 1).alias("row_no"),
        (F.floor(offset / page_size) + 1).alias("page_no"),
    )
