"""Peer rankings, case files, alert evidence and worklists for account investigations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskengine.detection.model import is_alert
from riskengine.functions.labels import legal_form_name, tags
from riskengine.operators.joins import join_dimension
from riskengine.operators.ranking import ascending, top_n, with_cumulative_weight

PEER_GROUP_SIZE = 25

# Risk signal types, strongest first.
RISK_SIGNALS = ("dual", "cross_currency", "high_value_wire", "ml", "rule")


def peer_ranking(queue: DataFrame, count: int = PEER_GROUP_SIZE) -> DataFrame:
    """Return the top `count` queued accounts, ranked by total amount."""
    peers = queue.select(
        "account_id",
        "entity_name",
        "bank_name",
        "total_amount",
        "indicator_count",
        "cross_currency_count",
        "high_value_wire_count",
        "priority_score",
    )
    return top_n(
        peers, [F.desc("total_amount"), *ascending("account_id")], count, "peer_rank"
    )


def build_case_files(
    queue: DataFrame, context: DataFrame, corridors: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Enrich each non-null queued account with its activity, primary corridor and owner profile."""
    corridor_key = ["primary_from_bank", "primary_to_bank"]
    peer_ranks = F.broadcast(peer_ranking(queue).select("account_id", "peer_rank"))
    activity = context.select(
        "account_id", "transaction_count", "off_hours_count", *corridor_key
    )
    case_files = (
        queue.select("account_id", "priority_score", "total_amount", "entity_name")
        .dropna(subset="account_id")
        .join(peer_ranks, "account_id", "left")
        .join(activity, "account_id", "left")
    )
    corridor_stats = corridors.selectExpr(
        "from_bank AS primary_from_bank",
        "to_bank AS primary_to_bank",
        "transaction_count AS corridor_transactions",
        "laundering_rate_pct AS corridor_rate_pct",
    )
    owner_profiles = profiles.selectExpr(
        "entity_name",
        "entity_type_encoded AS entity_type",
        "total_volume_usd AS entity_volume",
        "laundering_rate_pct AS entity_rate_pct",
        "banks_involved AS entity_banks",
    )
    case_files = join_dimension(
        case_files, corridor_stats, corridor_key, ["account_id"]
    )
    case_files = join_dimension(
        case_files, owner_profiles, ["entity_name"], ["account_id"]
    )
    return case_files.withColumn("entity_type", legal_form_name(F.col("entity_type")))


def evidence(scored: DataFrame) -> DataFrame:
    """Return each non-null account's alert counts by signal and max score percentile among all alerts."""

    def count_alerts(*flags: str) -> Column:
        condition = is_alert()
        for flag in flags:
            condition &= F.col(flag) == 1
        return F.count_if(condition)

    alert_score = F.when(is_alert(), F.col("anomaly_score"))
    account_stats = (
        scored.dropna(subset="account_id")
        .groupBy("account_id")
        .agg(
            count_alerts().alias("alert_count"),
            count_alerts("ml_flag").alias("ml_count"),
            count_alerts("rule_flag").alias("rule_count"),
            count_alerts("ml_flag", "rule_flag").alias("dual_count"),
            count_alerts("rule1_flag").alias("rule1_count"),
            count_alerts("rule2_flag").alias("rule2_count"),
            count_alerts("rule3_flag").alias("rule3_count"),
            count_alerts("is_cross_currency").alias("cross_currency_count"),
            count_alerts("is_high_value_wire").alias("high_value_wire_count"),
            F.max(alert_score).alias("max_score"),
            F.avg(alert_score).alias("avg_score"),
        )
    )
    with_percentiles = join_dimension(
        account_stats, _score_percentiles(scored), ["max_score"], ["account_id"]
    )
    return with_percentiles.withColumn(
        "facts",
        tags(*((F.col(f"{signal}_count") > 0, signal) for signal in RISK_SIGNALS)),
    )


def _score_percentiles(scored: DataFrame) -> DataFrame:
    """Return the percentage of alerts below each distinct alert score, truncated to an integer."""
    score_counts = (
        scored.filter(is_alert())
        .groupBy(F.col("anomaly_score").alias("max_score"))
        .count()
    )
    ranked = with_cumulative_weight(score_counts, [F.asc("max_score")], F.col("count"))
    total_alerts = ranked.select(F.sum("count")).scalar()
    percentile = (F.col("rows_ahead") * 100 / total_alerts).cast("int")
    return ranked.select("max_score", percentile.alias("score_percentile"))


def build_worklist(queue: DataFrame, scored: DataFrame) -> DataFrame:
    """List non-null queued or alerted accounts, scored by the greater of priority and max alert score."""
    alerted_accounts = (
        scored.filter(is_alert())
        .groupBy("account_id")
        .agg(F.max("anomaly_score").alias("max_score"))
    )
    reasons = tags(
        (F.col("is_laundering") == 1, "LAUNDERING"),
        (
            F.col("flag_multi_risk") == 1,
            F.format_string("%dx indicators", "indicator_count"),
        ),
    )
    return (
        queue.join(alerted_accounts, "account_id", "full")
        .dropna(subset="account_id")
        .select(
            "account_id",
            "priority_score",
            "max_score",
            F.greatest(F.col("priority_score").cast("double"), "max_score").alias(
                "worklist_score"
            ),
            reasons.alias("reasons"),
        )
    )
