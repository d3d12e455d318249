"""The three compliance rules and their evaluation against confirmed labels."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskengine import policy
from riskengine.detection.context import with_corridor_risk
from riskengine.functions.labels import equals_normalized
from riskengine.functions.numbers import as_flag
from riskengine.operators.scaling import SegmentStats, lookup_by_segment

SINGLE_RULES = ("rule1_flag", "rule2_flag", "rule3_flag")
RULE_FLAGS = (*SINGLE_RULES, "rule_flag")


def with_rule_flags(
    transfers: DataFrame,
    corridor_risk_df: DataFrame,
    segment_stats: Mapping[str, SegmentStats],
) -> DataFrame:
    """Add a flag for each rule and a combined `rule_flag`.

    The rules match (1) high-value wires, (2) cross-currency transfers above the segment's mean
    amount and (3) transfers in high-risk corridors.
    """
    amount = F.col("amount")
    mean_amount = lookup_by_segment(
        {segment: s.means["amount"] for segment, s in segment_stats.items()}
    )
    large_wire = (amount > policy.HIGH_VALUE_WIRE_THRESHOLD) & equals_normalized(
        F.col("payment_format"), policy.WIRE
    )
    large_cross_ccy = (F.col("is_cross_currency") == 1) & (amount > mean_amount)
    high_risk_corridor = F.col("bank_pair_launder_rate") > policy.HOT_CORRIDOR_RATE_PCT
    rules = (
        large_wire,
        large_cross_ccy,
        high_risk_corridor,
        large_wire | large_cross_ccy | high_risk_corridor,
    )
    flags = dict(zip(RULE_FLAGS, map(as_flag, rules)))
    return with_corridor_risk(transfers, corridor_risk_df).withColumns(flags)


def evaluate_rules(flagged_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall, per rule and combined, in one pass."""
    is_fraud = F.col("is_fraud") == 1

    def build_metrics(rule: str):
        is_flagged = F.col(rule) == 1
        true_positives = F.count_if(is_flagged & is_fraud)
        return F.struct(
            F.lit(rule).alias("rule_name"),
            true_positives.alias("true_positives"),
            F.count_if(is_flagged & ~is_fraud).alias("false_positives"),
            F.count_if(~is_flagged & is_fraud).alias("false_negatives"),
            F.count_if(~is_flagged & ~is_fraud).alias("true_negatives"),
            F.try_divide(true_positives, F.count_if(is_flagged)).alias(
                "precision_rate"
            ),
            F.try_divide(true_positives, F.count_if(is_fraud)).alias("recall_rate"),
        )

    return flagged_df.agg(
        F.array(*map(build_metrics, RULE_FLAGS)).alias("rules")
    ).select(F.inline("rules"))
