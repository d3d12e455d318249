"""Anomaly detection for bank transfers. Trees are fitted on samples, but every transfer is scored."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskengine import policy
from riskengine.detection.context import (
    corridor_records,
    prepare_detector_input,
    with_queue_priority,
)
from riskengine.detection.model import (
    AnomalyModel,
    confidence_tier,
    fit_and_score,
    is_alert,
    with_single_segment,
)
from riskengine.detection.rules import with_rule_flags
from riskengine.functions.labels import equals_normalized
from riskengine.functions.numbers import as_flag
from riskengine.gold.activity import aggregate_corridors
from riskengine.gold.senders import TRANSFER_KEY, aml_risk_indicators
from riskengine.operators.scaling import (
    SEGMENT,
    fit_scaling,
    standardize,
    z_score_column_names,
)
from riskengine.parallel import run_concurrently
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.scratch import materialize

MODEL_NAME = "anomaly_model"

# Model features: amount, payment format and cross-currency flags, plus amount interaction terms.
FEATURES = (
    "amount",
    "log_amount",
    "is_cross_currency",
    "is_high_value_wire",
    "is_wire",
    "is_ach",
    "amount_x_cross_ccy",
    "amount_x_wire",
)

# Silver columns that detection never reads.
UNUSED_COLUMNS = ("account_1", "amount_received")


def with_features(df: DataFrame) -> DataFrame:
    amount = F.col("amount")
    payment_format = F.col("payment_format")
    is_wire = as_flag(equals_normalized(payment_format, policy.WIRE))
    return df.withColumns(
        {
            "log_amount": F.log1p(amount),
            "is_wire": is_wire,
            "is_ach": as_flag(equals_normalized(payment_format, policy.ACH)),
            "amount_x_cross_ccy": amount * F.col("is_cross_currency"),
            "amount_x_wire": amount * is_wire,
        }
    )


def _prepare_segmented_input(
    silver: DataFrame, formats: Sequence[str] = ()
) -> DataFrame:
    """Build the detector input with one `segment` per given format, or a single one by default."""
    input_df = prepare_detector_input(aml_risk_indicators(silver))
    if not formats:
        return with_single_segment(input_df)
    filtered_df = input_df.filter(F.col("payment_format").isin(*formats))
    return filtered_df.withColumn(SEGMENT, F.col("payment_format"))


def _materialize_corridor_risk(silver: DataFrame) -> DataFrame:
    return materialize(corridor_records(aggregate_corridors(silver)))


def scaled_features(silver: DataFrame) -> DataFrame:
    features_df = with_features(_prepare_segmented_input(silver))
    scaled_df = standardize(features_df, FEATURES, fit_scaling(features_df, FEATURES))
    return scaled_df.select(*TRANSFER_KEY, *z_score_column_names(FEATURES))


def apply_rules(silver: DataFrame) -> DataFrame:
    """Compute rule flags for every transfer without fitting a model."""
    input_df = _prepare_segmented_input(silver)
    corridor_risk_df, segment_stats = run_concurrently(
        silver.sparkSession,
        [
            partial(_materialize_corridor_risk, silver),
            partial(fit_scaling, input_df, ["amount"]),
        ],
    )
    return with_rule_flags(input_df, corridor_risk_df, segment_stats)


@dataclass(frozen=True)
class Detector:
    """The fitted model and corridor risk lookup needed to score new transfers."""

    model: AnomalyModel
    corridor_records: DataFrame

    def score(self, df: DataFrame) -> DataFrame:
        """Score each `prepare_detector_input` row independently. Requires a single-segment model."""
        return self.with_rules(self.model.score(with_features(with_single_segment(df))))

    def with_rules(self, scored_df: DataFrame) -> DataFrame:
        flagged_df = with_rule_flags(
            scored_df, self.corridor_records, self.model.scalings
        )
        return flagged_df.withColumn("confidence_tier", confidence_tier())

    def save(self, lake: Lakehouse, name: str = MODEL_NAME) -> None:
        self.model.save(lake, name)
        lake.replace(f"{name}_corridors", self.corridor_records)

    @staticmethod
    def is_stored(lake: Lakehouse, name: str = MODEL_NAME) -> bool:
        return lake.exists(f"{name}_corridors")

    @classmethod
    def load(cls, lake: Lakehouse, name: str = MODEL_NAME) -> "Detector":
        return cls(AnomalyModel.load(lake, name, FEATURES), lake[f"{name}_corridors"])


class DetectionRun(NamedTuple):
    detector: Detector
    scored: DataFrame


def detect(
    silver: DataFrame,
    contamination: float = policy.CONTAMINATION,
    formats: Sequence[str] = (),
) -> DetectionRun:
    """Fit a detector on materialized silver transfers and return it with the scored rows.

    If payment `formats` are given, only those are scored. Each gets its own model and mean amount,
    computed in shared passes over the data. Corridor risk is always computed from all transfers.
    """
    input_df = _prepare_segmented_input(silver, formats)
    detector, scored_df = _fit(
        silver, input_df, input_df.drop(SEGMENT).columns, contamination
    )
    return DetectionRun(detector, detector.with_rules(scored_df))


def scored_transactions(
    silver: DataFrame, queue: DataFrame, contamination: float = policy.CONTAMINATION
) -> DataFrame:
    """Score every transfer and join its sender's investigation queue entry."""
    return with_queue_priority(
        detect(silver, contamination).scored, queue, silver
    ).drop(SEGMENT)


def format_alerts(
    silver: DataFrame, queue: DataFrame, contamination: float, formats: Sequence[str]
) -> DataFrame:
    """Return the alerts for each payment format, joined to their senders' queue entries."""
    alerts_df = detect(silver, contamination, formats).scored.filter(is_alert())
    return with_queue_priority(alerts_df, queue, silver).drop(SEGMENT)


def fit_detector(
    silver: DataFrame, contamination: float = policy.CONTAMINATION
) -> Detector:
    """Fit the same detector as `detect` without returning the scored rows."""
    return _fit(silver, _prepare_segmented_input(silver), [], contamination)[0]


def _fit(
    silver: DataFrame, input_df: DataFrame, keep_cols: list[str], contamination: float
) -> tuple[Detector, DataFrame]:
    fit_model = partial(
        fit_and_score,
        with_features(input_df),
        TRANSFER_KEY,
        FEATURES,
        keep_cols,
        contamination,
    )
    (model, scored_df), corridor_risk_df = run_concurrently(
        silver.sparkSession, [fit_model, partial(_materialize_corridor_risk, silver)]
    )
    return Detector(model, corridor_risk_df), scored_df
