"""Anomaly model: feature scaling, isolation forest and score thresholds, fitted per segment.

A model holds a few statistics per feature and a bounded number of tree nodes, so it is kept in
memory, persisted as two small tables, and can score new rows without the training data.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass, field, replace

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskengine import policy
from riskengine.functions.labels import first_match
from riskengine.functions.numbers import as_flag
from riskengine.operators.isolation_forest import (
    NODE_SCHEMA,
    ForestSpec,
    fit_forests,
    isolation_score,
)
from riskengine.operators.quantiles import exact_quantiles
from riskengine.operators.scaling import (
    SEGMENT,
    SegmentStats,
    lookup_by_segment,
    fit_scaling,
    standardize,
    z_score_column_names,
)
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.scratch import materialize, create_small_df

# Lower-bound score quantile for each band; scores below all of them are 'Low'.
SCORE_BANDS = {"Critical": 0.8, "High": 0.6, "Elevated": 0.4, "Moderate": 0.2}

_PARAMETER_SCHEMA = """
    segment string, features array<string>, seed int, contamination double,
    rows bigint, means map<string, double>, deviations map<string, double>,
    lowest_score double, highest_score double, score_cut double, band_floors array<double>"""


def with_single_segment(rows: DataFrame) -> DataFrame:
    """Assign all rows to a single segment so they share one model."""
    return rows.withColumn(SEGMENT, F.lit("all"))


def confidence_tier() -> Column:
    """Return HIGH if both the model and the rules flag a row, MEDIUM if only one does, else LOW."""
    flag_count = F.col("ml_flag") + F.col("rule_flag")
    return (
        F.when(flag_count == 2, "HIGH").when(flag_count == 1, "MEDIUM").otherwise("LOW")
    )


def is_alert() -> Column:
    return F.col("confidence_tier") != "LOW"


@dataclass(frozen=True)
class Calibration:
    """Raw score range and thresholds computed from a segment's training rows."""

    lowest: float
    highest: float
    cut: float
    band_floors: list[float]


@dataclass(frozen=True, eq=False)
class AnomalyModel:
    features: list[str]
    seed: int
    contamination: float
    scalings: dict[str, SegmentStats]
    nodes: pd.DataFrame
    calibrations: dict[str, Calibration] = field(default_factory=dict)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add `raw_score`, `anomaly_score`, `ml_flag` and `score_band` to each row independently."""
        return self.with_verdicts(self.with_raw_score(rows))

    def with_raw_score(self, rows: DataFrame) -> DataFrame:
        score = isolation_score(
            rows.sparkSession, self.nodes, z_score_column_names(self.features)
        )
        scaled_df = standardize(rows, self.features, self.scalings)
        return scaled_df.select(*rows.columns, score.alias("raw_score"))

    def with_verdicts(self, rows: DataFrame) -> DataFrame:
        """Derive `anomaly_score`, `ml_flag` and `score_band` from `raw_score`.

        `anomaly_score` is the raw score clipped to the training range and min-max scaled to 0-100.
        """
        calibrations = self.calibrations.items()
        raw_score = F.col("raw_score")
        min_score = lookup_by_segment(
            {segment: c.lowest for segment, c in calibrations}
        )
        max_score = lookup_by_segment(
            {segment: c.highest for segment, c in calibrations}
        )
        normalized = F.try_divide(
            F.least(F.greatest(raw_score, min_score), max_score) - min_score,
            max_score - min_score,
        )
        bands = [
            (
                raw_score
                >= lookup_by_segment(
                    {segment: c.band_floors[index] for segment, c in calibrations}
                ),
                band,
            )
            for index, band in enumerate(SCORE_BANDS)
        ]
        return rows.withColumns(
            {
                "anomaly_score": F.coalesce(normalized * 100, F.lit(0.0)),
                "ml_flag": as_flag(
                    raw_score
                    > lookup_by_segment({segment: c.cut for segment, c in calibrations})
                ),
                "score_band": first_match(bands, "Low"),
            }
        )

    def trees(self, spark: SparkSession) -> DataFrame:
        return create_small_df(spark, self.nodes, NODE_SCHEMA)

    def save(self, lake: Lakehouse, name: str) -> None:
        settings = (self.features, self.seed, self.contamination)
        parameters = [
            (segment, *settings, *astuple(stats), *astuple(self.calibrations[segment]))
            for segment, stats in self.scalings.items()
        ]
        lake.replace(f"{name}_trees", self.trees(lake.spark))
        lake.replace(
            f"{name}_parameters",
            create_small_df(lake.spark, parameters, _PARAMETER_SCHEMA),
        )

    @classmethod
    def load(
        cls, lake: Lakehouse, name: str, features: Sequence[str]
    ) -> "AnomalyModel":
        """Load a saved model, raising ValueError if it was fitted on different features."""
        param_rows = lake[f"{name}_parameters"].collect()
        if any(row.features != list(features) for row in param_rows):
            raise ValueError(f"{name} was fitted to other features than {features}")
        return cls(
            features=list(features),
            seed=param_rows[0].seed if param_rows else policy.SEED,
            contamination=(
                param_rows[0].contamination if param_rows else policy.CONTAMINATION
            ),
            scalings={
                r.segment: SegmentStats(r.rows, r.means, r.deviations)
                for r in param_rows
            },
            nodes=lake[f"{name}_trees"].toArrow().to_pandas(),
            calibrations={
                r.segment: Calibration(
                    r.lowest_score, r.highest_score, r.score_cut, r.band_floors
                )
                for r in param_rows
            },
        )


def fit_and_score(
    rows: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    keep: Sequence[str],
    contamination: float = policy.CONTAMINATION,
    seed: int = policy.SEED,
) -> tuple[AnomalyModel, DataFrame]:
    """Fit a model per `segment` and return it with a DataFrame of the `keep` columns and scores.

    Thresholds are exact quantiles over all rows, so fitting scores every row once. The input is
    scanned three times and should already be materialized.
    """
    lower_bound, upper_bound = policy.CONTAMINATION_RANGE
    if not lower_bound <= contamination <= upper_bound:
        raise ValueError(
            f"contamination must lie from {lower_bound} to {upper_bound}, not {contamination}"
        )
    segment_stats = fit_scaling(rows, features)
    row_counts = {segment: stats.rows for segment, stats in segment_stats.items()}
    scaled_df = standardize(rows, features, segment_stats)
    nodes_df = fit_forests(
        scaled_df, key, z_score_column_names(features), row_counts, ForestSpec(seed)
    )
    model = AnomalyModel(
        list(features),
        seed,
        contamination,
        segment_stats,
        nodes_df.toArrow().to_pandas(),
    )

    scored_df = materialize(
        model.with_raw_score(rows).select(*keep, SEGMENT, "raw_score")
    )
    probabilities = [0, 1, 1 - contamination, *SCORE_BANDS.values()]
    quantiles = exact_quantiles(scored_df, SEGMENT, "raw_score", probabilities)
    calibrations = {
        segment: Calibration(*q[:3], q[3:]) for segment, q in quantiles.items()
    }
    model = replace(model, calibrations=calibrations)
    return model, model.with_verdicts(scored_df)
