"""Standardize features per segment, assuming a small number of segments."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

SEGMENT = "segment"


@dataclass(frozen=True)
class SegmentStats:
    """A segment's row count, and the mean and population standard deviation of each feature."""

    rows: int
    means: dict[str, float]
    deviations: dict[str, float]


def lookup_by_segment(values: Mapping[str, float]) -> Column:
    """Look up the value for each row's segment."""
    position = F.array_position(
        F.lit(list(values)).cast("array<string>"), F.col(SEGMENT)
    )
    return F.get(
        F.lit(list(values.values())).cast("array<double>"), position.cast("int") - 1
    )


def z_score_column_names(features: Sequence[str]) -> list[str]:
    return [f"z_{feature}" for feature in features]


def fit_scaling(rows: DataFrame, features: Sequence[str]) -> dict[str, SegmentStats]:
    """Compute scaling statistics for all features and segments in a single pass."""
    agg_exprs = [
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name), F.max(name)).alias(name)
        for name in features
    ]
    stats_rows = (
        rows.groupBy(SEGMENT).agg(F.count("*").alias("rows"), *agg_exprs).collect()
    )
    return {row[SEGMENT]: _settled(row, features) for row in stats_rows}


def _settled(stats_row: Row, features: Sequence[str]) -> SegmentStats:
    """Round the statistics to remove floating-point noise that depends on summation order."""
    means, stddevs = {}, {}
    for name in features:
        mean, stddev, min_value, max_value = stats_row[name]
        if min_value == max_value:
            mean, stddev = float(min_value), 0.0
        elif 0 < stddev < math.inf:
            digits = 10 - math.floor(math.log10(stddev))
            mean = round(mean, digits)
            stddev = round(stddev, digits)
        means[name], stddevs[name] = mean, stddev
    return SegmentStats(stats_row["rows"], means, stddevs)


def standardize(
    rows: DataFrame, features: Sequence[str], segment_stats: Mapping[str, SegmentStats]
) -> DataFrame:
    """Add a `z_<feature>` z-score per feature, set to 0 where it is constant within the segment."""

    def z_score(name: str) -> Column:
        mean = lookup_by_segment(
            {segment: s.means[name] for segment, s in segment_stats.items()}
        )
        stddev = lookup_by_segment(
            {segment: s.deviations[name] for segment, s in segment_stats.items()}
        )
        return F.coalesce(F.try_divide(F.col(name) - mean, stddev), F.lit(0.0))

    return rows.withColumns(
        dict(zip(z_score_column_names(features), map(z_score, features)))
    )
