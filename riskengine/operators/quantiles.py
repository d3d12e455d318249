"""Exact quantiles at any scale, using iterative histogram refinement.

Spark's exact `percentile` collects every distinct value in one task. Here each pass only counts the
values into a bounded number of bins, and the next pass subdivides the bin that contains the target
rank. Two or three scans are typical, and the raw values are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskengine.functions.labels import first_match, mapped

BINS_PER_PASS = 200_000

# The first pass bins on a logarithmic scale, on which the full range of doubles spans 1,420 units.
_BINS_PER_LOG_UNIT = 64


class _Bracket(NamedTuple):
    """A search interval [`low`, `high`] and the zero-based `rank` of the target value within it."""

    low: float
    high: float
    rank: int

    def narrowed(self, histogram: pd.DataFrame) -> "_Bracket":
        bins = histogram[
            (histogram["low"] >= self.low) & (histogram["high"] <= self.high)
        ]
        cumulative_counts = bins["rows"].cumsum().to_numpy()
        bin_index = cumulative_counts.searchsorted(self.rank, side="right")
        low, high, row_count = (
            bins[name].iloc[bin_index].item() for name in ("low", "high", "rows")
        )
        rank = self.rank - (int(cumulative_counts[bin_index]) - row_count)
        if rank == 0:
            return _Bracket(low, low, 0)
        return (
            _Bracket(high, high, 0)
            if rank == row_count - 1
            else _Bracket(low, high, rank)
        )


def exact_quantiles(
    rows: DataFrame,
    series: str,
    value: str,
    probabilities: Sequence[float],
    cells_per_pass: int = BINS_PER_PASS,
) -> dict[str, list[float]]:
    """Return linearly interpolated quantiles of `value`, grouped by the low-cardinality `series` column.

    Nulls and NaNs are ignored, and a series with no other values is omitted.
    """
    values_df = rows.select(
        F.col(series).alias("series"), F.col(value).alias("value")
    ).dropna()
    log_scale = F.signum("value") * F.log1p(F.abs("value"))
    histograms = _compute_histograms(values_df, F.floor(log_scale * _BINS_PER_LOG_UNIT))
    exact_probabilities = [Fraction(p).limit_denominator(10**9) for p in probabilities]
    positions = {
        name: [
            probability * (int(histogram["rows"].sum()) - 1)
            for probability in exact_probabilities
        ]
        for name, histogram in histograms.items()
    }
    pending = {
        (name, rank): _Bracket(-math.inf, math.inf, rank)
        for name in positions
        for position in positions[name]
        for rank in (math.floor(position), math.ceil(position))
    }
    resolved = {}
    while pending:
        pending = {
            key: bracket.narrowed(histograms[key[0]])
            for key, bracket in pending.items()
        }
        resolved |= {key: low for key, (low, high, _) in pending.items() if low == high}
        pending = {
            key: bracket for key, bracket in pending.items() if key not in resolved
        }
        if pending:
            intervals = {
                (name, low, high) for (name, _), (low, high, _) in pending.items()
            }
            histograms = _refine_histograms(
                values_df, intervals, max(2, cells_per_pass // len(intervals))
            )

    def interpolate(name: str, position: Fraction) -> float:
        lower = resolved[name, math.floor(position)]
        upper = resolved[name, math.ceil(position)]
        return (
            lower if lower == upper else lower + (upper - lower) * float(position % 1)
        )

    return {
        name: [interpolate(name, pos) for pos in positions[name]] for name in positions
    }


def _refine_histograms(
    values_df: DataFrame, intervals: set[tuple], bin_count: int
) -> dict[str, pd.DataFrame]:
    """Split each (series, low, high) interval into equal-width bins and count only the values in them."""
    value, cases = F.col("value"), defaultdict(list)
    for interval_index, (name, low, high) in enumerate(sorted(intervals)):
        bin_id = interval_index * (bin_count + 1) + F.floor(
            (value - low) / (high - low) * bin_count
        )
        cases[name].append((value.between(low, high), bin_id))
    bin_id = mapped(F.col("series"), {name: first_match(cases[name]) for name in cases})
    return _compute_histograms(values_df.where(bin_id.isNotNull()), bin_id)


def _compute_histograms(
    values_df: DataFrame, bin_id: Column
) -> dict[str, pd.DataFrame]:
    bins_df = values_df.groupBy("series", bin_id).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("rows"),
    )
    bins_pdf = bins_df.select("series", "low", "high", "rows").toArrow().to_pandas()
    return {
        name: group.sort_values("low") for name, group in bins_pdf.groupby("series")
    }
