"""Helpers to prevent repeated evaluation of Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive `withColumn` expression so downstream filters do not recompute it.

    Predicate pushdown through a projection inlines the projected expression at every reference in
    the filter. Spark cannot do this through a generator, so a single-row explode blocks it.
    """
    return F.explode(F.array(expr))
