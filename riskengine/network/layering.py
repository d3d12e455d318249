"""Layering detection: funds forwarded from account to account, changing currency at every hop.

Each transfer points to its predecessor through `parent`, and summarises its ancestry in the `chain`
struct. The struct's natural sort order puts the best chain first: the longest, with ties broken by
earliest origin time and then by smallest origin account.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from riskengine.functions.clock import HOUR
from riskengine.operators.joins import join_dimension
from riskengine.silver.transactions import KEY
from riskengine.sources.scratch import ScratchScope, materialize

MAX_WAIT_HOURS = 72

_DEPARTURE_KEY = ["account", "payment_currency", "second"]
_LOOK_BACK_STEPS = 8


def layering_chains(
    transfers: DataFrame, max_wait_hours: int = MAX_WAIT_HOURS
) -> DataFrame:
    """Return each transfer that extends a chain, with the length and origin of its longest chain.

    A transfer extends another if it is sent from the other's receiving account, in the currency
    received, strictly later but within `max_wait_hours`. Parents are initialised heuristically and
    refined by policy iteration: compute the chains by pointer jumping, reassign transfers to parents
    with better chains, and repeat until convergence. Computing a chain of n hops takes log n joins,
    regardless of partitioning.
    """
    max_wait_seconds = max_wait_hours * HOUR
    epoch_seconds = F.unix_seconds("ts")
    initial_chain = F.named_struct(
        F.lit("minus_length"),
        F.lit(-1),
        F.lit("origin_second"),
        epoch_seconds,
        F.lit("origin_account"),
        "account",
    )
    fx_transfers = transfers.filter(
        "is_cross_currency AND account != account_1"
    ).select(
        *KEY,
        "account_1",
        "payment_currency",
        "receiving_currency",
        epoch_seconds.alias("second"),
        initial_chain.alias("chain"),
        F.monotonically_increasing_id().alias("id"),
    )
    with ScratchScope(transfers.sparkSession) as scope:
        active_df, finalized_dfs = (
            _assign_initial_parents(materialize(fx_transfers), max_wait_seconds),
            [],
        )
        for iteration in count(1):
            active_df, updated_count = _update_parents(
                _compute_chains(active_df), max_wait_seconds
            )
            if not updated_count:
                break
            # Chains no longer than the iteration count are final and cannot improve any other chain.
            length = -F.col("chain.minus_length")
            finalized_dfs.append(active_df.filter(length <= iteration))
            active_df = active_df.filter(length > iteration).withColumn(
                "parent", F.when(length > iteration + 1, F.col("parent"))
            )
        chained_df = reduce(DataFrame.unionByName, finalized_dfs, active_df).filter(
            "chain.minus_length < -1"
        )
        return scope.keep(
            chained_df.select(
                *KEY,
                "account_1",
                (-F.col("chain.minus_length")).alias("chain_length"),
                F.timestamp_seconds("chain.origin_second").alias("origin_ts"),
                "chain.origin_account",
            )
        )


def _extend_chain(chain: Column, steps: Column | int) -> Column:
    return chain.withField("minus_length", chain["minus_length"] - steps)


def _observe_count(df: DataFrame, condition: Column) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return df.observe(observation, F.count_if(condition).alias("rows")), observation


def _assign_initial_parents(
    fx_transfers: DataFrame, max_wait_seconds: int
) -> DataFrame:
    """Pick the parent with the longest chain, up to `_LOOK_BACK_STEPS`, then the latest start (`since`).

    This leaves the most time for earlier hops, so few parents need reassigning. Only transfers
    with at least n ancestors remain active after pass n.
    """
    active_df = fx_transfers.withColumns(
        {"parent": F.lit(None).cast("bigint"), "since": F.col("second")}
    )
    assigned_dfs = []
    updates = {
        "parent": F.coalesce("offer.id", "parent"),
        "since": -F.col("offer.preference"),
    }
    for _ in range(_LOOK_BACK_STEPS):
        updated_df = (
            _with_best_predecessor(
                active_df, max_wait_seconds, preference=-F.col("since")
            )
            .withColumns(updates)
            .drop("offer")
        )
        updated_df, active_observation = _observe_count(
            updated_df, F.col("since").isNotNull()
        )
        materialized_df = materialize(updated_df)
        assigned_dfs.append(materialized_df.filter("since IS NULL"))
        active_df = materialized_df.filter("since IS NOT NULL")
        if not active_observation.get["rows"]:
            break
    return materialize(
        reduce(DataFrame.unionByName, assigned_dfs, active_df).drop("since")
    )


def _compute_chains(df: DataFrame) -> DataFrame:
    """Compute chains by pointer jumping. Each pass doubles the distance (`steps`) to the ancestor (`above`)."""
    with ScratchScope(df.sparkSession) as scope:
        pointers = df.withColumns({"above": F.col("parent"), "steps": F.lit(1)})
        resolved_df, pending_df = pointers.filter("above IS NULL"), pointers.filter(
            "above IS NOT NULL"
        )
        while True:
            ancestors = resolved_df.union(pending_df).selectExpr(
                "id AS above", "struct(above, steps, chain) AS next"
            )
            jumped_df = pending_df.join(ancestors, "above").withColumns(
                {
                    "chain": _extend_chain(F.col("next.chain"), F.col("steps")),
                    "above": F.col("next.above"),
                    "steps": F.col("steps") + F.col("next.steps"),
                }
            )
            jumped_df, pending_observation = _observe_count(
                jumped_df.select(resolved_df.columns), F.col("above").isNotNull()
            )
            jumped_df = materialize(jumped_df)
            resolved_df, pending_df = resolved_df.union(
                jumped_df.filter("above IS NULL")
            ), jumped_df.filter("above IS NOT NULL")
            if not pending_observation.get["rows"]:
                return scope.keep(resolved_df.select(df.columns).hint("rebalance"))


def _update_parents(df: DataFrame, max_wait_seconds: int) -> tuple[DataFrame, int]:
    """Reassign parents where that improves the chain. Return the transfers and the number updated."""
    is_improved = F.col("offer.preference") < F.col("chain")
    candidates, improved_observation = _observe_count(
        _with_best_predecessor(
            df, max_wait_seconds, preference=_extend_chain(F.col("chain"), 1)
        ),
        is_improved,
    )
    updates = {
        "parent": F.when(is_improved, F.col("offer.id")).otherwise(F.col("parent")),
        "chain": F.least("chain", "offer.preference"),
    }
    return (
        materialize(candidates.withColumns(updates).drop("offer")),
        improved_observation.get["rows"],
    )


def _with_best_predecessor(
    df: DataFrame, max_wait_seconds: int, preference: Column
) -> DataFrame:
    """Add each transfer's best predecessor as `offer`: lowest `preference` first, then most recent.

    Avoids a range join of arrivals to departures. Time is bucketed into blocks of `max_wait_seconds`,
    so an eligible predecessor either arrived earlier in the block or expires later in it, and two
    running minima find the best. Events are pre-aggregated per minute, which bounds the window
    partition size even for hot accounts.
    """
    arrivals = df.select(
        F.col("account_1").alias("account"),
        F.col("receiving_currency").alias("payment_currency"),
        "second",
        F.struct(
            preference.alias("preference"), (-F.col("second")).alias("age"), "id"
        ).alias("arriving"),
    )
    expiries = arrivals.withColumn("second", F.col("second") + max_wait_seconds)
    events = (
        df.select(*_DEPARTURE_KEY, F.lit(True).alias("departs"))
        .unionByName(arrivals, allowMissingColumns=True)
        .unionByName(
            expiries.withColumnRenamed("arriving", "expiring"), allowMissingColumns=True
        )
    )
    block_window = Window.partitionBy("account", "payment_currency", "block")
    arrival_window = block_window.orderBy("second").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expiry_window = block_window.orderBy(F.desc("second")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    best_predecessor = F.least(
        F.min("arriving").over(arrival_window), F.min("expiring").over(expiry_window)
    )
    predecessors = (
        events.groupBy(*_DEPARTURE_KEY)
        .agg(*(F.min(name).alias(name) for name in ("departs", "arriving", "expiring")))
        .withColumn("block", F.floor(F.col("second") / max_wait_seconds))
        .withColumn("offer", best_predecessor)
        .filter("departs AND offer IS NOT NULL")
        .select(*_DEPARTURE_KEY, "offer")
    )
    return join_dimension(df, predecessors, _DEPARTURE_KEY, ["id"])
