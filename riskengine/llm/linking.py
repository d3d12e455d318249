"""Find connected components within groups under a pairwise predicate, without materializing all pairs.

Each task processes tiles (bounded subsets of a group) and emits only a spanning forest per tile.
Most groups fit in one tile. Larger groups are split into blocks and linked in two passes. The first
links within each block, which merges most of a duplicate cluster into one component whose members
need no further comparisons with each other. The second compares only the blocks of the remaining
members against the other blocks. No pair that could change the result is skipped.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskengine.llm.texts import iter_rows
from riskengine.operators.components import connected_components
from riskengine.sources.scratch import ScratchScope, materialize, materialize_with_count

# Takes a tile's rows and returns a function mapping (row index, candidate indices) to the matching indices.
PairMatcher = Callable[[list[dict]], Callable[[int, np.ndarray], np.ndarray]]

_EDGES_PER_BATCH = 10_000


def link_within_groups(
    members: DataFrame, test: PairMatcher, weight: Column, block_weight: int
) -> DataFrame:
    """Return each `node` that matches another in its `group`, with its connected `component`.

    `members` has one row per (group, node), plus the columns that `test` reads. A tile holds at
    most two blocks, and the `weight` of each block's rows sums to roughly `block_weight`.
    """

    def num_blocks(total_weight: Column) -> Column:
        return F.ceil(total_weight / block_weight)

    def assign_block(block_count: Column | str) -> Column:
        return F.pmod(F.xxhash64("group", "node"), block_count)

    with ScratchScope(members.sparkSession) as scope:
        group_sizes = members.groupBy("group").agg(
            num_blocks(F.sum(weight)).alias("blocks")
        )
        large_groups, num_large_groups = materialize_with_count(
            group_sizes.filter("blocks > 1")
        )
        singletons = members.withColumn("component", F.col("node"))
        if not num_large_groups:
            return scope.keep(
                connected_components(
                    _build_spanning_forests(
                        singletons.withColumn("tile", F.lit(0)), test
                    )
                )
            )

        # Replicate a sample of members to the next block to connect duplicate clusters across blocks.
        block_id = assign_block(F.coalesce("blocks", F.lit(1)))
        is_replicated = F.col("blocks").isNotNull() & (
            F.pmod(F.xxhash64("node"), 8) == 0
        )
        tiles = F.when(
            is_replicated, F.array(block_id, (block_id + 1) % F.col("blocks"))
        ).otherwise(F.array(block_id))
        edges = _build_spanning_forests(
            singletons.join(large_groups, "group", "left").withColumn(
                "tile", F.explode(tiles)
            ),
            test,
        )

        initial_components = connected_components(edges)
        large_group_members = members.join(large_groups, "group", "semi").join(
            initial_components, "node", "left"
        )
        large_group_members = materialize(
            large_group_members.withColumn("component", F.coalesce("component", "node"))
        )
        block_layout = materialize(
            large_group_members.groupBy("group", "component")
            .agg(F.sum(weight).alias("weight"))
            .groupBy("group")
            .agg(
                F.max_by("component", F.struct("weight", "component")).alias("bulk"),
                num_blocks(F.max("weight")).alias("bulk_blocks"),
                num_blocks(F.sum("weight") - F.max("weight")).alias("other_blocks"),
            )
            .filter("other_blocks > 0")
        )
        in_largest = F.col("component") == F.col("bulk")
        other_blocks = F.col("other_blocks")
        block_id = F.when(
            in_largest, other_blocks + assign_block("bulk_blocks")
        ).otherwise(assign_block(other_blocks))
        paired_blocks = F.sequence(
            F.lit(0),
            other_blocks + F.when(in_largest, 0).otherwise(F.col("bulk_blocks")) - 1,
        )
        tiled = (
            large_group_members.join(block_layout, "group")
            .withColumn("met", F.explode(F.array_remove(paired_blocks, block_id)))
            .select(
                *large_group_members.columns,
                F.array(F.least(block_id, "met"), F.greatest(block_id, "met")).alias(
                    "tile"
                ),
            )
        )
        return scope.keep(
            connected_components(
                initial_components.toDF("src", "dst").unionByName(
                    _build_spanning_forests(tiled, test)
                )
            )
        )


def _build_spanning_forests(tiled: DataFrame, test: PairMatcher) -> DataFrame:
    partitioned = tiled.repartition("group", "tile").sortWithinPartitions(
        "group", "tile"
    )
    return materialize(
        partitioned.mapInArrow(
            partial(_link_tiles, test=test), "src bigint, dst bigint"
        )
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], test: PairMatcher
) -> Iterator[pa.RecordBatch]:
    edges = []
    for _, tile in groupby(iter_rows(batches), itemgetter("group", "tile")):
        edges += _spanning_forest(list(tile), test)
        if len(edges) >= _EDGES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(edges)
            edges = []
    if edges:
        yield pa.RecordBatch.from_pylist(edges)


def _spanning_forest(rows: list[dict], test: PairMatcher) -> Iterator[dict]:
    """Yield edges between the rows' components, comparing each row only against unvisited rows."""
    find_matches = test(rows)
    component_ids = np.array([row["component"] for row in rows])
    unvisited = np.arange(len(rows))
    while len(unvisited) > 1:
        root = int(component_ids[unvisited[0]])
        discovered, stack = {root}, []
        while len(unvisited) and (discovered or stack):
            if discovered:
                is_discovered = np.isin(
                    component_ids[unvisited], list(discovered), kind="sort"
                )
                stack += unvisited[is_discovered].tolist()
                unvisited, discovered = unvisited[~is_discovered], set()
            else:
                discovered = set(
                    component_ids[find_matches(stack.pop(), unvisited)].tolist()
                )
                yield from (
                    {"src": root, "dst": component_id} for component_id in discovered
                )
