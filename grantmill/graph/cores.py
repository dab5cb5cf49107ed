"""Core numbers by h-index iteration (Montresor, De Pellegrini and Miorandi, "Distributed k-Core Decomposition").

A node's degree is an upper bound on its core number. Replacing every bound with the h-index of the neighbours'
bounds converges to the exact values in far fewer iterations than the peeling algorithm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.operators.dedupe import last_per_key, union_all
from grantmill.operators.skew import repeated_join
from grantmill.scratch import discard, materialize, materialize_and_count

# The h-index of the `tally` histogram (bound -> count), scanned in descending order of bound.
_H_INDEX = """aggregate(
    sort_array(map_entries(tally), false),
    struct(0L AS seen, 0L AS h),
    (so_far, entry) -> struct(
        so_far.seen + entry.value AS seen, greatest(so_far.h, least(entry.key, so_far.seen + entry.value)) AS h)
).h"""
_MERGED_HISTOGRAM = """map_filter(
    map_zip_with(tally, news, (level, old, change) -> coalesce(old, 0) + coalesce(change, 0)), (level, n) -> n != 0)"""
# Compact the incremental state tables into one after this many iterations.
_STEPS_PER_COMPACTION = 16


def core_numbers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `node`, `core` and `degree`, where `core` is the largest k such that the node is in the k-core.

    Each node keeps a histogram of its neighbours' bounds. Only nodes whose bound decreased send messages, which
    retract the old value and add the new one. Each iteration writes only the nodes that received updates. Having
    n distinct degrees requires about n^2 / 4 edges, so the histogram stays small even for high-degree nodes.
    """
    states = [
        nodes.selectExpr(
            "node",
            "degree",
            "degree AS core",
            "bigint(null) AS was",
            "CAST(map() AS map<bigint, bigint>) AS tally",
            "0 AS revision",
        )
    ]
    bound_changed = ~F.col("core").eqNullSafe(F.col("was"))
    updated = states[0]
    pending = True
    with repeated_join(edges.select("node", "neighbour"), ["node"]) as join_edges:
        while pending:
            messages = join_edges(
                updated.filter(bound_changed).select("node", "core", "was")
            )
            updated, pending = materialize_and_count(
                _lower_core_bounds(union_all(states), messages), bound_changed
            )
            if len(states) == _STEPS_PER_COMPACTION:
                old_states, states = states, [
                    materialize(_latest_states(union_all(states)))
                ]
                for state in old_states:
                    discard(state)
            states.append(updated)
    return _latest_states(union_all(states)).selectExpr(
        "node", "int(core) AS core", "degree"
    )


def _latest_states(states: DataFrame) -> DataFrame:
    return last_per_key(states, ["node"], ["revision"])


def _lower_core_bounds(states: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the next state of each `neighbour` notified that a bound changed from `was` to `core`."""
    changes = messages.selectExpr(
        "neighbour AS node", "stack(2, core, 1, was, -1) AS (level, count)"
    ).dropna()
    by_level = (
        changes.groupBy("node", "level")
        .agg(F.sum("count").alias("count"))
        .filter("count != 0")
    )
    deltas = by_level.groupBy("node").agg(
        F.map_from_entries(F.collect_list(F.struct("level", "count"))).alias("news")
    )
    updated = _latest_states(states.join(deltas, "node")).withColumn(
        "tally", F.expr(_MERGED_HISTOGRAM)
    )
    return updated.selectExpr(
        "node",
        "degree",
        f"{_H_INDEX} AS core",
        "core AS was",
        "tally",
        "revision + 1 AS revision",
    )
