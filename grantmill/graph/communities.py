"""Community detection by greedy modularity maximisation.

Each community selects the neighbour with the highest modularity gain as its merge target. Two communities that
select each other merge, along with all that selected either one. Merges follow edges, so every community is
connected. The algorithm is deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.graph.components import resolve_final_labels, labels_to_groups, relabel
from grantmill.operators.skew import find_skewed_keys_if_large, salted_join
from grantmill.scratch import discard, materialize


def detect_communities(
    nodes: DataFrame, edges: DataFrame, min_gain: float = 0.01
) -> DataFrame:
    """Return `node`, `group` and `size`, ignoring edge weights. Stop when modularity gains at most `min_gain`."""
    edges = edges.selectExpr("node", "neighbour", "1L AS weight")
    volumes = nodes.selectExpr("node", "degree AS volume")
    total_volume = edges.count()
    best_modularity = -math.inf
    label_mappings = [nodes.selectExpr("node", "node AS label")]
    while total_volume:
        prev_edges = edges
        hot_keys = find_skewed_keys_if_large(edges, ["node"])
        labels = _merges(
            prev_edges, volumes.select("node", "volume"), total_volume, hot_keys
        )
        merged = (
            relabel(prev_edges, labels, hot_keys)
            .groupBy("node", "neighbour")
            .agg(F.sum("weight").alias("weight"))
        )
        edges = materialize(merged)
        discard(prev_edges)
        volumes, modularity = _compute_volumes_and_modularity(edges, total_volume)
        if modularity > best_modularity:
            label_mappings.append(labels)
        if modularity <= best_modularity + min_gain:
            break
        best_modularity = modularity
    return labels_to_groups(resolve_final_labels(label_mappings))


def _compute_volumes_and_modularity(
    edges: DataFrame, total_volume: int
) -> tuple[DataFrame, float]:
    """Compute each community's `volume` and the overall modularity from inter- and intra-community edges."""
    volumes = materialize(
        edges.groupBy("node").agg(
            F.sum("weight").alias("volume"),
            F.expr("sum(if(node = neighbour, weight, 0)) AS inside"),
        )
    )
    # Decimal sums are exact in any order, so rounding cannot change the iteration at which merging stops.
    internal_weight, sum_squares = volumes.selectExpr(
        "sum(inside)", "sum(CAST(volume AS decimal(18)) * volume)"
    ).first()
    return volumes, internal_weight / total_volume - int(sum_squares) / total_volume**2


def _merges(
    edges: DataFrame, volumes: DataFrame, total_volume: int, hot_keys: Mapping[int, int]
) -> DataFrame:
    """Return the next `label` of each community with a positive gain. `volume` is the sum of its nodes' degrees.

    Gains are additive when neighbours merge, so a community omitted here never merges in a later iteration.
    """
    cut_edges = edges.filter("node != neighbour")
    for endpoint in ("node", "neighbour"):
        cut_edges = salted_join(
            cut_edges,
            volumes.toDF(endpoint, f"{endpoint}_volume"),
            [endpoint],
            heavy=hot_keys,
        )
    # The gain and tie-breaker are symmetric, so every chain of merge targets ends in a mutual pair.
    merge_score = F.expr(f"""struct(
        weight - double(node_volume) * double(neighbour_volume) / {total_volume} AS gain,
        xxhash64(least(node, neighbour), greatest(node, neighbour)) AS lot,
        neighbour)""")
    candidates = cut_edges.withColumn("appeal", merge_score).filter("appeal.gain > 0")
    merge_targets = materialize(
        candidates.groupBy("node").agg(F.max("appeal")["neighbour"].alias("first"))
    )

    chains = salted_join(
        merge_targets, merge_targets.toDF("first", "second"), ["first"]
    )
    chains = salted_join(chains, merge_targets.toDF("second", "third"), ["second"])
    return materialize(
        chains.selectExpr(
            "node", "if(third = first, least(first, second), node) AS label"
        )
    )
