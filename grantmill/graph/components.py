"""Connected components by iterative contraction (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale
via Local Contractions").

Each phase labels every node with the minimum-hash node within two hops, then contracts nodes that share a label.
The graph shrinks by a constant factor per phase, even for a long path, so the total work is a small multiple of
the edge count. No step collects a whole component or adjacency list in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.operators.skew import find_skewed_keys_if_large, salted_join
from grantmill.scratch import discard, materialize, materialize_and_count


def symmetrize_edges(edges: DataFrame, *columns: str) -> DataFrame:
    """Return each (`node`, `neighbour`) edge in both directions."""
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)", *columns
    )


def relabel(
    edges: DataFrame, labels: DataFrame, hot_keys: Mapping[int, int]
) -> DataFrame:
    """Replace both endpoints of each edge with their `label`. Unlabelled nodes keep their id."""
    for endpoint in ("node", "neighbour"):
        joined = salted_join(
            edges, labels.toDF(endpoint, "label"), [endpoint], "left", hot_keys
        )
        edges = joined.withColumn(endpoint, F.coalesce("label", endpoint)).drop("label")
    return edges


def resolve_final_labels(label_mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose (`node`, `label`) mappings to get the final label of each node in the first mapping.

    Joins run in reverse order, smallest tables first. A label missing from the next mapping is final.
    """
    *earlier_mappings, result = label_mappings
    for labels in reversed(earlier_mappings):
        joined = salted_join(labels, result.toDF("label", "later"), ["label"], "left")
        result = joined.select("node", F.coalesce("later", "label").alias("label"))
    return result


def labels_to_groups(labels: DataFrame) -> DataFrame:
    """Convert (`node`, `label`) rows to `node`, `group` (the minimum node id with that label) and group `size`."""
    labels = materialize(labels)
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group"), F.count("*").alias("size")
    )
    return salted_join(labels, groups, ["label"]).drop("label")


def _phase_labels(
    edges: DataFrame, hot_keys: Mapping[int, int], seed: int
) -> DataFrame:
    """Label each `node` with the node within two hops that has the smallest hash for the given seed."""
    hashed = [
        F.expr(f"struct(xxhash64({col}, {seed}) AS hash, {col} AS label)")
        for col in ("node", "neighbour")
    ]
    one_hop = edges.groupBy("neighbour").agg(F.min(F.least(*hashed)).alias("best"))
    two_hops = (
        salted_join(edges, one_hop, ["neighbour"], heavy=hot_keys)
        .groupBy("node")
        .agg(F.min("best").alias("best"))
    )
    return materialize(two_hops.select("node", "best.label"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node`, `group` and `size` for every edge endpoint. Pass isolated nodes as self-loops."""
    edges = materialize(symmetrize_edges(edges).distinct())
    label_mappings = []
    edges_remaining = True
    while edges_remaining:
        prev_edges = edges
        hot_keys = find_skewed_keys_if_large(edges, ["node"])
        label_mappings.append(
            _phase_labels(prev_edges, hot_keys, seed=len(label_mappings))
        )
        contracted = relabel(prev_edges, label_mappings[-1], hot_keys).filter(
            "node != neighbour"
        )
        edges, edges_remaining = materialize_and_count(contracted.distinct())
        discard(prev_edges)
    return labels_to_groups(resolve_final_labels(label_mappings))


def components_by_shared_key(tagged: DataFrame) -> DataFrame:
    """Find the components of (`node`, `key`) rows, where nodes sharing a non-null key are connected.

    Each node is connected only to the minimum node for its key, so even a hot key adds just one edge per node.
    """
    tagged = materialize(tagged.select("node", "key").distinct())
    centres = tagged.dropna().groupBy("key").agg(F.min("node").alias("centre"))
    star_edges = salted_join(tagged, centres, ["key"], "left")
    return connected_components(
        star_edges.select("node", F.coalesce("centre", "node").alias("neighbour"))
    )
