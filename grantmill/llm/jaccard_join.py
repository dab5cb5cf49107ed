"""Exact self-join of documents on the Jaccard similarity of their word shingles, using metric-space partitioning.

1. Identical texts are deduplicated into one node.
2. Each candidate component (see `find_candidate_components`) starts as one region.
3. While a region, or a pair of boundary windows, is too large for a task, Spark partitions it around pivots sampled
   from it, and replicates the texts near a boundary into the windows (see `voronoi`).
4. Each task continues partitioning locally in the same way, then compares the remaining candidates exactly.

Links are counted and merged into components within each task, so pairs are never materialized as rows. Shingles are
compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantmill.graph.components import connected_components
from grantmill.llm.arrays import mix
from grantmill.llm.islands import find_candidate_components
from grantmill.llm.runtime import low_disk_usage, text_udf
from grantmill.llm.shingles import ShingleSets
from grantmill.llm.voronoi import BOTH, Join, partition_join, linked_blocks
from grantmill.llm.words import WORD_PATTERN
from grantmill.operators.dedupe import first_per_key, top_per_key, union_all
from grantmill.operators.skew import salted_join
from grantmill.scratch import discard, materialize, materialize_and_count

_MIN_PIVOTS, _MAX_PIVOTS = 3, 32
# Each text counts as at least this many shingles when sizing tasks, which also bounds the pairs per task.
_MIN_WEIGHT = 500
# The `side` value of a replicated pivot, which is used only to compute distances.
_VISITOR = -1


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of `width`-word shingles have a Jaccard similarity of at least `min_percent` percent.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. Texts are never truncated, and one with
    fewer than `width` words is a single shingle. A null text, or one without words, has no shingles and no links.
    `task_shingles` bounds the size of a task, and has no effect on the result.
    """

    width: int = 5
    min_percent: int = 80
    task_shingles: int = 2_000_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity is a percentage above 0"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `n_links` (the number of other linked rows) for every row.

        The component id is the smallest `doc_id` in the connected component. Duplicate rows are all kept, and link
        to each other. Rows with a null id are included, but a component id is null only if all its ids are null.
        Only `doc_id` and `text` are read.
        """
        joined = salted_join(
            documents.select("doc_id", _digest()), self._texts(documents), ["digest"]
        )
        component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
            F.col("doc_id")
        )
        return joined.select(
            "doc_id", "n_shingles", component_id.alias("component_id"), "n_links"
        )

    def representatives(self, documents: DataFrame) -> DataFrame:
        """Return the full row with the smallest id in each component. Rows without words are all kept."""
        representative_digests = (
            self._texts(documents).filter("leads AND n_shingles > 0").select("digest")
        )
        hashed_rows = documents.select(F.struct("*").alias("row"), _digest())
        deduplicated = first_per_key(
            hashed_rows, ["digest"], [F.col("row.doc_id").asc_nulls_last()]
        )
        blank_documents = documents.filter(
            ~F.coalesce(F.col("text").rlike(WORD_PATTERN), F.lit(False))
        )
        return (
            deduplicated.join(representative_digests, "digest", "left_semi")
            .select("row.*")
            .union(blank_documents)
        )

    def _texts(self, documents: DataFrame) -> DataFrame:
        """Compute the result per text `digest`. `leads` flags one text per component, which has its smallest id."""
        spark, width = documents.sparkSession, self.width
        count_shingles = text_udf(
            spark, lambda texts: pa.array(ShingleSets.of(texts, width).sizes), "long"
        )
        distinct_texts = documents.groupBy(_text()).agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
        with low_disk_usage(spark):
            texts = materialize(
                distinct_texts.select(
                    "*",
                    _digest(),
                    count_shingles("text").alias("n_shingles"),
                    F.monotonically_increasing_id().alias("node"),
                )
            )
            regions = texts.join(
                materialize(find_candidate_components(texts, width, self.min_percent)),
                "node",
            ).select(
                F.xxhash64("island").alias("part"),
                F.lit(BOTH).cast("byte").alias("side"),
                "node",
                "copies",
                "n_shingles",
                "text",
            )
            partitions = self._divided(regions).groupBy("part")
            local_components = materialize(
                partitions.applyInArrow(
                    lambda partition: self._solve(partition),
                    "node long, root long, links long",
                )
            )
            components = connected_components(
                local_components.filter("node != root").selectExpr(
                    "node", "root AS neighbour"
                )
            )
            nodes = materialize(
                texts.drop("text")
                .join(
                    local_components.groupBy("node").agg(F.sum("links").alias("links")),
                    "node",
                    "left",
                )
                .join(components, "node", "left")
                .withColumn("group", F.coalesce("group", "node"))
            )
        discard(texts)
        representative = F.min(
            F.struct(F.isnull("first_id"), "first_id", "digest")
        ).alias("leader")
        return salted_join(
            nodes, nodes.groupBy("group").agg(representative), ["group"]
        ).selectExpr(
            "digest",
            "n_shingles",
            "leader.first_id AS component_id",
            "if(n_shingles > 0, coalesce(links, 0) + copies - 1, 0) AS n_links",
            "digest = leader.digest AS leads",
        )

    def _divided(self, partitions: DataFrame) -> DataFrame:
        """Split oversized partitions, level by level, until every `part` fits in a task."""
        estimated_tasks = (
            F.sum(F.greatest("n_shingles", F.lit(_MIN_WEIGHT))) / self.task_shingles
        )
        finished = []
        while True:
            partitions = materialize(partitions)
            sizes = partitions.groupBy("part").agg(
                estimated_tasks.alias("tasks"), F.count("*").alias("texts")
            )
            oversized, n_oversized = materialize_and_count(
                sizes.filter(f"tasks > 1 AND texts > {_MIN_PIVOTS}").drop("texts")
            )
            if not n_oversized:
                return union_all([*finished, partitions])
            with_sizes = salted_join(
                partitions, oversized, ["part"], "left"
            ).withColumn("draw", F.xxhash64("part", "node"))
            finished.append(
                with_sizes.filter("tasks IS NULL").select(partitions.columns)
            )
            members = with_sizes.filter("tasks IS NOT NULL")
            n_chunks = F.ceil(4 * F.col("tasks"))
            pivot_replicas = top_per_key(
                members, ["part"], ["draw"], _MAX_PIVOTS, "piece"
            ).withColumns(
                {
                    "side": F.lit(_VISITOR).cast("byte"),
                    "piece": F.explode(F.sequence(F.lit(0), n_chunks - 1)),
                }
            )
            chunks = members.withColumn("piece", F.pmod("draw", n_chunks)).unionByName(
                pivot_replicas
            )
            schema = "node long, copies long, n_shingles long, text string, places array<struct<part long, side byte>>"
            assigned = chunks.groupBy("part", "piece").applyInArrow(
                lambda chunk: self._place(chunk), schema
            )
            partitions = assigned.select(
                F.inline("places"), "node", "copies", "n_shingles", "text"
            )

    def _place(self, chunk: pa.Table) -> pa.Table:
        """Assign each text in a chunk of an oversized partition to subpartitions. All chunks share the same pivots."""
        sides, nodes, sample_keys = (
            chunk[name].to_numpy() for name in ("side", "node", "draw")
        )
        members = np.flatnonzero(sides != _VISITOR)
        pivot_replicas = np.flatnonzero(sides == _VISITOR)
        # A pair of windows may hold two regions, and should still fit in a task.
        n_pivots = max(_MIN_PIVOTS, math.ceil(2.5 * chunk["tasks"][0].as_py()))
        row_by_node = {
            **dict(zip(nodes[pivot_replicas], pivot_replicas)),
            **dict(zip(nodes[members], members)),
        }
        pivots = np.array(
            [
                row_by_node[node]
                for node in nodes[
                    pivot_replicas[np.argsort(sample_keys[pivot_replicas])[:n_pivots]]
                ]
            ]
        )
        parent_id = chunk["part"].to_numpy()[:1].view(np.uint64)
        subpartition_ids = (
            mix(parent_id ^ mix(np.arange(len(pivots) ** 2, dtype=np.uint64)))
            .view(np.int64)
            .tolist()
        )
        assignments: list[list[tuple[int, int]]] = [[] for _ in nodes]
        if members.size:
            shingle_sets = ShingleSets.of(chunk["text"].combine_chunks(), self.width)
            join = Join(members, sides[members])
            radius = 1 - self.min_percent / 100
            for index, subpartition in partition_join(
                join,
                shingle_sets,
                pivots,
                sample_keys.view(np.uint64),
                radius,
                slack=radius,
            ):
                for row, side in zip(
                    subpartition.members.tolist(), subpartition.sides.tolist()
                ):
                    assignments[row].append((subpartition_ids[index], side))
        assignment_array = pa.array(
            assignments, pa.list_(pa.struct({"part": pa.int64(), "side": pa.int8()}))
        )
        return chunk.select(["node", "copies", "n_shingles", "text"]).append_column(
            "places", assignment_array
        )

    def _solve(self, partition: pa.Table) -> pa.Table:
        """Return the linked document count and local component `root` for each text with links in this partition."""
        nodes = partition["node"].to_numpy()
        copies = partition["copies"].to_numpy()
        join = Join(np.arange(len(nodes)), partition["side"].to_numpy())
        shingle_sets = ShingleSets.of(partition["text"].combine_chunks(), self.width)
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for rows, columns, adjacency in linked_blocks(
            join, shingle_sets, mix(nodes.view(np.uint64)), self.min_percent
        ):
            link_counts[rows] += adjacency @ copies[columns]
            link_counts[columns] += np.einsum("i,ij->j", copies[rows], adjacency)
            _merge_components(roots, rows, columns, adjacency)
        return pa.table(
            {"node": nodes, "root": nodes[roots], "links": link_counts}
        ).filter(link_counts > 0)


def _text() -> Column:
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def _digest() -> Column:
    return F.unhex(F.sha2(_text(), 256)).alias("digest")


def _merge_components(
    roots: np.ndarray, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
) -> None:
    """Merge components in place with union-find, following one link per adjacency row and column at a time."""
    while (unmerged := adjacency & (roots[rows, None] != roots[columns])).any():
        row_mask = unmerged.any(axis=1)
        column_mask = unmerged.any(axis=0)
        left_roots = roots[
            np.concatenate([rows[row_mask], rows[unmerged.argmax(axis=0)[column_mask]]])
        ]
        right_roots = roots[
            np.concatenate(
                [columns[unmerged.argmax(axis=1)[row_mask]], columns[column_mask]]
            )
        ]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
