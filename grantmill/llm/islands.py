"""Split a corpus into candidate components (islands) with no similarity links between them, for pivot sampling.

Nearly all texts are at Jaccard distance 1 from each other. A pivot sampled from the whole corpus is therefore
equidistant from most texts and cannot separate them. Pivots have to come from a text's own neighbourhood.

Components are found by prefix filtering. Order the shingles from frequent to rare. If a link requires k shared
shingles, a text still shares one with every linked text after its k - 1 most frequent shingles are dropped. Texts
connected through the remaining shingles form a component. Boilerplate and widely quoted passages are among the
frequent shingles, so they connect only texts that contain little else.

Shingles are ordered by `level`, the log2 of their document frequency, and then by `anchor`, the smallest node that
contains them. Shingles with the same level and anchor are grouped, reducing a text from hundreds of rows to a few.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantmill.graph.components import components_by_shared_key
from grantmill.llm.arrays import (
    batches_by_weight,
    sizes_to_offsets,
    sizes_to_parent_indices,
    pack_lists,
    text_bytes,
)
from grantmill.llm.shingles import ShingleSets
from grantmill.session import shuffle_partitions

# Shingles in more than max(MIN_COMMON_TEXTS, total / MAX_COMMON_SHINGLES) texts are broadcast instead of shuffled.
MIN_COMMON_TEXTS = 1_000
MAX_COMMON_SHINGLES = 1 << 20

_COMMON_SHINGLE_SAMPLE_HITS = 16
_POSTINGS_PER_BUCKET = 1_000_000
_POSTINGS_PER_BLOCK = 1_000_000
_GROUP_SCHEMA = "node long, level int, anchor long, shingles long"


def find_candidate_components(
    texts: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return the `island` of each non-isolated `node`, from a materialized table of `node`, `text` and `n_shingles`."""
    spark = texts.sparkSession
    total = texts.agg(F.sum("n_shingles")).first()[0] or 0
    texts = texts.select("node", "text", "n_shingles")
    common_shingles = spark.sparkContext.broadcast(
        _common_shingles(texts, width, total)
    )
    buckets = max(total // _POSTINGS_PER_BUCKET, 4 * shuffle_partitions(spark))

    postings = texts.mapInArrow(
        lambda batches: _bucket_postings(batches, width, common_shingles, buckets),
        "bucket int, block long, rows binary, keys binary",
    )
    rare_groups = postings.groupBy("bucket").applyInArrow(
        _shared_postings, _GROUP_SCHEMA
    )
    common_groups = texts.mapInArrow(
        lambda batches: _common_postings(batches, width, common_shingles), _GROUP_SCHEMA
    )
    groups = (
        rare_groups.union(common_groups)
        .groupBy("node", "level", "anchor")
        .agg(F.sum("shingles").alias("shingles"))
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("level"), "anchor")
    rarest_groups = (
        groups.withColumn("so_far", F.sum("shingles").over(frequency_window))
        .join(texts.select("node", "n_shingles"), "node")
        .where(100 * F.col("so_far") >= min_percent * F.col("n_shingles"))
    )
    components = components_by_shared_key(
        rarest_groups.select("node", F.xxhash64("level", "anchor").alias("key"))
    )
    return components.where("size > 1").select("node", F.col("group").alias("island"))


def _iter_shingle_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the node and hash of every shingle, in bounded blocks whose nodes differ only in their low 16 bits."""
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch["node"].to_numpy() >> 16)) + 1
        for run in (
            batch[start:end]
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)])
        ):
            for chunk in batches_by_weight(
                run["n_shingles"].to_numpy(), _POSTINGS_PER_BLOCK
            ):
                shingle_sets = ShingleSets.of(run["text"][chunk], width)
                if len(shingle_sets.members):
                    yield np.repeat(
                        run["node"][chunk].to_numpy(), shingle_sets.sizes
                    ), shingle_sets.members.view(np.int64)


def _common_shingles(texts: DataFrame, width: int, total: int) -> pd.DataFrame:
    """Sample the texts to estimate the `level` and `anchor` of shingles frequent enough to overload a bucket.

    Sampling error does not affect the final links, because a listed shingle is simply assumed to be shared.
    """
    sample_modulus = max(
        max(total // MAX_COMMON_SHINGLES, MIN_COMMON_TEXTS)
        // _COMMON_SHINGLE_SAMPLE_HITS,
        1,
    )
    sampled_postings = texts.where(
        F.pmod(F.xxhash64("text"), sample_modulus) == 0
    ).mapInArrow(
        lambda batches: (
            pa.record_batch(list(block), ["node", "shingle"])
            for block in _iter_shingle_blocks(batches, width)
        ),
        "node long, shingle long",
    )
    shingle_counts = sampled_postings.groupBy("shingle").agg(
        F.count("*").alias("seen"), F.min("node").alias("anchor")
    )
    frequent = shingle_counts.where(F.col("seen") >= _COMMON_SHINGLE_SAMPLE_HITS).limit(
        MAX_COMMON_SHINGLES
    )
    levels = frequent.select(
        "shingle",
        F.log2(F.col("seen") * sample_modulus).cast("int").alias("level"),
        "anchor",
    )
    return levels.toArrow().to_pandas().set_index("shingle")


def _common_postings(
    batches: Iterator[pa.RecordBatch],
    width: int,
    common_shingles: Broadcast[pd.DataFrame],
) -> Iterator[pa.RecordBatch]:
    """Count common `shingles` per node and group."""
    for nodes, shingles in _iter_shingle_blocks(batches, width):
        indices = common_shingles.value.index.get_indexer(shingles)
        groups = {
            name: common_shingles.value[name].to_numpy()[indices[indices >= 0]]
            for name in ("level", "anchor")
        }
        yield from _count_occurrences(nodes[indices >= 0], **groups).to_batches()


def _count_occurrences(
    node: np.ndarray, level: np.ndarray, anchor: np.ndarray
) -> pa.Table:
    """Count occurrences per node and group, so that a shared passage of any length takes one row per text."""
    occurrences = pa.table({"node": node, "level": level, "anchor": anchor})
    counts = occurrences.group_by(
        occurrences.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    return counts.select(occurrences.column_names).append_column(
        "shingles", counts["count_all"]
    )


def _bucket_postings(
    batches: Iterator[pa.RecordBatch],
    width: int,
    common_shingles: Broadcast[pd.DataFrame],
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Pack rare shingles into one row per block and bucket, at six bytes each: two for the node, four for the hash.

    Shingles with the same bucket and four hash bytes are treated as equal. Such collisions can only enlarge a component.
    """
    for nodes, shingles in _iter_shingle_blocks(batches, width):
        rare_indices = np.flatnonzero(
            common_shingles.value.index.get_indexer(shingles) < 0
        )
        by_bucket = np.sort(
            (shingles[rare_indices] >> 32) % buckets << 32 | rare_indices
        )
        order = by_bucket & 0xFFFFFFFF
        bucket_ids, sizes = np.unique(by_bucket >> 32, return_counts=True)
        yield pa.record_batch(
            {
                "bucket": bucket_ids.astype(np.int32),
                "block": np.full(len(bucket_ids), nodes[0] >> 16),
                "rows": pack_lists(nodes[order].astype(np.uint16), sizes),
                "keys": pack_lists(shingles[order].astype(np.uint32), sizes),
            }
        )


def _shared_postings(bucket: pa.Table) -> pa.Table:
    """Count the `shingles` that occur more than once in the bucket, per node and group."""
    (rows, offsets), (keys, _) = (
        text_bytes(bucket[name].combine_chunks()) for name in ("rows", "keys")
    )
    nodes = np.repeat(
        bucket["block"].to_numpy() << 16, np.diff(offsets) // 2
    ) | rows.view(np.uint16)
    by_key = np.sort(keys.view(np.int32).astype(np.int64) << 32 | np.arange(len(nodes)))
    _, sizes = np.unique(by_key >> 32, return_counts=True)
    nodes = nodes[by_key[np.repeat(sizes > 1, sizes)] & 0xFFFFFFFF]
    sizes = sizes[sizes > 1]
    anchors = np.minimum.reduceat(nodes, sizes_to_offsets(sizes)[:-1])
    shingle_indices = sizes_to_parent_indices(sizes)
    return _count_occurrences(
        nodes,
        np.log2(sizes).astype(np.int32)[shingle_indices],
        anchors[shingle_indices],
    )
