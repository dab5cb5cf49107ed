"""Exact top-k search for each patent's most similar earlier patents, by cosine similarity of TF-IDF vectors.

Order each document's words from rare to common. Its suffix norm at a word (the `reach` column) is the L2 norm of its
vector from that word onwards. The similarity of two documents is at most the product of their suffix norms at their
first shared word (Anastasiu and Karypis, "L2AP: Fast Cosine Similarity Search with Prefix L-2 Norm Bounds").

Each word therefore has a posting list of patents, split into blocks by descending suffix norm. A query patent probes
the lists of its words only while that upper bound can still beat its current matches. Blocks are scored in fixed-size
tiles, and only the top matches are emitted as rows. A tile receives only the word IDs from its own word onwards, which
gives a pair's full similarity at their first shared word and a lower score at any other (see `cosine_tiles`).

Near-duplicates differ in a few rare words and share a suffix from some word onwards. That word's posting list keeps
only those not dominated by earlier patents, so it stays short regardless of the number of near-duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantmill.models.cosine_tiles import (
    DECIMALS,
    ROUNDING_TOLERANCE,
    IdfWeights,
    compute_suffix_bounds,
    tile_matches,
)
from grantmill.operators.dedupe import top_per_key
from grantmill.operators.ordered import with_row_index
from grantmill.operators.skew import salted_join
from grantmill.scratch import materialize, materialize_and_count
from grantmill.session import shuffle_partitions

# A tile holds at most about twice this many patents. A posting list that fits in one block is sent only once.
BLOCK_SIZE = 30_000
# Small enough for a task to sort its rows without spilling.
_VISITS_PER_TASK = 300_000
# Each iteration multiplies the total depth scanned in the posting lists by this factor.
_DEPTH_GROWTH = 8


def _top_k_matches(matches: DataFrame, count: int) -> DataFrame:
    """Return the top `count` distinct `prior_number` values by `similarity` for each `patent_number`."""
    pairs = matches.groupBy("patent_number", "prior_number").agg(
        F.max("similarity").alias("similarity")
    )
    return top_per_key(
        pairs, ["patent_number"], [F.desc("similarity"), "prior_number"], count, "rank"
    ).drop("rank")


def best_earlier_matches(
    patents: DataFrame, rarities: IdfWeights, threshold: float, count: int
) -> DataFrame:
    """Find each patent's top `count` strictly earlier matches with a cosine similarity of at least `threshold`.

    `patents` is a materialized table of `patent_number`, `grant_date`, `words` and `norm` (see `cosine_tiles`).
    Returns `patent_number`, `prior_number` and `similarity`.
    """
    suffix_bounds = materialize(
        patents.mapInArrow(
            lambda batches: (
                compute_suffix_bounds(batch, rarities, threshold) for batch in batches
            ),
            "patent_number string, grant_date date, word int, reach double, rest long",
        )
    )
    postings = _build_posting_lists(suffix_bounds, count)
    blocks, num_extra_blocks = materialize_and_count(
        postings.groupBy("word", "block").agg(
            F.max("reach").alias("top_reach"), F.min("grant_date").alias("opened")
        ),
        F.col("block") > 0,
    )
    can_match = (
        F.col("reach") * F.col("top_reach") >= F.col("to_beat") - ROUNDING_TOLERANCE
    )
    queries = suffix_bounds.drop("rest").withColumn("to_beat", F.lit(float(threshold)))
    top_matches, depth = None, 0
    while True:
        next_depth = max(1, depth * _DEPTH_GROWTH)
        current_blocks = blocks.filter(F.col("block").between(depth, next_depth - 1))
        is_last_block = F.col("block") == next_depth - 1
        probes, num_active = materialize_and_count(
            salted_join(queries, current_blocks, ["word"]).filter(can_match),
            is_last_block,
        )
        matches = _score_visits(
            probes.filter("opened < grant_date"), postings, patents, rarities, count
        )
        top_matches = materialize(
            _top_k_matches(
                matches if top_matches is None else matches.unionByName(top_matches),
                count,
            )
        )
        if not (num_extra_blocks and num_active):
            return top_matches
        queries = probes.filter(is_last_block).select(
            "patent_number", "grant_date", "word", "reach"
        )
        queries = queries.join(
            _top_k_thresholds(top_matches, count), "patent_number", "left"
        ).fillna({"to_beat": threshold})
        depth = next_depth


def _split_by_group_size(
    rows: DataFrame, key: str, size: int
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized table into rows whose key occurs at most `size` times and the remaining rows."""
    hot_keys = materialize(
        rows.groupBy(key).count().filter(F.col("count") > size).select(key)
    )
    return salted_join(rows, hot_keys, [key], "left_anti"), salted_join(
        rows, hot_keys, [key], "left_semi"
    )


def _build_posting_lists(suffix_bounds: DataFrame, count: int) -> DataFrame:
    """Build the posting list of each `word` and assign each posting a `block`.

    Only large groups with the same suffix and lists longer than one block need sorting.
    """
    columns = ["patent_number", "grant_date", "word", "reach"]
    norm_deficit = F.rint((1 - F.col("reach")) * 10**DECIMALS)
    small_groups, large_groups = _split_by_group_size(suffix_bounds, "rest", count)
    non_dominated = _prune_dominated_postings(
        large_groups.withColumn("lack", norm_deficit), count
    )
    postings = materialize(
        small_groups.select(columns).union(non_dominated.select(columns))
    )
    short_lists, long_lists = _split_by_group_size(postings, "word", BLOCK_SIZE)
    indexed = with_row_index(
        long_lists.withColumn("lack", norm_deficit),
        ["word"],
        ["lack", "patent_number"],
        "place",
    )
    with_blocks = materialize(
        indexed.selectExpr(*columns, f"place div {BLOCK_SIZE} AS block")
    )
    return short_lists.selectExpr(*columns, "0L AS block").union(with_blocks)


def _prune_dominated_postings(postings: DataFrame, count: int) -> DataFrame:
    """Drop dominated patents from each `word`'s posting list. `lack` is 1 minus the suffix norm, scaled and rounded.

    A patent is dominated if `count` others with the same suffix hash (`rest`) were granted no later and have a larger
    suffix norm, or an equal norm and a smaller patent number. A query that shares no rarer word with it ranks those
    higher, and a query that does finds it in the rarer word's list.
    """
    candidates = top_per_key(
        postings,
        ["word", "rest", "grant_date"],
        ["lack", "patent_number"],
        count,
        "rival",
    )
    sort_key = F.struct("lack", "patent_number")
    window = Window.partitionBy("word", "rest").orderBy(
        "grant_date", "lack", "patent_number"
    )
    # After n steps, `rival` is the n-th smallest preceding sort key. The number of grant dates bounds the window size.
    for step in range(count):
        displaced_key = (
            F.when(F.isnotnull("rival"), F.greatest("rival", sort_key))
            if step
            else sort_key
        )
        candidates = candidates.withColumn(
            "rival",
            F.min(displaced_key).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    return candidates.filter(F.isnull("rival") | (sort_key < F.col("rival")))


def _top_k_thresholds(top_matches: DataFrame, count: int) -> DataFrame:
    """Return the lowest similarity, as `to_beat`, for each patent that already has `count` matches."""
    match_stats = top_matches.groupBy("patent_number").agg(
        F.min("similarity").alias("to_beat"), F.count("*").alias("matches")
    )
    return match_stats.filter(F.col("matches") == count).drop("matches")


def _score_visits(
    visits: DataFrame,
    listings: DataFrame,
    patents: DataFrame,
    rarities: IdfWeights,
    count: int,
) -> DataFrame:
    """Return each query patent's top matches per probed block. A tile is a block plus a hash bucket of its queries."""
    block_keys = ["word", "block"]
    tile_keys = ["word", "block", "piece"]
    probe_counts = materialize(visits.groupBy(*block_keys).count())
    tile_counts = probe_counts.select(
        *block_keys, F.ceil(F.col("count") / BLOCK_SIZE).alias("pieces")
    )
    total_probes = probe_counts.agg(F.sum("count")).first()[0] or 0
    num_partitions = max(
        shuffle_partitions(visits.sparkSession), total_probes // _VISITS_PER_TASK
    )
    queries = salted_join(visits, tile_counts, block_keys).withColumn(
        "piece", F.expr("pmod(xxhash64(patent_number), pieces)")
    )
    candidates = listings.join(tile_counts, block_keys).withColumn(
        "piece", F.expr("explode(sequence(0L, pieces - 1))")
    )
    assignments = queries.selectExpr(
        "patent_number", *tile_keys, "to_beat", "false AS host"
    ).union(candidates.selectExpr("patent_number", *tile_keys, "NULL", "true"))
    # Deduplicate patents that are both query and candidate in a tile. The aggregation and join share one shuffle.
    members = (
        assignments.repartition(num_partitions, "patent_number")
        .groupBy("patent_number", *tile_keys)
        .agg(F.max("to_beat").alias("to_beat"), F.max("host").alias("host"))
    )
    with_vectors = members.join(patents, "patent_number").selectExpr(
        *members.columns,
        "unix_date(grant_date) AS day",
        "norm",
        "slice(words, int(array_position(words, word)), size(words)) AS words",
    )
    tiles = with_vectors.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
    schema = "patent_number string, prior_number string, similarity double"
    return tiles.applyInArrow(lambda rows: tile_matches(rows, rarities, count), schema)
