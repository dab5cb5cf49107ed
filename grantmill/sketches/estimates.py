"""Approximate distinct counts, set intersections, quantiles and frequent keys using fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.operators.ordered import with_row_index
from grantmill.operators.releases import (
    citations,
    cpc_groups,
    cpc_sections,
    dated_patents,
    get_latest_patents,
    team,
)
from grantmill.operators.terms import WatchList
from grantmill.reports.watchlist import match_watched_patents
from grantmill.schemas import ENTITY_TABLES

# 2^14 entries per sketch give a standard error of 0.8%, so a 5% error is six standard errors.
_LG_NOMINAL_ENTRIES = 14
# Tracking this many items bounds the frequent-items sketch's error at 0.022% of all mentions.
_MAX_TRACKED_ITEMS = 10_000


def inventor_sketches(releases: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of inventor IDs per section and grant year."""
    patents = dated_patents(releases, cpc_sections(), team())
    inventors = patents.withColumn("section_id", F.explode("sections")).withColumn(
        "id", F.explode("team")
    )
    # Hash the IDs first, because the sketch would ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("id"), _LG_NOMINAL_ENTRIES)
    return inventors.groupBy("section_id", "grant_year").agg(sketch.alias("sketch"))


def estimate_distinct_inventors(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct inventors per section and year, per section, per year and overall."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.cube("section_id", "grant_year").agg(estimate.alias("inventors"))


def estimate_citation_quantiles(releases: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 citation counts per CPC group, with a rank error of at most 0.01%."""
    patents = get_latest_patents(releases, citations(), cpc_groups()).dropna(
        subset=["citations"]
    )
    quantiles = (
        patents.withColumn("group_id", F.explode("groups"))
        .groupBy("group_id")
        .agg(
            F.count("*").alias("patents"),
            F.percentile_approx("citations", [0.5, 0.9, 0.99], 10_000).alias("at"),
        )
    )
    return quantiles.selectExpr(
        "group_id", "patents", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
    )


def estimate_frequent_keys(releases: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find IDs that account for at least `min_share` of their entity type's mentions in the raw rows.

    Scans the data once and shuffles only one sketch per task and entity type. The sketch never undercounts, so the
    result may include a few IDs just below the threshold.
    """
    if min_share < 0.001:
        raise ValueError("the sketch is too coarse for shares below 0.001")
    id_arrays = releases.select(
        *[
            F.col(table.children.path(table.key)).alias(table.name)
            for table in ENTITY_TABLES
        ]
    )
    mentions = id_arrays.unpivot([], None, "entity_type", "ids").select(
        "entity_type", F.explode("ids").alias("id")
    )
    top_k_by_type = (
        mentions.dropna()
        .groupBy("entity_type")
        .agg(
            F.count("*").alias("total_mentions"),
            F.expr(
                f"approx_top_k(id, {int(2 / min_share)}, {_MAX_TRACKED_ITEMS})"
            ).alias("top"),
        )
    )
    counts = top_k_by_type.select(
        "entity_type", F.inline("top").alias("entity_id", "mentions"), "total_mentions"
    )
    return counts.filter(F.col("mentions") / F.col("total_mentions") >= min_share)


def estimate_shared_inventors(releases: DataFrame, watch_list: WatchList) -> DataFrame:
    """Estimate inventor union and intersection sizes for each pair of watch terms that have inventors.

    Patents are aggregated into one theta sketch per term, and only the sketches are compared.
    """
    patents = match_watched_patents(releases, watch_list, team())
    sketches = (
        patents.select("term", F.explode("team").alias("id"))
        .groupBy("term")
        .agg(F.theta_sketch_agg(F.xxhash64("id"), _LG_NOMINAL_ENTRIES).alias("sketch"))
    )
    indexed = with_row_index(sketches, [], ["term"], "index")
    replicated = indexed.filter(F.col("index") > 0).selectExpr(
        "term AS term_b",
        "sketch AS sketch_b",
        "explode(sequence(0, index - 1)) AS index",
    )
    pairs = replicated.join(indexed.toDF("term_a", "sketch_a", "index"), "index")
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", _LG_NOMINAL_ENTRIES)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return pairs.select(
        "term_a",
        "term_b",
        union_size.alias("in_either"),
        F.least(intersection_size, union_size).alias("in_both"),
    )
