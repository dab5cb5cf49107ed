"""Entity resolution for inventor mentions.

Mentions with the same id always match. Mentions with the same name match if they also share two feature types
(location, assignee or co-inventor name), or one feature too rare to be a coincidence. There is no pairwise
comparison: each mention gets match keys, and a person is a connected component of mentions that share a key. Most
features are not shared within a name and cannot produce a match, so they are pruned before keys are generated.

Two rules guard against false matches. Different generational suffixes, such as Sr. and Jr., count as different
names. And two inventors with the same name on one patent get no features from it, since any overlap there comes
only from sharing that patent.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantmill.functions.lists import distinct_values, select_element_fields
from grantmill.functions.text import generation, person_name
from grantmill.graph.components import components_by_shared_key
from grantmill.operators.releases import get_latest_patents
from grantmill.operators.reshape import explode_list
from grantmill.operators.skew import salted_join
from grantmill.schemas import ASSIGNEES, INVENTORS
from grantmill.scratch import materialize

# The array columns that hold a mention's features, one per feature type.
_FEATURE_TYPES = ("towns", "owners", "colleagues")


def disambiguate_inventors(
    releases: DataFrame, max_false_match_rate: float = 0.01
) -> DataFrame:
    """Return one row per inventor mention with its resolved `person_id`.

    `person_id` is the person's smallest inventor id, or a mention identifier if they have none. `resolution`
    records the outcome: the mention's id was `kept` or `merged` into another, or it had no id and was matched to
    a known one (`placed`) or not (`unplaced`). A single feature is enough to match if the probability that an
    unrelated person with the same name shares it is at most `max_false_match_rate`.
    """
    mentions = materialize(_inventor_mentions(releases))
    suffixed = _with_generation_suffixes(mentions)
    exploded = suffixed.select(
        "node", "name", F.explode(F.concat(*_FEATURE_TYPES)).alias("clue")
    )
    features = materialize(exploded.dropna().distinct())
    shared = _shared_features(features)
    rare_keys = _rare_feature_keys(suffixed, features, shared, max_false_match_rate)
    groups = components_by_shared_key(
        _feature_pair_keys(_prune_mentions(suffixed, shared)).unionByName(rare_keys)
    )
    merged_nodes = materialize(groups.filter("group != node").select("node", "group"))
    resolved = salted_join(
        mentions.drop(*_FEATURE_TYPES), merged_nodes, ["node"], "left"
    )
    resolved = resolved.withColumn("group", F.coalesce("group", "node"))
    return resolved.selectExpr(
        "patent_number",
        "position",
        "inventor_id",
        "regexp_replace(group, '^id ', '') AS person_id",
        """CASE WHEN inventor_id IS NOT NULL THEN if(group = node, 'kept', 'merged')
                ELSE if(startswith(group, 'id '), 'placed', 'unplaced') END AS resolution""",
    )


def _inventor_mentions(releases: DataFrame) -> DataFrame:
    """Return each mention with its normalised `name`, features and `node` (its inventor id, or else a mention id)."""

    def normalize_inventor(inventor: Column) -> Column:
        return F.struct(
            inventor["id"].alias("inventor_id"),
            person_name(inventor["first_name"], inventor["last_name"]).alias("name"),
            generation(inventor["last_name"]).alias("generation"),
            inventor["location_id"].alias("town"),
        )

    def is_name_collision(other: Column, position: Column) -> Column:
        same_id = F.coalesce(
            other["inventor_id"] == F.col("inventor_id"), position == F.col("position")
        )
        return (other["name"] == F.col("name")) & ~same_id

    def hash_features(column: str, values: Column) -> Column:
        unique_values = F.array_distinct(F.array_compact(F.coalesce(values, F.array())))
        hashes = F.transform(
            unique_values, lambda value: F.xxhash64(F.lit(column), value)
        )
        return F.when(
            F.col("name").isNotNull()
            & (F.size(F.filter("all", is_name_collision)) == 0),
            hashes,
        ).alias(column)

    team = F.transform(
        select_element_fields(
            INVENTORS, "id", "first_name", "last_name", "location_id"
        ),
        normalize_inventor,
    )
    patents = get_latest_patents(
        releases, distinct_values(ASSIGNEES, "id").alias("holders"), team.alias("team")
    )
    exploded = explode_list(
        patents.withColumn("all", F.col("team")),
        "team",
        keep=["patent_number", "holders", "all"],
    )
    # The 'id ' prefix sorts before 'mention ', so an inventor id is preferred as the canonical id.
    node = F.expr(
        "coalesce('id ' || inventor_id, 'mention ' || patent_number || '#' || position)"
    )
    feature_values = (
        F.array("town"),
        F.col("holders"),
        F.array_remove("all.name", F.col("name")),
    )
    return exploded.select(
        "patent_number",
        "position",
        "inventor_id",
        node.alias("node"),
        "name",
        "generation",
        *map(hash_features, _FEATURE_TYPES, feature_values),
    )


def _with_generation_suffixes(mentions: DataFrame) -> DataFrame:
    """Append the node's generational suffix, if any, to each `name` that occurs with more than one suffix."""
    with_suffix = mentions.dropna(subset=["name", "generation"])
    by_node = with_suffix.groupBy("name", "node").agg(
        F.min("generation").alias("suffix")
    )
    ambiguous = (
        by_node.groupBy("name")
        .agg(F.count_distinct("suffix").alias("generations"))
        .filter("generations > 1")
    )
    suffixes = materialize(
        salted_join(by_node, ambiguous, ["name"], "left_semi", heavy=with_suffix)
    )
    joined = salted_join(mentions, suffixes, ["name", "node"], "left")
    return joined.withColumn(
        "name", F.coalesce(F.concat("name", F.lit(" "), "suffix"), "name")
    )


def _shared_features(features: DataFrame) -> DataFrame:
    """Keep rows whose (`name`, `clue`) occurs on multiple nodes. Hash collisions only retain harmless extra rows."""
    hashed = features.withColumn("hash", F.xxhash64("name", "clue"))
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    return materialize(
        salted_join(hashed, duplicate_hashes, ["hash"], "left_semi").drop("hash")
    )


def _prune_mentions(mentions: DataFrame, shared: DataFrame) -> DataFrame:
    """Keep mentions of nodes with at least two `shared` features, and drop most of their unshared features.

    Each node's shared features are stored in a 64-bit Bloom filter, which has a fixed size and no false negatives.
    """

    def bitmask(feature: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(feature, F.lit(64)).cast("int")
        )

    def may_be_shared(feature: Column) -> Column:
        return F.col("bits").bitwiseAND(bitmask(feature)) != 0

    masks = shared.groupBy("name", "node").agg(
        F.bit_or(bitmask(F.col("clue"))).alias("bits"), F.count("*").alias("clues")
    )
    candidates = salted_join(
        mentions, materialize(masks.filter("clues > 1").drop("clues")), ["name", "node"]
    )
    return candidates.withColumns(
        {column: F.filter(column, may_be_shared) for column in _FEATURE_TYPES}
    )


def _key(*features: Column) -> Column:
    """Build a match key from `name` and a hash of the given features."""
    return F.concat("name", F.lit("#"), F.hex(F.xxhash64(*features)))


def _feature_pair_keys(mentions: DataFrame) -> DataFrame:
    """Return `node` and `key` for each pair of features of different types within a mention."""

    def pair_keys(left_col: str, right_col: str) -> Column:
        return F.flatten(
            F.transform(
                left_col,
                lambda left: F.transform(right_col, lambda right: _key(left, right)),
            )
        )

    all_keys = F.concat(
        *itertools.starmap(pair_keys, itertools.combinations(_FEATURE_TYPES, 2))
    )
    return mentions.select("node", F.explode(all_keys).alias("key"))


def _rare_feature_keys(
    mentions: DataFrame,
    features: DataFrame,
    shared: DataFrame,
    max_false_match_rate: float,
) -> DataFrame:
    """Return `node` and `key` where a name and a single `shared` feature are together rare enough to match on."""
    num_nodes = mentions.select("node").distinct().count()
    with_features = mentions.filter(F.size(F.concat(*_FEATURE_TYPES)) > 0)
    names = (
        with_features.groupBy("name")
        .agg((F.count_distinct("node") - 1).alias("namesakes"))
        .filter("namesakes > 0")
    )
    frequencies = features.groupBy("clue").agg(
        (F.count("*") / max(num_nodes, 1)).alias("share")
    )
    with_stats = salted_join(
        salted_join(shared, names, ["name"]), frequencies, ["clue"], heavy=shared
    )
    rare_features = with_stats.filter(
        F.col("namesakes") * F.col("share") <= max_false_match_rate
    )
    return rare_features.select("node", _key(F.col("clue")).alias("key"))
