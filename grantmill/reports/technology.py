"""CPC classification reports: patenting activity, group co-occurrence and mappings from other schemes."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantmill.functions.counts import most_frequent
from grantmill.functions.lists import distinct_values, select_element_fields
from grantmill.operators.releases import (
    cpc_groups,
    cpc_sections,
    dated_patents,
    holders,
    get_latest_patents,
    owner,
)
from grantmill.operators.skew import salted_join
from grantmill.schemas import CPCS, INVENTORS, IPCS, USPCS
from grantmill.scratch import materialize, materialize_and_count


def cpc_rollup(releases: DataFrame) -> DataFrame:
    """Roll up distinct patent and assignee counts by section, group and year, including a grand total.

    Rollup keys are deduplicated within each patent's row, so patents need only a plain count and only assignees
    need a distinct aggregate.
    """
    cpc_entries = select_element_fields(CPCS, "section_id", "group_id")
    classes = F.filter(
        cpc_entries,
        lambda cpc: cpc["section_id"].isNotNull() & cpc["group_id"].isNotNull(),
    )
    patents = dated_patents(
        releases, F.array_distinct(classes).alias("classes"), holders()
    )
    rollup_keys = F.expr(
        """array_distinct(flatten(transform(classes, one -> transform(sequence(0, 3), depth -> named_struct(
        'depth', depth,
        'section_id', if(depth >= 1, one.section_id, null),
        'group_id', if(depth >= 2, one.group_id, null),
        'grant_year', if(depth >= 3, grant_year, null))))))"""
    )
    group_cols = ["depth", "section_id", "group_id", "grant_year"]
    rollup_rows = patents.select(F.inline(rollup_keys), "holders")
    assignee_rows = rollup_rows.select(
        *group_cols, F.posexplode_outer("holders").alias("place", "holder")
    )
    return assignee_rows.groupBy(*group_cols).agg(
        F.expr("count_if(coalesce(place, 0) = 0)").alias("patents"),
        F.count_distinct("holder").alias("assignees"),
    )


def cpc_concentration(releases: DataFrame) -> DataFrame:
    """Compute the Herfindahl index of owner shares and the largest owner for each CPC group and year."""
    patents = dated_patents(releases, owner(), cpc_groups()).dropna(subset=["owner"])
    counts = (
        patents.withColumn("group_id", F.explode("groups"))
        .groupBy("group_id", "grant_year", "owner")
        .count()
    )
    return counts.groupBy("group_id", "grant_year").agg(
        F.sum("count").alias("patents"),
        F.count("*").alias("owners"),
        F.expr("sum(double(count) * count) / pow(sum(count), 2)").alias("hhi"),
        most_frequent("owner", "count").alias("top_owner"),
        F.expr("max(count) / sum(count)").alias("top_share"),
    )


def country_specialisation(releases: DataFrame) -> DataFrame:
    """Compute fractional patent counts and revealed technological advantage by inventor country and section.

    Each patent's weight of 1 is split across its inventors' countries and its sections. The advantage is the
    section's share of the country's weight divided by its share of the global weight.
    """
    normalized_countries = F.transform(
        INVENTORS.path("country"), lambda country: F.upper(F.trim(country))
    )
    countries = F.filter(normalized_countries, lambda country: country != "").alias(
        "countries"
    )
    patents = get_latest_patents(releases, countries, cpc_sections())
    exploded = patents.withColumn("country", F.explode("countries")).withColumn(
        "section_id", F.explode("sections")
    )
    weights = materialize(
        exploded.groupBy("country", "section_id").agg(
            F.expr("sum(1 / size(countries) / size(sections)) AS weight")
        )
    )
    # The windows run on aggregated data, with one row per country and section.
    country_total = F.sum("weight").over(Window.partitionBy("country"))
    section_total = F.sum("weight").over(Window.partitionBy("section_id"))
    grand_total = weights.select(F.sum("weight")).scalar()
    return weights.withColumn(
        "advantage", F.col("weight") / country_total / (section_total / grand_total)
    )


def classification_concordance(releases: DataFrame) -> DataFrame:
    """Count co-occurrences of IPC and USPC codes with CPC groups, and flag each code's best match."""
    ipc_codes = F.transform(
        select_element_fields(IPCS, "section", "class"),
        lambda ipc: F.concat(ipc["section"], ipc["class"]),
    )
    patents = get_latest_patents(
        releases,
        F.array_distinct(F.array_compact(ipc_codes)).alias("ipc"),
        distinct_values(USPCS, "mainclass_id").alias("uspc"),
        cpc_groups(),
    )
    cooccurrences = (
        patents.unpivot("groups", ["ipc", "uspc"], "scheme", "codes")
        .select("scheme", F.explode("codes").alias("code"), "groups")
        .select("scheme", "code", F.posexplode("groups").alias("place", "cpc_group_id"))
        .groupBy("scheme", "code", "cpc_group_id")
        .agg(
            F.count("*").alias("patents"),
            F.count_if(F.col("place") == 0).alias("as_first_group"),
        )
    )
    # Each patent has exactly one first group, so summing `as_first_group` gives the code's patent count.
    code_window = Window.partitionBy("scheme", "code")
    return cooccurrences.withColumns(
        {
            "share": F.col("patents") / F.sum("as_first_group").over(code_window),
            "is_best": F.row_number().over(
                code_window.orderBy(F.desc("patents"), "cpc_group_id")
            )
            == 1,
        }
    ).drop("as_first_group")


def frequent_group_sets(
    releases: DataFrame, min_patents: int = 3, support_denominator: int = 500
) -> DataFrame:
    """Mine frequent itemsets of two or more CPC groups with FP-Growth and compute their lift.

    An itemset needs at least `min_patents` patents and a support of at least 1 / `support_denominator`.
    """
    patents = get_latest_patents(releases, cpc_groups().alias("items"))
    baskets, total = materialize_and_count(
        patents.filter(F.size("items") > 0).select("items")
    )
    min_count = max(min_patents, math.ceil(total / support_denominator))
    # Subtract 0.5 so that rounding the support back up to a count cannot overshoot the threshold.
    min_support = min(1.0, (min_count - 0.5) / max(total, 1))
    itemsets = materialize(
        FPGrowth(minSupport=min_support)
        .fit(baskets)
        .freqItemsets.filter(F.col("freq") >= min_count)
    )

    member = F.explode("items").alias("member")
    item_support = itemsets.filter(F.size("items") == 1).select(
        member, (F.col("freq") / total).alias("share")
    )
    members = itemsets.filter(F.size("items") > 1).select(
        F.sort_array("items").alias("items"), "freq", member
    )
    expected = (
        members.join(item_support, "member")
        .groupBy("items", "freq")
        .agg(F.product("share").alias("by_chance"))
    )
    return expected.select(
        F.array_join("items", ",").alias("group_ids"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("patents"),
        (F.col("freq") / total / F.col("by_chance")).alias("lift"),
    )


def patent_novelty(releases: DataFrame) -> DataFrame:
    """Compute each dated patent's CPC group pair count, previously unseen pair count and median precedent count.

    To avoid a patent self-join, each pair is counted per day and its precedents are the running total over earlier
    days. Even the most frequent pair's window partition therefore has at most one row per grant date.
    """
    dated = dated_patents(releases, cpc_groups())
    patents = materialize(
        dated.select(
            "patent_number", "grant_date", F.sort_array("groups").alias("groups")
        )
    )
    pairs = patents.select(
        "*", F.posexplode("groups").alias("place", "one")
    ).selectExpr(
        "patent_number",
        "grant_date",
        "one",
        "explode(slice(groups, place + 2, size(groups))) AS other",
    )
    join_keys = ["one", "other", "grant_date"]
    running_total = F.sum("count").over(
        Window.partitionBy("one", "other").orderBy("grant_date")
    )
    daily_counts = pairs.groupBy(*join_keys).count()
    precedents = materialize(
        daily_counts.select(
            *join_keys, (running_total - F.col("count")).alias("precedents")
        )
    )
    scored = (
        salted_join(pairs, precedents, join_keys)
        .groupBy("patent_number", "grant_date")
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(F.col("precedents") == 0).alias("new_pairs"),
            F.median("precedents").alias("median_precedents"),
        )
    )
    unpaired = patents.filter("coalesce(array_size(groups), 0) < 2").selectExpr(
        "patent_number",
        "grant_date",
        "0L AS pairs",
        "0L AS new_pairs",
        "double(NULL) AS median_precedents",
    )
    return scored.unionByName(unpaired)
