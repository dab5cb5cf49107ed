"""Watch list reports: term match statistics and patent counts by CPC section."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantmill.functions.lists import distinct_values
from grantmill.functions.text import contains_whole_word
from grantmill.operators.releases import get_latest_patents
from grantmill.operators.terms import WatchList
from grantmill.schemas import ASSIGNEES, CPCS
from grantmill.scratch import materialize

# The sections of the CPC scheme.
SECTIONS = ("A", "B", "C", "D", "E", "F", "G", "H", "Y")


def _organizations() -> Column:
    return distinct_values(ASSIGNEES, "organization").alias("organizations")


def match_watched_patents(
    releases: DataFrame, watch_list: WatchList, *columns: Column | str
) -> DataFrame:
    """Return `patent_number`, `columns` and `term`, with one row per patent and term found in its assignee names."""
    patents = get_latest_patents(releases, _organizations(), *columns)
    exploded = patents.withColumn("organizations", F.explode("organizations"))
    return watch_list.match(exploded, "organizations").drop("organizations").distinct()


def build_section_matrix(releases: DataFrame, watch_list: WatchList) -> DataFrame:
    """Return total, per-section and unclassified patent counts for each term."""
    sections = F.array_intersect(F.lit(list(SECTIONS)), CPCS.path("section_id")).alias(
        "sections"
    )
    counts = (
        match_watched_patents(releases, watch_list, sections)
        .groupBy("term")
        .agg(
            F.count("*").alias("patents"),
            *[
                F.count_if(F.array_contains("sections", code)).alias(
                    f"section_{code.lower()}"
                )
                for code in SECTIONS
            ],
            F.count_if(F.get("sections", 0).isNull()).alias("unclassified"),
        )
    )
    return watch_list.terms.join(counts, "term", "left").fillna(0)


def audit_terms(releases: DataFrame, watch_list: WatchList) -> DataFrame:
    """Count each term's case-sensitive, case-insensitive and whole-word patent matches, and distinct matched names.

    Patents are pre-aggregated by their list of names, so each name is matched once per list instead of once per patent.
    """
    name_lists = materialize(
        get_latest_patents(releases, _organizations()).groupBy("organizations").count()
    )
    names = name_lists.withColumn("name", F.explode("organizations"))
    case_sensitive = watch_list.match(names, "name").withColumn(
        "whole_word", contains_whole_word("name", "term")
    )
    case_insensitive = (
        watch_list.match(names, "name", ignore_case=True)
        .drop("name")
        .withColumn("any_case", F.lit(True))
    )

    matches = (
        case_sensitive.unionByName(case_insensitive, allowMissingColumns=True)
        .groupBy("term", "organizations", "count")
        .agg(
            F.collect_list("name").alias("names"),
            F.bool_or("any_case").alias("any_case"),
            F.bool_or("whole_word").alias("whole_word"),
        )
    )

    def count_patents_if(condition: Column) -> Column:
        return F.sum(
            F.when(condition & (F.coalesce("place", F.lit(0)) == 0), F.col("count"))
        )

    counts = (
        matches.select("*", F.posexplode_outer("names").alias("place", "name"))
        .groupBy("term")
        .agg(
            count_patents_if(F.col("name").isNotNull()).alias("patents"),
            count_patents_if(F.col("any_case")).alias("patents_any_case"),
            count_patents_if(F.col("whole_word")).alias("patents_whole_word"),
            F.count_distinct("name").alias("spellings"),
        )
    )
    return watch_list.terms.join(counts, "term", "left").fillna(0)
