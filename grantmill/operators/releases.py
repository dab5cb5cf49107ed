"""Derive deduplicated documents and patents from raw source releases.

The source may deliver duplicates of a release (same `doc_seq`) and re-release a patent with corrections (same
`patent_number`, higher `doc_seq`). These functions take the required columns as arguments and project them before
deduplicating, so that only those columns are read and shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantmill.functions.lists import distinct_values, first_value
from grantmill.functions.values import real_day, whole_number
from grantmill.operators.dedupe import last_per_key
from grantmill.schemas import ASSIGNEES, CPCS, INVENTORS


def grant_date() -> Column:
    """Return the grant date, or null if the source value is not a valid date."""
    return real_day("patent_date").alias("grant_date")


def owner() -> Column:
    """Return the ID of the first listed assignee."""
    return first_value(ASSIGNEES, "id").alias("owner")


def main_section() -> Column:
    """Return the section of the first listed CPC classification."""
    return first_value(CPCS, "section_id").alias("section_id")


def citations() -> Column:
    """Return the number of citations received to date, or null if the source value is not a whole number."""
    return whole_number("patent_num_cited_by_us_patents").alias("citations")


def holders() -> Column:
    """Return the distinct assignee IDs."""
    return distinct_values(ASSIGNEES, "id").alias("holders")


def team() -> Column:
    """Return the distinct inventor IDs."""
    return distinct_values(INVENTORS, "id").alias("team")


def cpc_groups() -> Column:
    """Return the distinct CPC groups, aliased as `groups`."""
    return distinct_values(CPCS, "group_id").alias("groups")


def cpc_sections() -> Column:
    """Return the distinct CPC sections, aliased as `sections`."""
    return distinct_values(CPCS, "section_id").alias("sections")


def deduplicate_releases(releases_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `doc_seq` and the given columns, deduplicated on `doc_seq`."""
    return releases_df.select("doc_seq", *columns).dropDuplicates(["doc_seq"])


def get_latest_patents(releases_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each non-null `patent_number` with the given columns from its latest release."""
    valid_df = releases_df.filter(F.col("patent_number").isNotNull())
    projected_df = valid_df.select(
        "patent_number", F.col("doc_seq").alias("_release"), *columns
    )
    return last_per_key(projected_df, ["patent_number"], ["_release"]).drop("_release")


def dated_patents(releases_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the patents whose latest release has a valid grant date, adding `grant_date` and `grant_year`."""
    patents_df = get_latest_patents(releases_df, grant_date(), *columns)
    return patents_df.filter(F.col("grant_date").isNotNull()).withColumn(
        "grant_year", F.year("grant_date")
    )
