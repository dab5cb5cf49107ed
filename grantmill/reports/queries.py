"""Report queries that read their input from a data directory.

Unless stated otherwise, reports use the latest release of each patent number, and yearly or quarterly reports exclude
patents with an invalid date. A patent counts towards every assignee it lists; its owner is the first listed assignee.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from grantmill.reports import assignees, grants, inventors, technology, text, watchlist
from grantmill.sources.tables import read_releases, read_watch_list

YEAR_STARTS = tuple(date(year, 1, 1) for year in range(2018, 2024))
SAVED_SEARCHES = ("denuskiba vragu", "Revribrezoth denuskiba", "KLÜTRAN nufemon")


def grants_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count grants by patent type and calendar quarter, as a gap-filled time series.

    Each quarter also has a rolling four-quarter sum, a cumulative sum and a year-over-year ratio.
    """
    return grants.grants_per_quarter(read_releases(spark, data_dir))


def processing_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the processing time from application to grant, in days.

    One row per grant year and section of the first listed class, with the mean, the maximum, and the exact median
    and 90th percentile.
    """
    return grants.processing_time_percentiles(read_releases(spark, data_dir))


def forecast_quarterly_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each CPC group's grant counts one year ahead using a least-squares linear trend.

    One row per group and forecast quarter, with the trend's `slope` per quarter. Negative forecasts are clipped to 0.
    """
    return grants.forecast_grants(read_releases(spark, data_dir))


def top_assignees_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assignees by patents granted in each year.

    One row per year and top-ten assignee, ties included, with its most common name and its share of the year's patents.
    """
    return assignees.top_assignees_per_year(read_releases(spark, data_dir))


def portfolios_as_of(
    spark: SparkSession, data_dir: str, as_of_dates: Sequence[date] = YEAR_STARTS
) -> DataFrame:
    """Build point-in-time snapshots of each owner's portfolio from the releases available on each date.

    One row per date and owner, with its patents and their citations. Later corrections do not affect earlier snapshots.
    """
    return assignees.portfolios_as_of(read_releases(spark, data_dir), as_of_dates)


def assignee_citation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute citation metrics for each assignee.

    One row per assignee, with its total citations and h-index. `relative_impact` is 1 if its patents are cited as
    often as others in the same grant year and section.
    """
    return assignees.compute_citation_impact(read_releases(spark, data_dir))


def assignee_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five closest competitors of each of the top 100 assignees by patent count.

    Assignees are compared by cosine similarity of patent counts per CPC group. Both need five classified patents.
    """
    return assignees.find_competitors(read_releases(spark, data_dir))


def cpc_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a drill-down from all patents (`depth` 0) to section, group and grant year (`depth` 3).

    Patents and assignees are distinct counts at every depth, so they are not additive across levels.
    """
    return technology.cpc_rollup(read_releases(spark, data_dir))


def cpc_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ownership concentration in each CPC group.

    One row per group and grant year, with the Herfindahl index `hhi` of the owners' shares and the largest owner.
    """
    return technology.cpc_concentration(read_releases(spark, data_dir))


def country_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's revealed technological advantage in each section.

    Patents are counted fractionally across inventor countries and sections. An `advantage` above 1 means that
    the section has a larger share in the country than it does worldwide.
    """
    return technology.country_specialisation(read_releases(spark, data_dir))


def classification_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mapping table from IPC and USPC codes to CPC groups.

    One row per code and group that co-occur on a patent, with the group's share of the code's patents. `is_best` flags
    the most frequent group for each code.
    """
    return technology.classification_concordance(read_releases(spark, data_dir))


def frequent_cpc_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of CPC groups.

    One row per set of two or more groups with at least three patents and 0.2% support. `lift` is the ratio of observed
    support to the support expected if the groups were independent.
    """
    return technology.frequent_group_sets(read_releases(spark, data_dir))


def patent_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score patents by the novelty of their CPC group combinations.

    A pair's precedents are earlier-dated patents that list both groups. One row per patent, with its `pairs` count,
    the `new_pairs` without precedent, and the exact median precedent count, which is null if it has no pairs.
    """
    return technology.patent_novelty(read_releases(spark, data_dir))


def inventor_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inventor moves between owners.

    A move is two consecutive patents by one inventor with different owners. One row per source and destination owner,
    with the move count, the distinct inventor count, the mean gap in days and the latest date.
    """
    return inventors.inventor_moves(read_releases(spark, data_dir))


def inventor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention for inventor cohorts defined by first grant year.

    One row per cohort and year offset, with the share of the cohort that was granted a patent that year.
    """
    return inventors.cohort_retention(read_releases(spark, data_dir))


def team_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the geographic dispersion of inventor teams.

    One row per patent with two or more geocoded inventors, with the mean and maximum pairwise great-circle distance.
    """
    return inventors.team_spread(read_releases(spark, data_dir))


def emerging_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest-growing words in patent titles.

    Returns each year's top 20 words among those in five or more patents, ranked by `growth`: the year-over-year ratio
    of patent counts with add-one smoothing.
    """
    return text.emerging_title_words(read_releases(spark, data_dir))


def keyword_search(
    spark: SparkSession, data_dir: str, queries: Sequence[str] = SAVED_SEARCHES
) -> DataFrame:
    """Rank patents for each search query by BM25 over title and abstract.

    Returns the top 20 hits per query. Matching is case-insensitive, and a patent only needs to contain one query word.
    """
    return text.keyword_search(read_releases(spark, data_dir), queries)


def watchlist_section_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the watched organisations' patents by CPC section.

    One row per watch term, with its total patent count, a count for each of the nine sections and an unclassified count.
    """
    return watchlist.build_section_matrix(
        read_releases(spark, data_dir), read_watch_list(spark, data_dir)
    )


def watch_term_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match statistics for tuning watch terms, which match as case-sensitive substrings of assignee names.

    One row per term, with its patent counts under case-sensitive, case-insensitive and whole-word matching, and the
    number of distinct names it matches.
    """
    return watchlist.audit_terms(
        read_releases(spark, data_dir), read_watch_list(spark, data_dir)
    )
