"""Tests for the physical plan properties that jobs rely on to scale to very large tables."""

import re
from datetime import date

import pytest

from grantmill.catalog import all_queries
from grantmill.operators.dedupe import drop_superseded
from grantmill.operators.reshape import flatten
from grantmill.schemas import INVENTOR, PATENT
from grantmill.sources.replies import explode_documents
from grantmill.sources.tables import read_pages, read_releases, read_spec, read_stored
from tests.support import SPRING, get_physical_plan


def count_plan_nodes(df, node_name):
    """Count the physical plan nodes with the given name."""
    return len(
        re.findall(rf"^\(\d+\) {node_name}\b", get_physical_plan(df), re.MULTILINE)
    )


def get_scanned_string_fields(df):
    return set(
        re.findall(
            r"(\w+):string",
            " ".join(re.findall(r"ReadSchema: .*", get_physical_plan(df))),
        )
    )


def test_spec_date_filter_is_pushed_down_to_scan(spark, sample_dir):
    predicate = read_spec(spark, sample_dir, "watchlist").matches(
        date(2021, 1, 1), SPRING
    )
    [pushed_filters] = re.findall(
        r"PushedFilters: .*",
        get_physical_plan(read_releases(spark, sample_dir).filter(predicate)),
    )
    assert (
        "GreaterThanOrEqual(patent_date,2021-01-01)" in pushed_filters
        and "LessThan(patent_date,2021-04-01)" in pushed_filters
    )


@pytest.mark.parametrize(
    "name, fields",
    [
        ("grants_per_quarter", {"patent_type"}),
        ("coinventor_edges", {"inventor_id"}),
        ("cpc_rollup", {"assignee_id", "cpc_group_id", "cpc_section_id"}),
        ("cpc_concentration", {"assignee_id", "cpc_group_id"}),
    ],
)
def test_query_prunes_nested_columns_and_scans_once(spark, sample_dir, name, fields):
    df = all_queries()[name](spark, sample_dir)
    assert get_scanned_string_fields(df) == {"patent_number", "patent_date", *fields}
    assert count_plan_nodes(df, "Scan") == 1


def test_deduplication_applies_group_limit_before_single_shuffle(spark, sample_dir):
    deduplicated_df = drop_superseded(
        read_stored(spark, sample_dir, PATENT), PATENT.key, ["row_id"]
    )
    assert [
        count_plan_nodes(deduplicated_df, name)
        for name in ("Scan", "Exchange", "WindowGroupLimit")
    ] == [1, 1, 2]


@pytest.mark.parametrize("table, shuffles", [(PATENT, 0), (INVENTOR, 1)])
def test_flattening_shuffles_only_to_deduplicate(spark, sample_dir, table, shuffles):
    df = flatten(explode_documents(read_pages(spark, sample_dir), table.fields), table)
    assert (count_plan_nodes(df, "Scan"), count_plan_nodes(df, "Exchange")) == (
        1,
        shuffles,
    )


def test_filtering_documents_does_not_reparse_json(spark, sample_dir):
    documents_df = explode_documents(read_pages(spark, sample_dir), ["patent_number"])
    unfiltered_plan = get_physical_plan(documents_df)
    filtered_plan = get_physical_plan(documents_df.dropna())
    parse_counts = [
        plan.count("columnNameOfCorruptRecord")
        for plan in (unfiltered_plan, filtered_plan)
    ]
    assert parse_counts == [
        3,
        3,
    ], "one typed parse, and two for the bodies that do not fit the schema"
    assert filtered_plan.count("from_json") == unfiltered_plan.count("from_json")
