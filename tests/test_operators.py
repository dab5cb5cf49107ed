"""Tests for the reusable DataFrame transformations."""

import random

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from grantmill.operators.dedupe import drop_superseded
from grantmill.operators.ordered import with_preceding_stats
from grantmill.operators.quality import (
    RepeatedKeys,
    build_quality_report,
    require_unique_keys,
)
from grantmill.operators.reshape import (
    drop_array_columns,
    flatten,
    project_fields,
    strip_prefix,
)
from grantmill.operators.skew import find_skewed_keys, salted_join
from grantmill.operators.terms import WatchList
from grantmill.schemas import ASSIGNEE, CPC, FIRST_CHILD_KEYS, INVENTOR, PATENT
from grantmill.sources.replies import explode_documents
from tests.awkward import NAMES, WATCH_TERMS
from tests.support import (
    SPRING,
    SUMMER,
    assert_rows,
    assignee,
    cpc,
    document,
    create_input_df,
    inventor,
    page,
    get_physical_plan,
    make_release,
)


def flatten_pages(spark, table, *pages):
    return flatten(
        explode_documents(create_input_df(spark, "reply_pages", pages), table.fields),
        table,
    )


def test_strip_prefix_removes_only_leading_prefix(spark):
    df = spark.createDataFrame(
        [], "inventor_id string, inventor_prev_inventor_id string, other string"
    )
    assert strip_prefix(df, "inventor_").columns == ["id", "prev_inventor_id", "other"]


def test_strip_prefix_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="collide.*: id"):
        strip_prefix(
            spark.createDataFrame([], "inventor_id string, ID string"), "inventor_"
        )


def test_drop_array_columns_matches_by_type_at_any_depth(spark):
    schema = "a array<int>, b struct<c array<int>>, d map<int, array<int>>, array_name string, e struct<array_len int>"
    assert drop_array_columns(spark.createDataFrame([], schema)).columns == [
        "array_name",
        "e",
    ]


def test_first_child_keys_use_array_position_and_are_nullable(spark):
    assignees = [assignee("a", sequence="9"), assignee("b")]
    doc_with_children = document(
        "1", assignees=assignees, inventors=[None, inventor("i")], cpcs=[]
    )
    df = flatten_pages(spark, PATENT, page(1, [doc_with_children, document("1"), None]))
    expected = [("1", "a", None, None), ("1", None, None, None), (None,) * 4]
    assert_rows(df.select("patent_number", *FIRST_CHILD_KEYS), expected)
    assert drop_array_columns(df).columns == df.columns


def test_flatten_keeps_latest_row_per_batch_and_id_including_null(spark):
    first = document(
        "1",
        inventors=[
            inventor("i", city="Old", state="X"),
            inventor(None, city="Lost"),
            None,
        ],
    )
    second = document(
        "2", inventors=[inventor("i", city="New"), inventor(None, city="Last")]
    )
    df = flatten_pages(
        spark, INVENTOR, page(2, [second]), page(1, [first]), page(3, [first], SUMMER)
    )
    assert_rows(
        df.select("window_end", "id", "city", "state"),
        [
            (SPRING, "i", "New", None),
            (SPRING, None, "Last", None),
            (SUMMER, "i", "Old", "X"),
            (SUMMER, None, None, None),
        ],
    )


def test_flatten_keeps_one_row_per_cpc_group_and_section(spark):
    df = flatten_pages(
        spark,
        CPC,
        page(
            1,
            [
                document(
                    "1", cpcs=[cpc("g", "A"), cpc("g", "B"), cpc("g", "A"), cpc("g")]
                )
            ],
        ),
    )
    assert_rows(
        df.select("group_id", "section_id"), [("g", "A"), ("g", "B"), ("g", None)]
    )


def test_projection_preserves_array_structure(spark):
    releases_df = create_input_df(
        spark,
        "patent_docs",
        [
            make_release(
                1, "1", inventors=[None, inventor(None, city="X")], assignees=[]
            )
        ],
    )
    projected_df = releases_df.select(
        *project_fields(["inventor_id", "patent_number", "assignee_id", "cpc_group_id"])
    )
    assert_rows(projected_df, [([None, (None,)], "1", [], None)])
    with pytest.raises(ValueError, match="no field inventor_age"):
        project_fields(["inventor_age"])


def test_drop_superseded_deduplicates_and_keeps_null_keys(spark):
    rows = [(3, "a"), (1, "a"), (2, "A"), (4, None), (5, None), (6, "")]
    df = spark.createDataFrame(rows, "row_id int, key string")
    deduplicated_df = drop_superseded(df, "key", ["row_id"])
    assert_rows(deduplicated_df, [(3, "a"), (2, "A"), (4, None), (5, None), (6, "")])
    assert_rows(
        drop_superseded(deduplicated_df, "key", ["row_id"]), deduplicated_df.collect()
    )


def test_quality_check_ignores_null_keys_and_reports_empty_tables(spark):
    def create_key_df(*keys):
        return spark.createDataFrame(
            [(key, key) for key in keys], "id string, group_id string"
        )

    tables = {
        INVENTOR: create_key_df("a", None, None),
        ASSIGNEE: create_key_df("a", "a", "a", "", "", "b"),
        CPC: create_key_df(),
    }
    assert_rows(
        build_quality_report(tables),
        [
            ("inventor", 3, 2, 0, 0, True),
            ("assignee", 6, 0, 2, 3, False),
            ("cpc", 0, 0, 0, 0, True),
        ],
    )
    with pytest.raises(RepeatedKeys, match="table assignee repeats 2 value.* key id"):
        require_unique_keys(tables)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 3,000 rows: about a third share one hot key and a sixth have a null key."""
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot", "hot", None, *[f"k{rng.randrange(300)}"] * 3]),
            step,
            rng.choice([None, 1, 5]),
        )
        for step in rng.sample(range(10**6), 3000)
    ]
    return spark.createDataFrame(rows, "key string, step int, amount int")


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, lopsided, how):
    rows = [("hot", 1), ("hot", 2), (None, 3), ("k7", 4), ("unused", 5)]
    right_df = spark.createDataFrame(rows, "key string, value int")
    assert len(find_skewed_keys(lopsided, ["key"])) == 2
    assert_rows(
        salted_join(lopsided, right_df, ["key"], how),
        lopsided.join(right_df, "key", how).collect(),
    )


def test_salted_join_spreads_hot_key_across_partitions(as_if_large, lopsided):
    totals_df = lopsided.groupBy("key").agg(F.sum("amount").alias("total"))
    assert largest_partition_fraction(lopsided.join(totals_df, "key")) > 0.4
    assert largest_partition_fraction(salted_join(lopsided, totals_df, ["key"])) < 0.2


def test_salted_join_rejects_full_outer_join(lopsided):
    with pytest.raises(ValueError, match="full join"):
        salted_join(lopsided, lopsided, ["key"], "full")


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("many_slices", [False, True])
def test_with_preceding_stats_matches_window_functions(
    request, lopsided, keys, many_slices
):
    if many_slices:
        request.getfixturevalue("as_if_large")
    sparse_col = F.when(F.col("step") % 997 == 0, F.col("step"))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = lopsided.select(
        "*",
        F.coalesce(F.sum("amount").over(preceding_window), F.lit(0)),
        F.last("step").over(preceding_window),
        F.last(sparse_col, True).over(preceding_window),
    )
    actual_df = with_preceding_stats(
        lopsided,
        keys,
        ["step"],
        totals={"sum": F.col("amount")},
        previous={"last": F.col("step"), "rare": sparse_col},
    )
    assert len(re.findall(r"\(\d+\) Exchange", get_physical_plan(actual_df))) == 1
    assert_rows(actual_df, expected_df.collect())


def test_empty_term_does_not_shorten_join_keys_of_other_terms(spark, monkeypatch):
    candidates = []

    def salted_join_spy(*args):
        candidates.append(salted_join(*args))
        return candidates[-1]

    monkeypatch.setattr("grantmill.operators.terms.salted_join", salted_join_spy)
    terms_df = create_input_df(
        spark,
        "watch_terms",
        [{"term": term} for term in ["", *map(str, range(1000, 1050))]],
    )
    WatchList(terms_df, max_inline_terms=0).match(
        spark.range(1000, 1020).selectExpr("string(id) AS name"), "name"
    )
    assert candidates[0].count() == 2 * 20


@pytest.mark.parametrize("max_inline_terms", [0, 100])
@pytest.mark.parametrize("ignore_case", [False, True])
@pytest.mark.parametrize("terms", [WATCH_TERMS, ["", "Acme", "Acme"], []])
def test_inline_and_join_based_watch_lists_return_same_matches(
    spark, max_inline_terms, ignore_case, terms
):
    watch_list = WatchList(
        create_input_df(spark, "watch_terms", [{"term": term} for term in terms]),
        max_inline_terms,
    )
    names_df = spark.createDataFrame([(name,) for name in NAMES], "name string")
    normalize = str.lower if ignore_case else str
    expected = [
        (name, term)
        for name in NAMES
        for term in set(terms)
        if name is not None and normalize(term) in normalize(name)
    ]
    assert_rows(watch_list.match(names_df, "name", ignore_case), expected)
