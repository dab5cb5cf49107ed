"""Tests that rolling back a batch leaves the tables as if it had never been loaded."""

import pytest

from grantmill.cli import main
from grantmill.operators.quality import RepeatedKeys
from grantmill.plans import load, merge, withdraw
from grantmill.plans.withdraw import roll_back_window
from grantmill.schemas import CPC, PATENT, TABLES
from grantmill.sources import buckets
from grantmill.sources.tables import read_all_stored, read_pages
from grantmill.sources.warehouse import Warehouse
from tests.support import (
    AUTUMN,
    SPRING,
    SUMMER,
    assert_rows,
    cpc,
    document,
    create_input_df,
    page,
)


def upsert(warehouse, window_end, *number_title_pairs):
    documents = [
        document(number, patent_title=title) for number, title in number_title_pairs
    ]
    merge.upsert(
        warehouse,
        PATENT,
        create_input_df(
            warehouse.spark, "reply_pages", [page(1, documents, window_end)]
        ),
    )


def read_patent_titles(warehouse):
    return (
        Warehouse(warehouse.spark, warehouse.root)
        .read("patent")
        .select("patent_number", "patent_title")
    )


def test_rollback_matches_load_without_batch_and_allows_reload(
    spark, awkward_dir, landing, tmp_path
):
    landing.land(read_pages(spark, awkward_dir))
    full_warehouse, baseline_warehouse = (
        load.bootstrap_warehouse(
            str(tmp_path / name), read_all_stored(spark, awkward_dir)
        )
        for name in "ab"
    )
    for warehouse, windows in (
        (full_warehouse, (SUMMER, SPRING, AUTUMN)),
        (baseline_warehouse, (SPRING, AUTUMN)),
    ):
        load.deduplicate_tables(warehouse)
        for window_end in windows:
            merge.transform_window(landing, window_end, warehouse)
    rows_before_rollback = {
        table: full_warehouse.read(table.name).collect() for table in TABLES
    }

    assert (
        main(
            ["withdraw", f"--warehouse={full_warehouse.root}", f"--end={SUMMER}"], spark
        )
        == 0
    )
    full_warehouse = Warehouse(spark, full_warehouse.root)
    assert merge.load_pending(landing, full_warehouse) == []
    for table in TABLES:
        assert_rows(
            full_warehouse.read(table.name),
            baseline_warehouse.read(table.name).collect(),
        )
    merge.transform_window(landing, SUMMER, full_warehouse)
    for table in TABLES:
        assert_rows(full_warehouse.read(table.name), rows_before_rollback[table])


def test_rollback_is_idempotent_and_never_restores_rolled_back_rows(warehouse):
    upsert(warehouse, SPRING, ("b", "spring"), ("a", "first try"))
    upsert(warehouse, SPRING, ("a", "spring"), (None, "spring"))
    upsert(warehouse, SUMMER, ("a", "summer"), ("c", "summer"), (None, "summer"))
    upsert(warehouse, AUTUMN, ("a", "autumn"))
    assert roll_back_window(warehouse, SUMMER)
    assert_rows(
        read_patent_titles(warehouse),
        [("a", "autumn"), ("b", "spring"), (None, "spring")],
    )
    assert roll_back_window(warehouse, AUTUMN)
    assert_rows(
        read_patent_titles(warehouse),
        [("a", "spring"), ("b", "spring"), (None, "spring")],
    )

    version = warehouse.version
    assert not any(
        roll_back_window(warehouse, window_end)
        for window_end in (SUMMER, AUTUMN.replace(year=1999))
    )
    assert warehouse.version == version
    assert roll_back_window(warehouse, SPRING)
    assert_rows(read_patent_titles(warehouse), [])


def test_rollback_rewrites_only_affected_buckets(warehouse, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 10)
    original_rows = [(f"p{number}", "old") for number in range(60)]
    upsert(warehouse, SPRING, *original_rows)
    upsert(warehouse, SUMMER, ("p7", "wrong"))
    parts_before = set(warehouse.parts("patent"))
    roll_back_window(warehouse, SUMMER)
    assert (
        len(parts_before) == 8
        and len(parts_before - set(warehouse.parts("patent"))) == 1
    )
    assert_rows(read_patent_titles(warehouse), original_rows)


def test_rollback_removes_appended_rows_not_yet_deduplicated(spark, landing, warehouse):
    upsert(warehouse, SPRING, ("a", "spring"), ("b", "spring"))
    pages = [
        page(1, [document("a"), document(None)], SUMMER),
        page(2, [document("b", patent_title="new")], AUTUMN),
    ]
    landing.land(create_input_df(spark, "reply_pages", pages))
    load.load_table(landing, PATENT, warehouse)
    roll_back_window(warehouse, SUMMER)
    assert_rows(read_patent_titles(warehouse), [("a", "spring"), ("b", "new")])
    roll_back_window(warehouse, AUTUMN)
    assert_rows(read_patent_titles(warehouse), [("a", "spring"), ("b", "spring")])


def test_rollback_drops_counts_for_sections_unique_to_batch(spark, warehouse):
    sections_by_window = {SPRING: "A", SUMMER: "AB"}
    pages = [
        page(
            1,
            [document("p", cpcs=[cpc("g", section) for section in sections])],
            window_end,
        )
        for window_end, sections in sections_by_window.items()
    ]
    merge.upsert(warehouse, CPC, create_input_df(spark, "reply_pages", pages))
    roll_back_window(warehouse, SUMMER)
    assert_rows(merge.classes_with_section_counts(warehouse), [(None, "g", "A", 1)])


def test_failed_quality_check_publishes_nothing(warehouse, monkeypatch):
    upsert(warehouse, SPRING, ("a", "one"), ("a", "two"))
    upsert(warehouse, SUMMER, ("a", "summer"))
    monkeypatch.setattr(withdraw, "last_per_key", lambda df, *_: df)
    with pytest.raises(RepeatedKeys):
        roll_back_window(warehouse, SUMMER)
    assert_rows(read_patent_titles(warehouse), [("a", "summer")])


def test_rollback_rejects_only_batches_that_predate_history(spark, tmp_path):
    stored_df = create_input_df(
        spark, "stored_patents", [{"row_id": 1, "patent_number": "a"}]
    )
    warehouse = load.bootstrap_warehouse(str(tmp_path), {PATENT: stored_df})
    upsert(warehouse, SPRING, ("a", "spring"))
    upsert(warehouse, SUMMER, ("a", "summer"))
    assert warehouse.unused_folders() == []
    with pytest.raises(LookupError, match="older than the history"):
        roll_back_window(warehouse, SPRING)
    roll_back_window(warehouse, SUMMER)
    assert_rows(read_patent_titles(warehouse), [("a", "spring")])
