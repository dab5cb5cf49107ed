"""Tests for extraction and pagination."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from grantmill.operators.specs import Spec
from grantmill.plans.extract import (
    extract_all_quarters,
    extract_late_releases,
    extract_window,
    write_catalogue,
)
from grantmill.plans.merge import run_window, transform_window
from grantmill.schemas import document_schema
from grantmill.sources.landing import IncompleteBatch, Landing
from grantmill.sources.tables import read_releases
from tests.support import (
    AUTUMN,
    SPRING,
    SUMMER,
    assert_rows,
    document,
    create_input_df,
    inventor,
    page,
    make_release,
    select,
)

NEW_YEAR = date(2021, 1, 1)
DATE_WINDOW_FILTER = {
    "_and": [
        {"_gte": {"patent_date": "{{ ds }}"}},
        {"_lt": {"patent_date": "{{ next_ds }}"}},
    ]
}


def envelopes(directory):
    lines = [
        line
        for path in Path(directory).rglob("part-*.json")
        for line in path.read_bytes().splitlines()
    ]
    return sorted(
        map(json.loads, lines),
        key=lambda envelope: envelope.get("page_id") or envelope.get("page_no"),
    )


def test_envelopes_contain_spec_fields_in_release_order(spark, landing, as_if_large):
    releases = [
        make_release(seq, f"p{seq}", inventors=[inventor("i", city="X"), None])
        for seq in (5, 1, 4, 2, 3, 3)
    ]
    spec = Spec(DATE_WINDOW_FILTER, ("patent_number", "inventor_id"), per_page=2)
    extract_window(
        create_input_df(spark, "patent_docs", releases),
        spec,
        NEW_YEAR,
        SPRING,
        landing,
        run_date=SUMMER,
    )

    landed_envelopes = envelopes(landing.folder(SPRING, SUMMER))
    assert [
        (envelope["count"], envelope["total_patent_count"])
        for envelope in landed_envelopes
    ] == [(2, 5), (2, 5), (1, 5)]
    assert [
        patent for envelope in landed_envelopes for patent in envelope["patents"]
    ] == [
        {"patent_number": f"p{seq}", "inventors": [{"inventor_id": "i"}, None]}
        for seq in range(1, 6)
    ]


def test_empty_rerun_overwrites_only_its_own_partition(spark, landing):
    releases_df = create_input_df(
        spark,
        "patent_docs",
        [make_release(1, "a"), make_release(2, "b", patent_date="2021-04-01")],
    )
    extract_all_quarters(
        releases_df, Spec(DATE_WINDOW_FILTER), landing, run_date=AUTUMN
    )
    extract_window(
        releases_df.filter("doc_seq = 2"),
        Spec(DATE_WINDOW_FILTER),
        NEW_YEAR,
        SPRING,
        landing,
        run_date=AUTUMN,
    )
    assert envelopes(landing.folder(SPRING)) == [
        {"patents": [], "count": 0, "total_patent_count": 0}
    ]
    assert_rows(
        landing.documents().select("window_end", "patent_number"), [(SUMMER, "b")]
    )


def test_late_release_extraction_is_incremental_and_does_not_overwrite_runs(
    spark, landing
):
    release_times = {
        "timely": datetime(2021, 3, 31, 23),
        "old": datetime(2021, 4, 1),
        "new": datetime(2021, 7, 1),
    }
    releases_df = create_input_df(
        spark,
        "patent_docs",
        [make_release(seq, *entry) for seq, entry in enumerate(release_times.items())],
    )
    extract_late_releases(
        releases_df, Spec(DATE_WINDOW_FILTER), landing, since=SUMMER, run_date=AUTUMN
    )
    with pytest.raises(FileExistsError, match="another run date"):
        extract_late_releases(
            releases_df, Spec(DATE_WINDOW_FILTER), landing, run_date=AUTUMN
        )
    assert_rows(
        landing.documents().select("window_end", "patent_number"), [(SPRING, "new")]
    )


def test_backfill_with_new_run_date_replaces_previous_backfill(
    spark, landing, warehouse
):
    releases = [
        make_release(1, "a"),
        make_release(2, None),
        make_release(3, "b", patent_date="2021-04-06"),
    ]
    extract_all_quarters(
        create_input_df(spark, "patent_docs", releases),
        Spec(DATE_WINDOW_FILTER),
        landing,
        run_date=SUMMER,
    )
    extract_all_quarters(
        create_input_df(spark, "patent_docs", releases[:2]),
        Spec(DATE_WINDOW_FILTER),
        landing,
        run_date=AUTUMN,
    )
    assert_rows(
        landing.documents().select("window_end", "patent_number"),
        [(SPRING, "a"), (SPRING, None)],
    )
    transform_window(landing, SPRING, warehouse, run_date=SUMMER)
    assert_rows(warehouse.read("patent").select("patent_number"), [("a",), (None,)])


def test_extraction_preserves_responses_and_runs_of_other_specs_and_date_ranges(
    spark, landing
):
    releases_df = create_input_df(spark, "patent_docs", [make_release(1, "a")])
    landing.land(
        create_input_df(spark, "reply_pages", [page(1, [document("fetched")])])
    )
    extract_all_quarters(
        releases_df, Spec({"_and": [DATE_WINDOW_FILTER]}), landing, run_date=SUMMER
    )
    extract_all_quarters(
        releases_df, Spec(DATE_WINDOW_FILTER), landing, run_date=AUTUMN
    )
    extract_window(
        releases_df,
        Spec(DATE_WINDOW_FILTER),
        date(2021, 3, 1),
        SPRING,
        landing,
        run_date=date(2022, 1, 1),
    )
    assert landing.runs(SPRING) == [SPRING, SUMMER, AUTUMN, date(2022, 1, 1)]


def test_late_release_is_extracted_only_once(spark, landing):
    late_releases = [
        make_release(seq, None, datetime(2021, 5, 1), patent_title=str(seq))
        for seq in range(3)
    ]
    extract_all_quarters(
        create_input_df(spark, "patent_docs", late_releases[:1]),
        Spec(DATE_WINDOW_FILTER),
        landing,
        run_date=SPRING,
    )
    for available_releases, run_date in (
        (late_releases[:2], SUMMER),
        (late_releases, AUTUMN),
        (late_releases, date(2022, 1, 1)),
    ):
        extract_late_releases(
            create_input_df(spark, "patent_docs", available_releases),
            Spec(DATE_WINDOW_FILTER),
            landing,
            run_date=run_date,
        )
    assert_rows(landing.documents().select("patent_title"), [("0",), ("1",), ("2",)])


def test_rejects_empty_date_window(spark, landing):
    with pytest.raises(ValueError, match="is empty"):
        extract_window(
            create_input_df(spark, "patent_docs", []),
            Spec(DATE_WINDOW_FILTER),
            SPRING,
            SPRING,
            landing,
        )


def test_load_keeps_latest_release_from_latest_run(spark, landing, warehouse):
    def extract(run_date, *titles):
        releases = [
            make_release(seq, "p", patent_title=title)
            for seq, title in enumerate(titles)
        ]
        spec = Spec(DATE_WINDOW_FILTER, per_page=1)
        extract_window(
            create_input_df(spark, "patent_docs", releases),
            spec,
            NEW_YEAR,
            SPRING,
            landing,
            run_date,
        )

    extract(SPRING, "one", "two", "three")
    extract(SUMMER, "four", "five")
    transform_window(landing, SPRING, warehouse)
    assert_rows(warehouse.read("patent").select("patent_title"), [("five",)])


def test_incomplete_batch_is_not_loaded(spark, landing, warehouse, monkeypatch):
    original_land = Landing.land
    monkeypatch.setattr(
        Landing, "land", lambda self, pages_df: original_land(self, pages_df.limit(1))
    )
    releases_df = create_input_df(
        spark, "patent_docs", [make_release(1, "a"), make_release(2, "b")]
    )
    with pytest.raises(IncompleteBatch, match="1 of 2"):
        run_window(
            releases_df,
            Spec(DATE_WINDOW_FILTER, per_page=1),
            NEW_YEAR,
            SPRING,
            landing,
            warehouse,
        )
    assert not warehouse.has("patent")


def test_catalogue_contains_each_full_patent_once_in_sorted_order(
    spark, data_dir, tmp_path
):
    write_catalogue(
        read_releases(spark, data_dir), str(tmp_path / "catalogue"), per_page=37
    )
    fields = ", ".join(document_schema().names)
    expected = [
        patent
        for patent, in select(data_dir, f"SELECT struct_pack({fields}) FROM patents")
    ]
    expected.sort(key=lambda patent: patent["patent_number"])
    chunks = [expected[start : start + 37] for start in range(0, len(expected), 37)]
    assert envelopes(tmp_path / "catalogue") == [
        {
            "page_no": page_no,
            "patents": chunk,
            "count": len(chunk),
            "total_patent_count": len(expected),
        }
        for page_no, chunk in enumerate(chunks, 1)
    ]
