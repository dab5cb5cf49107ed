"""Tests for reports and audits on small datasets with hand-calculated expected results."""

from datetime import date, datetime

from grantmill.audits import queries as audits
from grantmill.reports import queries as reports
from tests.support import (
    assert_rows,
    assignee,
    cpc,
    document,
    page,
    make_release,
    write_tables,
)


def patents(data_dir, *patent_fields):
    """Write one release per dict of fields and return the data directory."""
    return write_tables(
        data_dir,
        patent_docs=[
            make_release(seq, f"p{seq}", **fields)
            for seq, fields in enumerate(patent_fields)
        ],
    )


def make_patent_fields(*assignee_ids, groups=(), **fields):
    return {
        "assignees": list(map(assignee, assignee_ids)),
        "cpcs": [cpc(group, "A") for group in groups],
        **fields,
    }


def test_patent_is_stale_only_if_changed_after_fetch(spark, tmp_path):
    before_fetch = datetime(2021, 3, 1)
    fetched_at = datetime(2021, 4, 1)
    after_fetch = datetime(2021, 5, 1)
    landed_documents = [
        document(number, patent_title="old")
        for number in ("changed", "same", "earlier", "reverted")
    ]
    releases = [
        make_release(1, "changed", after_fetch, patent_title="new", patent_kind="B2"),
        make_release(2, "same", after_fetch, patent_title="old"),
        make_release(3, "earlier", before_fetch, patent_title="new"),
        make_release(4, "reverted", after_fetch, patent_title="new"),
        make_release(5, "reverted", after_fetch, patent_title="old"),
        make_release(6, "never landed", after_fetch),
    ]
    data_dir = write_tables(
        tmp_path, patent_docs=releases, reply_pages=[page(7, landed_documents)]
    )
    assert_rows(
        audits.stale_patents(spark, data_dir),
        [("changed", 7, fetched_at, 1, after_fetch, "patent_kind,patent_title")],
    )


def test_pages_to_refetch_includes_gaps_and_missing_trailing_pages(spark, tmp_path):
    def make_attempt(page_no, **overrides):
        return page(
            page_no,
            [document(f"{page_no}a"), document(f"{page_no}b")],
            total=13,
            **overrides,
        )

    complete_request_page = page(9, [document("x")], request_id=2, page_no=1)
    data_dir = write_tables(
        tmp_path,
        reply_pages=[
            make_attempt(1),
            make_attempt(2, http_status=500),
            make_attempt(4),
            complete_request_page,
        ],
    )
    gaps_df = audits.pages_to_refetch(spark, data_dir).select(
        "request_id", "first_page", "last_page"
    )
    assert_rows(gaps_df, [(1, 2, 3), (1, 5, 7)])


def test_top_assignees_includes_all_ties_at_same_rank(spark, tmp_path):
    tied_ids = [f"t{i}" for i in range(11)]
    data_dir = patents(
        tmp_path,
        make_patent_fields("a", "a"),
        make_patent_fields("a", *tied_ids),
        make_patent_fields("a", *tied_ids),
        make_patent_fields("z"),
        make_patent_fields(),
    )
    result_df = reports.top_assignees_per_year(spark, data_dir).drop("organization")
    assert_rows(
        result_df,
        [
            (2021, "a", 3, 1, 0.6),
            *[(2021, assignee_id, 2, 2, 0.4) for assignee_id in tied_ids],
        ],
    )


def test_citation_impact(spark, tmp_path):
    citation_counts = [
        ("a", "10"),
        ("a", "2"),
        ("a", "2"),
        ("b", "0"),
        ("b", "6"),
        ("b", "many"),
    ]
    data_dir = patents(
        tmp_path,
        *[
            make_patent_fields(assignee_id, patent_num_cited_by_us_patents=count)
            for assignee_id, count in citation_counts
        ],
    )
    assert_rows(
        reports.assignee_citation_impact(spark, data_dir),
        [("a", 3, 14, 2, 14 / 12), ("b", 2, 6, 1, 0.75)],
    )


def test_competitors_are_ranked_by_cpc_group_cosine_similarity(spark, tmp_path):
    portfolios = {"a": "xxxyyyy", "b": "xxxxx", "c": "yyyyy", "small": "xxxx"}
    data_dir = patents(
        tmp_path,
        *[
            make_patent_fields(assignee_id, groups=group)
            for assignee_id, groups in portfolios.items()
            for group in groups
        ],
    )
    assert_rows(
        reports.assignee_competitors(spark, data_dir),
        [
            ("a", "c", 0.8, 1, 1),
            ("a", "b", 0.6, 1, 2),
            ("b", "a", 0.6, 1, 1),
            ("c", "a", 0.8, 1, 1),
        ],
    )


def test_concentration_counts_first_assignee_once_per_group(spark, tmp_path):
    patent_assignees = [("b",), ("b", "c"), ("a",), ("a",), ("c",)]
    data_dir = patents(
        tmp_path,
        *[
            make_patent_fields(*assignee_ids, groups="gg")
            for assignee_ids in patent_assignees
        ],
    )
    assert_rows(
        reports.cpc_concentration(spark, data_dir), [("g", 2021, 5, 3, 0.36, "a", 0.4)]
    )


def test_grants_per_quarter_fills_gaps_and_compares_year_over_year(spark, tmp_path):
    patent_dates = [
        "2020-01-07",
        "2020-03-31",
        "2020-07-07",
        "2021-01-05",
        "2021-02-30",
    ]
    data_dir = patents(
        tmp_path, *[{"patent_date": patent_date} for patent_date in patent_dates]
    )
    assert_rows(
        reports.grants_per_quarter(spark, data_dir).drop("patent_type"),
        [
            (date(2020, 1, 1), 2, 2, 2, None),
            (date(2020, 4, 1), 0, 2, 2, None),
            (date(2020, 7, 1), 1, 3, 3, None),
            (date(2020, 10, 1), 0, 3, 3, None),
            (date(2021, 1, 1), 1, 2, 4, 0.5),
        ],
    )


def test_novelty_compares_only_against_earlier_grant_dates(spark, tmp_path):
    def make_patent(doc_seq, patent_number, patent_date, groups):
        return make_release(
            doc_seq,
            patent_number,
            patent_date=patent_date,
            cpcs=groups and [cpc(group) for group in groups],
        )

    data_dir = write_tables(
        tmp_path,
        patent_docs=[
            make_patent(1, "first", "2020-01-07", ["a", "c"]),
            make_patent(2, "first", "2020-01-07", ["a", "b"]),
            make_patent(3, "same day", "2020-01-07", ["b", "a", "a", None]),
            make_patent(4, "later", "2020-01-14", ["c", "b", "a"]),
            make_patent(5, "last", "2020-01-21", ["a", "b", "c", "d"]),
            make_patent(6, "no classes", "2020-01-21", None),
            make_patent(7, "no date", "2019-02-30", ["a", "d"]),
        ],
    )
    assert_rows(
        reports.patent_novelty(spark, data_dir).drop("grant_date"),
        [
            ("first", 1, 1, 0.0),
            ("same day", 1, 1, 0.0),
            ("later", 3, 2, 0.0),
            ("last", 6, 3, 0.5),
            ("no classes", 0, 0, None),
        ],
    )
