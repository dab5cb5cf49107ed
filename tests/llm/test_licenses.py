"""Tests for license scanning using hand-computed cases, with key phrase matches checked against reference SQL."""

import re

from grantmill.llm import queries, statements
from grantmill.llm.license_templates import NOTICES, Template
from grantmill.llm.licenses import license_spans, scan_licenses
from tests.llm.support import documents, prose, select, add_conflicting_columns
from tests.support import assert_rows, get_physical_plan

WORDS = [f"w{i}" for i in range(40)]


def test_matches_edited_copies_as_single_spans_and_ignores_fragments(spark):
    texts = [
        ["x", "x", *WORDS],
        [*WORDS[:10], "new", "words", *WORDS[10:25], *WORDS[26:]],
        [*WORDS[:20], "other", *WORDS[21:]],
        [*WORDS, *WORDS],
        WORDS[:25],
        [*WORDS[20:], *WORDS[:20]],
        [*WORDS[:20], *["filler"] * 50, *WORDS[20:]],
    ]
    df = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    assert_rows(
        license_spans(df, [Template("terms", " ".join(WORDS), 0.8)]),
        [
            (0, "terms", 2, 41, 1.0),
            (1, "terms", 0, 40, 39 / 41),
            (2, "terms", 0, 39, 39 / 40),
            (3, "terms", 0, 39, 1.0),
            (3, "terms", 40, 79, 1.0),
        ],
    )


def test_detects_each_notice_from_its_template_text(spark):
    df = documents(
        spark,
        [
            (doc_id, f"Before. {notice.text.upper()}")
            for doc_id, notice in enumerate(NOTICES)
        ],
    )
    assert all(
        NOTICES[row.doc_id].label in row.labels.split(",")
        for row in scan_licenses(df).collect()
    )


def test_handles_edge_cases_and_duplicate_rows(spark, as_if_large):
    df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "CC-BY cc_by, cc cc BY-NC"),
            (4, "écc by; cc byé; all rights reserved; general publİc license"),
            (5, prose(0, 30_000) + " ALL rights\nreserved"),
            (6, "cc by"),
            (6, "cc by"),
            (6, "the MIT license"),
            (None, "General Public License. All rights reserved."),
        ],
    )
    assert_rows(
        scan_licenses(
            add_conflicting_columns(df, "words position document score template hash")
        ),
        [
            (1, 0, 0, None, None, "", "", 0.0),
            (2, 0, 0, None, None, "", "", 0.0),
            (3, 8, 3, 0, 5, "cc-by", "cc-by,cc-by-nc", 1.0),
            (4, 9, 0, None, None, "", "", 0.0),
            (5, 30_003, 1, 30_000, 30_000, "reserved", "reserved", 1.0),
            (6, 2, 1, 0, 0, "cc-by", "cc-by", 1.0),
            (6, 2, 1, 0, 0, "cc-by", "cc-by", 1.0),
            (6, 3, 0, None, None, "", "mit", 1.0),
            (None, 6, 2, 0, 3, "gpl,reserved", "gpl,reserved", 1.0),
        ],
    )


def test_no_documents_or_no_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert (
        license_spans(
            documents(spark, [(1, "cc by")]), [Template("blank", "...")]
        ).collect()
        == []
    )


def test_sample_matches_reference_sql_without_python_udfs(spark, sample_dir):
    actual_df = queries.license_scan(spark, sample_dir)
    assert_rows(
        actual_df.drop("labels", "score"),
        select(sample_dir, statements.KEY_PHRASE_POSITIONS),
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(actual_df)
    )
