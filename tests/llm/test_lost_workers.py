"""Tests that corpus operators return the same results when shuffle output is lost mid-job."""

import pytest

from grantmill.llm import queries, statements
from tests.llm.support import select
from tests.support import assert_rows
from tests.test_lost_workers import losing_workers


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicates, statements.NEAR_DUPLICATES),
        (queries.nearest_vectors, statements.NEAREST_VECTORS),
        (queries.warc_round_trip, statements.ARCHIVED_PAGES),
    ],
    ids=["near duplicates", "nearest vectors", "archives"],
)
def test_query_recovers_from_lost_shuffle_output(spark, sample_dir, query, statement):
    expected = select(sample_dir, statement)
    with losing_workers(spark, seconds_between=0.7):
        result_df = query(spark, sample_dir)
        assert_rows(result_df.select(result_df.columns[: len(expected[0])]), expected)
