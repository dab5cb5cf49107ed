"""Check that queries succeed on empty tables, except for models that require training data."""

import pytest

from grantmill.catalog import all_queries
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables

QUERIES_REQUIRING_TRAINING_DATA = {
    "predict_cpc_section",
    "predict_processing_time",
    "predict_highly_cited",
    "abstract_topics",
}
# Reports with one row per target table, document field or watch term.
FIXED_ROW_COUNTS = {
    "transform_window": 4,
    "quarterly_run": 4,
    "duplicate_gate": 4,
    "field_profile": 52,
    "watch_term_audit": 7,
    "watchlist_section_matrix": 7,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    tables = {
        name: rows if name in ("query_specs", "watch_terms") else []
        for name, rows in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.mark.parametrize("name", all_queries())
def test_query_on_empty_tables(spark, empty_dir, name):
    if name in QUERIES_REQUIRING_TRAINING_DATA:
        with pytest.raises(ValueError, match="^no "):
            all_queries()[name](spark, empty_dir)
    else:
        assert len(
            all_queries()[name](spark, empty_dir).collect()
        ) == FIXED_ROW_COUNTS.get(name, 0)
