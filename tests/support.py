"""Helpers for building small test inputs and comparing results with DuckDB."""

import io
import json
import math
import uuid
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from grantmill.definitions import with_common_relations
from grantmill.sources.tables import SCHEMAS

SPRING = date(2021, 4, 1)
SUMMER = date(2021, 7, 1)
AUTUMN = date(2021, 10, 1)


def _prefix_keys(prefix, values):
    return {prefix + name: value for name, value in values.items()}


def inventor(key, **values):
    return _prefix_keys("inventor_", {"id": key, **values})


def assignee(key, **values):
    return _prefix_keys("assignee_", {"id": key, **values})


def cpc(group_id, section_id=None, **values):
    return _prefix_keys(
        "cpc_", {"group_id": group_id, "section_id": section_id, **values}
    )


def document(number, **fields):
    return {"patent_number": number, "patent_date": "2021-02-02", **fields}


def make_release(doc_seq, number, released_at=datetime(2021, 2, 3), **fields):
    return {
        "doc_seq": doc_seq,
        "released_at": released_at,
        **document(number, **fields),
    }


def page(page_id, documents=(), window_end=SPRING, total=None, **columns):
    response_body = {
        "patents": list(documents),
        "count": len(documents),
        "total_patent_count": total or len(documents),
    }
    return {
        "page_id": page_id,
        "request_id": 1,
        "page_no": page_id,
        "run_date": window_end,
        "window_end": window_end,
        "fetched_at": datetime(2021, 4, 1),
        "http_status": 200,
        "body": json.dumps(response_body),
        **columns,
    }


def create_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(SCHEMAS[table_name]))


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from dict rows using the named input table's schema."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir, **tables):
    """Append one Parquet file with the given rows to each named table in the data directory."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir) / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a temporary file, then rename it so a running stream never reads a partial file.
        pq.write_table(create_arrow_table(table_name, rows), table_dir / "_draft")
        (table_dir / "_draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection


def select(data_dir, statement):
    """Run a SQL statement in DuckDB with the common relations available and return its rows."""
    return connect_duckdb(data_dir).sql(with_common_relations(statement)).fetchall()


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_rows(rows):
    return sorted(
        map(_normalize_value, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_rows(actual, expected):
    """Assert that a DataFrame contains exactly the expected rows, in any order. Floats are compared with a tolerance."""
    actual = _sort_rows(actual.collect())
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-9)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def get_physical_plan(df):
    """Return the DataFrame's formatted physical plan without truncation."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
