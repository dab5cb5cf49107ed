"""Tests that streaming jobs produce the same tables regardless of batching, arrival order and restarts."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from grantmill import cli
from grantmill.definitions import sql_definitions
from grantmill.operators.quality import RepeatedKeys
from grantmill.schemas import INVENTOR
from grantmill.sources.export import read_export
from grantmill.sources.tables import stream_table
from grantmill.sources.warehouse import Warehouse
from grantmill.streaming import queries, tables
from grantmill.streaming.live import LiveTable
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows,
    assignee,
    connect_duckdb,
    document,
    inventor,
    page,
    make_release,
    write_tables,
)

STREAM_SQL_DEFINITIONS = {
    name: statement
    for name, statement in sql_definitions().items()
    if name.startswith("stream_")
}


@pytest.mark.parametrize("name", STREAM_SQL_DEFINITIONS)
def test_handles_out_of_order_batches_and_failures_before_and_after_publish(
    spark, as_if_large, tmp_path, monkeypatch, name
):
    rows_by_table = generate_edge_case_tables()
    data_dir = str(tmp_path / "data")
    original_publish = Warehouse.publish
    write_tables(data_dir, watch_terms=rows_by_table["watch_terms"])

    def run_query():
        return getattr(queries, name)(spark, data_dir, str(tmp_path / "warehouse"))

    def fail_before_publish(*_):
        raise ConnectionError("stopped on purpose")

    def fail_after_publish(*args):
        original_publish(*args)
        fail_before_publish()

    for batch_slice, failing_publish in (
        (slice(40, None), None),
        (slice(10, 40), fail_after_publish),
        (slice(10), fail_before_publish),
    ):
        write_tables(
            data_dir,
            patent_docs=rows_by_table["patent_docs"][batch_slice],
            reply_pages=rows_by_table["reply_pages"][batch_slice],
        )
        if failing_publish:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped on purpose"
            ):
                patch.setattr(Warehouse, "publish", failing_publish)
                run_query()
        assert_rows(
            run_query(),
            connect_duckdb(data_dir).sql(STREAM_SQL_DEFINITIONS[name]).fetchall(),
        )


def test_late_release_recomputes_owner_changes(spark, tmp_path):
    def process_batch(*owners):
        releases = [
            make_release(seq, "p", assignees=[assignee(assignee_id)])
            for seq, assignee_id in owners
        ]
        data_dir = write_tables(tmp_path, patent_docs=releases)
        changes_df = queries.stream_owner_changes(
            spark, data_dir, str(tmp_path / "warehouse")
        )
        return changes_df.select(
            "previous_doc_seq", "old_owner", "doc_seq", "new_owner"
        )

    assert_rows(process_batch((1, "a"), (3, "b"), (5, "b")), [(1, "a", 3, "b")])
    assert_rows(
        process_batch((2, "b"), (4, "a")),
        [(1, "a", 2, "b"), (3, "b", 4, "a"), (4, "a", 5, "b")],
    )


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.stream_entity_tables, ("inventor", "i", "Name 3", 3, 1, 3)),
        (queries.stream_late_releases, (date(2021, 2, 1), 3, 0, 0, 1)),
    ],
)
def test_deduplicates_releases_within_and_across_batches(
    spark, tmp_path, query, expected
):
    for doc_seqs in ([1, 3, 3], [], [1], [3, 2]):
        releases = [
            make_release(
                seq, "p", inventors=[inventor("i", last_name=f"Name {seq}")] * 2
            )
            for seq in doc_seqs
        ]
        result_df = query(
            spark,
            write_tables(tmp_path, patent_docs=releases),
            str(tmp_path / "warehouse"),
        )
    assert_rows(result_df, [expected])


def test_landing_interval_bounds_are_inclusive(spark, tmp_path):
    start = datetime(2021, 2, 3)
    epsilon = timedelta(microseconds=1)
    end = start + timedelta(100)
    pages = [
        page(page_id, [document("p")] * 2, fetched_at=ts)
        for page_id, ts in enumerate((start - epsilon, start, end, end + epsilon))
    ]
    data_dir = write_tables(
        tmp_path,
        patent_docs=[make_release(1, "p", start), make_release(2, "q", end)],
        reply_pages=pages,
    )
    assert_rows(
        queries.stream_release_to_landing(spark, data_dir),
        [(1, "p", start, start, 2), (2, "q", end, None, 0)],
    )


def test_running_query_processes_new_files(spark, tmp_path, warehouse):
    data_dir = write_tables(tmp_path, reply_pages=[page(1, [document("a")])])
    query = tables.upsert_patent_stream(
        stream_table(spark, data_dir, "reply_pages"), warehouse, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_tables(data_dir, reply_pages=[page(2, [document("a"), document("b")])])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        tables.LIVE_PATENTS.read(warehouse).select("patent_number", "page_id"),
        [("a", 2), ("b", 2)],
    )


def test_restart_without_checkpoint_raises_after_committed_batches(
    spark, tmp_path, warehouse
):
    warehouse.publish({}, {"stream entities": 4})
    with pytest.raises(FileNotFoundError, match="count rows twice"):
        queries.stream_entity_tables(
            spark,
            write_tables(tmp_path, patent_docs=[make_release(1, "p")]),
            warehouse.root,
        )


def test_small_batches_do_not_rewrite_large_part(spark, warehouse):
    counts_table = LiveTable(
        "counts", "id", "SELECT id, sum(n) AS n FROM {rows} GROUP BY id"
    )

    def merge_range(*bounds):
        warehouse.publish(
            {
                counts_table.name: counts_table.merge(
                    warehouse, spark.range(*bounds).withColumn("n", F.lit(1))
                )
            }
        )

    merge_range(1000)
    [large_part] = warehouse.parts(counts_table.name)
    for start in range(10):
        merge_range(start, start + 2)
    assert (
        warehouse.parts(counts_table.name)[0] == large_part
        and len(warehouse.parts(counts_table.name)) <= 3
    )
    assert_rows(
        counts_table.read(warehouse).agg(F.count("*"), F.sum("n")), [(1000, 1020)]
    )


def test_incremental_read_prunes_buckets_by_key(spark, warehouse, as_if_large):
    facts_table = LiveTable("facts", "id", "SELECT DISTINCT * FROM {rows}")
    warehouse.publish(
        {facts_table.name: facts_table.merge(warehouse, spark.range(1000))}
    )
    pruned_df = facts_table.read_near(warehouse, spark.range(0, 1000, 999))
    assert (
        len(warehouse.parts(facts_table.name)) == 16
        and len(pruned_df.inputFiles()) <= 2
    )
    assert {0, 999} <= {row.id for row in pruned_df.collect()}


def test_merge_rejects_duplicate_keys(spark, warehouse):
    no_dedup_table = LiveTable(
        "inventor", "id", "SELECT * FROM {rows}", gated_as=INVENTOR
    )
    with pytest.raises(RepeatedKeys):
        no_dedup_table.merge(warehouse, spark.range(2).selectExpr("'same' AS id"))
    warehouse.publish(
        {
            no_dedup_table.name: no_dedup_table.merge(
                warehouse, spark.range(10).selectExpr("string(id) AS id")
            )
        }
    )
    with pytest.raises(RepeatedKeys):
        no_dedup_table.merge(warehouse, spark.range(1).selectExpr("string(id) AS id"))


@pytest.mark.parametrize(
    ("name", "table", "key"),
    [
        ("stream_upsert_patents", "live_patent", "patent_number"),
        ("stream_entity_tables", "live_assignee", "id"),
        ("stream_request_progress", "request_status", "request_id"),
        ("stream_watchlist_alerts", "watchlist_alerts", "patent_number"),
        ("stream_late_releases", "weekly_lateness", "week_start"),
        ("stream_owner_changes", "owner_successions", "doc_seq"),
        ("stream_release_to_landing", "release_landings", "doc_seq"),
    ],
)
def test_export_has_one_row_per_key_after_incremental_update(
    spark, tmp_path, name, table, key
):
    warehouse_dir = str(tmp_path / "warehouse")
    export_dir = str(tmp_path / "export")
    for doc_seqs in ([*range(20), *range(40, 60)], [23]):
        releases = [
            make_release(
                seq,
                f"p{seq % 20}",
                datetime(2021, 1, 5) + timedelta(weeks=seq % 20),
                assignees=[assignee(f"a{seq % 20}", organization="Acme")],
            )
            for seq in doc_seqs
        ]
        pages = [
            page(seq, [document(f"p{seq % 20}")], request_id=seq % 20)
            for seq in doc_seqs
        ]
        data_dir = write_tables(
            tmp_path,
            patent_docs=releases,
            reply_pages=pages,
            watch_terms=[{"term": "Acme"}],
        )
        getattr(queries, name)(spark, data_dir, warehouse_dir)
    cli.export(spark, warehouse_dir, table, export_dir)
    exported_keys = [row[key] for row in read_export(spark, export_dir).collect()]
    assert (
        len(Warehouse(spark, warehouse_dir).parts(table)) == 2
        and len(exported_keys) == len(set(exported_keys)) >= 20
    )
