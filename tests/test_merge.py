"""Tests for loading, merging, data quality checks and failure recovery."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from grantmill.operators.quality import RepeatedKeys
from grantmill.operators.reshape import flatten
from grantmill.plans import load, merge
from grantmill.plans.drill import SimulatedFailure, FaultInjectingWarehouse
from grantmill.schemas import ASSIGNEE, CPC, INVENTOR, PATENT, TABLES
from grantmill.sources import buckets
from grantmill.sources.landing import IncompleteBatch
from grantmill.sources.replies import explode_documents
from grantmill.sources.tables import read_all_stored, read_pages
from grantmill.sources.warehouse import Warehouse
from tests.support import (
    AUTUMN,
    SPRING,
    SUMMER,
    assert_rows,
    document,
    create_input_df,
    inventor,
    page,
    get_physical_plan,
    session_settings,
)


def assert_tables_equal(actual, expected, tables=TABLES):
    for table in tables:
        assert_rows(actual.read(table.name), expected.read(table.name).collect())


def land(landing, *pages):
    landing.land(create_input_df(landing.spark, "reply_pages", pages))


@pytest.fixture
def stored_warehouse(spark, awkward_dir, tmp_path_factory):
    return lambda: load.bootstrap_warehouse(
        str(tmp_path_factory.mktemp("warehouse")), read_all_stored(spark, awkward_dir)
    )


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_upsert_is_order_independent_and_idempotent(
    spark, awkward_dir, stored_warehouse, table
):
    pages_df = read_pages(spark, awkward_dir)
    bulk = stored_warehouse()
    incremental = stored_warehouse()
    merge.upsert(bulk, table, pages_df)
    for window_end in (AUTUMN, SPRING, AUTUMN, SUMMER, SPRING):
        merge.upsert(
            incremental, table, pages_df.filter(F.col("window_end") == window_end)
        )
    assert_tables_equal(incremental, bulk, [table])
    if table == CPC:
        assert_rows(
            merge.classes_with_section_counts(incremental),
            merge.classes_with_section_counts(bulk).collect(),
        )


def test_append_then_deduplicate_matches_transform_and_upsert(
    spark, awkward_dir, stored_warehouse, landing
):
    pages_df = read_pages(spark, awkward_dir)
    appended = stored_warehouse()
    transformed = stored_warehouse()
    upserted = stored_warehouse()
    landing.land(pages_df)
    merge.load_pending(landing, transformed)
    for table in TABLES:
        load.load_table(landing, table, appended)
        merge.upsert(upserted, table, pages_df)
    load.deduplicate_tables(appended)
    assert_tables_equal(appended, upserted)
    assert_tables_equal(transformed, upserted)


def test_batch_with_late_data_is_reloaded_and_keeps_one_null_id_row(landing, warehouse):
    land(
        landing,
        page(1, [document(None, inventors=[inventor(None, city="Early")])]),
        page(2, [document("b")], SUMMER),
    )
    assert merge.load_pending(landing, warehouse) == [SPRING, SUMMER]
    assert merge.load_pending(landing, warehouse) == []

    late_doc = document(
        "b", patent_title="late", inventors=[inventor(None, city="Late")]
    )
    land(landing, page(3, [late_doc], run_date=AUTUMN))
    assert merge.load_pending(landing, warehouse) == [SPRING]
    assert_rows(warehouse.read("inventor").select("city"), [("Late",)])
    assert_rows(
        warehouse.read("patent").select("patent_number", "patent_title"),
        [(None, None), ("b", None)],
    )


@pytest.mark.parametrize(
    "runs", [(SPRING, AUTUMN), (AUTUMN, SPRING), (SPRING, AUTUMN, SPRING)]
)
def test_window_runs_load_individually_in_any_order(landing, warehouse, runs):
    first_page = page(
        1, [document(None, patent_title="no number"), document("a", patent_title="old")]
    )
    land(
        landing,
        first_page,
        page(2, [document("a", patent_title="new")], run_date=AUTUMN),
    )
    for run_date in runs:
        merge.transform_window(landing, SPRING, warehouse, run_date)
    assert_rows(
        warehouse.read("patent").select("patent_number", "patent_title"),
        [(None, "no number"), ("a", "new")],
    )
    assert merge.load_pending(landing, warehouse) == []


def test_incomplete_envelope_batch_is_rejected(spark, landing, warehouse):
    schema = "window_end date, run_date date, patents array<struct<patent_number string>>, total_patent_count int"
    landing.land(spark.createDataFrame([(SPRING, SPRING, [("a",)], 3)], schema))
    with pytest.raises(IncompleteBatch, match="1 of 3"):
        merge.transform_window(landing, SPRING, warehouse)
    with pytest.raises(IncompleteBatch, match="1 of 3"):
        merge.load_pending(landing, warehouse)
    assert not warehouse.has("patent")


def test_small_batch_does_not_read_or_rewrite_unaffected_buckets(
    spark, landing, warehouse, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 100)
    land(
        landing,
        page(1, [None, *[document(str(number)) for number in range(1000)]]),
        page(2, [None], SUMMER),
    )
    merge.load_pending(landing, warehouse)
    initial_parts = warehouse.parts("patent")
    scanned_parts = set()
    original_scan = Warehouse.scan
    land(
        landing,
        page(
            3, [document("7", patent_title="corrected"), document("new"), None], AUTUMN
        ),
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            Warehouse,
            "scan",
            lambda self, parts: scanned_parts.update(parts)
            or original_scan(self, parts),
        )
        report_df = merge.transform_window(landing, AUTUMN, warehouse).filter(
            "table_name = 'patent'"
        )

    unchanged_parts = set(initial_parts) & set(warehouse.parts("patent"))
    assert (
        len(initial_parts) == 16
        and len(unchanged_parts) >= 13
        and not unchanged_parts & scanned_parts
    )
    assert_rows(
        report_df.drop("table_name", "window_end"),
        [(1002, 3, 1, 1004, 3, 1, 1, 999, 0)],
    )
    merge.transform_window(landing, SUMMER, warehouse)
    assert_rows(
        warehouse.read("patent").agg(F.count("*"), F.max("patent_title")),
        [(1004, "corrected")],
    )
    assert not any(
        part.write in folder
        for part in unchanged_parts
        for folder in warehouse.unused_folders()
    )


def test_corrected_batch_replaces_previous_version(spark, warehouse):
    for page_id, title in ((5, "wrong"), (1, "right")):
        batch_df = create_input_df(
            spark, "reply_pages", [page(page_id, [document("a", patent_title=title)])]
        )
        merge.upsert(warehouse, PATENT, batch_df)
    assert_rows(warehouse.read("patent").select("patent_title"), [("right",)])


def test_small_batch_merges_without_shuffling_large_deduplicated_table(
    spark, warehouse
):
    stored_docs = [
        document(str(number), patent_title="stored") for number in range(5000)
    ]
    stored_pages = [page(1, [*stored_docs, None]), page(2, stored_docs[:1], AUTUMN)]
    merge.upsert(warehouse, PATENT, create_input_df(spark, "reply_pages", stored_pages))
    incoming_docs = [
        document(number, patent_title="sent") for number in ("0", "1", "new", None)
    ]
    incoming_df = flatten(
        explode_documents(
            create_input_df(spark, "reply_pages", [page(3, incoming_docs, SUMMER)])
        ),
        PATENT,
    )

    full_merge_df = merge.merge_rows(warehouse, PATENT, incoming_df, [SUMMER])
    assert "LeftAnti" not in get_physical_plan(full_merge_df)
    assert_rows(
        full_merge_df.filter("patent_title = 'sent'").select("patent_number"),
        [("1",), ("new",), (None,)],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        broadcast_merge_df = merge.merge_rows(warehouse, PATENT, incoming_df, [SUMMER])
        assert "BroadcastHashJoin LeftAnti" in get_physical_plan(broadcast_merge_df)
        assert_rows(broadcast_merge_df, full_merge_df.collect())

        warehouse.append(
            "patent", warehouse.read("patent").filter("patent_number = '2'")
        )
        assert_rows(
            merge.merge_rows(warehouse, PATENT, incoming_df, [SUMMER]),
            full_merge_df.collect(),
        )


def test_failure_exposes_no_partial_writes_and_restart_skips_loaded_batches(
    spark, landing, warehouse
):
    land(
        landing,
        page(0, [document(None), document("0")], SPRING),
        page(1, [document(None), document("1")], SUMMER),
    )
    with pytest.raises(SimulatedFailure):
        merge.load_pending(
            landing, FaultInjectingWarehouse(spark, warehouse.root, after=[SPRING])
        )

    restarted = Warehouse(spark, warehouse.root)
    assert_rows(restarted.read("patent").select("patent_number"), [(None,), ("0",)])
    assert merge.load_pending(landing, restarted) == [SUMMER]
    assert_rows(
        restarted.read("patent").select("patent_number"),
        [(None,), (None,), ("0",), ("1",)],
    )


def test_failed_quality_check_leaves_published_tables_unchanged(
    spark, landing, warehouse, monkeypatch
):
    land(
        landing,
        page(1, [document("a")]),
        page(2, [document("a", inventors=[inventor("i")])], SUMMER),
    )
    merge.transform_window(landing, SPRING, warehouse)
    monkeypatch.setattr(merge, "drop_superseded", lambda df, *_: df)
    with pytest.raises(RepeatedKeys, match="table patent .* patent_number"):
        merge.transform_window(landing, SUMMER, warehouse)

    reader = Warehouse(spark, warehouse.root)
    assert (reader.read("patent").count(), reader.read("inventor").count()) == (1, 0)
    assert merge.get_loaded_signature(reader, SUMMER) is None


def test_deduplication_publishes_nothing_if_duplicate_keys_remain(
    spark, stored_warehouse, monkeypatch
):
    warehouse = stored_warehouse()
    monkeypatch.setattr(load, "drop_superseded", lambda df, *_: df)
    with pytest.raises(RepeatedKeys):
        load.deduplicate_tables(warehouse)
    assert not any(Warehouse(spark, warehouse.root).has(table.name) for table in TABLES)


def test_publish_passing_skips_and_logs_failing_tables(spark, warehouse, caplog):
    def create_id_df(*ids):
        return spark.createDataFrame([(key,) for key in ids], "id string")

    load.publish_passing(
        warehouse, {INVENTOR: create_id_df("old"), ASSIGNEE: create_id_df("old")}
    )
    load.publish_passing(
        warehouse,
        {
            INVENTOR: create_id_df("new", None, None),
            ASSIGNEE: create_id_df("new", "new"),
        },
    )
    assert_rows(warehouse.read("inventor"), [("new",), (None,), (None,)])
    assert_rows(warehouse.read("assignee"), [("old",)])
    assert (
        "not published: table assignee repeats 1 value(s) of its key id" in caplog.text
    )


def test_task_retries_do_not_change_upsert_result(spark, awkward_dir, stored_warehouse):
    @F.udf("string")
    def fail_first_attempt(body):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        return body

    pages_df = read_pages(spark, awkward_dir)
    baseline = stored_warehouse()
    retried = stored_warehouse()
    merge.upsert(baseline, PATENT, pages_df)
    merge.upsert(
        retried, PATENT, pages_df.withColumn("body", fail_first_attempt("body"))
    )
    assert_tables_equal(retried, baseline, [PATENT])
