"""Tests for raw API responses, the landing zone, the warehouse, exports and scratch storage."""

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from grantmill import scratch
from grantmill.plans import pages
from grantmill.schemas import document_schema
from grantmill.sources.export import export_json, read_export
from grantmill.sources.landing import IncompleteBatch
from grantmill.sources.replies import parse_replies, read_reply_files, explode_documents
from grantmill.sources.warehouse import ConcurrentPublish, Warehouse
from tests.support import (
    AUTUMN,
    SPRING,
    SUMMER,
    assert_rows,
    document,
    create_input_df,
    page,
)

VALID_RESPONSE = '{"patents": [{"patent_number": "1"}], "count": 1}'
# Synthetic responses that are intentionally malformed.
MALFORMED_RESPONSES = [
    None,
    "",
    "null",
    '"{}"',
    "<html></html>",
    VALID_RESPONSE[:-1],
    VALID_RESPONSE[:35],
    f"[{VALID_RESPONSE}]",
    VALID_RESPONSE + "x",
    VALID_RESPONSE + "}",
    VALID_RESPONSE * 2,
    f"{VALID_RESPONSE},{VALID_RESPONSE}",
    VALID_RESPONSE.replace('"', "'"),
    VALID_RESPONSE.replace(": 1", ": NaN"),
    VALID_RESPONSE.replace('"1"', "one"),
    VALID_RESPONSE.replace('"1"', '"1\n"'),
    VALID_RESPONSE.replace("1}", "1,}"),
    VALID_RESPONSE.replace("1}", '1, "note": [tru]}'),
    VALID_RESPONSE + '],"x":[1',
    VALID_RESPONSE + '],"ended":true} junk',
    VALID_RESPONSE + "]}",
    VALID_RESPONSE + ',{"ended":true}]}',
    *[
        VALID_RESPONSE.replace('"1"', number)
        for number in ("01.5", "1.", "1e", "1.5.5")
    ],
]


def replies(spark, bodies):
    return create_input_df(
        spark,
        "reply_pages",
        [page(page_id, body=body) for page_id, body in enumerate(bodies)],
    )


def test_parse_replies_requires_a_single_complete_json_object(spark):
    parsed_df = parse_replies(
        replies(spark, [f" \n{VALID_RESPONSE}\r\n", "{}", *MALFORMED_RESPONSES]),
        document_schema(["patent_number"]),
    )
    expected = [
        (True, [("1",)], 1),
        (True, None, None),
        *[(False, None, None)] * len(MALFORMED_RESPONSES),
    ]
    expected_with_ids = [(page_id, *row) for page_id, row in enumerate(expected)]
    assert_rows(
        parsed_df.select("page_id", "readable", "patents", "stated_count"),
        expected_with_ids,
    )


@pytest.mark.parametrize("count", ["1", '"of the wrong type"'])
def test_numeric_literals_are_preserved_verbatim(spark, count):
    numbers = ["7", "1.50", "-0.00050", "12345678.5", "1e3", "2.5E-7"]
    title = 'a text that quotes "ratio": 1.50'
    patents_json = ", ".join(
        f'{{"patent_number" :\n{number}, "patent_title": {json.dumps(title)}}}'
        for number in numbers
    )
    documents_df = explode_documents(
        replies(spark, [f'{{"patents": [{patents_json}], "count": {count}}}'])
    )
    assert_rows(
        documents_df.select("patent_number", "patent_title"),
        [(number, title) for number in numbers],
    )


def test_parses_response_with_duplicate_keys_and_type_mismatch(spark, tmp_path):
    duplicate_key_json = '{"patent_number": "1", "x": 1, "x": 2}'
    bodies = [
        f'{{"patents": {patents}, "count": "1"}}'
        for patents in (f"[{duplicate_key_json}, null]", duplicate_key_json)
    ]
    assert_rows(
        explode_documents(replies(spark, bodies)).select("page_id", "patent_number"),
        [(0, "1"), (0, None)],
    )
    validated_df = pages.validate_pages(
        replies(spark, bodies), str(tmp_path / "screened")
    )
    assert_rows(
        validated_df.select("page_id", "status"), [(0, "ok"), (1, "unreadable")]
    )


def test_landing_and_export_preserve_microsecond_precision(spark, landing, tmp_path):
    fetched_at = datetime(2021, 4, 1, 1, 2, 3, 456789)
    landing.land(
        create_input_df(spark, "reply_pages", [page(1, fetched_at=fetched_at)])
    )
    export_json(landing.replies(), str(tmp_path / "export"))
    assert read_export(spark, str(tmp_path / "export")).first().fetched_at == fetched_at


def test_type_mismatch_nulls_only_the_affected_value(spark):
    patents = [
        {"patent_number": 12345678901234567890, "inventors": "none"},
        5,
        {"inventors": [1, {"inventor_id": 7}]},
    ]
    body = json.dumps({"patents": patents, "count": "3"})
    documents_df = explode_documents(
        replies(spark, [body]), ["patent_number", "inventor_id"], keep=[]
    )
    assert_rows(
        documents_df,
        [(0, "12345678901234567890", None), (1, None, None), (2, None, [None, ("7",)])],
    )


def test_validate_pages_keeps_valid_documents_and_quarantines_with_body_and_reason(
    spark, tmp_path
):
    attempts = [
        page(1, [document("1"), None]),
        page(2, [document("2")], http_status=500),
        page(3, body=VALID_RESPONSE[:-1]),
        page(4),
    ]
    pages.validate_pages(
        create_input_df(spark, "reply_pages", attempts), str(tmp_path / "screened")
    )
    output_df = spark.read.parquet(str(tmp_path / "screened"))
    assert_rows(
        output_df.select("page_id", "status", "body", "document.patent_number"),
        [
            (1, "ok", None, "1"),
            (1, "ok", None, None),
            (2, "http_error", attempts[1]["body"], None),
            (3, "unreadable", VALID_RESPONSE[:-1], None),
            (4, "empty", None, None),
        ],
    )


def test_landing_rerun_overwrites_only_its_partition(spark, landing):
    initial_pages = [
        page(1, [document("a")]),
        page(2, [document("b")], run_date=AUTUMN),
        page(3, [document("c")], SUMMER),
    ]
    landing.land(create_input_df(spark, "reply_pages", initial_pages))
    summer_signature = landing.signature(SUMMER)
    spring_signature = landing.signature(SPRING)
    landing.land(create_input_df(spark, "reply_pages", [page(4, [document("d")])]))

    assert landing.windows() == [SPRING, SUMMER]
    assert (
        landing.signature(SUMMER) == summer_signature
        and landing.signature(SPRING) != spring_signature
    )
    assert_rows(landing.documents(SPRING).select("patent_number"), [("b",), ("d",)])
    [input_file] = landing.replies(SPRING, AUTUMN).inputFiles()
    assert f"window_end={SPRING}/run_date={AUTUMN}" in input_file


def test_empty_batch_has_no_documents_and_missing_batch_raises(spark, landing):
    with pytest.raises(FileNotFoundError):
        landing.windows()
    landing.land(
        create_input_df(spark, "reply_pages", [page(1, [document("a")])]), SUMMER
    )
    assert landing.documents(SUMMER).count() == 0
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        landing.documents(SPRING)


def write_landing_file(landing, text):
    partition_dir = Path(landing.folder(SPRING, SPRING))
    partition_dir.mkdir(parents=True)
    (partition_dir / "batch.json").write_text(text)


def test_reads_external_envelope_and_checks_completeness(landing):
    write_landing_file(
        landing,
        json.dumps(
            {
                "patents": [{"patent_number": 7}, None],
                "count": 1,
                "total_patent_count": 3,
            }
        ),
    )
    documents_df = landing.documents().select("window_end", "position", "patent_number")
    assert_rows(documents_df, [(SPRING, 0, "7"), (SPRING, 1, None)])
    with pytest.raises(IncompleteBatch, match="holds 2 of 3 documents"):
        landing.require_complete(SPRING)


def test_corrupt_landing_file_raises_on_read(landing):
    write_landing_file(landing, VALID_RESPONSE[:-5])
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        landing.documents().collect()


def test_compaction_rerun_overwrites_only_its_window(spark, tmp_path):
    output_dir = str(tmp_path / "compacted")
    initial_pages = [page(1, [document("a")]), page(2, [document("b")], SUMMER)]
    pages.compact_replies(
        create_input_df(spark, "reply_pages", initial_pages), output_dir
    )
    pages.compact_replies(
        create_input_df(spark, "reply_pages", [page(3, [document("c"), None])]),
        output_dir,
    )
    assert_rows(
        pages.read_compacted(spark, output_dir).select("patent_number"),
        [("b",), ("c",), (None,)],
    )
    assert_rows(
        pages.read_compacted(spark, output_dir, SUMMER).select(
            "window_end", "patent_number"
        ),
        [(SUMMER, "b")],
    )
    pages.compact_replies(create_input_df(spark, "reply_pages", [page(4)]), output_dir)
    assert_rows(
        pages.read_compacted(spark, output_dir).select("patent_number"), [("b",)]
    )
    assert pages.read_compacted(spark, output_dir, SPRING).isEmpty()


def test_compaction_does_not_overwrite_landing_zone(spark, landing):
    landing.land(create_input_df(spark, "reply_pages", [page(1, [document("a")])]))
    with pytest.raises(FileExistsError, match="landing zone"):
        pages.compact_replies(landing.replies(), landing.root)
    assert landing.documents().count() == 1


def test_reads_multiline_response_files_and_orders_page_ids_by_run_date(
    spark, tmp_path
):
    for run_date, title in ((AUTUMN, "second"), (SUMMER, "first")):
        batch_dir = tmp_path / str(run_date) / str(SPRING)
        batch_dir.mkdir(parents=True)
        (batch_dir / "reply.json").write_text(
            json.dumps({"patents": [document("a", patent_title=title)]}, indent=2)
        )
    documents_df = explode_documents(
        read_reply_files(spark, str(tmp_path)),
        keep=["page_id", "run_date", "window_end"],
    )
    sorted_rows = (
        documents_df.orderBy("page_id")
        .select("run_date", "window_end", "patent_title")
        .collect()
    )
    assert sorted_rows == [(SUMMER, SPRING, "first"), (AUTUMN, SPRING, "second")]


def test_replaced_and_unpublished_folders_are_reported_but_not_deleted(
    spark, warehouse
):
    warehouse.append("numbers", spark.range(2))
    [replaced_part], unpublished_part = warehouse.parts("numbers"), warehouse.stage(
        "numbers", spark.range(3)
    )
    warehouse.publish(warehouse.stage_all({"numbers": spark.range(4)}))
    assert set(warehouse.unused_folders()) == {
        f"{warehouse.root}/{part.folder}" for part in (replaced_part, unpublished_part)
    }
    assert warehouse.scan([replaced_part]).count() == 2


def test_staged_rows_are_invisible_until_published(spark, warehouse):
    warehouse.append("numbers", spark.range(2))
    staged = warehouse.stage_all({"numbers": spark.range(5), "more": spark.range(0)})
    old_snapshot = Warehouse(spark, warehouse.root)
    assert old_snapshot.read("numbers").count() == 2 and not old_snapshot.has("more")

    warehouse.publish(staged, {"job": 3})
    new_snapshot = Warehouse(spark, warehouse.root)
    assert (
        new_snapshot.read("numbers").count(),
        new_snapshot.read("more").count(),
        new_snapshot.mark("job"),
    ) == (5, 0, 3)
    assert old_snapshot.read("numbers").count() == 2


def test_second_concurrent_writer_is_rejected(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.root)
    warehouse.append("numbers", spark.range(2))
    with pytest.raises(ConcurrentPublish):
        concurrent_writer.append("numbers", spark.range(3))
    assert Warehouse(spark, warehouse.root).read("numbers").count() == 2


def test_append_preserves_initial_rows_and_rejects_schema_mismatch(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), {"numbers": spark.range(2)})
    warehouse.append("numbers", spark.range(1))
    warehouse.append("numbers", spark.range(1))
    assert_rows(warehouse.read("numbers"), [(0,), (0,), (0,), (1,)])
    with pytest.raises(ValueError, match="do not fit"):
        warehouse.append("numbers", spark.range(1).toDF("other"))
    with pytest.raises(LookupError):
        warehouse.read("absent")


def test_export_overwrites_only_previous_exports(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    export_json(spark.range(100).repartition(4), export_dir)
    rows = [("007",), ("",), (None,), (' é"\n\\ ',)]
    export_json(spark.createDataFrame(rows, "text string"), export_dir)
    assert_rows(read_export(spark, export_dir), rows)
    with pytest.raises(FileExistsError):
        export_json(spark.range(1), str(tmp_path))
    assert_rows(read_export(spark, export_dir), rows)


def test_scratch_tables_use_checkpoint_dir_and_scoped_tables_are_deleted(spark):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    retained_path = get_file_path(scratch.materialize(spark.range(3)))
    with scratch.short_lived_tables(spark):
        scoped_path = get_file_path(scratch.materialize(spark.range(3)))
    assert retained_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert retained_path.exists() and not scoped_path.exists()


def test_discard_deletes_only_materialized_tables(spark, warehouse):
    warehouse.append("numbers", spark.range(3))
    published_df = warehouse.read("numbers")
    scratch_df = scratch.materialize(spark.range(3))
    scratch_dir = Path(urlparse(scratch_df.inputFiles()[0]).path).parent
    scratch.discard(published_df)
    scratch.discard(scratch_df)
    assert published_df.count() == 3 and not scratch_dir.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)
