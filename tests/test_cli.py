"""End-to-end CLI tests, from extraction to export."""

import json
from datetime import date

import pytest

from grantmill.catalog import all_queries
from grantmill.cli import main
from grantmill.plans.pages import read_compacted
from grantmill.sources.export import read_export
from grantmill.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    assignee,
    cpc,
    document,
    page,
    make_release,
    write_tables,
)


@pytest.fixture
def run(spark):
    def run_command(command, **options):
        return main(
            [
                command,
                *[
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ],
            ],
            spark,
        )

    return run_command


def test_quarterly_pipeline_from_stored_tables_to_export(
    spark, run, sample_dir, landing, warehouse, tmp_path
):
    window_options = {"spec": "watchlist", "start": "2021-01-01", "end": "2021-04-01"}
    assert run("adopt", data=sample_dir, warehouse=warehouse.root) == 0
    assert (
        run(
            "quarter",
            data=sample_dir,
            **window_options,
            landing=landing.root,
            warehouse=warehouse.root,
        )
        == 0
    )
    assert (
        run(
            "export",
            warehouse=warehouse.root,
            name="patent",
            output=tmp_path / "export",
        )
        == 0
    )
    expected_count = (
        all_queries()["quarterly_run"](spark, sample_dir)
        .filter("table_name = 'patent'")
        .first()
        .rows_after
    )
    assert read_export(spark, str(tmp_path / "export")).count() == expected_count


def test_extract_backfill_and_load_with_spec_file(
    spark, run, landing, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        patent_docs=[
            make_release(1, "a"),
            make_release(2, "b", patent_date="2019-05-07"),
        ],
    )
    spec_path = tmp_path / "spec.json"
    spec_path.write_text(json.dumps({"q": {"_gte": {"patent_date": "{{ ds }}"}}}))
    source_options = {
        "data": data_dir,
        "spec": spec_path,
        "landing": landing.root,
        "run_date": "2021-04-02",
    }
    assert run("extract", **source_options, start="2021-01-01", end="2021-04-01") == 0
    assert (
        run(
            "transform",
            landing=landing.root,
            end="2021-04-01",
            warehouse=warehouse.root,
        )
        == 0
    )
    assert run("backfill", **source_options) == 0
    assert run("resume", landing=landing.root, warehouse=warehouse.root) == 0
    assert_rows(
        Warehouse(spark, warehouse.root).read("patent").select("patent_number"),
        [("a",), ("b",)],
    )


def test_load_custom_child_table_requires_keys_and_deduplicates(
    spark, run, landing, warehouse, tmp_path
):
    ipc_classes = [
        {"ipc_section": "A", "ipc_class": number} for number in ("01", "02", "01")
    ]
    data_dir = write_tables(
        tmp_path, reply_pages=[page(1, [document("a", ipcs=ipc_classes)])]
    )
    assert run("land", data=data_dir, landing=landing.root) == 0
    assert (
        run("load", landing=landing.root, table="ipcs", warehouse=warehouse.root) == 1
    )
    assert (
        run(
            "load",
            landing=landing.root,
            table="ipcs",
            keys="section,class",
            warehouse=warehouse.root,
        )
        == 0
    )
    assert_rows(
        Warehouse(spark, warehouse.root).read("ipcs").select("section", "class"),
        [("A", "01"), ("A", "02")],
    )


def test_responses_are_landed_compacted_appended_deduplicated_and_streamed(
    spark, run, landing, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path, reply_pages=[page(1, [document("a"), document("a")])]
    )
    assert run("land", data=data_dir, landing=landing.root) == 0
    assert run("compact", landing=landing.root, output=tmp_path / "compacted") == 0
    assert (
        run("load", landing=landing.root, table="patent", warehouse=warehouse.root) == 0
    )
    assert run("clean", warehouse=warehouse.root, table="patent") == 0
    assert (
        run(
            "stream",
            name="stream_request_progress",
            data=data_dir,
            warehouse=warehouse.root,
        )
        == 0
    )
    assert (
        run(
            "query", name="page_completeness", data=data_dir, output=tmp_path / "result"
        )
        == 0
    )

    reopened_warehouse = Warehouse(spark, warehouse.root)
    assert read_compacted(spark, str(tmp_path / "compacted")).count() == 2
    assert reopened_warehouse.read("patent").count() == 1
    assert reopened_warehouse.read("request_status").first().received == 2
    assert spark.read.parquet(str(tmp_path / "result")).first().complete


def test_query_parameters_are_validated_and_type_converted(spark, run, tmp_path):
    data_dir = write_tables(
        tmp_path, patent_docs=[make_release(1, "p", assignees=[assignee("a")])]
    )
    options = {
        "name": "portfolios_as_of",
        "data": data_dir,
        "output": tmp_path / "result",
    }
    assert run("query", **options, param="weeks=2") == 1
    assert run("query", **options, param="days=2021-02-03,2021-02-04") == 0
    assert_rows(
        spark.read.parquet(str(tmp_path / "result")), [(date(2021, 2, 4), "a", 1, 0)]
    )


def test_saved_model_scores_dataset_without_training_rows(spark, run, tmp_path):
    training_examples = [("plough", "A"), ("diode", "H")]
    training_releases = [
        make_release(seq, title, patent_title=title, cpcs=[cpc("g", code)])
        for seq, (title, code) in enumerate(training_examples)
    ]
    unlabeled_releases = [
        make_release(1, "p", patent_title="Diode", patent_date="2022-03-01")
    ]
    for name, releases in (("old", training_releases), ("new", unlabeled_releases)):
        data_dir = write_tables(tmp_path / name, patent_docs=releases)
        output_dir = str(tmp_path / name / "scored")
        assert (
            run(
                "query",
                name="predict_cpc_section",
                data=data_dir,
                output=output_dir,
                param=f"model={tmp_path}/m",
            )
            == 0
        )
    assert_rows(spark.read.parquet(output_dir), [("p", None, "H")])


def test_user_errors_print_one_line_and_return_nonzero_exit_code(
    run, sample_dir, landing, warehouse, capsys
):
    assert (
        run("backfill", data=sample_dir, spec="unknown_operator", landing=landing.root)
        == 1
    )
    assert (
        run(
            "transform",
            landing=landing.root,
            end="2021-04-01",
            warehouse=warehouse.root,
        )
        == 1
    )
    assert run("query", name="absent", data=sample_dir) == 1
    operator_error, path_error, query_error = capsys.readouterr().err.splitlines()
    assert (
        "_near" in operator_error
        and "PATH_NOT_FOUND" in path_error
        and "no query" in query_error
    )


def test_list_shows_every_query_with_description(run, capsys):
    assert run("list") == 0
    listed_queries = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_queries] == list(all_queries())
