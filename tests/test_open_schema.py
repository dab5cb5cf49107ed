"""Tests for loads that infer their schema from the batch. The examiners and new fields are synthetic test data."""

import pytest

from grantmill.cli import main
from grantmill.plans import open_schema
from grantmill.plans.open_schema import (
    append_evolving,
    get_non_null_cells,
    load_child_list,
)
from grantmill.schemas import PATENT_FIELDS
from grantmill.sources.warehouse import Warehouse
from tests.support import AUTUMN, SPRING, SUMMER, assert_rows, create_input_df, page


def land(landing, *pages):
    landing.land(create_input_df(landing.spark, "reply_pages", pages))


@pytest.mark.parametrize("other", ["id", "examiner_ID", "examiner_window_end"])
def test_colliding_child_list_fields_are_rejected(landing, warehouse, other):
    land(landing, page(1, [{"examiners": [{"examiner_id": "1"}, {other: "2"}]}]))
    with pytest.raises(ValueError, match="collide"):
        load_child_list(
            landing, "examiners", "examiner_", ["id"], warehouse, "examiner"
        )
    assert not warehouse.has("examiner")


def test_new_fields_become_columns_and_preserve_raw_text(landing, warehouse):
    body = """{"patents": [null, 5, "{\\"no\\": 1}", {
        "patent_number": 12, "Score2": 0.50, "open": true, "none": null, "tags": [{"in": "list"}], "empty": {},
        "a": {"b": {"c": {"d": 1E3, "e": [1]}}, "twice": 1, "twice": 2}, "as.text": "{\\"x\\": 1.0}",
        "odd `key`": ": 1.5", "big": 123456789012345678901234567890, "word": "null"}]}"""
    land(
        landing,
        page(1, [{"patent_number": "a"}]),
        page(2, window_end=SUMMER, body=body),
    )
    land(landing, page(3, [{"open": False}, {}], AUTUMN))
    for window_end in (SPRING, SUMMER, AUTUMN, SUMMER):
        append_evolving(landing, window_end, warehouse, "wide")

    new_columns = {
        "Score2": "0.50",
        "a_b_c_d": "1E3",
        "a_twice": "2",
        "as.text": '{"x": 1.0}',
        "big": "123456789012345678901234567890",
        "odd `key`": ": 1.5",
        "open": "true",
        "word": "null",
    }
    reopened = Warehouse(warehouse.spark, warehouse.root)
    assert reopened.read("wide").columns == ["_origin", *PATENT_FIELDS, *new_columns]
    assert reopened.read("wide").count() == 4
    assert_rows(
        get_non_null_cells(reopened, "wide"),
        [
            (1, 0, "patent_number", "a", None),
            (2, 3, "patent_number", "12", None),
            (3, 0, "open", "false", SUMMER),
            *[(2, 3, column, value, SUMMER) for column, value in new_columns.items()],
        ],
    )


def test_load_accepts_unusual_field_names(landing, warehouse):
    names = [
        "",
        " ",
        "*",
        "a,b;{c}=(d)",
        "line\nbreak",
        "it's",
        "é語",
        "names",
        "position",
        "${price}",
    ]
    land(landing, page(1, [{name: f"under {name}" for name in names}]))
    append_evolving(landing, SPRING, warehouse, "wide")
    assert_rows(
        get_non_null_cells(warehouse, "wide"),
        [(1, 0, name, f"under {name}", SPRING) for name in names],
    )


@pytest.mark.parametrize(
    "fields", [{"a": {"b": 1}}, {"A_b": 1}, {"patent": {"title": "x"}}, {"_origin": 1}]
)
def test_field_colliding_with_existing_column_is_rejected(landing, warehouse, fields):
    land(landing, page(1, [{"a_b": 1}]), page(2, [fields], SUMMER))
    append_evolving(landing, SPRING, warehouse, "wide")
    with pytest.raises(ValueError, match="collide"):
        append_evolving(landing, SUMMER, warehouse, "wide")
    assert warehouse.version == 1


def test_batch_exceeding_max_columns_is_rejected(landing, warehouse, monkeypatch):
    monkeypatch.setattr(open_schema, "MAX_COLUMNS", 3)
    land(landing, page(1, [{"cited": {str(number): True for number in range(4)}}]))
    with pytest.raises(ValueError, match="more than 3"):
        append_evolving(landing, SPRING, warehouse, "wide")


def test_cli_commands_read_envelope_files(spark, landing, warehouse, tmp_path, capsys):
    partition_dir = tmp_path / "landing" / f"window_end={SPRING}" / f"run_date={SPRING}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "page.json").write_text(
        '{"patents": [{"fee": {"paid": 3}, "agents": [{"agent_id": "x"}]}]}\n'
    )
    common_args = [
        f"--landing={landing.root}",
        f"--warehouse={warehouse.root}",
        f"--end={SPRING}",
    ]
    assert main(["evolve", *common_args, "--name=wide"], spark) == 0
    assert capsys.readouterr().out == "fee_paid\n"
    agent_args = ["--list-name=agents", "--prefix=agent_", "--keys=id", "--name=agent"]
    assert main(["load-list", *common_args, *agent_args], spark) == 0
    assert_rows(Warehouse(spark, warehouse.root).read("agent"), [(SPRING, "x")])
