"""Tests for extraction spec filtering and validation."""

import json
from datetime import date

import pytest

from grantmill.operators.specs import InvalidSpecError, Spec
from grantmill.plans import queries
from grantmill.plans.extract import validate_specs
from grantmill.schemas import ALL_FIELDS, CHILD_LIST_BY_FIELD
from grantmill.sources.tables import read_spec, read_table
from tests.support import (
    SPRING,
    assert_rows,
    assignee,
    create_input_df,
    make_release,
    select,
)

NEW_YEAR = date(2021, 1, 1)


def selected(spark, condition, releases, **options):
    matched_df = create_input_df(spark, "patent_docs", releases).filter(
        Spec(condition).matches(NEW_YEAR, SPRING, **options)
    )
    return sorted(row.doc_seq for row in matched_df.collect())


@pytest.mark.parametrize(
    "text, reason",
    [
        ('{"q": {"_and": [', "not complete JSON"),
        ("[]", "must be a JSON object"),
        (
            '{"q": {"_or": [{"_near": {"inventor_city": "x"}}]}}',
            "unknown operator '_near'",
        ),
        ('{"q": {"_contains": {"nickname": "x"}}}', "no field 'nickname'"),
        ('{"q": {"_and": []}, "f": ["assignees"]}', "no field 'assignees'"),
        ('{"q": {"_gte": {"patent_year": "2020-01-01"}}}', "only to patent_date"),
        ('{"q": {"_lt": {"patent_date": "20200101"}}}', "needs a yyyy-MM-dd day"),
        ('{"q": {"_contains": {"patent_title": 5}}}', "needs text"),
        ('{"q": {"_and": {}}}', "needs a list"),
        ('{"q": {"_and": [], "_or": []}}', "exactly one key"),
        ('{"q": {"_and": []}, "o": {"per_page": 0}}', "positive integer"),
    ],
)
def test_rejects_invalid_specs_with_reason(text, reason):
    with pytest.raises(InvalidSpecError, match=reason):
        Spec.from_json(text)


def test_missing_stored_spec_raises(spark, sample_dir):
    with pytest.raises(InvalidSpecError, match="no stored spec"):
        read_spec(spark, sample_dir, "absent")


def test_window_is_half_open_and_excludes_invalid_dates(spark):
    window_filter = {
        "_and": [
            {"_gte": {"patent_date": "{{ds}}"}},
            {"_lt": {"patent_date": "{{ next_ds }}"}},
        ]
    }
    patent_dates = [
        "2020-12-31",
        "2021-01-01",
        "2021-03-31",
        "2021-04-01",
        "2021-02-30",
        "2021-02-02 ",
        None,
    ]
    assert selected(
        spark,
        window_filter,
        [
            make_release(seq, "1", patent_date=patent_date)
            for seq, patent_date in enumerate(patent_dates)
        ],
    ) == [1, 2]


def test_contains_is_literal_and_case_sensitive_by_default(spark):
    names = ["x A.% y", "a.%", "Ab%", None]
    releases = [
        make_release(seq, "1", assignees=[None, assignee("a", organization=name)])
        for seq, name in enumerate(names)
    ]
    condition = {"_contains": {"assignee_organization": "A.%"}}
    assert selected(spark, condition, releases) == [0]
    assert selected(spark, condition, releases, ignore_case=True) == [0, 1]


def test_window_placeholders_are_rendered_in_text_values(spark):
    releases = [
        make_release(1, "1", patent_title="as of 2021-01-01."),
        make_release(2, "2", patent_title="as of {{ ds }}."),
    ]
    assert selected(
        spark, {"_contains": {"patent_title": "of {{ ds }}."}}, releases
    ) == [1]


def test_or_condition_supports_many_operands(spark):
    condition = {
        "_or": [{"_contains": {"patent_title": f"<{i}>"}} for i in range(1500)]
    }
    releases = [
        make_release(1, "1", patent_title="<1499>"),
        make_release(2, "2", patent_title="<1500>"),
    ]
    assert selected(spark, condition, releases) == [1]


def holds(condition, document):
    [(operator, operand)] = condition.items()
    if operator in ("_and", "_or"):
        return (all if operator == "_and" else any)(
            holds(clause, document) for clause in operand
        )
    [(field, value)] = operand.items()
    if operator == "_contains":
        records = (
            document[CHILD_LIST_BY_FIELD[field].name] or []
            if field in CHILD_LIST_BY_FIELD
            else [document]
        )
        return any(
            value in record[field]
            for record in records
            if record and record[field] is not None
        )
    bound = date.fromisoformat(
        {"{{ ds }}": "2017-01-01", "{{ next_ds }}": "2023-01-01"}.get(value, value)
    )
    return document["grant_date"] is not None and (document["grant_date"] >= bound) == (
        operator == "_gte"
    )


def test_stored_specs_match_reference_implementation(spark, data_dir, caplog):
    invalid_names = {"unknown_operator", "unknown_field", "cut_off", "ordered_year"}
    specs = dict(select(data_dir, "FROM query_specs"))
    documents = select(data_dir, "SELECT releases FROM releases")
    conditions = {
        name: json.loads(spec_json)["q"]
        for name, spec_json in specs.items()
        if name not in invalid_names
    }
    assert_rows(
        queries.run_all_specs(spark, data_dir),
        [
            (name, document["doc_seq"], document["patent_number"])
            for name, condition in conditions.items()
            for document, in documents
            if holds(condition, document)
        ],
    )
    assert "spec unknown_operator is rejected: unknown operator '_near'" in caplog.text

    valid_specs, rejected_specs = validate_specs(
        read_table(spark, data_dir, "query_specs")
    )
    assert set(rejected_specs) == invalid_names & set(specs)
    assert sorted(valid_specs["watchlist"].fields) == sorted(ALL_FIELDS)
