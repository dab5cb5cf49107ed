"""Edge-case tests for the column expressions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from grantmill.functions.geo import great_circle_km, place, unit_vector
from grantmill.functions.quarters import (
    quarter_end,
    quarter_number,
    quarter_start,
    start_of_numbered_quarter,
)
from grantmill.functions.text import (
    contains_whole_word,
    organization_name,
    person_name,
    words,
)
from grantmill.functions.values import fingerprint, real_day, short_form, whole_number


@pytest.fixture
def evaluate(spark):
    def evaluate_on_literals(column_fn, *values):
        return (
            spark.range(1)
            .select(column_fn(*[F.lit(value).cast("string") for value in values]))
            .first()[0]
        )

    return evaluate_on_literals


@pytest.mark.parametrize(
    "text",
    [
        "2021-02-29",
        "2021-2-2",
        "03/16/2021",
        " 2021-02-02",
        "2021-02-02\n",
        "0000-01-01",
        "",
        None,
    ],
)
def test_invalid_date_returns_null(evaluate, text):
    assert evaluate(real_day, text) is None


def test_parses_leap_day(evaluate):
    assert evaluate(real_day, "2020-02-29") == date(2020, 2, 29)


@pytest.mark.parametrize(
    "text, number",
    [
        ("007", 7),
        ("999999999", 999_999_999),
        ("1000000000", None),
        ("-1", None),
        (" 7", None),
        ("7\n", None),
        ("12.0", None),
        ("٣", None),
        ("", None),
    ],
)
def test_non_negative_integer_parsing(evaluate, text, number):
    assert evaluate(whole_number, text) == number


def test_quarter_boundaries_and_offsets(evaluate):
    assert evaluate(quarter_start, "2020-12-31") == date(2020, 10, 1)
    assert evaluate(quarter_end, "2020-10-01") == date(2021, 1, 1)
    assert evaluate(
        lambda date_col: start_of_numbered_quarter(quarter_number(date_col) + 2),
        "2020-11-15",
    ) == date(2021, 4, 1)


def test_word_tokenization(evaluate):
    assert evaluate(words, "Ün_x2 B½", None, "İz 語") == ["ün", "x2", "b", "i̇z", "語"]


@pytest.mark.parametrize(
    "text, term, found",
    [
        ("Acmeon (Acme)", "Acme", True),
        ("Acmeon", "Acme", False),
        ("éAcme", "Acme", False),
        ("𝒜Acme", "Acme", False),
        ("Acme2", "Acme", False),
        ("_Acme_", "Acme", True),
        ("AbC", "A.C", False),
        ("a \\E( b", "\\E(", True),
    ],
)
def test_whole_word_matching(evaluate, text, term, found):
    assert evaluate(contains_whole_word, text, term) is found


@pytest.mark.parametrize(
    "text, name",
    [
        ("ACME-Works Co., Ltd.", "acme works"),
        ("Co Operative", "co operative"),
        ("Tobacco", "tobacco"),
        ("Inc. LLC", None),
        ("x" + " co" * 5000, "x"),
        (None, None),
    ],
    ids=range(6),
)
def test_organization_name_normalization(evaluate, text, name):
    assert evaluate(organization_name, text) == name


def test_person_name_normalization(evaluate):
    assert (
        evaluate(person_name, "ZOÉ K.", "D'Strøm, Jr.")
        == evaluate(person_name, "Zoé", "Dstrom")
        == "zoe dstrom"
    )
    assert (
        evaluate(person_name, None, "Strom")
        is evaluate(person_name, "Zoe", "?")
        is None
    )


@pytest.mark.parametrize(
    "latitude, longitude",
    [
        ("90.1", "0"),
        ("0", "-181"),
        ("NaN", "0"),
        ("1e1", "0"),
        (".5", "0"),
        ("0", None),
    ],
)
def test_invalid_coordinates_return_null(evaluate, latitude, longitude):
    assert evaluate(place, latitude, longitude) is None


def test_great_circle_distance_uses_shortest_arc(evaluate):
    def compute_distance_km(*coordinates):
        return great_circle_km(
            unit_vector(place(*coordinates[:2])), unit_vector(place(*coordinates[2:]))
        )

    assert evaluate(compute_distance_km, "0", "179.5", "0", "-179.5") == pytest.approx(
        111.194927
    )
    assert evaluate(compute_distance_km, "90", "0", "-90", "0") == pytest.approx(
        20015.086796
    )
    assert evaluate(compute_distance_km, "12.34", "56.78", "12.340", "56.78") == 0


def test_hash_keys_differ_for_distinct_values(evaluate):
    rows = [("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ("null", "ab")]
    assert len({bytes(evaluate(fingerprint, *row)) for row in rows}) == len(rows)
    digest = evaluate(short_form, "x" * 100)
    assert (
        len({digest, evaluate(short_form, "x" * 101), evaluate(short_form, digest)})
        == 3
    )
