"""Tests for fetching from a paginated search API. The service is stubbed, so no network calls are made."""

import io
import json
import urllib.error
import urllib.request
from datetime import date

import pytest

from grantmill.operators.specs import Spec
from grantmill.plans.extract import fetch_window
from grantmill.sources.landing import IncompleteBatch
from grantmill.sources.service import Service, http_post
from tests.support import SPRING, SUMMER, assert_rows

NEW_YEAR = date(2021, 1, 1)
SPEC = Spec(
    {"_gte": {"patent_date": "{{ ds }}"}}, ("patent_number", "patent_date"), per_page=2
)


def make_fake_service(spark, total, failures_by_page):
    """Return a stubbed client with `total` patents; `failures_by_page` sets how many 503s each page returns first."""

    def post(request_body):
        request = json.loads(request_body)
        page_no = request["o"]["page"]
        page_size = request["o"]["per_page"]
        start_date = request["q"]["_gte"]["patent_date"]
        if failures_by_page.get(page_no):
            failures_by_page[page_no] -= 1
            return 503, "busy"
        patent_numbers = range(total)[(page_no - 1) * page_size : page_no * page_size]
        patents = [
            {"patent_number": number, "patent_date": start_date}
            for number in patent_numbers
        ]
        return 200, json.dumps(
            {
                "patents": patents or None,
                "count": len(patents),
                "total_patent_count": total,
            }
        )

    return Service(spark, post, pauses=(0, 0))


def test_records_every_request_attempt(spark):
    attempts_df = (
        make_fake_service(spark, 5, {2: 1})
        .fetch_window(SPEC, NEW_YEAR, SPRING, SUMMER)
        .orderBy("page_id")
    )
    assert attempts_df.select("page_no", "http_status").collect() == [
        (1, 200),
        (2, 503),
        (2, 200),
        (3, 200),
    ]


@pytest.mark.parametrize("total", [0, 5])
def test_fetch_window_lands_all_pages(spark, landing, total):
    fetch_window(
        make_fake_service(spark, total, {1: 2, 3: 1}),
        SPEC,
        NEW_YEAR,
        SPRING,
        landing,
        SUMMER,
    )
    landed_df = landing.documents(SPRING, SUMMER).select("patent_number", "patent_date")
    assert_rows(landed_df, [(str(number), "2021-01-01") for number in range(total)])


@pytest.mark.parametrize("lost_page, complaint", [(1, "first page"), (2, "3 of 5")])
def test_fetch_window_lands_nothing_when_retries_are_exhausted(
    spark, landing, lost_page, complaint
):
    with pytest.raises(IncompleteBatch, match=complaint):
        fetch_window(
            make_fake_service(spark, 5, {lost_page: 3}), SPEC, NEW_YEAR, SPRING, landing
        )
    assert not landing.has(SPRING)


class FakeResponse(io.BytesIO):
    status = 200


@pytest.mark.parametrize(
    "outcome, expected",
    [
        (FakeResponse("é".encode()), (200, "é")),
        (
            urllib.error.HTTPError("", 429, "", None, io.BytesIO(b"slow down")),
            (429, "slow down"),
        ),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_post_returns_status_and_body_without_raising(
    monkeypatch, outcome, expected
):
    def fake_urlopen(request, timeout):
        assert (request.get_method(), request.data) == ("POST", b"{}")
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_post("https://patents.example/query")("{}") == expected
