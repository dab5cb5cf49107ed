"""Fetch a date window from a paginated patent search API.

Page 1 reports the total, which determines the page count. The executors then fetch the remaining pages in parallel.
Every attempt, including failures, becomes a row with the `reply_pages` schema.
"""

from __future__ import annotations

import json
import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timezone
from http.client import HTTPException

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.operators.specs import Spec
from grantmill.schemas import document_schema
from grantmill.scratch import materialize
from grantmill.sources.replies import is_usable, parse_replies

# Sends a JSON request and returns the response status and body; both are None if no response was received.
Post = Callable[[str], tuple[int | None, str | None]]


def http_post(url: str, timeout: float = 120.0) -> Post:
    """Return a `Post` callable that sends requests to `url`."""

    def post(payload: str) -> tuple[int | None, str | None]:
        request = urllib.request.Request(
            url, payload.encode(), {"Content-Type": "application/json"}
        )
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None

    return post


@dataclass(frozen=True)
class Service:
    """A search API client that sends at most `connections` concurrent requests.

    A page that does not return HTTP 200 is retried after each backoff delay in `pauses`, given in seconds.
    """

    spark: SparkSession
    post: Post
    connections: int = 8
    pauses: tuple[float, ...] = (2.0, 20.0)

    def fetch_window(
        self, spec: Spec, start: date, end: date, run_date: date | None = None
    ) -> DataFrame:
        """Fetch all pages of a request and return every attempt. If page 1 fails, return only its attempts.

        The attempts are materialised to scratch storage, so actions on the result never call the API again.
        """
        request = spec.request(start, end)
        request_id = int(time.time())
        attempts = self._fetch_pages(request, 1, 1)
        usable_responses = parse_replies(
            attempts, document_schema(["patent_number"])
        ).filter(is_usable())
        last_page = math.ceil(
            (usable_responses.agg(F.max("stated_total")).first()[0] or 0)
            / spec.per_page
        )
        if last_page > 1:
            attempts = attempts.unionByName(self._fetch_pages(request, 2, last_page))
        return attempts.select(
            F.expr(f"{request_id * 10**9}L + 100L * page_no + attempt").alias(
                "page_id"
            ),
            F.lit(request_id).cast("bigint").alias("request_id"),
            "page_no",
            F.lit(run_date or date.today()).alias("run_date"),
            F.lit(end).alias("window_end"),
            "fetched_at",
            "http_status",
            "body",
        )

    def _fetch_pages(self, request: dict, first_page: int, last_page: int) -> DataFrame:
        post, retry_delays = self.post, self.pauses

        @F.udtf(
            returnType="attempt int, fetched_at timestamp_ntz, http_status int, body string"
        )
        class FetchPage:
            def eval(self, page_no: int):
                for attempt, delay in enumerate((0, *retry_delays)):
                    time.sleep(delay)
                    status, body = post(
                        json.dumps({**request, "o": {**request["o"], "page": page_no}})
                    )
                    yield attempt, datetime.now(timezone.utc).replace(
                        tzinfo=None
                    ), status, body
                    if status == 200:
                        return

        num_tasks = min(self.connections, last_page - first_page + 1)
        pages = self.spark.range(
            first_page, last_page + 1, numPartitions=num_tasks
        ).selectExpr("int(id) AS page_no")
        return materialize(pages.lateralJoin(FetchPage(F.col("page_no").outer())))
