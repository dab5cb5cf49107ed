"""Tests that query results are unchanged when worker loss discards shuffle output mid-job."""

import threading
from contextlib import contextmanager

import pytest

from grantmill.catalog import all_queries
from grantmill.definitions import sql_definitions
from tests.support import assert_rows, connect_duckdb


@contextmanager
def losing_workers(spark, times=12, seconds_between=0.3):
    """Repeatedly report the only host as lost so that the scheduler unregisters all shuffle output."""
    context = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    host = context.env().blockManager().blockManagerId().host()

    def simulate_worker_loss():
        for _ in range(times):
            if not stop_event.wait(seconds_between):
                context.dagScheduler().workerRemoved("worker", host, "lost on purpose")

    fault_thread = threading.Thread(target=simulate_worker_loss)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()


@pytest.mark.parametrize(
    "name",
    [
        "upsert_inventors",
        "concat_pages",
        "assignee_history",
        "assignee_competitors",
        "stream_late_releases",
    ],
)
def test_query_recovers_from_lost_shuffle_output(spark, awkward_dir, as_if_large, name):
    expected = connect_duckdb(awkward_dir).sql(sql_definitions()[name]).fetchall()
    with losing_workers(spark):
        assert_rows(all_queries()[name](spark, awkward_dir), expected)
