"""Query entry points that run the streaming jobs over a data directory.

Each query reads the available files as a stream and returns its result table. Given the `root` of an earlier call,
it resumes from that checkpoint and reads only new files. Given a trigger `interval` such as "5 minutes", it polls
for new files until it is stopped.

Results are independent of file arrival order, micro-batch boundaries and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.operators.dedupe import union_all
from grantmill.schemas import FIRST_CHILD_KEYS
from grantmill.scratch import new_path
from grantmill.sources.tables import read_watch_list, stream_table
from grantmill.sources.warehouse import Warehouse
from grantmill.streaming import monitors, tables


def _open_warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or new_path(spark, "warehouse"))


def stream_upsert_patents(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert reply pages into the patent table as they arrive.

    Returns the latest document per patent number, ordered by window, page and position, plus one row for each
    document with a null patent number.
    """
    warehouse = _open_warehouse(spark, root)
    tables.upsert_patent_stream(
        stream_table(spark, data_dir, "reply_pages"), warehouse, interval
    ).awaitTermination()
    return tables.LIVE_PATENTS.read(warehouse).select(
        "window_end",
        "page_id",
        "position",
        "patent_number",
        "patent_date",
        "patent_title",
        "patent_num_cited_by_us_patents",
        *FIRST_CHILD_KEYS,
    )


def stream_entity_tables(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert releases into the three entity tables as they arrive.

    Returns one row per inventor, assignee and CPC group, with its latest name or section as `label`, and the count and
    `doc_seq` range of the releases that reference it.
    """
    warehouse = _open_warehouse(spark, root)
    tables.upsert_entity_stream(
        stream_table(spark, data_dir, "patent_docs"), warehouse, interval
    ).awaitTermination()
    return union_all(
        live_table.read(warehouse).select(
            F.lit(table.name).alias("entity_type"),
            F.col(table.key).alias("entity_id"),
            F.col(table.label).alias("label"),
            "documents",
            "first_doc_seq",
            "last_doc_seq",
        )
        for table, live_table in tables.LIVE_ENTITY_TABLES.items()
    )


def stream_request_progress(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the progress of each paginated request so that a scheduler can wait for completion.

    Returns one row per request. `completed_at` is when it first reached the reported total, and is null until then.
    """
    warehouse = _open_warehouse(spark, root)
    monitors.monitor_requests(
        stream_table(spark, data_dir, "reply_pages"), warehouse, interval
    ).awaitTermination()
    return monitors.REQUEST_STATUS.read(warehouse).drop("revision")


def stream_watchlist_alerts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Raise alerts for patents of organisations on the watch list, once per watch term and patent.

    Each alert refers to the earliest release in which an assignee name contains the term. Later releases never
    retract it.
    """
    warehouse = _open_warehouse(spark, root)
    releases = stream_table(spark, data_dir, "patent_docs")
    monitors.raise_alerts(
        releases, read_watch_list(spark, data_dir), warehouse, interval
    ).awaitTermination()
    return monitors.ALERTS.read(warehouse).select(
        "term", "patent_number", "doc_seq", "released_at", "organization"
    )


def stream_late_releases(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a weekly count of the releases that a quarterly extraction would miss.

    Returns one row per release week. `late` counts documents released after their grant quarter.
    """
    warehouse = _open_warehouse(spark, root)
    monitors.monitor_late_releases(
        stream_table(spark, data_dir, "patent_docs"), warehouse, interval
    ).awaitTermination()
    return monitors.WEEKLY_LATENESS.read(warehouse).drop("revision")


def stream_owner_changes(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Record patent ownership transfers, detected as a change of first assignee between consecutive releases.

    Returns one row per transfer, with both owners and both `doc_seq` values. Releases without an owner are skipped.
    """
    warehouse = _open_warehouse(spark, root)
    monitors.monitor_owners(
        stream_table(spark, data_dir, "patent_docs"), warehouse, interval
    ).awaitTermination()
    return monitors.read_owner_changes(warehouse)


def stream_release_to_landing(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track whether each release reaches the landing zone and measure its ingestion latency.

    Returns one row per release that has a patent number, with the count of `pages` that contained the patent within
    100 days and the earliest fetch time among them.
    """
    warehouse = _open_warehouse(spark, root)
    releases = stream_table(spark, data_dir, "patent_docs")
    pages = stream_table(spark, data_dir, "reply_pages")
    monitors.monitor_release_landings(
        releases, pages, warehouse, interval=interval
    ).awaitTermination()
    return monitors.RELEASE_LANDINGS.read(warehouse).drop("revision")
