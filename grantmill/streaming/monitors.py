"""Alert and status tables maintained from the release and reply page streams.

Late rows are never dropped, and results are independent of arrival order. Where a late row can change a result
derived from other rows, the job stores a narrow fact table and recomputes only the keys affected by each
micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantmill.functions.quarters import quarter_end
from grantmill.operators.dedupe import first_per_key
from grantmill.operators.ordered import with_preceding_stats
from grantmill.operators.releases import grant_date, owner
from grantmill.operators.skew import salted_join
from grantmill.operators.terms import WatchList
from grantmill.schemas import ASSIGNEES, document_schema
from grantmill.sources.replies import (
    document_count,
    is_usable,
    parse_replies,
    explode_documents,
)
from grantmill.sources.warehouse import Warehouse
from grantmill.streaming.live import LiveTable, first_per_key_sql, start


def _latest_revision_table(name: str, key: str) -> LiveTable:
    """Define a table that keeps the row with the highest `revision` (micro-batch ID) for each key."""
    return LiveTable(name, key, first_per_key_sql(key, "revision DESC"))


_WEEKLY_TOTALS_SQL = """
    SELECT week_start, sum(documents) AS documents, sum(undated) AS undated, sum(late) AS late,
           max(max_delay_days) AS max_delay_days
    FROM {rows} GROUP BY week_start"""

ALERTS = LiveTable(
    "watchlist_alerts",
    "patent_number",
    first_per_key_sql("term, patent_number", "doc_seq, item"),
)
WEEKLY_LATENESS = LiveTable("weekly_lateness", "week_start", _WEEKLY_TOTALS_SQL)
REQUEST_STATUS = _latest_revision_table("request_status", "request_id")
OWNER_SUCCESSIONS = _latest_revision_table("owner_successions", "doc_seq")
RELEASE_LANDINGS = _latest_revision_table("release_landings", "doc_seq")


def _maintain_derived_table(
    facts: DataFrame,
    key: str,
    derive: Callable[[DataFrame], DataFrame],
    table: LiveTable,
    warehouse: Warehouse,
    interval: str | None,
) -> StreamingQuery:
    """Store a stream of facts and update `table` by applying `derive` to the full history of each affected `key`."""
    history = LiveTable(f"{table.name}_facts", key, "SELECT DISTINCT * FROM {rows}")

    def build_changes(batch_df: DataFrame, batch_id: int) -> dict[LiveTable, DataFrame]:
        affected_facts = batch_df
        if warehouse.has(history.name):
            stored_facts = history.read_near(warehouse, batch_df)
            affected_keys = batch_df.select(key).distinct()
            affected_facts = batch_df.unionByName(
                salted_join(stored_facts, affected_keys, [key], "left_semi")
            )
        return {
            history: batch_df,
            table: derive(affected_facts.distinct()).withColumn(
                "revision", F.lit(batch_id)
            ),
        }

    return start(facts, warehouse, table.name, build_changes, interval)


def raise_alerts(
    releases: DataFrame,
    watch_list: WatchList,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ALERTS with the earliest release, per term and patent, in which an assignee name matches the term."""
    exploded_names = F.posexplode(ASSIGNEES.path("organization")).alias(
        "item", "organization"
    )
    assignees = releases.dropna(subset=["patent_number"]).select(
        "patent_number", "doc_seq", "released_at", exploded_names
    )

    def build_changes(batch_df: DataFrame, _: int) -> dict[LiveTable, DataFrame]:
        return {ALERTS: watch_list.match(batch_df, "organization")}

    return start(assignees, warehouse, ALERTS.name, build_changes, interval)


def monitor_late_releases(
    releases: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain WEEKLY_LATENESS with counts, by release week, of documents released after their grant quarter.

    The streaming state holds the timestamps of the first and last micro-batch containing each release. A release is
    counted only when the two are equal. Unlike a streaming `dropDuplicates`, this merges duplicates before the shuffle.
    """
    arrivals = releases.select(
        "doc_seq",
        grant_date(),
        F.col("released_at").cast("date").alias("released_on"),
        F.current_timestamp().alias("arrival"),
    )
    deliveries = arrivals.groupBy("doc_seq", "grant_date", "released_on").agg(
        (F.min("arrival") == F.max("arrival")).alias("is_new")
    )

    def build_changes(batch_df: DataFrame, _: int) -> dict[LiveTable, DataFrame]:
        counts = batch_df.filter("is_new").select(
            F.trunc("released_on", "week").alias("week_start"),
            F.lit(1).alias("documents"),
            F.col("grant_date").isNull().cast("int").alias("undated"),
            (F.col("released_on") >= quarter_end("grant_date"))
            .eqNullSafe(True)
            .cast("int")
            .alias("late"),
            F.datediff("released_on", "grant_date").alias("max_delay_days"),
        )
        return {WEEKLY_LATENESS: counts}

    return start(deliveries, warehouse, WEEKLY_LATENESS.name, build_changes, interval)


def _derive_request_status(attempts: DataFrame) -> DataFrame:
    deduplicated_pages = first_per_key(
        attempts.filter("usable"), ["request_id", "page_no"], ["page_id"]
    )
    reported_total = F.when(F.col("page_no") == 1, F.col("stated_total"))
    running_totals = with_preceding_stats(
        deduplicated_pages,
        ["request_id"],
        ["page_id"],
        totals={"so_far": F.col("documents")},
        previous={"expected": reported_total},
    )
    is_complete = F.col("so_far") + F.col("documents") >= F.coalesce(
        reported_total, "expected"
    )
    progress = running_totals.groupBy("request_id").agg(
        F.sum("documents").alias("received"),
        F.max(reported_total).alias("expected"),
        F.min_by("fetched_at", F.when(is_complete, F.col("page_id"))).alias(
            "completed_at"
        ),
    )
    attempt_counts = attempts.groupBy("request_id").agg(
        F.count("*").alias("attempts"), F.count_if(~F.col("usable")).alias("failed")
    )
    return attempt_counts.join(progress, "request_id", "left").fillna({"received": 0})


def monitor_requests(
    pages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain REQUEST_STATUS with each request's progress and when it first reached the reported document total.

    If a page has several usable attempts, only the first is counted.
    """
    attempts = parse_replies(pages, document_schema(["patent_number"])).select(
        "request_id",
        "page_no",
        "page_id",
        "fetched_at",
        "stated_total",
        is_usable().alias("usable"),
        document_count().alias("documents"),
    )
    return _maintain_derived_table(
        attempts,
        "request_id",
        _derive_request_status,
        REQUEST_STATUS,
        warehouse,
        interval,
    )


def _derive_owner_successions(sightings: DataFrame) -> DataFrame:
    lag_columns = {
        "old_owner": F.col("new_owner"),
        "previous_doc_seq": F.col("doc_seq"),
    }
    return with_preceding_stats(
        sightings, ["patent_number"], ["doc_seq"], previous=lag_columns
    ).dropna(subset=["old_owner"])


def monitor_owners(
    releases: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain OWNER_SUCCESSIONS with the current and previous owner for every release after a patent's first.

    Releases with an unchanged owner are kept too, because a late-arriving release in between can add or undo a change.
    """
    owner_records = releases.select(
        "doc_seq", "patent_number", "released_at", owner().alias("new_owner")
    ).dropna()
    return _maintain_derived_table(
        owner_records,
        "patent_number",
        _derive_owner_successions,
        OWNER_SUCCESSIONS,
        warehouse,
        interval,
    )


def read_owner_changes(warehouse: Warehouse) -> DataFrame:
    """Return the releases that changed a patent's owner, among those processed so far by `monitor_owners`."""
    changes = OWNER_SUCCESSIONS.read(warehouse).filter("old_owner != new_owner")
    return changes.select(
        "doc_seq",
        "patent_number",
        "released_at",
        "old_owner",
        "new_owner",
        "previous_doc_seq",
    )


def _derive_release_landings(events: DataFrame, days: int) -> DataFrame:
    """Match releases to pages with a reverse chronological sweep of each patent's events, avoiding a range join.

    Each release has one sweep point at its deadline and one at its release time. The pages between them match, and
    the last one scanned is the earliest. `step` breaks timestamp ties so that both bounds are inclusive.
    """
    sweep_points = events.selectExpr(
        "*", "explode(if(is_page, array(1), array(0, 2))) AS step"
    ).withColumn(
        "backwards",
        F.expr(
            f"TIMESTAMP_NTZ '1970-01-01' - if(step = 0, at + INTERVAL {days} DAYS, at)"
        ),
    )
    running_stats = with_preceding_stats(
        sweep_points,
        ["patent_number"],
        ["backwards", "step", "id"],
        totals={"passed": F.col("is_page").cast("int")},
        previous={"last_page_at": F.when(F.col("is_page"), F.col("at"))},
    )
    matched = (
        running_stats.filter(~F.col("is_page"))
        .groupBy("id", "patent_number", "at")
        .agg(
            F.expr("max(passed) - min(passed) AS pages"),
            F.max_by("last_page_at", "step").alias("earliest"),
        )
    )
    return matched.selectExpr(
        "id AS doc_seq",
        "patent_number",
        "at AS released_at",
        "if(pages > 0, earliest, null) AS landed_at",
        "pages",
    )


def monitor_release_landings(
    releases: DataFrame,
    pages: DataFrame,
    warehouse: Warehouse,
    days: int = 100,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain RELEASE_LANDINGS with the number of matching pages and the earliest fetch time for each release.

    A page matches if it contains the release's patent and was fetched within `days` after the release.
    """
    release_events = releases.selectExpr(
        "patent_number", "doc_seq AS id", "released_at AS at", "false AS is_page"
    )
    page_events = explode_documents(
        pages, ["patent_number"], keep=["page_id", "fetched_at"]
    ).selectExpr(
        "patent_number", "page_id AS id", "fetched_at AS at", "true AS is_page"
    )
    events = release_events.unionByName(page_events).dropna(subset=["patent_number"])
    return _maintain_derived_table(
        events,
        "patent_number",
        lambda facts: _derive_release_landings(facts, days),
        RELEASE_LANDINGS,
        warehouse,
        interval,
    )
