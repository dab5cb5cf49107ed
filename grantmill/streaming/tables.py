"""Streaming upserts that update the four target tables as pages and releases arrive instead of once a quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantmill.functions.lists import distinct_values
from grantmill.operators.releases import deduplicate_releases
from grantmill.operators.reshape import flatten, mentions
from grantmill.schemas import ENTITY_TABLES, LINEAGE_COLUMNS, PATENT, Table
from grantmill.scratch import materialize
from grantmill.sources.replies import explode_documents
from grantmill.sources.warehouse import Warehouse
from grantmill.streaming.live import LiveTable, first_per_key_sql, start


def _build_live_entity_table(table: Table) -> LiveTable:
    value_columns = ", ".join(column for column in table.columns if column != table.key)
    return LiveTable(
        f"live_{table.name}",
        table.key,
        f"""
        SELECT {table.key}, latest.*, documents, first_doc_seq, last_doc_seq
        FROM (
            SELECT {table.key}, max_by(struct({value_columns}, item), struct(last_doc_seq, item)) AS latest,
                   sum(documents) AS documents, min(first_doc_seq) AS first_doc_seq, max(last_doc_seq) AS last_doc_seq
            FROM {{rows}} GROUP BY {table.key}
        )""",
    )


# Rows with a null patent number are keyed by lineage, so they are not deduplicated against each other.
_LATEST_PATENTS_SQL = first_per_key_sql(
    f"{PATENT.key}, if({PATENT.key} IS NULL, struct({', '.join(LINEAGE_COLUMNS)}), null)",
    ", ".join(f"{column} DESC" for column in LINEAGE_COLUMNS),
)
LIVE_PATENTS = LiveTable(
    "live_patent", PATENT.key, _LATEST_PATENTS_SQL, gated_as=PATENT
)
LIVE_ENTITY_TABLES = {table: _build_live_entity_table(table) for table in ENTITY_TABLES}
COUNTED_RELEASES = LiveTable("counted_releases", "doc_seq", "SELECT * FROM {rows}")


def upsert_patent_stream(
    pages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of reply pages into LIVE_PATENTS.

    Rows are ranked by their lineage columns, so a late-arriving older page never overwrites newer data.
    """
    patents = flatten(explode_documents(pages, PATENT.fields), PATENT)
    return start(
        patents,
        warehouse,
        "patents",
        lambda batch_df, _: {LIVE_PATENTS: batch_df},
        interval,
    )


def upsert_entity_stream(
    releases: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert one release stream into the three LIVE_ENTITY_TABLES, with the latest values and release stats per ID.

    A redelivery can only affect the counts, so only the IDs are deduplicated (against COUNTED_RELEASES) and full
    documents are never shuffled.
    """

    def build_changes(batch_df: DataFrame, _: int) -> dict[LiveTable, DataFrame]:
        id_arrays = [
            distinct_values(table.children, table.key).alias(table.name)
            for table in ENTITY_TABLES
        ]
        new_releases = deduplicate_releases(batch_df, *id_arrays)
        if warehouse.has(COUNTED_RELEASES.name):
            new_releases = new_releases.join(
                COUNTED_RELEASES.read_near(warehouse, batch_df), "doc_seq", "left_anti"
            )
        new_releases = materialize(new_releases)
        changes = {
            live_table: _build_entity_changes(table, batch_df, new_releases)
            for table, live_table in LIVE_ENTITY_TABLES.items()
        }
        return {**changes, COUNTED_RELEASES: new_releases.select("doc_seq")}

    release_entities = releases.select(
        "doc_seq", *[table.children.name for table in ENTITY_TABLES]
    )
    return start(release_entities, warehouse, "entities", build_changes, interval)


def _build_entity_changes(
    table: Table, batch_df: DataFrame, new_releases: DataFrame
) -> DataFrame:
    """Return an attribute row per entity mention in the micro-batch, plus a count of 1 per ID in each new release."""
    entity_mentions = mentions(batch_df, table.children, keep=["doc_seq"]).dropna(
        subset=[table.key]
    )
    attributes = entity_mentions.selectExpr(
        *table.columns, "item", "doc_seq AS first_doc_seq", "doc_seq AS last_doc_seq"
    )
    counts = new_releases.select(
        F.explode(table.name).alias(table.key), F.lit(1).alias("documents")
    )
    return attributes.unionByName(counts, allowMissingColumns=True)
