"""Append, then deduplicate: load landed batches as is, and remove superseded rows in a separate job."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from grantmill.functions.values import exact_column
from grantmill.operators.dedupe import drop_superseded
from grantmill.operators.quality import (
    get_quality_failures,
    build_quality_report,
    require_unique_keys,
)
from grantmill.operators.reshape import flatten, with_lineage
from grantmill.plans import history
from grantmill.schemas import LOADED_FIELDS, LINEAGE_COLUMNS, TABLES, Table
from grantmill.scratch import materialize, short_lived_tables
from grantmill.sources.database import Database
from grantmill.sources.landing import Landing
from grantmill.sources.warehouse import Part, Warehouse

logger = logging.getLogger(__name__)

# Database table that records, per target table and window, the files loaded and the range of row ids assigned.
BATCH_LOG = "batch_log"
_LOG_COLUMNS = '"table_name" varchar(200), "batch" date, "signature" char(64), "first_id" bigint, "last_id" bigint'


def bootstrap_warehouse(
    root: str, source_tables: Mapping[Table, DataFrame]
) -> Warehouse:
    """Create a warehouse seeded from existing tables, each ordered by its `row_id`."""
    initial_tables = {
        table.name: with_lineage(rows, table) for table, rows in source_tables.items()
    }
    return Warehouse(
        next(iter(source_tables.values())).sparkSession, root, initial_tables
    )


def load_table(
    landing: Landing,
    table: Table,
    target: Warehouse | Database,
    window_end: date | None = None,
    prefix: str = "",
) -> None:
    """Append a table's rows from one landed batch, or from all of them. `prefix` is prepended to the table name.

    An empty batch adds no rows; a missing folder is an error.
    """
    target.append(
        prefix + table.name,
        flatten(landing.documents(window_end, fields=table.fields), table),
    )


def deduplicate_tables(warehouse: Warehouse, tables: Iterable[Table] = TABLES) -> None:
    """Keep the latest row per key and all null-key rows. Publishes all tables, or none if any fails validation."""
    deduplicated = {
        table: drop_superseded(
            warehouse.read(table.name), table.key, list(LINEAGE_COLUMNS)
        )
        for table in tables
    }
    validate_and_publish(warehouse, deduplicated)


def validate_and_publish(
    warehouse: Warehouse,
    tables: Mapping[Table, DataFrame],
    extra_tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Stage the tables, validate the staged files, then publish them together with any unkeyed `extra_tables`.

    Raises the error from `require_unique_keys` and publishes nothing if a table has duplicate keys.
    """
    staged_parts = warehouse.stage_all(
        {**{table.name: rows for table, rows in tables.items()}, **(extra_tables or {})}
    )
    require_unique_keys(
        {table: warehouse.scan(staged_parts[table.name]) for table in tables}
    )
    history_parts = {
        name: parts
        for table in tables
        for name, parts in history.stage_history(warehouse, table).items()
    }
    warehouse.publish(
        {**staged_parts, **history_parts},
        build_validation_markers({table: staged_parts[table.name] for table in tables}),
    )


def build_validation_markers(passed: Mapping[Table, Sequence[Part]]) -> dict[str, str]:
    """Build the markers that record exactly which parts of each table passed validation."""
    return {
        history.validation_marker_name(table): " ".join(part.folder for part in parts)
        for table, parts in passed.items()
    }


def is_validated(warehouse: Warehouse, table: Table) -> bool:
    """Return whether a table has passed validation and has not changed since."""
    [(marker_name, expected_value)] = build_validation_markers(
        {table: warehouse.parts(table.name)}
    ).items()
    return warehouse.mark(marker_name) == expected_value


def publish_passing(
    warehouse: Warehouse, candidates: Mapping[Table, DataFrame]
) -> DataFrame:
    """Publish the candidates that pass validation as is, log the failures, and return the quality report."""
    report_df = materialize(build_quality_report(candidates))
    failures = get_quality_failures(report_df.collect(), candidates)
    for message in failures.values():
        logger.warning("not published: %s", message)
    if valid_tables := {
        table.name: rows for table, rows in candidates.items() if table not in failures
    }:
        warehouse.publish(warehouse.stage_all(valid_tables))
    return report_df


@contextmanager
def trial_tables(spark: SparkSession) -> Iterator[tuple[Database, str]]:
    """Yield the database configured in the environment (or an embedded fallback) and a unique table prefix.

    Tables created under that prefix inside the `with` block are dropped on exit.
    """
    database = Database.from_environment(spark, or_embedded=True)
    prefix = f"trial_{uuid.uuid4().hex[:12]}_"
    try:
        yield database, prefix
    finally:
        for name in [BATCH_LOG, *(table.name for table in TABLES)]:
            database.drop(prefix + name)


def deduplicate_database_table(
    database: Database, table: Table, prefix: str = ""
) -> int:
    """Delete all but the latest row per key from a database table, and return the number of rows deleted.

    A table created by another tool first gets a `row_id` column. Spark finds the superseded rows from the keys
    alone, which avoids a self-join in the database. Raises the error from `require_unique_keys` if duplicates
    remain afterwards, which can happen after a concurrent append.
    """
    database.adopt(prefix + table.name)
    return _delete_duplicates(database, prefix + table.name, table, "row_id")


def deduplicate_external_table(database: Database, name: str, key: str) -> int:
    """Deduplicate any database table to the last row per non-null `key`, validate it, and return the deleted count.

    The table needs no ordering column and its schema is preserved, so the jobs that write to it need no changes.
    Only keys and row numbers are read from the database. Keys are compared in Spark, so case and trailing spaces
    are significant regardless of the database's collation. Raises the error from `require_unique_keys` if
    duplicates remain after the delete.
    """
    with database.row_order(name) as order:
        return _delete_duplicates(database, name, Table(name, key, label=key), order)


def _delete_duplicates(database: Database, name: str, table: Table, order: str) -> int:
    with short_lived_tables(database.spark):
        deleted_count = database.delete(
            name, _find_superseded_rows(database.read(name, order), table, order), order
        )
    require_unique_keys({table: database.read(name, order)})
    logger.info("deleted %d superseded rows of table %s", deleted_count, name)
    return deleted_count


def _find_superseded_rows(
    rows: DataFrame, table: Table, order: str = "row_id"
) -> DataFrame:
    """Return the `order` value of every row superseded by a later row with the same key."""
    keys_df = materialize(
        rows.select(
            exact_column(order).alias("place"), exact_column(table.key).alias("key")
        ).dropna()
    )
    latest_df = keys_df.groupBy("key").agg(F.max("place").alias("place"))
    return keys_df.join(latest_df, "place", "left_anti").select(
        F.col("place").alias(order)
    )


def merge_into_database(
    landing: Landing,
    database: Database,
    window_end: date | None = None,
    prefix: str = "",
) -> None:
    """Upsert one landed window, or all of them, into the four database tables, and validate each table.

    For each table, a single transaction inserts the new rows, deletes the superseded ones and logs the batch, so
    readers never see duplicate keys. A batch already logged with the same files is skipped; one whose files have
    changed replaces its previous load. The last write wins, so windows must be loaded in chronological order.
    """
    windows = [window_end] if window_end else landing.windows()
    signatures = {batch_date: landing.signature(batch_date) for batch_date in windows}
    landing.require_complete(window_end)
    if not database.has(prefix + BATCH_LOG):
        database.execute(f"CREATE TABLE {prefix}{BATCH_LOG} ({_LOG_COLUMNS})")
    log_rows = database.read(prefix + BATCH_LOG).collect()
    with short_lived_tables(landing.spark):
        documents_df = materialize(landing.documents(window_end, fields=LOADED_FIELDS))
        for table in TABLES:
            logged = {
                row.batch: row for row in log_rows if row.table_name == table.name
            }
            pending = {
                batch_date: signature
                for batch_date, signature in signatures.items()
                if batch_date not in logged or logged[batch_date].signature != signature
            }
            if pending or not database.has(prefix + table.name):
                incoming_df = flatten(
                    documents_df.filter(F.col("window_end").isin(list(pending))), table
                )
                previous_loads = [
                    logged[batch_date] for batch_date in pending if batch_date in logged
                ]
                _merge_table(
                    database, prefix, table, incoming_df, pending, previous_loads
                )
            require_unique_keys({table: database.read(prefix + table.name)})


def _merge_table(
    database: Database,
    prefix: str,
    table: Table,
    incoming_df: DataFrame,
    signatures: Mapping[date, str],
    previous_loads: Sequence[Row],
) -> None:
    """Upsert the batches with the given `signatures` into a table, replacing their `previous_loads`."""
    name = prefix + table.name
    inserts_df = database.numbered(
        name, drop_superseded(incoming_df, table.key, list(LINEAGE_COLUMNS))
    )
    new_keys_df = materialize(inserts_df.select("window_end", "row_id", table.key))
    existing_keys_df = database.read(name).select("row_id", table.key)
    deletes_df = _find_superseded_rows(
        existing_keys_df.unionByName(new_keys_df.drop("window_end")), table
    )
    for load in previous_loads:
        is_null_key_in_load = F.isnull(table.key) & F.col("row_id").between(
            load.first_id, load.last_id
        )
        deletes_df = deletes_df.union(
            existing_keys_df.filter(is_null_key_in_load).select("row_id")
        )

    id_bounds = (
        new_keys_df.groupBy("window_end")
        .agg(F.min("row_id"), F.max("row_id"))
        .collect()
    )
    id_ranges = {
        batch_date: f"{first_id}, {last_id}"
        for batch_date, first_id, last_id in id_bounds
    }
    log_table = prefix + BATCH_LOG
    log_statements = []
    for batch_date, signature in signatures.items():
        log_statements += [
            f"""DELETE FROM {log_table} WHERE "table_name" = '{table.name}' AND "batch" = '{batch_date}'""",
            f"INSERT INTO {log_table} VALUES ('{table.name}', '{batch_date}', '{signature}', {id_ranges.get(batch_date, '0, 0')})",
        ]
    database.change(name, inserts_df, deletes_df, log_statements)
