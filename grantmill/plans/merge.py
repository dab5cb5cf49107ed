"""Upsert batches into the target tables, keeping the latest row for each key.

Large tables are bucketed by key. Once a table has passed validation, a batch reads, rewrites, counts and validates
only the buckets that contain its keys.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantmill.operators.dedupe import drop_superseded, union_all
from grantmill.operators.quality import require_passing, count_rows_per_key
from grantmill.operators.reshape import flatten
from grantmill.operators.specs import Spec
from grantmill.plans import history
from grantmill.plans.extract import extract_window
from grantmill.plans.load import build_validation_markers, is_validated
from grantmill.schemas import (
    CPC,
    ENTITY_TABLES,
    LOADED_FIELDS,
    LINEAGE_COLUMNS,
    PATENT,
    Table,
)
from grantmill.scratch import materialize, short_lived_tables
from grantmill.session import fits_broadcast, create_literal_df, run_concurrently
from grantmill.sources.buckets import bucket_count, prune_parts, stage_buckets
from grantmill.sources.landing import Landing
from grantmill.sources.replies import explode_documents
from grantmill.sources.warehouse import Part, Warehouse

logger = logging.getLogger(__name__)

LOAD_LOG = "load_log"
CPC_SECTIONS = "cpc_sections"
# Number of pending windows parsed at a time. Also caps the parsing work lost if the job is interrupted.
_WINDOWS_PER_SCAN = 8


class _StagedMerge(NamedTuple):
    """The parts of a staged merge: `replaced` (None for all), `untouched`, new (`wrote`) and history (`kept`)."""

    replaced: list[Part] | None
    untouched: list[Part]
    wrote: list[Part]
    kept: dict[str, list[Part]]


def merge_rows(
    warehouse: Warehouse,
    table: Table,
    incoming: DataFrame,
    windows: Sequence[date],
    parts: list[Part] | None = None,
) -> DataFrame:
    """Return a table, or the given `parts`, merged with `incoming`, the flattened complete batches for `windows`.

    Rows are deduplicated in lineage order, so batches can arrive in any order and late data never overwrites newer
    rows. A reloaded batch replaces its previous rows, including those with a null key.
    """
    if not warehouse.has(table.name):
        return drop_superseded(incoming, table.key, list(LINEAGE_COLUMNS))
    is_reloaded_null_key = F.col(table.key).isNull() & F.col("window_end").isin(
        list(windows)
    ).eqNullSafe(True)
    existing = warehouse.read(table.name, parts).filter(~is_reloaded_null_key)

    # In a validated table only rows matching an incoming key can change. With few keys, avoid shuffling the rest.
    if is_validated(warehouse, table) and not fits_broadcast(existing):
        incoming_keys = materialize(incoming.select(table.key).distinct())
        if fits_broadcast(incoming_keys):
            matched, unmatched = (
                existing.join(incoming_keys, table.key, how)
                for how in ("left_semi", "left_anti")
            )
            return _get_latest_rows(table, incoming, matched).unionByName(unmatched)
    return _get_latest_rows(table, incoming, existing)


def _get_latest_rows(
    table: Table, incoming: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the latest row for each key, preferring incoming rows over existing rows from the same batch."""
    rows = incoming.withColumn("_incoming", F.lit(True)).unionByName(
        existing.withColumn("_incoming", F.lit(False))
    )
    batch_column, *within_batch_columns = LINEAGE_COLUMNS
    return drop_superseded(
        rows, table.key, [batch_column, "_incoming", *within_batch_columns]
    ).drop("_incoming")


def bucketing_key(table: Table) -> Column:
    """Return the bucketing expression. Null-key rows are bucketed by batch because they are replaced by batch."""
    return F.coalesce(
        table.key, F.col("window_end").cast("string"), F.col("row_id").cast("string")
    )


def _stage_table_merge(
    warehouse: Warehouse, table: Table, incoming: DataFrame, windows: Sequence[date]
) -> _StagedMerge:
    """Stage a merge, rewriting the whole table only if it is unvalidated or has outgrown its bucket count."""
    parts = warehouse.parts(table.name)
    replaced = None
    untouched = []
    num_buckets = bucket_count(sum(part.rows for part in parts))
    if history_parts := history.stage_history(warehouse, table, incoming):
        # Read the batch back from the journal to avoid recomputing it.
        incoming = warehouse.scan(history_parts[history.journal_name(table)][-1:]).drop(
            history.LOAD_NUMBER
        )
    if (
        num_buckets > 1
        and is_validated(warehouse, table)
        and all(part.buckets == num_buckets for part in parts)
    ):
        batches = create_literal_df(
            warehouse.spark, [{"batch": day} for day in windows], "batch string"
        )
        replaced = prune_parts(
            parts, incoming.select(bucketing_key(table)).union(batches)
        )
        untouched = sorted(set(parts) - set(replaced), key=lambda part: part.bucket)
    merged = merge_rows(warehouse, table, incoming, windows, replaced)
    return _StagedMerge(
        replaced,
        untouched,
        stage_buckets(warehouse, table.name, merged, bucketing_key(table), num_buckets),
        history_parts,
    )


def _stage_merge(
    warehouse: Warehouse,
    appended: Mapping[Table, DataFrame],
    windows: Sequence[date],
    gate_only: bool = False,
) -> tuple[dict[Table, _StagedMerge], DataFrame]:
    """Stage merges into several tables concurrently and return them with a load report on the written files.

    With `gate_only`, the report skips reading existing and incoming keys, so only its post-merge counts are valid.
    """
    merges = run_concurrently(
        warehouse.spark,
        lambda table: _stage_table_merge(warehouse, table, appended[table], windows),
        appended,
    )
    before, after = {}, {}
    for table, merge in zip(appended, merges):
        if warehouse.has(table.name):
            before[table] = warehouse.read(table.name, merge.replaced)
        after[table] = warehouse.scan(merge.wrote)
    report = (
        build_load_report({}, {}, after)
        if gate_only
        else build_load_report(before, appended, after)
    )
    for table, merge in zip(appended, merges):
        if merge.untouched:
            report = _add_untouched_counts(report, warehouse, table, merge)
    return dict(zip(appended, merges)), report


def _add_untouched_counts(
    report: DataFrame, warehouse: Warehouse, table: Table, merge: _StagedMerge
) -> DataFrame:
    """Add the counts for a table's untouched parts to the report, using metadata instead of scanning them."""
    untouched_rows = sum(part.rows for part in merge.untouched)
    replaced_null_key_rows = (
        warehouse.read(table.name, merge.replaced).filter(F.isnull(table.key)).count()
    )
    null_key_rows = (
        warehouse.mark(null_key_marker_name(table.name)) - replaced_null_key_rows
    )
    increments = {
        "rows_before": untouched_rows,
        "rows_after": untouched_rows,
        "null_key_rows": null_key_rows,
        "keys_untouched": untouched_rows - null_key_rows,
    }
    is_table = (F.col("table_name") == table.name).cast("long")
    return report.withColumns(
        {name: F.col(name) + is_table * count for name, count in increments.items()}
    )


def _publish_merge(
    warehouse: Warehouse,
    merges: Mapping[Table, _StagedMerge],
    report: DataFrame,
    auxiliary_tables: Mapping[str, list[Part]],
    marks: Mapping[str, str],
) -> None:
    """Validate merged tables using the report, then publish them atomically with history and auxiliary tables."""
    tables = {table: merge.untouched + merge.wrote for table, merge in merges.items()}
    history_parts = {
        name: parts for merge in merges.values() for name, parts in merge.kept.items()
    }
    counts = report.select("table_name", "repeated_keys", "null_key_rows").collect()
    require_passing(counts, tables)
    null_key_markers = {
        null_key_marker_name(row.table_name): row.null_key_rows for row in counts
    }
    parts_by_name = {table.name: parts for table, parts in tables.items()}
    warehouse.publish(
        {**parts_by_name, **history_parts, **auxiliary_tables},
        {**build_validation_markers(tables), **null_key_markers, **marks},
    )


def null_key_marker_name(table_name: str) -> str:
    """Return the name of the marker that stores a table's null-key row count."""
    return f"keyless {table_name}"


def runs_marker_name(window_end: date) -> str:
    """Return the name of the marker that lists a window's loaded runs."""
    return f"runs {window_end}"


def _accumulate_sections(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Return every section seen so far for each CPC group. The CPC table itself keeps only the latest."""
    existing_dfs = [
        warehouse.read(name) for name in (CPC.name, CPC_SECTIONS) if warehouse.has(name)
    ]
    return (
        union_all(df.select(*CPC.batch_key) for df in [*existing_dfs, incoming])
        .dropna()
        .distinct()
    )


def upsert(warehouse: Warehouse, table: Table, pages: DataFrame) -> None:
    """Merge the raw responses of one or more complete batches into a table, then validate and publish it."""
    windows = [
        row.window_end for row in pages.select("window_end").distinct().collect()
    ]
    incoming = flatten(explode_documents(pages, table.fields), table)
    auxiliary_tables = {}
    with short_lived_tables(warehouse.spark):
        if table == CPC:
            incoming = materialize(incoming)
            auxiliary_tables[CPC_SECTIONS] = _accumulate_sections(warehouse, incoming)
        merges, report = _stage_merge(
            warehouse, {table: incoming}, windows, gate_only=True
        )
        _publish_merge(
            warehouse, merges, report, warehouse.stage_all(auxiliary_tables), {}
        )


def classes_with_section_counts(warehouse: Warehouse) -> DataFrame:
    """Return the CPC table after `upsert`, with the distinct section count of each group as `sections_seen`."""
    classes = warehouse.read(CPC.name).select(*CPC.columns)
    counts = (
        warehouse.read(CPC_SECTIONS)
        .groupBy(CPC.key)
        .agg(F.count("*").alias("sections_seen"))
    )
    keyed_rows = (
        classes.dropna(subset=[CPC.key])
        .join(counts, CPC.key, "left")
        .fillna({"sections_seen": 0})
    )
    null_key_rows = classes.filter(F.col(CPC.key).isNull())
    return keyed_rows.unionByName(null_key_rows, allowMissingColumns=True).select(
        *CPC.columns, "sections_seen"
    )


def build_load_report(
    before: Mapping[Table, DataFrame],
    appended: Mapping[Table, DataFrame],
    after: Mapping[Table, DataFrame],
) -> DataFrame:
    """Return per-table row and key metrics for a batch, including the counts used for validation."""
    has_key = F.col("key_value").isNotNull()
    in_existing = F.col("before") > 0
    in_incoming = F.col("appended") > 0
    return (
        count_rows_per_key(before=before, appended=appended, after=after)
        .groupBy("table_name")
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("appended").alias("rows_appended"),
            F.expr("sum(before + appended - after)").alias("rows_deleted"),
            F.sum("after").alias("rows_after"),
            F.sum(F.when(~has_key, F.col("after"))).alias("null_key_rows"),
            F.count_if(has_key & in_incoming & ~in_existing).alias("keys_inserted"),
            F.count_if(has_key & in_incoming & in_existing).alias("keys_replaced"),
            F.count_if(has_key & ~in_incoming & in_existing).alias("keys_untouched"),
            F.count_if(has_key & (F.col("after") > 1)).alias("repeated_keys"),
        )
    )


def transform_window(
    landing: Landing,
    window_end: date,
    warehouse: Warehouse,
    run_date: date | None = None,
) -> DataFrame:
    """Merge one landed batch into all four tables and return its load log rows.

    The batch consists of all runs of the window or, with `run_date`, that run plus any previously loaded runs.
    Runs can therefore be loaded in any order and safely reloaded.

    The tables are published atomically with the log and the batch's completion marker, so an interruption cannot
    leave a partial load. Raises without publishing if response envelopes are missing documents
    (IncompleteBatch) or a table fails duplicate key validation.
    """
    folders, runs = [landing.folder(window_end)], landing.runs(window_end)
    if run_date:
        if not landing.has(window_end, run_date):
            raise FileNotFoundError(
                f"there is no run {landing.folder(window_end, run_date)}"
            )
        loaded_runs = (warehouse.mark(runs_marker_name(window_end)) or "").split()
        # If the requested run has been superseded, load the later runs instead.
        requested_runs = (
            [run_date] if run_date in runs else [day for day in runs if day > run_date]
        )
        runs = [day for day in runs if day in requested_runs or str(day) in loaded_runs]
        folders = [landing.folder(window_end, day) for day in runs]
    marks = _build_window_markers(window_end, runs, landing.signature(window_end, runs))
    with short_lived_tables(warehouse.spark):
        return _merge_batch(
            warehouse, _read_flattened_rows(landing, folders), window_end, marks
        )


def _read_flattened_rows(
    landing: Landing, folders: Sequence[str]
) -> dict[Table, DataFrame]:
    """Read landing folders into flattened rows for each table, parsing the documents only once."""
    parse = partial(materialize, landing.documents_in(folders, LOADED_FIELDS))
    check_complete = partial(landing.require_complete_in, folders)
    documents, _ = run_concurrently(
        landing.spark, lambda job: job(), [parse, check_complete]
    )
    entities = run_concurrently(
        landing.spark,
        lambda table: materialize(flatten(documents, table)),
        ENTITY_TABLES,
    )
    return {PATENT: flatten(documents, PATENT), **dict(zip(ENTITY_TABLES, entities))}


def _merge_batch(
    warehouse: Warehouse,
    appended: Mapping[Table, DataFrame],
    window_end: date,
    marks: Mapping[str, str],
) -> DataFrame:
    """Stage the merged tables, count and validate the written files, and publish them."""
    merges, report = _stage_merge(warehouse, appended, [window_end])
    log_part = warehouse.stage(
        LOAD_LOG, report.withColumn("window_end", F.lit(window_end))
    )
    _publish_merge(
        warehouse,
        merges,
        warehouse.scan([log_part]),
        {LOAD_LOG: [*warehouse.parts(LOAD_LOG), log_part]},
        marks,
    )
    logger.info("loaded the window ending %s", window_end)
    return warehouse.scan([log_part])


def _build_window_markers(
    window_end: date, runs: Sequence[date], signature: str
) -> dict[str, str]:
    return {
        f"window {window_end}": signature,
        runs_marker_name(window_end): " ".join(map(str, runs)),
    }


def get_loaded_signature(warehouse: Warehouse, window_end: date) -> str | None:
    """Return the signature of a window's files at its last load, or None if it has never been loaded."""
    return warehouse.mark(f"window {window_end}")


def load_pending(landing: Landing, warehouse: Warehouse) -> list[date]:
    """Load and return the windows that are new or have received files since their last load, oldest first.

    Rerunning after an interruption skips the completed windows.
    """
    runs = {day: landing.runs(day) for day in landing.windows()}
    signatures = {day: landing.signature(day, runs[day]) for day in runs}
    pending = [
        day
        for day, signature in signatures.items()
        if get_loaded_signature(warehouse, day) != signature
    ]
    for offset in range(0, len(pending), _WINDOWS_PER_SCAN):
        windows = pending[offset : offset + _WINDOWS_PER_SCAN]
        with short_lived_tables(warehouse.spark):
            rows_by_table = _read_flattened_rows(
                landing, [landing.folder(day) for day in windows]
            )
            for day in windows:
                batch = {
                    table: rows.filter(F.col("window_end") == day)
                    for table, rows in rows_by_table.items()
                }
                _merge_batch(
                    warehouse,
                    batch,
                    day,
                    _build_window_markers(day, runs[day], signatures[day]),
                )
    return pending


def run_window(
    releases: DataFrame,
    spec: Spec,
    start: date,
    end: date,
    landing: Landing,
    warehouse: Warehouse,
) -> DataFrame:
    """Extract a window, check that its landed files are complete, load them and return its load log rows."""
    run_date = extract_window(releases, spec, start, end, landing)
    return transform_window(landing, end, warehouse, run_date)
