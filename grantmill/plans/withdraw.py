"""Roll back a batch from the published tables.

Only buckets containing rows from the batch are rewritten, and only the batch's keys are looked up in the history.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantmill.operators.dedupe import drop_superseded, last_per_key
from grantmill.operators.quality import require_unique_keys
from grantmill.operators.skew import salted_join
from grantmill.plans.history import LOAD_NUMBER, TableHistory, get_history, journal_name
from grantmill.plans.load import build_validation_markers, is_validated
from grantmill.plans.merge import (
    CPC_SECTIONS,
    null_key_marker_name,
    bucketing_key,
    runs_marker_name,
)
from grantmill.schemas import CPC, LINEAGE_COLUMNS, TABLES, Table
from grantmill.scratch import materialize, short_lived_tables
from grantmill.session import run_concurrently
from grantmill.sources.buckets import stage_buckets
from grantmill.sources.warehouse import Part, Warehouse

logger = logging.getLogger(__name__)


class _StagedRollback(NamedTuple):
    """A table's state after rollback: all its `parts`, the rewritten parts, its null-key row count and its history."""

    parts: list[Part]
    wrote: list[Part]
    keyless: int
    history: TableHistory


def roll_back_window(warehouse: Warehouse, window_end: date) -> bool:
    """Roll back a batch from the four tables and return whether anything changed.

    Each key whose current row came from the batch is restored to its latest full row from any other load, or deleted
    if there is none. The batch's null-key rows are also deleted. The tables are validated, then published atomically.

    `transform_window` reloads the window; `load_pending` does so only after its files change. Raises LookupError
    if the batch was merged before history tracking began, because the rows it replaced are then unknown.
    """
    in_batch = F.col("window_end").eqNullSafe(F.lit(window_end))
    with short_lived_tables(warehouse.spark):
        staged = run_concurrently(
            warehouse.spark,
            lambda table: _stage_rollback(warehouse, table, in_batch),
            TABLES,
        )
    rollbacks = {table: rollback for table, rollback in zip(TABLES, staged) if rollback}
    if not rollbacks:
        logger.info("the tables hold nothing of the window ending %s", window_end)
        return False
    if rewritten := {
        table: warehouse.scan(rollback.wrote)
        for table, rollback in rollbacks.items()
        if rollback.wrote
    }:
        require_unique_keys(rewritten)

    tables = {}
    markers = {runs_marker_name(window_end): ""}
    for table, rollback in rollbacks.items():
        tables |= {table.name: rollback.parts, **rollback.history.as_tables()}
        markers |= {
            null_key_marker_name(table.name): rollback.keyless,
            **build_validation_markers({table: rollback.parts}),
        }
    if CPC in rollbacks and warehouse.has(CPC_SECTIONS):
        tables[CPC_SECTIONS] = [
            warehouse.stage(CPC_SECTIONS, _roll_back_sections(warehouse, in_batch))
        ]
    warehouse.publish(tables, markers)
    logger.info("withdrew the window ending %s", window_end)
    return True


def _stage_rollback(
    warehouse: Warehouse, table: Table, in_batch: Column
) -> _StagedRollback | None:
    """Stage the rollback of a table and its journal. Return None if neither contains the batch."""
    history = get_history(warehouse, table)
    if _find_parts_with_batch(warehouse, history.base, in_batch):
        raise LookupError(
            f"the batch is older than the history of table {table.name}, and cannot be withdrawn"
        )
    journal_parts = _find_parts_with_batch(warehouse, history.journal, in_batch)
    if not journal_parts:
        return None
    new_journal_part = warehouse.stage(
        journal_name(table), warehouse.scan(journal_parts).filter(~in_batch)
    )
    history = history._replace(
        journal=[*_exclude_parts(history.journal, journal_parts), new_journal_part]
    )

    parts = warehouse.parts(table.name)
    new_parts = []
    validated = is_validated(warehouse, table)
    if affected_parts := (
        _find_parts_with_batch(warehouse, parts, in_batch) if validated else parts
    ):
        df = warehouse.scan(affected_parts)
        restored_df = df.filter(~in_batch).unionByName(
            _get_latest_from_history(warehouse, history, df.filter(in_batch))
        )
        if not validated:
            restored_df = drop_superseded(restored_df, table.key, list(LINEAGE_COLUMNS))
        new_parts = stage_buckets(
            warehouse,
            table.name,
            restored_df,
            bucketing_key(table),
            affected_parts[0].buckets,
        )
    parts = _exclude_parts(parts, affected_parts) + new_parts
    return _StagedRollback(
        parts,
        new_parts,
        warehouse.scan(parts).filter(F.isnull(table.key)).count(),
        history,
    )


def _get_latest_from_history(
    warehouse: Warehouse, history: TableHistory, removed_df: DataFrame
) -> DataFrame:
    """Return the latest history row for each key in `removed_df`."""
    key, (batch_col, *tiebreak_cols) = history.table.key, LINEAGE_COLUMNS
    keys_df = materialize(removed_df.select(key).dropna().distinct())
    candidates_df = salted_join(
        warehouse.scan(history.base + history.journal), keys_df, [key], "left_semi"
    )
    return last_per_key(
        candidates_df, [key], [batch_col, LOAD_NUMBER, *tiebreak_cols]
    ).drop(LOAD_NUMBER)


def _roll_back_sections(warehouse: Warehouse, in_batch: Column) -> DataFrame:
    """Return the CPC (group, section) pairs, excluding those whose history rows all come from this batch."""
    history = get_history(warehouse, CPC)
    keys = list(CPC.batch_key)
    pairs_df = (
        warehouse.scan(history.base + history.journal)
        .groupBy(*keys)
        .agg(F.every(in_batch).alias("only_here"))
    )
    return warehouse.read(CPC_SECTIONS).join(
        pairs_df.filter("only_here"), keys, "left_anti"
    )


def _find_parts_with_batch(
    warehouse: Warehouse, parts: Sequence[Part], in_batch: Column
) -> list[Part]:
    """Return the parts containing rows from the batch. Reads only one column and collects one folder name per part."""
    if not parts:
        return []
    batch_df = (
        warehouse.spark.read.schema("window_end date")
        .parquet(*map(warehouse.path, parts))
        .filter(in_batch)
    )
    folder_col = F.regexp_extract(
        "_metadata.file_path", r"([^/]+/[0-9a-f]+(/bucket=\d+)?)/[^/]+$", 1
    )
    matching_folders = {
        name for (name,) in batch_df.select(folder_col).distinct().collect()
    }
    return [part for part in parts if part.folder in matching_folders]


def _exclude_parts(parts: Sequence[Part], excluded_parts: Sequence[Part]) -> list[Part]:
    excluded = set(excluded_parts)
    return [part for part in parts if part not in excluded]
