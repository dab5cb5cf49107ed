"""Warehouse table history, which retains rows replaced by loads so that a batch can be rolled back.

A table's history consists of its `base`, a snapshot of the deduplicated table before the first recorded load, and
its `journal`, all rows merged or appended since. The table's existing files are shared with the history rather than
copied, so recording a merge costs one write of the batch.
"""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.schemas import Table
from grantmill.sources.warehouse import Part, Warehouse

# Journal column that orders repeated merges of the same batch.
LOAD_NUMBER = "load_number"


class TableHistory(NamedTuple):
    """The parts holding every row needed to rebuild a table, with or without any of its batches."""

    table: Table
    base: list[Part]
    journal: list[Part]

    def as_tables(self) -> dict[str, list[Part]]:
        """Return the base and journal parts by table name, to publish alongside the table."""
        return {
            _base_name(self.table): self.base,
            journal_name(self.table): self.journal,
        }


def _base_name(table: Table) -> str:
    return f"{table.name}_base"


def journal_name(table: Table) -> str:
    """Return the name of a table's journal in the warehouse."""
    return f"{table.name}_journal"


def validation_marker_name(table: Table) -> str:
    """Return the name of the marker listing the parts of a table that last passed validation."""
    return f"gate {table.name}"


def get_history(warehouse: Warehouse, table: Table) -> TableHistory:
    """Return the history of a published table, including rows appended since it last passed validation."""
    validated_folders = set(
        (warehouse.mark(validation_marker_name(table)) or "").split()
    )
    clean_parts, appended_parts = [], []
    for part in warehouse.parts(table.name):
        history_part = replace(part, schema=f"{part.schema},{LOAD_NUMBER} BIGINT")
        (
            clean_parts
            if part.folder in validated_folders or part.fold
            else appended_parts
        ).append(history_part)
    base = (
        warehouse.parts(_base_name(table))
        if warehouse.has(_base_name(table))
        else clean_parts
    )
    return TableHistory(
        table, base, warehouse.parts(journal_name(table)) + appended_parts
    )


def stage_history(
    warehouse: Warehouse, table: Table, incoming_df: DataFrame | None = None
) -> dict[str, list[Part]]:
    """Stage the history to publish with a table that is about to be deduplicated or merged with `incoming_df`.

    A table that is still read in place from an external source has no history until it is first published.
    """
    if warehouse.has(table.name) and not warehouse.parts(table.name):
        return {}
    history = get_history(warehouse, table)
    if incoming_df is not None:
        journal_df = incoming_df.withColumn(
            LOAD_NUMBER, F.lit(warehouse.version).cast("bigint")
        )
        history.journal.append(warehouse.stage(journal_name(table), journal_df))
    return history.as_tables()
