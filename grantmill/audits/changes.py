"""Field-by-field comparisons between two versions of the patent table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantmill.functions.values import short_form
from grantmill.operators.dedupe import last_per_key
from grantmill.operators.reshape import with_first_child_keys
from grantmill.schemas import PATENT
from grantmill.sources.replies import explode_documents

_COMPARED_COLUMNS = sorted(set(PATENT.columns) - {PATENT.key})


def _latest_values(
    df: DataFrame,
    order_by: Sequence[str],
    struct_name: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per patent, with its values packed into the struct `struct_name`.

    Long strings are hashed to reduce shuffle size.
    """
    values = F.struct(
        *[short_form(column).alias(column) for column in _COMPARED_COLUMNS]
    ).alias(struct_name)
    return last_per_key(
        df.dropna(subset=[PATENT.key]).select(
            PATENT.key, *order_by, *extra_columns, values
        ),
        [PATENT.key],
        order_by,
    )


def _latest_landed_values(pages_df: DataFrame, struct_name: str) -> DataFrame:
    documents_df = explode_documents(
        pages_df, PATENT.fields, keep=["window_end", "page_id", "fetched_at"]
    )
    return _latest_values(
        with_first_child_keys(documents_df),
        ["window_end", "page_id", "position"],
        struct_name,
        ["fetched_at"],
    )


def _changed_fields() -> Column:
    """Return the comma-separated names of the fields that differ between the `old` and `new` structs."""
    return F.concat_ws(
        ",",
        *[
            F.expr(f"if(old.{name} <=> new.{name}, null, '{name}')")
            for name in _COMPARED_COLUMNS
        ],
    )


def change_report(stored_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Report whether an upsert into `stored_df` would insert each landed patent, update it or leave it unchanged."""
    joined_df = _latest_landed_values(pages_df, "new").join(
        _latest_values(stored_df, ["row_id"], "old"), PATENT.key, "left"
    )
    diff_df = joined_df.select(
        PATENT.key,
        F.col("row_id").alias("old_row_id"),
        _changed_fields().alias("changed"),
    )
    action = F.expr(
        "CASE WHEN old_row_id IS NULL THEN 'insert' WHEN changed = '' THEN 'unchanged' ELSE 'update' END"
    )
    changed_fields = F.when(action == "update", F.col("changed"))
    return diff_df.select(
        PATENT.key,
        action.alias("action"),
        "old_row_id",
        changed_fields.alias("changed_fields"),
    )


def stale_patents(releases_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Return patents whose latest release differs from the latest landed record and postdates its fetch time."""
    current_df = _latest_values(
        with_first_child_keys(releases_df), ["doc_seq"], "new", ["released_at"]
    )
    outdated_df = (
        _latest_landed_values(pages_df, "old")
        .join(current_df, PATENT.key)
        .filter("released_at > fetched_at")
    )
    diff_df = outdated_df.select(
        PATENT.key,
        "page_id",
        "fetched_at",
        "doc_seq",
        "released_at",
        _changed_fields().alias("changed_fields"),
    )
    return diff_df.filter("changed_fields != ''")
