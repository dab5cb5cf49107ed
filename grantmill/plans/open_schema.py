"""Loads with schema evolution: columns are inferred from the batch, so new fields need no code changes.

Each batch is parsed once into names and values. Only the distinct field names are collected to build the columns.
"""

from __future__ import annotations

import json
import logging
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType, VariantType

from grantmill.functions.values import exact_column
from grantmill.operators.dedupe import last_per_key
from grantmill.schemas import CHILD_LISTS, LINEAGE_COLUMNS, PATENT_FIELDS
from grantmill.scratch import materialize, materialize_and_count, short_lived_tables
from grantmill.session import unless_set
from grantmill.sources.database import Database
from grantmill.sources.landing import Landing
from grantmill.sources.replies import JSON_READ_OPTIONS
from grantmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# More fields than this means that data values are being used as keys, so the whole batch is rejected.
MAX_COLUMNS = 10_000
# The column of an evolving table that holds each row's `window_end`, `page_id` and `position`.
ROW_LINEAGE = "_origin"

_JSON_OBJECT_TYPE = MapType(StringType(), VariantType())


class Field(NamedTuple):
    """A column of an evolving table: its JSON key path and the first batch that had a value for it."""

    path: tuple[str, ...]
    added_in: date | None = None

    @property
    def column(self) -> str:
        return "_".join(self.path)


def _collect_distinct_fields(rows: DataFrame, names: Column) -> list:
    """Collect the sorted distinct elements of the array column `names` across all rows."""
    distinct_names = rows.select(F.explode(names)).distinct().take(MAX_COLUMNS + 1)
    if len(distinct_names) > MAX_COLUMNS:
        raise ValueError(f"the batch has more than {MAX_COLUMNS} different fields")
    return sorted(name for (name,) in distinct_names)


def _require_unique_columns(columns: Iterable[str]) -> None:
    """Raise ValueError on duplicate column names, ignoring case as Spark and most databases do."""
    if duplicates := sorted(
        name for name, count in Counter(map(str.lower, columns)).items() if count > 1
    ):
        raise ValueError(
            f"different fields collide in the column {', '.join(duplicates)}"
        )


def load_child_list(
    landing: Landing,
    list_name: str,
    prefix: str,
    keys: Sequence[str],
    target: Warehouse | Database,
    table_name: str,
    window_end: date | None = None,
) -> None:
    """Append the elements of any child list from one or all landed batches, keeping the last per batch and `keys`.

    Each element field becomes a string column, named without `prefix`, and new fields in later batches add columns.
    `keys` is a subset of these columns; null is treated as a regular key value. A batch without the list adds
    no rows. Raises ValueError without writing anything if two fields map to the same column.
    """
    if not re.fullmatch(r"[A-Za-z_]\w*", list_name, re.ASCII) or not keys:
        raise ValueError("give the plain name of a list, and at least one key")
    declared_fields = [
        field
        for child_list in CHILD_LISTS
        if child_list.name == list_name
        for field in child_list.fields
    ]
    with short_lived_tables(landing.spark):
        elements = materialize(_read_list_elements(landing, list_name, window_end))
        fields = list(
            dict.fromkeys(
                [
                    *declared_fields,
                    *_collect_distinct_fields(elements, F.map_keys("element")),
                ]
            )
        )
        columns = [field.removeprefix(prefix) for field in fields]
        missing_keys = [key for key in keys if key not in columns]
        if missing_keys and declared_fields:
            raise ValueError(
                f"the list {list_name} has no column {', '.join(missing_keys)}"
            )
        if missing_keys and fields:
            logger.warning(
                "no element of %s has the key %s", list_name, ", ".join(missing_keys)
            )
        _require_unique_columns(
            [
                *columns,
                *missing_keys,
                *(LINEAGE_COLUMNS if isinstance(target, Database) else ["window_end"]),
            ]
        )

        field_by_column = dict(zip(columns, fields)) | {
            key: prefix + key for key in missing_keys
        }
        values = {
            column: F.col("element")[field] for column, field in field_by_column.items()
        }
        deduplicated = last_per_key(
            elements,
            ["window_end", *(values[key] for key in keys)],
            ["page_id", "position", "item"],
        )
        rows = deduplicated.select(
            "window_end", *[value.alias(column) for column, value in values.items()]
        )
        target.append(table_name, rows, widen=True)


def _read_list_elements(
    landing: Landing, list_name: str, window_end: date | None
) -> DataFrame:
    """Explode a list into one row per element, with its lineage columns and its fields in the `element` map."""
    schema = StructType().add(list_name, ArrayType(MapType(StringType(), StringType())))
    documents = _read_documents(landing, schema, window_end)
    return documents.select(
        "*", F.posexplode(F.col("document")[list_name]).alias("item", "element")
    ).drop("document")


def _read_documents(
    landing: Landing, schema: StructType | MapType, window_end: date | None
) -> DataFrame:
    pages = landing.pages_in([landing.folder(window_end)], schema)
    return pages.select(
        "window_end", "page_id", F.posexplode("patents").alias("position", "document")
    )


def table_fields(warehouse: Warehouse, name: str) -> list[Field]:
    """Return an evolving table's fields in the order they were added, starting with the declared patent fields."""
    added_fields = json.loads(warehouse.mark(f"fields {name}") or "[]")
    declared_fields = [Field((field,)) for field in PATENT_FIELDS]
    return declared_fields + [
        Field(tuple(path), date.fromisoformat(day)) for path, day in added_fields
    ]


def append_evolving(
    landing: Landing, window_end: date, warehouse: Warehouse, name: str
) -> list[Field]:
    """Append one row per document in a batch, evolving the table schema as needed, and return the new fields.

    Every string, number and boolean outside an array is a field, at any depth, and is stored as the source wrote it.
    Existing files are not rewritten; their rows read as null in the new columns. A reloaded batch replaces its
    previous rows. Raises ValueError without changing anything if two fields map to the same column.
    """
    landing.require_complete(window_end)
    existing_fields = table_fields(warehouse, name)
    existing_paths = {field.path for field in existing_fields}
    with short_lived_tables(landing.spark):
        documents = _flatten_documents(landing, window_end)
        paths = map(tuple, _collect_distinct_fields(documents, F.col("fields.path")))
        added_fields = [
            Field(path, window_end) for path in paths if path not in existing_paths
        ]
        fields = existing_fields + added_fields
        _require_unique_columns([ROW_LINEAGE, *(field.column for field in fields)])
        staged_part = warehouse.stage(name, _fields_to_columns(documents, fields))

    batch_marker = f"batch {name} {window_end}"
    retained_parts = [
        part
        for part in warehouse.parts(name)
        if part.folder != warehouse.mark(batch_marker)
    ]
    if retained_parts and warehouse.mark(f"fields {name}") is None:
        raise ValueError(
            f"table {name} has a declared schema; choose another name for the evolving table"
        )
    marks = {
        batch_marker: staged_part.folder,
        f"fields {name}": json.dumps(fields[len(PATENT_FIELDS) :], default=str),
    }
    warehouse.publish({name: [*retained_parts, staged_part]}, marks)
    return added_fields


def _extract_members(members: Column, parent_path: Column) -> Column:
    """Return the `path`, `value` and `nested` flag of each non-null, non-array member of a JSON object."""

    def can_cast(member: Column, data_type: str) -> Column:
        return F.try_variant_get(member["value"], "$", data_type).isNotNull()

    def to_field_struct(member: Column) -> Column:
        return F.struct(
            F.array_append(parent_path, member["key"]).alias("path"),
            member["value"].cast("string").alias("value"),
            can_cast(member, _JSON_OBJECT_TYPE.simpleString()).alias("nested"),
        )

    non_array_members = F.filter(
        F.map_entries(members), lambda member: ~can_cast(member, "array<variant>")
    )
    return F.filter(
        F.transform(non_array_members, to_field_struct),
        lambda field: field["value"].isNotNull(),
    )


def _expand_nested_field(field: Column) -> Column:
    """Return an array of the field's members if it is nested, otherwise an array of just the field."""
    members = _extract_members(
        F.from_json(field["value"], _JSON_OBJECT_TYPE, JSON_READ_OPTIONS), field["path"]
    )
    return F.when(field["nested"], members).otherwise(F.array(field))


def _flatten_documents(landing: Landing, window_end: date) -> DataFrame:
    """Materialize each document's lineage and flattened `fields`. Each extra nesting level takes another pass."""
    documents = (
        _read_documents(landing, _JSON_OBJECT_TYPE, window_end)
        .filter(F.col("document").isNotNull())
        .select(
            F.struct("window_end", "page_id", "position").alias(ROW_LINEAGE),
            _extract_members(F.col("document"), F.array().cast("array<string>")).alias(
                "fields"
            ),
        )
    )
    with unless_set(landing.spark, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        while True:
            expanded = documents.withColumn(
                "fields", F.flatten(F.transform("fields", _expand_nested_field))
            )
            documents, nested_count = materialize_and_count(
                expanded, F.array_contains("fields.nested", True)
            )
            if not nested_count:
                return documents


def _fields_to_columns(documents: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select the lineage column and one column per field, keeping the last value of any duplicate JSON key."""
    names = F.transform("fields.path", lambda path: F.array_join(path, "_"))
    field_arrays = documents.select(
        ROW_LINEAGE,
        F.reverse(names).alias("names"),
        F.reverse("fields.value").alias("values"),
    )
    indices = {
        field.column: F.array_position("names", field.column).cast("int") - 1
        for field in fields
    }
    return field_arrays.select(
        ROW_LINEAGE,
        *[F.get("values", index).alias(column) for column, index in indices.items()],
    )


def get_non_null_cells(warehouse: Warehouse, name: str) -> DataFrame:
    """Unpivot an evolving table to one row per non-null cell, with the batch that added its column."""
    cells = [
        F.struct(
            F.lit(field.column).alias("column_name"),
            exact_column(field.column).alias("value"),
            F.lit(field.added_in).cast("date").alias("added_in"),
        )
        for field in table_fields(warehouse, name)
    ]
    rows = warehouse.read(name).select(
        f"{ROW_LINEAGE}.page_id", f"{ROW_LINEAGE}.position", F.inline(F.array(*cells))
    )
    return rows.filter(F.col("value").isNotNull())
