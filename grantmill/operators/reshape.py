"""Flatten nested documents into relational rows.

Flattened rows include lineage columns, which determine the latest row per key regardless of the order in which
batches are loaded or files are read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from grantmill.operators.dedupe import last_per_key
from grantmill.schemas import (
    FIRST_CHILD_KEYS,
    CHILD_LIST_BY_FIELD,
    LINEAGE_COLUMNS,
    ChildList,
    Table,
    document_schema,
)


def explode_list(
    df: DataFrame, array_col: str, keep: Sequence[str] = (), position: str = "position"
) -> DataFrame:
    """Explode an array of structs into rows with the `keep` columns, the element's 0-based position and its fields.

    A null or empty array produces no rows. A null element produces a row of null fields.
    """
    exploded_df = df.select(*keep, F.posexplode(array_col).alias(position, "_element"))
    return exploded_df.select(*keep, position, "_element.*")


def strip_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Remove `prefix` from the column names that start with it. Raises ValueError if the resulting names collide."""
    names = [name.removeprefix(prefix) for name in df.columns]
    # Spark and most databases resolve column names case-insensitively.
    if duplicates := sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ):
        raise ValueError(
            f"columns collide without the prefix {prefix!r}: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def with_first_child_keys(documents_df: DataFrame) -> DataFrame:
    """Add the keys of the first listed assignee, inventor and class, or null where an array has no first element."""
    return documents_df.withColumns(
        {
            name: F.get(f"{CHILD_LIST_BY_FIELD[field].name}.{field}", 0)
            for name, field in FIRST_CHILD_KEYS.items()
        }
    )


def _contains_array(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_contains_array(field.dataType) for field in data_type)
    if isinstance(data_type, MapType):
        return _contains_array(data_type.keyType) or _contains_array(
            data_type.valueType
        )
    return isinstance(data_type, ArrayType)


def drop_array_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are arrays or contain one at any depth, since a relational table cannot store them."""
    return df.drop(
        *[field.name for field in df.schema if _contains_array(field.dataType)]
    )


def project_fields(fields: Sequence[str]) -> list[Column]:
    """Return document columns pruned to the given leaf fields, in first-seen order. Array structure is preserved."""

    def project(field: StructField) -> Column:
        if not isinstance(field.dataType, ArrayType):
            return F.col(field.name)
        subfields = field.dataType.elementType.names
        if len(subfields) == len(CHILD_LIST_BY_FIELD[subfields[0]].fields):
            return F.col(field.name)
        return F.transform(
            field.name,
            lambda child: F.when(
                child.isNotNull(),
                F.struct(*[child[name].alias(name) for name in subfields]),
            ),
        ).alias(field.name)

    schema = document_schema(fields)
    names = dict.fromkeys(
        CHILD_LIST_BY_FIELD[field].name if field in CHILD_LIST_BY_FIELD else field
        for field in fields
    )
    return [project(schema[name]) for name in names]


def with_lineage(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns followed by all lineage columns, filling missing lineage columns with null."""
    existing_cols = set(df.columns)
    lineage_exprs = [
        name if name in existing_cols else f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in LINEAGE_COLUMNS.items()
    ]
    return df.selectExpr(*table.columns, *lineage_exprs)


def mentions(
    documents_df: DataFrame, child_list: ChildList, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode a child list into rows with the `keep` columns, the position as `item` and the unprefixed fields."""
    return strip_prefix(
        explode_list(documents_df, child_list.name, keep, position="item"),
        child_list.prefix,
    )


def flatten(documents_df: DataFrame, table: Table) -> DataFrame:
    """Flatten documents into rows for `table`. `documents_df` must include `window_end`, `page_id` and `position`.

    The patent table gets one row per document. Child tables are deduplicated within each batch, keeping the last
    occurrence of each batch key. Null is treated as a key value.
    """
    if table.children is None:
        return with_lineage(
            drop_array_columns(with_first_child_keys(documents_df)), table
        )
    children_df = mentions(
        documents_df, table.children, keep=["window_end", "page_id", "position"]
    )
    return with_lineage(
        last_per_key(
            children_df,
            ["window_end", *table.batch_key],
            ["page_id", "position", "item"],
        ),
        table,
    )
