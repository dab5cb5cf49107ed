"""Column expressions over a document's child lists that preserve Parquet nested column pruning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantmill.schemas import ChildList


def first_value(child_list: ChildList, column: str) -> Column:
    """Return `column` from the first element, or null if the list is null or empty."""
    return F.get(child_list.path(column), 0)


def distinct_values(child_list: ChildList, column: str) -> Column:
    """Return the distinct non-null values of `column`, or null if the list is null."""
    return F.array_distinct(F.array_compact(child_list.path(column)))


def select_element_fields(child_list: ChildList, *columns: str) -> Column:
    """Project each element to `columns`, using unprefixed names. A null element becomes a struct of nulls.

    Zipping the leaf fields preserves nested column pruning, which a lambda over the whole array would prevent.
    """
    return F.arrays_zip(
        *[F.col(child_list.path(column)).alias(column) for column in columns]
    )
