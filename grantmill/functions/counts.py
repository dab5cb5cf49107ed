"""Statistics over pre-aggregated value counts, where even a frequent value takes only one row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate expression for the mode: the non-null value with the highest count, smallest on ties."""
    return F.min(
        F.when(
            F.col(value_col).isNotNull(),
            F.struct((-F.col(count_col)).alias("rarity"), value_col),
        )
    )[value_col]
