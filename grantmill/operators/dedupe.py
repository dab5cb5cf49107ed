"""Deduplication and top-k selection per key.

Spark plans a rank filter as a window group limit before and after the shuffle, so each task shuffles only its local
top rows per key. A hot key with a third of all rows therefore costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. They must have the same columns, in any order."""
    return reduce(DataFrame.unionByName, dfs)


def top_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    top_k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `top_k` rows per key, with a 1-based rank in `rank_col`. Null is treated as a key value."""
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= top_k)


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, with all its columns. Null is treated as a key value."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest `order_by` values per key. Null is treated as a key value."""
    return first_per_key(df, keys, [F.desc(column) for column in order_by])


def drop_superseded(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on `key`, keeping the latest row. `order_by` must uniquely identify each distinct row.

    Null keys never match, so those rows are all kept. Each is partitioned by its own `order_by` values, which also
    avoids null-key skew and requires only one scan of the input.
    """
    null_key_salt = F.when(F.col(key).isNull(), F.struct(*order_by))
    return last_per_key(df, [key, null_key_salt], order_by)
