"""Salted equi-joins that distribute skewed keys across many tasks.

Adaptive execution splits a skewed join only when both sides come directly from a shuffle, which is not the case
when one side is an aggregate or a deduplicated table. These joins do not depend on the shape of the plan: the rows
of a skewed key are salted, and the matching rows on the other side are replicated for each salt value.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantmill.session import fits_broadcast, shuffle_partitions

ROWS_PER_SPLIT = 10_000
# Limits what is collected to the driver. A key outside the top 1,000 has under 0.1% of the rows and is not salted.
MAX_SKEWED_KEYS = 1_000


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key with too many rows for one task to its number of salt values."""
    counts = rows.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
    top_keys = (
        counts.filter(F.col("count") > ROWS_PER_SPLIT)
        .orderBy(F.desc("count"))
        .take(MAX_SKEWED_KEYS)
    )
    max_salt_count = 4 * shuffle_partitions(rows.sparkSession)
    return {
        key_hash: min(math.ceil(count / ROWS_PER_SPLIT), max_salt_count)
        for key_hash, count in top_keys
    }


def find_skewed_keys_if_large(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Like `find_skewed_keys`, but skip the scan if the whole DataFrame is small enough for one task."""
    return {} if fits_broadcast(rows) else find_skewed_keys(rows, keys)


def _salt_count(keys: Sequence[str], heavy: Mapping[int, int]) -> Column:
    """Return the salt count for a row's key. Map lookups are linear, so non-skewed keys are ruled out first."""
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    hashes = ", ".join(f"{value}L" for value in heavy)
    entries = ", ".join(
        f"{value}L, {salt_count}" for value, salt_count in heavy.items()
    )
    return F.expr(f"if({key_hash} IN ({hashes}), map({entries})[{key_hash}], 1)")


def _add_salt(
    rows: DataFrame, keys: Sequence[str], heavy: Mapping[int, int]
) -> DataFrame:
    """Add the salt column `_piece`, hashed from each row's values so that task retries are deterministic.

    Map and floating-point columns are excluded: maps cannot be hashed, and a sum may round differently on a retry.
    """
    hash_columns = [
        name
        for name, data_type in rows.dtypes
        if name in keys or not re.search("map<|double|float", data_type)
    ]
    return rows.withColumn(
        "_piece", F.pmod(F.hash(*hash_columns), _salt_count(keys, heavy))
    )


def _replicate_per_salt(
    rows: DataFrame, keys: Sequence[str], heavy: Mapping[int, int]
) -> DataFrame:
    """Replicate each row once per salt value (`_piece`) of its key."""
    return rows.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), _salt_count(keys, heavy) - 1))
    )


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    heavy: Mapping[int, int] | DataFrame | None = None,
) -> DataFrame:
    """Return the same rows as `skewed_df.join(other_df, keys, how)`, for an inner, left, semi or anti join.

    Join key types must match on both sides. Detecting skewed keys costs a scan of the key columns of `skewed_df`.
    To avoid it, pass `heavy` as either a cheaper DataFrame with a similar key distribution or the result of
    `find_skewed_keys`. The scan is skipped if either side is small enough to broadcast.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    if not isinstance(heavy, Mapping):
        heavy = (
            {}
            if fits_broadcast(other_df)
            else find_skewed_keys_if_large(skewed_df if heavy is None else heavy, keys)
        )
    if not heavy:
        return skewed_df.join(other_df, list(keys), how)
    return (
        _add_salt(skewed_df, keys, heavy)
        .join(_replicate_per_salt(other_df, keys, heavy), [*keys, "_piece"], how)
        .drop("_piece")
    )


@contextmanager
def repeated_join(
    table: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that runs a salted inner join of a materialized table with its argument, for use in a loop.

    The table is salted, partitioned, sorted and cached once, so each join shuffles only the other side. If an
    executor is lost, its cached partitions are recomputed from the table's files. Results must be written inside
    the `with` block.
    """
    salt_counts = find_skewed_keys_if_large(table, keys)
    join_keys = [*keys, "_piece"] if salt_counts else list(keys)
    num_partitions = min(
        shuffle_partitions(table.sparkSession),
        table.count() // (5 * ROWS_PER_SPLIT) + 1,
    )
    salted_df = _add_salt(table, keys, salt_counts) if salt_counts else table
    cached_df = (
        salted_df.repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        # The planner uses a cache's partitioning and size only after the cache is materialized.
        cached_df.count()
        yield lambda other_df: cached_df.join(
            (
                _replicate_per_salt(other_df, keys, salt_counts)
                if salt_counts
                else other_df
            ),
            join_keys,
        ).drop("_piece")
    finally:
        cached_df.unpersist()
