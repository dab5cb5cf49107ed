"""Skew-resistant running totals and previous values per key.

A window function sends all rows of a key to one task. This module instead samples boundary rows to range-partition
the data by (key, sort order), so a hot key spans multiple slices. The window is evaluated per slice after a single
shuffle of the rows. A table with one row per boundary carries a key's running state into the next slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from grantmill.functions.values import exact_column
from grantmill.operators import skew
from grantmill.scratch import materialize, materialize_and_count
from grantmill.session import shuffle_partitions

_SAMPLES_PER_SLICE = 20


def with_preceding_stats(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows with the same key, excluding the current row.

    Each entry in `totals` adds the sum of its expression over those rows, or 0 if there are none. Each entry in
    `previous` adds the last non-null value of its expression. Rows are sorted ascending by `order_by`, with ties
    broken arbitrarily. If `keys` is empty, all rows form one sequence.
    """
    totals, previous = totals or {}, previous or {}

    def aggregate_over(window: WindowSpec) -> Column:
        return F.struct(
            *[F.sum(f"_own.{name}").over(window).alias(name) for name in totals],
            *[
                F.last(f"_own.{name}", ignorenulls=True).over(window).alias(name)
                for name in previous
            ],
        )

    row_values = F.struct(
        *[value.alias(name) for name, value in {**totals, **previous}.items()]
    )
    materialized_df, num_rows = materialize_and_count(df)
    sliced_df = materialized_df.withColumns(
        {
            "_own": row_values,
            "_key": F.struct(*keys) if keys else F.lit(0),
            "_slice": F.lit(0),
        }
    )
    partial_cols = ["_local"]
    num_slices = min(
        num_rows // skew.ROWS_PER_SPLIT + 1, 4 * shuffle_partitions(df.sparkSession)
    )
    if num_slices > 1:
        sliced_df = _assign_range_slices(sliced_df, order_by, num_slices, num_rows)
        slice_aggs = F.struct(
            *[F.sum(f"_own.{name}").alias(name) for name in totals],
            *[
                F.max_by(
                    f"_own.{n}", F.when(F.isnotnull(f"_own.{n}"), F.struct(*order_by))
                ).alias(n)
                for n in previous
            ],
        )
        boundary_stats_df = (
            sliced_df.filter("_reaches_border")
            .groupBy("_slice", "_key")
            .agg(slice_aggs.alias("_own"))
        )
        cumulative_stats = aggregate_over(
            Window.partitionBy("_key").orderBy("_slice")
        ).alias("_carried")
        carryover_df = materialize(
            boundary_stats_df.select("*", cumulative_stats).selectExpr(
                "_slice + 1 AS _slice", "_key", "_carried"
            )
        )
        # One row per slice, so the broadcast size is bounded by the number of shuffle partitions.
        sliced_df = sliced_df.join(
            F.broadcast(carryover_df), ["_slice", "_key"], "left"
        )
        partial_cols.append("_carried")

    preceding_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return sliced_df.withColumn("_local", aggregate_over(preceding_window)).select(
        *map(exact_column, df.columns),
        *[
            sum(
                F.coalesce(f"{column}.{name}", F.lit(0)) for column in partial_cols
            ).alias(name)
            for name in totals
        ],
        *[
            F.coalesce(*[f"{column}.{name}" for column in partial_cols]).alias(name)
            for name in previous
        ],
    )


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], index_col: str
) -> DataFrame:
    """Add a consecutive 0-based row index within each key."""
    return with_preceding_stats(df, keys, order_by, totals={index_col: F.lit(1)})


def _assign_range_slices(
    df: DataFrame, order_by: Sequence[str], num_slices: int, num_rows: int
) -> DataFrame:
    """Set `_slice` to the number of boundaries before a row, and `_reaches_border` if the next one has the same key.

    Boundaries are materialized so that all tasks and retries split at the same rows. They affect only load balancing.
    """
    sort_key = F.struct("_key", *order_by)
    sample_df = df.select(sort_key.alias("place")).sample(
        min(1.0, _SAMPLES_PER_SLICE * num_slices / num_rows), seed=0
    )
    split_points = F.filter(
        "sampled", lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0
    )
    boundaries_df = sample_df.agg(
        F.sort_array(F.collect_list("place")).alias("sampled")
    ).select(split_points.alias("borders"))
    steps = F.lit([1 << bit for bit in reversed(range(num_slices.bit_length()))])

    def bisect(boundaries: Column) -> Column:
        return F.aggregate(
            steps,
            F.lit(0),
            lambda offset, step: F.when(
                F.get(boundaries, offset + step - 1) < sort_key, offset + step
            ).otherwise(offset),
            lambda offset: F.struct(
                offset.alias("slice"),
                F.get(boundaries, offset)["_key"].alias("next_key"),
            ),
        )

    # Reference the boundary array only once so that Spark reads it in place instead of copying it into every row.
    sliced_df = df.withColumn("_found", materialize(boundaries_df).scalar())
    sliced_df = sliced_df.withColumn(
        "_found", F.transform(F.array("_found"), bisect)[0]
    )
    return sliced_df.withColumns(
        {
            "_slice": F.col("_found.slice"),
            "_reaches_border": F.expr("_found.next_key = _key"),
        }
    )
