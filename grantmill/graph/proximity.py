"""Grid-based single-linkage clustering that avoids all-pairs comparisons in dense areas.

Space is divided into cubic cells small enough that all points in a cell are within the distance threshold. Two
nearby cells are connected if any pair of their points is within it. Usually their bounding boxes rule this out, or
their representative points confirm it. Unresolved cell pairs are compared point by point if sparse, or subdivided
into octants and checked again if dense.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantmill.functions.geo import EARTH_RADIUS_KM, great_circle_km
from grantmill.graph.components import connected_components
from grantmill.operators.dedupe import union_all
from grantmill.operators.skew import salted_join
from grantmill.scratch import materialize, materialize_and_count

_AXES = ("x", "y", "z")
# Points in range are at most two cells apart on each axis. Using half of the offsets visits each cell pair once.
_NEIGHBOUR_OFFSETS = [
    offset for offset in itertools.product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]
_OCTANT_OFFSETS = list(itertools.product((0, 1), repeat=3))


def _per_axis(template: str) -> Column:
    """Build an (`x`, `y`, `z`) struct by substituting each axis name for ``{axis}`` in the SQL `template`."""
    return F.expr(
        f"struct({', '.join(f'{template.format(axis=axis)} AS {axis}' for axis in _AXES)})"
    )


def _explode_cube_offsets(
    df: DataFrame, output_col: str, origin: str, offsets: list[tuple[int, ...]]
) -> DataFrame:
    """Explode to one row per offset, setting `output_col` to the cell expression `origin` plus that offset."""
    offsets_sql = ", ".join(
        f"struct({x} AS x, {y} AS y, {z} AS z)" for x, y, z in offsets
    )
    exploded = df.withColumn("step", F.expr(f"explode(array({offsets_sql}))"))
    return exploded.withColumn(
        output_col, _per_axis(f"{origin}.{{axis}} + step.{{axis}}")
    ).drop("step")


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    """Append a suffix to every column name to disambiguate the sides of a self-join."""
    return df.toDF(*[f"{name}_{suffix}" for name in df.columns])


def _build_grid(points: DataFrame, cell_size: float) -> tuple[DataFrame, DataFrame]:
    """Return the points with their cell (`cube`), and each cell's count, bounding box and representative `witness`."""
    binned = points.withColumn(
        "cube", _per_axis(f"floor(at.{{axis}} / double({cell_size!r}))")
    )
    cells = binned.groupBy("cube").agg(
        F.count("*").alias("places"),
        _per_axis("min(at.{axis})").alias("low"),
        _per_axis("max(at.{axis})").alias("high"),
        F.min(F.struct("node", "at")).alias("witness"),
    )
    return binned, materialize(cells)


def cluster_by_distance(
    points: DataFrame, km: float, max_comparisons: int = 10_000
) -> DataFrame:
    """Transitively cluster points within `km` of each other, returning `node`, `group` and `size`.

    Each point has a unique `node` and a unit vector `at`. `max_comparisons` only controls when a cell pair is
    subdivided rather than compared point by point; the result is always exact.
    """
    cell_size = 0.99 * 2 * math.sin(km / EARTH_RADIUS_KM / 2) / math.sqrt(3)
    points = materialize(points)
    binned, cells = _build_grid(points, cell_size)
    edges = [
        salted_join(binned, cells, ["cube"]).selectExpr(
            "node", "witness.node AS neighbour"
        )
    ]

    # `pair` identifies the two original cells across subdivisions. One edge is enough to connect them.
    cell_pairs = _explode_cube_offsets(
        cells.selectExpr("cube AS cube_a"), "cube_b", "cube_a", _NEIGHBOUR_OFFSETS
    )
    cell_pairs = cell_pairs.withColumn("pair", F.struct("cube_a", "cube_b"))
    bbox_gap = _per_axis(
        "greatest(0D, low_a.{axis} - high_b.{axis}, low_b.{axis} - high_a.{axis})"
    )
    bbox_in_range = great_circle_km(bbox_gap, _per_axis("0D")) <= km
    is_confirmed = great_circle_km(F.col("witness_a.at"), F.col("witness_b.at")) <= km
    is_dense = F.col("places_a") > max_comparisons / F.col("places_b")
    while True:
        with_stats = cell_pairs.join(_suffix_columns(cells, "a"), "cube_a").join(
            _suffix_columns(cells, "b"), "cube_b"
        )
        candidates, num_unresolved = materialize_and_count(
            with_stats.filter(bbox_in_range), ~is_confirmed & is_dense
        )

        point_pairs = candidates.filter(~is_confirmed & ~is_dense).select(
            "pair", "cube_a", "cube_b"
        )
        for suffix in "ab":
            point_pairs = salted_join(
                _suffix_columns(binned, suffix), point_pairs, [f"cube_{suffix}"]
            )
        matches = union_all(
            [
                candidates.filter(is_confirmed).selectExpr(
                    "pair", "witness_a.node AS node_a", "witness_b.node AS node_b"
                ),
                point_pairs.filter(
                    great_circle_km(F.col("at_a"), F.col("at_b")) <= km
                ).select("pair", "node_a", "node_b"),
            ]
        )
        resolved = materialize(matches.dropDuplicates(["pair"]))
        edges.append(resolved.selectExpr("node_a AS node", "node_b AS neighbour"))
        if not num_unresolved:
            return connected_components(union_all(edges))

        cell_size /= 2
        binned, cells = _build_grid(points, cell_size)
        cell_pairs = (
            candidates.filter(is_dense)
            .join(resolved, "pair", "left_anti")
            .select("pair", "cube_a", "cube_b")
        )
        for cell_col in ("cube_a", "cube_b"):
            cell_pairs = _explode_cube_offsets(
                cell_pairs, cell_col, f"2 * {cell_col}", _OCTANT_OFFSETS
            )
