"""Voronoi partitioning for similarity joins under Jaccard distance (Jacox and Samet, "Metric Space Similarity
Joins"; Silva and Reed, "Exploiting MapReduce-based Similarity Joins").

Each text is assigned to the region of its nearest pivot. If it is within the radius of a text assigned to another
pivot, then by the triangle inequality it is at most two radii further from that pivot than from its own. Such texts
form the *window* towards that pivot. A join therefore decomposes into sub-joins, with each matching pair in exactly
one of them: a self-join for each region, and a join between the two windows at each region boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np

from grantmill.llm.arrays import mix
from grantmill.llm.shingles import ShingleSets

# In a region self-join, every text is on both sides.
BOTH, LEFT, RIGHT = 0, 1, 2

_ROUNDING_TOLERANCE = 1e-9
_PIVOTS_IN_TASK = 8
# Within a task, a join is split further only if the sub-joins contain at most this fraction of its pairs.
_MAX_SPLIT_COST_RATIO = 0.75
_TILE_SIZE = 1_024


class Join(NamedTuple):
    """The indices of the texts to join, and the join side of each."""

    members: np.ndarray
    sides: np.ndarray

    @property
    def is_region(self) -> bool:
        """Whether this is a region self-join rather than a join between two windows."""
        return self.sides[0] == BOTH

    def side(self, join_side: int) -> np.ndarray:
        """Return the members on the given side of the join."""
        return self.members[(self.sides == join_side) | (self.sides == BOTH)]

    @property
    def pairs(self) -> int:
        """The number of candidate pairs to compare."""
        n_left = len(self.side(LEFT))
        n_right = len(self.side(RIGHT))
        return n_left * (n_left - 1) // 2 if self.is_region else n_left * n_right


def partition_join(
    join: Join,
    sets: ShingleSets,
    pivots: np.ndarray,
    random_keys: np.ndarray,
    radius: float,
    slack: float = 0.0,
) -> Iterator[tuple[int, Join]]:
    """Partition a join by `pivots`, yielding each sub-join with an id that depends only on its pivot pair.

    With `slack`, a text's random key assigns it to one of the pivots within `slack` of the nearest distance, and the
    windows widen by the same amount. This evenly distributes near-duplicates, which no pivot can separate. A pivot is
    always assigned to its own region, so with three or more pivots every sub-join is smaller than the input.
    """
    intersection, union = sets.take(join.members).overlaps(sets.take(pivots))
    distances = 1 - intersection / union
    excess = distances - distances.min(axis=1, keepdims=True)
    priorities = mix(
        random_keys[join.members, None] ^ mix(random_keys[pivots])
    ) | np.uint64(1)
    regions = np.where(excess <= slack, priorities, 0).argmax(axis=1)
    pivot_rows, pivot_regions = np.nonzero(join.members[:, None] == pivots)
    regions[pivot_rows] = pivot_regions
    in_window = excess <= slack + 2 * radius + _ROUNDING_TOLERANCE

    for partition_id, (left_region, right_region) in enumerate(
        product(range(len(pivots)), repeat=2)
    ):
        if join.is_region and left_region > right_region:
            continue
        in_left = (
            (regions == left_region)
            & in_window[:, right_region]
            & (join.sides != RIGHT)
        )
        in_right = (
            (regions == right_region) & in_window[:, left_region] & (join.sides != LEFT)
        )
        if (in_partition := in_left | in_right).any():
            sides = np.where(
                in_left & in_right, BOTH, np.where(in_left, LEFT, RIGHT)
            ).astype(np.int8)
            yield partition_id, Join(join.members[in_partition], sides[in_partition])


def linked_blocks(
    join: Join, sets: ShingleSets, random_keys: np.ndarray, min_percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run a join within one task, yielding (left members, right members, match matrix). Each match appears once."""
    if not join.pairs:
        return
    left, right = join.side(LEFT), join.side(RIGHT)
    # With at most two texts on a side, comparing directly costs no more than computing pivot distances.
    if min(len(left), len(right)) > 2:
        pivots = join.members[
            np.argsort(random_keys[join.members])[
                : min(_PIVOTS_IN_TASK, len(join.members) // 4 + 2)
            ]
        ]
        subjoins = [
            subjoin
            for _, subjoin in partition_join(
                join, sets, pivots, random_keys, 1 - min_percent / 100
            )
        ]
        if (
            sum(subjoin.pairs for subjoin in subjoins)
            <= _MAX_SPLIT_COST_RATIO * join.pairs
        ):
            for subjoin in subjoins:
                yield from linked_blocks(subjoin, sets, mix(random_keys), min_percent)
            return
    for row_start in range(0, len(left), _TILE_SIZE):
        for col_start in range(
            row_start if join.is_region else 0, len(right), _TILE_SIZE
        ):
            rows = left[row_start : row_start + _TILE_SIZE]
            columns = right[col_start : col_start + _TILE_SIZE]
            intersection, union = sets.take(rows).overlaps(sets.take(columns))
            is_match = 100 * intersection >= min_percent * union
            yield rows, columns, (
                np.triu(is_match, 1)
                if join.is_region and col_start == row_start
                else is_match
            )
