"""Exact top-k vector search with pruning based on multi-resolution segment statistics.

When two vectors are split into the same segments, their squared distance is at least the sum over segments of the
segment length times the squared differences of the means and of the standard deviations (Hwang, Han and Ahn, "A Fast
Nearest Neighbor Search Algorithm by Nonlinear Embedding"). Shorter segments give a tighter bound. Since the norms are
known, a lower bound on the distance also gives an upper bound on the inner product.

Queries and candidates are hash-partitioned into blocks, and each task searches one candidate block for one query
block. It prunes candidates that cannot reach a query's current k-th best score, applying the bounds from coarse to
fine, and scores the rest exactly. Each task emits at most k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from grantmill.llm.runtime import ship_library
from grantmill.operators.dedupe import first_per_key, top_per_key
from grantmill.scratch import materialize_and_count

_CANDIDATES_PER_STEP = 1_024
# When more than this fraction of pairs remain, a matrix multiplication is cheaper than gathering individual pairs.
_DENSITY_THRESHOLD = 0.05
_PAIRS_PER_FETCH = 8_192
# Bounds are computed in floating point, so they are relaxed by this fraction of the squared norms.
_ROUNDING_TOLERANCE = 1e-9
# Below this squared norm, every inner product and squared distance fits in a long.
_SAFE_INTEGER_NORM = 2.0**60
_OVERFLOW_MESSAGE = "a score among the best does not fit its type"


def quantised(vector: Column | str, scale: int) -> Column:
    """Quantise each component x to floor(scale * x), or null if it is not finite. Raises on long overflow."""

    def quantise(x: Column) -> Column:
        scaled = x.cast("double") * scale
        floored = F.when((scaled >= -(2.0**63)) & (scaled < 2.0**63), F.floor(scaled))
        return floored.when(
            F.abs(x) < math.inf,
            F.raise_error("a quantised component does not fit a long"),
        )

    return F.transform(vector, quantise)


@dataclass(frozen=True)
class TopKSearch:
    """Finds the top `k` candidates for each query by inner product, or by squared distance if `euclidean` is set.

    `segments` lists the resolutions from coarse to fine. Neither these nor the block sizes affect the result.
    """

    k: int = 10
    euclidean: bool = False
    segments: Sequence[int] = (1, 4, 16, 32)
    queries_per_block: int = 2_048
    candidates_per_block: int = 16_384

    def search(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return `query_id`, 1-based `rank`, `vec_id` and `score`. Both inputs need `vec_id` and `embedding`.

        Ties go to the smaller id. Candidates with the query's own id are excluded, and a query with fewer than `k`
        candidates returns them all. Scores are exact longs for integer vectors and doubles otherwise.

        Rows with a null id, a null vector, or a null or non-finite component are ignored. Raises if a returned score
        would overflow its type. Shorter vectors, including empty ones, are zero-padded. Duplicate candidates are
        ranked separately. Queries are deduplicated by id, keeping the smallest vector.
        """
        if self.k < 1:
            raise ValueError("k is at least 1")
        ship_library(candidates.sparkSession)
        element_types = [
            df.schema["embedding"].dataType.elementType for df in (queries, candidates)
        ]
        score_type = (
            "long"
            if all(isinstance(dtype, IntegralType) for dtype in element_types)
            else "double"
        )
        unique_queries, query_count = materialize_and_count(
            first_per_key(
                _filter_valid_vectors(queries, score_type), ["vec_id"], ["embedding"]
            )
        )
        query_blocks = query_count // self.queries_per_block + 1
        candidate_blocks = candidates.count() // self.candidates_per_block + 1

        def assign_tiles(
            rows: DataFrame,
            block_col: str,
            n_blocks: int,
            replica_col: str,
            n_replicas: int,
        ) -> DataFrame:
            bucketed = rows.withColumn(
                block_col, F.pmod(F.hash("vec_id", "embedding"), n_blocks)
            )
            return bucketed.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )

        left = assign_tiles(
            unique_queries, "row", query_blocks, "column", candidate_blocks
        ).groupBy("row", "column")
        right = assign_tiles(
            _filter_valid_vectors(candidates, score_type),
            "column",
            candidate_blocks,
            "row",
            query_blocks,
        )
        tile_results = left.cogroup(right.groupBy("row", "column")).applyInArrow(
            lambda asking, offered: self._search_tile(asking, offered),
            f"query_id long, vec_id long, gain {score_type}",
        )
        top_k = top_per_key(
            tile_results, ["query_id"], [F.desc("gain"), "vec_id"], self.k, "rank"
        )
        gain = F.coalesce("gain", F.raise_error(_OVERFLOW_MESSAGE))
        return top_k.select(
            "query_id",
            "rank",
            "vec_id",
            (F.abs(gain) if self.euclidean else gain).alias("score"),
        )

    def _search_tile(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return each query's top k candidates in a block by `gain`: the inner product or negated squared distance."""
        query_ids = queries["vec_id"].to_numpy()
        candidate_ids = candidates["vec_id"].to_numpy()
        vectors = _matrix(
            pa.concat_arrays(
                [table["embedding"].combine_chunks() for table in (queries, candidates)]
            )
        )
        query_vectors = vectors[: len(queries)]
        candidate_vectors = vectors[len(queries) :]
        resolutions = [
            n_segments for n_segments in self.segments if n_segments < vectors.shape[1]
        ]
        query_stats = [
            segment_statistics(query_vectors, n_segments) for n_segments in resolutions
        ]
        may_overflow = (
            vectors.dtype.kind == "i"
            and (_squared_norms(vectors) >= _SAFE_INTEGER_NORM).any()
        )
        compute_gains = _arbitrary_precision_gains if may_overflow else _pair_gains
        limits = np.iinfo(np.int64) if vectors.dtype.kind == "i" else np.finfo(float)
        rows = np.empty(0, np.int64)
        ids = candidate_ids[:0]
        gains = vectors[:0, 0]
        thresholds = np.full(len(query_vectors), -np.inf)
        start = 0
        while start < len(candidate_vectors):
            # Start with small batches, because nothing can be pruned until a query has a k-th best score.
            batch = slice(start, start + min(start + 2 * self.k, _CANDIDATES_PER_STEP))
            pair_mask = query_ids[:, None] != candidate_ids[batch]
            min_products = self._products_needed(
                thresholds, query_vectors, candidate_vectors[batch]
            )
            for stats, n_segments in zip(query_stats, resolutions):
                _prune(
                    pair_mask,
                    stats,
                    segment_statistics(candidate_vectors[batch], n_segments),
                    min_products,
                )
            new_rows, columns = np.nonzero(pair_mask)
            exact_gains = compute_gains(
                query_vectors,
                candidate_vectors[batch],
                new_rows,
                columns,
                self.euclidean,
            )
            if not (exact_gains <= limits.max).all():
                raise OverflowError(_OVERFLOW_MESSAGE)
            meets_threshold = exact_gains.astype(float) >= thresholds[new_rows]
            rows = np.append(rows, new_rows[meets_threshold])
            gains = np.append(gains, exact_gains[meets_threshold])
            ids = np.append(ids, candidate_ids[batch][columns[meets_threshold]])
            order = np.lexsort((ids, -gains, rows))
            ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
            kth_best = order[ranks == self.k - 1]
            top_k = order[ranks < self.k]
            thresholds[rows[kth_best]] = gains[kth_best]
            rows = rows[top_k]
            ids = ids[top_k]
            gains = gains[top_k]
            start = batch.stop
        # A gain below its type's range becomes null and ranks last, since other blocks may still fill the top k.
        below_range = gains < (-limits.max if self.euclidean else limits.min)
        nullable_gains = pa.array(
            np.where(below_range, 0, gains).astype(vectors.dtype), mask=below_range
        )
        return pa.table(
            {"query_id": query_ids[rows], "vec_id": ids, "gain": nullable_gains}
        )

    def _products_needed(
        self, to_beat: np.ndarray, asking: np.ndarray, offered: np.ndarray
    ) -> np.ndarray:
        """Return the inner product each pair needs to reach its query's k-th best gain, minus a rounding tolerance."""
        norms = np.add.outer(_squared_norms(asking), _squared_norms(offered))
        return (
            (to_beat[:, None] + norms) / 2 if self.euclidean else to_beat[:, None]
        ) - _ROUNDING_TOLERANCE * norms


def segment_statistics(vectors: np.ndarray, count: int) -> np.ndarray:
    """Return the mean and standard deviation of `count` segments per vector, scaled by sqrt(segment length).

    This embedding preserves norms and never increases the distance between two vectors.
    """
    starts = np.arange(count) * vectors.shape[1] // count
    lengths = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1, dtype=float) / lengths
    sums_of_squares = np.add.reduceat(
        np.square(vectors - np.repeat(means, lengths, axis=1)), starts, axis=1
    )
    return np.hstack([means * np.sqrt(lengths), np.sqrt(sums_of_squares)])


def _prune(
    mask: np.ndarray, asking: np.ndarray, offered: np.ndarray, min_products: np.ndarray
) -> None:
    """Clear `mask` in place for pairs whose inner product upper bound is below `min_products`.

    Pairs whose bound overflowed to NaN are not pruned.
    """
    if np.count_nonzero(mask) > _DENSITY_THRESHOLD * mask.size:
        mask &= ~(asking @ offered.T < min_products)
    else:
        rows, columns = np.nonzero(mask)
        mask[rows, columns] = ~(
            _pair_gains(asking, offered, rows, columns, euclidean=False)
            < min_products[rows, columns]
        )


def _pair_gains(
    asking: np.ndarray,
    offered: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    euclidean: bool,
) -> np.ndarray:
    gains = np.empty(len(rows), asking.dtype)
    for start in range(0, len(rows), _PAIRS_PER_FETCH):
        batch = slice(start, start + _PAIRS_PER_FETCH)
        left = asking[rows[batch]]
        right = offered[columns[batch]]
        gains[batch] = np.einsum(
            "ij,ij->i", *((left - right, right - left) if euclidean else (left, right))
        )
    return gains


def _arbitrary_precision_gains(
    asking: np.ndarray,
    offered: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    euclidean: bool,
) -> np.ndarray:
    """Compute `_pair_gains` as Python integers. Only pairs whose norms could cause overflow take the slow path."""
    left_norms = _squared_norms(asking)[rows]
    right_norms = _squared_norms(offered)[columns]
    unsafe = (
        np.maximum(left_norms, right_norms)
        if euclidean
        else np.sqrt(left_norms * right_norms)
    ) >= _SAFE_INTEGER_NORM
    gains = _pair_gains(asking, offered, rows, columns, euclidean).astype(object)
    gains[unsafe] = _pair_gains(
        asking.astype(object),
        offered.astype(object),
        rows[unsafe],
        columns[unsafe],
        euclidean,
    )
    return gains


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _filter_valid_vectors(rows: DataFrame, number: str) -> DataFrame:
    """Keep rows with a non-null id and a vector whose components are all non-null and finite."""
    typed = rows.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{number}>")
    )
    all_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return typed.filter(F.col("vec_id").isNotNull() & all_finite)
