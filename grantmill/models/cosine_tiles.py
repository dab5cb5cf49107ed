"""Executor-side routines for `cosine_search`: compute suffix norm bounds and score tiles.

Each document has `words` (IDs assigned from common to rare, sorted in descending order with duplicates kept) and the
`norm` of its TF-IDF vector. The weights themselves are recomputed where they are used.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Round similarities to this many decimals so that summation order does not affect tie-breaking.
DECIMALS = 12
ROUNDING_TOLERANCE = 1e-9
_SINGLE_PRECISION_TOLERANCE = 1e-3
# Limit each matrix in a tile to a few dozen megabytes, regardless of document length.
_VISITORS_PER_PRODUCT = 500
_HOSTS_PER_PRODUCT = 1_000
_WORDS_PER_PRODUCT = 2_000
_FOLDS_PER_WORD, _MOST_FOLDS = 4, 512
_FIXED_POINT = 2.0**62


@dataclass(frozen=True)
class IdfWeights:
    """Run-length encoded IDF weights: `values[i]` applies to word IDs from `firsts[i]` up to the next run's start."""

    firsts: np.ndarray
    values: np.ndarray


class _SparseVectors:
    """CSR-style TF-IDF vectors: each row's distinct `words` from common to rare, with their `counts` and `weights`."""

    def __init__(self, docs: pa.Table | pa.RecordBatch, rarities: IdfWeights) -> None:
        rows = pc.list_parent_indices(docs["words"]).to_numpy()
        words = pc.list_flatten(docs["words"]).to_numpy()
        self.keys, self.counts = np.unique(
            rows.astype(np.int64) << 32 | words, return_counts=True
        )
        self.rows, self.words = self.keys >> 32, self.keys & 0xFFFFFFFF
        idf = rarities.values[np.searchsorted(rarities.firsts, self.words, "right") - 1]
        self.weights = self.counts * idf / docs["norm"].to_numpy()[self.rows]
        self.sizes = np.bincount(self.rows, minlength=len(docs))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def running(self, values: np.ndarray) -> np.ndarray:
        """Return per-row cumulative sums of unsigned integers. Overflow wraps, so other rows cancel out exactly."""
        totals = np.cumsum(values)
        return totals - (totals - values)[self.starts[self.rows]]

    def folded(self) -> np.ndarray:
        """Bucket each row's words and return the bucket L2 norms, whose dot products upper-bound the exact ones."""
        num_buckets = min(
            _FOLDS_PER_WORD * len(self.keys) // len(self.sizes) + 1, _MOST_FOLDS
        )
        squares = np.zeros(len(self.sizes) * num_buckets, np.float32)
        np.add.at(
            squares,
            self.rows * num_buckets + self.words % num_buckets,
            (self.weights**2).astype(np.float32),
        )
        return np.sqrt(squares, out=squares).reshape(-1, num_buckets)

    def products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the dot product of each row pair, using sparse lookups for a few pairs and dense matrices for many."""
        if self.sizes[left].sum() <= _HOSTS_PER_PRODUCT * _VISITORS_PER_PRODUCT:
            pairs, entries = self._entries(left)
            lookup_keys = right[pairs] << 32 | self.words[entries]
            positions = np.searchsorted(self.keys, lookup_keys, "right") - 1
            return np.bincount(
                pairs,
                self.weights[entries]
                * self.weights[positions]
                * (self.keys[positions] == lookup_keys),
            )
        (rows, left), (columns, right) = pd.factorize(left), pd.factorize(right)
        shared_words = np.intersect1d(
            *[self.words[self._entries(side)[1]] for side in (left, right)]
        )
        chunks = np.array_split(
            shared_words, len(shared_words) // _WORDS_PER_PRODUCT + 1
        )
        return sum(
            self._matrix(left, chunk) @ self._matrix(right, chunk).T for chunk in chunks
        )[rows, columns]

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.sizes[rows]
        parent_indices = np.repeat(np.arange(len(rows)), sizes)
        return parent_indices, (self.starts[rows] - np.cumsum(sizes) + sizes)[
            parent_indices
        ] + np.arange(len(parent_indices))

    def _matrix(self, rows: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
        parent_indices, entries = self._entries(rows)
        in_vocab = np.isin(self.words[entries], vocabulary)
        matrix = np.zeros((len(rows), len(vocabulary)))
        matrix[
            parent_indices[in_vocab],
            np.searchsorted(vocabulary, self.words[entries[in_vocab]]),
        ] = self.weights[entries[in_vocab]]
        return matrix


def compute_suffix_bounds(
    patents: pa.RecordBatch, rarities: IdfWeights, threshold: float
) -> pa.RecordBatch:
    """Return one row per patent and `word` whose suffix norm (`reach`) meets `threshold`.

    `rest` is a hash of the suffix: the words from that one onwards and their relative weights.
    """
    vectors = _SparseVectors(patents, rarities)
    suffix_norms = np.sqrt(
        vectors.running((vectors.weights**2 * _FIXED_POINT).astype(np.uint64))
        / _FIXED_POINT
    )
    proportions = vectors.counts / vectors.counts[vectors.starts[vectors.rows]]
    suffix_hashes = vectors.running(
        pd.util.hash_array(
            pd.util.hash_array(proportions) ^ vectors.words.view(np.uint64)
        )
    )
    meets_threshold = suffix_norms >= threshold - ROUNDING_TOLERANCE
    return pa.record_batch(
        {
            **{
                name: patents[name].take(vectors.rows[meets_threshold])
                for name in ("patent_number", "grant_date")
            },
            "word": vectors.words[meets_threshold].astype(np.int32),
            "reach": suffix_norms[meets_threshold],
            "rest": suffix_hashes[meets_threshold].view(np.int64),
        }
    )


def tile_matches(tile: pa.Table, rarities: IdfWeights, count: int) -> pa.Table:
    """Return the top earlier matches for each query (non-null `to_beat`) among the candidates (`host` is true)."""
    tile = tile.sort_by("patent_number")
    vectors = _SparseVectors(tile, rarities)
    days = tile["day"].to_numpy()
    bucket_norms = vectors.folded()
    suffix_norms = np.sqrt(np.bincount(vectors.rows, vectors.weights**2))
    thresholds = tile["to_beat"].fill_null(np.inf).to_numpy().copy()
    chunks_by_norm = _sorted_chunks(
        np.flatnonzero(tile["host"].to_numpy()), -suffix_norms, _HOSTS_PER_PRODUCT
    )
    candidate_chunks = [
        (suffix_norms[candidates[0]], candidates[np.argsort(days[candidates])])
        for candidates in chunks_by_norm
    ]

    empty = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    results = [empty]
    for queries in _sorted_chunks(
        np.flatnonzero(np.isfinite(thresholds)), days, _VISITORS_PER_PRODUCT
    ):
        top_pairs = empty
        for max_norm, chunk in candidate_chunks:
            active = queries[
                suffix_norms[queries] * max_norm
                >= thresholds[queries] - ROUNDING_TOLERANCE
            ]
            if not len(active):
                break
            candidates = chunk[: np.searchsorted(days[chunk], days[active[-1]])]
            cutoffs = (thresholds[active, None] - _SINGLE_PRECISION_TOLERANCE).astype(
                np.float32
            )
            flat_indices = np.flatnonzero(
                bucket_norms[active] @ bucket_norms[candidates].T >= cutoffs
            )
            query_rows, candidate_rows = (
                active[flat_indices // len(candidates)],
                candidates[flat_indices % len(candidates)],
            )
            if (is_earlier := days[candidate_rows] < days[query_rows]).any():
                query_rows, candidate_rows = (
                    query_rows[is_earlier],
                    candidate_rows[is_earlier],
                )
                cosines = np.minimum(
                    vectors.products(query_rows, candidate_rows).round(DECIMALS), 1.0
                )
                is_match = cosines >= thresholds[query_rows]
                merged = (
                    np.concatenate([old, new[is_match]])
                    for old, new in zip(
                        top_pairs, (query_rows, candidate_rows, cosines)
                    )
                )
                *top_pairs, is_kth = _top_k_pairs(*merged, count)
                thresholds[top_pairs[0][is_kth]] = top_pairs[2][is_kth]
        results.append(top_pairs)
    query_rows, candidate_rows, cosines = map(np.concatenate, zip(*results))
    patent_numbers = tile["patent_number"]
    return pa.table(
        {
            "patent_number": patent_numbers.take(query_rows),
            "prior_number": patent_numbers.take(candidate_rows),
            "similarity": cosines,
        }
    )


def _sorted_chunks(
    rows: np.ndarray, sort_keys: np.ndarray, size: int
) -> list[np.ndarray]:
    """Sort rows by ascending `sort_keys` and split them into chunks of at most `size`."""
    rows = rows[np.argsort(sort_keys[rows])]
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def _top_k_pairs(
    query_rows: np.ndarray, candidate_rows: np.ndarray, cosines: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Return the top `count` pairs per query and a mask of those ranked `count`-th. Ties go to the lower row index."""
    order = np.lexsort((candidate_rows, -cosines, query_rows))
    ranks = np.arange(len(order)) - np.searchsorted(
        query_rows[order], query_rows[order]
    )
    order = order[ranks < count]
    ranks = ranks[ranks < count]
    return query_rows[order], candidate_rows[order], cosines[order], ranks == count - 1
