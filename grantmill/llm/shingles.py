"""Build sets of hashed word shingles from texts and compute their pairwise intersection sizes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from grantmill.llm.arrays import (
    batches_by_weight,
    count_flags_per_list,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    slices_by_bytes,
)
from grantmill.llm.words import Words

# Enumerating one pair costs roughly this many multiplications in a matrix product.
_PRODUCTS_PER_PAIR = 256
_CELLS_PER_STEP = 2_000_000


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets stored as a flat `members` array with per-set `sizes`."""

    members: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build the set of distinct `width`-word shingles for each text, after ASCII lowercasing.

        A text with fewer than `width` words yields one shingle. Null texts and texts without words yield none.
        """
        members, sizes = zip(
            *[
                _distinct_shingles(texts[row_slice], width)
                for row_slice in slices_by_bytes(texts)
            ]
        )
        return cls(np.concatenate(members), np.concatenate(sizes))

    def __len__(self) -> int:
        return len(self.sizes)

    def take(self, indices: np.ndarray) -> ShingleSets:
        """Return the sets at the given indices."""
        sizes = self.sizes[indices]
        return ShingleSets(
            self.members[concat_ranges(sizes_to_offsets(self.sizes)[indices], sizes)],
            sizes,
        )

    def overlaps(self, other: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes between these sets and those in `other`."""
        other_codes, uniques = pd.factorize(
            other.members, size_hint=int(other.sizes.max(initial=1))
        )
        codes = pd.Index(uniques).get_indexer(self.members)
        rows = sizes_to_parent_indices(self.sizes)[codes >= 0]
        columns = sizes_to_parent_indices(other.sizes)
        codes = codes[codes >= 0]
        pair_counts = np.bincount(codes, minlength=len(uniques)) * np.bincount(
            other_codes, minlength=len(uniques)
        )
        shared = np.zeros((len(self), len(other)), np.int64)
        is_frequent = pair_counts * _PRODUCTS_PER_PAIR > shared.size
        for add_counts, mask in (
            (_add_by_product, is_frequent),
            (_add_by_inverted_index, ~is_frequent & (pair_counts > 0)),
        ):
            if mask.any():
                dense_codes = np.cumsum(mask) - 1
                row_mask = mask[codes]
                column_mask = mask[other_codes]
                add_counts(
                    shared,
                    rows[row_mask],
                    dense_codes[codes[row_mask]],
                    columns[column_mask],
                    dense_codes[other_codes[column_mask]],
                )
        return shared, self.sizes[:, None] + other.sizes - shared


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    hashes, _, counts = words.windows(width)
    short_indices = np.flatnonzero((counts == 0) & (words.counts > 0))
    if short_indices.size:
        hashes = np.insert(
            hashes,
            sizes_to_offsets(counts)[short_indices],
            np.concatenate([words.whole(index) for index in short_indices]),
        )
        counts[short_indices] = 1
    offsets = sizes_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], count_flags_per_list(is_first[:-1], offsets)


def _add_by_product(
    shared: np.ndarray,
    rows: np.ndarray,
    row_codes: np.ndarray,
    columns: np.ndarray,
    column_codes: np.ndarray,
) -> None:
    """Add the intersection counts of frequent shingles to `shared` by multiplying two incidence matrices."""
    num_codes = row_codes.max() + 1
    batch_size = min(num_codes, _CELLS_PER_STEP // max(shared.shape) + 1)
    for start in range(0, num_codes, batch_size):
        matrices = [np.zeros((size, batch_size), np.float32) for size in shared.shape]
        for matrix, set_indices, codes in zip(
            matrices, (rows, columns), (row_codes, column_codes)
        ):
            in_batch = (codes >= start) & (codes < start + batch_size)
            matrix[set_indices[in_batch], codes[in_batch] - start] = 1
        shared += (matrices[0] @ matrices[1].T).astype(np.int64)


def _add_by_inverted_index(
    shared: np.ndarray,
    rows: np.ndarray,
    row_codes: np.ndarray,
    columns: np.ndarray,
    column_codes: np.ndarray,
) -> None:
    """Add the intersection counts of rare shingles to `shared` using an inverted index."""
    lengths = np.bincount(column_codes)
    postings = columns[np.argsort(column_codes)]
    offsets = sizes_to_offsets(lengths)
    for batch in batches_by_weight(lengths[row_codes], _CELLS_PER_STEP):
        codes = row_codes[batch]
        flat_indices = (
            np.repeat(rows[batch] * shared.shape[1], lengths[codes])
            + postings[concat_ranges(offsets[codes], lengths[codes])]
        )
        np.add.at(shared.reshape(-1), flat_indices, 1)
