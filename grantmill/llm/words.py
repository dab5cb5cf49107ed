"""Tokenize text on ASCII whitespace and compute 64-bit hashes of words and word n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from grantmill.llm.arrays import (
    GOLDEN_GAMMA,
    mix,
    sizes_to_offsets,
    concat_ranges,
    text_bytes,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """The concatenated word hashes of a batch of texts, with each text's offset into them."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words and hash them. A null text has no words."""
        data, offsets = text_bytes(texts, after=b" " * 8)
        boundaries = np.flatnonzero(np.diff(is_white_space(data), prepend=True))
        starts = boundaries[::2].copy()
        return cls(
            _hash_spans(data, starts, boundaries[1::2] - starts),
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash and first word index of each n-gram within a text, and the n-gram count per text."""
        counts = np.maximum(self.counts - ngram_size + 1, 0)
        starts = concat_ranges(self.offsets[:-1], counts)
        rolling = np.zeros(max(len(self.hashes) - ngram_size + 1, 0), np.uint64)
        for shift in range(ngram_size):
            rolling *= GOLDEN_GAMMA
            rolling += self.hashes[shift : shift + len(rolling)]
        return mix(rolling[starts]), starts, counts

    def whole(self, text_index: int) -> np.ndarray:
        """Return a single hash of all the words in a text, as a one-element array."""
        word_hashes = self.hashes[
            self.offsets[text_index] : self.offsets[text_index + 1]
        ]
        return Words(word_hashes, np.array([0, len(word_hashes)])).windows(
            len(word_hashes)
        )[0]


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans of bytes, eight bytes at a time. At least eight bytes must follow the last span."""
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix(
            mix(uint64_view[offsets] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64)
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    extra_hashes = hash_chunks(
        starts[span_indices] + chunk_offsets, lengths[span_indices] - chunk_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        extra_hashes, sizes_to_offsets(extra_chunk_counts)[:-1]
    )
    return hashes
