"""SentencePiece encoding with seeded merge-dropout (Provilkov, Emelianenko and Voita, "BPE-Dropout"), and decoding.

Each text segment has a priority queue of adjacent symbol pairs that can merge into a piece. The highest-scoring
candidate (leftmost on ties) is popped and either merged or dropped, based on a hash of the document key, position and
piece. Segmentation is therefore independent of random state, batching and partitioning, and task retries produce the
same tokens.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StructField,
    StructType,
)

from grantmill.llm.arrays import (
    GOLDEN_GAMMA,
    count_flags_per_list,
    mix,
    sizes_to_offsets,
    concat_ranges,
    slices_by_bytes,
    text_bytes,
)
from grantmill.llm.pieces import Vocabulary
from grantmill.llm.runtime import ship_library, unpack_row_struct

# Symbol sentinels: an out-of-vocabulary character, and a symbol already merged into its left neighbour.
_UNKNOWN, _MERGED = -1, -2
# Sentinels for character pairs that are not a piece: adjacent within a longer piece, or never adjacent in any.
_NO_PIECE, _NEVER_MEET = -1, -2
_NO_CANDIDATE = np.iinfo(np.int32).max
# Segment length buckets for vectorized merging. Longer segments are rare and are merged one at a time.
_WIDTHS = (8, 16, 64)
_SLICE_BYTES = 1 << 18


class PieceCodec:
    """Encodes and decodes arrays of texts with a SentencePiece BPE vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        if len(vocabulary.byte_ids) != 256:
            raise ValueError(
                "only a model with byte fallback can encode every text without loss"
            )
        ids = vocabulary.ids
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        # Character indices start at 1; 0 is reserved for out-of-vocabulary characters.
        char_to_index = {
            piece: index
            for index, piece in enumerate(
                (piece for piece in ids if len(piece) == 1), 1
            )
        }
        self._letters = np.zeros(0x110000, np.int32)
        self._letters[list(map(ord, char_to_index))] = list(char_to_index.values())
        self._letter_ids = np.array([_UNKNOWN, *map(ids.get, char_to_index)], np.int64)
        # Only characters that occur in multi-character pieces get a row and column in the adjacency matrix.
        mergeable_chars = sorted(
            {char for piece in ids if len(piece) > 1 for char in piece}
            & char_to_index.keys()
        )
        char_to_row = {char: row for row, char in enumerate(mergeable_chars, 1)}
        self._letter_rows = np.array(
            [0, *(char_to_row.get(char, 0) for char in char_to_index)]
        )
        self._neighbours = np.full((len(char_to_row) + 1,) * 2, _NEVER_MEET, np.int32)
        token_bytes = [b""] * (vocabulary.size + 1)
        for byte_value, token_id in enumerate(vocabulary.byte_ids):
            token_bytes[token_id] = bytes([byte_value])
        self._merges: dict[int, int] = {}
        for piece, token_id in ids.items():
            token_bytes[token_id] = piece.encode()
            for split in range(1, len(piece)):
                pair = piece[split - 1 : split + 1]
                if pair[0] in char_to_row and pair[1] in char_to_row:
                    self._neighbours[char_to_row[pair[0]], char_to_row[pair[1]]] = (
                        ids.get(pair, _NO_PIECE)
                    )
                if piece[:split] in ids and piece[split:] in ids:
                    self._merges[ids[piece[:split]] << 32 | ids[piece[split:]]] = (
                        token_id
                    )
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._pairs = pd.Index(list(self._merges), np.int64)
        # A failed lookup returns -1, so both arrays end with "no merge" sentinels.
        self._piece_of_pair = np.array([*self._merges.values(), _NO_PIECE], np.int32)
        self._ranks = np.full(vocabulary.size + 2, _NO_CANDIDATE, np.int32)
        self._ranks[list(ids.values())] = np.unique_inverse(
            [-vocabulary.scores[piece] for piece in ids]
        )[1]

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text as token ids, seeding dropout with its 64-bit key."""
        # Append a separator to prevent merges across texts. It produces no token.
        delimited = [f" {text}\0" if text else "\0" for text in texts.to_pylist()]
        lengths = np.array([len(text) for text in delimited], np.int64)
        offsets = sizes_to_offsets(lengths)
        char_indices = self._letters.take(
            np.frombuffer("".join(delimited).encode("utf-32-le"), np.uint32)
        )
        char_indices[offsets[1:] - 1] = 0
        symbols = self._letter_ids.take(char_indices)
        adjacency_rows = self._letter_rows.take(char_indices)
        symbols[offsets[1:] - 1] = _MERGED
        candidates = self._neighbours.take(
            adjacency_rows * len(self._neighbours) + np.roll(adjacency_rows, -1)
        )
        seeds = (
            np.repeat(keys.view(np.uint64), lengths)
            + concat_ranges(0, lengths).view(np.uint64) * GOLDEN_GAMMA
        )
        dropout_threshold = np.uint64(min(int(dropout * 2**64), 2**64 - 1))

        # Split into independent segments between characters that are never adjacent in any piece.
        ends = np.flatnonzero(candidates == _NEVER_MEET) + 1
        sizes = np.diff(ends, prepend=0)
        self._merge_short(
            symbols, candidates, seeds, ends - sizes, sizes, dropout_threshold
        )
        for index in np.flatnonzero(sizes > _WIDTHS[-1]):
            segment = slice(ends[index] - sizes[index], ends[index])
            symbols[segment] = self._merge_long(
                symbols[segment].tolist(), seeds[segment], dropout_threshold
            )
        return self._token_lists(
            symbols.astype(np.int32),
            pa.array(delimited, pa.large_string()),
            texts.is_null(),
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each id list to text. Control, null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        in_range = (ids >= 0) & (ids < len(self._spellings))
        offsets = sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        token_bytes = self._spellings.take(
            np.where(in_range, ids, len(self._spellings) - 1)
        )
        byte_lists = pa.LargeListArray.from_arrays(
            offsets, token_bytes, mask=token_ids.is_null()
        )
        joined = pc.binary_join(
            byte_lists, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        texts = [
            None if data is None else data.decode(errors="replace").removeprefix(" ")
            for data in joined
        ]
        return pa.array(texts, pa.string())

    def _merge_short(
        self,
        symbols: np.ndarray,
        candidates: np.ndarray,
        seeds: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        dropout_threshold: np.uint64,
    ) -> None:
        """Apply merges in place, vectorized across all short segments.

        `candidates` holds the piece that each symbol would form with its right neighbour.
        """
        merge_ranks = np.pad(self._ranks.take(candidates), (0, _WIDTHS[-1]))
        prev_index = np.arange(-1, len(symbols) - 1)
        next_index = np.arange(1, len(symbols) + 1)
        for prev_width, width in pairwise((1, *_WIDTHS)):
            windows = sliding_window_view(merge_ranks, width)
            padding_mask = np.triu(np.full((width + 1, width), _NO_CANDIDATE, np.int32))
            bucket = np.flatnonzero((sizes > prev_width) & (sizes <= width))
            active_starts = starts[bucket]
            active_sizes = sizes[bucket]
            while active_starts.size:
                left = active_starts + (
                    windows[active_starts] | padding_mask.take(active_sizes, axis=0)
                ).argmin(axis=1)
                pending = np.flatnonzero(merge_ranks[left] != _NO_CANDIDATE)
                active_starts = active_starts[pending]
                active_sizes = active_sizes[pending]
                left = left[pending]
                merge_ranks[left] = _NO_CANDIDATE
                left = left[
                    mix(seeds[left] + candidates[left].astype(np.uint64))
                    >= dropout_threshold
                ]
                pieces = candidates[left].astype(np.int64)
                previous = prev_index[left]
                right = next_index[left]
                following = next_index[right]
                symbols[left], symbols[right], merge_ranks[right] = (
                    pieces,
                    _MERGED,
                    _NO_CANDIDATE,
                )
                next_index[left], prev_index[following] = following, left
                pairs = np.concatenate(
                    [
                        symbols[previous] << 32 | pieces,
                        pieces << 32 | symbols[following],
                    ]
                )
                changed = np.concatenate([previous, left])
                candidates[changed] = new_candidates = self._piece_of_pair[
                    self._pairs.get_indexer(pairs)
                ]
                merge_ranks[changed] = self._ranks.take(new_candidates)

    def _merge_long(
        self, symbols: list[int], seeds: np.ndarray, dropout_threshold: np.uint64
    ) -> list[int]:
        """Apply merges to one long segment, using a heap to avoid quadratic time."""
        prev_index = list(range(-1, len(symbols)))
        next_index = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int, int]] = []

        def get_candidate(left: int) -> int | None:
            if left < 0 or next_index[left] == len(symbols):
                return None
            return self._merges.get(symbols[left] << 32 | symbols[next_index[left]])

        def push_candidate(left: int) -> None:
            if (piece := get_candidate(left)) is not None:
                heapq.heappush(heap, (int(self._ranks[piece]), left, piece))

        for position in range(len(symbols)):
            push_candidate(position)
        while heap:
            _, left, piece = heapq.heappop(heap)
            if (
                get_candidate(left) != piece
                or mix(seeds[left : left + 1] + np.uint64(piece))[0] < dropout_threshold
            ):
                continue
            right = next_index[left]
            symbols[left], symbols[right] = piece, _MERGED
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            push_candidate(prev_index[left])
            push_candidate(left)
        return symbols

    def _token_lists(
        self, symbols: np.ndarray, delimited: pa.Array, is_null: pa.Array
    ) -> pa.ListArray:
        """Convert per-character symbols to one token list per text, with byte fallback for unknown characters."""
        data, offsets = text_bytes(delimited)
        is_lead_byte = data & 0xC0 != 0x80
        ids = symbols[np.cumsum(is_lead_byte) - 1]
        is_unknown = ids == _UNKNOWN
        ids[is_unknown] = self._byte_ids[data[is_unknown]]
        is_token = is_unknown | (is_lead_byte & (ids != _MERGED))
        list_offsets = pa.array(
            sizes_to_offsets(count_flags_per_list(is_token, offsets)), pa.int32()
        )
        return pa.ListArray.from_arrays(
            list_offsets, np.compress(is_token, ids), mask=is_null
        )


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = 0.1,
    seed: int = 0,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `lossless` (whether the ids decode back to the text).

    Each candidate merge is skipped with probability `dropout`. At 0 the ids match SentencePiece's, except that a
    literal U+2581 is encoded as bytes so it does not decode to a space. For a given `seed`, rows with the same `keys`
    and text get the same ids. A null key is treated as a regular value.

    All rows are preserved. A null text produces null ids and an empty text an empty list; both have 0 tokens and are
    lossless. Texts are never truncated. Other columns pass through, unless overwritten by one of the three new ones.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")
    ship_library(documents.sparkSession)
    broadcast_codec = documents.sparkSession.sparkContext.broadcast(
        PieceCodec(vocabulary)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = broadcast_codec.value
        for rows in (
            batch[part]
            for batch in batches
            for part in slices_by_bytes(batch["text"], _SLICE_BYTES)
        ):
            token_ids = codec.encode(rows["text"], rows["key"].to_numpy(), dropout)
            lossless = pc.equal(codec.decode(token_ids), rows["text"]).fill_null(True)
            yield pa.record_batch(
                {"row": rows["row"], "token_ids": token_ids, "lossless": lossless}
            )

    rows = documents.select(
        F.struct("*").withField("text", F.lit("")).alias("row"),
        F.make_valid_utf8("text").alias("text"),
        F.xxhash64(F.lit(seed), *keys).alias("key"),
    )
    new_fields = [
        StructField("token_ids", ArrayType(IntegerType())),
        StructField("lossless", BooleanType()),
    ]
    encoded = rows.mapInArrow(
        encode_partition, StructType([rows.schema["row"], *new_fields])
    )
    n_tokens = F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long")
    return unpack_row_struct(
        encoded,
        token_ids=F.col("token_ids"),
        n_tokens=n_tokens,
        lossless=F.col("lossless"),
    ).drop("text")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `text` by decoding `token_ids`, regardless of how the text was segmented.

    A null id list produces a null text. Control ids, null elements and out-of-vocabulary ids are skipped, and invalid
    UTF-8 becomes U+FFFD. All rows and other columns are preserved.
    """
    ship_library(encoded.sparkSession)
    broadcast_codec = encoded.sparkSession.sparkContext.broadcast(
        PieceCodec(vocabulary)
    )

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(token_ids)

    return encoded.withColumn("text", decode("token_ids"))
