"""Token counting under a unigram model, using dynamic programming memoized in a trie.

The best segmentation of a prefix is independent of the text that follows it. Each task therefore inserts the distinct
pre-tokens of its texts into a trie and computes each node's forward score and token count once, on creation. A text's
token count is the sum of the terminal counts of its pre-tokens. No shuffle is required.
"""

from __future__ import annotations

import math
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from grantmill.llm.arrays import sizes_to_offsets, slices_by_bytes, text_bytes
from grantmill.llm.pieces import Vocabulary
from grantmill.llm.runtime import text_udf

# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


class UnigramModel:
    """Log-probabilities of the pieces in a vocabulary.

    Unigram model files store these directly. BPE models store only ranks, which are converted using Zipf's law.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.scores = vocabulary.scores
        if all(score == round(score) for score in self.scores.values()):
            ranked = sorted(
                self.scores,
                key=lambda piece: (-self.scores[piece], vocabulary.ids[piece]),
            )
            harmonic_sum = sum(1 / rank for rank in range(1, len(ranked) + 1))
            self.scores = {
                piece: -math.log(rank * harmonic_sum)
                for rank, piece in enumerate(ranked, 1)
            }
        self.unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self.byte_fallback = bool(vocabulary.byte_ids)
        # Index every suffix of every piece so the backward search can stop at the first miss.
        self.endings = {
            piece[start:]: -math.inf
            for piece in self.scores
            for start in range(1, len(piece))
        }
        self.endings.update(self.scores)


class PreTokenTrie:
    """Trie storing the forward score and token count for every prefix of the inserted pre-tokens.

    When inserted in sorted order, each pre-token branches off the previous one's path, so no child lookup is needed.
    """

    def __init__(self, model: UnigramModel):
        self._model = model
        self._scores = array("d", [0.0])
        self._counts = array("q", [0])
        self._path, self._last = [0], ""

    @property
    def nodes(self) -> int:
        """The number of prefixes that have been scored."""
        return len(self._scores) - 1

    def insert(self, pre_token: str) -> int:
        """Score any new prefixes and return the pre-token's token count. Ties go to the longer final piece."""
        model = self._model
        scores = self._scores
        counts = self._counts
        path = self._path
        piece_scores = model.scores
        get_suffix_score = model.endings.get
        common_prefix_len = 0
        for char, prev_char in zip(pre_token, self._last):
            if char != prev_char:
                break
            common_prefix_len += 1
        del path[common_prefix_len + 1 :]
        for end, char in enumerate(
            pre_token[common_prefix_len:], common_prefix_len + 1
        ):
            predecessor = path[-1]
            added_tokens = 1
            score = piece_scores.get(char)
            if score is None:
                added_tokens = len(char.encode()) if model.byte_fallback else 1
                score = model.unknown_score
            best_score = scores[predecessor] + score
            start = end - 2
            while (
                start >= 0
                and (score := get_suffix_score(pre_token[start:end])) is not None
            ):
                if (score := score + scores[path[start]]) >= best_score:
                    best_score = score
                    predecessor = path[start]
                    added_tokens = 1
                start -= 1
            path.append(len(scores))
            scores.append(best_score)
            counts.append(counts[predecessor] + added_tokens)
        self._last = pre_token
        return counts[path[-1]]


def with_token_counts(
    documents: DataFrame, vocabulary: Vocabulary, trie_bytes: int = 32 << 20
) -> DataFrame:
    """Add `n_pre_tokens` and `n_tokens`, the length of the most probable segmentation of the full `text`.

    A space is prepended to the text, as in SentencePiece; no normalisation is applied. An out-of-vocabulary character
    counts as one token per UTF-8 byte if the model has byte fallback, and as one token otherwise. Each trie covers up
    to `trie_bytes` of text, which bounds task memory without affecting the counts.

    All rows are preserved, including duplicates, and no other columns are read. Null and empty texts have counts of 0.
    Existing columns with either output name are overwritten.
    """
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(UnigramModel(vocabulary))
    count_udf = text_udf(
        spark,
        lambda texts: _count_tokens(texts, model.value),
        "n_pre_tokens long, n_tokens long",
        trie_bytes,
    )
    counts = count_udf("text")
    return documents.withColumns(
        {name: counts[name] for name in ("n_pre_tokens", "n_tokens")}
    )


def _count_tokens(texts: pa.Array, model: UnigramModel) -> pa.StructArray:
    pre_tokens, sizes = zip(
        *[_pre_tokenize(texts[chunk]) for chunk in slices_by_bytes(texts)]
    )
    encoded = pa.concat_arrays(pre_tokens).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    terminal_counts = np.empty(len(order), np.int32)
    terminal_counts[order] = list(
        map(PreTokenTrie(model).insert, encoded.dictionary.take(order).to_numpy(False))
    )
    offsets = sizes_to_offsets(np.concatenate(sizes))
    cumulative_counts = sizes_to_offsets(terminal_counts[encoded.indices.to_numpy()])[
        offsets
    ]
    return pa.StructArray.from_arrays(
        [np.diff(offsets), np.diff(cumulative_counts)], ["n_pre_tokens", "n_tokens"]
    )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each run of spaces (a boundary no piece spans). Return the pre-tokens and their count per text."""
    is_nonempty = pc.binary_length(texts).fill_null(0).to_numpy() > 0
    data, offsets = text_bytes(texts.filter(is_nonempty), before=b" ")
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    sizes = np.zeros(len(texts), np.int64)
    sizes[is_nonempty] = np.diff(np.searchsorted(boundaries, offsets))
    return (
        pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ),
        sizes,
    )
