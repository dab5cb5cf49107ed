"""Surface-level text statistics: word, symbol and repetition counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from grantmill.llm.arrays import (
    count_flags_per_list,
    sizes_to_parent_indices,
    text_bytes,
)
from grantmill.llm.words import Words, is_white_space

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_REPEAT_WINDOW = 8
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def text_signals(texts: pa.Array) -> pa.StructArray:
    """Compute the following counts for each text (all 0 if it is null or empty):

    - `n_words` and `word_chars`: words, and the code points they contain;
    - `n_symbols`: characters in ``#*$%&|<>``;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a repeated 8-gram, including its first occurrence.
    """
    data, offsets = text_bytes(texts)
    words = Words.of(texts)
    is_space_or_continuation = is_white_space(data) | (data & 0xC0 == 0x80)
    columns = [
        words.counts,
        np.diff(offsets) - count_flags_per_list(is_space_or_continuation, offsets),
        count_flags_per_list(_IS_SYMBOL.take(data), offsets),
        [
            _count_duplicate_lines(data[start:end].tobytes())
            for start, end in zip(offsets, offsets[1:])
        ],
        _count_repeated_words(words),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in columns], SIGNALS
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, starts, counts = words.windows(_REPEAT_WINDOW)
    repeat_starts = starts[
        pd.Series(hashes + sizes_to_parent_indices(counts).view(np.uint64))
        .duplicated(keep=False)
        .to_numpy()
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    for shift in range(_REPEAT_WINDOW):
        is_repeated[repeat_starts + shift] = True
    return count_flags_per_list(is_repeated, words.offsets)
