"""Executor-side routines for `lda`: the variational E-step, vectorized over blocks of documents.

Each document has distinct word IDs (`words`) and their `weights`. `gamma` holds the parameters of its variational
Dirichlet distribution over topics. `exp_elog_beta` is exp(E[log beta]), with a row per word and a column per topic.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A document has converged once the mean absolute change in its gamma is at most this value.
_CONVERGENCE_TOLERANCE = 1e-3
_EPSILON = 1e-100
# Limits a block to a few megabytes. A longer document gets its own block.
_WORDS_PER_BLOCK = 40_000
# Removing converged documents copies the block, so wait until only this fraction is still active.
_REPACK_THRESHOLD = 0.9
# Some documents need ten times the usual iterations. Once only this fraction of a block is still active, those
# documents are regrouped with the stragglers from other blocks.
_UNCONVERGED_FRACTION = 0.4
# Buffering more documents before sorting them into blocks gives fuller blocks with less padding.
_BYTES_PER_POOL = 32 << 20
_DIGAMMA_SERIES = (
    3617 / 8160,
    -1 / 12,
    691 / 32760,
    -1 / 132,
    1 / 240,
    -1 / 252,
    1 / 120,
    -1 / 12,
)


def dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Return E[log theta] for theta ~ Dirichlet(alpha), along the last axis."""
    return _digamma(alpha) - _digamma(alpha.sum(-1, keepdims=True))


def infer_topic_distributions(
    words: pa.Array,
    weights: pa.Array,
    exp_elog_beta: np.ndarray,
    prior: np.ndarray,
    start: np.ndarray,
) -> pa.Array:
    """Return each document's topic distribution."""
    gamma = _fit_document_topics(words, weights, exp_elog_beta, prior, start)
    distributions = gamma / gamma.sum(1, keepdims=True)
    return pa.ListArray.from_arrays(
        np.arange(len(words) + 1) * len(prior), distributions.ravel()
    )


def tally(
    batches: Iterator[pa.RecordBatch],
    exp_elog_beta: np.ndarray,
    prior: np.ndarray,
    start: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the word-topic sufficient statistics, the sum of E[log theta] over documents, and the document count.

    Rows with the same `text` ID are fitted once and weighted by their number of occurrences.
    """
    word_stats = np.zeros(exp_elog_beta.T.shape)
    elog_theta_sum = np.zeros(len(prior))
    num_docs = 0
    for batch in _coalesce_batches(batches):
        _, first_indices, occurrences = np.unique(
            batch["text"].to_numpy(), return_index=True, return_counts=True
        )
        words = batch["words"].take(first_indices)
        weights = batch["weights"].take(first_indices)
        elog_theta = dirichlet_expectation(
            _fit_document_topics(words, weights, exp_elog_beta, prior, start)
        )
        for doc_indices, word_ids, word_weights in _iter_padded_blocks(
            words, weights, np.arange(len(words))
        ):
            exp_elog_theta = np.exp(elog_theta[doc_indices])
            scaled = (
                _scaled(
                    exp_elog_beta.take(word_ids, 0).mT, word_weights, exp_elog_theta
                )
                * occurrences[doc_indices, None]
            )
            for topic_stats, topic_weights in zip(word_stats, exp_elog_theta.T):
                np.add.at(
                    topic_stats,
                    word_ids.ravel(),
                    (scaled * topic_weights[:, None]).ravel(),
                )
        elog_theta_sum += occurrences @ elog_theta
        num_docs += len(batch)
    return word_stats.T * exp_elog_beta, elog_theta_sum, num_docs


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine record batches into fewer, larger ones."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BYTES_PER_POOL:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _iter_padded_blocks(
    words: pa.Array, weights: pa.Array, selected: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket the `selected` documents by length, yielding each block's indices and padded word ID and weight rows.

    Padding has zero weight and fills at most half of a row.
    """
    lengths = words.value_lengths().to_numpy()
    word_ids = words.flatten().to_numpy()
    word_weights = weights.flatten().to_numpy()
    starts = lengths.cumsum() - lengths
    pending = selected[np.argsort(-lengths[selected], kind="stable")]
    while len(pending):
        positions = np.arange(lengths[pending[0]])
        max_docs = _WORDS_PER_BLOCK // max(len(positions), 1) or 1
        doc_indices, pending = np.split(
            pending,
            [np.count_nonzero(2 * lengths[pending[:max_docs]] >= len(positions))],
        )
        is_word = positions < lengths[doc_indices, None]
        flat_indices = (starts[doc_indices, None] + positions) * is_word
        yield doc_indices, word_ids.take(flat_indices).astype(
            np.intp
        ), word_weights.take(flat_indices) * is_word


def _fit_document_topics(
    words: pa.Array,
    weights: pa.Array,
    exp_elog_beta: np.ndarray,
    prior: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Iterate each document's gamma from `start` to convergence. Each result is independent of the other documents."""
    gamma = np.tile(start, (len(words), 1))
    active = np.ones(len(words), bool)
    while active.any():
        for doc_indices, word_ids, word_weights in _iter_padded_blocks(
            words, weights, np.flatnonzero(active)
        ):
            # Matrix products are much faster with one long row per topic than with one short row per word.
            block = np.ascontiguousarray(exp_elog_beta.take(word_ids, 0).mT)
            gamma[doc_indices], active[doc_indices] = _fit_block(
                block, word_weights, prior, gamma[doc_indices]
            )
    return gamma


def _fit_block(
    block: np.ndarray, weights: np.ndarray, prior: np.ndarray, gamma: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until most of a block's documents converge. Return gamma and a mask of the unconverged documents."""
    final_gamma = np.empty_like(gamma)
    unconverged = np.zeros(len(gamma), bool)
    doc_indices, active, num_active = (
        np.arange(len(gamma)),
        np.ones(len(gamma), bool),
        len(gamma),
    )
    uniform_weights = np.full(len(prior), 1 / len(prior))
    while num_active > _UNCONVERGED_FRACTION * len(final_gamma):
        # Equals exp(dirichlet_expectation(gamma)) up to a per-document factor, which cancels out.
        exp_elog_theta = (gamma + 5) * np.exp(_digamma_minus_log(gamma))
        prev_gamma, gamma = (
            gamma,
            exp_elog_theta
            * (block @ _scaled(block, weights, exp_elog_theta)[:, :, None])[:, :, 0]
            + prior,
        )
        [converged] = (
            active
            & ~(np.abs(gamma - prev_gamma) @ uniform_weights > _CONVERGENCE_TOLERANCE)
        ).nonzero()
        if len(converged):
            final_gamma[doc_indices[converged]], active[converged], num_active = (
                gamma[converged],
                False,
                num_active - len(converged),
            )
            if num_active <= _REPACK_THRESHOLD * len(doc_indices):
                block, weights, gamma, doc_indices = (
                    array[active] for array in (block, weights, gamma, doc_indices)
                )
                active = active[active]
    final_gamma[doc_indices[active]], unconverged[doc_indices[active]] = (
        gamma[active],
        True,
    )
    return final_gamma, unconverged


def _scaled(block: np.ndarray, weights: np.ndarray, leanings: np.ndarray) -> np.ndarray:
    """Divide each word's weight by the normalizer of its topic responsibilities. `leanings` is exp(E[log theta])."""
    phi_norm = (leanings[:, None] @ block)[:, 0]
    phi_norm += _EPSILON
    return np.divide(weights, phi_norm, out=phi_norm)


def _digamma(values: np.ndarray) -> np.ndarray:
    return np.log(values + 5) + _digamma_minus_log(values)


def _digamma_minus_log(values: np.ndarray) -> np.ndarray:
    """Compute ``digamma(values) - log(values + 5)`` with the asymptotic series after five recurrence steps."""
    inverse = 1 / (values + 5)
    inverse_squared = inverse * inverse
    series = _DIGAMMA_SERIES[0] * inverse_squared
    for coefficient in _DIGAMMA_SERIES[1:]:
        series += coefficient
        series *= inverse_squared
    quadratic = values * (values + 4)
    series -= (quadratic * (5 * quadratic + 25) + 24) / (
        quadratic * (quadratic + 3) * (values + 2)
    )
    series -= 0.5 * inverse
    return series
