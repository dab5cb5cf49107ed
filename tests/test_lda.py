"""Tests for LDA parity with Spark ML and the per-document computation cost of its tasks."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from grantmill.models import lda, lda_blocks, topics
from tests.support import assert_rows

WIDTH, TOPICS = 1200, 4


def make_random_document_batch(lengths):
    rng = np.random.default_rng(3)
    return pa.record_batch(
        {
            "words": [
                np.sort(rng.choice(WIDTH, length, replace=False)) for length in lengths
            ],
            "weights": [rng.uniform(1, 6, length) for length in lengths],
            "text": np.arange(len(lengths)),
        }
    )


def compute_stats_and_step_sizes(batches):
    """Return a task's statistics for the batches as a flat array, and the number of words processed in each step."""
    rng = np.random.default_rng(4)
    step_sizes = []
    original_scaled = lda_blocks._scaled

    def scaled_spy(block, weights, topic_weights):
        step_sizes.append(weights.size)
        return original_scaled(block, weights, topic_weights)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lda_blocks, "_scaled", scaled_spy)
        word_topic_weights = rng.gamma(100, 0.01, (WIDTH, TOPICS))
        initial_gamma = rng.gamma(100, 0.01, TOPICS)
        stats = lda_blocks.tally(
            iter(batches),
            word_topic_weights,
            np.full(TOPICS, 1 / TOPICS),
            initial_gamma,
        )
    return np.concatenate(stats, axis=None), step_sizes


def test_topics_and_distributions_match_spark_lda(spark):
    rows = make_random_document_batch([1, 300, *[5, 12, 30] * 40]).to_pylist()
    docs_df = spark.createDataFrame(
        [(Vectors.sparse(WIDTH, row["words"], row["weights"]),) for row in rows],
        ["features"],
    )
    expected = LDA(
        k=TOPICS, seed=7, maxIter=3, subsamplingRate=1.0, learningOffset=1.0
    ).fit(docs_df)
    model = lda.fit(docs_df, "features", WIDTH, TOPICS, passes=3, seed=7)
    np.testing.assert_allclose(
        model.words, expected.topicsMatrix().toArray(), rtol=1e-6
    )
    np.testing.assert_allclose(
        model.prior, expected.estimatedDocConcentration().toArray(), rtol=1e-6
    )
    for row in (
        expected.transform(docs_df)
        .withColumn("mix", model.mix(spark, "features"))
        .collect()
    ):
        assert row.mix == pytest.approx(row.topicDistribution.toArray(), abs=1e-6)


def test_long_document_adds_no_overhead_to_short_documents():
    docs = make_random_document_batch([1000, *[10] * 100])
    combined_cost, long_cost, short_cost = (
        sum(compute_stats_and_step_sizes([batch])[1])
        for batch in (docs, docs[:1], docs[1:])
    )
    assert combined_cost == long_cost + short_cost


def test_small_batches_take_same_steps_as_single_batch():
    docs = make_random_document_batch([10] * 200)
    assert (
        compute_stats_and_step_sizes(
            [docs[start : start + 10] for start in range(0, 200, 10)]
        )[1]
        == compute_stats_and_step_sizes([docs])[1]
    )


@pytest.mark.parametrize(
    "limit, value",
    [("_WORDS_PER_BLOCK", 1), ("_WORDS_PER_BLOCK", 200), ("_BYTES_PER_POOL", 5000)],
)
def test_stats_are_independent_of_batching(monkeypatch, limit, value):
    docs = make_random_document_batch([0, 400, *[5, 12, 30] * 15]).take(
        sorted([*range(47), *range(0, 47, 3)])
    )
    expected, _ = compute_stats_and_step_sizes([docs])
    monkeypatch.setattr(lda_blocks, limit, value)
    actual, _ = compute_stats_and_step_sizes(
        [docs[:0], *[docs[start : start + 7] for start in range(0, len(docs), 7)]]
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-9)
    assert actual[-1] == len(docs)


def test_label_word_counts_include_every_occurrence(spark):
    tokenized_df = spark.createDataFrame(
        [(["pump", "é", "pump"],), (["é"],), (["pump", "語"],)], "words array<string>"
    )
    assert_rows(topics._count_words(tokenized_df), [("pump", 3), ("é", 2), ("語", 1)])
