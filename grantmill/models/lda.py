"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

Spark's built-in LDA fits one document at a time, which is slow for short documents. Here each task fits blocks of
documents, and the sufficient statistics are aggregated by word. Only the fixed-size model is collected to the driver.

The updates and random numbers match Spark's LDA with ``subsamplingRate=1`` and ``learningOffset=1``, so the same seed
gives the same topics and topic distributions in both, up to rounding error.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.models import lda_blocks

_LEARNING_DECAY = 0.51
_GAMMA_SHAPE = 100.0
# The seed that Spark's LDA models use for inference, regardless of the training seed.
_SCORING_SEED = 1_421_925_485
# Sentinel `word` value for the row that holds document-level topic statistics.
_DOC_STATS_KEY = -1


@dataclass(frozen=True)
class TopicModel:
    """LDA Dirichlet parameters: the word-topic matrix `words` (one row per word) and the document-topic `prior`."""

    words: np.ndarray
    prior: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        """Load a model written by `save`."""
        table = spark.read.parquet(path).toArrow().sort_by("word")
        rows = np.column_stack(table.drop_columns("word").columns)
        return cls(rows[1:], rows[0])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to a new directory."""
        columns = dict(zip(_topic_columns(self), np.vstack([self.prior, self.words]).T))
        spark.createDataFrame(
            pa.table({"word": np.arange(_DOC_STATS_KEY, len(self.words)), **columns})
        ).write.parquet(path)

    def affinity(self) -> np.ndarray:
        """Return exp(E[log beta]), the geometric mean of each word's probability in each topic."""
        return np.ascontiguousarray(
            np.exp(lda_blocks.dirichlet_expectation(self.words.T)).T
        )

    def leading_words(self, count: int) -> list[list[int]]:
        """Return the IDs of each topic's top `count` words, by descending weight."""
        return np.argsort(-self.words.T, kind="stable")[:, :count].tolist()

    def mix(self, spark: SparkSession, features_col: str) -> Column:
        """Infer each document's topic distribution from its sparse vector of word weights."""
        [initial_gamma] = _sample_gamma(spark, [_SCORING_SEED], len(self.prior))
        exp_elog_beta_bc = spark.sparkContext.broadcast(self.affinity())
        prior = self.prior

        @F.arrow_udf("array<double>")
        def topic_mix(words: pa.Array, weights: pa.Array) -> pa.Array:
            return lda_blocks.infer_topic_distributions(
                words, weights, exp_elog_beta_bc.value, prior, initial_gamma
            )

        return topic_mix(*_words_and_weights(features_col))


def fit(
    docs: DataFrame,
    features_col: str,
    vocab_size: int,
    num_topics: int,
    passes: int,
    seed: int,
) -> TopicModel:
    """Fit an LDA model to non-empty sparse word weight vectors of length `vocab_size`.

    Each pass samples the corpus with replacement, drawing each document once on average.
    """
    spark = docs.sparkSession
    rng = spark._jvm.java.util.Random(seed)
    [initial_lambda] = _sample_gamma(spark, [rng.nextLong()], num_topics * vocab_size)
    model = TopicModel(
        initial_lambda.reshape(num_topics, vocab_size).T,
        np.full(num_topics, 1 / num_topics),
    )
    num_updates = 0
    docs_with_ids = (
        docs.select(*_words_and_weights(features_col))
        .withColumn("text", F.monotonically_increasing_id())
        .persist()
    )
    try:
        num_partitions = docs_with_ids.rdd.getNumPartitions()
        for _ in range(passes):
            sampled_docs = docs_with_ids.sample(
                withReplacement=True, fraction=1.0, seed=rng.nextLong()
            )
            if not sampled_docs.isEmpty():
                base_seed, num_updates = rng.nextLong(), num_updates + 1
                initial_gammas = _sample_gamma(
                    spark, range(base_seed, base_seed + num_partitions), num_topics
                )
                model = _update_model(
                    model,
                    sampled_docs,
                    initial_gammas,
                    rate=(1 + num_updates) ** -_LEARNING_DECAY,
                )
    finally:
        docs_with_ids.unpersist()
    return model


def _update_model(
    model: TopicModel, docs: DataFrame, initial_gammas: np.ndarray, rate: float
) -> TopicModel:
    """Run one online update with learning rate `rate`. Each partition starts from its own row of `initial_gammas`."""
    exp_elog_beta_bc = docs.sparkSession.sparkContext.broadcast(model.affinity())
    prior = model.prior
    stat_columns = ["texts", *_topic_columns(model)]

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_stats, elog_theta_sum, num_docs = lda_blocks.tally(
            batches,
            exp_elog_beta_bc.value,
            prior,
            initial_gammas[TaskContext.get().partitionId()],
        )
        word_ids = np.flatnonzero(word_stats.any(1))
        yield pa.record_batch(
            [word_ids, np.zeros(len(word_ids)), *word_stats[word_ids].T],
            ["word", *stat_columns],
        )
        yield pa.record_batch(
            [[_DOC_STATS_KEY], [float(num_docs)], *elog_theta_sum[:, None]],
            ["word", *stat_columns],
        )

    partition_stats = docs.mapInArrow(
        compute_partition_stats,
        ", ".join(["word long", *(f"{name} double" for name in stat_columns)]),
    )
    sums = (
        partition_stats.groupBy("word")
        .agg(*[F.sum(name).alias(name) for name in stat_columns])
        .toArrow()
        .sort_by("word")
    )
    exp_elog_beta_bc.destroy()
    rows = np.column_stack(sums.select(stat_columns[1:]).columns)
    word_stats = np.zeros(model.words.shape)
    word_stats[sums["word"].to_numpy()[1:]] = rows[1:]
    new_lambda = (1 - rate) * model.words + rate * (word_stats + 1 / len(prior))
    new_prior = prior + rate * _newton_step(prior, rows[0] / sums["texts"][0].as_py())
    return TopicModel(new_lambda, new_prior if (new_prior > 0).all() else prior)


def _newton_step(prior: np.ndarray, mean_elog_theta: np.ndarray) -> np.ndarray:
    """Return a Newton step towards the Dirichlet parameters whose E[log theta] equals `mean_elog_theta`."""
    gradient = mean_elog_theta - lda_blocks.dirichlet_expectation(prior)
    curvature = _trigamma(prior)
    correction = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(prior.sum())
    )
    return (gradient - correction) / curvature


def _trigamma(values: np.ndarray, steps: int = 49) -> np.ndarray:
    """Approximate trigamma with the asymptotic series after applying the recurrence `steps` times."""
    inverse = 1 / (values + steps)
    recurrence_sum = sum((values + step) ** -2 for step in reversed(range(steps)))
    return (
        recurrence_sum
        + inverse
        + inverse**2 / 2
        + inverse**3 / 6
        - inverse**5 / 30
        + inverse**7 / 42
    )


def _sample_gamma(spark: SparkSession, seeds: Iterable[int], count: int) -> np.ndarray:
    """Sample a row of `count` gamma variates per seed, using the same generators as Spark's LDA."""
    commons = spark._jvm.org.apache.commons.math3.random
    breeze = spark._jvm.breeze.stats.distributions
    rng = commons.MersenneTwister()
    # Seeding the generator directly would treat a small seed as an int, giving a different sequence than a long.
    seeder = commons.RandomDataGenerator(rng)
    rows = []
    distribution = breeze.Gamma(_GAMMA_SHAPE, 1 / _GAMMA_SHAPE, breeze.RandBasis(rng))
    for seed in seeds:
        seeder.reSeed(seed)
        rows.append(np.fromstring(distribution.sample(count).mkString(" "), sep=" "))
    return np.array(rows)


def _words_and_weights(features_col: str) -> list[Column]:
    vector = F.unwrap_udt(features_col)
    return [vector["indices"].alias("words"), vector["values"].alias("weights")]


def _topic_columns(model: TopicModel) -> list[str]:
    return [f"topic_{topic}" for topic in range(len(model.prior))]
