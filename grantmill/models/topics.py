"""Topic modeling of patent abstracts with latent Dirichlet allocation (LDA).

Feature hashing retains every term regardless of vocabulary size. IDF weighting downweights stop words in any
language without removing the terms of a common topic.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDAModel
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.functions.text import words
from grantmill.models import lda
from grantmill.operators.releases import get_latest_patents
from grantmill.scratch import materialize
from grantmill.session import create_literal_df, shuffle_partitions

_NUM_HASH_FEATURES = 1 << 16
_TRAINING_PASSES = 8
# Each task returns a full topic-term matrix, which is not worth the overhead for fewer abstracts than this.
_ABSTRACTS_PER_TASK = 250
_LABEL_WORDS = 5


def tokenize_abstracts(releases_df: DataFrame) -> DataFrame:
    """Return `patent_number` and the abstract's tokens (`words`), materialized for multiple training passes."""
    patents_df = get_latest_patents(releases_df, "patent_abstract")
    return materialize(
        patents_df.select("patent_number", words("patent_abstract").alias("words"))
    )


def train(
    documents_df: DataFrame, model_dir: str, topics: int = 12, seed: int = 1
) -> None:
    """Fit an LDA model with the given number of `topics`, and save it with its topic labels to a new directory."""
    corpus_df = documents_df.filter(F.size("words") > 0).select("words")
    if not (num_documents := corpus_df.count()):
        raise ValueError("no abstract has any words")
    spark = documents_df.sparkSession
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=_NUM_HASH_FEATURES
    )
    # Add one empty document so that terms present in every abstract still have a nonzero IDF.
    empty_doc_df = spark.range(1, numPartitions=1).select(
        F.array().cast("array<string>")
    )
    idf_model = IDF(inputCol="counts", outputCol="features").fit(
        hashing_tf.transform(corpus_df.union(empty_doc_df))
    )
    tfidf_pipeline = PipelineModel([hashing_tf, idf_model])
    repartitioned_df = corpus_df.repartition(
        min(num_documents // _ABSTRACTS_PER_TASK + 1, shuffle_partitions(spark))
    )
    topic_model = lda.fit(
        tfidf_pipeline.transform(repartitioned_df),
        "features",
        _NUM_HASH_FEATURES,
        topics,
        _TRAINING_PASSES,
        seed,
    )
    tfidf_pipeline.save(model_dir)
    topic_model.save(spark, f"{model_dir}/topics")
    _build_topic_labels(corpus_df, hashing_tf, topic_model).write.parquet(
        f"{model_dir}/labels"
    )


def assign_topics(documents_df: DataFrame, model_dir: str) -> DataFrame:
    """Return each patent's topic distribution (`mix`, summing to 1) and its `main_topic` with its share and top terms.

    These columns are null if and only if the patent's abstract has no tokens.
    """
    spark = documents_df.sparkSession
    labels = [
        label
        for _, label in sorted(spark.read.parquet(f"{model_dir}/labels").collect())
    ]
    pipeline = PipelineModel.load(model_dir)
    # Older model directories store the LDA model as the last pipeline stage.
    if isinstance(pipeline.stages[-1], LDAModel):
        distribution = vector_to_array(F.col("mix"))
    else:
        distribution = lda.TopicModel.load(spark, f"{model_dir}/topics").mix(
            spark, "features"
        )
    scored_df = pipeline.transform(documents_df).select(
        "patent_number", F.when(F.size("words") > 0, distribution).alias("mix")
    )
    main_topic = (F.array_position("mix", F.array_max("mix")) - 1).cast("int")
    return scored_df.select(
        "patent_number",
        main_topic.alias("main_topic"),
        F.array_max("mix").alias("main_share"),
        F.get(F.lit(labels), main_topic).alias("main_words"),
        "mix",
    )


def _build_topic_labels(
    corpus_df: DataFrame, hashing_tf: HashingTF, topic_model: lda.TopicModel
) -> DataFrame:
    """Build a `label` per `topic` from the most frequent word in each of its highest-weighted hash buckets."""
    hashed_df = hashing_tf.transform(
        _count_words(corpus_df).withColumn("words", F.array("word"))
    )
    bucket_words_df = hashed_df.groupBy(
        F.unwrap_udt("counts")["indices"][0].alias("index")
    ).agg(F.max(F.struct("count", "word"))["word"].alias("word"))
    top_buckets = [
        {"topic": topic, "hashes": hashes}
        for topic, hashes in enumerate(topic_model.leading_words(_LABEL_WORDS))
    ]
    top_buckets_df = create_literal_df(
        corpus_df.sparkSession, top_buckets, "topic int, hashes array<int>"
    ).select("topic", F.posexplode("hashes").alias("place", "index"))
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return (
        top_buckets_df.join(bucket_words_df, "index", "left")
        .groupBy("topic")
        .agg(F.array_join(ranked_words, " ").alias("label"))
    )


def _count_words(corpus_df: DataFrame) -> DataFrame:
    """Return the `count` of each `word`, pre-aggregating per Arrow batch to avoid emitting a row per occurrence."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                batch["words"].flatten().value_counts().flatten(), ["word", "count"]
            )

    return (
        corpus_df.mapInArrow(count_per_batch, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
