"""Query entry points that run the models on a data directory.

Predictive models are trained only on patents granted before `cutoff`. Scoring always uses the saved model. To reuse
a model, pass a directory as `model`: the first call trains and saves it there, and later calls only score.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from grantmill.models import predict, recommend, topics
from grantmill.models.prior_art import find_prior_art
from grantmill.models.segments import segment_assignees
from grantmill.scratch import new_path
from grantmill.sources import files
from grantmill.sources.tables import read_releases
from grantmill.sources.warehouse import Warehouse

TRAINING_CUTOFF = date(2022, 1, 1)


def _train_and_score(
    releases_df: DataFrame,
    predictor: predict.Predictor,
    cutoff: date,
    model: str | None,
) -> DataFrame:
    spark = releases_df.sparkSession
    examples_df = predictor.examples(releases_df)
    model_dir = model or new_path(spark, "model")
    if not files.exists(spark, model_dir):
        predictor.train(examples_df, cutoff, model_dir)
    return predictor.score(examples_df, cutoff, model_dir)


def predict_cpc_section(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    model: str | None = None,
) -> DataFrame:
    """Classify patents into CPC sections from their title and abstract using naive Bayes.

    Returns one row per patent granted on or after `cutoff`, with its first listed section and the predicted section.
    """
    return _train_and_score(
        read_releases(spark, data_dir), predict.SECTION, cutoff, model
    )


def predict_processing_time(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    model: str | None = None,
) -> DataFrame:
    """Predict application processing time using regression on type, section, claims, citations and team size.

    Returns one row per patent granted on or after `cutoff`, with the actual and predicted number of days.
    """
    return _train_and_score(
        read_releases(spark, data_dir), predict.PROCESSING_TIME, cutoff, model
    )


def predict_highly_cited(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    model: str | None = None,
) -> DataFrame:
    """Predict which patents will be highly cited using logistic regression on features known at grant.

    Returns one row per patent granted on or after `cutoff`, with a flag for at least ten citations and the predicted
    `probability` of that outcome.
    """
    return _train_and_score(
        read_releases(spark, data_dir), predict.HIGHLY_CITED, cutoff, model
    )


def cluster_assignees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assignees by the distribution of their patents across CPC sections using k-means.

    Returns one row per assignee with at least five classified patents, with its `segment` (0 to 7) and its `distance`
    from the centroid.
    """
    return segment_assignees(read_releases(spark, data_dir))


def recommend_cpc_groups(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    model: str | None = None,
) -> DataFrame:
    """Recommend new CPC groups for each assignee based on co-occurrence with its existing groups.

    Returns five rows per assignee, ranked by score, excluding groups it used before `cutoff`.
    """
    holdings_df = recommend.get_holdings_before(read_releases(spark, data_dir), cutoff)
    model_store = Warehouse(spark, model or new_path(spark, "model"))
    if not model_store.has(recommend.LEADS):
        recommend.train(holdings_df, model_store)
    return recommend.recommend_groups(holdings_df, model_store)


def abstract_topics(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Assign topics to patents using a topic model of their abstracts, independent of their classifications.

    Returns one row per patent, with its distribution over twelve topics (`mix`), its main topic and that topic's
    top terms.
    """
    documents_df = topics.tokenize_abstracts(read_releases(spark, data_dir))
    model_dir = model or new_path(spark, "model")
    if not files.exists(spark, model_dir):
        topics.train(documents_df, model_dir)
    return topics.assign_topics(documents_df, model_dir)


def prior_art_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to three earlier patents with the most similar text to each patent, for examiner review.

    Returns one row per patent and candidate with a TF-IDF cosine similarity of at least 0.7. The search is exact.
    """
    return find_prior_art(read_releases(spark, data_dir))
