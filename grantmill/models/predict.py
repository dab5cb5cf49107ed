"""Supervised models, trained on patents granted before a cutoff date and used to score those granted on or after it.

Feature hashing keeps the model size independent of the data and handles unseen values without errors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import FeatureHasher, HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantmill.functions.lists import first_value
from grantmill.functions.text import words
from grantmill.functions.values import whole_number
from grantmill.operators.releases import citations, dated_patents, main_section
from grantmill.schemas import ASSIGNEES, INVENTORS, IPCS
from grantmill.scratch import materialize

HIGHLY_CITED_THRESHOLD = 10
_MAX_PREDICTED_DAYS = 36_500
_CATEGORICAL_FEATURES = ("type", "kind", "section_id")
_COUNT_FEATURES = {
    "claims": "patent_num_claims",
    "citations_made": "patent_num_combined_citations",
    "patents_cited": "patent_num_us_patent_citations",
}
_NUMERIC_FEATURES = (*_COUNT_FEATURES, "team_size", "owner_size")


@dataclass(frozen=True)
class Predictor:
    """A prediction task, defined by its input columns, target column, pipeline stages and prediction expression."""

    columns: Callable[[], list[Column]]
    target: str
    stages: Callable[[], list]
    prediction: Callable[[PipelineModel], Column]

    def examples(self, releases_df: DataFrame) -> DataFrame:
        """Return dated patents with this task's columns, materialized because training makes multiple passes."""
        return materialize(dated_patents(releases_df, *self.columns()))

    def train(self, examples_df: DataFrame, cutoff: date, model_dir: str) -> None:
        """Fit the pipeline on labeled examples before `cutoff` and save the model to a new directory."""
        train_df = examples_df.filter(F.col("grant_date") < cutoff).dropna(
            subset=[self.target]
        )
        if train_df.isEmpty():
            raise ValueError(f"no patent before {cutoff} has a value for {self.target}")
        Pipeline(stages=self.stages()).fit(train_df).save(model_dir)

    def score(self, examples_df: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
        """Return `patent_number`, the target and the saved model's prediction for examples on or after `cutoff`."""
        model = PipelineModel.load(model_dir)
        scored_df = model.transform(examples_df.filter(F.col("grant_date") >= cutoff))
        return scored_df.select("patent_number", self.target, self.prediction(model))


def _bibliographic_columns() -> list[Column]:
    """Return the features known at filing. Missing counts are null, with indicators so the model can compensate."""
    counts = {name: whole_number(field) for name, field in _COUNT_FEATURES.items()}
    counts["team_size"] = F.array_size(INVENTORS.path("id"))
    counts["owner_size"] = whole_number(first_value(ASSIGNEES, "total_num_patents"))
    return [
        F.lower("patent_type").alias("type"),
        F.col("patent_kind").alias("kind"),
        F.coalesce(main_section(), first_value(IPCS, "section")).alias("section_id"),
        *[F.log1p(count).alias(name) for name, count in counts.items()],
        *[
            F.when(count.isNull(), 1.0).alias(f"no_{name}")
            for name, count in counts.items()
        ],
    ]


def _build_feature_hasher() -> FeatureHasher:
    input_cols = [
        *_CATEGORICAL_FEATURES,
        *_NUMERIC_FEATURES,
        *[f"no_{name}" for name in _NUMERIC_FEATURES],
    ]
    return FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=1 << 10
    )


def _predicted_section(model: PipelineModel) -> Column:
    return F.get(F.lit(model.stages[0].labels), F.col("prediction").cast("int")).alias(
        "predicted_section"
    )


def _predicted_days(_: PipelineModel) -> Column:
    return F.expr(
        f"least(greatest(expm1(prediction), 0D), {_MAX_PREDICTED_DAYS}D)"
    ).alias("predicted_days")


def _is_highly_cited() -> Column:
    return citations() >= HIGHLY_CITED_THRESHOLD


SECTION = Predictor(
    columns=lambda: [
        words("patent_title", "patent_abstract").alias("words"),
        main_section().alias("actual_section"),
    ],
    target="actual_section",
    stages=lambda: [
        StringIndexer(
            inputCol="actual_section", outputCol="label", handleInvalid="keep"
        ),
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=1 << 15, binary=True
        ),
        NaiveBayes(smoothing=0.1),
    ],
    prediction=_predicted_section,
)

# Durations are skewed. Linear regression on log durations predicts the median, which minimizes absolute error.
PROCESSING_TIME = Predictor(
    columns=lambda: [
        *_bibliographic_columns(),
        whole_number("patent_processing_time").alias("actual_days"),
        F.log1p(whole_number("patent_processing_time")).alias("label"),
    ],
    target="actual_days",
    stages=lambda: [
        _build_feature_hasher(),
        LinearRegression(solver="normal", regParam=0.001),
    ],
    prediction=_predicted_days,
)

HIGHLY_CITED = Predictor(
    columns=lambda: [
        *_bibliographic_columns(),
        _is_highly_cited().alias("highly_cited"),
        _is_highly_cited().cast("double").alias("label"),
    ],
    target="highly_cited",
    stages=lambda: [
        _build_feature_hasher(),
        LogisticRegression(family="binomial", regParam=0.02, maxIter=30, tol=1e-4),
    ],
    prediction=lambda _: F.get(vector_to_array(F.col("probability")), 1).alias(
        "probability"
    ),
)
