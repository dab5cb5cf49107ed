"""Quality filtering based on n-gram perplexity.

One model per language is trained on the full corpus, and each document's perplexity is compared with its language's
median. High outliers are typically gibberish, markup or other languages; low outliers are all-caps text, lists and
other formulaic content.

Perplexity is computed both per byte and per word. Padding every word with symbols barely affects the per-byte value,
because the symbols are easy to predict, but it does change the per-word value.

Each group of duplicates is weighted as a single document, both in training and in the perplexity bands. Otherwise the
model would memorise large groups, and their scores would dominate the bands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantmill.llm.copy_weights import copy_weights, fingerprint, with_weight
from grantmill.llm.kneser_ney import GRAMS_PER_SHARD, LanguageModels
from grantmill.llm.runtime import low_disk_usage, text_udf, unpack_row_struct
from grantmill.llm.text_signals import SIGNALS, text_signals
from grantmill.operators.skew import salted_join
from grantmill.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_UNITS = ("byte", "word")
# Quartiles come from a log-scale histogram of all documents, with this many bins per factor of e.
_BINS = 1_000
# Word count at which a text's sampling noise equals the variation between long texts.
_NOISY_WORDS = 50
# Floating-point tolerance for comparing cumulative weight with a quartile, so summation order does not matter.
_ROUNDING_TOLERANCE = 1e-9


def evaluate_quality(
    documents: DataFrame,
    columns: Sequence[str] = ("*",),
    order: int = 5,
    tolerance: float = 0.15,
    grams_per_shard: int = GRAMS_PER_SHARD,
) -> DataFrame:
    """Return `columns` for every row, plus text signals, `base_failed`, `kept` and the rejection reasons.

    `base_failed` flags texts with fewer than 20 words, or with over 30% of their words in repeated runs. Other texts
    are `kept` if both `byte_log_perplexity` and `word_log_perplexity` fall within their language's band; otherwise
    `out_of_band` names the violated bound, such as 'byte_low'. Bands are inclusive and centred on the median. Their
    half-width is the larger of `tolerance` times the median and twice the IQR, and is increased for short texts.
    `grams_per_shard` limits how much of the model each task loads and does not affect the result.

    All rows are scored, without sampling. Adding exact duplicates does not change any result, and a group of
    near-duplicates has roughly the weight of one document.

    Null text is treated as empty: it fails the base rules and has a null per-word perplexity. Rows with a null `lang`
    share one model and set of bands. Duplicate rows are preserved and get the same result. Added columns overwrite
    existing columns of the same name.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.struct(*columns).alias("row"),
        "text",
        F.coalesce("lang", F.lit("")).alias("lang"),
    )
    signals_udf = text_udf(
        spark, text_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )
    rows, weights = rows.select("*", fingerprint()), copy_weights(rows)
    models = LanguageModels.fit(
        with_weight(rows, weights), order, grams_per_shard, F.col("weight")
    )
    scored = models.with_log_probability(
        rows.withColumn("signals", signals_udf("text"))
    )
    neg_log_likelihood = -F.col("log_probability")
    word_count = F.col("signals.n_words")
    is_repetitive = (
        100 * F.col("signals.n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    with low_disk_usage(spark):
        metrics = materialize(
            scored.select(
                "row",
                "lang",
                "fingerprint",
                "signals.*",
                ((word_count < MIN_WORDS) | is_repetitive).alias("base_failed"),
                (
                    neg_log_likelihood
                    / (F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
                ).alias("byte_log_perplexity"),
                F.try_divide(neg_log_likelihood, word_count).alias(
                    "word_log_perplexity"
                ),
            )
        )
    with_bands = salted_join(
        metrics,
        materialize(_perplexity_bands(with_weight(metrics, weights), tolerance)),
        ["lang"],
        "left",
    )

    length_factor = F.sqrt(1 + F.try_divide(F.lit(_NOISY_WORDS), "n_words"))
    violations = []
    for unit in _UNITS:
        deviation = F.col(f"{unit}_log_perplexity") - F.col(f"{unit}.median")
        half_width = F.col(f"{unit}.reach") * length_factor
        violations.append(
            F.when(deviation < -half_width, f"{unit}_low").when(
                deviation > half_width, f"{unit}_high"
            )
        )
    out_of_band = F.coalesce(*violations)
    return unpack_row_struct(
        with_bands,
        **{name: F.col(name) for name in (*SIGNALS, "base_failed")},
        kept=~F.col("base_failed") & out_of_band.isNull(),
        **{
            f"{unit}_log_perplexity": F.col(f"{unit}_log_perplexity") for unit in _UNITS
        },
        out_of_band=out_of_band,
    )


def _perplexity_bands(metrics: DataFrame, tolerance: float) -> DataFrame:
    """Compute log-perplexity `median` and half-width (`reach`) per `lang` and unit, excluding base-rule failures."""
    value_columns = [F.col(f"{unit}_log_perplexity").alias(unit) for unit in _UNITS]
    histogram = (
        metrics.filter(~F.col("base_failed"))
        .unpivot(["lang", "weight"], value_columns, "unit", "value")
        .groupBy(
            "lang",
            "unit",
            F.expm1(F.round(F.log1p("value") * _BINS) / _BINS).alias("value"),
        )
        .agg(F.sum("weight").alias("count"))
    )
    window = Window.partitionBy("lang", "unit")
    cdf = histogram.withColumn(
        "share",
        F.sum("count").over(window.orderBy("value")) / F.sum("count").over(window),
    )
    bands = []
    for unit in _UNITS:
        q1, median, q3 = (
            F.min(
                F.when(
                    (F.col("unit") == unit)
                    & (F.col("share") >= quantile - _ROUNDING_TOLERANCE),
                    F.col("value"),
                )
            )
            for quantile in (0.25, 0.5, 0.75)
        )
        half_width = F.greatest(tolerance * median, 2 * (q3 - q1), (1 + median) / _BINS)
        bands.append(
            F.struct(median.alias("median"), half_width.alias("reach")).alias(unit)
        )
    return cdf.groupBy("lang").agg(*bands)
