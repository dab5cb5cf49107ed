"""License detection by diagonal voting, using only built-in Spark functions.

Each word n-gram in a text is joined to the template n-grams on its hash. A hit votes for its diagonal: the text
position minus the template position. A verbatim copy puts all its votes on one diagonal, while each inserted or
deleted word shifts later hits to an adjacent one. Nearby diagonals are therefore merged into bands, and the span each
band covers is verified word by word.

The join is map-side. Only hits are shuffled, keyed by document, so even a notice that appears in a third of the
corpus does not create a hot key.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantmill.llm.license_templates import KEY_PHRASES, NOTICES, Template
from grantmill.session import create_literal_df

# Caps the size of the broadcast templates, at several times the combined length of all common licenses.
MAX_TEMPLATE_CHARACTERS = 10_000_000

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def license_spans(
    documents: DataFrame,
    templates: Sequence[Template] = (*KEY_PHRASES, *NOTICES),
    ngram_size: int = 3,
) -> DataFrame:
    """Return every template match in the full `text` as `doc_id`, `label`, `first_word`, `last_word` and `score`.

    Word positions are zero-based, and matching is case-insensitive for ASCII letters. The score is the number of
    template words matched in order, divided by the greater of the template and span lengths. A template with fewer
    than `ngram_size` words is treated as a single n-gram.

    Null and empty texts produce no spans. Spans are deduplicated across rows with the same id and text, and a null id
    is treated as a regular value. No other columns are read.
    """
    spans = _verified_spans(documents, templates, ngram_size)
    return spans.select(
        "document.doc_id", "template.label", "first_word", "last_word", "score"
    )


def scan_licenses(
    documents: DataFrame,
    phrases: Sequence[Template] = KEY_PHRASES,
    notices: Sequence[Template] = NOTICES,
    ngram_size: int = 3,
) -> DataFrame:
    """Summarize `license_spans` in one row per input row, including duplicate rows and null ids.

    Besides `doc_id` and `n_words`, the output describes the key `phrases` matched: their count (`n_base`), minimum
    and maximum start positions (`first_word`, `last_word`) and `base_labels`. `labels` also covers the `notices`.
    Both label columns are deduplicated, sorted and comma-separated. `score` is the highest span score. Texts with no
    matches, including null and empty ones, get a count of 0, null positions, empty labels and a score of 0.
    """
    spans = _verified_spans(documents, [*phrases, *notices], ngram_size)
    is_phrase = F.col("template.number") < len(phrases)
    match_summary = spans.groupBy("document").agg(
        F.count_if(is_phrase).alias("n_base"),
        F.min(F.when(is_phrase, F.col("first_word"))).alias("first_word"),
        F.max(F.when(is_phrase, F.col("first_word"))).alias("last_word"),
        F.collect_set(F.when(is_phrase, F.col("template.label"))).alias("base_labels"),
        F.collect_set("template.label").alias("labels"),
        F.max("score").alias("score"),
    )
    word_counts = documents.select(
        _document_key(), F.regexp_count("text", F.lit(_WORD_PATTERN)).alias("n_words")
    )
    return word_counts.join(match_summary, "document", "left").select(
        "document.doc_id",
        *[
            F.coalesce(name, F.lit(0)).cast("long").alias(name)
            for name in ("n_words", "n_base")
        ],
        "first_word",
        "last_word",
        *[
            F.concat_ws(",", F.sort_array(name)).alias(name)
            for name in ("base_labels", "labels")
        ],
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _document_key() -> Column:
    """Build a null-safe join key that distinguishes different texts with the same id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def _words() -> Column:
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words")


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode `words` into one row per n-gram of `width` words, with its start `position` and `hash`."""
    last_start = F.size("words") - F.col("width")
    exploded = df.withColumn(
        "position", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    return exploded.withColumn("hash", F.xxhash64(_ngram_at_position()))


def _ngram_at_position() -> Column:
    return F.slice("words", F.col("position") + 1, "width")


def _template_words(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Tokenize each `template` into `words` and set its n-gram `width`, dropping templates with no words."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARACTERS} characters of templates at a time"
        )
    records = [
        {"number": index, **template._asdict()}
        for index, template in enumerate(templates)
    ]
    templates_df = create_literal_df(
        spark, records, "number int, label string, text string, min_score double"
    )
    return (
        templates_df.select("*", _words())
        .filter(F.size("words") > 0)
        .select(
            F.struct(
                "number", "label", "min_score", F.size("words").alias("length")
            ).alias("template"),
            "words",
            F.least(F.size("words"), F.lit(ngram_size)).alias("width"),
        )
    )


def _find_ngram_hits(
    documents: DataFrame, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Find matching n-grams and their start offsets in the text (`position`) and the template (`place`)."""
    tokenized_templates = _template_words(documents.sparkSession, templates, ngram_size)
    widths = tokenized_templates.agg(F.collect_set("width")).first()[0]
    template_ngrams = _explode_ngrams(tokenized_templates).select(
        "template",
        "hash",
        F.col("position").alias("place"),
        _ngram_at_position().alias("gram"),
    )
    texts = documents.select(_document_key(), _words())
    text_ngrams = _explode_ngrams(
        texts.withColumn("width", F.explode(F.lit(sorted(widths)).cast("array<int>")))
    )
    hits = text_ngrams.join(F.broadcast(template_ngrams), "hash").filter(
        _ngram_at_position() == F.col("gram")
    )
    return hits.select("document", "template", "width", "position", "place")


def _group_diagonal_bands(hits: DataFrame) -> DataFrame:
    """Group `hits` into bands of diagonals whose gaps are within the template's insertion/deletion tolerance."""
    group_keys = ["document", "template", "width"]
    diagonals = hits.groupBy(
        *group_keys, (F.col("position") - F.col("place")).alias("diagonal")
    ).agg(F.collect_set(F.struct("position", "place")).alias("hits"))
    # Drop single-hit diagonals as noise, unless the template has only one n-gram.
    candidates = diagonals.filter(
        (F.size("hits") > 1) | (F.col("template.length") == F.col("width"))
    )
    window = Window.partitionBy(*group_keys).orderBy("diagonal")
    max_gap = F.col("template.length") * (1 / F.col("template.min_score") - 1)
    gaps = candidates.withColumn(
        "apart", F.col("diagonal") - F.lag("diagonal").over(window) > max_gap
    )
    banded = gaps.withColumn("band", F.count_if("apart").over(window))
    return banded.groupBy(*group_keys, "band").agg(
        F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits")
    )


def _verified_spans(
    documents: DataFrame, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Chain each band's hits that advance in both text and template, and keep spans scoring at least `min_score`."""
    if ngram_size < 1 or not all(0 < template.min_score <= 1 for template in templates):
        raise ValueError(
            "a gram needs a word, and a template a least score above 0 and up to 1"
        )
    width = F.col("width")
    first_hit = F.col("hits")[0]

    def extend_chain(chain: Column, hit: Column) -> Column:
        new_words = F.least(
            width, hit["position"] - chain["position"], hit["place"] - chain["place"]
        )
        return F.when(
            new_words > 0, hit.withField("found", chain["found"] + new_words)
        ).otherwise(chain)

    chained = _group_diagonal_bands(
        _find_ngram_hits(documents, templates, ngram_size)
    ).select(
        "document",
        "template",
        "width",
        first_hit["position"].cast("long").alias("first_word"),
        F.aggregate("hits", first_hit.withField("found", width), extend_chain).alias(
            "chain"
        ),
    )
    spans = chained.withColumn(
        "last_word", (F.col("chain.position") + width - 1).cast("long")
    )
    length = F.greatest("template.length", F.col("last_word") - F.col("first_word") + 1)
    return spans.withColumn("score", F.col("chain.found") / length).filter(
        "score >= template.min_score"
    )
