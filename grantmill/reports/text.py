"""Text reports on patent titles and abstracts: trending words and keyword search."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantmill.functions.text import words
from grantmill.operators.dedupe import top_per_key
from grantmill.operators.releases import dated_patents, get_latest_patents
from grantmill.scratch import materialize
from grantmill.session import create_literal_df

# Standard BM25 parameters: k1 (term frequency saturation) and b (document length normalisation).
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75


def emerging_title_words(
    releases: DataFrame, top_n: int = 20, min_patents: int = 5
) -> DataFrame:
    """Return each year's top title words by growth in patent count, skipping years with no prior-year data."""
    patents = dated_patents(
        releases, F.array_distinct(words("patent_title")).alias("words")
    )
    # `explode_outer` emits a null for a title with no words, so its year still counts as having patents.
    occurrences = patents.select("grant_year", F.explode_outer("words").alias("word"))
    counts = materialize(
        occurrences.groupBy("grant_year", "word").agg(F.count("*").alias("patents"))
    )
    comparable_years = [
        row.grant_year + 1 for row in counts.select("grant_year").distinct().collect()
    ]

    previous_year_window = (
        Window.partitionBy("word").orderBy("grant_year").rangeBetween(-1, -1)
    )
    word_growth = (
        counts.dropna(subset=["word"])
        .withColumn(
            "previous",
            F.coalesce(F.sum("patents").over(previous_year_window), F.lit(0)),
        )
        .filter(
            F.col("grant_year").isin(comparable_years)
            & (F.col("patents") >= min_patents)
        )
        .withColumn("growth", F.expr("(patents + 1) / (previous + 1)"))
    )
    return top_per_key(
        word_growth, ["grant_year"], [F.desc("growth"), "word"], top_n, "word_rank"
    )


def keyword_search(
    releases: DataFrame, queries: Sequence[str], top_n: int = 20
) -> DataFrame:
    """Return the top patents for each search query, ranked by BM25 over title and abstract.

    The text is scanned once for all queries. Only each patent's document length and matched words are shuffled.
    """
    queries_df = create_literal_df(
        releases.sparkSession, [{"text": query} for query in queries], "text string"
    )
    query_words = dict(queries_df.select("text", words("text")).collect())
    vocabulary = sorted({word for tokens in query_words.values() for word in tokens})

    tokenized = releases.withColumn("words", words("patent_title", "patent_abstract"))
    patents = materialize(
        get_latest_patents(
            tokenized,
            F.size("words").alias("length"),
            F.filter("words", lambda word: word.isin(vocabulary)).alias("found"),
        )
    )
    doc_count, mean_length, *doc_freqs = patents.agg(
        F.count("*"),
        F.avg("length"),
        *[F.count_if(F.array_contains("found", word)) for word in vocabulary],
    ).first()
    idf = {
        word: math.log(1 + (doc_count - freq + 0.5) / (freq + 0.5))
        for word, freq in zip(vocabulary, doc_freqs)
    }
    length_norm = _SATURATION * (
        1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * F.col("length") / (mean_length or 1)
    )

    def score_word(word: str) -> Column:
        term_freq = F.size("found") - F.size(F.array_remove("found", word))
        return idf[word] * (_SATURATION + 1) * term_freq / (term_freq + length_norm)

    def build_hit(query: str) -> Column:
        score = sum(map(score_word, query_words[query]), F.lit(0.0))
        return F.struct(
            F.lit(query).alias("search_text"), "patent_number", score.alias("score")
        )

    hits = (
        patents.filter(F.size("found") > 0)
        .select(F.inline(F.array(*map(build_hit, query_words))))
        .filter("score > 0")
    )
    return top_per_key(
        hits,
        ["search_text"],
        [F.round("score", 9).desc(), "patent_number"],
        top_n,
        "hit_rank",
    )
