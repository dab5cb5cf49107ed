"""Substring matching of watch list terms against text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantmill.operators.skew import salted_join
from grantmill.scratch import materialize

# Up to this many terms are inlined in the query plan as a literal. Longer lists use a join instead.
MAX_INLINE_TERMS = 500
_PREFIX_LENGTH = 4


class WatchList:
    """The distinct values of a table's `term` column, matched as literal substrings."""

    def __init__(self, terms_df: DataFrame, max_inline_terms: int = MAX_INLINE_TERMS):
        self.terms = terms_df.select("term").distinct()
        collected_terms = [
            row.term for row in terms_df.select("term").take(max_inline_terms + 1)
        ]
        self._inline = (
            sorted(set(collected_terms))
            if len(collected_terms) <= max_inline_terms
            else None
        )

    def match(self, df: DataFrame, column: str, ignore_case: bool = False) -> DataFrame:
        """Return each row once per term found in `column`, adding a `term` column. Null text never matches."""

        def normalize_case(text: Column) -> Column:
            return F.lower(text) if ignore_case else text

        texts_df = df.filter(F.col(column).isNotNull()).withColumn(
            "_text", normalize_case(F.col(column))
        )
        if self._inline is None:
            matches_df = _match_by_prefix(
                texts_df,
                self.terms.withColumn("_needle", normalize_case(F.col("term"))),
            )
        else:
            terms = F.lit(self._inline).cast("array<string>")
            matched_terms = F.filter(
                terms, lambda term: F.col("_text").contains(normalize_case(term))
            )
            matches_df = texts_df.withColumn("term", F.explode(matched_terms))
        return matches_df.select(*df.columns, "term")


def _match_by_prefix(texts_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Join each text's character n-grams to term prefixes, then filter the candidates on the full term.

    A term shorter than `_PREFIX_LENGTH` is its own prefix and does not shorten the prefixes of other terms.
    """
    prefixes_df = terms_df.dropna().withColumn(
        "_anchor", F.substring("_needle", 1, _PREFIX_LENGTH)
    )

    def extract_ngrams(length: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length("_text") - length + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.substring("_text", start, length))

    prefix_lengths = F.lit(
        prefixes_df.agg(F.collect_set(F.length("_anchor"))).first()[0]
    ).cast("array<int>")
    distinct_ngrams = F.array_distinct(
        F.flatten(F.transform(prefix_lengths, extract_ngrams))
    )
    ngrams_df = materialize(texts_df.withColumn("_anchor", F.explode(distinct_ngrams)))
    candidates_df = salted_join(ngrams_df, prefixes_df, ["_anchor"])
    return candidates_df.filter(F.col("_text").contains(F.col("_needle")))
