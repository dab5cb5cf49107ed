"""Tokenization and normalization of titles, abstracts and names.

A word is a maximal run of Unicode letters and decimal digits.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{Nd}]"

# Legal entity suffixes stripped from organization names.
LEGAL_FORMS = ("inc", "llc", "ltd", "co", "corp", "corporation", "gmbh")
# Generational suffixes that distinguish relatives with the same name.
GENERATION_SUFFIXES = ("jr", "sr", "ii", "iii", "iv")

# Maps accented Latin letters to base letters: those with an NFD decomposition, plus three letters with a stroke.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
} | {"ø": "o", "đ": "d", "ł": "l"}


def words(*texts: Column | str) -> Column:
    """Tokenize the texts into lowercase words, preserving order. Null text yields no words.

    Tokenization happens first because lowercasing can introduce combining marks, which are not letters.
    """
    return F.transform(
        F.regexp_extract_all(F.concat_ws(" ", *texts), F.lit(_WORD_PATTERN), 0),
        lambda word: F.lower(word),
    )


def contains_whole_word(text: Column | str, term: Column | str) -> Column:
    """Check whether `term` occurs literally in `text` with no letter or digit directly before or after it."""
    escaped_term = F.replace(term, F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    pattern = F.concat(
        F.lit(rf"(?:\A|{_WORD_SEPARATOR_PATTERN})\Q"),
        escaped_term,
        F.lit(rf"\E(?:\z|{_WORD_SEPARATOR_PATTERN})"),
    )
    return F.regexp_like(text, pattern)


def organization_name(text: Column | str) -> Column:
    """Normalize an organization name to space-separated lowercase words without trailing legal suffixes.

    Return null if no words remain.
    """
    tokens = words(text)
    last_non_suffix_position = F.array_max(
        F.transform(
            tokens, lambda word, index: F.when(~word.isin(*LEGAL_FORMS), index + 1)
        )
    )
    return F.array_join(F.slice(tokens, 1, last_non_suffix_position), " ")


def person_name(first_name: Column, last_name: Column) -> Column:
    """Build a match key from the first given name and the surname, ignoring case, accents,
    punctuation and generational suffixes. Return null if either part is missing."""

    def normalize_and_tokenize(text: Column) -> Column:
        normalized = F.lower(F.regexp_replace(text, r"\p{M}", ""))
        return words(
            F.translate(
                normalized, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
            )
        )

    surname = F.array_join(
        F.filter(
            normalize_and_tokenize(last_name),
            lambda word: ~word.isin(*GENERATION_SUFFIXES),
        ),
        "",
    )
    return F.concat(
        F.get(normalize_and_tokenize(first_name), 0),
        F.lit(" "),
        F.when(surname != "", surname),
    )


def generation(last_name: Column) -> Column:
    """Return the lowercase generational suffix that `person_name` strips, or null if there is none."""
    return F.get(
        F.array_intersect(words(last_name), F.lit(list(GENERATION_SUFFIXES))), 0
    )
