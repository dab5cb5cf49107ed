"""Extraction specs, which define a document filter, the fields to select and the page size.

A spec is JSON of the form ``{"q": filter, "o": {"per_page": n}, "f": [field, ...]}``. A filter is `_and` or `_or`
over a list of filters, `_gte` or `_lt` over ``{"patent_date": day}``, or `_contains` over ``{field: text}``.
``{{ ds }}`` and ``{{ next_ds }}`` in a string are placeholders for the start and end of the extraction window.
"""

from __future__ import annotations

import json
import operator
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantmill.functions.values import real_day
from grantmill.schemas import ALL_FIELDS, CHILD_LIST_BY_FIELD

DEFAULT_PER_PAGE = 10_000

_PLACEHOLDER = re.compile(r"\{\{\s*(ds|next_ds)\s*\}\}")
_LOGICAL_OPERATORS = ("_and", "_or")
_DATE_OPERATORS = {"_gte": operator.ge, "_lt": operator.lt}


class InvalidSpecError(ValueError):
    """Raised when a spec fails validation. The message gives the reason."""


@dataclass(frozen=True)
class Spec:
    """A validated extraction spec."""

    condition: dict[str, Any]
    fields: tuple[str, ...] = ALL_FIELDS
    per_page: int = DEFAULT_PER_PAGE

    def __post_init__(self) -> None:
        _validate_filter(self.condition)
        for field in self.fields:
            _validate_field(field)
        if type(self.per_page) is not int or self.per_page < 1:
            raise InvalidSpecError(
                f"per_page must be a positive integer, not {self.per_page!r}"
            )

    @classmethod
    def from_json(cls, text: str) -> Spec:
        """Parse a spec from JSON, defaulting to all fields if none are listed."""
        try:
            content = json.loads(text)
        except json.JSONDecodeError as error:
            raise InvalidSpecError(f"not complete JSON: {error}") from error
        if not isinstance(content, dict) or "q" not in content:
            raise InvalidSpecError(
                "a spec must be a JSON object with a filter under 'q'"
            )
        fields = content.get("f") or list(ALL_FIELDS)
        options = content.get("o") or {}
        if not isinstance(fields, list) or not isinstance(options, dict):
            raise InvalidSpecError("'f' must be a list and 'o' an object")
        return cls(
            content["q"], tuple(fields), options.get("per_page", DEFAULT_PER_PAGE)
        )

    def matches(
        self, start: date | Column, end: date | Column, ignore_case: bool = False
    ) -> Column:
        """Return a predicate that is true for documents matching the filter in this window, else false or null."""
        window = {
            "ds": F.lit(start).cast("string"),
            "next_ds": F.lit(end).cast("string"),
        }
        return _compile_filter(self.condition, window, ignore_case)

    def request(self, start: date, end: date) -> dict[str, Any]:
        """Build the search service request, replacing the placeholders with this window's dates."""
        window = {"ds": start.isoformat(), "next_ds": end.isoformat()}
        condition = _PLACEHOLDER.sub(
            lambda match: window[match[1]], json.dumps(self.condition)
        )
        return {
            "q": json.loads(condition),
            "o": {"per_page": self.per_page},
            "f": list(self.fields),
        }


def _get_single_entry(value: Any, description: str) -> tuple[str, Any]:
    if not isinstance(value, dict) or len(value) != 1:
        raise InvalidSpecError(
            f"{description} must be an object with exactly one key, not {value!r}"
        )
    return next(iter(value.items()))


def _validate_field(field: Any) -> None:
    if field not in ALL_FIELDS:
        raise InvalidSpecError(f"documents have no field {field!r}")


def _is_iso_date(text: str) -> bool:
    try:
        return date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def _validate_filter(condition: Any) -> None:
    name, operand = _get_single_entry(condition, "a filter")
    if name in _LOGICAL_OPERATORS:
        if not isinstance(operand, list):
            raise InvalidSpecError(f"{name} needs a list of filters")
        for subfilter in operand:
            _validate_filter(subfilter)
        return
    if name != "_contains" and name not in _DATE_OPERATORS:
        raise InvalidSpecError(f"unknown operator {name!r}")
    field, text = _get_single_entry(operand, f"the operand of {name}")
    _validate_field(field)
    if not isinstance(text, str):
        raise InvalidSpecError(f"{name} needs text, not {text!r}")
    if name in _DATE_OPERATORS and field != "patent_date":
        raise InvalidSpecError(f"{name} applies only to patent_date, not to {field}")
    if name in _DATE_OPERATORS and not (
        _PLACEHOLDER.fullmatch(text) or _is_iso_date(text)
    ):
        raise InvalidSpecError(f"{name} needs a yyyy-MM-dd day, not {text!r}")


def _render_placeholders(text: str, window: dict[str, Column]) -> Column:
    """Replace the placeholders with the window's dates. The regex split puts placeholder names at odd indices."""
    tokens = _PLACEHOLDER.split(text)
    if len(tokens) == 1:
        return F.lit(text)
    return F.concat(
        *[
            window[token] if index % 2 else F.lit(token)
            for index, token in enumerate(tokens)
        ]
    )


def _combine_predicates(
    predicates: Sequence[Column], op: Callable[[Column, Column], Column]
) -> Column:
    """Combine predicates as a balanced tree, since a chain of thousands would overflow the analyzer's stack."""
    mid = len(predicates) // 2
    return (
        op(
            _combine_predicates(predicates[:mid], op),
            _combine_predicates(predicates[mid:], op),
        )
        if mid
        else predicates[0]
    )


def _contains_any(
    field: str, substrings: Sequence[Column], ignore_case: bool
) -> Column:
    """Check whether a field contains any of the substrings. A child field matches if any array element does."""

    def contains_substring(text: Column) -> Column:
        if ignore_case:
            return _combine_predicates(
                [
                    F.lower(text).contains(F.lower(substring))
                    for substring in substrings
                ],
                operator.or_,
            )
        return _combine_predicates(
            [text.contains(substring) for substring in substrings], operator.or_
        )

    return (
        F.exists(f"{CHILD_LIST_BY_FIELD[field].name}.{field}", contains_substring)
        if field in CHILD_LIST_BY_FIELD
        else contains_substring(F.col(field))
    )


def _compile_or_filter(
    conditions: Sequence[dict[str, Any]], window: dict[str, Column], ignore_case: bool
) -> Column:
    """Compile an `_or` filter, grouping substring checks by field so a watch list scans a child array only once."""
    predicates = []
    substrings_by_field = defaultdict(list)
    for condition in conditions:
        if "_contains" in condition:
            [(field, text)] = condition["_contains"].items()
            substrings_by_field[field].append(_render_placeholders(text, window))
        else:
            predicates.append(_compile_filter(condition, window, ignore_case))
    predicates += [
        _contains_any(field, substrings, ignore_case)
        for field, substrings in substrings_by_field.items()
    ]
    return _combine_predicates(predicates or [F.lit(False)], operator.or_)


def _compile_filter(
    condition: dict[str, Any], window: dict[str, Column], ignore_case: bool
) -> Column:
    [(name, operand)] = condition.items()
    if name == "_and":
        return _combine_predicates(
            [_compile_filter(subfilter, window, ignore_case) for subfilter in operand]
            or [F.lit(True)],
            operator.and_,
        )
    if name == "_or":
        return _compile_or_filter(operand, window, ignore_case)
    [(field, text)] = operand.items()
    if name == "_contains":
        return _contains_any(field, [_render_placeholders(text, window)], ignore_case)
    # Valid ISO dates sort chronologically as strings, and the string comparison is pushed down to the Parquet scan.
    return (
        _DATE_OPERATORS[name](F.col(field), _render_placeholders(text, window))
        & real_day(field).isNotNull()
    )
