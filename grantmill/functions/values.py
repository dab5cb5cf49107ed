"""Strict string parsers that return null on invalid input, and hashing helpers for long strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Casts alone are too lenient: they accept "2021-2-2", " 7" and "NaN".
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_UNSIGNED_INT_PATTERN = r"\A[0-9]{1,9}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def _read(text: Column | str, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def real_day(text: Column | str) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format, or return null."""
    return _read(text, _DATE_PATTERN, "date")


def whole_number(text: Column | str) -> Column:
    """Parse a string of one to nine ASCII digits as an integer, or return null."""
    return _read(text, _UNSIGNED_INT_PATTERN, "int")


def parse_decimal(text: Column | str) -> Column:
    """Parse digits with an optional minus sign and optional fractional part as a double, or return null."""
    return _read(text, _DECIMAL_PATTERN, "double")


def fingerprint(*texts: Column | str) -> Column:
    """Hash several strings with SHA-256, preserving value boundaries and distinguishing null from empty."""
    return F.unhex(F.sha2(F.to_json(F.array(*texts)), 256))


def short_form(text: Column | str) -> Column:
    """Return a compact equality key: the string itself if under 64 bytes, otherwise its SHA-256 digest."""
    text = as_column(text)
    return F.when(F.octet_length(text) < 64, text).otherwise(F.sha2(text, 256))


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
