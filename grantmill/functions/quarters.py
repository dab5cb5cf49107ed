"""Calendar quarter functions. All operate on dates, so they are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantmill.functions.values import as_column


def quarter_start(day: Column | str) -> Column:
    """Return the first day of the quarter containing `day`."""
    return F.trunc(day, "quarter")


def quarter_end(day: Column | str) -> Column:
    """Return the exclusive end of the quarter containing `day`, i.e. the first day of the next quarter."""
    return F.add_months(quarter_start(day), 3)


def quarter_number(day: Column | str) -> Column:
    """Return a sequential index that increases by one each quarter."""
    return F.year(day) * 4 + F.quarter(day) - 1


def start_of_numbered_quarter(quarter_index: Column | str) -> Column:
    """Return the first day of the quarter with the given `quarter_number` index."""
    quarter_index = as_column(quarter_index)
    return F.make_date(
        F.floor(quarter_index / 4).cast("int"), quarter_index % 4 * 3 + 1, F.lit(1)
    )
