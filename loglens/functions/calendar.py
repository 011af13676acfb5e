"""Calendar parts of a wall-clock time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names in the order of Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday",
                 "Thursday", "Friday", "Saturday"]


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name of the calendar date of ``ts``; NULL for NULL.

    The name is looked up from ``dayofweek`` rather than formatted, so no time
    zone or locale takes part.
    """
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    # try_element_at, not element_at: on Spark 4.1 element_at of a literal
    # array returns the last element for a NULL index.
    return F.try_element_at(names, F.dayofweek(ts))


def day_of_month(ts: Column | str) -> Column:
    return F.dayofmonth(ts)


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(ts)


def calendar_year(ts: Column | str) -> Column:
    return F.year(ts)
