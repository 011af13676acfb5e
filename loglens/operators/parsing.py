"""Turning raw access-log lines into typed log rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import calendar, clf

LOG_FIELDS = clf.LOG_FIELDS


def parse_access_log(lines: DataFrame, keep: Sequence[str] = ("line_id",),
                     value: str = "value") -> DataFrame:
    """One typed row per line: ``keep`` columns, then the seven CLF fields.

    No row is dropped: a NULL, empty or unparseable line gives NULL fields.
    Works unchanged on a streaming DataFrame.  Each field is its own
    expression, so a query that needs two fields only evaluates two patterns.
    """
    line = F.col(value)
    return lines.select(*[F.col(c) for c in keep], *clf.log_fields(line))


def with_log_time(df: DataFrame, stamp_col: str = "timestamp") -> DataFrame:
    """Replace a ``dd/Mon/yyyy:HH:mm:ss`` text column with the TIMESTAMP_NTZ ``time``."""
    return df.withColumn("time", clf.time_from_stamp(F.col(stamp_col))).drop(stamp_col)


def log_time_of_lines(lines: DataFrame, keep: Sequence[str] = ("line_id",),
                      value: str = "value") -> DataFrame:
    """The wall-clock time of every line, offset ignored."""
    return lines.select(*[F.col(c) for c in keep], clf.log_time(F.col(value)).alias("time"))


def with_weekday(logs: DataFrame, time_col: str = "time") -> DataFrame:
    """Add ``day_of_week``, the full English weekday name of the time."""
    return logs.withColumn("day_of_week", calendar.weekday_name(F.col(time_col)))


def with_calendar(logs: DataFrame, time_col: str = "time") -> DataFrame:
    """Add day of month, hour of day and year of the time (NULL for NULL)."""
    t = F.col(time_col)
    return logs.withColumns({
        "day": calendar.day_of_month(t),
        "hour": calendar.hour_of_day(t),
        "year": calendar.calendar_year(t),
    })
