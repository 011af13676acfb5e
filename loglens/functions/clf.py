"""Common Log Format (CLF) field extraction as Spark column expressions.

A CLF line looks like::

    host ident user [dd/Mon/yyyy:HH:mm:ss +zzzz] "METHOD endpoint PROTOCOL" status size

Every field is matched on its own, so one malformed field never hides the
others; a field that does not match is NULL.  All work is done by built-in
expressions (``regexp_extract``, ``split``, ``replace``, ``try_cast``), which
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a line before matching:
# space, tab, carriage return, line feed, vertical tab and form feed.
OUTER_WHITESPACE = " \t\r\n\x0b\x0c"

# English month abbreviations of the CLF time stamp, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# The host is the first of three space-separated tokens that precede " [".
HOST_PATTERN = r"^(\S+) \S+ \S+ \["
# The first bracketed time stamp; the month is checked against the list above.
TIME_PATTERN = (r"\[([0-9]{2}/[^/]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2})"
                r" [+-][0-9]{4}\]")
# The quoted request right after the first '] "': two or three tokens without
# spaces or quotes.  The atomic group pins the match to that first '] "'.
REQUEST_PATTERN = r'(?s)^(?>.*?\] ")([^ "]+ [^ "]+(?: [^ "]+)?)"'
# The status: the first quote, space and three digits followed by a space or
# the end of the line.
STATUS_PATTERN = r'" ([0-9]{3})(?: |\z)'
# The size: the digits after that first status and one space.
CONTENT_SIZE_PATTERN = r'(?s)^(?>.*?" [0-9]{3} )([0-9]+)(?: |\z)'
# The first of two quoted texts that close the line.
REFERER_PATTERN = r' "([^"]*)" "[^"]*"\z'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _extract(c: Column, pattern: str, group: int = 1) -> Column:
    """regexp_extract that yields NULL instead of '' when nothing matched."""
    return F.nullif(F.regexp_extract(c, pattern, group), F.lit(""))


def strip_line(line: Column | str) -> Column:
    """The line without leading and trailing white space."""
    return F.trim(_col(line), F.lit(OUTER_WHITESPACE))


def host(line: Column | str) -> Column:
    return _extract(strip_line(line), HOST_PATTERN)


def log_time(line: Column | str) -> Column:
    """Wall-clock TIMESTAMP_NTZ of the first CLF time stamp; the offset is ignored.

    NULL when there is no stamp, the month is not one of ``MONTH_ABBREVIATIONS``
    (case matters) or the date or time is impossible (31 Feb, hour 24,
    second 60).  A time in a daylight-saving gap is kept as written because no
    time zone is involved.
    """
    stamp = _extract(strip_line(line), TIME_PATTERN)
    return time_from_stamp(stamp)


# The parts of a ``dd/Mon/yyyy:HH:mm:ss`` stamp, reordered to ``yyyy-Mon-dd HH:mm:ss``.
STAMP_PARTS = r"^([0-9]{2})/([^/]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})$"
STAMP_TO_ISO = "$3-$2-$1 $4:$5:$6"


def time_from_stamp(stamp: Column) -> Column:
    """Convert ``dd/Mon/yyyy:HH:mm:ss`` text to TIMESTAMP_NTZ, NULL if invalid.

    The stamp is referenced once: it is reordered to ISO layout, the month
    name is replaced by its number, and a ``try_cast`` validates the result
    (31 Feb, hour 24, second 60 or an unknown month give NULL).  A single
    reference matters because a filter on ``time`` is evaluated without
    common-subexpression elimination.
    """
    iso = F.regexp_replace(stamp, STAMP_PARTS, STAMP_TO_ISO)
    for number, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        iso = F.replace(iso, F.lit(f"-{name}-"), F.lit(f"-{number:02d}-"))
    return iso.try_cast("timestamp_ntz")


def request_parts(line: Column | str) -> Column:
    """The request split into its two or three tokens (NULL if malformed)."""
    return F.split(_extract(strip_line(line), REQUEST_PATTERN), " ")


def method(line: Column | str) -> Column:
    return F.try_element_at(request_parts(line), F.lit(1))


def endpoint(line: Column | str) -> Column:
    return F.try_element_at(request_parts(line), F.lit(2))


def protocol(line: Column | str) -> Column:
    return F.try_element_at(request_parts(line), F.lit(3))


def status(line: Column | str) -> Column:
    return _extract(strip_line(line), STATUS_PATTERN).try_cast("int")


def content_size(line: Column | str) -> Column:
    """Response size in bytes; '-' or a value beyond 64 bits gives NULL."""
    return _extract(strip_line(line), CONTENT_SIZE_PATTERN).try_cast("bigint")


def referer(line: Column | str) -> Column:
    """The referring page of a line that ends in "referer" "user-agent"; none or '-' gives NULL."""
    return F.nullif(_extract(strip_line(line), REFERER_PATTERN), F.lit("-"))


# Output columns of a parsed log row, in order.
LOG_FIELDS = ["host", "method", "endpoint", "protocol", "status", "content_size", "time"]


def log_fields(line: Column | str) -> list[Column]:
    """The seven parsed fields of a CLF line, aliased with ``LOG_FIELDS``."""
    parts = request_parts(line)
    return [
        host(line).alias("host"),
        F.try_element_at(parts, F.lit(1)).alias("method"),
        F.try_element_at(parts, F.lit(2)).alias("endpoint"),
        F.try_element_at(parts, F.lit(3)).alias("protocol"),
        status(line).alias("status"),
        content_size(line).alias("content_size"),
        log_time(line).alias("time"),
    ]
