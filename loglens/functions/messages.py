"""Message payloads of the log topic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The payload a producer sends after the last line of a log.
END_MARKER = "end_of_file"


def message_text(value: Column | str) -> Column:
    """The payload decoded as UTF-8; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(F.col(value).cast("string") if isinstance(value, str)
                             else value.cast("string"))


def is_marker(text: Column | str, marker: str = END_MARKER) -> Column:
    """True only for a message whose text is exactly the marker (never NULL)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(t == F.lit(marker), F.lit(False))


def payload(line: Column | str) -> Column:
    """A line stripped of outer white space and encoded as UTF-8 bytes."""
    from loglens.functions.clf import strip_line
    return F.encode(strip_line(line), "UTF-8")
