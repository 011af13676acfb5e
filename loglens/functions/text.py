"""Word pieces of a text line.

A line is lower-cased (Unicode default case mapping) and cut at every space,
CR and LF; a tab or any other character does not cut, and adjacent cuts give
empty pieces.  A word is a piece with every character but ``a-z`` and ``0-9``
deleted, kept only when something is left.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters a cleaned line keeps: word characters and separators.
KEPT_RUN = "[a-z0-9 \r\n]+"


def _cut(line: Column) -> Column:
    """Cut at every separator (space, CR, LF).

    CR and LF are first turned into spaces with ``translate`` so that the cut
    is a one-character ``split``, which Java splits without compiling a
    pattern for every row.
    """
    return F.split(F.translate(line, "\r\n", "  "), " ", -1)


def pieces(line: Column | str) -> Column:
    """All pieces of the lower-cased line, empty ones included, in order."""
    return _cut(F.lower(line))


def clean_line(line: Column | str) -> Column:
    """The lower-cased line with every character but a-z, 0-9, space, CR and LF deleted.

    Built as the concatenation of the runs that are kept
    (``regexp_extract_all`` + ``array_join``), which gives the same text as
    deleting the rest with ``regexp_replace`` at a fraction of the cost.
    """
    return F.array_join(F.regexp_extract_all(F.lower(line), F.lit(KEPT_RUN), 0), "")


def cleaned_words(line: Column | str) -> Column:
    """The non-empty cleaned pieces of a line, in order, without positions.

    A cleaned line holds only word characters and separators, so its
    non-empty pieces are exactly its runs of word characters.
    """
    return F.regexp_extract_all(clean_line(line), F.lit("[a-z0-9]+"), 0)


def cleaned_pieces(line: Column | str) -> Column:
    """The cleaned pieces of a line, position for position equal to ``pieces``.

    Deleting characters never adds or removes a separator, so cleaning the
    whole line first and cutting it afterwards gives the same pieces at the
    same positions as cutting first, with one regex pass per line instead of
    one per piece.
    """
    return _cut(clean_line(line))
