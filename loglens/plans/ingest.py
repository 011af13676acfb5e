"""Batch ingestion of raw access-log files into the typed log table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from loglens.operators.parsing import parse_access_log
from loglens.sources.text_files import read_lines


def ingest_log_files(spark: SparkSession, paths: str | Iterable[str], out: str,
                     line_sep: str | None = "\n") -> DataFrame:
    """Read plain and compressed log files, parse every line, write the typed table.

    One row per line of every file (bad lines included), keyed by the file's
    path and the line's number, with the seven parsed fields; written as
    Parquet to ``out`` and returned as read back.  The default separator is
    LF only, so a CR before it stays part of the line, as stored.  An existing
    ``out`` is an error: nothing already there is replaced.
    """
    lines = read_lines(spark, paths, line_sep=line_sep)
    keep = [c for c in lines.columns if c != "value"]
    parse_access_log(lines, keep=keep).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
