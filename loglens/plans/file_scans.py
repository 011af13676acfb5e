"""The lines of the access-log files, per file, from the line table and the file catalogue.

``log_lines`` holds the lines of every log file in file order, and
``log_files`` names each file with its path and codec.  Joining them gives
each line its file's path; a NULL line (which no text file can store) is
kept as NULL.  Real files are read with ``loglens.sources.text_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.joins import broadcast_if_small
from loglens.sources.tables import LOG_FILES, LOG_LINES, read_table


def lines_of_files(lines: DataFrame, files: DataFrame, codec: str | None = None) -> DataFrame:
    """(path, line_no, value) of every line whose file has ``codec`` (any codec if None)."""
    catalogue = files.select("file_id", "path", "codec")
    if codec is not None:
        catalogue = catalogue.where(F.col("codec") == codec)
    joined = lines.join(broadcast_if_small(catalogue.drop("codec")), "file_id")
    return joined.select("path", "line_no", "value")


def gzip_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the gzip-compressed log files, with their file's path."""
    return lines_of_files(read_table(spark, root, LOG_LINES), read_table(spark, root, LOG_FILES), "gzip")


GZIP_LOG_LINES_SQL = (
    "SELECT path, line_no, value FROM log_lines JOIN log_files USING (file_id) WHERE codec = 'gzip'")


def all_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of all log files, plain and gzip, with their file's path."""
    return lines_of_files(read_table(spark, root, LOG_LINES), read_table(spark, root, LOG_FILES))


ALL_LOG_LINES_SQL = "SELECT path, line_no, value FROM log_lines JOIN log_files USING (file_id)"
