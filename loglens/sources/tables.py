"""Loading the input tables of a data folder.

Each table is one Parquet dataset named ``<root>/<name>.parquet``.  Scans stay
lazy, so Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_LINES = "log_lines"
LOG_FILES = "log_files"
LOG_MESSAGES = "log_messages"
TEXT_LINES = "text_lines"
STOP_WORDS = "stop_words"
DOCUMENTS = "documents"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` from the folder ``root``.

    With ``spread=True`` a scan that yields fewer partitions than the cluster's
    default parallelism (a small file stored as one row group) is spread
    round-robin over that many partitions, so regex-heavy work downstream runs
    on every core.  Large tables already scan as many splits and are left as
    they are: spreading them would only add a shuffle of raw text.
    """
    df = spark.read.parquet(table_path(root, name))
    if spread:
        want = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < want:
            df = df.repartition(want)
    return df
