"""The log topic as a Structured Streaming source.

In production the topic is Kafka (``format="kafka"``, the
``spark-sql-kafka-0-10`` package on the classpath).  Any file format holding
the same columns can stand in for it: files are taken oldest first, and
``maxFilesPerTrigger`` plays the part of ``maxOffsetsPerTrigger``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

# Columns of a topic stored as files: the Kafka source's columns.
MESSAGE_SCHEMA = StructType([
    StructField("offset", LongType()),
    StructField("partition", IntegerType()),
    StructField("timestamp", TimestampType()),
    StructField("timestamp_type", IntegerType()),
    StructField("topic", StringType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
])

# What a consumer needs of each message.
MESSAGE_COLUMNS = ["partition", "offset", "timestamp", "value"]


def single_file_glob(path: str) -> str:
    """A glob that matches exactly ``path``: the file stream source wants a folder or a glob."""
    folder, name = posixpath.split(path.rstrip("/"))
    return f"{folder}/[{name[0]}]{name[1:]}"


def read_message_stream(spark: SparkSession, fmt: str = "kafka", topic: str = "weblog",
                        path: str | None = None, options: dict[str, str] | None = None,
                        schema: StructType = MESSAGE_SCHEMA) -> DataFrame:
    """Subscribe to ``topic`` from its earliest message.

    ``options`` pass straight to the source: rate limits
    (``maxOffsetsPerTrigger``, ``maxFilesPerTrigger``), ``kafka.group.id``,
    ``kafka.bootstrap.servers`` and so on.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        return (spark.readStream.format("kafka").option("subscribe", topic)
                .options(**opts).load())
    stream = spark.readStream.format(fmt).schema(schema).options(**opts).load(path)
    if topic is not None and "topic" in stream.columns:
        stream = stream.where(F.col("topic") == topic)
    return stream


def messages(stream: DataFrame) -> DataFrame:
    """The message columns a consumer uses, in a fixed order."""
    return stream.select(*MESSAGE_COLUMNS)
