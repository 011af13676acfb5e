"""Publishing the access log to the log topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.parsing import LOG_FIELDS
from loglens.plans.stream_jobs import PARSED, REPORTS, SCHEMAS
from loglens.plans.workspace import run_folder
from loglens.sources.sinks import publish_lines as publish
from loglens.sources.sinks import read_reports
from loglens.sources.tables import LOG_LINES, read_table
from loglens.streaming.consumer import LogConsumer, await_consumer, start_consumer

TOPIC_SCHEMA = "seq long, payload binary"


def publish_lines(spark: SparkSession, root: str) -> DataFrame:
    """Publish every non-NULL line, in file and line order, then the end marker.

    The topic here is a Parquet folder standing in for Kafka; each message
    keeps its publish position as ``seq``.  Returns the messages as published.
    """
    topic = f"{run_folder(spark, 'publish')}/topic"
    publish(read_table(spark, root, LOG_LINES), fmt="parquet", path=topic,
            order=["file_id", "line_no"])
    return spark.read.parquet(topic).select("seq", "payload")


def publish_and_store_log(spark: SparkSession, root: str, parts: int = 4) -> DataFrame:
    """Publish the log while a consumer reads the topic, parses each message and stores the requests.

    The consumer starts on an empty topic and stops after the batch that holds the end marker.  By then
    all messages are stored, as the marker is published last.  If publishing fails, the consumer is stopped and the
    error raised.  Returns the stored requests with ``seq``, their place in publish order.
    """
    run = run_folder(spark, "publish-and-store")
    topic = f"{run}/topic"
    spark.createDataFrame([], TOPIC_SCHEMA).write.parquet(topic)
    stream = spark.readStream.schema(TOPIC_SCHEMA).parquet(topic).select(
        F.lit(0).alias("partition"), F.col("seq").alias("offset"), F.col("payload").alias("value"))
    consumer = LogConsumer(run, {PARSED: REPORTS[PARSED]})
    query = start_consumer(stream, consumer, f"{run}/_checkpoint", trigger="1 second")
    try:
        publish(read_table(spark, root, LOG_LINES), fmt="parquet", path=topic, order=["file_id", "line_no"], parts=parts)
        await_consumer(query, consumer)
    finally:
        query.stop()
    stored = read_reports(spark, run, PARSED, SCHEMAS[PARSED])
    return stored.select(F.col("offset").alias("seq"), *LOG_FIELDS)


PUBLISH_LINES_SQL = r"""
WITH m AS (
  SELECT row_number() OVER (ORDER BY file_id, line_no) AS seq,
    encode(trim(value, chr(32) || chr(9) || chr(13) || chr(10) || chr(11) || chr(12))) AS payload
  FROM log_lines WHERE value IS NOT NULL)
SELECT seq, payload FROM m
UNION ALL SELECT (SELECT count(*) FROM m) + 1, encode('end_of_file')
"""
