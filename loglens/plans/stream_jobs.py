"""Streaming jobs over the log topic.

The topic is read with the Structured Streaming file source standing in for
Kafka (``log_messages`` holds the Kafka source's columns), from the earliest
message, with ``availableNow``, in batches of bounded size: the query processes
what is there and stops, or stops after the batch holding an end marker, and is
then started again on its checkpoint until the topic is read to its end.  Every job writes below a
fresh run folder and returns what it wrote, read back, so the result is the
stream's final output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from loglens.functions.messages import message_text
from loglens.operators import reports
from loglens.plans.workspace import run_folder
from loglens.sources.messages import messages, read_message_stream, single_file_glob
from loglens.sources.sinks import read_reports
from loglens.sources.tables import LOG_MESSAGES, table_path
from loglens.streaming.consumer import LogConsumer, Report, await_consumer, start_consumer

TOPIC = "weblog"
# Bytes of topic files in one micro-batch; a larger file is a batch of its own.
BATCH_BYTES = 1 << 30

ENDPOINT_WEEKDAY = "endpoint_weekday"
BUSIEST_ENDPOINT_WEEKDAY = "busiest_endpoint_weekday"
NOT_FOUND_YEARS = "not_found_years"
MESSAGES = "messages"
PARSED = "parsed"
ASSIGNMENTS = "assignments"



def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


_S, _I, _L = StringType(), IntegerType(), LongType()
SCHEMAS = {
    ENDPOINT_WEEKDAY: _schema(("day_of_week", _S), ("endpoint", _S), ("count", _L)),
    BUSIEST_ENDPOINT_WEEKDAY: _schema(("day_of_week", _S), ("endpoint", _S), ("count", _L)),
    NOT_FOUND_YEARS: _schema(("year", _I), ("count", _L)),
    MESSAGES: _schema(("partition", _I), ("offset", _L), ("value", _S)),
    PARSED: _schema(("partition", _I), ("offset", _L), ("host", _S), ("method", _S),
                    ("endpoint", _S), ("protocol", _S), ("status", _I),
                    ("content_size", _L), ("time", TimestampNTZType())),
    ASSIGNMENTS: _schema(("partition", _I), ("offset", _L), ("host", _S), ("status", _I),
                         ("method", _S), ("prediction", _I)),
}

# Per-batch reports of the log consumer: (parsed batch, batch id) -> rows.
REPORTS: dict[str, Report] = {
    ENDPOINT_WEEKDAY: lambda logs, _: reports.endpoint_weekday_groups(logs),
    BUSIEST_ENDPOINT_WEEKDAY: lambda logs, _: reports.busiest_endpoint_weekday(logs, 1),
    NOT_FOUND_YEARS: lambda logs, _: reports.fewest_not_found_years(logs, 10),
    MESSAGES: lambda logs, _: logs.select("partition", "offset", "value"),
    PARSED: lambda logs, _: logs.select(*SCHEMAS[PARSED].fieldNames()),
}


def topic_stream(spark: SparkSession, root: str, options: dict[str, str] | None = None) -> DataFrame:
    """The ``log_messages`` table of ``root`` as a message stream."""
    path = single_file_glob(table_path(root, LOG_MESSAGES))
    return messages(read_message_stream(spark, fmt="parquet", topic=TOPIC, path=path,
                                        options=options or {"maxBytesPerTrigger": str(BATCH_BYTES)}))


def consume(spark: SparkSession, stream: DataFrame, out: str, names: list[str],
            extra: Mapping[str, Report] | None = None, trigger: str | None = None,
            checkpoint: str | None = None, kind: type[LogConsumer] = LogConsumer) -> LogConsumer:
    """Run the log consumer with the reports ``names`` (and ``extra``) to the first end marker or
    the end of the topic."""
    chosen = {n: REPORTS[n] for n in names}
    chosen.update(extra or {})
    consumer = kind(out, chosen)
    query = start_consumer(stream, consumer, checkpoint or f"{out}/_checkpoint", trigger)
    await_consumer(query, consumer)
    return consumer


def consume_all(spark: SparkSession, stream: DataFrame, out: str, names: list[str],
                extra: Mapping[str, Report] | None = None, kind: type[LogConsumer] = LogConsumer) -> None:
    """Run the consumer again after each end marker, from where it stopped, to the end of the topic."""
    while consume(spark, stream, out, names, extra, kind=kind).marker_seen.is_set():
        pass


def _consume_tables(spark: SparkSession, root: str, job: str, names: list[str]) -> str:
    out = run_folder(spark, job)
    consume_all(spark, topic_stream(spark, root), out, names)
    return out


def _file_sink(stream: DataFrame, out: str) -> DataFrame:
    query = (stream.writeStream.format("parquet").option("path", f"{out}/data")
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return stream.sparkSession.read.parquet(f"{out}/data")


def stream_source(spark: SparkSession, root: str) -> DataFrame:
    """Every message once, raw, with the source's partition, offset and timestamp."""
    out = run_folder(spark, "stream-source")
    return _file_sink(topic_stream(spark, root), out).select(
        "partition", "offset", "timestamp", "value")


def stream_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every message once, markers included, with its payload decoded to text."""
    out = run_folder(spark, "stream-decode")
    decoded = topic_stream(spark, root).select(
        "partition", "offset", message_text(F.col("value")).alias("value"))
    return _file_sink(decoded, out)


def stream_end_marker(spark: SparkSession, root: str) -> DataFrame:
    """Non-marker messages, decoded; the stream stops after the batch holding a marker."""
    out = _consume_tables(spark, root, "stream-end-marker", [MESSAGES])
    return read_reports(spark, out, MESSAGES, SCHEMAS[MESSAGES]).drop("batch_id")


def stream_parse(spark: SparkSession, root: str) -> DataFrame:
    """Non-marker messages parsed into the seven log fields, as in batch."""
    out = _consume_tables(spark, root, "stream-parse", [PARSED])
    return read_reports(spark, out, PARSED, SCHEMAS[PARSED]).drop("batch_id")


def stream_endpoint_weekday(spark: SparkSession, root: str) -> DataFrame:
    out = _consume_tables(spark, root, "stream-endpoint-weekday", [ENDPOINT_WEEKDAY])
    return read_reports(spark, out, ENDPOINT_WEEKDAY, SCHEMAS[ENDPOINT_WEEKDAY])


def stream_busiest_endpoint_weekday(spark: SparkSession, root: str) -> DataFrame:
    out = _consume_tables(spark, root, "stream-busiest", [BUSIEST_ENDPOINT_WEEKDAY])
    return read_reports(spark, out, BUSIEST_ENDPOINT_WEEKDAY, SCHEMAS[BUSIEST_ENDPOINT_WEEKDAY])


def stream_not_found_years(spark: SparkSession, root: str) -> DataFrame:
    out = _consume_tables(spark, root, "stream-not-found-years", [NOT_FOUND_YEARS])
    return read_reports(spark, out, NOT_FOUND_YEARS, SCHEMAS[NOT_FOUND_YEARS])


def consume_log_stream(spark: SparkSession, root: str) -> DataFrame:
    """The log consumer: both per-batch reports, stopping at the end marker.

    Returns the endpoint-weekday report as written; the yearly 404 report
    lies beside it under ``not_found_years``.
    """
    out = _consume_tables(spark, root, "log-consumer", [ENDPOINT_WEEKDAY, NOT_FOUND_YEARS])
    return read_reports(spark, out, ENDPOINT_WEEKDAY, SCHEMAS[ENDPOINT_WEEKDAY])


class ReplayedConsumer(LogConsumer):
    """A consumer that handles every batch twice, as a restart does with an uncommitted one."""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        LogConsumer(self.out_root, self.reports, self.end_marker)(batch, batch_id)
        super().__call__(batch, batch_id)


def sink_parquet_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch report folders, with every batch written a second time.

    The second write replaces the folder of its batch, so the report reads back as from one run.
    """
    out = run_folder(spark, "sink-parquet-batch")
    consume_all(spark, topic_stream(spark, root), out, [ENDPOINT_WEEKDAY], kind=ReplayedConsumer)
    return read_reports(spark, out, ENDPOINT_WEEKDAY, SCHEMAS[ENDPOINT_WEEKDAY])


def stream_cluster_requests(spark: SparkSession, root: str) -> DataFrame:
    """The clustering consumer: fit k-means once, label the requests of every batch.

    Beside the assignments it writes, per batch, the busiest endpoint and
    weekday and the ten years with the fewest 404s.
    """
    from loglens.streaming.clustering import BatchClusterer

    out = run_folder(spark, "stream-clusters")
    clusterer = BatchClusterer(f"{out}/_model")
    consume_all(spark, topic_stream(spark, root), out, [BUSIEST_ENDPOINT_WEEKDAY, NOT_FOUND_YEARS],
                extra={ASSIGNMENTS: clusterer})
    return read_reports(spark, out, ASSIGNMENTS, SCHEMAS[ASSIGNMENTS])
