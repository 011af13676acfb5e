"""The log consumer: topic -> decode -> drop end markers -> parse -> per-batch reports.

The consumer is a ``foreachBatch`` handler.  For every non-empty micro-batch
it decodes and parses the messages once, persists that batch, writes each
configured report to ``<out>/<report>/batch_id=N`` (overwrite, so a replayed
batch replaces its own output) and releases the batch again.  Reports of
different batches are never merged.

Progress lives in the query's checkpoint, so a consumer restarted on the same
checkpoint continues with the next batch number and replays at most the batch
that was running when it stopped.

End marker: a message whose text is exactly ``end_of_file`` is removed from
the data; the batch holding it is processed in full, then the consumer asks
to stop, and ``await_consumer`` stops the query from the calling thread.  A
batch that starts after that request is refused before it writes anything,
so it is neither written nor committed and is read again by the next run.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions import clf
from loglens.functions.messages import END_MARKER, is_marker, message_text
from loglens.sources.sinks import write_report

# Text of the error that refuses a batch started after the end marker.
STOP_AFTER_MARKER = "loglens: batch refused, the stream ended at an end marker"

Report = Callable[[DataFrame, int], DataFrame]


def decode(messages: DataFrame) -> DataFrame:
    """Messages with their payload decoded to text in ``value``."""
    return messages.withColumn("value", message_text(F.col("value")))


def parse_messages(messages: DataFrame, end_marker: str | None = END_MARKER) -> DataFrame:
    """Decoded messages with an ``is_marker`` flag and the seven parsed fields."""
    text = decode(messages)
    marker = F.lit(False) if end_marker is None else is_marker(F.col("value"), end_marker)
    return text.select("partition", "offset", "value", marker.alias("is_marker"),
                       *clf.log_fields(F.col("value")))


def drop_markers(messages: DataFrame, end_marker: str = END_MARKER) -> DataFrame:
    """Decoded messages without the end markers (text merely containing it stays)."""
    return decode(messages).where(~is_marker(F.col("value"), end_marker))


class LogConsumer:
    """A ``foreachBatch`` handler writing one folder per report and batch.

    ``reports`` maps a report name to a function of (parsed batch, batch id)
    returning the report rows; the parsed batch has ``partition``, ``offset``,
    ``value`` (the text) and the seven log fields, markers already removed.
    """

    def __init__(self, out_root: str, reports: Mapping[str, Report],
                 end_marker: str | None = END_MARKER):
        self.out_root = out_root
        self.reports = dict(reports)
        self.end_marker = end_marker
        self.marker_seen = threading.Event()
        self.batches: list[int] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.marker_seen.is_set():
            raise RuntimeError(STOP_AFTER_MARKER)
        if batch.isEmpty():
            return
        parsed = parse_messages(batch, self.end_marker).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            has_marker = self.end_marker is not None and not parsed.where("is_marker").isEmpty()
            logs = parsed.where(~F.col("is_marker")).drop("is_marker")
            for name, report in self.reports.items():
                write_report(report(logs, batch_id), self.out_root, name, batch_id)
            self.batches.append(batch_id)
            if has_marker:
                self.marker_seen.set()
        finally:
            parsed.unpersist()


def start_consumer(stream: DataFrame, consumer: Callable[[DataFrame, int], None],
                   checkpoint: str, trigger: str | None = None,
                   name: str | None = None) -> StreamingQuery:
    """Start ``consumer`` on ``stream``.

    ``trigger`` None processes what is available now and then stops; a
    duration such as ``"10 seconds"`` keeps polling at that interval.
    """
    writer = stream.writeStream.foreachBatch(consumer).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def await_consumer(query: StreamingQuery, consumer: LogConsumer | None = None,
                   timeout: float | None = None, poll: float = 0.1) -> None:
    """Wait until the query ends by itself, the consumer saw an end marker, or ``timeout``."""
    import time

    deadline = None if timeout is None else time.monotonic() + timeout
    try:
        while query.isActive:
            if consumer is not None and consumer.marker_seen.is_set():
                query.stop()
                break
            if deadline is not None and time.monotonic() > deadline:
                query.stop()
                break
            query.awaitTermination(poll)
        query.awaitTermination()
    except StreamingQueryException as e:
        if STOP_AFTER_MARKER not in str(e):
            raise
