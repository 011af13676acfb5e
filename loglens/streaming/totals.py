"""Running totals of a log stream, kept in the query's state from one micro-batch to the next.

Every micro-batch writes what its totals have become to ``<out>/<report>/batch_id=N``, so a reader
finds complete results at any time, and a replayed batch replaces its own folder.  The state lies in
the checkpoint.  For many keys choose the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps them off the executors' heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions import calendar, clf
from loglens.sources.sinks import write_report
from loglens.streaming.consumer import drop_markers

WEEKDAY_TOTALS = "weekday_totals"
HOURLY_REQUESTS = "hourly_requests"
# How long an hour waits for late lines before it is closed and forgotten.
WAIT = "24 hours"
PARTITIONS = "spark.sql.shuffle.partitions"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _start(totals: DataFrame, out: str, name: str, mode: str, checkpoint: str, trigger: str | None) -> StreamingQuery:
    """Start a query whose state has no more partitions than the cluster has cores.

    Each partition of the state costs a task and some files in every micro-batch, however few totals it holds.  Their
    number is fixed when a checkpoint is new, and a restarted query keeps it.
    """
    writer = (totals.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(lambda rows, batch_id: write_report(rows, out, name, batch_id)))
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    spark = totals.sparkSession
    usual = spark.conf.get(PARTITIONS)
    # A query copies the session's settings when it starts.
    spark.conf.set(PARTITIONS, str(min(int(usual), spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS, usual)


def start_weekday_totals(messages: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Requests per weekday and endpoint of all messages so far, end markers left out.

    Each micro-batch adds its counts to those in the state and writes all totals.  Late and repeated
    messages count like any other; a missing weekday or endpoint is a value of its own.
    """
    line = F.col("value")
    logs = drop_markers(messages).select(calendar.weekday_name(clf.log_time(line)).alias("day_of_week"), clf.endpoint(line).alias("endpoint"))
    return _start(logs.groupBy("day_of_week", "endpoint").count(), out, WEEKDAY_TOTALS, "complete", checkpoint, trigger)


def read_latest_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals after the last finished micro-batch."""
    reports = spark.read.parquet(f"{out}/{WEEKDAY_TOTALS}")
    latest = reports.agg(F.max("batch_id")).first()[0]
    return reports.where(F.col("batch_id") == latest).select("day_of_week", "endpoint", "count")


def start_hourly_requests(logs: DataFrame, out: str, checkpoint: str, wait: str = WAIT, trigger: str | None = None) -> StreamingQuery:
    """Requests and 404s per clock hour of a stream of parsed lines (time, status).

    An hour stays open until a line ``wait`` later than its end has come; then its state is dropped, and lines
    for it are left out.  Lines without a time don't count.  Each micro-batch writes the hours that it changed.
    """
    # Log times have no zone: they are counted as seconds, whatever the session's zone.
    moment = F.timestamp_seconds(F.expr(f"timestampdiff(SECOND, {_EPOCH}, time)"))
    timed = logs.where("time is not null").select(moment.alias("moment"), "status").withWatermark("moment", wait)
    hours = timed.groupBy(F.window("moment", "1 hour").alias("window")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == 404).alias("not_found"))
    seconds = F.unix_seconds("window.start").alias("seconds")
    return _start(hours.select(seconds, "requests", "not_found"), out, HOURLY_REQUESTS, "update", checkpoint, trigger)


def read_hourly_requests(spark: SparkSession, out: str) -> DataFrame:
    """The last count of every hour, open hours included."""
    reports = spark.read.parquet(f"{out}/{HOURLY_REQUESTS}")
    last = reports.groupBy("seconds").agg(F.max_by(F.struct("requests", "not_found"), "batch_id").alias("last"))
    return last.select(F.expr(f"timestampadd(SECOND, seconds, {_EPOCH})").alias("hour"), "last.*")
