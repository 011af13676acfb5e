"""Storing each message of a topic once, although the topic may deliver it again.

Within a partition the first deliveries come in order of offset.  So whatever is not beyond the
highest offset seen has been stored before, however long ago, and one number per partition is all
that need be remembered.  Each micro-batch writes these numbers beside its requests, and a replayed
batch starts from those of the batch before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.messages import END_MARKER
from loglens.operators.joins import broadcast_if_small
from loglens.operators.parsing import LOG_FIELDS
from loglens.sources.sinks import report_path, write_report
from loglens.streaming.consumer import parse_messages

REQUESTS = "requests"
OFFSETS = "highest_offsets"


class OnceStore:
    """A ``foreachBatch`` handler that parses and stores the messages not seen before."""

    def __init__(self, out: str, end_marker: str | None = END_MARKER):
        self.out = out
        self.end_marker = end_marker

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = (spark.read.parquet(report_path(self.out, OFFSETS, batch_id - 1)) if batch_id
                else spark.createDataFrame([], "partition int, highest long"))
        new = (batch.join(broadcast_if_small(seen), "partition", "left")
               .where(F.col("highest").isNull() | (F.col("offset") > F.col("highest")))
               .dropDuplicates(["partition", "offset"]))
        requests = parse_messages(new, self.end_marker).where("not is_marker").select("partition", "offset", *LOG_FIELDS)
        write_report(requests, self.out, REQUESTS, batch_id)
        highest = batch.select("partition", F.col("offset").alias("highest")).union(seen)
        write_report(highest.groupBy("partition").agg(F.max("highest").alias("highest")), self.out, OFFSETS, batch_id)


def read_stored(spark: SparkSession, out: str) -> DataFrame:
    """All requests stored so far, by partition and offset of their message."""
    return spark.read.parquet(f"{out}/{REQUESTS}").select("partition", "offset", *LOG_FIELDS)
