"""Visits of client hosts while log lines stream in.

Each micro-batch joins its requests to the visits still open and gives out those that no line in time
can extend.  Open visits are a table of their own, written by each batch for the next one: it holds
what hosts did in the last day or so, however long the log.  A replayed batch starts from the table
of the batch before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.reports import PAUSE, joined_stretches, visit_moments, visit_stretches, visits_of
from loglens.plans.workspace import materialize
from loglens.sources.sinks import report_path, write_report

VISITS = "visits"
OPEN = "open_visits"
LATEST = "latest_time"
WAIT = "24 hours"


class VisitTracker:
    """A ``foreachBatch`` handler for parsed lines (host, time, endpoint).

    A line is late if it lies ``wait`` or more before the latest time of earlier batches; late lines are left
    out.  A visit is over once a line extending it would be late.
    """

    def __init__(self, out: str, wait: str = WAIT, pause: str = PAUSE):
        self.out, self.wait, self.pause = out, F.expr(f"INTERVAL {wait}"), pause

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select("host", "time", "endpoint")
        before = spark.read.parquet(report_path(self.out, LATEST, batch_id - 1)).first()[0] if batch_id else None
        if before is not None:
            new = new.where(F.col("time") > F.lit(before).cast("timestamp_ntz") - self.wait)
        new = materialize(visit_moments(new), "visit-moments")
        write_report(new.agg(F.greatest(F.max("time"), F.lit(before).cast("timestamp_ntz")).alias("latest")), self.out, LATEST, batch_id)
        latest = spark.read.parquet(report_path(self.out, LATEST, batch_id)).first()[0]

        stretches = visit_stretches(new, self.pause)
        if batch_id:
            carried = spark.read.parquet(report_path(self.out, OPEN, batch_id - 1))
            stretches = stretches.unionByName(carried.withColumnRenamed("started", "begun"))
        joined = materialize(joined_stretches(materialize(stretches, "visit-stretches"), self.pause), "visits")
        over = F.col("ended") + F.expr(f"INTERVAL {self.pause}") <= F.lit(latest).cast("timestamp_ntz") - self.wait
        done = F.coalesce(over, F.lit(False))
        write_report(visits_of(joined.where(done)), self.out, VISITS, batch_id)
        write_report(joined.where(~done), self.out, OPEN, batch_id)


def read_visits(spark: SparkSession, out: str) -> DataFrame:
    """All visits given out, and those still open after the last finished micro-batch."""
    over = spark.read.parquet(f"{out}/{VISITS}").drop("batch_id")
    last = spark.read.parquet(f"{out}/{LATEST}").agg(F.max("batch_id")).first()[0]
    return over.unionByName(visits_of(spark.read.parquet(report_path(out, OPEN, last))))
