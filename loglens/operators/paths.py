"""Page paths that many hosts follow, grown one page at a time.

Where a host first completes a path decides which longer paths it can follow, so one row for each host and path is
kept: the earliest place at which it is complete.  The next page is looked for among the host's later requests of the
same hour and among the first request of every page in its later hours.  So no task needs the whole history of a busy
host.  Places are plain numbers, so that the earliest ones are kept while rows arrive, and no task has to sort all ways
to go on from a path.  A path can only be common if its beginning is and if each of its pages is; all else is dropped at every step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.joins import broadcast_if_small
from loglens.plans.workspace import materialize

#: A path is common if so many percent of all hosts follow it.
COMMON_PERCENT = 3
#: A place is a second since 1970 and, in so many bits, a rank among the host's requests of that second.
RANK_BITS = 25


def hour_of(place: str) -> Column:
    """The hour since 1970 that a place lies in."""
    return F.floor(F.shiftright(place, RANK_BITS) / 3600).alias("hour")


def page_requests(logs: DataFrame) -> DataFrame:
    """host, endpoint, hour (since 1970) and place in time of every request that has all of them."""
    known = logs.where(F.col("host").isNotNull() & F.col("endpoint").isNotNull() & F.col("time").isNotNull())
    second = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', time)")
    rank = F.dense_rank().over(Window.partitionBy("host", "second").orderBy("time", "line_id"))
    placed = known.select("host", "endpoint", "time", "line_id", second.alias("second"))
    placed = placed.select("host", "endpoint", (F.shiftleft("second", RANK_BITS) + rank).alias("at"))
    return placed.select("host", "endpoint", hour_of("at"), "at")


def page_changes(requests: DataFrame) -> DataFrame:
    """The ``requests`` for another page than the host's request before."""
    last = requests.groupBy("host", "hour").agg(F.max_by("endpoint", "at").alias("last"))
    carried = last.select("host", "hour", F.lag("last").over(Window.partitionBy("host").orderBy("hour")).alias("carried"))
    before = F.lag("endpoint").over(Window.partitionBy("host", "hour").orderBy("at"))
    marked = requests.withColumn("before", before).join(carried, ["host", "hour"])
    return marked.where(~F.coalesce("before", "carried").eqNullSafe(F.col("endpoint"))).select(*requests.columns)


def common_page_paths(logs: DataFrame, percent: int = COMMON_PERCENT) -> DataFrame:
    """Paths of two or more pages that at least ``percent`` % of the hosts follow, and how many do.

    ``logs`` has line_id, host, time and endpoint; rows without host, time or endpoint are left out.  A host follows a
    path if it requests these pages in this order, with or without others between them.  Requests for one page in a
    row count as one.  Returns path (pages joined by a space) and hosts.
    """
    requests = materialize(page_requests(logs), "page-requests")
    everyone = requests.select("host").distinct().count()

    def common(ends: DataFrame) -> DataFrame:
        counts = ends.groupBy("path").agg(F.count(F.lit(1)).alias("hosts"))
        return materialize(counts.where(F.col("hosts") * 100 >= everyone * percent), "common-paths")

    first = F.min("at").alias("at")
    ends = materialize(requests.groupBy("host", "endpoint").agg(first).select(
        "host", F.array("endpoint").alias("path"), hour_of("at"), "at"), "path-ends")
    paths = common(ends)
    pages = broadcast_if_small(paths.select(F.col("path")[0].alias("endpoint")))
    steps = materialize(page_changes(requests).join(pages, "endpoint"), "page-steps")
    hourly = materialize(steps.groupBy("host", "hour", "endpoint").agg(F.min("at").alias("at")), "page-hours")
    found = paths.limit(0)
    while not paths.isEmpty():
        begun = ends.join(broadcast_if_small(paths.select("path")), "path").select(
            "host", "path", F.col("hour").alias("end_hour"), F.col("at").alias("end"))
        same = steps.join(begun, (steps["host"] == begun["host"]) & (F.col("hour") == F.col("end_hour")) & (F.col("at") > F.col("end")))
        later = hourly.join(begun, (hourly["host"] == begun["host"]) & (F.col("hour") > F.col("end_hour")))
        grown = [part.select(begun["host"], "path", "endpoint", "at") for part in (same, later)]
        ends = materialize(grown[0].union(grown[1]).groupBy("host", "path", "endpoint").agg(first).select(
            "host", F.concat("path", F.array("endpoint")).alias("path"), hour_of("at"), "at"), "path-ends")
        paths = common(ends)
        found = found.union(paths)
    return found.select(F.concat_ws(" ", "path").alias("path"), "hosts")
