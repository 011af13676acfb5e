"""Traffic, status, host, endpoint, daily and hourly reports of a parsed log.

Every report is a grouped count over a few pruned columns of the parsed log.
Grouped counts aggregate partially on the map side, so a hot key (one crawler
host making a large share of all requests) costs one row per map task in the
shuffle, not one row per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import calendar
from loglens.operators.topk import key_order, ranked, top_k, top_k_per_group, top_values
from loglens.plans.workspace import materialize

NOT_FOUND = 404
OK = 200


def with_status(logs: DataFrame, code: int = NOT_FOUND) -> DataFrame:
    """Rows whose status equals ``code`` (NULL status is dropped)."""
    return logs.filter(F.col("status") == code)


def without_status(logs: DataFrame, code: int = OK) -> DataFrame:
    """Rows whose status is known and differs from ``code`` (redirects included)."""
    return logs.filter(F.col("status") != code)


def status_frequency(logs: DataFrame) -> DataFrame:
    """Requests per status, ordered by status, NULL first."""
    return logs.groupBy("status").count().orderBy(F.col("status").asc_nulls_first())


def status_log_frequency(logs: DataFrame) -> DataFrame:
    """Requests per status with the natural logarithm of the count."""
    return status_frequency(logs).withColumn("log_count", F.log(F.col("count")))


def status_by_frequency(logs: DataFrame) -> DataFrame:
    """Statuses ranked by count, highest first; ties by status, NULL first.

    Statuses are three-digit codes, so the ranked table has at most 1,001 rows.
    """
    return ranked(logs.groupBy("status").count(), "count", ["status"]).orderBy("rank")


def distinct_count(logs: DataFrame, col: str) -> DataFrame:
    """One row: the number of distinct values of ``col``, NULL counting as one."""
    return logs.select(col).distinct().agg(F.count(F.lit(1)).alias("count"))


def column_stats(df: DataFrame, col: str) -> DataFrame:
    """Min, max, mean, sample deviation and count of ``col`` as one row
    (``min_<col>``, ``max_<col>``, ``mean_<col>``, ``std_<col>``, ``count_<col>``)."""
    c = F.col(col)
    return df.agg(
        F.min(c).alias(f"min_{col}"),
        F.max(c).alias(f"max_{col}"),
        F.avg(c).alias(f"mean_{col}"),
        F.stddev_samp(c).alias(f"std_{col}"),
        F.count(c).alias(f"count_{col}"),
    )


def describe_column(df: DataFrame, col: str) -> DataFrame:
    """The statistics of ``column_stats`` as five (summary, value) rows, values as DOUBLE.

    Unlike ``DataFrame.describe``, values stay numeric, and the deviation is
    NULL for a single row.
    """
    stats = column_stats(df, col)
    names = [("count", f"count_{col}"), ("mean", f"mean_{col}"), ("stddev", f"std_{col}"),
             ("min", f"min_{col}"), ("max", f"max_{col}")]
    rows = [F.struct(F.lit(label).alias("summary"), F.col(c).cast("double").alias("value"))
            for label, c in names]
    return stats.select(F.inline(F.array(*rows)))


def content_size_stats(logs: DataFrame) -> DataFrame:
    """Min, max, mean, sample deviation and count of ``content_size`` as one row."""
    return column_stats(logs, "content_size")


def describe_content_size(logs: DataFrame) -> DataFrame:
    """The statistics of ``content_size_stats`` as five (summary, value) rows."""
    return describe_column(logs, "content_size")


def host_days(logs: DataFrame) -> DataFrame:
    """Distinct (host, day of month) pairs."""
    return logs.select("host", calendar.day_of_month(F.col("time")).alias("day")).distinct()


def daily_unique_hosts(logs: DataFrame) -> DataFrame:
    """Distinct hosts per day of month (NULL host and NULL day are values)."""
    return (host_days(logs).groupBy("day").count()
            .orderBy(F.col("day").asc_nulls_first()))


def daily_requests(logs: DataFrame) -> DataFrame:
    """Requests per day of month; rows without time form the NULL day."""
    return (logs.groupBy(calendar.day_of_month(F.col("time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("total_reqs"))
            .orderBy(F.col("day").asc_nulls_first()))


def daily_requests_per_host(logs: DataFrame) -> DataFrame:
    """Requests, distinct hosts and their ratio per day of month.

    Two grouped counts: requests per (day, host), then per day the sum of
    those counts (requests) and their number (hosts, a NULL host counting as
    one).  A hot host is one row per map task after the first partial count,
    and no join of two daily tables is needed.
    """
    day = calendar.day_of_month(F.col("time"))
    per_host = (logs.where(F.col("time").isNotNull())
                .groupBy(day.alias("day"), F.col("host")).agg(F.count(F.lit(1)).alias("n")))
    return (per_host.groupBy("day")
            .agg(F.sum("n").cast("bigint").alias("total_reqs"),
                 F.count(F.lit(1)).alias("total_hosts"))
            .withColumn("avg_reqs", F.try_divide(F.col("total_reqs").cast("double"),
                                                 F.col("total_hosts")))
            .orderBy("day"))


def not_found_count(logs: DataFrame) -> DataFrame:
    return with_status(logs).agg(F.count(F.lit(1)).alias("count"))


def not_found_by_hour(logs: DataFrame) -> DataFrame:
    """404 responses per hour of day, ordered by hour, NULL first."""
    return (with_status(logs).groupBy(calendar.hour_of_day(F.col("time")).alias("hour"))
            .count().orderBy(F.col("hour").asc_nulls_first()))


def endpoint_weekday_groups(logs: DataFrame) -> DataFrame:
    """Requests per (weekday name, endpoint), unordered; NULLs form groups."""
    return (logs.groupBy(calendar.weekday_name(F.col("time")).alias("day_of_week"),
                         F.col("endpoint"))
            .count().select("day_of_week", "endpoint", "count"))


def endpoint_weekday_counts(logs: DataFrame) -> DataFrame:
    """Requests per (weekday name, endpoint), highest count first."""
    return endpoint_weekday_groups(logs).orderBy(
        F.col("count").desc(), *key_order(["endpoint", "day_of_week"]))


def busiest_endpoint_weekday(logs: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` busiest (weekday, endpoint) pairs over the whole log."""
    return top_k(endpoint_weekday_groups(logs), "count", ["endpoint", "day_of_week"], k)


def top_endpoint_per_weekday(logs: DataFrame, k: int = 1) -> DataFrame:
    """For each weekday (NULL included) the ``k`` most requested endpoints."""
    counts = endpoint_weekday_groups(logs)
    return (top_k_per_group(counts, ["day_of_week"], "count", ["endpoint"], k)
            .select("day_of_week", "endpoint", "count")
            .orderBy(F.col("day_of_week").asc_nulls_first(), F.col("count").desc(),
                     F.col("endpoint").asc_nulls_first()))


def fewest_not_found_years(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` years with the fewest 404s; years without one are absent."""
    counts = (with_status(logs).where(F.col("time").isNotNull())
              .groupBy(calendar.calendar_year(F.col("time")).alias("year")).count())
    return top_k(counts, "count", ["year"], k, descending=False)


def top_hosts(logs: DataFrame, k: int = 10) -> DataFrame:
    return top_values(logs, "host", k)


def top_endpoints(logs: DataFrame, k: int = 20) -> DataFrame:
    return top_values(logs, "endpoint", k)


def top_error_endpoints(logs: DataFrame, k: int = 10) -> DataFrame:
    """Endpoints with the most responses other than 200 (redirects count)."""
    return top_values(without_status(logs, OK), "endpoint", k)


def top_not_found(logs: DataFrame, key: str, k: int = 20) -> DataFrame:
    return top_values(with_status(logs, NOT_FOUND), key, k)


def broken_links(logs: DataFrame) -> DataFrame:
    """404 responses per missing endpoint and the page that links to it (``referer``)."""
    linked = with_status(logs).where(F.col("endpoint").isNotNull() & F.col("referer").isNotNull())
    return linked.groupBy("endpoint", "referer").agg(
        F.count(F.lit(1)).alias("count"), F.max("time").alias("last_time"))


PAUSE = "30 minutes"


def _first_of_visit(start: str, before: Column, pause: str) -> Column:
    """``start`` if it lies more than a pause after ``before``, the end of what the host did last."""
    return F.when(before.isNull() | (F.col(start) > before + F.expr(f"INTERVAL {pause}")), F.col(start)).alias("first")


def visit_moments(logs: DataFrame) -> DataFrame:
    """Timed requests of one host for one endpoint in the same second, counted: host, time, endpoint and requests."""
    return logs.where(F.col("time").isNotNull()).groupBy("host", "time", "endpoint").agg(F.count(F.lit(1)).alias("requests"))


def visit_stretches(moments: DataFrame, pause: str = PAUSE) -> DataFrame:
    """Moments put together within each clock hour: host, begun, endpoint, requests and ended.

    This spreads a host with a large share of the log over many tasks.  All endpoints of one stretch have its begun.
    """
    hourly = Window.partitionBy("host", "hour").orderBy("time")
    known = moments.where(F.col("host").isNotNull()).withColumn("hour", F.date_trunc("hour", "time"))
    known = known.select("*", _first_of_visit("time", F.lag("time").over(hourly), pause))
    known = known.withColumn("begun", F.max("first").over(hourly))
    # A stretch lies in one hour; naming the hour too lets the rows stay where the window put them.
    return (known.groupBy("host", "hour", "begun", "endpoint")
            .agg(F.sum("requests").alias("requests"), F.max("time").alias("ended")).drop("hour"))


def joined_stretches(stretches: DataFrame, pause: str = PAUSE) -> DataFrame:
    """Stretches no more than a pause apart as one visit: host, started, endpoint, requests, and ended, the end of the visit.

    Stretches may overlap, as those of lines that arrive in several parts do.
    """
    earlier = Window.partitionBy("host").orderBy("begun")
    spans = stretches.groupBy("host", "begun").agg(F.max("ended").alias("ended"))
    before = F.max("ended").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select("host", "begun", "ended", _first_of_visit("begun", before, pause))
    spans = spans.select("host", "begun", "ended", F.max("first").over(earlier).alias("started"))
    spans = spans.select("host", "begun", "started", F.max("ended").over(Window.partitionBy("host", "started")).alias("ended"))
    return (stretches.drop("ended").join(spans, ["host", "begun"]).groupBy("host", "started", "endpoint")
            .agg(F.sum("requests").alias("requests"), F.max("ended").alias("ended")))


def visits_of(joined: DataFrame) -> DataFrame:
    """One row per visit from its endpoints."""
    return joined.groupBy("host", "started").agg(F.max("ended").alias("ended"), F.sum("requests").alias("requests"),
                                                 F.count("endpoint").alias("endpoints"))


def host_visits(logs: DataFrame, pause: str = PAUSE) -> DataFrame:
    """Visits of each host: its requests with no gap longer than ``pause``."""
    return visits_of(joined_stretches(materialize(visit_stretches(visit_moments(logs), pause), "visit-stretches"), pause))


def last_ok_before(logs: DataFrame, code: int = NOT_FOUND) -> DataFrame:
    """For each request with status ``code``, the last one with status 200 for its endpoint before it.

    ``logs`` has line_id, endpoint, time and status.  Returns line_id, endpoint, time, ok_time and ok_line_id
    (the largest of that second), both NULL if the endpoint had not worked before.  Each day of an endpoint is searched on its own; only
    its last success is carried to later days, so a busy endpoint is spread over many tasks.
    """
    ok = F.when(F.col("status") == OK, F.struct(F.col("time").alias("ok_time"), F.col("line_id").alias("ok_line_id")))
    known = logs.where(F.col("endpoint").isNotNull() & F.col("time").isNotNull() & F.col("status").isin(code, OK))
    known = known.select("line_id", "endpoint", "time", "status", F.to_date("time").alias("date"), ok.alias("ok"))
    # Equal times are no earlier ones: the order is by whole seconds, up to the second before.
    second = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', time)")
    today = Window.partitionBy("endpoint", "date").orderBy(second).rangeBetween(Window.unboundedPreceding, -1)
    days = known.groupBy("endpoint", "date").agg(F.max("ok").alias("last"))
    earlier = Window.partitionBy("endpoint").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("endpoint", "date", F.max("last").over(earlier).alias("carried")).where("carried is not null")
    found = known.withColumn("same_day", F.max("ok").over(today)).where(F.col("status") == code)
    found = found.join(days, ["endpoint", "date"], "left").withColumn("before", F.coalesce("same_day", "carried"))
    return found.select("line_id", "endpoint", "time", "before.ok_time", "before.ok_line_id")


def size_percentiles(logs: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Requests, and median, 95th and 99th percentile of the response size, per endpoint.

    Each task sums up an endpoint's sizes in a small quantile sketch, and sketches are merged, so a busy endpoint needs no
    sort.  A percentile is a size that occurs, off by at most one in ``accuracy`` of the endpoint's requests.  A missing size is 0.
    """
    size = F.coalesce("content_size", F.lit(0))
    found = logs.where(F.col("endpoint").isNotNull()).groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.percentile_approx(size, [0.5, 0.95, 0.99], accuracy).alias("p"))
    return found.select("endpoint", "requests", *(F.col("p")[i].alias(name) for i, name in enumerate(("p50", "p95", "p99"))))
