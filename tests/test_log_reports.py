"""Every log report against its DuckDB check statement, on two data sets."""

import pytest
from pyspark.sql import functions as F

from loglens.operators import reports
from loglens.plans import log_reports as L
from tests.compare import assert_same_rows, duck_rows

CASES = {
    "parse_log_time": (L.parse_log_time, L.PARSE_LOG_TIME_SQL),
    "weekday_name": (L.weekday_name, L.WEEKDAY_NAME_SQL),
    "calendar_parts": (L.calendar_parts, L.CALENDAR_PARTS_SQL),
    "incomplete_rows": (L.incomplete_rows, L.INCOMPLETE_ROWS_SQL),
    "fill_content_size": (L.fill_content_size, L.FILL_CONTENT_SIZE_SQL),
    "filter_not_found": (L.filter_not_found, L.FILTER_NOT_FOUND_SQL),
    "filter_non_ok": (L.filter_non_ok, L.FILTER_NON_OK_SQL),
    "table_shape": (L.table_shape, L.TABLE_SHAPE_SQL),
    "null_line_count": (L.null_line_count, L.NULL_LINE_COUNT_SQL),
    "null_counts": (L.null_counts, L.NULL_COUNTS_SQL),
    "log_quality_audit": (L.log_quality_audit, L.LOG_QUALITY_AUDIT_SQL),
    "content_size_stats": (L.content_size_stats, L.CONTENT_SIZE_STATS_SQL),
    "describe_content_size": (L.describe_content_size, L.DESCRIBE_CONTENT_SIZE_SQL),
    "status_frequency": (L.status_frequency, L.STATUS_FREQUENCY_SQL),
    "status_log_frequency": (L.status_log_frequency, L.STATUS_LOG_FREQUENCY_SQL),
    "status_by_frequency": (L.status_by_frequency, L.STATUS_BY_FREQUENCY_SQL),
    "distinct_status_count": (L.distinct_status_count, L.DISTINCT_STATUS_COUNT_SQL),
    "unique_host_count": (L.unique_host_count, L.UNIQUE_HOST_COUNT_SQL),
    "host_days": (L.host_days, L.HOST_DAYS_SQL),
    "daily_unique_hosts": (L.daily_unique_hosts, L.DAILY_UNIQUE_HOSTS_SQL),
    "daily_requests": (L.daily_requests, L.DAILY_REQUESTS_SQL),
    "daily_requests_per_host": (L.daily_requests_per_host, L.DAILY_REQUESTS_PER_HOST_SQL),
    "not_found_count": (L.not_found_count, L.NOT_FOUND_COUNT_SQL),
    "not_found_by_hour": (L.not_found_by_hour, L.NOT_FOUND_BY_HOUR_SQL),
    "endpoint_weekday_counts": (L.endpoint_weekday_counts, L.ENDPOINT_WEEKDAY_COUNTS_SQL),
    "busiest_endpoint_weekday": (L.busiest_endpoint_weekday, L.BUSIEST_ENDPOINT_WEEKDAY_SQL),
    "top_endpoint_per_weekday": (L.top_endpoint_per_weekday, L.TOP_ENDPOINT_PER_WEEKDAY_SQL),
    "fewest_not_found_years": (L.fewest_not_found_years, L.FEWEST_NOT_FOUND_YEARS_SQL),
    "top_hosts": (L.top_hosts, L.TOP_HOSTS_SQL),
    "top_endpoints": (L.top_endpoints, L.TOP_ENDPOINTS_SQL),
    "top_error_endpoints": (L.top_error_endpoints, L.TOP_ERROR_ENDPOINTS_SQL),
    "top_not_found_endpoints": (L.top_not_found_endpoints, L.TOP_NOT_FOUND_ENDPOINTS_SQL),
    "top_not_found_hosts": (L.top_not_found_hosts, L.TOP_NOT_FOUND_HOSTS_SQL),
    "host_visits": (L.host_visits, L.HOST_VISITS_SQL),
    "last_ok_before_not_found": (L.last_ok_before_not_found, L.LAST_OK_BEFORE_NOT_FOUND_SQL),
    "broken_links": (L.broken_links, L.BROKEN_LINKS_SQL),
    "parse_access_log": (L.parse_access_log, L.PARSE_ACCESS_LOG_SQL),
}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_root, name, data):
    job, sql = CASES[name]
    root = f"{data_root}/{data}"
    assert_same_rows(job(spark, root), duck_rows(root, sql))


def test_stored_reports_equal_the_single_reports(spark, data_root):
    root = f"{data_root}/odd"
    got = L.report_parsed_log(spark, root).collect()
    for name in L.STORED_REPORTS:
        _, item, count = L.STORED_REPORTS[name]
        want = [r.asDict() for r in getattr(L, name)(spark, root).collect()]
        text = lambda value: None if value is None else str(value)
        assert sorted(((r.day_of_week, r["item"], r["count"]) for r in got if r.report == name), key=str) == sorted(
            ((text(r.get("day_of_week")), text(r[item]), r[count]) for r in want), key=str)


def test_percentiles_are_sizes_near_their_rank(spark, data_root):
    logs = L.parsed_logs(spark, f"{data_root}/sf0.01").where("endpoint is not null").select("endpoint", F.coalesce("content_size", F.lit(0)).alias("size"))
    sizes = {r.endpoint: sorted(r.sizes) for r in logs.groupBy("endpoint").agg(F.collect_list("size").alias("sizes")).collect()}
    got = L.endpoint_size_percentiles(spark, f"{data_root}/sf0.01").collect()
    assert {r.endpoint: r.requests for r in got} == {e: len(s) for e, s in sizes.items()}
    for r in got:
        own = sizes[r.endpoint]
        for share, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert value in own and sum(s < value for s in own) <= (share + 0.01) * len(own)
            assert sum(s <= value for s in own) >= (share - 0.01) * len(own)


def test_visits_run_on_over_full_hours(spark):
    times = ["2024-01-01 10:50:00", "2024-01-01 11:20:00", "2024-01-01 11:20:00", "2024-01-01 11:50:01",
             "2024-01-01 12:20:01", "2024-01-01 14:00:00"]
    logs = spark.createDataFrame([("h", t, e) for t, e in zip(times, ["/a", "/a", "/b", None, "/c", "/c"])],
                                 "host string, time string, endpoint string")
    visits = reports.host_visits(logs.withColumn("time", F.col("time").cast("timestamp_ntz")))
    got = sorted((str(r.started), str(r.ended), r.requests, r.endpoints) for r in visits.collect())
    assert got == [(times[0], times[1], 3, 2), (times[3], times[4], 2, 1), (times[5], times[5], 1, 1)]
