"""Batch jobs over the access log.

Each job reads ``log_lines`` from ``root``, parses every line (copies and
repeated lines included) and returns one report.  Parsing is a projection, so
Catalyst prunes it to the fields a report uses, and nothing is cached.

Beside most jobs sits its check SQL (DuckDB dialect, over the tables as
views of the same names): an independent statement of the result, used by the
tests.  It parses lines its own way, without the Spark code's patterns.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import clf
from loglens.operators import parsing, paths, quality, reports
from loglens.plans.workspace import run_folder
from loglens.sources.tables import LOG_LINES, read_table

def log_lines(spark: SparkSession, root: str, spread: bool = True) -> DataFrame:
    """The raw lines; ``spread`` for jobs that parse them (see ``read_table``)."""
    return read_table(spark, root, LOG_LINES, spread=spread)


def parsed_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every line of ``log_lines`` as a typed row, keyed by ``line_id``."""
    return parsing.parse_access_log(log_lines(spark, root))


# Parsed log rows in DuckDB: one row per log_lines row, the seven fields NULL
# when they do not match.
PARSED_LOGS_SQL = r"""
WITH src AS (
  SELECT line_id, trim(value, chr(32) || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) AS v
  FROM log_lines
), pieces AS (
  SELECT line_id, v,
    nullif(regexp_extract(v, '^([^ \t\n\x0B\f\r]+) [^ \t\n\x0B\f\r]+ [^ \t\n\x0B\f\r]+ \[', 1), '') AS host,
    nullif(regexp_extract(v, '\[([0-9]{2}/[^/]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) [+-][0-9]{4}\]', 1), '') AS stamp,
    CASE WHEN strpos(v, '] "') > 0 THEN substr(v, strpos(v, '] "') + 3) END AS req_tail,
    regexp_matches(v, '" [0-9]{3}( |$)') AS has_status,
    regexp_extract(v, '(?s)^(.*?)" [0-9]{3}( |$)', 1) AS before_status
  FROM src
), stamp_parts AS (
  SELECT *,
    TRY_CAST(substr(stamp, 8, 4) AS INTEGER) AS y,
    list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], substr(stamp, 4, 3)) AS mo,
    TRY_CAST(substr(stamp, 1, 2) AS INTEGER) AS d,
    TRY_CAST(substr(stamp, 13, 2) AS INTEGER) AS hh,
    TRY_CAST(substr(stamp, 16, 2) AS INTEGER) AS mi,
    TRY_CAST(substr(stamp, 19, 2) AS INTEGER) AS ss
  FROM pieces
)
SELECT line_id, host,
  nullif(regexp_extract(req_tail, '^([^ "]+) ([^ "]+)(?: ([^ "]+))?"', 1), '') AS method,
  nullif(regexp_extract(req_tail, '^([^ "]+) ([^ "]+)(?: ([^ "]+))?"', 2), '') AS endpoint,
  nullif(regexp_extract(req_tail, '^([^ "]+) ([^ "]+)(?: ([^ "]+))?"', 3), '') AS protocol,
  CASE WHEN has_status THEN CAST(regexp_extract(v, '" ([0-9]{3})( |$)', 1) AS INTEGER) END AS status,
  CASE WHEN has_status THEN TRY_CAST(nullif(regexp_extract(substr(v, length(before_status) + 1),
       '^" [0-9]{3} ([0-9]+)( |$)', 1), '') AS BIGINT) END AS content_size,
  CASE WHEN hh < 24 AND mi < 60 AND ss < 60 THEN
       CAST(TRY_CAST(printf('%04d-%02d-%02d', y, mo, d) AS DATE) AS TIMESTAMP)
       + to_seconds(hh * 3600 + mi * 60 + ss) END AS time
FROM stamp_parts
"""


def with_parsed_logs(body: str) -> str:
    return f"WITH logs AS ({PARSED_LOGS_SQL})\n{body}"


def parse_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Parse every line of the log (plain and gzip files alike) and write it as Parquet.

    ``log_lines`` is the line table of all log files, whatever their codec.
    The parsed table is written once below the run folder and returned as
    read back, so later reports can start from typed columns.
    """
    out = f"{run_folder(spark, 'parsed-log')}/logs"
    parsed_logs(spark, root).write.parquet(out)
    return spark.read.parquet(out)


PARSE_ACCESS_LOG_SQL = with_parsed_logs("SELECT * FROM logs")


def parse_log_time(spark: SparkSession, root: str) -> DataFrame:
    return parsing.log_time_of_lines(log_lines(spark, root))


PARSE_LOG_TIME_SQL = with_parsed_logs("SELECT line_id, time FROM logs")


def weekday_name(spark: SparkSession, root: str) -> DataFrame:
    return parsing.with_weekday(parsed_logs(spark, root).select("line_id", "time"))


WEEKDAY_NAME_SQL = with_parsed_logs("SELECT line_id, time, dayname(time) AS day_of_week FROM logs")


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    return parsing.with_calendar(parsed_logs(spark, root).select("line_id", "time")).drop("time")


CALENDAR_PARTS_SQL = with_parsed_logs(
    "SELECT line_id, CAST(day(time) AS INTEGER) AS day, CAST(hour(time) AS INTEGER) AS hour, "
    "CAST(year(time) AS INTEGER) AS year FROM logs")


def incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.incomplete_rows(parsed_logs(spark, root))


INCOMPLETE_ROWS_SQL = with_parsed_logs(
    "SELECT * FROM logs WHERE host IS NULL OR method IS NULL OR endpoint IS NULL "
    "OR protocol IS NULL OR status IS NULL OR content_size IS NULL OR time IS NULL")


def fill_content_size(spark: SparkSession, root: str) -> DataFrame:
    return quality.fill_content_size(parsed_logs(spark, root))


FILL_CONTENT_SIZE_SQL = with_parsed_logs(
    "SELECT line_id, host, method, endpoint, protocol, status, "
    "coalesce(content_size, 0) AS content_size, time FROM logs")


def filter_not_found(spark: SparkSession, root: str) -> DataFrame:
    return reports.with_status(parsed_logs(spark, root), reports.NOT_FOUND)


FILTER_NOT_FOUND_SQL = with_parsed_logs("SELECT * FROM logs WHERE status = 404")


def filter_non_ok(spark: SparkSession, root: str) -> DataFrame:
    return reports.without_status(parsed_logs(spark, root), reports.OK)


FILTER_NON_OK_SQL = with_parsed_logs("SELECT * FROM logs WHERE status <> 200")


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of the raw line table and of the parsed log."""
    lines = log_lines(spark, root, spread=False).select("value")
    logs = parsing.parse_access_log(log_lines(spark, root, spread=False), keep=())
    return quality.table_shape(lines, "lines").unionByName(quality.table_shape(logs, "logs"))


TABLE_SHAPE_SQL = (
    "SELECT 'lines' AS \"table\", count(*) AS n_rows, 1 AS n_columns FROM log_lines "
    "UNION ALL SELECT 'logs', count(*), 7 FROM log_lines")


def null_line_count(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_line_count(log_lines(spark, root, spread=False))


NULL_LINE_COUNT_SQL = "SELECT count(*) FILTER (WHERE value IS NULL) AS null_lines FROM log_lines"


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_counts(parsed_logs(spark, root), parsing.LOG_FIELDS)


NULL_COUNTS_SQL = with_parsed_logs("""
SELECT 'parsed' AS stage,
  count(*) FILTER (WHERE host IS NULL) AS host,
  count(*) FILTER (WHERE method IS NULL) AS method,
  count(*) FILTER (WHERE endpoint IS NULL) AS endpoint,
  count(*) FILTER (WHERE protocol IS NULL) AS protocol,
  count(*) FILTER (WHERE status IS NULL) AS status,
  count(*) FILTER (WHERE content_size IS NULL) AS content_size,
  count(*) FILTER (WHERE time IS NULL) AS time
FROM logs
UNION ALL
SELECT 'filled',
  count(*) FILTER (WHERE host IS NULL),
  count(*) FILTER (WHERE method IS NULL),
  count(*) FILTER (WHERE endpoint IS NULL),
  count(*) FILTER (WHERE protocol IS NULL),
  count(*) FILTER (WHERE status IS NULL),
  count(*) FILTER (WHERE coalesce(content_size, 0) IS NULL),
  count(*) FILTER (WHERE time IS NULL)
FROM logs""")


def log_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row and NULL counts of raw lines and parsed columns, before and after the fill."""
    return quality.quality_audit(log_lines(spark, root).select("value"))


LOG_QUALITY_AUDIT_SQL = with_parsed_logs("""
, totals AS (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE host IS NULL OR method IS NULL OR endpoint IS NULL OR protocol IS NULL
                     OR status IS NULL OR content_size IS NULL OR time IS NULL) AS incomplete
  FROM logs
), nulls AS (
  SELECT 'value' AS "column", count(*) FILTER (WHERE value IS NULL) AS nulls FROM log_lines
  UNION ALL SELECT 'host', count(*) FILTER (WHERE host IS NULL) FROM logs
  UNION ALL SELECT 'method', count(*) FILTER (WHERE method IS NULL) FROM logs
  UNION ALL SELECT 'endpoint', count(*) FILTER (WHERE endpoint IS NULL) FROM logs
  UNION ALL SELECT 'protocol', count(*) FILTER (WHERE protocol IS NULL) FROM logs
  UNION ALL SELECT 'status', count(*) FILTER (WHERE status IS NULL) FROM logs
  UNION ALL SELECT 'content_size', count(*) FILTER (WHERE content_size IS NULL) FROM logs
  UNION ALL SELECT 'time', count(*) FILTER (WHERE time IS NULL) FROM logs
)
SELECT "column", (SELECT rows FROM totals) AS rows, nulls,
  CASE WHEN "column" = 'content_size' THEN 0 ELSE nulls END AS nulls_after_fill,
  (SELECT incomplete FROM totals) AS incomplete
FROM nulls""")


def content_size_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.content_size_stats(quality.fill_content_size(parsed_logs(spark, root)))


CONTENT_SIZE_STATS_SQL = with_parsed_logs("""
SELECT min(coalesce(content_size, 0)) AS min_content_size,
  max(coalesce(content_size, 0)) AS max_content_size,
  avg(coalesce(content_size, 0)) AS mean_content_size,
  stddev_samp(coalesce(content_size, 0)) AS std_content_size,
  count(*) AS count_content_size
FROM logs""")


def describe_content_size(spark: SparkSession, root: str) -> DataFrame:
    return reports.describe_content_size(quality.fill_content_size(parsed_logs(spark, root)))


DESCRIBE_CONTENT_SIZE_SQL = with_parsed_logs("""
, s AS (SELECT count(*)::DOUBLE AS c, avg(coalesce(content_size, 0)) AS m,
          stddev_samp(coalesce(content_size, 0)) AS sd,
          min(coalesce(content_size, 0))::DOUBLE AS lo, max(coalesce(content_size, 0))::DOUBLE AS hi
        FROM logs)
SELECT 'count' AS summary, c AS value FROM s UNION ALL SELECT 'mean', m FROM s
UNION ALL SELECT 'stddev', sd FROM s UNION ALL SELECT 'min', lo FROM s
UNION ALL SELECT 'max', hi FROM s""")


def status_frequency(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_frequency(parsed_logs(spark, root))


STATUS_FREQUENCY_SQL = with_parsed_logs(
    "SELECT status, count(*) AS count FROM logs GROUP BY status ORDER BY status NULLS FIRST")


def status_log_frequency(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_log_frequency(parsed_logs(spark, root))


STATUS_LOG_FREQUENCY_SQL = with_parsed_logs(
    "SELECT status, count(*) AS count, ln(count(*)) AS log_count FROM logs GROUP BY status")


def status_by_frequency(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_by_frequency(parsed_logs(spark, root))


STATUS_BY_FREQUENCY_SQL = with_parsed_logs(
    "SELECT status, count(*) AS count, "
    "CAST(row_number() OVER (ORDER BY count(*) DESC, status ASC NULLS FIRST) AS INTEGER) AS rank "
    "FROM logs GROUP BY status")


def distinct_status_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_count(parsed_logs(spark, root), "status")


DISTINCT_STATUS_COUNT_SQL = with_parsed_logs(
    "SELECT count(*) AS count FROM (SELECT DISTINCT status FROM logs)")


def unique_host_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_count(parsed_logs(spark, root), "host")


UNIQUE_HOST_COUNT_SQL = with_parsed_logs(
    "SELECT count(*) AS count FROM (SELECT DISTINCT host FROM logs)")


def host_days(spark: SparkSession, root: str) -> DataFrame:
    return reports.host_days(parsed_logs(spark, root))


HOST_DAYS_SQL = with_parsed_logs("SELECT DISTINCT host, CAST(day(time) AS INTEGER) AS day FROM logs")


def daily_unique_hosts(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_unique_hosts(parsed_logs(spark, root))


DAILY_UNIQUE_HOSTS_SQL = with_parsed_logs(
    "SELECT CAST(day(time) AS INTEGER) AS day, "
    "count(DISTINCT host) + max(CASE WHEN host IS NULL THEN 1 ELSE 0 END) AS count "
    "FROM logs GROUP BY 1 ORDER BY 1 NULLS FIRST")


def daily_requests(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_requests(parsed_logs(spark, root))


DAILY_REQUESTS_SQL = with_parsed_logs(
    "SELECT CAST(day(time) AS INTEGER) AS day, count(*) AS total_reqs FROM logs GROUP BY 1")


def daily_requests_per_host(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_requests_per_host(parsed_logs(spark, root))


DAILY_REQUESTS_PER_HOST_SQL = with_parsed_logs("""
, reqs AS (SELECT CAST(day(time) AS INTEGER) AS day, count(*) AS total_reqs
           FROM logs WHERE time IS NOT NULL GROUP BY 1),
hosts AS (SELECT day, count(*) AS total_hosts
          FROM (SELECT DISTINCT CAST(day(time) AS INTEGER) AS day, host FROM logs WHERE time IS NOT NULL)
          GROUP BY day)
SELECT day, total_reqs, total_hosts, total_reqs / total_hosts AS avg_reqs
FROM reqs JOIN hosts USING (day) ORDER BY day""")


def not_found_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.not_found_count(parsed_logs(spark, root))


NOT_FOUND_COUNT_SQL = with_parsed_logs("SELECT count(*) AS count FROM logs WHERE status = 404")


def not_found_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return reports.not_found_by_hour(parsed_logs(spark, root))


NOT_FOUND_BY_HOUR_SQL = with_parsed_logs(
    "SELECT CAST(hour(time) AS INTEGER) AS hour, count(*) AS count FROM logs "
    "WHERE status = 404 GROUP BY 1 ORDER BY 1 NULLS FIRST")


def endpoint_weekday_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.endpoint_weekday_counts(parsed_logs(spark, root))


ENDPOINT_WEEKDAY_COUNTS_SQL = with_parsed_logs(
    "SELECT dayname(time) AS day_of_week, endpoint, count(*) AS count FROM logs "
    "GROUP BY 1, 2 ORDER BY count DESC, endpoint NULLS FIRST, day_of_week NULLS FIRST")


def busiest_endpoint_weekday(spark: SparkSession, root: str) -> DataFrame:
    return reports.busiest_endpoint_weekday(parsed_logs(spark, root), k=1)


BUSIEST_ENDPOINT_WEEKDAY_SQL = with_parsed_logs(
    "SELECT dayname(time) AS day_of_week, endpoint, count(*) AS count FROM logs "
    "GROUP BY 1, 2 ORDER BY count DESC, endpoint NULLS FIRST, day_of_week NULLS FIRST LIMIT 1")


def top_endpoint_per_weekday(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_endpoint_per_weekday(parsed_logs(spark, root), k=1)


TOP_ENDPOINT_PER_WEEKDAY_SQL = with_parsed_logs("""
SELECT day_of_week, endpoint, count FROM (
  SELECT dayname(time) AS day_of_week, endpoint, count(*) AS count,
    row_number() OVER (PARTITION BY dayname(time) ORDER BY count(*) DESC, endpoint ASC NULLS FIRST) AS rn
  FROM logs GROUP BY 1, 2) WHERE rn <= 1""")


def fewest_not_found_years(spark: SparkSession, root: str) -> DataFrame:
    return reports.fewest_not_found_years(parsed_logs(spark, root), k=10)


FEWEST_NOT_FOUND_YEARS_SQL = with_parsed_logs(
    "SELECT CAST(year(time) AS INTEGER) AS year, count(*) AS count FROM logs "
    "WHERE status = 404 AND time IS NOT NULL GROUP BY 1 ORDER BY count, year LIMIT 10")


def top_hosts(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_hosts(parsed_logs(spark, root), k=10)


def _top_sql(key: str, k: int, where: str = "TRUE") -> str:
    return with_parsed_logs(
        f"SELECT {key}, count(*) AS count FROM logs WHERE {where} GROUP BY 1 "
        f"ORDER BY count DESC, {key} ASC NULLS FIRST LIMIT {k}")


TOP_HOSTS_SQL = _top_sql("host", 10)


def top_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_endpoints(parsed_logs(spark, root), k=20)


TOP_ENDPOINTS_SQL = _top_sql("endpoint", 20)


def top_error_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_error_endpoints(parsed_logs(spark, root), k=10)


TOP_ERROR_ENDPOINTS_SQL = _top_sql("endpoint", 10, "status <> 200")


def top_not_found_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_not_found(parsed_logs(spark, root), "endpoint", k=20)


TOP_NOT_FOUND_ENDPOINTS_SQL = _top_sql("endpoint", 20, "status = 404")


def top_not_found_hosts(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_not_found(parsed_logs(spark, root), "host", k=20)


TOP_NOT_FOUND_HOSTS_SQL = _top_sql("host", 20, "status = 404")


def host_visits(spark: SparkSession, root: str) -> DataFrame:
    """Each host's visits: requests at most 30 minutes apart."""
    return reports.host_visits(parsed_logs(spark, root))


HOST_VISITS_SQL = with_parsed_logs("""
, marked AS (
  SELECT *, coalesce(time > lag(time) OVER w + INTERVAL 1800 SECONDS, true) AS opens
  FROM logs WHERE host IS NOT NULL AND time IS NOT NULL WINDOW w AS (PARTITION BY host ORDER BY time, line_id)
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY host ORDER BY time, line_id ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT host, min(time) AS started, max(time) AS ended, count(*) AS requests, count(DISTINCT endpoint) AS endpoints
FROM numbered GROUP BY host, visit""")


def last_ok_before_not_found(spark: SparkSession, root: str) -> DataFrame:
    """When the endpoint of each 404 last worked: pages that vanished, and pages that never existed."""
    return reports.last_ok_before(parsed_logs(spark, root))


LAST_OK_BEFORE_NOT_FOUND_SQL = with_parsed_logs("""
, taken AS (SELECT * FROM logs WHERE endpoint IS NOT NULL AND time IS NOT NULL)
, ok AS (SELECT endpoint, time AS ok_time, max(line_id) AS ok_line_id FROM taken WHERE status = 200 GROUP BY ALL)
SELECT missing.line_id, missing.endpoint, missing.time, ok_time, ok_line_id
FROM (SELECT * FROM taken WHERE status = 404) missing
ASOF LEFT JOIN ok ON missing.endpoint = ok.endpoint AND missing.time > ok.ok_time""")


def endpoint_size_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 95th and 99th percentile of the response size of each endpoint."""
    return reports.size_percentiles(parsed_logs(spark, root))


def common_page_paths(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of pages that at least 3% of the hosts request in the same order."""
    return paths.common_page_paths(parsed_logs(spark, root))


def broken_links(spark: SparkSession, root: str) -> DataFrame:
    """Missing endpoints with the pages that link to them."""
    lines = log_lines(spark, root).withColumn("referer", clf.referer("value"))
    return reports.broken_links(parsing.parse_access_log(lines, keep=["referer"]))


BROKEN_LINKS_SQL = with_parsed_logs(r"""
, quoted AS (
  SELECT line_id, string_split(trim(value, chr(32) || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)), '"') AS q
  FROM log_lines
), linked AS (
  SELECT line_id, q[-4] AS referer FROM quoted
  WHERE len(q) >= 5 AND q[-1] = '' AND q[-3] = ' ' AND q[-5] LIKE '% ' AND q[-4] NOT IN ('', '-'))
SELECT endpoint, referer, count(*) AS count, max(time) AS last_time
FROM logs JOIN linked USING (line_id) WHERE status = 404 AND endpoint IS NOT NULL GROUP BY ALL""")


# Report, the column it counts by, and its count column.
STORED_REPORTS = {
    "status_frequency": (reports.status_frequency, "status", "count"),
    "top_hosts": (reports.top_hosts, "host", "count"),
    "top_endpoints": (reports.top_endpoints, "endpoint", "count"),
    "top_error_endpoints": (reports.top_error_endpoints, "endpoint", "count"),
    "top_not_found_endpoints": (lambda logs: reports.top_not_found(logs, "endpoint"), "endpoint", "count"),
    "top_not_found_hosts": (lambda logs: reports.top_not_found(logs, "host"), "host", "count"),
    "daily_requests": (reports.daily_requests, "day", "total_reqs"),
    "daily_unique_hosts": (reports.daily_unique_hosts, "day", "count"),
    "not_found_by_hour": (reports.not_found_by_hour, "hour", "count"),
    "top_endpoint_per_weekday": (reports.top_endpoint_per_weekday, "endpoint", "count"),
    "fewest_not_found_years": (reports.fewest_not_found_years, "year", "count"),
}


def reports_of_parsed_log(logs: DataFrame) -> DataFrame:
    """The reports of a stored parsed log as (report, day_of_week, item, count) rows.

    ``logs`` is a table that ``parse_access_log`` or ``ingest_log_files`` wrote; no line is parsed.
    """
    def rows(name: str) -> DataFrame:
        report, item, count = STORED_REPORTS[name]
        found = report(logs)
        day = F.col("day_of_week") if "day_of_week" in found.columns else F.lit(None)
        return found.select(F.lit(name).alias("report"), day.cast("string").alias("day_of_week"),
                            F.col(item).cast("string").alias("item"), F.col(count).alias("count"))

    return functools.reduce(DataFrame.union, map(rows, STORED_REPORTS))


def report_parsed_log(spark: SparkSession, root: str) -> DataFrame:
    """Parse and store the log once, then take every report from the stored table."""
    return reports_of_parsed_log(parse_access_log(spark, root))
