"""The two analyses of the access log that run as one job each.

``log_traffic_report`` parses the log once, writes the typed table, and runs
every traffic report from that table; ``weekday_year_report`` reads the lines
of all log files, plain and gzip, and runs the weekday and year reports.
Each report is written as Parquet below the run folder; the job returns all
reports together, one row per report row, the row as JSON.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import parsing, quality, reports
from loglens.plans.file_scans import lines_of_files
from loglens.plans.log_reports import log_lines
from loglens.plans.workspace import run_folder
from loglens.sources.tables import LOG_FILES, LOG_LINES, read_table

TRAFFIC_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "content_size_stats": lambda logs: reports.content_size_stats(quality.fill_content_size(logs)),
    "status_frequency": reports.status_frequency,
    "status_log_frequency": reports.status_log_frequency,
    "unique_host_count": lambda logs: reports.distinct_count(logs, "host"),
    "top_hosts": lambda logs: reports.top_hosts(logs, 10),
    "top_endpoints": lambda logs: reports.top_endpoints(logs, 20),
    "top_error_endpoints": lambda logs: reports.top_error_endpoints(logs, 10),
    "daily_requests": reports.daily_requests,
    "daily_unique_hosts": reports.daily_unique_hosts,
    "daily_requests_per_host": reports.daily_requests_per_host,
    "not_found_count": reports.not_found_count,
    "top_not_found_endpoints": lambda logs: reports.top_not_found(logs, "endpoint", 20),
    "top_not_found_hosts": lambda logs: reports.top_not_found(logs, "host", 20),
    "not_found_by_hour": reports.not_found_by_hour,
}

WEEKDAY_YEAR_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "busiest_endpoint_weekday": lambda logs: reports.busiest_endpoint_weekday(logs, 1),
    "fewest_not_found_years": lambda logs: reports.fewest_not_found_years(logs, 10),
}


# Reports written at the same time; each is a separate Spark job over the same input.
CONCURRENT_JOBS = 4


def write_all(spark: SparkSession, run: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Write each report and return them together as (report, row) with the row as JSON.

    The reports are independent jobs, submitted from a few threads at once so
    that small jobs share the executors instead of queueing behind each other.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        df.write.parquet(f"{run}/{name}")

    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        list(pool.map(write, tables.items()))
    out = []
    for name in tables:
        back = spark.read.parquet(f"{run}/{name}")
        out.append(back.select(F.lit(name).alias("report"),
                               F.to_json(F.struct(*back.columns)).alias("row")))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def log_traffic_report(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "traffic-report")
    lines = log_lines(spark, root).withColumn("null_line", F.col("value").isNull())
    parsing.parse_access_log(lines, keep=("line_id", "null_line")).write.parquet(f"{run}/logs")
    logs = spark.read.parquet(f"{run}/logs")
    tables = {"quality_audit": quality.quality_audit_of_parsed(logs)}
    tables.update({name: make(logs) for name, make in TRAFFIC_REPORTS.items()})
    return write_all(spark, run, tables)


def weekday_year_report(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "weekday-year-report")
    lines = lines_of_files(read_table(spark, root, LOG_LINES, spread=True),
                           read_table(spark, root, LOG_FILES))
    parsing.parse_access_log(lines, keep=("path", "line_no")).write.parquet(f"{run}/logs")
    logs = spark.read.parquet(f"{run}/logs")
    return write_all(spark, run, {name: make(logs) for name, make in WEEKDAY_YEAR_REPORTS.items()})
