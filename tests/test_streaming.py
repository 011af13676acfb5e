"""Streaming jobs over the topic table: laws against the batch reports."""

import pytest
from pyspark.sql import functions as F

from loglens.functions.messages import message_text
from loglens.plans import stream_jobs
from tests.compare import assert_same_rows

DATA = ["sf0.01", "odd"]


def _non_marker_messages(spark, root):
    raw = spark.read.parquet(f"{root}/log_messages.parquet")
    text = raw.select("partition", "offset", message_text(F.col("value")).alias("value"))
    return text.where(~F.coalesce(F.col("value") == "end_of_file", F.lit(False)))


@pytest.mark.parametrize("data", DATA)
def test_source_delivers_every_message_once(spark, data_root, data):
    root = f"{data_root}/{data}"
    got = stream_jobs.stream_source(spark, root)
    want = spark.read.parquet(f"{root}/log_messages.parquet").select(
        "partition", "offset", "timestamp", "value")
    assert_same_rows(got, [tuple(r) for r in want.collect()])


@pytest.mark.parametrize("data", DATA)
def test_decode_replaces_invalid_bytes(spark, data_root, data):
    root = f"{data_root}/{data}"
    raw = {(r.partition, r.offset): r.value
           for r in spark.read.parquet(f"{root}/log_messages.parquet").collect()}
    got = {(r.partition, r.offset): r.value for r in stream_jobs.stream_decode(spark, root).collect()}
    assert set(got) == set(raw)
    for key, value in raw.items():
        want = None if value is None else bytes(value).decode("utf-8", errors="replace")
        assert got[key] == want


@pytest.mark.parametrize("data", DATA)
def test_end_marker_removed_and_rest_kept(spark, data_root, data):
    root = f"{data_root}/{data}"
    got = stream_jobs.stream_end_marker(spark, root)
    want = _non_marker_messages(spark, root)
    assert_same_rows(got, [tuple(r) for r in want.collect()])


@pytest.mark.parametrize("data", DATA)
def test_stream_parse_equals_batch_parse(spark, data_root, data):
    root = f"{data_root}/{data}"
    got = stream_jobs.stream_parse(spark, root)
    text = _non_marker_messages(spark, root)
    from loglens.operators.parsing import parse_access_log
    want = parse_access_log(text, keep=("partition", "offset"))
    assert_same_rows(got, [tuple(r) for r in want.collect()])


@pytest.mark.parametrize("data", DATA)
def test_consumer_reports_sum_to_batch_counts(spark, data_root, data):
    root = f"{data_root}/{data}"
    got = stream_jobs.consume_log_stream(spark, root)
    summed = got.groupBy("day_of_week", "endpoint").agg(F.sum("count").cast("bigint").alias("count"))
    from loglens.operators import reports
    from loglens.operators.parsing import parse_access_log
    want = reports.endpoint_weekday_groups(parse_access_log(_non_marker_messages(spark, root), keep=()))
    assert_same_rows(summed, [tuple(r) for r in want.collect()])


@pytest.mark.parametrize("data", DATA)
def test_single_batch_reports_equal_batch_reports(spark, data_root, data):
    root = f"{data_root}/{data}"
    from loglens.operators import reports
    from loglens.operators.parsing import parse_access_log
    logs = parse_access_log(_non_marker_messages(spark, root), keep=())
    busiest = stream_jobs.stream_busiest_endpoint_weekday(spark, root)
    assert busiest.select("batch_id").distinct().count() == 1
    assert_same_rows(busiest.drop("batch_id"),
                     [tuple(r) for r in reports.busiest_endpoint_weekday(logs).collect()])
    years = stream_jobs.stream_not_found_years(spark, root)
    assert_same_rows(years.drop("batch_id"),
                     [tuple(r) for r in reports.fewest_not_found_years(logs).collect()])


@pytest.mark.parametrize("data", DATA)
def test_replayed_batch_replaces_its_folder(spark, data_root, data):
    root = f"{data_root}/{data}"
    once = stream_jobs.stream_endpoint_weekday(spark, root)
    twice = stream_jobs.sink_parquet_batch(spark, root)
    assert_same_rows(twice, [tuple(r) for r in once.collect()])
