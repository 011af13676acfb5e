"""The log consumer on hand-built topic files with fixed micro-batches."""

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from loglens.plans import stream_jobs as S
from loglens.sources.messages import messages, read_message_stream
from loglens.sources.sinks import read_reports

# Made-up access-log lines for the test.
LINE_A = '10.0.0.1 - - [01/Jul/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 10'
LINE_B = '10.0.0.2 - - [02/Jul/1995:00:00:01 -0400] "GET /downloads/end_of_file.txt HTTP/1.0" 404 5'
LINE_C = '10.0.0.3 - - [08/Jul/1995:00:00:01 -0400] "GET /a HTTP/1.0" 404 7'


def _write_part(topic, name, rows, mtime):
    offsets, values = zip(*rows)
    table = pa.table({
        "offset": pa.array(offsets, pa.int64()),
        "partition": pa.array([0] * len(rows), pa.int32()),
        "timestamp": pa.array([0] * len(rows), pa.timestamp("us", tz="UTC")),
        "timestamp_type": pa.array([0] * len(rows), pa.int32()),
        "topic": pa.array(["weblog"] * len(rows)),
        "key": pa.array([None] * len(rows), pa.binary()),
        "value": pa.array(values, pa.binary()),
    })
    path = os.path.join(topic, name)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def _run(spark, topic, out, checkpoint):
    stream = messages(read_message_stream(spark, fmt="parquet", topic="weblog",
                                          path=f"{topic}/*.parquet",
                                          options={"maxFilesPerTrigger": "1"}))
    return S.consume(spark, stream, out, [S.MESSAGES, S.ENDPOINT_WEEKDAY], checkpoint=checkpoint)


def test_marker_batch_stops_the_run_and_restart_resumes(spark):
    base = tempfile.mkdtemp(prefix="loglens-test-")
    topic, out, checkpoint = f"{base}/topic", f"{base}/out", f"{base}/_checkpoint"
    os.makedirs(topic)
    now = time.time() - 100
    # Made-up messages; b"bad \xff\xfe bytes" is deliberately invalid UTF-8.
    _write_part(topic, "p0.parquet", [(0, LINE_A.encode()), (1, LINE_B.encode()), (2, b""), (3, None),
                                      (4, b"bad \xff\xfe bytes")], now)
    _write_part(topic, "p1.parquet", [(5, b"end_of_file")], now + 10)
    _write_part(topic, "p2.parquet", [(6, LINE_C.encode()), (7, b"END_OF_FILE")], now + 20)

    first = _run(spark, topic, out, checkpoint)
    assert first.batches == [0, 1]
    second = _run(spark, topic, out, checkpoint)
    assert second.batches == [2]

    got = read_reports(spark, out, S.MESSAGES, S.SCHEMAS[S.MESSAGES])
    rows = {r.offset: (r.batch_id, r.value) for r in got.collect()}
    assert rows == {0: (0, LINE_A), 1: (0, LINE_B), 2: (0, ""), 3: (0, None),
                    4: (0, "bad �� bytes"), 6: (2, LINE_C), 7: (2, "END_OF_FILE")}

    counts = read_reports(spark, out, S.ENDPOINT_WEEKDAY, S.SCHEMAS[S.ENDPOINT_WEEKDAY])
    assert counts.where("batch_id = 1").count() == 0
    totals = {(r.day_of_week, r.endpoint): r.total for r in
              counts.groupBy("day_of_week", "endpoint").agg(F.sum("count").alias("total")).collect()}
    assert totals == {("Saturday", "/a"): 2, ("Sunday", "/downloads/end_of_file.txt"): 1, (None, None): 4}


def test_markers_in_the_middle_lose_no_message(spark):
    base = tempfile.mkdtemp(prefix="loglens-test-")
    topic, out = f"{base}/topic", f"{base}/out"
    os.makedirs(topic)
    now = time.time() - 100
    for part in range(5):
        rows = [(10 * part, LINE_A.encode()), (10 * part + 1, b"end_of_file" if part in (1, 2) else LINE_B.encode())]
        _write_part(topic, f"p{part}.parquet", rows, now + 10 * part)
    stream = messages(read_message_stream(spark, fmt="parquet", topic="weblog", path=f"{topic}/*.parquet",
                                          options={"maxBytesPerTrigger": "1"}))
    S.consume_all(spark, stream, out, [S.MESSAGES])
    got = read_reports(spark, out, S.MESSAGES, S.SCHEMAS[S.MESSAGES]).collect()
    assert sorted(r.offset for r in got) == [0, 1, 10, 20, 30, 31, 40, 41]
    assert {r.batch_id for r in got} == set(range(5))


def test_restart_with_nothing_new_processes_nothing(spark):
    base = tempfile.mkdtemp(prefix="loglens-test-")
    topic, out, checkpoint = f"{base}/topic", f"{base}/out", f"{base}/_checkpoint"
    os.makedirs(topic)
    _write_part(topic, "p0.parquet", [(0, LINE_A.encode())], time.time() - 10)
    assert _run(spark, topic, out, checkpoint).batches == [0]
    assert _run(spark, topic, out, checkpoint).batches == []


def test_empty_batch_is_skipped(spark):
    base = tempfile.mkdtemp(prefix="loglens-test-")
    topic, out, checkpoint = f"{base}/topic", f"{base}/out", f"{base}/_checkpoint"
    os.makedirs(topic)
    now = time.time() - 100
    _write_part(topic, "p0.parquet", [(0, LINE_A.encode())], now)
    empty = pa.table({"offset": pa.array([], pa.int64()), "partition": pa.array([], pa.int32()),
                      "timestamp": pa.array([], pa.timestamp("us", tz="UTC")),
                      "timestamp_type": pa.array([], pa.int32()), "topic": pa.array([], pa.string()),
                      "key": pa.array([], pa.binary()), "value": pa.array([], pa.binary())})
    pq.write_table(empty, f"{topic}/p1.parquet")
    os.utime(f"{topic}/p1.parquet", (now + 10, now + 10))
    _write_part(topic, "p2.parquet", [(1, LINE_C.encode())], now + 20)
    consumer = _run(spark, topic, out, checkpoint)
    assert consumer.batches == [0, 2]
    got = read_reports(spark, out, S.MESSAGES, S.SCHEMAS[S.MESSAGES])
    assert sorted(r.batch_id for r in got.collect()) == [0, 2]


def test_clusterer_reuses_its_model_after_a_restart(spark):
    from loglens.streaming.clustering import BatchClusterer

    base = tempfile.mkdtemp(prefix="loglens-test-")
    topic, out, checkpoint = f"{base}/topic", f"{base}/out", f"{base}/_checkpoint"
    os.makedirs(topic)
    now = time.time() - 100
    # Made-up requests with a few statuses and methods.
    lines = [f'10.0.0.{i} - - [0{1 + i % 7}/Jul/1995:00:00:01 -0400] "{m} /p{i % 3} HTTP/1.0" {s} 1'
             for i, (m, s) in enumerate([("GET", 200), ("GET", 404), ("POST", 500), ("GET", 302),
                                         ("HEAD", 200), ("GET", 200), ("PUT", 403), ("GET", 200)])]
    _write_part(topic, "p0.parquet", [(i, ln.encode()) for i, ln in enumerate(lines)], now)

    def run():
        clusterer = BatchClusterer(f"{base}/_model")
        stream = messages(read_message_stream(spark, fmt="parquet", topic="weblog",
                                              path=f"{topic}/*.parquet",
                                              options={"maxFilesPerTrigger": "1"}))
        S.consume(spark, stream, out, [], extra={S.ASSIGNMENTS: clusterer}, checkpoint=checkpoint)
        return clusterer

    first = run()
    assert first.fitted_on == 0
    _write_part(topic, "p1.parquet", [(100 + i, ln.encode()) for i, ln in enumerate(lines)], now + 10)
    second = run()
    assert second.fitted_on is None and second.model is not None
    got = read_reports(spark, out, S.ASSIGNMENTS, S.SCHEMAS[S.ASSIGNMENTS]).collect()
    label = {}
    for r in got:
        label.setdefault((r.status, r.method), set()).add(r.prediction)
    assert all(len(v) == 1 for v in label.values())
    assert {r.batch_id for r in got} == {0, 1}
