"""Reading numbered lines back from plain, gzip and split files built by the test."""

import gzip
import os
import tempfile

from loglens.sources.sinks import with_sequence
from loglens.sources.text_files import RECORD_SEPARATOR, read_lines


def _write(folder, name, lines, sep="\n", gz=False):
    path = os.path.join(folder, name)
    data = "".join(line + sep for line in lines).encode("utf-8")
    if gz:
        data = gzip.compress(data)
    with open(path, "wb") as f:
        f.write(data)
    return path


def _as_map(df):
    return {(os.path.basename(r.path), r.line_no): r.value for r in df.collect()}


def test_plain_gzip_and_multi(spark):
    # Made-up file contents.
    folder = tempfile.mkdtemp(prefix="loglens-test-")
    plain = [f"line {i} café" for i in range(1, 51)] + ["", "  padded  ", "tab\there"]
    zipped = [f"zipped {i}" for i in range(1, 31)]
    _write(folder, "a.log", plain)
    _write(folder, "b.log.gz", zipped, gz=True)
    got = _as_map(read_lines(spark, folder))
    want = {("a.log", i + 1): v for i, v in enumerate(plain)}
    want.update({("b.log.gz", i + 1): v for i, v in enumerate(zipped)})
    assert got == want


def test_numbering_across_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="loglens-test-")
    lines = [f"{i:05d} " + "x" * (i % 37) for i in range(1, 2001)]
    _write(folder, "big.log", lines)
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "4096")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 1
        got = _as_map(read_lines(spark, folder))
    finally:
        spark.conf.set(key, old)
    assert got == {("big.log", i + 1): v for i, v in enumerate(lines)}


def test_record_separator_keeps_cr_and_lf_inside_lines(spark):
    folder = tempfile.mkdtemp(prefix="loglens-test-")
    lines = ["first\r", "two\nparts", "", "last"]
    _write(folder, "c.txt", lines, sep=RECORD_SEPARATOR)
    got = _as_map(read_lines(spark, folder, line_sep=RECORD_SEPARATOR))
    assert got == {("c.txt", i + 1): v for i, v in enumerate(lines)}


def test_sequence_numbers_follow_the_order_across_files_and_splits(spark):
    from pyspark.sql import functions as F

    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"),
                                  F.lit("x" * 40).alias("pad")).repartition(7)
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "2048")
    try:
        got = {r.k: r.seq for r in with_sequence(df, ["k"]).collect()}
    finally:
        spark.conf.set(key, old)
    assert got == {k: k + 1 for k in range(5000)}


def test_ingest_log_files(spark):
    from loglens.plans.ingest import ingest_log_files

    # Made-up access-log lines: one well formed, one with CR at the end, one truncated.
    folder = tempfile.mkdtemp(prefix="loglens-test-")
    plain = ['a.example.com - - [01/Jul/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 12\r',
             "truncated.li"]
    zipped = ['b.example.com - - [02/Jul/1995:10:00:00 +0530] "POST /b HTTP/1.1" 404 -']
    _write(folder, "access.log", plain)
    _write(folder, "old.log.gz", zipped, gz=True)
    out = tempfile.mkdtemp(prefix="loglens-test-") + "/parsed"
    rows = {(os.path.basename(r.path), r.line_no): r for r in ingest_log_files(spark, folder, out).collect()}
    assert set(rows) == {("access.log", 1), ("access.log", 2), ("old.log.gz", 1)}
    assert (rows[("access.log", 1)].host, rows[("access.log", 1)].content_size) == ("a.example.com", 12)
    assert rows[("access.log", 2)].status is None
    assert (rows[("old.log.gz", 1)].method, rows[("old.log.gz", 1)].status) == ("POST", 404)


def test_no_line_is_lost_when_later_scans_split_files_differently(spark):
    folder = tempfile.mkdtemp(prefix="loglens-test-")
    lines = [f"{i:05d} some words" for i in range(1, 5001)]
    _write(folder, "big.log", lines)
    key, old = "spark.sql.files.minPartitionNum", spark.conf.get("spark.sql.files.minPartitionNum", None)
    try:
        spark.conf.set(key, "4")
        numbered = read_lines(spark, folder)
        ordered = with_sequence(spark.createDataFrame([(x,) for x in lines], "value string"), ["value"])
        spark.conf.set(key, "7")
        assert _as_map(numbered) == {("big.log", i + 1): v for i, v in enumerate(lines)}
        assert {r.seq: r.value for r in ordered.collect()} == {i + 1: v for i, v in enumerate(lines)}
    finally:
        spark.conf.unset(key) if old is None else spark.conf.set(key, old)
