"""Approximate jobs against exact answers, within their stated error."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loglens.operators import sketches
from loglens.operators.sketches import approx_top_values
from loglens.plans import log_reports as L
from loglens.plans import sketch_jobs as SJ
from loglens.plans import text_reports as T
from tests.compare import duck_rows

DATA = ["sf0.01", "odd"]


@pytest.mark.parametrize("data", DATA)
def test_unique_hosts_within_5_percent(spark, data_root, data):
    root = f"{data_root}/{data}"
    exact = duck_rows(root, L.UNIQUE_HOST_COUNT_SQL)[0][0]
    est = SJ.approx_unique_host_count(spark, root).collect()[0]["count"]
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("data", DATA)
def test_daily_unique_hosts_within_5_percent(spark, data_root, data):
    root = f"{data_root}/{data}"
    exact = dict(duck_rows(root, L.DAILY_UNIQUE_HOSTS_SQL))
    est = {r.day: r["count"] for r in SJ.approx_daily_unique_hosts(spark, root).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n + 1


def _check_heavy_hitters(est: dict, exact: dict, k: int = 100):
    n = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    c_k = ranked[k - 1] if len(ranked) >= k else 0
    assert len(est) <= k
    for w, c in est.items():
        assert abs(c - exact[w]) <= 0.001 * n
    for w, c in exact.items():
        if c >= c_k + 0.002 * n:
            assert w in est
        if c < c_k - 0.002 * n:
            assert w not in est


@pytest.mark.parametrize("data", DATA)
def test_approx_top_words_bounds(spark, data_root, data):
    root = f"{data_root}/{data}"
    exact = dict(duck_rows(root, T.WORD_COUNTS_SQL))
    est = {r.word: r["count"] for r in SJ.approx_top_words(spark, root).collect()}
    _check_heavy_hitters(est, exact)


def test_bounds_hold_with_few_counters_on_a_skewed_stream(spark):
    # A made-up Zipf-like word stream spread over many partitions.
    words = [f"w{i}" for i in range(1, 400) for _ in range(4000 // i)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(16)
    exact = pd.Series(words).value_counts().to_dict()
    n = len(words)
    est = {r.word: r["count"] for r in approx_top_values(df, "word", 20, counters=1000).collect()}
    for w, c in est.items():
        assert abs(c - exact[w]) <= n / 1001


def test_active_hosts_are_counted_once_in_each_period(spark):
    # Hosts made up for the test: 3,000 come on the first day and every tenth of them again later.
    days = {"2024-02-01": range(3000), "2024-02-05": range(0, 3000, 10), "2024-02-08": range(2990, 3100), "2024-03-15": range(5)}
    rows = [(f"h{i}", f"{day} 10:00:00") for day, hosts in days.items() for i in hosts]
    logs = spark.createDataFrame([*rows, *rows[:50], (None, "2024-02-01 00:00:00"), ("h", None)], "host string, time string")
    daily = sketches.daily_host_sketches(logs.withColumn("time", F.col("time").cast("timestamp_ntz")))
    got = {str(r.date): (r.hosts_1, r.hosts_7, r.hosts_30) for r in sketches.active_hosts(daily).collect()}
    exact = {"2024-02-01": (3000, 3000, 3000), "2024-02-05": (300, 3000, 3000), "2024-02-08": (110, 410 - 1, 3100), "2024-03-15": (5, 5, 5)}
    assert got.keys() == exact.keys()
    for day, counts in exact.items():
        assert all(abs(a - b) <= max(1, 0.05 * b) for a, b in zip(got[day], counts)), (day, got[day])
