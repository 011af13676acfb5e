"""State kept across micro-batches, against plain versions on log lines made up for the tests."""

import datetime as dt
import gzip
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from loglens.plans.publish_jobs import publish_and_store_log
from loglens.sources.messages import MESSAGE_SCHEMA, messages, read_message_stream
from loglens.streaming.once import OnceStore, read_stored
from loglens.streaming.totals import read_hourly_requests, read_latest_totals, start_hourly_requests, start_weekday_totals
from loglens.streaming.visits import VisitTracker, read_visits

START = dt.datetime(2024, 2, 27, 22, 0)
TIMED = "host string, time timestamp_ntz, endpoint string, status int"


def _line(host: str, time: dt.datetime, endpoint: str, status: int = 200, size: object = 5) -> str:
    return f'{host} - - [{time:%d/%b/%Y:%H:%M:%S} +0000] "GET {endpoint} HTTP/1.1" {status} {size}'


def _requests(seed: int, batches: int, each: int) -> list[list[tuple]]:
    """Batches of (host, time, endpoint, status) that move on by about a day, some hours or days late."""
    pick, out = random.Random(seed), []
    for number in range(batches):
        rows = []
        for _ in range(each):
            late = pick.choice([0] * 9 + [1, 2, 3])
            time = START + dt.timedelta(days=number - late, minutes=pick.randrange(0, 1500, 10))
            rows.append((pick.choice(["a", "b", "B", None]), pick.choice([time] * 20 + [None]), pick.choice(["/x", "/y", None]), pick.choice([200, 404])))
        out.append(rows)
    return out


def _in_time(batches: list[list[tuple]], since) -> list[tuple]:
    """The rows that are not a day or more behind the batches before theirs; ``since`` gives the moment that counts."""
    kept, latest = [], None
    for rows in batches:
        kept += [r for r in rows if r[1] and (latest is None or since(r[1]) > latest - dt.timedelta(days=1))]
        latest = max([latest or dt.datetime.min, *(r[1] for r in rows if r[1])])
    return kept


def test_visits_go_on_across_batches_and_late_lines_are_left_out(spark, tmp_path):
    batches, tracker = _requests(1, 6, 60), VisitTracker(str(tmp_path))
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, TIMED)
        tracker(batch, number)
        if number % 2:
            tracker(batch, number)  # as after a restart
    histories, expected = defaultdict(list), []
    for host, time, endpoint, _ in _in_time(batches, lambda t: t):
        if host is not None:
            histories[host].append((time, endpoint))
    for host, moments in histories.items():
        visits: list[list] = []
        for time, endpoint in sorted(moments, key=lambda x: x[0]):
            if not visits or time - visits[-1][-1][0] > dt.timedelta(minutes=30):
                visits.append([])
            visits[-1].append((time, endpoint))
        expected += [(host, v[0][0], v[-1][0], len(v), len({e for _, e in v if e})) for v in visits]
    got = read_visits(spark, str(tmp_path)).select("host", "started", "ended", "requests", "endpoints").collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    still_open = spark.read.parquet(f"{tmp_path}/open_visits/batch_id=5")
    assert still_open.agg(F.min("ended")).first()[0] > max(r[1] for r in batches[-1] if r[1]) - dt.timedelta(days=2)


def test_hours_count_all_lines_in_time(spark, tmp_path):
    batches = _requests(2, 5, 80)
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, TIMED).coalesce(1).write.parquet(f"{tmp_path}/logs/{number}")
    stream = spark.readStream.schema(TIMED).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/logs/*")
    start_hourly_requests(stream, f"{tmp_path}/out", f"{tmp_path}/check").awaitTermination()
    got = {r.hour: (r.requests, r.not_found) for r in read_hourly_requests(spark, f"{tmp_path}/out").collect()}
    hour = lambda t: t.replace(minute=0)
    count = lambda rows: (Counter(hour(r[1]) for r in rows), Counter(hour(r[1]) for r in rows if r[3] == 404))
    least, most = count(_in_time(batches, lambda t: hour(t) + dt.timedelta(hours=1))), count([r for rows in batches for r in rows if r[1]])
    assert set(least[0]) <= set(got) <= set(most[0])
    for key, numbers in got.items():
        assert all(low[key] <= n <= high[key] for n, low, high in zip(numbers, least, most))


def _topic(spark, path, rows):
    filled = [(offset, part, START, 0, "weblog", None, None if text is None else text.encode()) for part, offset, text in rows]
    spark.createDataFrame(filled, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(path))


def _topic_stream(spark, path):
    return messages(read_message_stream(spark, "parquet", path=str(path), options={"maxFilesPerTrigger": "1"}))


def test_totals_go_on_after_a_restart(spark, tmp_path):
    texts = [_line("h", START + dt.timedelta(hours=7 * i), f"/{i % 3}") for i in range(40)] + ["end_of_file", None, "", "junk"]
    for part in range(2):
        _topic(spark, tmp_path / "topic", [(part, i, t) for i, t in enumerate(texts)])
        if part:
            _topic(spark, tmp_path / "topic", [(2, 0, texts[0])])
        start_weekday_totals(_topic_stream(spark, tmp_path / "topic"), f"{tmp_path}/out", f"{tmp_path}/check").awaitTermination()
    expected = Counter((f"{START + dt.timedelta(hours=7 * i):%A}", f"/{i % 3}") for i in [*range(40), *range(40), 0])
    expected[None, None] = 6
    got = read_latest_totals(spark, f"{tmp_path}/out").collect()
    assert {(r.day_of_week, r.endpoint): r["count"] for r in got} == expected
    first = spark.read.parquet(f"{tmp_path}/out/weekday_totals/batch_id=0")
    assert first.agg(F.sum("count")).first()[0] == len(texts) - 1


def test_totals_have_no_more_state_partitions_than_cores(spark, tmp_path):
    cores, usual = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    _topic(spark, tmp_path / "topic", [(0, i, _line("h", START, f"/{i}")) for i in range(20)])
    spark.conf.set("spark.sql.shuffle.partitions", str(cores + 5))
    try:
        start_weekday_totals(_topic_stream(spark, tmp_path / "topic"), f"{tmp_path}/out", f"{tmp_path}/check").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert len([x for x in os.listdir(tmp_path / "check/state/0") if x.isdigit()]) == cores
    assert read_latest_totals(spark, f"{tmp_path}/out").count() == 20


def test_each_message_is_stored_once_however_often_it_comes(spark, tmp_path):
    pick, store, rows = random.Random(3), OnceStore(str(tmp_path)), []
    for part in (0, 1):
        rows += [(part, offset, pick.choice([_line("h", START, f"/{offset}"), None, "", "end_of_file"])) for offset in range(5, 65)]
    for number in range(3):
        new = [r for r in rows if number * 20 <= r[1] - 5 < number * 20 + 20]
        old = [r for r in rows if r[1] - 5 < number * 20 + 20 and pick.random() < 0.5]
        deliveries = [*new, *old, *old[:5]]
        pick.shuffle(deliveries)
        batch = spark.createDataFrame([(p, o, None if t is None else t.encode()) for p, o, t in deliveries], "partition int, offset long, value binary")
        store(batch, number)
        store(batch, number)  # as after a restart
    got = sorted((r.partition, r.offset, r.endpoint) for r in read_stored(spark, str(tmp_path)).collect())
    assert got == [(p, o, f"/{o}" if t else None) for p, o, t in rows if t != "end_of_file"]
    assert spark.read.parquet(f"{tmp_path}/highest_offsets/batch_id=2").count() == 2


def _log_rows() -> list[tuple]:
    lines = [_line(f"h{i % 4}", START + dt.timedelta(hours=5 * i), f"/{i}", 404 if i % 3 else 200, "-" if i % 5 else 2**33) for i in range(30)]
    return [*lines, lines[-1], "cut off", "", lines[0].replace("GET /0 HTTP/1.1", "-")]


@pytest.mark.parametrize("texts", [[], _log_rows() + [None, "  spaces  "]])
def test_the_consumer_stores_what_is_published_beside_it(spark, tmp_path, texts):
    rows = [(i, i % 2, i // 2, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "line_id long, file_id long, line_no long, value string").write.parquet(f"{tmp_path}/log_lines.parquet")
    got = sorted((r.seq, r.endpoint) for r in publish_and_store_log(spark, str(tmp_path)).collect())
    order = [r[3] for r in sorted(rows, key=lambda r: (r[1], r[2])) if r[3] is not None]
    assert got == [(i, t.split("GET ")[1].split()[0] if "GET " in t else None) for i, t in enumerate(order, 1)]
