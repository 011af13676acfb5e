"""Common page paths against a plain search."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from loglens.operators.paths import common_page_paths, page_requests
from loglens.plans import log_reports
from loglens.plans.log_reports import PARSED_LOGS_SQL
from tests.compare import duck_rows


def plain_paths(rows, percent):
    """Grow every path on whole histories; ``rows`` are (host, endpoint) in order of time."""
    histories = defaultdict(list)
    for host, endpoint in rows:
        if histories[host][-1:] != [endpoint]:
            histories[host].append(endpoint)
    found, open_paths = {}, [((), {host: 0 for host in histories})]
    while open_paths:
        path, ends = open_paths.pop()
        longer = defaultdict(dict)
        for host, end in ends.items():
            for at in range(end, len(histories[host])):
                longer[histories[host][at]].setdefault(host, at + 1)
        for endpoint, hosts in longer.items():
            if len(hosts) * 100 >= percent * len(histories):
                open_paths.append(((*path, endpoint), hosts))
                if path:
                    found[" ".join((*path, endpoint))] = len(hosts)
    return found


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_paths_of_the_log(spark, data_root, data):
    root = f"{data_root}/{data}"
    rows = duck_rows(root, f"SELECT host, endpoint FROM ({PARSED_LOGS_SQL}) WHERE host IS NOT NULL AND endpoint IS NOT NULL "
                           "AND time IS NOT NULL ORDER BY host, time, line_id")
    got = [tuple(r) for r in log_reports.common_page_paths(spark, root).collect()]
    assert dict(got) == plain_paths(rows, 3) and len(got) == len(dict(got)) > 0


def test_long_paths_across_hours_and_pages_that_recur(spark):
    # Made-up requests: few pages, equal times, gaps of seconds to hours, and rows that lack a field.
    pick = random.Random(5)
    rows, start = [], dt.datetime(2024, 3, 31)
    for host in range(12):
        at = start
        for _ in range([1, 9, 12, 14][host % 4]):
            at += dt.timedelta(seconds=pick.choice([0, 5, 1800, 9000]))
            rows.append((len(rows), f"h{host}", at, pick.choice(["/a", "/a", "/b"])))
    lacking = [(900, None, start, "/a"), (901, "h0", None, "/b"), (902, "x", start, None)]
    logs = spark.createDataFrame(rows + lacking, "line_id long, host string, time timestamp_ntz, endpoint string")
    ordered = [(r[1], r[3]) for r in sorted(rows, key=lambda r: (r[1], r[2], r[0]))]
    want = plain_paths(ordered, 30)
    assert {r.path: r.hosts for r in common_page_paths(logs, 30).collect()} == want
    assert max(len(path.split()) for path in want) > 3
    assert common_page_paths(logs.limit(0)).collect() == []


def test_places_are_numbers_in_order_of_time_and_line(spark):
    # Made-up requests, some in one second and before 1970; numbers need no sort to find the earliest.
    times = [dt.datetime(1969, 12, 31, 23, 59, 58), dt.datetime(2024, 2, 29, 5), dt.datetime(2024, 2, 29, 5, 0, 1), dt.datetime(9999, 12, 31, 23)]
    rows = [(10 * i + j, "h", time, f"/{i}{j}") for i, time in enumerate(times) for j in range(3)]
    placed = page_requests(spark.createDataFrame(rows[::-1], "line_id long, host string, time timestamp_ntz, endpoint string"))
    assert dict(placed.dtypes)["at"] == "bigint"
    assert [r.endpoint for r in placed.orderBy("at").collect()] == [r[3] for r in rows]
    hours = {r.endpoint: r.hour for r in placed.collect()}
    assert hours["/00"] == -1 and hours["/10"] == hours["/20"] == (times[1] - dt.datetime(1970, 1, 1)).total_seconds() // 3600
