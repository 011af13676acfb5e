"""The parser on hand-written lines, one per edge case."""

import datetime as dt

import pytest

from loglens.operators.parsing import parse_access_log

# Made-up access-log lines, each exercising one edge of the format.
LINES = [
    (1, 'a.example.com - - [01/Jul/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 6245'),
    (2, '10.0.0.1 - - [03/Jul/1995:23:59:59 +0530] "POST /b HTTP/1.1" 404 12'),
    (3, 'a.example.com - - [01/Jul/1995:00:00:02 -0400] "GET /a HTTP/1.0" 304 -'),
    (4, 'localhost - - [01/Jul/1995:00:00:03 -0400] "GET /a HTTP/1.0" 200 1'),
    (5, 'a.example.com - - [01/Jul/1995:00:00:04 -0400] "GET /a" 200 2'),
    (6, 'a.example.com - - [01/Jul/1995:00:00:05 -0400] "GET /a 123 HTTP/1.0" 400 3'),
    (7, 'a.example.com - - [01/Jul/1995:00:00:06 -0400] "GET /a HTTP/1.0" 200 3000000000'),
    (8, 'a.example.com - - [31/Feb/1995:00:00:07 -0400] "GET /a HTTP/1.0" 200 4'),
    (9, 'a.example.com - - [01/Foo/1995:00:00:08 -0400] "GET /a HTTP/1.0" 200 5'),
    (10, 'a.example.com - - [02/Apr/1995:02:30:00 -0500] "GET /a HTTP/1.0" 200 6'),
    (11, 'a.example.com - - [01/Jul/1995:00:00:09 -0400] "GET /a HTTP/1.0" 200 7 "-" "curl/8.0" 45'),
    (12, 'a.example.com - - [01/Jul/1995:00:00:10 -0400] "GET /a HTTP/1.0" 200'),
    (13, 'truncated.li'),
    (14, ''),
    (15, None),
    (16, '  a.example.com - - [01/Jul/1995:24:00:00 -0400] "get /A?x=1 HTTP/1.0" 200 99999999999999999999\r'),
    (17, 'a.example.com - - [01/jul/1995:00:00:11 -0400] "-" 400 0'),
    (18, 'a.example.com - - [01/Jul/1995:00:00:60 -0400] "GET /a HTTP/1.0" 200 1'),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame(LINES, "line_id bigint, value string")
    return {r.line_id: r for r in parse_access_log(df).collect()}


def t(*args):
    return dt.datetime(*args)


def test_well_formed(parsed):
    r = parsed[1]
    assert (r.host, r.method, r.endpoint, r.protocol, r.status, r.content_size, r.time) == (
        "a.example.com", "GET", "/a", "HTTP/1.0", 200, 6245, t(1995, 7, 1, 0, 0, 1))


def test_offset_is_ignored_either_sign(parsed):
    assert parsed[2].time == t(1995, 7, 3, 23, 59, 59)


def test_dash_size_is_null(parsed):
    assert parsed[3].content_size is None and parsed[3].status == 304


def test_host_without_dot_is_kept(parsed):
    assert parsed[4].host == "localhost"


def test_missing_protocol(parsed):
    assert (parsed[5].method, parsed[5].endpoint, parsed[5].protocol) == ("GET", "/a", None)


def test_spaces_in_request_void_the_request_only(parsed):
    r = parsed[6]
    assert (r.method, r.endpoint, r.protocol, r.status, r.content_size) == (None, None, None, 400, 3)


def test_size_beyond_32_bits(parsed):
    assert parsed[7].content_size == 3000000000


def test_impossible_date_and_unknown_month(parsed):
    assert parsed[8].time is None and parsed[9].time is None and parsed[17].time is None


def test_daylight_saving_gap_kept_as_written(parsed):
    assert parsed[10].time == t(1995, 4, 2, 2, 30, 0)


def test_trailing_fields_do_not_move_the_size(parsed):
    assert parsed[11].content_size == 7


def test_no_size_field(parsed):
    assert parsed[12].status == 200 and parsed[12].content_size is None


@pytest.mark.parametrize("line_id", [13, 14, 15])
def test_truncated_empty_and_null_give_nulls(parsed, line_id):
    r = parsed[line_id]
    assert all(getattr(r, f) is None for f in
               ["host", "method", "endpoint", "protocol", "status", "content_size", "time"])


def test_outer_white_space_hour_24_and_size_beyond_64_bits(parsed):
    r = parsed[16]
    assert (r.host, r.method, r.endpoint, r.time, r.content_size) == (
        "a.example.com", "get", "/A?x=1", None, None)


def test_second_60_is_invalid(parsed):
    assert parsed[18].time is None


def test_no_row_is_dropped(parsed):
    assert sorted(parsed) == [i for i, _ in LINES]


def test_parser_stays_in_the_jvm(spark):
    df = spark.createDataFrame(LINES, "line_id bigint, value string")
    plan = parse_access_log(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
