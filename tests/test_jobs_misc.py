"""Publishing and the one-run analyses."""

import json

import pytest

from loglens.plans import log_reports as L
from loglens.plans import publish_jobs, report_jobs
from tests.compare import assert_same_rows, duck_rows

DATA = ["sf0.01", "odd"]


@pytest.mark.parametrize("data", DATA)
def test_publish_lines(spark, data_root, data):
    root = f"{data_root}/{data}"
    assert_same_rows(publish_jobs.publish_lines(spark, root), duck_rows(root, publish_jobs.PUBLISH_LINES_SQL))


def key(d):
    return json.dumps({k: float(f"{v:.9g}") if isinstance(v, float) else v for k, v in d.items()},
                      sort_keys=True)


def _reports(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.report, []).append(json.loads(r.row))
    return out


@pytest.mark.parametrize("data", DATA)
def test_traffic_report_parts_equal_single_jobs(spark, data_root, data):
    root = f"{data_root}/{data}"
    got = _reports(report_jobs.log_traffic_report(spark, root))
    singles = {
        "top_hosts": L.top_hosts, "status_frequency": L.status_frequency,
        "daily_requests_per_host": L.daily_requests_per_host, "not_found_by_hour": L.not_found_by_hour,
        "quality_audit": L.log_quality_audit, "content_size_stats": L.content_size_stats,
    }
    for name, job in singles.items():
        want = [json.loads(j) for j in job(spark, root).toJSON().collect()]
        assert sorted(map(key, got[name])) == sorted(map(key, want)), name
    assert set(got) == {"quality_audit", *report_jobs.TRAFFIC_REPORTS}


@pytest.mark.parametrize("data", DATA)
def test_weekday_year_report(spark, data_root, data):
    root = f"{data_root}/{data}"
    got = _reports(report_jobs.weekday_year_report(spark, root))
    busiest = duck_rows(root, L.BUSIEST_ENDPOINT_WEEKDAY_SQL)
    assert [(d.get("day_of_week"), d.get("endpoint"), d["count"]) for d in got["busiest_endpoint_weekday"]] == busiest
    years = duck_rows(root, L.FEWEST_NOT_FOUND_YEARS_SQL)
    assert sorted((d["year"], d["count"]) for d in got["fewest_not_found_years"]) == sorted(years)
