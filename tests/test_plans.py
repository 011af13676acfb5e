"""Physical-plan checks: built-in expressions only, top-k and per-group limits as intended."""

import pytest

from loglens.operators.reports import visit_stretches
from loglens.plans import log_reports as L
from loglens.plans import text_reports as T


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("job", [L.parse_log_time, L.top_hosts, L.endpoint_weekday_counts,
                                 L.log_quality_audit, T.top_words, T.word_frequency_report])
def test_no_python_evaluation(spark, root, job):
    plan = _plan(job(spark, root))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("job", [L.top_hosts, L.top_endpoints, L.fewest_not_found_years, T.top_words])
def test_global_top_k_is_take_ordered(spark, root, job):
    assert "TakeOrderedAndProject" in _plan(job(spark, root))


@pytest.mark.parametrize("job", [L.top_endpoint_per_weekday, T.word_frequency_report])
def test_per_group_top_k_limits_before_the_shuffle(spark, root, job):
    plan = _plan(job(spark, root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_stop_words_are_an_in_set(spark, root):
    df = T.corpus_words(spark, root)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "INSET" in plan.upper()


def test_parse_reads_only_the_line_column(spark, root):
    plan = _plan(L.top_hosts(spark, root))
    assert "ReadSchema: struct<value:string>" in plan or "struct<value:string>" in plan


def test_moments_of_visits_are_shuffled_once(spark):
    moments = spark.range(20).selectExpr("concat('h', id % 3) host", "timestamp_ntz'2024-01-01 10:50:00' + make_dt_interval(0, 0, id) time",
                                         "'/x' endpoint", "id requests")
    plan = visit_stretches(moments)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
