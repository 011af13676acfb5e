"""Approximate jobs for logs and corpora too large to count exactly in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import sketches
from loglens.plans.log_reports import parsed_logs
from loglens.plans.text_reports import corpus_words
from loglens.plans.workspace import materialize


def approx_unique_host_count(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_count(parsed_logs(spark, root), "host")


def approx_daily_unique_hosts(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_daily_distinct_hosts(parsed_logs(spark, root))


def active_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Hosts active on each date, and in the 7 and 30 days up to it.

    Each date's hosts are stored as one small sketch, and all periods are answered from these.
    """
    return sketches.active_hosts(materialize(sketches.daily_host_sketches(parsed_logs(spark, root)), "daily-hosts"))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_top_values(corpus_words(spark, root), "word", 100)
