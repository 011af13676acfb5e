"""One-pass, bounded-memory estimates for very large inputs.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): a few
  kilobytes per group, unaffected by repeated rows.
* Frequent values use ``approx_top_k``, a mergeable sketch of at most
  ``counters`` values per task.  With 10,000 counters an estimate is within
  0.05% of the number of values counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import calendar

RELATIVE_SD = 0.01
COUNTERS = 10_000
# Logarithm of the number of cells of a stored sketch: about 0.8% error, at most 16 KB.
SKETCH_SIZE = 14


def approx_distinct_count(df: DataFrame, col: str, rsd: float = RELATIVE_SD) -> DataFrame:
    """One row: ``count``, the estimated number of distinct non-NULL values of ``col``."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("bigint").alias("count"))


def approx_daily_distinct_hosts(logs: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    """Estimated distinct hosts per day of month (NULL day included, NULL host left out)."""
    return (logs.groupBy(calendar.day_of_month(F.col("time")).alias("day"))
            .agg(F.approx_count_distinct("host", rsd).cast("bigint").alias("count"))
            .orderBy(F.col("day").asc_nulls_first()))


def daily_host_sketches(logs: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One small sketch of the distinct hosts of every date: date, hosts."""
    known = logs.where(F.col("host").isNotNull() & F.col("time").isNotNull())
    return known.groupBy(F.to_date("time").alias("date")).agg(F.hll_sketch_agg("host", size).alias("hosts"))


def active_hosts(daily: DataFrame, periods: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Estimated distinct hosts of the periods (in days) that end on each date of ``daily``.

    Sketches of several days merge to that of all their hosts, each counted once.  Adds hosts_N for a period of N days.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("ahead")
    reach = daily.select("date", "hosts", ahead).select(F.date_add("date", F.col("ahead")).alias("date"), "hosts", "ahead")
    estimates = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ahead") < days, F.col("hosts")))).alias(f"hosts_{days}") for days in periods]
    return reach.join(daily.select("date"), "date", "left_semi").groupBy("date").agg(*estimates)


def approx_top_values(df: DataFrame, col: str = "word", k: int = 100,
                      counters: int = COUNTERS) -> DataFrame:
    """The ``k`` values of ``col`` with the highest estimated counts, most frequent first."""
    top = F.call_function("approx_top_k", F.col(col), F.lit(k), F.lit(counters))
    return (df.where(F.col(col).isNotNull()).agg(top.alias("top")).select(F.inline("top").alias(col, "count"))
            .orderBy(F.col("count").desc(), col))
