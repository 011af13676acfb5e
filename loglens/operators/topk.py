"""Top-k helpers with deterministic tie-breaking.

Ties in the ranking measure are broken on the group key, ascending, NULL
first, so a limit always cuts at the same rows.  A global top-k is planned as
``TakeOrderedAndProject`` (a per-partition top-k, then one merge of k rows per
partition); a per-group top-k as a ``row_number`` filter, which Spark turns
into a partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def key_order(keys: Sequence[str]) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in keys]


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int,
          descending: bool = True) -> DataFrame:
    """The ``k`` rows with the highest (or lowest) ``measure``; ties by ``keys``."""
    m = F.col(measure).desc() if descending else F.col(measure).asc()
    return df.orderBy(m, *key_order(keys)).limit(k)


def top_values(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` most frequent values of ``key`` with their row counts."""
    return top_k(df.groupBy(key).count(), "count", [key], k)


def top_k_per_group(df: DataFrame, group: Sequence[str], measure: str,
                    keys: Sequence[str], k: int) -> DataFrame:
    """Per value of ``group``, the ``k`` rows with the highest ``measure``."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc(), *key_order(keys))
    return (df.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") <= k).drop("_rank"))


def ranked(df: DataFrame, measure: str, keys: Sequence[str], rank_col: str = "rank",
           descending: bool = True) -> DataFrame:
    """Add a 1-based position by ``measure``, ties by ``keys``.

    For small, bounded inputs only (a report of a few hundred groups): the
    window has no partition key and runs in one task.
    """
    m = F.col(measure).desc() if descending else F.col(measure).asc()
    w = Window.orderBy(m, *key_order(keys))
    return df.withColumn(rank_col, F.row_number().over(w))
