"""Grouped summaries and rankings.

Each summary is one ``groupBy().agg()``: Spark computes partial aggregates
inside every map task and shuffles only one row per key and task, so a hot
key (one host sending a third of the traffic) costs no more than a cold one.
Rankings sort the already-aggregated rows, never the raw input, and break ties
by the key so the order is fully determined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key(df: DataFrame, key: str | Column, name: str | None) -> Column:
    c = F.col(key) if isinstance(key, str) else key
    return c.alias(name) if name else c


def count_by(df: DataFrame, key: str | Column, name: str | None = None,
             count_name: str = "count", counted: str | None = None) -> DataFrame:
    """Rows per key value (NULL is a group of its own).  ``counted`` counts
    only rows where that column is not NULL."""
    measure = F.count(counted) if counted else F.count(F.lit(1))
    return df.groupBy(_key(df, key, name)).agg(measure.alias(count_name))


def sum_by(df: DataFrame, key: str | Column, value: str | Column, name: str | None = None,
           sum_name: str = "total", dtype: str | None = "bigint") -> DataFrame:
    """Sum of the non-NULL ``value`` per key; NULL when a group has none."""
    v = F.col(value) if isinstance(value, str) else value
    if dtype:
        v = v.cast(dtype)
    return df.groupBy(_key(df, key, name)).agg(F.sum(v).alias(sum_name))


def avg_max_by(df: DataFrame, key: str | Column, value: Column, name: str | None = None,
               avg_name: str = "avg", max_name: str = "max", exact: Column | None = None) -> DataFrame:
    """Mean and maximum of the non-NULL double ``value`` per key.

    ``exact`` is the same number as a decimal, NULL where it does not fit.
    Those are summed exactly and divided once, so the mean does not depend on
    how rows are split over tasks or batches; only the others add as doubles."""
    if exact is None:
        exact = F.lit(None).cast("decimal(38,18)")
    zero = F.lit(0.0)
    total = F.coalesce(F.sum(exact).cast("double"), zero) + F.coalesce(F.sum(F.when(exact.isNull(), value)), zero)
    return df.groupBy(_key(df, key, name)).agg(
        (total / F.nullif(F.count(value), F.lit(0))).alias(avg_name), F.max(value).alias(max_name)
    )


def count_where(df: DataFrame, condition: Column | str, name: str = "count") -> DataFrame:
    """One row: the number of rows meeting ``condition``."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return df.agg(F.count_if(F.coalesce(cond, F.lit(False))).alias(name))


def ranked(df: DataFrame, measure: str, ties: Sequence[str], descending: bool = True) -> DataFrame:
    """Sort by ``measure`` (descending, NULLs last), ties by ``ties`` ascending
    with NULLs last."""
    m = F.col(measure).desc_nulls_last() if descending else F.col(measure).asc_nulls_last()
    return df.orderBy(m, *[F.col(t).asc_nulls_last() for t in ties])


def top(df: DataFrame, measure: str, ties: Sequence[str], k: int = 1) -> DataFrame:
    """The first ``k`` rows of :func:`ranked` (a top-k sort, no global sort)."""
    return ranked(df, measure, ties).limit(k)
