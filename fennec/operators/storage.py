"""Sinks and catalog operations: Parquet datasets and managed tables.

Writers replace their output atomically from Spark's point of view
(``mode("overwrite")``), so rerunning a job on the same input leaves the same
dataset, and a job restarted after lost executors simply rewrites it.  Every
writer returns the rows read back from storage, so callers always see what
was really stored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters of a slice's table name that spell out its values.
READABLE_NAME = 60


def by_partition(df: DataFrame, columns: Sequence[str], tasks: int | None = None) -> DataFrame:
    """Bring the rows of each partition value together before a partitioned
    write.  Spark sizes the writing tasks: a large value is split over many, and
    small ones share a task.  ``tasks`` sets their number instead, which suits
    a small table with many folders."""
    return df.repartition(tasks, *columns) if tasks else df.hint("rebalance", *columns)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a Parquet dataset at ``path`` (replacing it by default)
    and return the dataset read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def quote_name(name: str) -> str:
    """Backtick-quote each dot-separated part of a table name."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def save_table(df: DataFrame, name: str, overwrite: bool = False,
               partition_by: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """Store ``df`` as a managed table and return the table.  Without
    ``overwrite`` an existing table is an error; with it the table is created
    or replaced.  ``partition_by`` lays the files out in one folder per value,
    so filters on those columns read only the matching folders; ``tasks`` is
    that of :func:`by_partition`."""
    if partition_by:
        df = by_partition(df, partition_by, tasks)
    writer = df.write.mode("overwrite" if overwrite else "errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def drop_table(spark: SparkSession, name: str) -> DataFrame:
    """Drop a managed table if present (its files go too) and report one row:
    whether it existed, its row count before the drop and whether it exists
    afterwards."""
    existed = table_exists(spark, name)
    rows = spark.table(name).count() if existed else None
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    after = table_exists(spark, name)
    return spark.createDataFrame(
        [(existed, rows, after)], "existed_before boolean, rows_before bigint, exists_after boolean"
    )


def slice_table_name(prefix: str, **equals: object) -> str:
    """A valid table name built from ``prefix`` and the filter values.

    Values are reduced to letters, digits and underscores for readability and
    a short hash of the exact values is appended, so values that differ only
    in quotes, blanks or case never collide."""
    readable = "_".join(f"{k}_{re.sub(r'[^A-Za-z0-9]+', '_', str(v)).strip('_')}" for k, v in equals.items())
    digest = hashlib.sha1(repr(sorted((k, repr(v)) for k, v in equals.items())).encode()).hexdigest()[:8]
    return f"{prefix}_{readable[:READABLE_NAME]}_{digest}".lower()


def equals_all(**equals: object) -> Column:
    """AND of exact equalities ``col == value`` (values bound as literals,
    never pasted into SQL text)."""
    cond = F.lit(True)
    for k, v in equals.items():
        cond = cond & (F.col(k) == F.lit(v))
    return cond


def save_slice(df: DataFrame, prefix: str, database: str | None = None, **equals: object) -> DataFrame:
    """Keep the rows equal to every given value, store them as a managed table
    named after the values (replacing an earlier one) and return the table."""
    name = slice_table_name(prefix, **equals)
    if database:
        name = f"{database}.{name}"
    return save_table(df.where(equals_all(**equals)), name, overwrite=True)
