"""Streaming charge-point statistics: mean and maximum plug-in duration per
charge point, maintained as session records arrive.

The running state per charge point is an exact decimal sum, a count and a
maximum, so the published mean equals the batch job's however the input is
split into batches or the job is stopped and restarted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fennec.plans.charging import duration_stats
from fennec.streaming.common import file_stream, publish_each_batch, published, run_until_consumed, start

SESSION_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("cpid", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("energy", T.StringType()),
    T.StructField("plugin_duration", T.StringType()),
])


def session_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                   glob: str | None = None) -> DataFrame:
    return file_stream(spark, source, SESSION_SCHEMA, "parquet", max_files_per_trigger, glob)


def running_durations(sessions: DataFrame) -> DataFrame:
    return duration_stats(sessions, "cpid", "plugin_duration")


def run_durations(sessions: DataFrame, out: str, checkpoint: str) -> DataFrame:
    result = running_durations(sessions)
    run_until_consumed(start(result, publish_each_batch(out), checkpoint, "complete"))
    return published(sessions.sparkSession, out, result.schema)
