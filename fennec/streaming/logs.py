"""Streaming access-log jobs.

Log lines (columns line_id, file_name, line_no, arrived_at, value) arrive as
files; each job parses them exactly as batch ingestion does and keeps its
state in a checkpoint:

* running request counts per status code and 404 responses per day (complete
  results, no line is dropped for lateness; state is one row per group);
* requests per hourly event-time window with a watermark that bounds state
  and drops lines that arrive too late;
* visits per client host, separated by 30 minutes of inactivity, kept as a
  table of which each batch rewrites the hosts that it touches;
* continuous ingestion that keeps each file line once (redeliveries are
  found by file name and line number in what is stored) and appends records
  and quarantined lines batch by batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fennec.operators.aggregates import count_by
from fennec.plans import visits, weblogs
from fennec.plans.workspace import path_exists
from fennec.streaming.common import append_by_batch, file_stream, publish_each_batch, published, run_until_consumed, start

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def log_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                    glob: str | None = None) -> DataFrame:
    return file_stream(spark, source, LINE_SCHEMA, "parquet", max_files_per_trigger, glob)


def _records(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    return weblogs.parse_access_log(lines, keep)


def status_counts(lines: DataFrame) -> DataFrame:
    """Running records per status code (NULL for a non-numeric status)."""
    return count_by(_records(lines), "status_code")


def not_found_by_day(lines: DataFrame) -> DataFrame:
    """Running 404 responses per calendar day, late lines included."""
    hits = _records(lines).where(F.col("status_code") == 404)
    return count_by(hits, weblogs.day_of(F.col("ts")), name="day", count_name="not_found_count")


def windowed_requests(lines: DataFrame, window: str = "1 hour", watermark: str = "6 hours") -> DataFrame:
    """Requests per tumbling event-time window.  A window is published once
    the watermark (latest event time seen minus ``watermark``) passes its end;
    lines older than the watermark are dropped, which bounds the state."""
    recs = _records(lines).where(F.col("ts").isNotNull())
    # Watermarks need instants: read the wall-clock time as UTC, so windows
    # are whole wall-clock hours whatever the session time zone.
    ts = F.col("ts")
    event = F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                             F.second(ts).cast("decimal(8,6)"), F.lit("UTC"))
    recs = recs.withColumn("event_time", event)
    counted = recs.withWatermark("event_time", watermark).groupBy(F.window("event_time", window).alias("w")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests"
    )


def run_complete(result: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregate until the available input is consumed,
    publishing the complete result after each batch; return the result."""
    run_until_consumed(start(result, publish_each_batch(out), checkpoint, "complete"))
    return published(result.sparkSession, out, result.schema)


def run_windowed(result: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run the windowed count, appending each finished window once."""
    schema = T.StructType([
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("requests", T.LongType()),
    ])
    run_until_consumed(start(result, append_by_batch(out, lambda b: b), checkpoint, "append"))
    spark = result.sparkSession
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out).select(*schema.fieldNames())


FILE_GROUPS = 64


def incremental_ingest(lines: DataFrame, dst: str, checkpoint: str) -> DataFrame:
    """Ingest a stream of lines into ``dst``, keeping each (file_name,
    line_no) once, appending records and quarantined lines batch by batch.
    Returns the stored records with file_name and line_no.

    Redelivered lines are found by their keys in ``dst``, not in the memory of
    the stream.  The rows are laid out by groups of log files, and only the
    groups of the files that a batch brings are looked at."""
    run_until_consumed(start(lines, _new_lines_sink(dst), checkpoint, "append"))
    return stored_increments(lines.sparkSession, dst)


def _file_group(file_name: str = "file_name") -> Column:
    return F.pmod(F.xxhash64(file_name), F.lit(FILE_GROUPS)).alias("file_group")


def _new_lines_sink(dst: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        once = batch.dropDuplicates(["file_name", "line_no"])
        if path_exists(spark, dst):
            groups = [r.file_group for r in batch.select(_file_group()).distinct().collect()]  # at most FILE_GROUPS
            known = _increments(spark, dst).where(F.col("file_group").isin(groups) & (F.col("batch") < batch_id))
            known = known.select(F.col("file_name").alias("known_file"), F.col("line_no").alias("known_line"))
            same = F.col("file_name").eqNullSafe(F.col("known_file")) & F.col("line_no").eqNullSafe(F.col("known_line"))
            once = once.join(known, same, "left_anti")
        rows = weblogs.ingest_rows(once).withColumn("file_group", _file_group())
        rows.write.mode("overwrite").partitionBy("outcome", "file_group").parquet(f"{dst.rstrip('/')}/batch={batch_id}")
    return write


def _increments(spark: SparkSession, dst: str) -> DataFrame:
    layout = [T.StructField("batch", T.LongType()), T.StructField("file_group", T.LongType())]
    return spark.read.schema(T.StructType([*weblogs.STORED_SCHEMA.fields, *layout])).parquet(dst)


def stored_increments(spark: SparkSession, dst: str) -> DataFrame:
    columns = ["file_name", "line_no", "record_no", "host", "ts", "method", "resource", "protocol", "status_code", "size"]
    if not path_exists(spark, dst):
        return spark.createDataFrame([], weblogs.STORED_SCHEMA).select(columns)
    return _increments(spark, dst).where(F.col("outcome") == weblogs.PARSED).select(columns)


SNAPSHOT_EVERY = 20  # batches after which all visits are written together again


def host_sessions(lines: DataFrame, dst: str, checkpoint: str, gap_minutes: int = visits.GAP_MINUTES) -> DataFrame:
    """Keep the visits of all hosts in a table at ``dst`` while lines arrive, and
    return them.  A record joins a visit when it comes less than ``gap_minutes``
    after the previous one; a late one may extend a visit or join two.

    A batch writes all visits of the hosts that it touches; for each host the last
    batch counts.  The stream itself holds no state, however many visits there
    are.  Every ``SNAPSHOT_EVERY`` batches the other hosts are written too, and
    older batches are not read any more."""
    run_until_consumed(start(lines, _visits_sink(dst, gap_minutes), checkpoint, "append"))
    return current_visits(lines.sparkSession, dst)


VISIT_SCHEMA = "host string, session_start timestamp_ntz, session_end timestamp_ntz, requests bigint, total_bytes bigint"


def current_visits(spark: SparkSession, dst: str, before: int | None = None) -> DataFrame:
    """The visits of all batches, or of those before batch ``before``."""
    if not path_exists(spark, dst):
        return spark.createDataFrame([], VISIT_SCHEMA)
    written = spark.read.schema(f"{VISIT_SCHEMA}, whole boolean, batch bigint").parquet(dst)
    written = written if before is None else written.where(F.col("batch") < before)
    snapshot = written.where("whole").agg(F.max("batch")).first()[0]  # reads folder names only
    written = written if snapshot is None else written.where(F.col("batch") >= snapshot)
    last = written.groupBy("host").agg(F.max("batch").alias("batch"))
    return written.join(last, ["host", "batch"], "left_semi").drop("whole", "batch")


def _visits_sink(dst: str, gap_minutes: int) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        new = visits.host_sessions(_records(batch), gap_minutes=gap_minutes)
        known = current_visits(batch.sparkSession, dst, before=batch_id)
        touched = new.select("host").distinct()
        found = visits.merged_visits(new.unionByName(known.join(touched, "host", "left_semi")), gap_minutes)
        whole = batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1
        if whole:
            found = found.unionByName(known.join(touched, "host", "left_anti"))
        found.write.mode("overwrite").parquet(f"{dst.rstrip('/')}/whole={str(whole).lower()}/batch={batch_id}")
    return write
