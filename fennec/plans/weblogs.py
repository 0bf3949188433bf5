"""Web access-log jobs: ingestion, the nine traffic reports and more.

The job parses raw log lines once, stores the typed request records as
Parquet and answers every report from the stored records, which are
columnar, pruned to the columns a report needs and filtered in the scan.

Ingestion is a single pass over the raw lines.  Each line is scanned once for
records; a line with none becomes a *rejected* row carrying its raw text.  Both
kinds go to one Parquet dataset partitioned by ``outcome``, so the parsed
records and the quarantined lines are written by the same job and read back
separately by partition pruning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fennec.functions.logs import log_records, record_columns
from fennec.operators.aggregates import count_by, ranked, sum_by, top
from fennec.operators.storage import by_partition, write_parquet
from fennec.plans import workspace

RECORD_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("record_no", T.IntegerType()),
    T.StructField("host", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("method", T.StringType()),
    T.StructField("resource", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("size", T.LongType()),
])
RECORD_COLUMNS = RECORD_SCHEMA.fieldNames()
LINE_COLUMNS = ["line_id", "file_name", "line_no", "value"]

# Layout of the stored ingestion dataset: records and rejected lines side by
# side, told apart by the ``outcome`` partition column.
STORED_SCHEMA = T.StructType([
    *RECORD_SCHEMA.fields,
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("outcome", T.StringType()),
])
PARSED = "parsed"
REJECTED = "rejected"


# --------------------------------------------------------------------------
# Parsing and ingestion
# --------------------------------------------------------------------------

def parse_access_log(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per record found in each line's ``value``: the ``keep``
    columns, ``record_no`` (1-based order in the line) and the typed fields.
    Lines without a record yield nothing."""
    exploded = lines.select(*keep, F.posexplode(log_records(F.col("value"))).alias("pos", "record"))
    return exploded.select(
        *keep, (F.col("pos") + 1).cast("int").alias("record_no"), *record_columns(F.col("record"))
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines whose value holds no record (empty and NULL values included),
    with their identifying columns unchanged."""
    return lines.where(F.coalesce(F.size(log_records(F.col("value"))), F.lit(0)) <= 0).select(*LINE_COLUMNS)


def ingest_rows(lines: DataFrame) -> DataFrame:
    """Rows of the stored ingestion dataset for ``lines``: one per record,
    or one carrying the raw text for a line without a record."""
    scanned = lines.select("line_id", "file_name", "line_no", "value",
                           log_records(F.col("value")).alias("records"))
    exploded = scanned.select(
        "line_id", "file_name", "line_no", "value",
        F.posexplode_outer("records").alias("pos", "record"),
    )
    record = F.col("record")
    is_record = record.isNotNull()
    return exploded.select(
        "line_id",
        F.when(is_record, (F.col("pos") + 1).cast("int")).alias("record_no"),
        *record_columns(record),
        "file_name",
        "line_no",
        F.when(~is_record, F.col("value")).alias("value"),
        F.when(is_record, F.lit(PARSED)).otherwise(F.lit(REJECTED)).alias("outcome"),
    )


def ingest_logs(lines: DataFrame, dst: str) -> DataFrame:
    """Parse ``lines`` (columns line_id, file_name, line_no, value), store
    records and rejected lines as one Parquet dataset at ``dst`` (replacing
    earlier output) and return the stored records."""
    ingest_rows(lines).write.mode("overwrite").partitionBy("outcome").parquet(dst)
    return stored_records(lines.sparkSession, dst)


def _stored(spark: SparkSession, dst: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(dst)


def stored_records(spark: SparkSession, dst: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Parsed records of an ingestion dataset."""
    return _stored(spark, dst).where(F.col("outcome") == PARSED).select(*RECORD_COLUMNS, *extra)


def stored_rejects(spark: SparkSession, dst: str) -> DataFrame:
    """Quarantined lines of an ingestion dataset."""
    return _stored(spark, dst).where(F.col("outcome") == REJECTED).select(*LINE_COLUMNS)


# --------------------------------------------------------------------------
# Reports over parsed records
# --------------------------------------------------------------------------

def day_of(ts: Column) -> Column:
    return ts.cast("date")


def requests_by(records: DataFrame, key: str) -> DataFrame:
    """Records per distinct ``key`` value, most first; ties by key."""
    return ranked(count_by(records, key), "count", [key])


def bytes_by(records: DataFrame, key: Column, name: str) -> DataFrame:
    """Sum of non-NULL sizes per group, largest first with NULL last."""
    return ranked(sum_by(records, key, "size", name=name, sum_name="total_bytes"), "total_bytes", [name])


def bytes_by_resource(records: DataFrame) -> DataFrame:
    return bytes_by(records, F.col("resource"), "resource")


def bytes_by_day(records: DataFrame) -> DataFrame:
    return bytes_by(records, day_of(F.col("ts")), "day")


def bytes_by_hour(records: DataFrame) -> DataFrame:
    return bytes_by(records, F.hour("ts").cast("int"), "hour")


def hourly_error_rate(records: DataFrame) -> DataFrame:
    """Client and server errors and their share of all requests per hour of day,
    the worst hour first.  Requests without a status are no errors."""
    status = F.col("status_code")
    counted = records.groupBy(F.hour("ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
    )
    rate = (F.col("client_errors") + F.col("server_errors")) / F.col("requests")
    return ranked(counted.withColumn("error_rate", rate), "error_rate", ["hour"])


def delivery_audit(lines: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per log file: rows delivered, different lines, line numbers from 1 to the
    largest that never came, lines without a record, and the latest arrival.
    ``lines`` need file_name, line_no and arrived_at; ``rejects`` are their
    rejected lines.  Deliveries of one line are combined before the count."""
    once = lines.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("n"), F.max("arrived_at").alias("arrived_at"))
    files = once.groupBy("file_name").agg(
        F.sum("n").alias("deliveries"),
        F.count(F.lit(1)).alias("lines"),
        (F.greatest(F.max("line_no"), F.lit(0)) - F.count_if(F.col("line_no") >= 1)).alias("missing_lines"),
        F.max("arrived_at").alias("last_arrival"),
    )
    rejected = rejects.select("file_name", "line_no").distinct().groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected"))
    return files.join(rejected, "file_name", "left").select(
        "file_name", "deliveries", "lines", "missing_lines", F.coalesce("rejected", F.lit(0)).alias("rejected_lines"), "last_arrival"
    )


def not_found_by(records: DataFrame, key: Column, name: str, status: int = 404) -> DataFrame:
    """Records with the given status per group, most first."""
    hits = records.where(F.col("status_code") == status)
    return ranked(count_by(hits, key, name=name, count_name="not_found_count"), "not_found_count", [name])


def not_found_by_day(records: DataFrame) -> DataFrame:
    return not_found_by(records, day_of(F.col("ts")), "day")


def not_found_by_resource(records: DataFrame) -> DataFrame:
    return not_found_by(records, F.col("resource"), "resource")


def most_common_status(records: DataFrame) -> DataFrame:
    return top(count_by(records, "status_code"), "count", ["status_code"])


def top_resource(records: DataFrame) -> DataFrame:
    return top(count_by(records, "resource"), "count", ["resource"])


def daily_traffic_summary(records: DataFrame) -> DataFrame:
    """Per calendar day: requests, bytes, 404 responses and distinct hosts."""
    return records.groupBy(day_of(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("size").alias("total_bytes"),
        F.count_if(F.col("status_code") == 404).alias("not_found"),
        F.count_distinct("host").alias("distinct_hosts"),
    )


REPORTS = {
    "requests_by_protocol": lambda r: requests_by(r, "protocol"),
    "requests_by_status": lambda r: requests_by(r, "status_code"),
    "requests_by_method": lambda r: requests_by(r, "method"),
    "requests_by_resource": lambda r: requests_by(r, "resource"),
    "requests_by_host": lambda r: requests_by(r, "host"),
    "bytes_by_resource": bytes_by_resource,
    "bytes_by_day": bytes_by_day,
    "bytes_by_hour": bytes_by_hour,
    "not_found_by_day": not_found_by_day,
}


def _long_shape(name: str, report: DataFrame) -> DataFrame:
    key, measure = report.columns
    return report.select(
        F.lit(name).alias("report"),
        F.col(key).cast("string").alias("group_key"),
        F.col(measure).cast("bigint").alias("measure"),
    )


def run_reports(records: DataFrame, out_dir: str) -> DataFrame:
    """Write each of the nine reports as its own Parquet dataset under
    ``out_dir`` (replacing earlier output) and return all report rows read
    back, in the long shape (report, group_key, measure)."""
    spark = records.sparkSession
    parts = []
    for name, build in REPORTS.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        build(records).write.mode("overwrite").parquet(path)
        parts.append(_long_shape(name, spark.read.parquet(path)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partition_by_day(records: DataFrame, dst: str) -> DataFrame:
    """Store records partitioned by calendar day (NULL days in their own
    folder), replacing earlier output, and return them read back.  Filters
    on ``day`` then read only the matching folders."""
    with_day = records.withColumn("day", day_of(F.col("ts")))
    write_parquet(by_partition(with_day, ["day"]), dst, partition_by=["day"])
    schema = T.StructType([*records.schema.fields, T.StructField("day", T.DateType())])
    return records.sparkSession.read.schema(schema).parquet(dst)


# --------------------------------------------------------------------------
# Estimates for very large logs
# --------------------------------------------------------------------------

def approx_distinct_hosts_by_day(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hosts per day (relative standard
    deviation ``rsd``); each task keeps one small sketch per day."""
    return records.groupBy(day_of(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("host", rsd).cast("double").alias("approx_hosts")
    )


def approx_top_resources(records: DataFrame, share: float = 0.01, max_tracked: int = 10000) -> DataFrame:
    """Resources with at least ``share`` of all requests, with estimated
    counts, from a mergeable frequent-items sketch of bounded size
    (``max_tracked`` counters per task, estimate error about 3.5 /
    ``max_tracked`` of all requests)."""
    # At most 1 / share items can reach the share; twice that leaves room for
    # items just below it whose estimates overshoot.
    k = 2 * int(round(1 / share)) + 1
    summary = records.agg(
        F.expr(f"approx_top_k(resource, {k}, {max_tracked})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    items = summary.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.col("n") * share).select(
        F.col("t.item").alias("resource"), F.col("t.count").cast("double").alias("est_count")
    )


def approx_response_size_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile size per status code from a
    mergeable quantile summary (rank error about 1 / ``accuracy``)."""
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return records.groupBy("status_code").agg(q.alias("q")).select(
        "status_code", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


# --------------------------------------------------------------------------
# Entry points over a folder of tables
# --------------------------------------------------------------------------

def access_lines_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/access_lines.parquet"


def read_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(access_lines_path(tables_dir)).select(*LINE_COLUMNS)


def ingested(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the stored ingestion of ``access_lines`` in ``tables_dir``.
    The lines are parsed once per distinct input; later reports reuse it."""
    src = access_lines_path(tables_dir)
    dst = workspace.derived_dir(spark, "access_log", src)
    if not workspace.path_exists(spark, f"{dst}/_SUCCESS"):
        ingest_logs(read_access_lines(spark, tables_dir), dst)
    return dst


def records_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_records(spark, ingested(spark, tables_dir))


def ingest_access_log_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    dst = workspace.run_dir(spark, "ingest_access_log")
    return ingest_logs(read_access_lines(spark, tables_dir), dst)


def access_log_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_rejects(spark, ingested(spark, tables_dir))


def access_log_reports_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_reports(records_of(spark, tables_dir), workspace.run_dir(spark, "access_log_reports"))


def partition_access_log_by_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_by_day(records_of(spark, tables_dir), workspace.run_dir(spark, "access_log_by_day"))


def requests_by_protocol_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests_by(records_of(spark, tables_dir), "protocol")


def requests_by_status_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests_by(records_of(spark, tables_dir), "status_code")


def requests_by_method_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests_by(records_of(spark, tables_dir), "method")


def requests_by_resource_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests_by(records_of(spark, tables_dir), "resource")


def requests_by_host_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests_by(records_of(spark, tables_dir), "host")


def bytes_by_resource_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bytes_by_resource(records_of(spark, tables_dir))


def bytes_by_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bytes_by_day(records_of(spark, tables_dir))


def bytes_by_hour_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bytes_by_hour(records_of(spark, tables_dir))


def hourly_error_rate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_error_rate(records_of(spark, tables_dir))


def log_delivery_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = spark.read.parquet(access_lines_path(tables_dir))
    return delivery_audit(lines, stored_rejects(spark, ingested(spark, tables_dir)))


def not_found_by_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return not_found_by_day(records_of(spark, tables_dir))


def not_found_by_resource_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return not_found_by_resource(records_of(spark, tables_dir))


def most_common_status_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_common_status(records_of(spark, tables_dir))


def top_resource_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_resource(records_of(spark, tables_dir))


def daily_traffic_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_traffic_summary(records_of(spark, tables_dir))


def approx_distinct_hosts_by_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_hosts_by_day(records_of(spark, tables_dir))


def approx_top_resources_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_resources(records_of(spark, tables_dir))


def approx_response_size_quantiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_response_size_quantiles(records_of(spark, tables_dir))
