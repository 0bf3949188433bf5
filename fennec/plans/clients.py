"""Reports about the clients of a web server, and a log that is safe to publish.

All of them take parsed log records; :func:`delivered_once` leaves out the copies
of lines that were delivered again.
"""

from __future__ import annotations

import hmac
import secrets

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fennec.operators.storage import write_parquet
from fennec.plans import weblogs, workspace
from fennec.plans.weblogs import day_of
from fennec.plans.weblogs_sql import records_sql

MINUTE = 60_000_000  # microseconds


def delivered_once(records: DataFrame) -> DataFrame:
    """Records (with file_name and line_no) of each file line once."""
    return records.dropDuplicates(["file_name", "line_no", "record_no"])


def busiest_minute(records: DataFrame) -> DataFrame:
    """Per host the most requests within any 60 seconds, and when they began.

    Requests are first counted per host and moment.  Each count then goes to its
    own full minute and to the one before it, as 60 seconds from any moment on end
    in the next minute at the latest.  So a window never covers more than two
    minutes, however many requests a host sends."""
    moments = records.where("ts is not null").groupBy("host", "ts").agg(F.count(F.lit(1)).alias("n"))
    minute, second = F.window("ts", "1 minute")["start"], (F.extract(F.lit("SECOND"), F.col("ts")) * 1_000_000).cast("bigint")
    places = F.array(
        F.struct(minute.alias("minute"), second.alias("at")),
        F.struct((minute - F.expr("interval 1 minute")).alias("minute"), (second + MINUTE).alias("at")),
    )
    placed = moments.withColumn("place", F.explode(places)).select("host", "ts", "n", "place.*")
    ahead = F.sum("n").over(Window.partitionBy("host", "minute").orderBy("at").rangeBetween(0, MINUTE - 1))
    counted = placed.withColumn("ahead", ahead).where(F.col("at") < MINUTE)
    hosts = counted.groupBy("host").agg(F.sum("n").alias("requests"), F.min(F.struct((-F.col("ahead")).alias("less"), "ts")).alias("peak"))
    return hosts.select("host", "requests", (-F.col("peak.less")).alias("peak_requests"), F.col("peak.ts").alias("peak_start"))


def retention(records: DataFrame) -> DataFrame:
    """How many of the hosts that were new on a day came back, by the number of
    days since.  A host is new on the first day with a request of it."""
    active = records.where("ts is not null").select("host", day_of(F.col("ts")).alias("day")).distinct()
    since = active.withColumn("first_day", F.min("day").over(Window.partitionBy("host")))
    counted = since.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("hosts"))
    new = F.max(F.when(F.col("days_later") == 0, F.col("hosts"))).over(Window.partitionBy("first_day"))
    return counted.withColumn("share", F.col("hosts") / new).orderBy("first_day", "days_later")


def publish(records: DataFrame, dst: str, secret: bytes | None = None) -> DataFrame:
    """Write the records for readers who may not know the clients to ``dst``,
    replacing earlier output, and return them read back.

    ``client`` is a keyed hash (HMAC-SHA-256) of the host, so nobody can find hosts
    by trying out addresses without the ``secret``.  The same secret gives the same
    pseudonyms; without one, a new one is made up and forgotten.  Query strings are
    cut off, as they can hold personal data.

    Spark has no keyed hash.  A function on Arrow batches also keeps the secret out
    of query plans, and so out of event logs."""
    key = secrets.token_bytes(32) if secret is None else secret
    if not key:
        raise ValueError("the secret must not be empty")

    def pseudonyms(hosts: pa.Array) -> pa.Array:
        return pa.array([None if h is None else hmac.digest(key, h.encode(), "sha256").hex() for h in hosts.to_pylist()], pa.string())

    published = records.select(
        F.arrow_udf(pseudonyms, "string")("host").alias("client"), "ts", "method",
        F.substring_index("resource", "?", 1).alias("resource"), "protocol", "status_code", "size",
    )
    return write_parquet(published, dst)


def _once(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = weblogs.ingested(spark, tables_dir)
    return delivered_once(weblogs.stored_records(spark, stored, extra=("file_name", "line_no")))


def busiest_minute_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_minute(_once(spark, tables_dir))


def retention_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention(weblogs.records_of(spark, tables_dir))


def publish_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish(_once(spark, tables_dir), workspace.run_dir(spark, "published_access_log"))


BUSIEST_MINUTE_SQL = f"""
WITH once AS (
  SELECT min(line_id) AS line_id, file_name, line_no, min(value) AS value FROM access_lines GROUP BY file_name, line_no
), ahead AS (
  SELECT host, ts, count(*) OVER (PARTITION BY host ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59999999 MICROSECONDS FOLLOWING) AS n
  FROM ({records_sql("once")}) WHERE ts IS NOT NULL
)
SELECT host, count(*) AS requests, max(n) AS peak_requests, arg_min(ts, (-n, ts)) AS peak_start FROM ahead GROUP BY host
"""

RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT host, CAST(ts AS DATE) AS day FROM ({records_sql()}) WHERE ts IS NOT NULL),
new AS (SELECT host, min(day) AS first_day FROM active GROUP BY host),
sizes AS (SELECT first_day, count(*) AS n FROM new GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS hosts, count(*) / any_value(n) AS share
FROM active JOIN new USING (host) JOIN sizes USING (first_day) GROUP BY 1, 2
"""
