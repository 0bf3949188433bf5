"""Visits: each client's requests between pauses of 30 minutes.

Requests of one host in the same slot of 30 minutes always belong to one visit,
so the log is first reduced to one row per host and slot.  Only these few rows
are put in order per host; a proxy that sends a tenth of all requests is spread
over its slots.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fennec.plans import weblogs
from fennec.plans.weblogs_sql import records_sql

GAP_MINUTES = 30


def _slot(gap_minutes: int) -> Column:
    return F.window("ts", f"{gap_minutes} minutes")["start"].alias("slot")


def _opens_visit(gap_minutes: int) -> Column:
    """Whether a host's slot (columns ``first_ts``, ``last_ts``) starts a visit."""
    before = F.lag("last_ts").over(Window.partitionBy("host").orderBy("slot"))
    return before.isNull() | (F.col("first_ts") >= before + F.make_dt_interval(mins=F.lit(gap_minutes)))


def host_sessions(records: DataFrame, since: datetime | None = None, until: datetime | None = None,
                  gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per visit: a record joins the visit when it comes less than
    ``gap_minutes`` after the host's previous one.  Records without a time are
    ignored.  ``since`` and ``until`` choose the visits that start in that range;
    those are whole, as all records are looked at."""
    slots = records.where("ts is not null").groupBy("host", _slot(gap_minutes)).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("requests"), F.sum("size").alias("bytes"),
    )
    opened = slots.withColumn("opens", _opens_visit(gap_minutes).cast("int"))
    numbered = opened.withColumn("visit", F.sum("opens").over(Window.partitionBy("host").orderBy("slot")))
    visits = numbered.groupBy("host", "visit").agg(
        F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"),
        F.sum("requests").alias("requests"), F.sum("bytes").alias("total_bytes"),
    ).drop("visit")
    if since is not None:
        visits = visits.where(F.col("session_start") >= F.lit(since).cast("timestamp_ntz"))
    if until is not None:
        visits = visits.where(F.col("session_start") < F.lit(until).cast("timestamp_ntz"))
    return visits


def merged_visits(visits: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Join visits of a host that overlap or lie less than ``gap_minutes`` apart,
    as when they come from different parts of a log."""
    order = Window.partitionBy("host").orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = before.isNull() | (F.col("session_start") >= before + F.make_dt_interval(mins=F.lit(gap_minutes)))
    numbered = visits.withColumn("opens", opens.cast("int")).withColumn("visit", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("host", "visit").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("requests").alias("requests"), F.sum("total_bytes").alias("total_bytes"),
    ).drop("visit")


def visit_flow(records: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """How often one resource follows another within a visit.  A visit also steps
    from NULL to its first resource and from its last one to NULL.

    ``records`` carry file_name and line_no.  Lines delivered more than once count
    once.  Records of a host are ordered by time, then file, line and record."""
    once = records.where("ts is not null").dropDuplicates(["file_name", "line_no", "record_no"])
    place = F.struct("ts", "file_name", "line_no", "record_no")
    slotted = once.select("host", _slot(gap_minutes), place.alias("place"), "resource")
    following = F.lead(F.struct("resource")).over(Window.partitionBy("host", "slot").orderBy("place"))
    inside = slotted.select(F.col("resource").alias("from_resource"), following.alias("next")).where("next is not null")
    inside = inside.select("from_resource", F.col("next.resource").alias("to_resource"))

    slots = slotted.groupBy("host", "slot").agg(
        F.min("place.ts").alias("first_ts"), F.max("place.ts").alias("last_ts"),
        F.min_by("resource", "place").alias("first"), F.max_by("resource", "place").alias("last"),
    )
    order = Window.partitionBy("host").orderBy("slot")
    edges = slots.select(
        "first", "last", _opens_visit(gap_minutes).alias("opens"), F.lag("last").over(order).alias("before"),
        F.lag("slot").over(order).isNotNull().alias("follows"), F.lead("slot").over(order).isNull().alias("final"),
    )
    nothing = F.lit(None).cast("string")

    def step(origin: Column, target: Column) -> Column:
        return F.struct(origin.alias("from_resource"), target.alias("to_resource"))

    steps = F.array(
        F.when(F.col("opens"), step(nothing, F.col("first"))).otherwise(step(F.col("before"), F.col("first"))),
        F.when(F.col("opens") & F.col("follows"), step(F.col("before"), nothing)),
        F.when(F.col("final"), step(F.col("last"), nothing)),
    )
    between = edges.select(F.explode(steps).alias("step")).where("step is not null").select("step.*")
    return inside.unionByName(between).groupBy("from_resource", "to_resource").agg(F.count(F.lit(1)).alias("steps"))


def host_sessions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_sessions(weblogs.records_of(spark, tables_dir))


def visit_flow_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = weblogs.ingested(spark, tables_dir)
    return visit_flow(weblogs.stored_records(spark, stored, extra=("file_name", "line_no")))


HOST_SESSIONS_SQL = f"""
WITH records AS ({records_sql()}),
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY host ORDER BY ts) < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM records WHERE ts IS NOT NULL
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY host ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT host, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests, CAST(sum(size) AS BIGINT) AS total_bytes
FROM numbered GROUP BY host, visit
"""

VISIT_FLOW_SQL = f"""
WITH once AS (
  SELECT min(line_id) AS line_id, file_name, line_no, min(value) AS value FROM access_lines GROUP BY file_name, line_no
), records AS ({records_sql("once", ("file_name", "line_no"))}),
ordered AS (
  SELECT *, lag(ts) OVER w AS ts_before, lead(ts) OVER w AS ts_after, lead(resource) OVER w AS following
  FROM records WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY host ORDER BY ts, file_name, line_no, record_no)
), steps AS (
  SELECT NULL AS from_resource, resource AS to_resource FROM ordered
  WHERE ts_before IS NULL OR ts - ts_before >= INTERVAL 30 MINUTE
  UNION ALL
  SELECT resource, CASE WHEN ts_after - ts < INTERVAL 30 MINUTE THEN following END FROM ordered
)
SELECT from_resource, to_resource, count(*) AS steps FROM steps GROUP BY ALL
"""
