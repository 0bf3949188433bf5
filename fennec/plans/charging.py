"""Electric vehicle charging jobs: plug-in duration per charge point.

:func:`run_duration_etl` is the extract-transform-load job: read the CSV
export with its header, aggregate per charge point, write the aggregate (not
the raw rows) as Parquet and return it read back.  Durations are parsed as
numbers first, so the maximum compares numbers (10 beats 9.5) and the mean is
summed exactly before one division.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fennec.functions.numbers import decimal_number
from fennec.operators.aggregates import avg_max_by
from fennec.operators.storage import write_parquet
from fennec.plans import workspace
from fennec.sources.readers import read_csv

# Column names of the charging export.
EXPORT_COLUMNS = ["ChargingEvent", "CPID", "StartDate", "StartTime", "EndDate", "EndTime",
                  "Energy", "PluginDuration"]


def duration(c: Column | str) -> Column:
    """Numeric plug-in duration; ``-``, empty, ``1,5`` and other text are NULL."""
    return decimal_number(c, "double")


def exact_duration(c: Column | str) -> Column:
    """The duration as a decimal, NULL from a billion hours on, where sums of
    decimals could overflow."""
    return F.when(F.abs(duration(c)) < 1e9, decimal_number(c, "decimal(38,18)"))


def duration_stats(sessions: DataFrame, key: str = "CPID", value: str = "PluginDuration") -> DataFrame:
    """Mean and maximum numeric duration per charge point (exact key text)."""
    return avg_max_by(sessions, key, duration(value), name="chargepoint_id",
                      avg_name="avg_duration", max_name="max_duration", exact=exact_duration(value))


def extract(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, header=True, multi_line=True)


def load(df: DataFrame, dst: str) -> DataFrame:
    return write_parquet(df, dst)


def run_duration_etl(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """CSV export at ``src`` -> per charge point stats -> Parquet at ``dst``."""
    return load(duration_stats(extract(spark, src)), dst)


def duration_quantiles(sessions: DataFrame, key: str = "cpid", value: str = "plugin_duration",
                       accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile duration per charge point from a mergeable
    quantile summary (rank error about 1 / ``accuracy``), in one pass."""
    q = F.percentile_approx(decimal_number(value, "double"), [0.5, 0.95], accuracy)
    return sessions.groupBy(F.col(key).alias("chargepoint_id")).agg(q.alias("q")).select(
        "chargepoint_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def approx_duration_quantiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessions = spark.read.parquet(f"{tables_dir.rstrip('/')}/charge_sessions.parquet")
    return duration_quantiles(sessions)


def local_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date, NULL if it is no real one."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), c.try_cast("date"))


def local_time(date: str, time: str) -> Column:
    """Wall-clock time from date and ``HH:mm:ss`` text, NULL if it is no real one."""
    text = F.concat_ws(" ", date, time)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), text.try_cast("timestamp_ntz"))


def typed_sessions(export: DataFrame) -> DataFrame:
    """The rows of an export with typed columns, each session once."""
    return export.dropDuplicates(["session_id"]).select(
        "session_id", F.col("cpid").alias("chargepoint_id"),
        local_time("start_date", "start_time").alias("started_at"),
        local_time("end_date", "end_time").alias("ended_at"),
        decimal_number("energy").alias("energy_kwh"),
        duration("plugin_duration").alias("plugin_hours"),
    )


def add_export(export: DataFrame, dst: str) -> DataFrame:
    """Add an export's sessions to the table stored at ``dst``, which is created
    if need be, and return the table.  Sessions that it holds already are skipped,
    so exports may overlap or be loaded again."""
    spark, sessions = export.sparkSession, typed_sessions(export)
    if workspace.path_exists(spark, dst):
        known = spark.read.schema(sessions.schema).parquet(dst).select("session_id")
        sessions = sessions.join(known, "session_id", "left_anti")
    sessions.write.mode("append").parquet(dst)
    return spark.read.schema(sessions.schema).parquet(dst)


def energy_by_day(export: DataFrame) -> DataFrame:
    """Energy per charge point and plug-in day, each session once.  Text that is
    no number is ignored; the row stays."""
    once = export.dropDuplicates(["session_id"])
    return once.groupBy(F.col("cpid").alias("chargepoint_id"), local_date("start_date").alias("day")).agg(
        F.sum(decimal_number("energy")).alias("energy_kwh")
    )


def full_hour(time: Column) -> Column:
    """The beginning of a wall-clock time's hour.  Truncating would go through the
    session's time zone and move hours that its clock changes skip."""
    return time - F.make_dt_interval(mins=F.minute(time), secs=F.extract(F.lit("SECOND"), time))


def load_by_hour(sessions: DataFrame) -> DataFrame:
    """Vehicles plugged in during each hour, and the most at one moment of it.

    Each session is cut at full hours.  Changes are summed per second first, so
    that the running count of an hour covers 3,600 rows at most (with times in
    whole seconds), however busy it is."""
    hour = F.expr("interval 1 hour")
    hours = F.sequence(full_hour(F.col("started_at")), full_hour(F.col("ended_at") - F.expr("interval 1 microsecond")), hour)
    cut = sessions.where("started_at < ended_at").select("started_at", "ended_at", F.explode(hours).alias("hour_start"))
    start, end = F.greatest("started_at", "hour_start"), F.least("ended_at", F.col("hour_start") + hour)
    changes = F.array(F.struct(start.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change")))
    moments = cut.select("hour_start", F.explode(changes).alias("c")).groupBy("hour_start", "c.at").agg(
        F.sum("c.change").alias("change"), F.count_if(F.col("c.change") > 0).alias("starts")
    )
    plugged = F.sum("change").over(Window.partitionBy("hour_start").orderBy("at"))
    return moments.withColumn("plugged", plugged).groupBy("hour_start").agg(
        F.sum("starts").alias("sessions"), F.max("plugged").alias("peak_sessions")
    )


def second_of_day(time: Column) -> Column:
    """Seconds since the beginning of a wall-clock time's day."""
    return F.hour(time) * 3600 + F.minute(time) * 60 + F.extract(F.lit("SECOND"), time).cast("double")


def occupancy_by_day(sessions: DataFrame) -> DataFrame:
    """Sessions and hours in use per charge point and calendar day; time in which
    several sessions overlap counts once.

    Sessions are cut at midnight, and those of a charge point that begin together
    are combined first, so that the ordered rows of one day are 86,400 at most
    (with times in whole seconds)."""
    last = (F.col("ended_at") - F.expr("interval 1 microsecond")).cast("date")
    days = F.explode(F.sequence(F.col("started_at").cast("date"), last)).alias("day")
    cut = sessions.where("started_at < ended_at").select("chargepoint_id", "started_at", "ended_at", days)
    start = F.when(F.col("started_at").cast("date") < F.col("day"), 0.0).otherwise(second_of_day(F.col("started_at")))
    end = F.when(F.col("ended_at").cast("date") > F.col("day"), 86400.0).otherwise(second_of_day(F.col("ended_at")))
    moments = cut.groupBy("chargepoint_id", "day", start.alias("start")).agg(F.max(end).alias("end"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("chargepoint_id", "day").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    added = F.greatest(F.lit(0.0), F.col("end") - F.greatest("start", F.max("end").over(earlier)))
    return moments.withColumn("added", added).groupBy("chargepoint_id", "day").agg(
        F.sum("n").alias("sessions"), (F.sum("added") / 3600).alias("occupied_hours")
    )


def _exported(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/charge_sessions.parquet")


def load_charge_sessions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_export(_exported(spark, tables_dir), workspace.run_dir(spark, "charge_sessions"))


def energy_by_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy_by_day(_exported(spark, tables_dir))


def load_by_hour_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_by_hour(typed_sessions(_exported(spark, tables_dir)))


def occupancy_by_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occupancy_by_day(typed_sessions(_exported(spark, tables_dir)))


_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"

CHARGE_SESSIONS_SQL = f"""
SELECT DISTINCT ON (session_id) session_id, cpid AS chargepoint_id,
       try_strptime(start_date || ' ' || start_time, '%Y-%m-%d %H:%M:%S') AS started_at,
       try_strptime(end_date || ' ' || end_time, '%Y-%m-%d %H:%M:%S') AS ended_at,
       CASE WHEN regexp_full_match(trim(energy), '{_NUMBER}') THEN CAST(trim(energy) AS DOUBLE) END AS energy_kwh,
       CASE WHEN regexp_full_match(trim(plugin_duration), '{_NUMBER}') THEN CAST(trim(plugin_duration) AS DOUBLE) END AS plugin_hours
FROM charge_sessions
"""

ENERGY_BY_DAY_SQL = f"""
SELECT chargepoint_id, CAST(day AS DATE) AS day, sum(energy_kwh) AS energy_kwh
FROM ({CHARGE_SESSIONS_SQL}) JOIN
     (SELECT DISTINCT session_id, try_strptime(start_date, '%Y-%m-%d') AS day FROM charge_sessions) USING (session_id)
GROUP BY 1, 2
"""

LOAD_BY_HOUR_SQL = f"""
WITH s AS (SELECT * FROM ({CHARGE_SESSIONS_SQL}) WHERE started_at < ended_at),
touched AS (
  SELECT session_id, started_at, ended_at,
         unnest(range(date_trunc('hour', started_at), ended_at, INTERVAL 1 HOUR)) AS hour_start
  FROM s
), moments AS (SELECT DISTINCT hour_start, greatest(started_at, hour_start) AS at FROM touched),
plugged AS (
  SELECT m.hour_start, m.at, count(*) AS n
  FROM moments m JOIN touched t ON t.hour_start = m.hour_start AND t.started_at <= m.at AND t.ended_at > m.at
  GROUP BY ALL
)
SELECT hour_start, any_value(c.sessions) AS sessions, max(n) AS peak_sessions
FROM plugged JOIN (SELECT hour_start, count(*) AS sessions FROM touched GROUP BY 1) c USING (hour_start)
GROUP BY hour_start
"""

OCCUPANCY_BY_DAY_SQL = f"""
WITH touched AS (
  SELECT chargepoint_id, started_at, ended_at, unnest(range(CAST(CAST(started_at AS DATE) AS TIMESTAMP), ended_at, INTERVAL 1 DAY)) AS day
  FROM ({CHARGE_SESSIONS_SQL}) WHERE started_at < ended_at
), cut AS (
  SELECT chargepoint_id, day, greatest(started_at, day) AS a, least(ended_at, day + INTERVAL 1 DAY) AS b FROM touched
), ordered AS (
  SELECT *, max(b) OVER (PARTITION BY chargepoint_id, day ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM cut
)
SELECT chargepoint_id, CAST(day AS DATE) AS day, count(*) AS sessions,
       sum(greatest(0, epoch(b) - epoch(greatest(a, coalesce(before, a))))) / 3600 AS occupied_hours
FROM ordered GROUP BY 1, 2
"""
