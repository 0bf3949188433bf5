"""Requests from log lines that the ingestion rejects.

Ingestion takes records of unnamed users with a complete request only.  Lines of
named users, or whose request lacks a resource or protocol, hold requests too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.functions.logs import parse_log_time
from fennec.functions.numbers import all_digits
from fennec.plans import weblogs, workspace
from fennec.plans.weblogs_sql import ACCESS_LOG_REJECTS_SQL

# Host, ident, user, time text, request, status and an optional size.
RECORD = r'(?<!\S)(\S++) (\S++) (\S++) \[([^\]]*+)\] "([^"]*+)" (\S++)(?: (\S++))?'
SCHEMA = (
    "line_id bigint, record_no int, host string, ident string, user string, ts timestamp_ntz, method string, "
    "resource string, protocol string, status_code int, size bigint"
)


def recover(rejects: DataFrame, dst: str) -> DataFrame:
    """Write the records found in rejected lines to ``dst``, replacing earlier
    output, and return them read back.

    A request's first word is its method, and its last one the protocol if it
    starts with ``HTTP/``; the resource is what lies between them.  Lines without
    a record stay in quarantine: the same pass writes them, see :func:`unreadable`."""
    found = F.posexplode_outer(F.regexp_extract_all("value", F.lit(RECORD), 0)).alias("pos", "record")
    rows = rejects.select("line_id", "file_name", "line_no", "value", found)
    host, ident, user, time, request, status, size = (F.regexp_extract("record", RECORD, i) for i in range(1, 8))
    after_method = F.regexp_replace(request, r"^\s*\S+", "")
    protocol = r"\s(HTTP/\S*)\s*\z"
    resource = F.regexp_replace(F.regexp_replace(after_method, protocol, ""), r"^\s+|\s+\z", "")
    is_record = F.col("record").isNotNull()
    fields = {
        "record_no": (F.col("pos") + 1).cast("int"), "host": host, "ident": F.nullif(ident, F.lit("-")), "user": F.nullif(user, F.lit("-")),
        "ts": parse_log_time(time), "method": F.nullif(F.regexp_extract(request, r"^\s*(\S+)", 1), F.lit("")),
        "resource": F.nullif(resource, F.lit("")), "protocol": F.nullif(F.regexp_extract(after_method, protocol, 1), F.lit("")),
        "status_code": all_digits(status, "int"), "size": all_digits(size, "bigint"),
    }
    rows = rows.select(
        "line_id", *[F.when(is_record, c).alias(name) for name, c in fields.items()],
        *[F.when(~is_record, F.col(c)).alias(c) for c in ("file_name", "line_no", "value")],
        F.when(is_record, "recovered").otherwise("rejected").alias("outcome"),
    )
    rows.write.mode("overwrite").partitionBy("outcome").parquet(dst)
    return _stored(rejects.sparkSession, dst).where("outcome = 'recovered'").drop("file_name", "line_no", "value", "outcome")


def unreadable(spark: SparkSession, dst: str) -> DataFrame:
    """Lines in which :func:`recover` found no record either."""
    return _stored(spark, dst).where("outcome = 'rejected'").select(weblogs.LINE_COLUMNS)


def _stored(spark: SparkSession, dst: str) -> DataFrame:
    return spark.read.schema(f"{SCHEMA}, file_name string, line_no bigint, value string, outcome string").parquet(dst)


def recover_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    rejects = weblogs.stored_rejects(spark, weblogs.ingested(spark, tables_dir))
    return recover(rejects, workspace.run_dir(spark, "recovered_requests"))


_PARTS = r'(\S+) (\S+) (\S+) \[([^\]]*)\] "([^"]*)" (\S+)(?: (\S+))?'

RECOVERED_SQL = f"""
WITH found AS (
  SELECT line_id, unnest(regexp_extract_all(value, '{_PARTS}', 0)) AS record,
         generate_subscripts(regexp_extract_all(value, '{_PARTS}', 0), 1) AS record_no
  FROM ({ACCESS_LOG_REJECTS_SQL})
), parts AS (
  SELECT *, regexp_extract(record, '{_PARTS}', ['host', 'ident', 'user', 'time', 'request', 'status', 'size']) AS p FROM found
), split AS (
  SELECT *, regexp_replace(p.request, '^\\s+|\\s+$', '', 'g') AS request, list_filter(regexp_split_to_array(p.request, '\\s+'), lambda w: w <> '') AS words
  FROM parts
), ended AS (
  SELECT *, len(words) > 1 AND starts_with(words[-1], 'HTTP/') AS ends FROM split
)
SELECT line_id, CAST(record_no AS INTEGER) AS record_no, p.host AS host, nullif(p.ident, '-') AS ident, nullif(p.user, '-') AS user,
       try_strptime(regexp_extract(p.time, '^[0-9]{{2}}/[A-Z][a-z]{{2}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'), '%d/%b/%Y:%H:%M:%S') AS ts,
       words[1] AS method,
       nullif(regexp_replace(substr(request, len(words[1]) + 1, len(request) - len(words[1]) - CASE WHEN ends THEN len(words[-1]) ELSE 0 END),
              '^\\s+|\\s+$', '', 'g'), '') AS resource,
       CASE WHEN ends THEN words[-1] END AS protocol,
       CASE WHEN regexp_full_match(p.status, '[0-9]+') THEN TRY_CAST(p.status AS INTEGER) END AS status_code,
       CASE WHEN regexp_full_match(p.size, '[0-9]+') THEN TRY_CAST(p.size AS BIGINT) END AS size
FROM ended
"""
