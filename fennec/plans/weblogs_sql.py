"""The log jobs stated as SQL for DuckDB over the ``access_lines`` table.

These are independent statements of what the Spark jobs return, used by the
tests to check them.  DuckDB's RE2 engine finds records with the same
pattern, and time text is parsed with ``strptime`` instead of field
arithmetic, so the parser is checked by a second implementation.
"""

# Host, time, method, resource, protocol, status and an optional size.
_PAT = r'(\S+) - - \[([^\]]*)\] "(\S+) (\S+) (\S+)" (\S+)(?: (\S+))?'


def records_sql(source: str = "access_lines", extra: tuple[str, ...] = ()) -> str:
    """Records of the lines in ``source``; ``extra`` line columns are kept."""
    keep = "".join(f"{c}, " for c in extra)
    return f"""
SELECT {keep}line_id, record_no, host, ts, method, resource, protocol, status_code, size
FROM (
  SELECT {keep}line_id,
         CAST(record_no AS INTEGER) AS record_no,
         regexp_extract(rec, '^{_PAT}', 1) AS host,
         try_strptime(regexp_extract(regexp_extract(rec, '^{_PAT}', 2),
                      '^([0-9]{{2}}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})', 1),
                      '%d/%b/%Y:%H:%M:%S') AS ts,
         regexp_extract(rec, '^{_PAT}', 3) AS method,
         regexp_extract(rec, '^{_PAT}', 4) AS resource,
         regexp_extract(rec, '^{_PAT}', 5) AS protocol,
         CASE WHEN regexp_full_match(regexp_extract(rec, '^{_PAT}', 6), '[0-9]+')
              THEN TRY_CAST(regexp_extract(rec, '^{_PAT}', 6) AS INTEGER) END AS status_code,
         CASE WHEN regexp_full_match(regexp_extract(rec, '^{_PAT}', 7), '[0-9]+')
              THEN TRY_CAST(regexp_extract(rec, '^{_PAT}', 7) AS BIGINT) END AS size
  FROM (
    SELECT {keep}line_id,
           unnest(regexp_extract_all(value, '{_PAT}', 0)) AS rec,
           generate_subscripts(regexp_extract_all(value, '{_PAT}', 0), 1) AS record_no
    FROM {source}
  )
)
"""


RECORDS_SQL = records_sql()


def _with_records(body: str) -> str:
    return f"WITH records AS ({RECORDS_SQL})\n{body}"


INGEST_ACCESS_LOG_SQL = _with_records("SELECT * FROM records")

ACCESS_LOG_REJECTS_SQL = f"""
SELECT line_id, file_name, line_no, value FROM access_lines
WHERE coalesce(len(regexp_extract_all(value, '{_PAT}', 0)), 0) = 0
"""


def _count_by(key: str) -> str:
    return _with_records(f"SELECT {key}, count(*) AS count FROM records GROUP BY {key}")


REQUESTS_BY_PROTOCOL_SQL = _count_by("protocol")
REQUESTS_BY_STATUS_SQL = _count_by("status_code")
REQUESTS_BY_METHOD_SQL = _count_by("method")
REQUESTS_BY_RESOURCE_SQL = _count_by("resource")
REQUESTS_BY_HOST_SQL = _count_by("host")

BYTES_BY_RESOURCE_SQL = _with_records(
    "SELECT resource, CAST(sum(size) AS BIGINT) AS total_bytes FROM records GROUP BY resource")
BYTES_BY_DAY_SQL = _with_records(
    "SELECT CAST(ts AS DATE) AS day, CAST(sum(size) AS BIGINT) AS total_bytes FROM records GROUP BY 1")
BYTES_BY_HOUR_SQL = _with_records(
    "SELECT CAST(hour(ts) AS INTEGER) AS hour, CAST(sum(size) AS BIGINT) AS total_bytes FROM records GROUP BY 1")
HOURLY_ERROR_RATE_SQL = _with_records("""
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status_code BETWEEN 400 AND 599) / count(*) AS error_rate
FROM records GROUP BY 1""")
LOG_DELIVERY_AUDIT_SQL = f"""
WITH rejected AS (
  SELECT file_name, count(DISTINCT line_no) AS n FROM ({ACCESS_LOG_REJECTS_SQL}) GROUP BY file_name
)
SELECT l.file_name, count(*) AS deliveries, count(DISTINCT line_no) AS lines,
       greatest(max(line_no), 0) - count(DISTINCT line_no) FILTER (WHERE line_no >= 1) AS missing_lines,
       coalesce(any_value(r.n), 0) AS rejected_lines, max(arrived_at) AT TIME ZONE 'UTC' AS last_arrival
FROM access_lines l LEFT JOIN rejected r ON l.file_name = r.file_name GROUP BY l.file_name
"""

NOT_FOUND_BY_DAY_SQL = _with_records(
    "SELECT CAST(ts AS DATE) AS day, count(*) AS not_found_count FROM records WHERE status_code = 404 GROUP BY 1")
NOT_FOUND_BY_RESOURCE_SQL = _with_records(
    "SELECT resource, count(*) AS not_found_count FROM records WHERE status_code = 404 GROUP BY 1")

MOST_COMMON_STATUS_SQL = _with_records("""
SELECT status_code, count(*) AS count FROM records GROUP BY status_code
ORDER BY count DESC, status_code ASC NULLS LAST LIMIT 1""")

TOP_RESOURCE_SQL = _with_records("""
SELECT resource, count(*) AS count FROM records GROUP BY resource
ORDER BY count DESC, resource ASC LIMIT 1""")

DAILY_TRAFFIC_SUMMARY_SQL = _with_records("""
SELECT CAST(ts AS DATE) AS day, count(*) AS requests, CAST(sum(size) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE status_code = 404) AS not_found, count(DISTINCT host) AS distinct_hosts
FROM records GROUP BY 1""")

PARTITION_ACCESS_LOG_BY_DAY_SQL = _with_records("SELECT *, CAST(ts AS DATE) AS day FROM records")

ACCESS_LOG_REPORTS_SQL = _with_records("""
SELECT 'requests_by_protocol' AS report, protocol AS group_key, count(*) AS measure FROM records GROUP BY 2
UNION ALL SELECT 'requests_by_status', CAST(status_code AS VARCHAR), count(*) FROM records GROUP BY 2
UNION ALL SELECT 'requests_by_method', method, count(*) FROM records GROUP BY 2
UNION ALL SELECT 'requests_by_resource', resource, count(*) FROM records GROUP BY 2
UNION ALL SELECT 'requests_by_host', host, count(*) FROM records GROUP BY 2
UNION ALL SELECT 'bytes_by_resource', resource, CAST(sum(size) AS BIGINT) FROM records GROUP BY 2
UNION ALL SELECT 'bytes_by_day', strftime(CAST(ts AS DATE), '%Y-%m-%d'), CAST(sum(size) AS BIGINT)
          FROM records GROUP BY 2
UNION ALL SELECT 'bytes_by_hour', CAST(hour(ts) AS VARCHAR), CAST(sum(size) AS BIGINT) FROM records GROUP BY 2
UNION ALL SELECT 'not_found_by_day', strftime(CAST(ts AS DATE), '%Y-%m-%d'), count(*)
          FROM records WHERE status_code = 404 GROUP BY 2""")
