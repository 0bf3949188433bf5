"""Access-log parsing, ingestion, reports and estimates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fennec.plans import weblogs, weblogs_sql
from tests import oracle

# Made-up log lines covering the parser's edge cases.
LINES = [
    (1, 'a.example - - [01/Jan/2024:23:59:59 -0400] "GET /x HTTP/1.0" 200 10'),
    (2, 'b.example - - [01/Jan/2024:23:59:59 +0100] "POST /y HTTP/1.1" 404 -'),
    (3, 'c.example - - [01/Jan/2024:00:00:01 -0400] "GET /z HTTP/1.0" 304'),
    (4, 'd.example - - [31/Feb/2024:00:00:00 -0400] "GET /z HTTP/1.0" 2x0 12'),
    (5, 'e.example - - [10/Mar/2024:02:30:00 -0400] "GET / HTTP/1.0" 200 5 '
        'f.example - - [10/Mar/2024:02:31:00 -0400] "get /Index.html HTTP/1.0" 200 7'),
    (6, 'g.example - - [01/Jan/2024:00:00:01 -0400] "GET /only-two" 200 1'),
    (7, 'h.example - - [01/Jan/2024:00:00:01 -0400] "GET /a b HTTP/1.0" 200 1'),
    (8, 'i.example - guest [01/Jan/2024:00:00:01 -0400] "GET /a HTTP/1.0" 200 1'),
    (9, ''),
    (10, '2031-07-04 junk'),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, f"f{i % 2}.log", i, v) for i, v in LINES]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, value string")


def test_parser_edge_cases(spark, lines):
    recs = {(r.line_id, r.record_no): r for r in weblogs.parse_access_log(lines).collect()}
    assert set(recs) == {(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (5, 2)}
    assert recs[(1, 1)].ts == dt.datetime(2024, 1, 1, 23, 59, 59)
    assert recs[(2, 1)].ts == recs[(1, 1)].ts  # offset ignored
    assert recs[(2, 1)].size is None and recs[(2, 1)].status_code == 404
    assert recs[(3, 1)].size is None
    assert recs[(4, 1)].ts is None and recs[(4, 1)].status_code is None and recs[(4, 1)].size == 12
    assert recs[(5, 2)].method == "get" and recs[(5, 2)].resource == "/Index.html"
    assert recs[(5, 1)].ts == dt.datetime(2024, 3, 10, 2, 30, 0)


def test_daylight_saving_gap_keeps_wall_clock(spark, lines):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = weblogs.parse_access_log(lines).where("line_id = 5 AND record_no = 1").collect()[0]
        assert (r.ts.hour, r.ts.minute) == (2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_rejects_and_records_cover_all_lines(spark, lines):
    rejected = {r.line_id for r in weblogs.rejected_lines(lines).collect()}
    parsed = {r.line_id for r in weblogs.parse_access_log(lines).collect()}
    assert rejected == {6, 7, 8, 9, 10}
    assert not rejected & parsed and rejected | parsed == set(range(1, 11))


def test_ingest_round_trip_and_rerun(spark, lines, scratch):
    dst = f"{scratch}/ingest_small"
    first = sorted(weblogs.ingest_logs(lines, dst).collect())
    second = sorted(weblogs.ingest_logs(lines, dst).collect())
    assert first == second and len(first) == 6
    assert {r.line_id for r in weblogs.stored_rejects(spark, dst).collect()} == {6, 7, 8, 9, 10}


@pytest.fixture(scope="module")
def tables(spark):
    folder = oracle.tables_dir("sf0.01")
    return folder, oracle.duckdb_with_tables(folder), weblogs.records_of(spark, folder)


@pytest.mark.parametrize("name, sql", [
    ("ingest", weblogs_sql.INGEST_ACCESS_LOG_SQL),
    ("status", weblogs_sql.REQUESTS_BY_STATUS_SQL),
    ("bytes_day", weblogs_sql.BYTES_BY_DAY_SQL),
    ("bytes_hour", weblogs_sql.BYTES_BY_HOUR_SQL),
    ("summary", weblogs_sql.DAILY_TRAFFIC_SUMMARY_SQL),
    ("top", weblogs_sql.TOP_RESOURCE_SQL),
])
def test_matches_sql(tables, name, sql):
    _, con, recs = tables
    build = {
        "ingest": lambda r: r,
        "status": lambda r: weblogs.requests_by(r, "status_code"),
        "bytes_day": weblogs.bytes_by_day,
        "bytes_hour": weblogs.bytes_by_hour,
        "summary": weblogs.daily_traffic_summary,
        "top": weblogs.top_resource,
    }[name]
    oracle.assert_same_rows(build(recs), con, sql)


def test_rejects_match_sql(spark, tables):
    folder, con, _ = tables
    oracle.assert_same_rows(weblogs.access_log_rejects_query(spark, folder), con, weblogs_sql.ACCESS_LOG_REJECTS_SQL)


def test_report_laws(tables):
    _, _, recs = tables
    n = recs.count()
    for key in ["protocol", "status_code", "method", "resource", "host"]:
        assert weblogs.requests_by(recs, key).agg(F.sum("count")).first()[0] == n
    totals = {f.__name__: f(recs).agg(F.sum("total_bytes")).first()[0]
              for f in (weblogs.bytes_by_resource, weblogs.bytes_by_day, weblogs.bytes_by_hour)}
    assert len(set(totals.values())) == 1


def test_ranking_order(tables):
    _, _, recs = tables
    rows = weblogs.bytes_by_resource(recs).collect()
    keys = [(r.total_bytes is None, -(r.total_bytes or 0), r.resource) for r in rows]
    assert keys == sorted(keys)


def test_reports_are_stored_and_long(spark, tables, scratch):
    _, con, recs = tables
    out = weblogs.run_reports(recs, f"{scratch}/reports")
    oracle.assert_same_rows(out, con, weblogs_sql.ACCESS_LOG_REPORTS_SQL)
    assert spark.read.parquet(f"{scratch}/reports/bytes_by_hour").count() == 25


def test_partition_by_day_prunes(spark, tables, scratch):
    _, _, recs = tables
    stored = weblogs.partition_by_day(recs, f"{scratch}/by_day")
    one_day = stored.where(F.col("day") == F.lit("2031-07-04").cast("date"))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert one_day.count() == recs.where(F.col("ts").cast("date") == F.lit("2031-07-04").cast("date")).count()


def test_status_filter_is_pushed_to_the_scan(tables):
    _, _, recs = tables
    plan = weblogs.not_found_by_day(recs)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status_code), EqualTo(status_code,404)]" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_estimates_within_bounds(tables):
    _, _, recs = tables
    n = recs.count()
    exact = {r.resource: r["count"] for r in weblogs.requests_by(recs, "resource").collect()}
    got = {r.resource: r.est_count for r in weblogs.approx_top_resources(recs).collect()}
    for res, c in exact.items():
        if c >= 0.012 * n:
            assert res in got
    for res, est in got.items():
        assert exact[res] >= 0.008 * n and abs(est - exact[res]) <= 0.002 * n
    hosts = {r.day: r.distinct_hosts for r in weblogs.daily_traffic_summary(recs).collect()}
    for r in weblogs.approx_distinct_hosts_by_day(recs).collect():
        assert abs(r.approx_hosts - hosts[r.day]) <= 0.05 * hosts[r.day]


def test_size_quantiles_rank_error(tables):
    _, _, recs = tables
    sizes = {}
    for r in recs.select("status_code", "size").collect():
        if r.size is not None:
            sizes.setdefault(r.status_code, []).append(r.size)
    for r in weblogs.approx_response_size_quantiles(recs).collect():
        vals = sorted(sizes.get(r.status_code, []))
        if not vals:
            assert r.p50 is None
            continue
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            # With fewer than 100 values no rank lies within 0.01 of every q;
            # then the value must be one of the nearest ranks.
            allowed = max(0.01, 1 / len(vals))
            assert any(abs(k / len(vals) - q) <= allowed for k in ranks)
