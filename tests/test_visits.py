"""Visits, error rates and delivery checks of the access log."""

import datetime as dt

import pytest

from fennec.plans import visits, weblogs, weblogs_sql
from tests import oracle

DAY = dt.datetime(2031, 7, 1)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (visits.host_sessions_query, visits.HOST_SESSIONS_SQL),
        (visits.visit_flow_query, visits.VISIT_FLOW_SQL),
        (weblogs.hourly_error_rate_query, weblogs_sql.HOURLY_ERROR_RATE_SQL),
        (weblogs.log_delivery_audit_query, weblogs_sql.LOG_DELIVERY_AUDIT_SQL),
    ],
)
def test_matches_sql(spark, query, sql):
    folder = oracle.tables_dir("sf0.001")
    oracle.assert_same_rows(query(spark, folder), oracle.duckdb_with_tables(folder), sql)


def test_visits_end_after_thirty_minutes_and_stay_whole(spark):
    minutes = [0, 29, 58, 88, 100]  # 30 minutes lie between the third and the fourth
    rows = [("a", DAY + dt.timedelta(minutes=m), None if m else 5) for m in minutes] + [("a", None, 1)]
    records = spark.createDataFrame(rows, "host string, ts timestamp_ntz, size bigint")
    found = visits.host_sessions(records).orderBy("session_start").collect()
    assert [(r.requests, r.total_bytes) for r in found] == [(3, 5), (2, None)]
    later = visits.host_sessions(records, since=DAY + dt.timedelta(minutes=1)).collect()
    assert later == found[1:]
    assert visits.host_sessions(records, until=DAY + dt.timedelta(minutes=1)).collect() == found[:1]
