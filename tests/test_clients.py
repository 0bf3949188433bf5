"""Reports about clients, the published log and recovered requests."""

import datetime as dt
import hashlib
import hmac

import pytest

from fennec.plans import charging, clients, recovery
from tests import oracle

DAY = dt.datetime(2031, 7, 1)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (clients.busiest_minute_query, clients.BUSIEST_MINUTE_SQL),
        (clients.retention_query, clients.RETENTION_SQL),
        (recovery.recover_query, recovery.RECOVERED_SQL),
        (charging.occupancy_by_day_query, charging.OCCUPANCY_BY_DAY_SQL),
    ],
)
def test_matches_sql(spark, query, sql):
    folder = oracle.tables_dir("sf0.001")
    oracle.assert_same_rows(query(spark, folder), oracle.duckdb_with_tables(folder), sql)


def test_busiest_minute_begins_at_any_moment(spark):
    seconds = [0, 60, 110, 110, 140, 169, 170, 400, 401, 402, 403, 404]  # from 110 on and from 400 on five each
    rows = [("a", DAY + dt.timedelta(seconds=s)) for s in seconds] + [("a", None), ("b", DAY), ("c", None)]
    found = clients.busiest_minute(spark.createDataFrame(rows, "host string, ts timestamp_ntz")).collect()
    brute = max(range(0, 500), key=lambda s: (sum(s <= x < s + 60 for x in seconds) if s in seconds else 0, -s))
    assert brute == 400
    assert {tuple(r) for r in found} == {("a", 12, 5, DAY + dt.timedelta(seconds=400)), ("b", 1, 1, DAY)}


def test_hosts_come_back(spark):
    rows = [("a", DAY), ("a", DAY), ("a", DAY + dt.timedelta(days=3)), ("b", DAY + dt.timedelta(hours=23)), ("c", DAY + dt.timedelta(days=3)), ("d", None)]
    found = clients.retention(spark.createDataFrame(rows, "host string, ts timestamp_ntz")).collect()
    later = DAY.date() + dt.timedelta(days=3)
    assert [tuple(r) for r in found] == [(DAY.date(), 0, 2, 1.0), (DAY.date(), 3, 1, 0.5), (later, 0, 1, 1.0)]


def test_published_hosts_need_the_secret(spark, tmp_path):
    schema = "line_id bigint, host string, ts timestamp_ntz, method string, resource string, protocol string, status_code int, size bigint"
    rows = [(i, host, DAY, "GET", "/a?name=x?y", "HTTP/1.0", 200, None) for i, host in enumerate(["10.0.0.1", "10.0.0.1", "Host", "host"])]
    records = spark.createDataFrame(rows, schema)
    secret = b"made up for this test"
    found = clients.publish(records, str(tmp_path / "a"), secret)
    assert found.columns == ["client", "ts", "method", "resource", "protocol", "status_code", "size"]
    names = {hmac.new(secret, h.encode(), hashlib.sha256).hexdigest() for h in ("10.0.0.1", "Host", "host")}
    assert {r.client for r in found.collect()} == names
    assert {r.resource for r in found.collect()} == {"/a"}
    other = clients.publish(records, str(tmp_path / "b"))
    assert other.count() == 4
    assert len({r.client for r in other.collect()} - names) == 3
    with pytest.raises(ValueError):
        clients.publish(records, str(tmp_path / "c"), b"")


def test_requests_of_named_users_are_recovered(spark, tmp_path):
    # Made-up log lines.
    time = "[05/Jul/2031:10:00:00 -0400]"
    lines = [
        f'h1 - ann {time} "GET /a b.html HTTP/1.0" 200 12 h2 id - {time} "GET" 404 -',
        f'h3 - - {time} "" 200', f'h4 - - {time} "HTTP/1.0" x', f'h5 - - {time} " GET  HTTP/1.1 " 200 5', "nothing here", "", None,
    ]
    rejects = spark.createDataFrame([(i, "f", i, v) for i, v in enumerate(lines)], "line_id bigint, file_name string, line_no bigint, value string")
    found = recovery.recover(rejects, str(tmp_path)).orderBy("line_id", "record_no").drop("ts")
    assert [tuple(r) for r in found.collect()] == [
        (0, 1, "h1", None, "ann", "GET", "/a b.html", "HTTP/1.0", 200, 12),
        (0, 2, "h2", "id", None, "GET", None, None, 404, None),
        (1, 1, "h3", None, None, None, None, None, 200, None),
        (2, 1, "h4", None, None, "HTTP/1.0", None, None, None, None),
        (3, 1, "h5", None, None, "GET", None, "HTTP/1.1", 200, 5),
    ]
    assert {(r.line_id, r.value) for r in recovery.unreadable(spark, str(tmp_path)).collect()} == {(4, "nothing here"), (5, ""), (6, None)}


def test_overlapping_sessions_occupy_once(spark):
    def at(hours: float) -> dt.datetime:
        return DAY + dt.timedelta(hours=hours)

    rows = [("a", at(1), at(3)), ("a", at(1), at(2)), ("a", at(2.5), at(4)), ("a", at(23), at(48)), ("a", at(5), at(5)), ("a", None, at(9)), ("b", at(8), at(7))]
    found = charging.occupancy_by_day(spark.createDataFrame(rows, "chargepoint_id string, started_at timestamp_ntz, ended_at timestamp_ntz"))
    assert sorted(map(tuple, found.collect())) == [("a", DAY.date(), 4, 4.0), ("a", DAY.date() + dt.timedelta(days=1), 1, 24.0)]
