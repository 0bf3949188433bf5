"""Streaming jobs: restarts neither lose nor repeat input, and final results
equal the batch jobs on the same rows."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from fennec.plans import charging, visits, weblogs
from fennec.streaming import charging as charging_stream
from fennec.streaming import landing
from fennec.streaming import logs as log_stream


def _line(host, day, hh, mm, status, size, method="GET", res="/r"):
    return f'{host} - - [{day:02d}/Jul/2031:{hh:02d}:{mm:02d}:00 -0400] "{method} {res} HTTP/1.0" {status} {size}'


# Made-up deliveries: (line_id, file_name, line_no, value); line 4 is delivered twice.
DELIVERIES = [
    (1, "e1/a.log", 1, _line("h1", 1, 10, 0, 200, 5)),
    (2, "e1/a.log", 2, _line("h1", 1, 10, 20, 404, "-")),
    (3, "e1/a.log", 3, _line("h2", 1, 11, 0, 404, 7)),
    (4, "e1/a.log", 4, _line("h1", 1, 10, 50, 200, 9) + " " + _line("h1", 1, 11, 19, 200, 1)),
    (5, "e1/a.log", 5, "junk"),
    (6, "e1/a.log", 4, _line("h1", 1, 10, 50, 200, 9) + " " + _line("h1", 1, 11, 19, 200, 1)),
    (7, "e2/b.log", 1, _line("h1", 2, 0, 0, 500, 3)),
    (8, "e2/b.log", 2, _line("h2", 1, 11, 30, 404, 2)),
]


@pytest.fixture()
def arrivals(spark, scratch):
    """A source folder and a function that drops the next deliveries in it."""
    src = os.path.join(scratch, f"arrivals-{uuid.uuid4().hex}")
    schema = "line_id bigint, file_name string, line_no bigint, arrived_at timestamp, value string"

    def deliver(rows):
        stamp = dt.datetime(2031, 7, 1, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(a, b, c, stamp, d) for a, b, c, d in rows], schema)
        df.coalesce(1).write.mode("append").parquet(src)

    return src, deliver


def _batch_lines(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, value string")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_status_counts_survive_restarts(spark, scratch, arrivals):
    src, deliver = arrivals
    out, cp = f"{scratch}/sc-{uuid.uuid4().hex}", f"{scratch}/sc-cp-{uuid.uuid4().hex}"
    for chunk in (DELIVERIES[:3], DELIVERIES[3:6], DELIVERIES[6:]):
        deliver(chunk)
        result = log_stream.run_complete(log_stream.status_counts(log_stream.log_line_stream(spark, src, 1)), out, cp)
    expected = weblogs.requests_by(weblogs.parse_access_log(_batch_lines(spark, DELIVERIES)), "status_code")
    assert _sorted(result) == _sorted(expected)


def test_not_found_by_day_counts_late_lines(spark, scratch, arrivals):
    src, deliver = arrivals
    out, cp = f"{scratch}/nf-{uuid.uuid4().hex}", f"{scratch}/nf-cp-{uuid.uuid4().hex}"
    for chunk in (DELIVERIES[6:], DELIVERIES[:6]):
        deliver(chunk)
        result = log_stream.run_complete(log_stream.not_found_by_day(log_stream.log_line_stream(spark, src)), out, cp)
    assert _sorted(result) == [(dt.date(2031, 7, 1), 3)]


def test_host_sessions_equal_the_batch_rule(spark, scratch, arrivals):
    src, deliver = arrivals
    out, cp = f"{scratch}/hs-{uuid.uuid4().hex}", f"{scratch}/hs-cp-{uuid.uuid4().hex}"
    for chunk in (DELIVERIES[:4], DELIVERIES[4:]):
        deliver(chunk)
        result = log_stream.host_sessions(log_stream.log_line_stream(spark, src), out, cp)
    def t(d, h, m):
        return dt.datetime(2031, 7, d, h, m)

    assert _sorted(result) == _sorted(spark.createDataFrame([
        ("h1", t(1, 10, 0), t(1, 10, 20), 2, 5),
        ("h1", t(1, 10, 50), t(1, 11, 19), 4, 20),
        ("h1", t(2, 0, 0), t(2, 0, 0), 1, 3),
        ("h2", t(1, 11, 0), t(1, 11, 0), 1, 7),
        ("h2", t(1, 11, 30), t(1, 11, 30), 1, 2),
    ], "host string, s timestamp_ntz, e timestamp_ntz, n bigint, b bigint"))


def test_late_lines_join_visits_across_many_batches(spark, scratch, arrivals, monkeypatch):
    src, deliver = arrivals
    monkeypatch.setattr(log_stream, "SNAPSHOT_EVERY", 3)
    out, cp = f"{scratch}/hs-{uuid.uuid4().hex}", f"{scratch}/hs-cp-{uuid.uuid4().hex}"
    rows = [(i, "e1/a.log", i, _line(f"h{i % 3}", 1, 10 + m // 60, m % 60, 200, 1)) for i, m in enumerate([0, 5, 9, 58, 59, 29, 90, 31, 45, 120])]
    for row in rows:
        deliver([row])
        result = log_stream.host_sessions(log_stream.log_line_stream(spark, src), out, cp)
    expected = _sorted(visits.host_sessions(weblogs.parse_access_log(_batch_lines(spark, rows))).select(result.columns))
    assert _sorted(result) == expected
    last = spark.read.parquet(out).agg({"batch": "max"}).first()[0]
    replayed = spark.createDataFrame([(*rows[-1][:3], dt.datetime(2031, 7, 1), rows[-1][3])], log_stream.LINE_SCHEMA)
    log_stream._visits_sink(out, 30)(replayed, last)
    assert _sorted(log_stream.current_visits(spark, out)) == expected


def test_results_are_empty_before_the_first_file(spark, scratch, arrivals):
    src, deliver = arrivals
    deliver([])
    lines = log_stream.log_line_stream(spark, src, glob="none*")
    for run in (lambda *a: log_stream.run_complete(log_stream.status_counts(lines), *a), lambda *a: log_stream.host_sessions(lines, *a),
                lambda *a: log_stream.incremental_ingest(lines, *a)):
        name = uuid.uuid4().hex
        assert run(f"{scratch}/{name}", f"{scratch}/{name}-cp").count() == 0


def test_incremental_ingest_keeps_each_line_once(spark, scratch, arrivals):
    src, deliver = arrivals
    out, cp = f"{scratch}/ii-{uuid.uuid4().hex}", f"{scratch}/ii-cp-{uuid.uuid4().hex}"
    for chunk in (DELIVERIES[:5], DELIVERIES[5:]):
        deliver(chunk)
        result = log_stream.incremental_ingest(log_stream.log_line_stream(spark, src), out, cp)
    once = [d for d in DELIVERIES if d[0] != 6]
    expected = weblogs.parse_access_log(_batch_lines(spark, once), ("file_name", "line_no"))
    assert _sorted(result) == _sorted(expected)


def test_windowed_requests_drop_too_late_lines(spark, scratch, arrivals):
    src, deliver = arrivals
    out, cp = f"{scratch}/wr-{uuid.uuid4().hex}", f"{scratch}/wr-cp-{uuid.uuid4().hex}"
    late = [(9, "e3/c.log", 1, _line("h3", 1, 9, 0, 200, 1))]
    for chunk in (DELIVERIES[:6], DELIVERIES[6:], late, [(10, "e3/c.log", 2, _line("h3", 3, 0, 0, 200, 1))]):
        deliver(chunk)
        result = log_stream.run_windowed(log_stream.windowed_requests(log_stream.log_line_stream(spark, src)), out, cp)
    counts = {r.window_start.replace(tzinfo=None): r.requests for r in result.collect()}
    # The window of 9:00 had closed when its line came; those of the last day are still open.
    assert counts == {dt.datetime(2031, 7, 1, 10): 4, dt.datetime(2031, 7, 1, 11): 4, dt.datetime(2031, 7, 2, 0): 1}


def test_chargepoint_stream_equals_batch(spark, scratch):
    src = os.path.join(scratch, f"sessions-{uuid.uuid4().hex}")
    out, cp = f"{scratch}/cd-{uuid.uuid4().hex}", f"{scratch}/cd-cp-{uuid.uuid4().hex}"
    cols = "session_id bigint, cpid string, start_date string, start_time string, end_date string, " \
           "end_time string, energy string, plugin_duration string"
    rows = [(i, f"CP{i % 3}", "d", "t", "d", "t", "1", v)
            for i, v in enumerate(["9.5", "10", "-", "1.25", None, "0.333333333333333", "7", " 2 "])]
    for chunk in (rows[:3], rows[3:]):
        spark.createDataFrame(chunk, cols).coalesce(1).write.mode("append").parquet(src)
        result = charging_stream.run_durations(charging_stream.session_stream(spark, src), out, cp)
    batch = charging.duration_stats(spark.createDataFrame(rows, cols), key="cpid", value="plugin_duration")
    assert _sorted(result) == _sorted(batch)


def test_landing_files_processed_once(spark, scratch):
    base = os.path.join(scratch, f"landing-{uuid.uuid4().hex}")
    out, cp = f"{scratch}/lf-{uuid.uuid4().hex}", f"{scratch}/lf-cp-{uuid.uuid4().hex}"
    pattern = f"{base}/landing/*/matches/*.txt"

    def put(rel, text):
        path = os.path.join(base, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)

    put("landing/b0/matches/a.txt", "x\r\ny\n")
    put("landing/b0/matches/skip.csv", "no\n")
    landing.append_lines(landing.landing_line_stream(spark, pattern), out, cp)
    put("landing/b1/matches/b.txt", "z\n\nw")
    result = landing.append_lines(landing.landing_line_stream(spark, pattern), out, cp)
    assert sorted(r.value for r in result.collect()) == ["", "w", "x", "y", "z"]
