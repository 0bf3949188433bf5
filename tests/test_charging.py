"""Charge-point duration statistics and the ETL job."""

from __future__ import annotations

import datetime as dt

import pytest

from fennec.plans import charging
from tests import oracle

EXPORT = ["ChargingEvent", "CPID", "StartDate", "StartTime", "EndDate", "EndTime", "Energy", "PluginDuration"]


def test_numeric_mean_and_max(spark):
    # Made-up durations: numbers of varying width, junk, a decimal comma,
    # a key with a trailing blank, signs and padding.
    rows = [("CP1", "9.5"), ("CP1", "10"), ("CP1", "-"), ("CP1 ", "1,5"), ("CP2", None), ("CP2", ""),
            ("CP3", " -2.25 "), ("CP3", "+0.25")]
    df = spark.createDataFrame(rows, "CPID string, PluginDuration string")
    got = {r.chargepoint_id: (r.avg_duration, r.max_duration) for r in charging.duration_stats(df).collect()}
    assert got == {"CP1": (9.75, 10.0), "CP1 ": (None, None), "CP2": (None, None), "CP3": (-1.0, 0.25)}


def test_etl_writes_the_aggregate(spark, scratch):
    src = f"{scratch}/sessions_csv"
    rows = [("1", "CP1", "d", "t", "d", "t", "1", "2.5"), ("2", "CP1", "d", "t", "d", "t", "1", "10")]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EXPORT)).write.mode("overwrite") \
        .option("header", True).csv(src)
    out = charging.run_duration_etl(spark, src, f"{scratch}/etl_out")
    assert out.columns == ["chargepoint_id", "avg_duration", "max_duration"]
    assert [tuple(r) for r in out.collect()] == [("CP1", 6.25, 10.0)]
    again = charging.run_duration_etl(spark, src, f"{scratch}/etl_out")
    assert again.count() == 1


def test_quantiles_rank_error(spark):
    rows = [("A", str(v)) for v in range(1, 1001)] + [("B", "-"), ("C", "7")]
    df = spark.createDataFrame(rows, "cpid string, plugin_duration string")
    got = {r.chargepoint_id: (r.p50, r.p95) for r in charging.duration_quantiles(df).collect()}
    assert abs(got["A"][0] - 500) <= 10 and abs(got["A"][1] - 950) <= 10
    assert got["B"] == (None, None) and got["C"] == (7.0, 7.0)


@pytest.mark.parametrize("parts", [1, 7])
def test_mean_does_not_depend_on_split(spark, parts):
    vals = [("K", f"{i / 7:.15f}") for i in range(1, 500)]
    df = spark.createDataFrame(vals, "CPID string, PluginDuration string").repartition(parts)
    mean = charging.duration_stats(df).first().avg_duration
    ref = spark.createDataFrame(vals, "CPID string, PluginDuration string").coalesce(1)
    assert mean == charging.duration_stats(ref).first().avg_duration


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (charging.load_charge_sessions_query, charging.CHARGE_SESSIONS_SQL),
        (charging.energy_by_day_query, charging.ENERGY_BY_DAY_SQL),
        (charging.load_by_hour_query, charging.LOAD_BY_HOUR_SQL),
    ],
)
def test_session_reports_match_sql(spark, query, sql):
    folder = oracle.tables_dir("sf0.001")
    oracle.assert_same_rows(query(spark, folder), oracle.duckdb_with_tables(folder), sql)


def test_overlapping_exports_store_a_session_once(spark, tmp_path):
    export = spark.read.parquet(f"{oracle.tables_dir('sf0.001')}/charge_sessions.parquet")
    whole = charging.add_export(export, str(tmp_path / "whole"))
    parts = str(tmp_path / "parts")
    for part in ("session_id % 3 != 0", "session_id % 3 != 1", "true"):
        stored = charging.add_export(export.where(part), parts)
    assert oracle.rows_of_spark(stored) == oracle.rows_of_spark(whole)


def test_hours_that_the_session_clock_skips_stay_in_place(spark):
    rows = [(dt.datetime(2031, 3, 9, 2, 30), dt.datetime(2031, 3, 9, 3, 15, 0, 500))]
    sessions = spark.createDataFrame(rows, "started_at timestamp_ntz, ended_at timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = charging.load_by_hour(sessions).orderBy("hour_start").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in found] == [(dt.datetime(2031, 3, 9, h), 1, 1) for h in (2, 3)]
