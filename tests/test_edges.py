"""Inputs at the edge: nothing may be dropped or split without a trace.  All
files and rows here are made up for the tests."""

import os
import time

from pyspark.sql import functions as F

from fennec.functions.logs import log_records, parse_log_time
from fennec.operators.sampling import keyed_sample
from fennec.operators.storage import save_table, slice_table_name
from fennec.plans import charging, files
from fennec.sources.readers import apply_schema, read_csv, read_files, read_lines
from fennec.streaming.common import file_stream


def _write(folder, name, data):
    path = os.path.join(str(folder), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(data)
    return path


def test_old_files_still_count_as_new(spark, tmp_path):
    def arrived():
        out = []
        query = file_stream(spark, f"{tmp_path}/in", "value string", "text").writeStream.foreachBatch(
            lambda batch, _: out.extend(r.value for r in batch.collect())
        )
        query = query.option("checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True).start()
        query.awaitTermination()
        return out

    _write(tmp_path / "in", "new.txt", b"new\n")
    assert arrived() == ["new"]
    path, old = _write(tmp_path / "in", "old.txt", b"old\n"), time.time() - 30 * 86400
    os.utime(path, (old, old))
    assert arrived() == ["old"]


def test_missing_folder_leaves_the_others(spark, tmp_path):
    _write(tmp_path, "landing/b/exports/x.txt", b"kept\r\r\n")
    assert [r.value for r in files.read_notes_and_exports(spark, str(tmp_path)).collect()] == ["kept\r"]
    assert read_lines(spark, f"{tmp_path}/none*/x").count() == 0


def test_one_row_per_file_with_blanks_and_accents(spark, tmp_path):
    _write(tmp_path, "landing/b/exports/a b+é.txt", b"1;2")
    _write(tmp_path, "landing/b/exports/no thing.txt", b"")
    assert read_files(spark, f"{tmp_path}/landing/b/exports").count() == 2
    rows = {tuple(r) for r in files.split_export_content(spark, str(tmp_path)).collect()}
    assert rows == {
        ("landing/b/exports/a b+é.txt", 0, "1"),
        ("landing/b/exports/a b+é.txt", 1, "2"),
        ("landing/b/exports/no thing.txt", 0, ""),
    }


def test_csv_lines_of_blanks_and_quoted_breaks(spark, tmp_path):
    _write(tmp_path, "landing/b/matches/m.csv", b"1,,3\n  \n\n")
    rows = sorted(tuple(r)[:3] for r in files.read_match_csv(spark, str(tmp_path)).collect())
    assert rows == [("  ", None, None), ("1", None, "3")]
    path = _write(tmp_path, "quoted.csv", b'a;b\n"x\ny";2\n')
    assert [tuple(r) for r in read_csv(spark, path, sep=";", multi_line=True).collect()] == [("x\ny", "2")]


def test_sample_of_everything_keeps_everything(spark):
    assert keyed_sample(spark.range(1000), "id", 1.0, 7).count() == 1000


def test_very_large_durations_count(spark):
    rows = spark.createDataFrame([("a", "1" + "0" * 24), ("a", "0"), ("b", "0.5")], "CPID string, PluginDuration string")
    got = {r.chargepoint_id: (r.avg_duration, r.max_duration) for r in charging.duration_stats(rows).collect()}
    assert got == {"a": (5e23, 1e24), "b": (0.5, 0.5)}


def test_log_seconds_and_long_lines(spark):
    times = spark.createDataFrame([("01/Jan/2031:23:59:60",), ("01/Jan/2031:23:59:59",)], "t string")
    assert [r.ts is None for r in times.select(parse_log_time(F.col("t")).alias("ts")).collect()] == [True, False]
    line = spark.range(1).select(F.repeat(F.lit("x"), 1_000_000).alias("line"))
    began = time.time()
    assert line.select(F.size(log_records(F.col("line"))).alias("n")).first().n == 0
    assert time.time() - began < 20


def test_slice_of_a_long_value_can_be_saved(spark):
    name = slice_table_name("edge", text="y" * 300)
    assert len(name) < 128
    assert save_table(spark.range(3), name, overwrite=True).count() == 3


def test_large_partition_value_gets_several_writers(spark):
    rows = spark.range(200_000).select(F.lit(1).alias("kind"), F.md5(F.col("id").cast("string")).alias("text"))
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        table = save_table(rows, "edge_partitions", overwrite=True, partition_by=["kind"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    assert table.count() == 200_000
    assert len(table.inputFiles()) > 1


def test_declared_schema_by_position(spark):
    raw = spark.createDataFrame([("1", "x"), ("?", "y")], "_c0 string, _c1 string")
    typed = apply_schema(raw, spark.createDataFrame([], "n int, name string").schema)
    assert [tuple(r) for r in typed.collect()] == [(1, "x"), (None, "y")]
