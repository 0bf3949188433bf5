"""Creature tables, slices, layouts, reports and models."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fennec.operators.storage import drop_table, slice_table_name
from fennec.plans import creatures
from fennec.plans.workspace import fresh_database
from tests import oracle

HEADER = [f"h{i}" for i in range(13)]
# Made-up creature rows, all text, with the export's dirt.
ROWS = [
    ("1", "Ab", "Fire", "Fire", "300", "50", "50", "50", "50", "50", "50", "1", "False"),
    ("2", None, "Fire", None, "310", "50", "50", "50", "50", "50", "60", "1", "false"),
    ("3", "Cd", " Fire", "Grass", "320", "?", "50", "50", "50", "50", "70", " 6", "TRUE"),
    ("4", "Ef", "Grass", "Fighting", "330", "50", "50", "50", "50", "50", "80", "6", ""),
    ("5", "Gh", "Fighting", "Grass", "340", "", "50", "50", "50", "50", "90", "6.0", "true"),
    ("5", "Gh", "Fighting", "Grass", "340", "", "50", "50", "50", "50", "90", "6.0", "true"),
    ("6", "Ij", "Grass", "Fighting", None, "50", "50", "50", "50", "50", "50", "6", "False"),
]


@pytest.fixture()
def db(spark):
    return fresh_database(spark, "test")


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(ROWS, ", ".join(f"`{h}` string" for h in HEADER))


def test_load_types_and_refuses_to_overwrite(spark, db, raw):
    name = f"{db}.creatures"
    rows = {(r.id, r.generation, r.legendary, r.hp, r.type1) for r in creatures.load_table(raw, name).collect()}
    assert (3, 6, True, None, " Fire") in rows and (5, None, True, None, "Fighting") in rows
    assert (4, 6, None, 50, "Grass") in rows
    with pytest.raises(AnalysisException):
        creatures.load_table(raw, name)
    with pytest.raises(ValueError):
        creatures.load_table(raw.drop("h12"), f"{db}.other")


def test_drop_reports_and_is_idempotent(spark, db, raw):
    name = f"{db}.creatures"
    creatures.load_table(raw, name)
    assert tuple(drop_table(spark, name).first()) == (True, 7, False)
    assert tuple(drop_table(spark, name).first()) == (False, None, False)


def test_slices(spark, db, raw):
    table = creatures.load_table(raw, f"{db}.creatures")
    gen6 = creatures.slice_by(table, database=db, generation=6)
    assert sorted(r.id for r in gen6.collect()) == [3, 4, 6]
    typed = creatures.slice_by(table, database=db, generation=6, type1="Grass", type2="Fighting")
    assert sorted(r.id for r in typed.collect()) == [4, 6]
    again = creatures.slice_by(table, database=db, generation=6, type1="Grass", type2="Fighting")
    assert again.count() == 2
    quoted = creatures.slice_by(table, database=db, generation=6, type1="Gr'ass x", type2="Fighting")
    assert quoted.count() == 0
    assert slice_table_name("c", type1="Fire") != slice_table_name("c", type1="fire")


def test_partitioned_layout_prunes(spark, db, raw):
    table = creatures.load_table(raw, f"{db}.creatures")
    stored = creatures.partitioned_table(table, f"{db}.by_gen_types", ["generation", "type1", "type2"])
    assert stored.columns == creatures.CREATURE_COLUMNS and stored.count() == 7
    hit = stored.where((F.col("generation") == 6) & (F.col("type1") == " Fire") & (F.col("type2") == "Grass"))
    plan = hit._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and hit.count() == 1
    assert stored.where(F.col("generation").isNull()).count() == 2


def test_reports(spark, db, raw):
    table = creatures.load_table(raw, f"{db}.creatures")
    power = [tuple(r) for r in creatures.power_by_generation(table).collect()]
    assert power == [(None, 680), (6, 650), (1, 610)]
    assert [tuple(r) for r in creatures.power_in_generation_order(table).collect()] == [(1, 610), (6, 650), (None, 680)]
    # ' Fire' with a blank is not Fire; the unnamed Fire creature is not counted.
    assert [tuple(r) for r in creatures.fire_count_by_generation(table).collect()] == [(1, 1)]
    assert tuple(creatures.top_generation(table).first()) == (None, 680)
    assert tuple(creatures.top_fire_generation(table).first()) == (1, 1)


def test_delimited_lines(spark, db, scratch):
    path = f"{scratch}/lines-{uuid.uuid4().hex}.txt"
    header = "a,b,c"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n")
        fh.write("7 ,  Zz ;Fire, , 300;1;2;3;4;5;6;  6 ;true\n")
        fh.write("8;Yy;Water;;300;1;2;3;4;5;6;2;False\n")
    rows = {r.id: r for r in creatures.load_table_from_lines(spark, path, f"{db}.regex", header).collect()}
    assert rows[7].name == "Zz" and rows[7].type1 == "Fire" and rows[7].type2 is None
    assert rows[7].generation == 6 and rows[8].type2 is None and rows[8].legendary is False


def test_classifier_balanced_recall(spark):
    t = spark.read.parquet(f"{oracle.tables_dir('sf0.1')}/creature_stats.parquet")
    typed = creatures.type_creatures(t.toDF(*creatures.CREATURE_COLUMNS))
    out = creatures.legendary_classifier(typed)
    truth = typed.where(F.col("legendary").isNotNull() & (F.col("id") % 5 == 0))
    for s in creatures.STATS:
        truth = truth.where(F.col(s).isNotNull())
    assert out.count() == truth.count()
    joined = out.join(truth.select("id", "name", "legendary").distinct(), ["id", "name"]).distinct()
    stats = joined.agg(
        F.sum(F.when(F.col("legendary") & F.col("predicted"), 1).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("legendary"), 1).otherwise(0)).alias("p"),
        F.sum(F.when(~F.col("legendary") & ~F.col("predicted"), 1).otherwise(0)).alias("tn"),
        F.sum(F.when(~F.col("legendary"), 1).otherwise(0)).alias("n"),
    ).first()
    assert (stats.tp / stats.p + stats.tn / stats.n) / 2 >= 0.85


def test_clusters_cover_complete_rows(spark, db, raw):
    table = creatures.load_table(raw, f"{db}.creatures")
    out = creatures.stat_clusters(table, k=2)
    assert out.count() == 4 and out.where(F.col("cluster").isNull()).count() == 0
