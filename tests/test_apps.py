"""Catalog cleaning, queries and sampling."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fennec.operators.sampling import keyed_sample, keyed_threshold
from fennec.plans import apps

RAW_COLUMNS = ["listing_id", "app", "category", "rating", "reviews", "size", "installs", "type", "price",
               "content_rating", "genres", "last_updated", "current_ver", "android_ver"]


def raw(spark, rows):
    full = [tuple(str(v) if v is not None else None for v in r) + (None,) * (14 - len(r)) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in RAW_COLUMNS))


@pytest.fixture(scope="module")
def cleaned(spark):
    # Made-up listings covering the cleaning rules.
    rows = [
        (1, "Halcyon Touch Photo Frame", "X", "4.1", "1", "1M", "49,999+", "Free", "0"),
        (2, "halcyon touch photo frame", "X", "NaN", "1", "Varies with device", "50,000+", "NaN", "$12.99"),
        (3, None, "X", "4.6", "1", "1M", "1,000,000+", "Free", "13.00"),
        (4, "A", "X", None, "1", "1M", "50,000,000+", None, "n/a", None, None, None, "Varies with device"),
        (5, "B", "X", "abc", "1", None, "5,000,000,000+", "free", "$1,299.99"),
        (6, "C", "X", " 4.5 ", "1", "1M", "n/a", "Paid", "$ 5.99"),
        (7, "D", "X", "4.6", "1", "1M", "1,000,000,000+", "Free", "Free"),
        (8, "D", "X", "nan", "1", "1M", None, "nAn", "13"),
    ]
    return {r.listing_id: r for r in apps.clean_apps(raw(spark, rows)).collect()}


def test_exclusion_is_exact_and_drops_null_names(cleaned):
    assert set(cleaned) == {2, 4, 5, 6, 7, 8}


def test_rating_and_type_repair(cleaned):
    assert cleaned[2].rating == 0.0 and cleaned[8].rating == 0.0
    assert cleaned[4].rating is None and cleaned[5].rating is None and cleaned[6].rating == 4.5
    assert cleaned[2].type == "Unknown" and cleaned[8].type == "Unknown"
    assert cleaned[4].type is None and cleaned[5].type == "free"


def test_installs_prices_and_labels(cleaned):
    assert [cleaned[i].download_tier for i in (2, 4, 5, 6, 7)] == ["Media", "Muy alta", "Muy alta", "Unknown", "Muy alta"]
    assert cleaned[5].installs == 5000000000
    assert cleaned[2].price == Decimal("12.99") and cleaned[5].price == Decimal("1299.99")
    assert cleaned[6].price == Decimal("5.99") and cleaned[4].price is None and cleaned[7].price is None
    assert cleaned[2].features_vary_by_device == "Varia" and cleaned[4].features_vary_by_device == "Varia"
    assert cleaned[5].features_vary_by_device == "No varia"


def test_tier_bounds(spark):
    df = raw(spark, [(i, "x", "X", "1", "1", "1M", v) for i, v in
                     enumerate(["49,999+", "50,000+", "999,999+", "1,000,000+", "49,999,999+", "50,000,000+"])])
    tiers = [r.download_tier for r in apps.clean_apps(df).orderBy("listing_id").collect()]
    assert tiers == ["Baja", "Media", "Media", "Alta", "Alta", "Muy alta"]


def test_queries(spark):
    df = apps.clean_apps(raw(spark, [
        (1, "a", "X", "4.5", "1", "1M", "50,000,000+", "Free", "0"),
        (2, "b", "X", "4.6", "1", "1M", "50,000,000+", "free", "12.99"),
        (3, "c", "X", "NaN", "1", "1M", "50,000,000+", "Free", "13.00"),
        (4, "c", "X", "4.9", "1", "1M", "50,000,000+", "Free", "n/a"),
    ]))
    assert {r.listing_id for r in apps.top_rated_popular(df).collect()} == {2, 4}
    assert apps.count_free_popular(df).first().app_count == 3
    assert {r.listing_id for r in apps.priced_below(df).collect()} == {1, 2}
    assert [tuple(r) for r in apps.by_download_tier(df).collect()] == [("Muy alta", 4)]


def test_keyed_sample_ignores_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "listing_id")
    one = {r.listing_id for r in keyed_sample(df.coalesce(1), "listing_id", 0.1, 123).collect()}
    many = {r.listing_id for r in keyed_sample(df.repartition(8), "listing_id", 0.1, 123).collect()}
    assert one == many and 400 < len(one) < 600
    assert keyed_threshold(0.1) == "19999999"


def test_bernoulli_sample_size(spark):
    df = spark.range(0, 20000)
    n = apps.sample_catalog_bernoulli(df.withColumnRenamed("id", "listing_id")).count()
    assert abs(n - 2000) <= 4 * (0.09 * 20000) ** 0.5


def test_cleaning_is_one_pipelined_stage(spark):
    df = apps.clean_apps(raw(spark, [(1, "a", "X", "4.5", "1", "1M", "50,000,000+", "Free", "0")]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan
    assert df.where(F.col("rating") > 4).count() == 1


def test_current_listing_has_most_reviews(spark):
    rows = [(1, "a", "999"), (2, "a", "1000"), (3, "a", "01000"), (4, "a", "3.0M"), (5, "b", None), (6, "b", "0"), (7, "c", "x"), (8, "c", None)]
    listings = spark.createDataFrame(rows, "listing_id bigint, app string, reviews string")
    kept = apps.current_listings(listings)
    assert {r.app: r.listing_id for r in kept.collect()} == {"a": 3, "b": 6, "c": 8}
    assert sorted(apps.current_listings(kept).collect()) == sorted(kept.collect())
