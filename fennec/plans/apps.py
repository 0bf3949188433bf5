"""App store catalog jobs: cleaning, labelling, filtering, counting, sampling.

The raw export arrives as CSV with every field as text.  :func:`clean_apps`
chains the cleaning steps into the table every catalog query reads; each step
is also a function of its own that works on the raw rows.  All steps are
per-row column expressions, so cleaning is one pipelined scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennec.functions.numbers import nan_or_number, parse_amount, parse_count, strict_integer
from fennec.operators.aggregates import count_by, count_where, ranked
from fennec.operators.sampling import bernoulli_sample, keyed_sample

# The app removed from the catalog by default (exact name).
EXCLUDED_APP = "Halcyon Touch Photo Frame"
# Text marking a size or version that depends on the device.
VARIES = "Varies with device"
# Download tiers: lower bounds (inclusive) and labels, plus the label for an
# unknown install count.
TIER_BOUNDS = [50000, 1000000, 50000000]
TIER_LABELS = ["Baja", "Media", "Alta", "Muy alta"]
UNKNOWN = "Unknown"
TOP_TIER = "Muy alta"

CLEAN_COLUMNS = [
    "listing_id", "app", "category", "rating", "reviews", "size", "installs", "type", "price",
    "content_rating", "genres", "last_updated", "current_ver", "android_ver",
    "features_vary_by_device", "download_tier",
]


def exclude_value(df: DataFrame, column: str, value: str) -> DataFrame:
    """Drop rows whose ``column`` equals ``value`` exactly; NULLs go too."""
    return df.where(F.col(column) != F.lit(value))


def fill_nan_label(c: Column, label: str = UNKNOWN) -> Column:
    """``NaN`` in any letter case becomes ``label``; everything else stays."""
    return F.when(F.lower(c) == "nan", F.lit(label)).otherwise(c)


def flag_any_equals(cols: Sequence[Column], value: str, yes: str = "Varia", no: str = "No varia") -> Column:
    """``yes`` when any of ``cols`` equals ``value`` exactly, else ``no``
    (never NULL)."""
    hit = F.lit(False)
    for c in cols:
        hit = hit | F.coalesce(c == F.lit(value), F.lit(False))
    return F.when(hit, F.lit(yes)).otherwise(F.lit(no))


def bucket(c: Column, bounds: Sequence[int] = TIER_BOUNDS, labels: Sequence[str] = TIER_LABELS,
           null_label: str = UNKNOWN) -> Column:
    """Label of the half-open interval holding ``c``; ``null_label`` for NULL."""
    out = F.when(c.isNull(), F.lit(null_label))
    for bound, label in zip(bounds, labels):
        out = out.when(c < F.lit(bound), F.lit(label))
    return out.otherwise(F.lit(labels[len(bounds)]))


def clean_apps(raw: DataFrame, exclude: str | None = EXCLUDED_APP) -> DataFrame:
    """The cleaned catalog: one named app and NULL names removed, ratings and
    types repaired, installs and prices parsed, device-variation and
    download-tier labels added."""
    df = exclude_value(raw, "app", exclude) if exclude is not None else raw.where(F.col("app").isNotNull())
    installs = parse_count(F.col("installs"))
    return df.select(
        strict_integer("listing_id", "bigint").alias("listing_id"),
        "app", "category",
        nan_or_number(F.col("rating")).alias("rating"),
        "reviews", "size",
        installs.alias("installs"),
        fill_nan_label(F.col("type")).alias("type"),
        parse_amount(F.col("price")).alias("price"),
        "content_rating", "genres", "last_updated", "current_ver", "android_ver",
        flag_any_equals([F.col("size"), F.col("current_ver")], VARIES).alias("features_vary_by_device"),
        bucket(installs).alias("download_tier"),
    )


def top_rated_popular(apps: DataFrame, tier: str = TOP_TIER, above: float = 4.5) -> DataFrame:
    """Apps in ``tier`` rated strictly above ``above``."""
    return apps.where((F.col("download_tier") == tier) & (F.col("rating") > F.lit(above)))


def count_free_popular(apps: DataFrame, tier: str = TOP_TIER, kind: str = "Free") -> DataFrame:
    """One row: how many apps are in ``tier`` and of type ``kind``."""
    return count_where(apps, (F.col("download_tier") == tier) & (F.col("type") == kind), "app_count")


def priced_below(apps: DataFrame, limit: str = "13.00") -> DataFrame:
    """Apps whose parsed price is strictly below ``limit`` dollars."""
    return apps.where(F.col("price") < F.lit(limit).cast("decimal(12,2)"))


def by_download_tier(apps: DataFrame) -> DataFrame:
    """Rows per download tier, most first."""
    return ranked(count_by(apps, "download_tier", count_name="app_count"), "app_count", ["download_tier"])


def sample_catalog(apps: DataFrame, fraction: float = 0.1, seed: int = 123) -> DataFrame:
    """Reproducible sample keyed on listing_id: the same rows however the
    input is split or ordered."""
    return keyed_sample(apps, "listing_id", fraction, seed)


def sample_catalog_bernoulli(apps: DataFrame, fraction: float = 0.1, seed: int = 123) -> DataFrame:
    """Seeded Bernoulli sample without replacement."""
    return bernoulli_sample(apps, fraction, seed)


def current_listings(apps: DataFrame) -> DataFrame:
    """One listing per app (exact name): the one with the most reviews, then the
    largest listing_id.  Review counts of any length are compared as numbers;
    text that isn't digits only ranks below them."""
    digits = F.when(F.col("reviews").rlike(r"^[0-9]+\z"), F.regexp_replace("reviews", "^0+", ""))
    rank = F.struct(F.coalesce(F.length(digits), F.lit(-1)), F.coalesce(digits, F.lit("")), F.col("listing_id"))
    best = apps.groupBy("app").agg(F.max_by(F.struct(*apps.columns), rank).alias("listing"))
    return best.select("listing.*")


def category_overview(listings: DataFrame) -> DataFrame:
    """Apps, paid apps, installs and mean rating per category, most installs
    first.  Only ratings from 1 to 5 count; ``listings`` hold each app once."""
    rated = F.when(F.col("rating").between(1, 5), F.col("rating"))
    overview = listings.groupBy("category").agg(
        F.count(F.lit(1)).alias("apps"), F.count_if(F.col("type") == "Paid").alias("paid_apps"),
        F.sum("installs").alias("total_installs"), F.avg(rated).alias("avg_rating"),
    )
    return ranked(overview, "total_installs", ["category"])
