"""Creature statistics jobs: typed tables, saved slices, partitioned
layouts, grouped reports and two models.

The CSV export has 13 columns whose header names vary, so columns are renamed
by position and then typed.  Tables are managed tables in the session
catalog; slices and layouts are written with filters bound as literals, never
pasted into SQL text, and table names are built so that any value gives a
valid, distinct name.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.functions.numbers import flexible_boolean, strict_integer
from fennec.operators.aggregates import count_by, ranked, sum_by, top
from fennec.operators.storage import save_slice, save_table
from fennec.sources.readers import read_delimited, rename_columns

CREATURE_COLUMNS = [
    "id", "name", "type1", "type2", "total", "hp", "attack", "defense",
    "sp_atk", "sp_def", "speed", "generation", "legendary",
]
STATS = ["hp", "attack", "defense", "sp_atk", "sp_def", "speed"]
INT_COLUMNS = ["total", *STATS, "generation"]
# Field separator of delimited creature lines: a comma or semicolon with any
# blanks around it.
DELIMITER_PATTERN = r"[ \t]*[,;][ \t]*"


def type_creatures(raw: DataFrame) -> DataFrame:
    """Typed creature rows from 13 text columns named ``CREATURE_COLUMNS``."""
    def text(c: str):
        return F.nullif(F.col(c), F.lit("")).alias(c)

    return raw.select(
        strict_integer("id", "bigint").alias("id"),
        text("name"), text("type1"), text("type2"),
        *[strict_integer(c, "int").alias(c) for c in INT_COLUMNS[:-1]],
        strict_integer("generation", "int").alias("generation"),
        flexible_boolean("legendary").alias("legendary"),
    )


def load_table(raw_csv: DataFrame, name: str) -> DataFrame:
    """Rename the 13 CSV columns by position (any other count is an error),
    type them and create the managed table ``name`` (an existing table is an
    error).  Returns the table."""
    return save_table(type_creatures(rename_columns(raw_csv, CREATURE_COLUMNS)), name)


def load_table_from_lines(spark: SparkSession, paths, name: str, header: str) -> DataFrame:
    """Build the creature table from delimited text lines: fields split at a
    ``,`` or ``;`` together with the blanks around it, the line equal to
    ``header`` skipped, empty fields NULL.  Creates the managed table
    ``name`` (an existing table is an error) and returns it."""
    header_pattern = "^" + _quote_regex(header) + "$"
    raw = read_delimited(spark, paths, DELIMITER_PATTERN, CREATURE_COLUMNS, header_pattern)
    return save_table(type_creatures(raw), name)


def _quote_regex(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in text)


def slice_by(creatures: DataFrame, prefix: str = "creatures", database: str | None = None,
             **equals: object) -> DataFrame:
    """Save the rows equal to every given value as a managed table named
    after the values (replacing an earlier one) and return it."""
    return save_slice(creatures, prefix, database, **equals).select(*CREATURE_COLUMNS)


def partitioned_table(creatures: DataFrame, name: str, columns: list[str], tasks: int | None = None) -> DataFrame:
    """Store all rows as one managed table partitioned by ``columns``
    (replacing an earlier one) and return it in the usual column order.
    ``tasks`` sets the number of writing tasks; Spark chooses it otherwise."""
    return save_table(creatures, name, overwrite=True, partition_by=columns, tasks=tasks).select(*CREATURE_COLUMNS)


def power_by_generation(creatures: DataFrame) -> DataFrame:
    """Summed ``total`` per generation, most powerful first."""
    return ranked(_power(creatures), "total_power", ["generation"])


def _power(creatures: DataFrame) -> DataFrame:
    return sum_by(creatures, "generation", "total", sum_name="total_power")


def power_in_generation_order(creatures: DataFrame) -> DataFrame:
    return _power(creatures).orderBy(F.col("generation").asc_nulls_last())


def top_generation(creatures: DataFrame) -> DataFrame:
    return top(_power(creatures), "total_power", ["generation"])


def _fire(creatures: DataFrame, kind: str) -> DataFrame:
    hit = (F.col("type1") == kind) | (F.col("type2") == kind)
    return count_by(creatures.where(hit), "generation", count_name="fire_type_count", counted="name")


def fire_count_by_generation(creatures: DataFrame, kind: str = "Fire") -> DataFrame:
    """Named creatures with either type equal to ``kind`` per generation."""
    return ranked(_fire(creatures, kind), "fire_type_count", ["generation"])


def top_fire_generation(creatures: DataFrame, kind: str = "Fire") -> DataFrame:
    return top(_fire(creatures, kind), "fire_type_count", ["generation"])


# --------------------------------------------------------------------------
# Models
# --------------------------------------------------------------------------

def _features(df: DataFrame) -> DataFrame:
    total = F.coalesce(F.col("total"), sum((F.col(s) for s in STATS[1:]), F.col(STATS[0])))
    return df.withColumn("total_f", total.cast("double")).select(
        "*", *[F.col(s).cast("double").alias(f"{s}_f") for s in STATS]
    )


FEATURES = [f"{s}_f" for s in STATS] + ["total_f"]


def legendary_classifier(creatures: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Train a class-balanced logistic regression on standardised stats for
    species whose id is not divisible by ``holdout_modulus`` and predict the
    legendary label for the held-out ones."""
    usable = creatures.where(F.col("legendary").isNotNull())
    for s in STATS:
        usable = usable.where(F.col(s).isNotNull())
    usable = _features(usable).withColumn("label", F.col("legendary").cast("double"))
    held = (F.col("id") % holdout_modulus) == 0
    train = usable.where(~held | F.col("id").isNull())
    test = usable.where(held)
    counts = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    n, pos = float(counts["n"] or 0), float(counts["pos"] or 0)
    w_pos = n / (2 * pos) if pos else 1.0
    w_neg = n / (2 * (n - pos)) if n > pos else 1.0
    train = train.withColumn("weight", F.when(F.col("label") == 1.0, w_pos).otherwise(w_neg))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           regParam=0.01, maxIter=100),
    ]).fit(train)
    scored = model.transform(test)
    return scored.select(
        "id", "name",
        (F.col("prediction") == 1.0).alias("predicted"),
        vector_to_array("probability")[1].alias("probability"),
    )


def stat_clusters(creatures: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """K-means (k-means|| start, Lloyd iterations) over the six standardised
    base stats; one row per creature with all six stats, with its cluster
    and distance to the cluster centre."""
    usable = creatures
    for s in STATS:
        usable = usable.where(F.col(s).isNotNull())
    usable = _features(usable)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=[f"{s}_f" for s in STATS], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
    ]).fit(usable)
    centers = model.stages[-1].clusterCenters()
    out = model.transform(usable)
    center_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])[F.col("cluster")]
    point = vector_to_array("features")
    dist = F.sqrt(F.aggregate(
        F.zip_with(point, center_col, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    ))
    return out.select("id", "name", "generation", F.col("cluster").cast("int").alias("cluster"),
                      dist.alias("distance"))
