"""Small helpers shared by the corpus operators."""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` in the storage that the driver and
    all executors share: the cluster's ``spark.checkpoint.dir``, or the
    warehouse where that is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex}"


STORED_ROWS = 20_000  # rows of a small table that one task writes


def stored(df: DataFrame, folder: str, name: str, rows: int | None = None) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither repeat
    its work nor depend on executors that may be lost.  ``rows``, the most that
    ``df`` can have, keeps a small table from being spread over many tasks."""
    path = f"{folder}/{name}"
    if rows is not None:
        df = df.coalesce(1 + rows // STORED_ROWS)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def distinct_texts(texts: DataFrame, folder: str) -> DataFrame:
    """One row of each ``key``.  Only rows whose key is repeated are shuffled."""
    hashed = texts.withColumn("_hash", F.xxhash64("key"))
    repeated = stored(hashed.groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1").select("_hash"), folder, "repeated")
    again = hashed.join(repeated, "_hash", "left_semi").dropDuplicates(["key"])
    return hashed.join(repeated, "_hash", "left_anti").union(again).select(texts.columns)


def text_or_empty(column: str | Column) -> Column:
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit(""))


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """A batch in parts of a few rows, so that a task holds little at once."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def remainder(column: str, divisor: int) -> Column:
    """crc32 of a column's text modulo ``divisor``: a split that any tool can
    repeat.  A null falls in remainder 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % divisor, F.lit(0))


#: Lower-cases A-Z and blanks every ASCII character that is no letter or digit.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


def words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


FACTOR = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


class StretchHash:
    """64-bit hashes of any stretches of a sequence of numbers, from running
    sums of a polynomial; equal stretches have equal hashes wherever they are."""

    _powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        if len(self._powers[0]) <= len(values):
            both = (np.full(len(values) * 5 // 4 + 1, f, np.uint64) for f in (FACTOR, pow(FACTOR, -1, 2**64)))
            StretchHash._powers = tuple(np.multiply.accumulate(p) * np.uint64(f) for p, f in zip(both, (pow(FACTOR, -1, 2**64), FACTOR), strict=True))
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(mixed(values.astype(np.uint64) + np.uint64(1)) * self._powers[0][: len(values)], out=self.total[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = (self.total[ends] - self.total[starts]) * self._powers[1][starts]
        return mixed(total + (ends - starts).astype(np.uint64))
