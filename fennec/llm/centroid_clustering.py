"""Centroid clustering of vectors over a vector-approximation file.

Every vector is kept twice: whole, as integers, and as a code that says for each
dimension which of 64 cells it lies in.  For each centroid a small table tells
how much a cell can add at least and at most to the squared distance, so looking
up a code gives an interval that holds the true distance.  A vector whose lowest
interval overlaps no other is assigned by its code alone; only others are
compared in full.  Intervals leave out what a vector adds to its distance from
every centroid alike, which makes them narrow.

All arithmetic is in whole numbers, so a result depends neither on the order of
rows nor on the number of tasks.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fennec.llm.common import run_folder, stored

SCALE = 1024
CELLS = 64
SAMPLE = 10_000  # vectors from which the borders of cells are taken
LARGEST = 1 << 27  # components are held within this, so that squared distances fit 64 bits


class Cells:
    """The borders of the cells of each dimension."""

    def __init__(self, sample: np.ndarray, low: np.ndarray, high: np.ndarray):
        inner = np.quantile(sample, np.linspace(0, 1, CELLS + 1)[1:-1], axis=0, method="lower")
        self.borders = np.concatenate([low[None], inner, high[None]]).astype(np.int64)
        self.middle = self.borders[CELLS // 2]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(inner, x, side="right") for inner, x in zip(self.borders[1:-1].T, vectors.T, strict=True)], axis=1).astype(np.uint8)

    def intervals(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(dimension, cell, centroid): the least and most that a cell adds to a
        squared distance, less what it adds to every centroid's."""
        c = centroids - self.middle
        low, high = ((c * c)[None] - 2 * (b - self.middle)[:, None] * c for b in (self.borders[:-1], self.borders[1:]))
        return tuple(np.ascontiguousarray(f(low, high).transpose(2, 0, 1)) for f in (np.minimum, np.maximum))


def assign(codes: np.ndarray, vectors: np.ndarray, centroids: np.ndarray, intervals: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The nearest centroid of each vector, ties to the first one."""
    least, most = (sum(table[code] for table, code in zip(tables, codes.T, strict=True)) for tables in intervals)
    nearest = most.argmin(1)
    open_ = np.flatnonzero((least <= most.min(1)[:, None]).sum(1) > 1)
    whole = (centroids * centroids).sum(1) - 2 * vectors[open_] @ centroids.T
    nearest[open_] = whole.argmin(1)
    return nearest


def _matrix(column: pa.Array, kind: str, n: int) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_buffer() for x in column), kind).reshape(n, -1)


def _whole_vectors(vectors: DataFrame, vector_id: str, vector: str, dimensions: int) -> DataFrame:
    """``id`` and ``vector`` (64-bit integers as bytes) of the rows that count."""
    known = F.col(vector).isNotNull() & (F.size(vector) == dimensions)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    @F.arrow_udf("binary")
    def whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            numbers = np.floor(SCALE * batch.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            rows = np.clip(numbers, -LARGEST, LARGEST).astype(np.int64).reshape(len(batch), -1)
            yield pa.array([row.tobytes() for row in rows], pa.binary())

    return vectors.where(F.when(known, finite)).select(F.col(vector_id).alias("id"), whole(F.col(vector).cast("array<double>")).alias("vector"))


def _cells(vectors: DataFrame, dimensions: int) -> Cells:
    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.full(dimensions, LARGEST), np.full(dimensions, -LARGEST)
        for batch in batches:
            rows = _matrix(batch["vector"], "<i8", batch.num_rows)
            low, high = np.minimum(low, rows.min(0)), np.maximum(high, rows.max(0))
        yield pa.RecordBatch.from_pydict({"dimension": np.arange(dimensions), "low": low, "high": high})

    found = vectors.select("vector").mapInArrow(extremes, "dimension long, low long, high long")
    found = found.groupBy("dimension").agg(F.min("low"), F.max("high")).orderBy("dimension").collect()
    sample = vectors.orderBy(F.xxhash64("id", "vector")).limit(SAMPLE).select("vector").collect()
    rows = np.frombuffer(b"".join(r.vector for r in sample), "<i8").reshape(-1, dimensions)
    return Cells(rows, np.array([r[1] for r in found]), np.array([r[2] for r in found]))


def _sums(coded: DataFrame, centroids: np.ndarray, cells: Cells) -> DataFrame:
    """Sum and number of the vectors nearest to each centroid, by dimension."""
    tables, (k, dimensions) = cells.intervals(centroids), centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            rows = _matrix(batch["vector"], "<i8", batch.num_rows)
            nearest = assign(_matrix(batch["code"], np.uint8, batch.num_rows), rows, centroids, tables)
            for cluster in range(k):
                total[cluster] += rows[nearest == cluster].sum(0)
            n += np.bincount(nearest, minlength=k)
        place = np.indices(total.shape)
        yield pa.RecordBatch.from_pydict({"cluster": place[0].ravel(), "dimension": place[1].ravel(), "total": total.ravel(), "n": np.repeat(n, dimensions)})

    found = coded.select("vector", "code").mapInArrow(add, "cluster long, dimension long, total long, n long")
    return found.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64, vector_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``cluster`` of each vector after ``rounds`` rounds of k-means, its
    squared ``distance`` from the centroid, the sum of distances in its cluster
    (``cluster_inertia``) and in all (``inertia``), and ``centroid_sha256``, the
    digest of the final centroid's components.

    A component x counts as floor(1024 x), held within 2**27 either way.  The
    first centroids are the ``k`` vectors whose ids have the smallest SHA-256
    together with ``seed``; equal ids are ordered by their vectors.  A tie goes
    to the centroid with the smaller number, and a cluster that runs empty keeps
    its centroid.  Vectors that are null, hold null or non-finite components or
    have not exactly ``dimensions`` of them are left out.  Fewer than ``k``
    vectors give as many clusters as there are, and none gives no rows.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "centroids")
    whole = stored(_whole_vectors(vectors, vector_id, vector, dimensions), folder, "vectors")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = whole.select("vector", place.alias("place")).orderBy("place", "vector").limit(k).collect()
    result = "id {id}, cluster int, distance long, centroid_sha256 string".format(id=whole.schema["id"].dataType.simpleString())
    if not first:
        found = spark.createDataFrame([], result)
        return found.select(F.col("id").alias(vector_id), "cluster", "distance", *(F.lit(0).cast("long").alias(n) for n in ("cluster_inertia", "inertia")), "centroid_sha256")
    cells = _cells(whole, dimensions)

    @F.arrow_udf("binary")
    def code(column: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in cells.encode(_matrix(column, "<i8", len(column)))], pa.binary())

    coded = stored(whole.withColumn("code", code("vector")), folder, "coded")
    centroids = np.frombuffer(b"".join(r.vector for r in first), "<i8").reshape(-1, dimensions).copy()
    for _ in range(rounds):
        for row in _sums(coded, centroids, cells).where("n > 0").collect():
            centroids[row.cluster, row.dimension] = row.total // row.n

    tables = cells.intervals(centroids)
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["vector"], "<i8", batch.num_rows)
            nearest = assign(_matrix(batch["code"], np.uint8, batch.num_rows), rows, centroids, tables)
            away = rows - centroids[nearest]
            columns = [batch["id"], nearest.astype(np.int32), (away * away).sum(1), [digests[c] for c in nearest]]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["id", "cluster", "distance", "centroid_sha256"])

    found = stored(coded.mapInArrow(last, result), folder, "clusters")
    sums = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    own = F.element_at(F.create_map(*(F.lit(x) for pair in sums.items() for x in pair)), F.col("cluster")).cast("long")
    inertia = F.lit(sum(sums.values())).cast("long")
    return found.select(F.col("id").alias(vector_id), "cluster", "distance", own.alias("cluster_inertia"), inertia.alias("inertia"), "centroid_sha256")
