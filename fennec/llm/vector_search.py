"""Nearest neighbours by cosine from randomly rotated one-bit codes.

Every vector is scaled to length one, rotated at random and kept as the signs of
its coordinates, packed into a few words.  With one correction scalar a vector,
the packed bits give an unbiased estimate of the inner product with a query, and
its error is bounded with a known probability.  The search walks over the codes
and computes the exact cosine only where the upper bound of the estimate reaches
the k-th best value so far.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fennec.llm.common import run_folder, stored

LEAST_BITS = 256  # short vectors are rotated into a longer code
QUERY_BITS = 4  # of each coordinate of a rotated query
SURE = 3.0  # width of the error bound in standard deviations
QUERY_BLOCK = 4_000  # queries that travel to the executors at once
TASK_ROWS = 10_000
SEED = 20


def rotation(size: int) -> np.ndarray:
    """Orthonormal columns that turn a vector of ``size`` into a code's space."""
    bits = max(LEAST_BITS, -(-size // 64) * 64)
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((bits, bits)))[0][:, :size]


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs, and the inner product of each code with its own vector."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = unit @ turn.T
    return np.packbits(turned > 0, axis=1).view(np.uint64), np.abs(turned).sum(1) / np.sqrt(len(turn))


class Query:
    """A rotated query as bit-planes of small integers."""

    def __init__(self, vector: np.ndarray, turn: np.ndarray):
        self.vector, self.length = vector, np.sqrt((vector * vector).sum())
        turned = turn @ (vector / self.length)
        self.low = turned.min()
        self.step = max(np.ptp(turned), 1e-12) / (2**QUERY_BITS - 1)
        levels = np.rint((turned - self.low) / self.step).astype(np.uint8)
        self.planes = [np.packbits(levels >> j & 1).view(np.uint64) for j in range(QUERY_BITS)]
        self.total = turned.size * self.low + self.step * int(levels.sum())

    def estimate(self, codes: np.ndarray, ones: np.ndarray, correction: np.ndarray) -> np.ndarray:
        """Estimated cosine of every coded vector."""
        weighted = sum((1 << j) * np.bitwise_count(codes & plane).sum(1, dtype=np.int64) for j, plane in enumerate(self.planes))
        signed = 2 * (self.low * ones + self.step * weighted) - self.total
        return signed / np.sqrt(codes.shape[1] * 64) / correction


def usable(vector: str) -> Column:
    """Whether a vector can be compared: not null, no null or non-finite
    component, and not zero."""
    v = F.col(vector)
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return v.isNotNull() & F.coalesce(fine, F.lit(False)) & F.exists(v, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine in
    double precision.  Equal scores go to the smaller id.

    A query never finds rows of its own id.  Rows without an id, and vectors
    that are null, zero, of another length than the query or hold null or
    non-finite components, take no part.  Repeated rows (same id and vector)
    count once.  Of equal vectors only the ``k + 1`` smallest ids can be among
    the nearest of any query, so further copies are not searched.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "vectors")

    def clean(rows: DataFrame) -> DataFrame:
        chosen = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
        return chosen.where(F.col("vec_id").isNotNull() & usable("vector"))

    copies = Window.partitionBy("vector").orderBy("vec_id")
    kept = clean(vectors).withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1)
    kept = stored(kept.drop("copy").dropDuplicates(), folder, "candidates")
    asked = stored(clean(queries).dropDuplicates(), folder, "queries")
    kept = kept.repartition(int(1 + kept.count() // TASK_ROWS))

    blocks, found = int(1 + asked.count() // QUERY_BLOCK), None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").collect()
        part = kept.mapInArrow(_search([(r.vec_id, np.array(r.vector)) for r in rows], k), "query int, vec_id long, score double, query_id long")
        found = part.withColumn("block", F.lit(block)) if found is None else found.unionByName(part.withColumn("block", F.lit(block)))
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(asked: list[tuple[int, np.ndarray]], k: int):
    """The k best rows of one task for each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        queries: dict[int, Query] = {}
        best = [(np.empty(0), np.empty(0, np.int64)) for _ in asked]
        for batch in batches:
            lists = batch["vector"]
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            values, starts = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)])
            all_ids = batch["vec_id"].to_numpy()
            for size in np.unique(sizes):
                if size not in turns:
                    turns[size] = rotation(size)
                turn = turns[size]
                rows = np.flatnonzero(sizes == size)
                matrix, ids = values[starts[rows, None] + np.arange(size)], all_ids[rows]
                codes, correction = encode(matrix, turn)
                ones = np.bitwise_count(codes).sum(1, dtype=np.int64)
                lengths = np.sqrt((matrix * matrix).sum(1))
                error = SURE * np.sqrt(np.maximum(0, 1 - correction**2)) / correction / np.sqrt(len(turn) - 1)
                for i, (query_id, vector) in enumerate(asked):
                    if len(vector) != size:
                        continue
                    query = queries.get(i) or queries.setdefault(i, Query(vector, turn))
                    estimate = query.estimate(codes, ones, correction)
                    scores, found = best[i]
                    floor = scores[-1] if len(scores) == k else -np.inf
                    if len(ids) > k + 1:  # one of them may be the query itself
                        floor = max(floor, np.partition(estimate - error, -k - 1)[-k - 1])
                    near = np.flatnonzero((estimate + error >= floor) & (ids != query_id))
                    exact = (matrix[near] * vector).sum(1) / (lengths[near] * query.length)
                    scores, found = np.append(scores, exact), np.append(found, ids[near])
                    order = np.lexsort((found, -scores))[:k]
                    best[i] = scores[order], found[order]
        counts = [len(s) for s, _ in best]
        if sum(counts):
            index = np.repeat(np.arange(len(asked)), counts)
            yield pa.RecordBatch.from_pydict(
                {
                    "query": pa.array(index, pa.int32()),
                    "vec_id": np.concatenate([f for _, f in best]),
                    "score": np.concatenate([s for s, _ in best]),
                    "query_id": np.array([q for q, _ in asked], np.int64)[index],
                }
            )

    return search
