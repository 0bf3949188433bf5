"""Items that many texts share, found in one pass and then counted exactly.

Each task keeps counters for the items of its texts.  When there are too many,
all are lowered by as much as the first one to go has, and those at zero are
dropped; the sum of what was taken off is the most that any count lacks.  Such
sketches can be merged in any order.  The number of counters follows the mean
number of items of a text, so that what a count lacks stays below half of the
wanted share of texts, however the texts lie in files.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fennec.llm.common import slices, stored

LEAST_COUNTERS = 1 << 16
MERGED = 16  # sketches that one task merges

ItemsOf = Callable[[list[str]], list[np.ndarray]]


class FrequentItems:
    """Counters of 64-bit items that occur in many of the texts seen."""

    def __init__(self, share: float):
        self.share, self.texts, self.items, self.lacking = share, 0, 0, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray, texts: int, items: int, lacking: int = 0) -> None:
        self.texts, self.items, self.lacking = self.texts + texts, self.items + items, self.lacking + lacking
        self.keys, place = np.unique(np.concatenate([self.keys, keys]), return_inverse=True)
        self.counts = np.bincount(place, np.concatenate([self.counts, counts]), len(self.keys)).astype(np.int64)
        room = max(LEAST_COUNTERS, int(2 * self.items / (self.share * max(1, self.texts))))
        if len(self.keys) > room:
            off = int(np.partition(self.counts, -room - 1)[-room - 1])
            kept = self.counts > off
            self.keys, self.counts, self.lacking = self.keys[kept], self.counts[kept] - off, self.lacking + off

    def candidates(self) -> np.ndarray:
        """All items in at least ``share`` of the texts, and maybe others."""
        return self.keys[self.counts + self.lacking >= self.share * self.texts]

    def to_bytes(self) -> bytes:
        return np.array([self.texts, self.items, self.lacking], np.int64).tobytes() + self.keys.tobytes() + self.counts.tobytes()

    def merge(self, other: bytes) -> None:
        numbers = np.frombuffer(other, np.int64)
        n = (len(numbers) - 3) // 2
        texts, items, lacking = numbers[:3].tolist()
        self.add(numbers[3 : 3 + n].view(np.uint64), numbers[3 + n :], texts, items, lacking)


def frequent_items(texts: DataFrame, items_of: ItemsOf, share: float, folder: str) -> tuple[int, dict[int, int]]:
    """The number of rows of ``texts`` (a column ``text``), the items that occur in
    at least ``share`` of them, and in how many.  ``items_of`` gives each text's
    distinct items.  There are at most (mean items of a text / share) of them."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = FrequentItems(share)
        for batch in (part for whole in batches for part in slices(whole)):
            items = items_of(batch["text"].to_pylist())
            if items:
                keys = np.concatenate(items)
                found.add(keys, np.ones(len(keys), np.int64), len(items), len(keys))
        yield pa.RecordBatch.from_pydict({"number": pa.array([TaskContext.get().partitionId()], pa.int64()), "sketch": pa.array([found.to_bytes()], pa.binary())})

    def merge(group: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        found = FrequentItems(share)
        for other in rows["sketch"]:
            found.merge(other.as_py())
        return pa.table({"number": pa.array([group[0].as_py()], pa.int64()), "sketch": pa.array([found.to_bytes()], pa.binary())})

    sketches, step = stored(texts.select("text").mapInArrow(sketch, "number long, sketch binary"), folder, "sketches_0"), 0
    while (left := sketches.count()) > MERGED:
        groups = sketches.groupBy(F.pmod("number", F.lit(-(-left // MERGED))).alias("group"))
        step += 1
        sketches = stored(groups.applyInArrow(merge, "number long, sketch binary"), folder, f"sketches_{step}")
    whole = FrequentItems(share)
    for row in sketches.toLocalIterator():
        whole.merge(bytes(row.sketch))
    candidates = whole.candidates()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(candidates), np.int64)
        for batch in (part for whole in batches for part in slices(whole)):
            for items in items_of(batch["text"].to_pylist()):
                place = np.minimum(np.searchsorted(candidates, items), len(candidates) - 1)
                counts[place[candidates[place] == items]] += 1
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"item": candidates[seen].view(np.int64), "n": counts[seen]})

    if not len(candidates):
        return whole.texts, {}
    counted = texts.select("text").mapInArrow(count, "item long, n long").groupBy("item").agg(F.sum("n").alias("n"))
    return whole.texts, {r.item % 2**64: r.n for r in counted.where(F.col("n") >= share * whole.texts).collect()}
