"""SimHash fingerprints and the texts whose fingerprints nearly agree.

A fingerprint holds, for each of 64 bits, what most three-word shingles of a
text have there.  Similar texts differ in few bits.  To find fingerprints that
differ in at most two, each is first mapped to the number of bits set in each of
its 16 segments.  One changed bit moves one of these counts by one, so the
Manhattan distance of two such points is never above the number of differing
bits.  On the grid of these points two fingerprints can only be linked if a cell
lies within one step of both; those that meet no other one there are done.

The rest are verified exactly in the same manner, bit by bit: two fingerprints
differ in at most two bits if and only if some 64-bit number differs from each
in at most one.  At most 65 fingerprints meet at such a number, and all of them
are linked, so neither step ever forms the pairs of a large group.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennec.llm.common import run_folder, stored, text_or_empty
from fennec.llm.near_duplicates import connected

SHINGLE = 3
SEED = 42
PART_BYTES = 1 << 20  # of a very long text, this much is cut into words at once
LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
BLANK = re.compile(rb"[\x20\x09-\x0D]")


def _parts(text: bytes) -> Iterator[bytes]:
    """The text in parts that end at blanks."""
    at = 0
    while at < len(text):
        blank = BLANK.search(text, at + PART_BYTES)
        end = blank.start() if blank else len(text)
        yield text[at:end]
        at = end


def fingerprint(text: bytes) -> int:
    """The fingerprint of a UTF-8 text; 0 if it has no words."""
    ones, n, words = np.zeros(64, np.int64), 0, []
    for part in _parts(text):
        words += part.translate(LOWER).split()
        found = [xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(words[i:] for i in range(SHINGLE)), strict=False)]
        for at in range(0, len(found), 1 << 16):
            hashes = np.array(found[at : at + (1 << 16)], "<u8")
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += len(found)
        words = words[1 - SHINGLE :]
    if not n:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def simhash(text: str | Column) -> Column:
    """The fingerprint of a text column as a long; null texts count as empty."""

    @F.arrow_udf("long")
    def prints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(np.array([fingerprint(t.as_buffer().to_pybytes()) for t in batch], np.uint64).view(np.int64))

    return prints(text_or_empty(text).cast("binary"))


def grid_cells(prints: np.ndarray) -> np.ndarray:
    """(fingerprint, cell): the cell of each fingerprint's segment counts, four
    bits a count, and those one step away.  Steps off the grid stay in place."""
    counts = prints - ((prints >> np.uint64(1)) & np.uint64(0x5555555555555555))
    counts = (counts & np.uint64(0x3333333333333333)) + ((counts >> np.uint64(2)) & np.uint64(0x3333333333333333))
    places = np.arange(0, 64, 4, dtype=np.uint64)
    each = (counts[:, None] >> places) & np.uint64(15)
    up = counts[:, None] + ((each < 4).astype(np.uint64) << places)
    down = counts[:, None] - ((each > 0).astype(np.uint64) << places)
    return np.concatenate([counts[:, None], up, down], axis=1)


def one_bit_around(prints: np.ndarray) -> np.ndarray:
    """(fingerprint, number): all numbers that differ in at most one bit."""
    return np.concatenate([prints[:, None], prints[:, None] ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))], axis=1)


def _meetings(prints: DataFrame, places) -> DataFrame:
    """``place`` and ``fingerprint`` for all ``places`` of each fingerprint."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy()
            at = places(own.view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_pydict({"place": at.ravel(), "fingerprint": np.repeat(own, at.shape[1])})

    return prints.select("fingerprint").mapInArrow(spread, "place long, fingerprint long")


def fingerprint_links(prints: DataFrame, folder: str) -> DataFrame:
    """(leader, key): links between distinct fingerprints that connect all that
    differ in at most two bits, directly or through others that do."""
    cells = _meetings(prints, grid_cells)
    shared = cells.groupBy("place").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).where("a < b")
    shared = stored(shared.select("place"), folder, "shared_cells")
    close = stored(cells.join(shared, "place", "left_semi").select("fingerprint").distinct(), folder, "close")
    met = _meetings(close, one_bit_around).groupBy("place").agg(F.collect_set("fingerprint").alias("all")).where(F.size("all") > 1)
    links = met.select(F.array_min("all").alias("leader"), F.explode("all").alias("key")).where("leader != key")
    return links.distinct()


def link_fingerprints(rows: DataFrame, doc_id: str = "doc_id", fingerprint: str = "fingerprint") -> DataFrame:
    """Add ``component_id`` to every row: the smallest id that the row reaches
    through fingerprints that differ in at most two bits, its own included.

    Equal fingerprints are linked, also those of texts without words.  Ids that
    are null count only where a component has no other; rows with a null
    fingerprint are linked to none.  An input column named ``component_id`` is
    replaced.  The rows are read several times, so store costly fingerprints.
    """
    folder = run_folder(rows.sparkSession, "simhash")
    rows = rows.drop("component_id")
    known = rows.select(F.col(fingerprint).alias("fingerprint"), F.col(doc_id).alias("id")).where("fingerprint is not null")
    prints = stored(known.groupBy("fingerprint").agg(F.min("id").alias("id"), F.count("*").alias("n")), folder, "fingerprints")
    labels = connected(fingerprint_links(prints, folder), folder).withColumnRenamed("key", "fingerprint")
    together = prints.join(labels, "fingerprint", "left").where("n > 1 or label is not null").withColumn("label", F.coalesce("label", "fingerprint"))
    smallest = together.groupBy("label").agg(F.min("id").alias("component_id"))
    found = together.join(smallest, "label").select(F.col("fingerprint").alias("_fingerprint"), "component_id")
    result = rows.join(stored(found, folder, "components"), F.col(fingerprint) == F.col("_fingerprint"), "left")
    return result.withColumn("component_id", F.when(F.col("_fingerprint").isNull(), F.col(doc_id)).otherwise(F.col("component_id"))).drop("_fingerprint")
