"""Exact removal of long passages that repeat anywhere in a corpus.

Every string of ``length`` bytes that occurs twice is found with a family of
sparse suffix arrays.  Of all suffixes only those are indexed at which some
string of that length has its smallest fingerprint; equal strings pick the same
place, so no match is missed although only about one suffix in a hundred is kept.
A suffix answers for the strings that picked it, its span.

New batches of texts get sorted arrays of their own.  An array that meets one of
equal rank is merged with it into one of the next rank, so that a growing corpus
has a logarithmic number of arrays and each suffix is rewritten a logarithmic
number of times.  A new array is scanned along with that of each level, which is
a merge join of sorted tables, for beginnings that they share.  The suffixes with
such beginnings are then compared: equal spans settle most of them at once; where
spans differ, as at the ends of a copied passage, single strings are compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennec.llm.common import StretchHash, mixed, run_folder, stored, text_or_empty

LENGTH = 400
SLICE_BYTES = 1 << 17
SMALLEST = 1_000_000  # suffixes up to which an array has rank 0


def text_slices(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Long enough texts, several at a time: their numbers and their bytes."""
    chosen, size = [], 0
    for i, text in enumerate(texts):
        if len(text) >= length:
            chosen.append(i)
            size += len(text)
            if size >= SLICE_BYTES:
                yield np.array(chosen), np.frombuffer(b"".join(texts[j] for j in chosen), np.uint8)
                chosen, size = [], 0
    if chosen:
        yield np.array(chosen), np.frombuffer(b"".join(texts[j] for j in chosen), np.uint8)


def sampled_suffixes(data: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, start, count, beginning, span) of the suffixes to index: the
    ``count`` strings from ``start`` picked one place; ``beginning`` is the
    fingerprint of what follows it and ``span`` that of all these strings."""
    part = length * 5 // 8
    reach = length - part + 1  # places from which a string picks
    sums = StretchHash(data)
    places = np.arange(len(data) - part + 1)
    prints = sums.of(places, places + part)
    bits = np.uint64(int(len(data)).bit_length())
    packed = (prints >> bits << bits) | places.astype(np.uint64)
    rows = -(-len(packed) // reach)
    blocks = np.full(rows * reach, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(packed)] = packed
    blocks = blocks.reshape(rows, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(data) - length + 1
    picked = (np.minimum(behind[:n], ahead[reach - 1 : reach - 1 + n]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)

    ends = np.cumsum(sizes)
    inside = np.zeros(len(data) + 1, np.int8)  # strings that cross into the next text don't count
    inside[ends - sizes] += 1
    inside[ends - length + 1] -= 1
    inside = np.cumsum(inside[:n]).astype(bool)
    change = np.flatnonzero(np.concatenate([[True], (picked[1:] != picked[:-1]) | (inside[1:] != inside[:-1])]))
    last = np.append(change[1:], n)
    change, last = change[inside[change]], last[inside[change]]
    text = np.searchsorted(ends, change, side="right")
    span = mixed(sums.of(change, last - 1 + length) + (picked[change] - change).astype(np.uint64))
    return text, change - (ends - sizes)[text], last - change, prints[picked[change]], span


def text_key(text: str) -> Column:
    return F.xxhash64(text_or_empty(text))


def _suffix_batches(length: int, only_given: bool = False):
    """Suffixes of texts (key, text); with ``only_given``, texts are packed and
    only suffixes whose first string starts at one of ``starts`` come out."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch["key"].to_numpy(), [_unpacked(t) if only_given else t.as_buffer().to_pybytes() for t in batch["text"]]
            for chosen, joined in text_slices(texts, length):
                text, start, count, beginning, span = sampled_suffixes(joined, np.array([len(texts[i]) for i in chosen]), length)
                columns = {"beginning": beginning.view(np.int64), "text": keys[chosen[text]], "start": start.astype(np.int32)}
                if only_given:
                    columns |= {"span": span.view(np.int64), "count": count.astype(np.int32)}
                    given = [batch["starts"][int(i)].values.to_numpy() for i in chosen]
                    place = (np.repeat(np.arange(len(chosen)), [len(g) for g in given]) << 32) + np.concatenate(given)
                    kept = np.isin((text << 32) + start, place)
                    columns = {name: c[kept] for name, c in columns.items()}
                yield pa.RecordBatch.from_pydict({name: pa.array(c) for name, c in columns.items()})

    return suffixes


def _packed(texts: pa.Array) -> pa.Array:
    packer = zstandard.ZstdCompressor(level=1)
    return pa.array([packer.compress(t.as_buffer().to_pybytes()) for t in texts], pa.binary())


def _unpacked(text: pa.Scalar) -> bytes:
    return zstandard.decompress(text.as_py())


def shared_beginnings(new: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Beginnings that occur twice in a new array, or in it and that of a level.

    Each task sends on a beginning once, however many suffixes have it, so that
    a passage found in very many texts doesn't fill one task of the join."""
    shared = new.groupBy("beginning").agg(F.count("*").alias("n")).where("n > 1").select("beginning")
    for level in levels:
        shared = shared.union(new.select("beginning").distinct().hint("merge").join(level.select("beginning").distinct(), "beginning"))
    return shared.distinct()


class SuffixIndex:
    """The arrays of all batches so far, each a table (beginning, text, start)
    sorted by suffix; the beginning is kept as a fingerprint."""

    def __init__(self, folder: str, length: int = LENGTH):
        self.folder, self.length, self.written = folder, length, 0
        self.levels: list[tuple[int, DataFrame]] = []  # rank and array, highest rank first
        self.again: list[DataFrame] = []  # beginnings that occur more than once, by batch

    def _stored(self, array: DataFrame) -> tuple[int, DataFrame]:
        self.written += 1
        array = stored(array.sortWithinPartitions("beginning", "text", "start"), self.folder, f"array_{self.written}")
        return int(array.count() // SMALLEST).bit_length(), array

    def add(self, texts: DataFrame) -> None:
        """Index a batch of texts (key, text): its array is scanned along with
        that of each level for common beginnings, then arrays of equal rank
        merge into one of the next rank."""
        rank, new = self._stored(texts.select("key", "text").mapInArrow(_suffix_batches(self.length), "beginning long, text long, start int"))
        self.again.append(stored(shared_beginnings(new, [level for _, level in self.levels]), self.folder, f"again_{len(self.again)}"))
        self.levels.append((rank, new))
        while len(self.levels) > 1 and self.levels[-1][0] >= self.levels[-2][0]:
            (_, new), (_, old) = self.levels.pop(), self.levels.pop()
            self.levels.append(self._stored(old.union(new).repartitionByRange("beginning", "text", "start")))

    def matches(self) -> DataFrame:
        """(text, starts) of the suffixes whose beginning occurs more than once
        in the arrays together."""
        array, again = self.levels[0][1], self.again[0]
        for _, level in self.levels[1:]:
            array = array.union(level)
        for more in self.again[1:]:
            again = again.union(more)
        return array.join(again, "beginning", "left_semi").groupBy("text").agg(F.collect_set("start").alias("starts"))


def repeated_ranges(affected: DataFrame, length: int, folder: str) -> DataFrame:
    """(text, start, stop) of byte ranges made of strings that occur elsewhere,
    from packed texts (key, text, starts) and their matching suffixes."""
    schema = "beginning long, text long, start int, span long, count int"
    met = stored(affected.mapInArrow(_suffix_batches(length, only_given=True), schema), folder, "suffixes")
    spans = met.groupBy("beginning", "span").agg(F.count("*").alias("n"), F.min(F.struct("text", "start")).alias("one"))
    spans = stored(spans, folder, "spans")
    settled = met.join(spans.where("n > 1"), ["beginning", "span"], "left_semi")
    settled = settled.select("text", "start", (F.col("start") + F.col("count") - 1 + length).alias("stop"))

    # One occurrence of each span stands for it where other spans begin alike.
    # Stored beginnings let Spark split the join where one of them has very many spans.
    differing = stored(spans.groupBy("beginning").agg(F.count("*").alias("spans")).where("spans > 1").select("beginning"), folder, "differing")
    standing = spans.join(differing, "beginning", "left_semi").select("one.text", "one.start", "n")
    standing = met.select("text", "start", "count").distinct().join(standing, ["text", "start"])
    standing = standing.groupBy(F.col("text").alias("key")).agg(F.collect_list(F.struct("start", "count", (F.col("n") == 1).alias("single"))).alias("spans"))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, own in zip(batch["key"].to_pylist(), batch["text"], batch["spans"].to_pylist(), strict=True):
                sums = StretchHash(np.frombuffer(_unpacked(text), np.uint8))
                starts = np.concatenate([np.arange(s["start"], s["start"] + s["count"]) for s in own])
                single = np.repeat([s["single"] for s in own], [s["count"] for s in own])
                found = sums.of(starts, starts + length).view(np.int64)
                yield pa.RecordBatch.from_pydict({"string": found, "text": np.full(len(starts), key), "start": starts.astype(np.int32), "single": single})

    texts = affected.select("key", "text").dropDuplicates(["key"]).join(standing, "key")
    texts = stored(texts, folder, "standing")
    every = texts.mapInArrow(strings, "string long, text long, start int, single boolean")
    again = stored(every.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string"), folder, "strings")
    single = every.where("single").join(again, "string", "left_semi").select("text", "start", (F.col("start") + length).alias("stop"))
    return settled.union(single)


KEPT = "key long, n_removed long, n_spans long, kept binary"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the ranges out of each text."""
    for batch in batches:
        rows = []
        for key, text, ranges in zip(batch["key"].to_pylist(), batch["text"], batch["ranges"], strict=True):
            data = np.frombuffer(_unpacked(text), np.uint8)
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, ranges.values.field("start").to_numpy(), 1)
            np.add.at(change, ranges.values.field("stop").to_numpy(), -1)
            removed = np.cumsum(change)[:-1] > 0
            spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
            rows.append({"key": key, "n_removed": int(removed.sum()), "n_spans": spans, "kept": data[~removed].tobytes()})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("key", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def shortened_texts(docs: DataFrame, text: str = "text", length: int = LENGTH, batches: int = 3) -> DataFrame:
    """One row for each distinct text that loses bytes: its ``text_key``,
    ``n_removed``, ``n_spans`` and the bytes ``kept``.

    A byte goes if it lies in a string of ``length`` bytes that starts anywhere
    else too, be it in the same text or in an equal one.  Texts shorter than
    that, empty and null ones lose nothing.  ``batches`` is the number of parts
    in which the texts are indexed; the result is the same for any number.
    """
    folder = run_folder(docs.sparkSession, "repeated-passages")
    texts = docs.select(text_key(text).alias("key"), text_or_empty(text).cast("binary").alias("text")).where(F.octet_length("text") >= length)
    index = SuffixIndex(folder, length)
    for batch in range(batches):
        index.add(texts.where(F.pmod("key", F.lit(batches)) == batch) if batches > 1 else texts)
    matches = stored(index.matches().withColumnRenamed("text", "key"), folder, "matches")
    packed = texts.select("key", F.arrow_udf(_packed, "binary")("text").alias("text"))
    affected = stored(packed.join(matches, "key"), folder, "affected")
    ranges = repeated_ranges(affected, length, folder).groupBy(F.col("text").alias("key")).agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))
    cut = affected.select("key", "text").dropDuplicates(["key"]).join(ranges, "key")
    return stored(cut.select("key", "text", "ranges").mapInArrow(_cut, KEPT), folder, "kept").withColumnRenamed("key", "text_key")


def remove_repeated_passages(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Add ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes) to every
    row; see ``shortened_texts``.  Rows with equal texts are judged alike, and
    input columns named like a result are replaced."""
    docs = docs.drop("n_removed", "n_spans", "kept").withColumn("text_key", text_key(text))
    result = docs.join(shortened_texts(docs, text, length), "text_key", "left").drop("text_key")
    return result.withColumns({"n_removed": F.coalesce("n_removed", F.lit(0)), "n_spans": F.coalesce("n_spans", F.lit(0)), "kept": F.coalesce("kept", text_or_empty(text).cast("binary"))})
