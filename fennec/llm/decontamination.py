"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

Every run of ten consecutive words of a benchmark item is a test string.  The
search moves a ten-word frame through a document and looks at the last two
words in it.  A shift table says how far the frame can jump before those words
could line up with any test string, so most positions are never looked at.
Where the jump is zero, the bucket of test strings that end in these two words
is consulted and a direct comparison confirms the occurrence.

The tables are sorted arrays of word hashes that point into the benchmark text,
which keeps them at a few times its size.  Frames move through many stretches
of text at the same time, one array operation for all of them.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennec.llm.common import WORD_BYTES, StretchHash, mixed, text_or_empty, words

WINDOW = 10
TABLE_BYTES = 32_000_000  # benchmark text that one search table covers
SLICE_CHARS = 1 << 20  # characters searched or indexed at once; a longer text is taken whole
STRETCH = 256  # words that one frame moves through
BUCKET = np.uint64(0xFFFFFF << 40)  # bits of a test string's key that its last two words decide


def in_slices(texts: list[str]) -> Iterator[list[str]]:
    at = 0
    while at < len(texts):
        upto, size = at, 0
        while upto < len(texts) and (upto == at or size + len(texts[upto]) <= SLICE_CHARS):
            size += len(texts[upto])
            upto += 1
        yield texts[at:upto]
        at = upto


class Words:
    """The words of several texts, numbered throughout; ``first`` holds the
    number of each text's first word, and the number of words at its end."""

    def __init__(self, texts: list[str]):
        parts = [t.encode("utf-8", "replace").translate(WORD_BYTES) for t in texts]
        self.data = b" ".join([*parts, b""])
        symbols = np.frombuffer(self.data, np.uint8)
        edges = np.diff(np.concatenate([[False], symbols != 0x20]).astype(np.int8))
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.offsets = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])]).astype(np.int64)
        self.first = np.searchsorted(self.starts, self.offsets)
        self.hashes = StretchHash(symbols).of(self.starts, self.ends)

    def hashed(self, ends: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the ``length`` words that end with each of the words ``ends``."""
        joined = self.hashes[ends + 1 - length]
        for at in range(2 - length, 1):
            joined = mixed(joined + self.hashes[ends + at])
        return joined


def _found(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``keys`` are in a sorted table, and whether they are in it."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class WuManber:
    """Search tables for all test strings of ``length`` words in some items, none
    of which has fewer words."""

    def __init__(self, length: int, items: list[tuple[str, str]]):
        self.length, self.items = length, [item for item, _ in items]
        texts, begins, known, pairs, shifts, keys, starts, ends, size = [], [], [], [], [], [], [], [], 0
        for part in in_slices([text for _, text in items]):
            text = Words(part)
            number = np.arange(len(text.starts))
            place = number - np.repeat(text.first[:-1], np.diff(text.first))  # within the item
            known.append(np.unique(text.hashed(number, 1)))
            later = number[place > 0]
            pairs.append(text.hashed(later, 2))
            shifts.append(np.maximum(0, length - 1 - place[later]))
            last = number[place >= length - 1]
            keys.append(self._keys(text, last))
            starts.append((text.starts[last - length + 1] + size).astype(np.uint32))
            ends.append((text.ends[last] + size).astype(np.uint32))
            begins.append(text.offsets[:-1] + size)
            texts.append(text.data)
            size += len(text.data)
        self.text, self.begins = b"".join(texts), np.concatenate(begins)
        self.known = np.unique(np.concatenate(known))
        both, shift = np.concatenate(pairs), np.concatenate(shifts)
        order = np.lexsort((shift, both))
        self.pairs, least = np.unique(both[order], return_index=True)
        self.shifts = shift[order][least].astype(np.uint16)
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        self.keys, self.starts, self.ends = keys[order], np.concatenate(starts)[order], np.concatenate(ends)[order]

    def _keys(self, text: Words, last: np.ndarray) -> np.ndarray:
        """The bucket of the last two words, then the hash of the whole string."""
        return (text.hashed(last, min(2, self.length)) & BUCKET) | (text.hashed(last, self.length) & ~BUCKET)

    def _jumps(self, text: Words, last: np.ndarray) -> np.ndarray:
        """How far frames that end with the words ``last`` can move at least."""
        jumps = np.where(_found(self.known, text.hashed(last, 1))[1], self.length - 1, self.length)
        if self.length > 1:
            at, paired = _found(self.pairs, text.hashed(last, 2))
            jumps[paired] = self.shifts[at[paired]]
        return jumps

    def _candidates(self, text: Words) -> np.ndarray:
        """Last words of the frames that no shift rules out."""
        begin, stop = text.first[:-1] + self.length - 1, text.first[1:]
        stretches = np.maximum(0, -(-(stop - begin) // STRETCH))
        number = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        last = np.repeat(begin, stretches) + STRETCH * number
        stop = np.minimum(last + STRETCH, np.repeat(stop, stretches))
        found = [last[:0]]
        while len(last):
            jumps = self._jumps(text, last)
            found.append(last[jumps == 0])
            last = last + np.maximum(1, jumps)
            last, stop = last[last < stop], stop[last < stop]
        return np.concatenate(found)

    def search(self, text: Words) -> Iterator[tuple[int, set[str]]]:
        """Last words of occurrences and the items they come from."""
        last = self._candidates(text)
        keys = self._keys(text, last)
        begin, end = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        last, begin, end = (x[begin < end].tolist() for x in (last, begin, end))
        compared: dict[tuple[int, bytes], set[str]] = {}
        for word, a, b in zip(last, begin, end, strict=True):
            frame = b" ".join(text.data[text.starts[word - self.length + 1] : text.ends[word]].split())
            if (a, frame) not in compared:
                equal = [i for i in range(a, b) if b" ".join(self.text[self.starts[i] : self.ends[i]].split()) == frame]
                owners = np.searchsorted(self.begins, self.starts[equal], "right") - 1
                compared[a, frame] = {self.items[i] for i in owners}
            if compared[a, frame]:
                yield word, compared[a, frame]


class Matcher:
    """All test strings of some benchmark items; short items are searched for
    whole, with tables of their own length."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        by_length: dict[int, list[tuple[str, str]]] = defaultdict(list)
        for item_id, text in items:
            by_length[min(window, len(words(text)))].append((item_id, text))
        self.tables = [WuManber(size, of) for size, of in sorted(by_length.items()) if size]

    def match(self, texts: list[str]) -> list[dict]:
        """Of each text the number of words, hit stretches of words (start, end)
        and items."""
        return [row for part in in_slices(texts) for row in self._match(part)]

    def _match(self, texts: list[str]) -> Iterator[dict]:
        text = Words(texts)
        change, items = np.zeros(len(text.starts) + 1, np.int64), defaultdict(set)
        for table in self.tables:
            for last, of in table.search(text):
                change[last - table.length + 1] += 1
                change[last + 1] -= 1
                items[int(np.searchsorted(text.first, last, "right")) - 1] |= of
        hit = np.concatenate([[False], np.cumsum(change) > 0])  # the last one is always False
        border = np.zeros(len(change), bool)
        border[text.first] = True  # stretches end with their text
        starts = np.flatnonzero(hit[1:] & (~hit[:-1] | border))
        ends = np.flatnonzero(hit[:-1] & (~hit[1:] | border))
        of = np.searchsorted(starts, text.first)
        for i, (first, upto) in enumerate(zip(text.first[:-1].tolist(), text.first[1:].tolist(), strict=True)):
            spans = zip((starts[of[i] : of[i + 1]] - first).tolist(), (ends[of[i] : of[i + 1]] - first).tolist(), strict=True)
            yield {"n_words": upto - first, "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(items.get(i, ()))}


MATCH = pa.struct(
    [("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))]
)


def _matches(text: str, items: list[tuple[str, str]], window: int) -> Column:
    matcher = Matcher(items, window)

    @F.arrow_udf("n_words long, spans array<struct<start: long, end: long>>, items array<string>")
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(matcher.match(batch.to_pylist()), MATCH)

    return match(text_or_empty(text))


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` (word positions, end
    exclusive), ``hit_items`` (distinct item ids as sorted text) and
    ``contaminated`` to every row of ``docs``.

    A word is hit when it lies in any occurrence of ``window`` consecutive item
    words, or of a whole shorter item.  Null and empty texts have no words and
    no hits; items without words match nothing; an item without an id counts
    under the empty id; repeated rows are judged alike.  Input columns named
    like a result are replaced.

    The test strings travel to every executor, so the benchmark is cut by size
    into tables of ``TABLE_BYTES`` at most, which a document passes one after
    another.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), text_or_empty(item_text).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    tables = 1 + size // TABLE_BYTES
    names = [f"_matches_{i}" for i in range(tables)]
    for i, name in enumerate(names):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(tables)) == i).collect()
        docs = docs.withColumn(name, _matches(text, [tuple(row) for row in part], window))
    covered = F.aggregate(
        F.array_sort(F.flatten(F.array(*[F.col(n)["spans"] for n in names]))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(s["start"], a["upto"]))).alias("n"),
            F.greatest(a["upto"], s["end"]).alias("upto"),
        ),
        lambda a: a["n"],
    )
    return docs.withColumns(
        {
            "n_words": F.col(names[0])["n_words"],
            "n_hit": covered,
            "hit_spans": F.array_sort(F.flatten(F.array(*[F.col(n)["spans"] for n in names]))),
            "hit_items": F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(n)["items"] for n in names])))),
        }
    ).withColumn("contaminated", F.col("n_hit") > 0).drop(*names)
