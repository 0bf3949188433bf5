"""Near-duplicate documents by consistent weighted sampling.

A document is its set of five-word shingles, weighted by TF-IDF: passages that
many documents share count little.  Improved consistent weighted sampling draws
shingles from each set so that two documents draw the same one with a
probability equal to their weighted Jaccard similarity.  Bands of four draws put
similar documents into common buckets.  In a bucket each document is compared
with one leader first, then with further ones, but never with a document of its
own class, so that a large group of copies costs one comparison a document.  A
bucket is done when it holds one class or all its classes were compared.  Shingles that
no other document has limit how similar a document can be to any other, and an
odd sketch limits how much two documents have in common; pairs that these bounds
rule out are never formed.  Every link is verified by the exact
weighted Jaccard similarity, and linked documents form classes.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fennec.llm.common import WORD_BYTES, StretchHash, distinct_texts, mixed, run_folder, slices, stored, text_or_empty
from fennec.llm.frequent_items import frequent_items

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
LEAST_ESTIMATE = 0.6  # share of equal draws below which a pair isn't verified; one in 8,000 at 0.8 has less, one in a million at 0.85
ODD_BITS = 512  # bits of an odd sketch
ROUNDING = 1e-4  # slack of sums of weights, as a share
COMMON = 0.01  # share of distinct texts from which a shingle loses weight
LEAST_IDF = 0.8
SLICE = 1 << 16  # shingles drawn from at once
SLICE_CHARS = 1 << 18  # characters cut into shingles at once


def shingles(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingles of each text as hashes, and how often they occur.  A
    text of fewer than five words is one shingle; one without words has none."""
    found, at = [], 0
    while at < len(texts):
        upto, size = at, 0
        while upto < len(texts) and (upto == at or size + len(texts[upto]) <= SLICE_CHARS):
            size += len(texts[upto])
            upto += 1
        found += _shingles(texts[at:upto])
        at = upto
    return found


def _shingles(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    data = b" ".join(t.encode("utf-8", "replace").translate(WORD_BYTES) for t in texts)
    sizes = [len(t.encode("utf-8", "replace")) + 1 for t in texts]
    symbols = np.frombuffer(data + b" ", np.uint8)
    inside = np.concatenate([[False], symbols != 0x20]).astype(np.int8)
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    words = StretchHash(symbols).of(starts, ends)
    joined = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
    for i in range(SHINGLE):
        joined = mixed(joined + words[i : i + len(joined)])
    first = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))
    found = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= SHINGLE:
            found.append(np.unique(joined[a : b - SHINGLE + 1], return_counts=True))
        else:
            short = np.zeros(1, np.uint64)
            for word in words[a:b]:
                short = mixed(short + word)
            found.append((short[: b - a], np.ones(min(1, b - a), np.int64)))
    return found


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Quantiles of the Gamma(2, 1) distribution, from which both random
    numbers of a draw are taken."""
    x = np.linspace(1e-6, 30, 200_001)
    share = 1 - (1 + x) * np.exp(-x)
    rates = np.interp((np.arange(4096) + 0.5) / 4096, share, x)
    levels = np.interp((np.arange(65536) + 0.5) / 65536, share, x)
    return rates.astype(np.float32), np.log(levels).astype(np.float32)


def draws(keys: np.ndarray, log_weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``BANDS * ROWS`` consistent samples from each weighted set.  Set i holds
    the keys from ``starts[i]`` to the next start; none is empty."""
    rates, log_levels = _tables()
    sizes = np.diff(np.append(starts, len(keys)))
    owner = np.repeat(np.arange(len(starts)), sizes)
    result, first = np.empty((len(starts), BANDS * ROWS), np.uint64), np.empty(len(starts), np.int64)
    for k in range(BANDS * ROWS):
        random = mixed(keys + np.uint64((k + 1) * 0x9E3779B97F4A7C15 % 2**64))
        rate = rates[random >> np.uint64(52)]
        shift = (random & np.uint64(0xFFFFFF)).astype(np.float32) * np.float32(2**-24)
        step = np.floor(log_weights / rate + shift)
        level = log_levels[(random >> np.uint64(24)) & np.uint64(0xFFFF)] - rate * (step - shift + 1)
        lowest = np.flatnonzero(level == np.minimum.reduceat(level, starts)[owner])
        first[owner[lowest[::-1]]] = lowest[::-1]
        result[:, k] = mixed(keys[first] + mixed(step[first].astype(np.int64).astype(np.uint64) + np.uint64(k)))
    return result


class Weights:
    """TF-IDF weights: ``(1 + ln tf) * idf``.  ``idf`` falls with the logarithm of
    the share of distinct texts, from 1 to no less than ``LEAST_IDF``, so that the
    words that set a large group's versions apart don't outweigh what they share.
    Only shingles in at least ``COMMON`` of the texts are listed; all others weigh 1."""

    def __init__(self, common: dict[int, int], documents: int):
        self.keys = np.array(sorted(common), np.uint64)
        rarity = np.log(1 + documents / np.array([common[k] for k in sorted(common)], np.float64)) / np.log(1 + 1 / COMMON)
        self.idf = LEAST_IDF + (1 - LEAST_IDF) * rarity

    def of(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        idf = np.ones(len(keys))
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            idf = np.where(self.keys[at] == keys, self.idf[at], idf)
        return (1 + np.log(counts)) * idf

    def least(self) -> float:
        """No shingle weighs less."""
        return float(self.idf.min(initial=1.0))


def _weights(texts: DataFrame, folder: str) -> Weights:
    """Weights from how many of the distinct ``texts`` hold each shingle."""
    documents, common = frequent_items(texts, lambda batch: [keys for keys, _ in shingles(batch)], COMMON, folder)
    return Weights({shingle: n for shingle, n in common.items() if n > 1}, documents)


def odd_sketches(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each set of keys, laid out as for ``draws``, ``ODD_BITS`` bits that say
    whether an odd number of its keys fell there.  Where two sketches differ, at
    least one key is in one of the sets only."""
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(keys))))
    places = owner * ODD_BITS + (keys % np.uint64(ODD_BITS)).astype(np.int64)
    odd = np.bincount(places, minlength=len(starts) * ODD_BITS).reshape(-1, ODD_BITS) & 1
    return np.packbits(odd.astype(np.uint8), axis=1).view(np.int64)


def _sketches(texts: DataFrame, weights: Weights) -> DataFrame:
    """``key``, ``draws`` and ``bands`` of every text with words, ``brief``, four
    bits of each draw, and ``odd``, the odd sketch of its shingles."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = [(i, k, weights.of(k, n)) for i, (k, n) in enumerate(shingles(batch["text"].to_pylist())) if len(k)]
            at = 0
            while at < len(found):
                upto, size = at, 0
                while upto < len(found) and (upto == at or size + len(found[upto][1]) <= SLICE):
                    size += len(found[upto][1])
                    upto += 1
                part, at = found[at:upto], upto
                keys = np.concatenate([k for _, k, _ in part])
                log_weights = np.log(np.concatenate([w for _, _, w in part])).astype(np.float32)
                starts = np.concatenate([[0], np.cumsum([len(k) for _, k, _ in part])[:-1]])
                drawn = draws(keys, log_weights, starts)
                bands = np.zeros((len(part), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for row in range(ROWS):
                    bands = mixed(bands + drawn[:, row::ROWS])
                bits = (drawn >> np.uint64(28) & np.uint64(15)).astype(np.uint8)
                brief = (bits[:, ::2] << 4 | bits[:, 1::2]).view(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": batch["key"].take(pa.array([i for i, _, _ in part])),
                        "draws": pa.array([d.tobytes() for d in drawn.astype(np.uint32)], pa.binary()),
                        "bands": pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                        "brief": pa.array(list(brief), pa.list_(pa.int64())),
                        "odd": pa.array(list(odd_sketches(keys, starts)), pa.list_(pa.int64())),
                    }
                )

    return texts.select("key", "text").mapInArrow(sketch, "key binary, draws binary, bands array<long>, brief array<long>, odd array<long>")


def _differing_draws(first: str, second: str) -> Column:
    """How many draws differ in the four bits that ``brief`` holds of each; no
    more than differ as a whole."""
    count = F.lit(0)
    for i in range(BANDS * ROWS // 16):
        bits = F.col(first)[i].bitwiseXOR(F.col(second)[i])
        for shift in (1, 2):  # gathers each draw's four bits in its lowest one
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        count += F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    return count


def _unshared(first: str, second: str) -> Column:
    """Shingles that only one of two texts has, counted from their odd sketches;
    no more than there are."""
    count = F.lit(0)
    for i in range(ODD_BITS // 64):
        count += F.bit_count(F.col(first)[i].bitwiseXOR(F.col(second)[i]))
    return count


def _weighted_sets(texts: DataFrame, weights: Weights) -> DataFrame:
    """Each text's shingles (shortened to 32 bits) and weights as bytes, and the
    sum of the weights."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            packed, sums = [], []
            for keys, counts in shingles(batch["text"].to_pylist()):
                short, first = np.unique(keys.astype(np.uint32), return_index=True)
                weight = weights.of(keys, counts)
                packed.append(short.tobytes() + weight[first].astype(np.float32).tobytes())
                sums.append(float(weight.sum()))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(packed, pa.binary()), pa.array(sums, pa.float64())], ["key", "set", "weight"])

    return texts.select("key", "text").mapInArrow(pack, "key binary, set binary, weight double")


def _own_weights(texts: DataFrame, weights: Weights) -> DataFrame:
    """``own``, the weight of the shingles that only one text has, by the hash
    ``text`` of its key.  Copies of a text count as one; texts without such
    shingles are left out."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 50)):
            found = [(i, k, weights.of(k, n)) for i, (k, n) in enumerate(shingles(batch["text"].to_pylist())) if len(k)]
            if found:
                owners = np.repeat([i for i, _, _ in found], [len(k) for _, k, _ in found])
                keys = np.concatenate([k for _, k, _ in found]).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch["hash"].take(pa.array(owners)), pa.array(keys), pa.array(np.concatenate([w for _, _, w in found]))], ["text", "shingle", "weight"])

    pieces = texts.select(F.xxhash64("key").alias("hash"), "text").mapInArrow(unpack, "text long, shingle long, weight double")
    single = pieces.groupBy("shingle").agg(F.min("text").alias("text"), F.max("text").alias("last"), F.max("weight").alias("weight")).where("text = last")
    return single.groupBy("text").agg(F.sum("weight").alias("own"))


def weighted_jaccard(a: bytes, b: bytes) -> float:
    (ka, wa), (kb, wb) = ((np.frombuffer(x[: len(x) // 2], np.uint32), np.frombuffer(x[len(x) // 2 :], np.float32)) for x in (a, b))
    _, ia, ib = np.intersect1d(ka, kb, assume_unique=True, return_indices=True)
    shared = float(np.minimum(wa[ia], wb[ib]).sum())
    return shared / (float(wa.sum()) + float(wb.sum()) - shared)


def _similarity(first: pa.Array, second: pa.Array) -> pa.Array:
    return pa.array([weighted_jaccard(a.as_buffer(), b.as_buffer()) for a, b in zip(first, second, strict=True)], pa.float64())


def _equal_draws(first: pa.Array, second: pa.Array) -> pa.Array:
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint32).reshape(-1, BANDS * ROWS) for x in (first, second))
    return pa.array((a == b).mean(1), pa.float64())


def _classes(texts: DataFrame, sketches: DataFrame, weights: Weights, folder: str, similarity: float) -> DataFrame:
    """The class (``label``) of each text key in ``sketches``, its own key if no
    other text is similar.

    The members of a bucket are ordered by how many others they meet in all
    their buckets, so that the original of many copies comes first.  Every member
    is compared with the first one of each of its buckets.  Buckets that still
    hold several classes go on with the next leaders, 16 times as many in each
    round and those of the smallest classes first, until no two texts of
    different classes are left that have not met.

    Two texts have at most the smaller of their shared weights in common, that
    is without the shingles that only one text has.  Texts and pairs that cannot
    reach ``similarity`` for this reason are left out, which loses no link, and
    neither do pairs left out because their odd sketches differ too much.  Pairs
    with too few equal draws are left out as well while buckets are joined.
    """
    members = sketches.select("key", "brief", "odd", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "band"), folder, "meeting")
    met = members.groupBy("key").agg(F.struct(-F.sum("n"), F.col("key")).alias("place"))
    wanted = texts.join(met.select("key"), "key", "left_semi")
    sets = stored(_weighted_sets(wanted, weights).dropDuplicates(["key"]).join(sketches.select("key", "draws"), "key"), folder, "sets")
    other = sets.select(F.col("key").alias("leader"), F.col("set").alias("other_set"), F.col("draws").alias("other_draws"))
    bounds = sets.select("key", "weight", F.xxhash64("key").alias("text")).join(_own_weights(wanted, weights), "text", "left")
    bounds = bounds.select("key", "weight", (F.col("weight") - F.coalesce("own", F.lit(0.0)) + ROUNDING * F.col("weight")).alias("shared"))
    bounds = bounds.where(F.col("shared") >= similarity * F.col("weight"))
    members = stored(members.join(met, "key").join(bounds, "key").select("band", "key", "place", "weight", "shared", "brief", "odd"), folder, "members")
    reachable = F.least("shared", "first_shared") * (1 + similarity) >= similarity * (F.col("weight") + F.col("first_weight"))
    # Weights that two texts don't share add up to at most this part of all their weights.
    apart = (1 - similarity) / (1 + similarity) + ROUNDING
    reachable &= weights.least() * _unshared("odd", "first_odd") <= apart * (F.col("weight") + F.col("first_weight"))
    alike = _differing_draws("brief", "first_brief") <= (1 - LEAST_ESTIMATE) * BANDS * ROWS

    waiting, left = members.withColumn("label", F.col("key")), members.count()
    labels, number, width = sketches.select("key", F.col("key").alias("label")), 0, 1
    while True:
        ranked = waiting.withColumn("rank", F.row_number().over(Window.partitionBy("band").orderBy("place"))).where(F.col("rank") <= width)
        leading = ranked.select(
            "band",
            F.col("key").alias("leader"),
            F.col("place").alias("first"),
            *[F.col(name).alias(f"first_{name}") for name in ("label", "weight", "shared", "brief", "odd")],
        )
        leading = stored(leading, folder, f"leaders_{number}", left)
        pairs = waiting.join(leading, "band").where("first < place and label != first_label").where(reachable & alike)
        pairs = pairs.groupBy("leader", "key").agg(F.first("first_label").alias("first_label"), F.first("label").alias("label"))
        near = pairs.join(sets.select("key", "draws"), "key").join(other.drop("other_set"), "leader")
        near = near.where(F.arrow_udf(_equal_draws, "double")("draws", "other_draws") >= LEAST_ESTIMATE).drop("draws", "other_draws")
        compared = near.join(sets.select("key", "set"), "key").join(other.drop("other_draws"), "leader")
        verified = compared.where(F.arrow_udf(_similarity, "double")("set", "other_set") >= similarity)
        verified = stored(verified.select(F.col("first_label").alias("leader"), F.col("label").alias("key")), folder, f"links_{number}")
        waiting = waiting.join(leading.select("band", F.col("leader").alias("key")), ["band", "key"], "left_anti")
        if links := verified.count():
            # Only classes are joined here, so that later rounds handle few links.
            merged = connected(verified, f"{folder}/classes_{number}", links)
            labels, waiting = _relabelled(labels, merged), _relabelled(waiting, merged)
        waiting = stored(waiting, folder, f"labelled_{number}", left)
        sizes = waiting.groupBy("band", "label").agg(F.count("*").alias("n"))
        several = sizes.groupBy("band").agg(F.count("*").alias("classes")).where("classes > 1").select("band")
        waiting = waiting.join(sizes.join(several, "band"), ["band", "label"]).withColumn("place", F.struct("n", "key"))
        waiting = stored(waiting.select(*members.columns, "label"), folder, f"waiting_{number}", left)
        number, width, left = number + 1, width * 16, waiting.count()
        if not left:
            return stored(labels, folder, "labels", sketches.count())


def _relabelled(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with the labels that ``merged`` gives to their present ones."""
    rows = rows.join(merged.select(F.col("key").alias("label"), F.col("label").alias("new")), "label", "left")
    return rows.withColumn("label", F.coalesce("new", "label")).drop("new")


def connected(links: DataFrame, folder: str, n_links: int | None = None) -> DataFrame:
    """The smallest key (``label``) that each linked key is connected to, by
    repeatedly taking over the smallest label around.  ``n_links`` is the number
    of ``links``, where it is known."""
    both = links.select(F.col("leader").alias("a"), F.col("key").alias("b"))
    both = stored(both.union(both.select("b", "a")).distinct(), folder, "edges", n_links and 2 * n_links)
    rows = both.count()
    labels, number = stored(both.groupBy(F.col("a").alias("key")).agg(F.least(F.col("a"), F.min("b")).alias("label")), folder, "labels_0", rows), 0
    while True:
        around = both.join(labels.select(F.col("key").alias("b"), "label"), "b").groupBy(F.col("a").alias("key")).agg(F.min("label").alias("near"))
        jumped = labels.select(F.col("key").alias("label"), F.col("label").alias("far"))
        better = labels.join(around, "key").join(jumped, "label", "left").select("key", F.least("label", "near", "far").alias("new"), "label")
        number += 1
        better = stored(better, folder, f"labels_{number}", rows)
        labels = better.select("key", F.col("new").alias("label"))
        if better.where("new != label").isEmpty():
            return labels


def _classified(docs: DataFrame, text: str, doc_id: str, similarity: float) -> DataFrame:
    """All rows and columns of ``docs``, with ``_class_id``, ``_class_size`` and
    ``_first_copies``."""
    folder = run_folder(docs.sparkSession, "near-duplicates")
    keyed = docs.withColumn("_class_key", F.unhex(F.md5(text_or_empty(text))))
    texts = keyed.select(F.col("_class_key").alias("key"), text_or_empty(text).alias("text"))
    weights = _weights(distinct_texts(texts, folder), folder)
    sketches = stored(_sketches(texts, weights).dropDuplicates(["key"]), folder, "draws")
    labels = _classes(texts, sketches, weights, folder, similarity).withColumnRenamed("label", "class")

    own = F.struct(F.col(doc_id).isNull().alias("none"), F.col(doc_id).alias("id"), F.col("_class_key").alias("key"))
    rows = keyed.select(F.col("_class_key").alias("key"), own.alias("own")).join(labels, "key")
    rows = rows.groupBy("class", "own").agg(F.count("*").alias("n"))
    classes = rows.groupBy("class").agg(F.min(F.struct("own", "n")).alias("first"), F.sum("n").alias("size"))
    found = labels.join(classes, "class").select(F.col("key").alias("_class_key"), F.struct("first.own", "first.n", "size").alias("_class"))
    result = keyed.join(stored(found, folder, "classes", labels.count()), "_class_key", "left")
    alone = F.col("_class").isNull()
    return result.withColumns(
        {
            "_class_id": F.when(alone, F.col(doc_id)).otherwise(F.col("_class.own.id")),
            "_class_size": F.when(alone, 1).otherwise(F.col("_class.size")),
            "_first_copies": F.when(alone, 1).when(F.col("_class.own") == own, F.col("_class.n")).otherwise(0),
        }
    ).drop("_class_key", "_class")


def near_duplicate_classes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """Add ``class_id``, the smallest id of the row's near-duplicates (its own
    if it has none), ``class_size`` and ``first_copies`` to every row.

    ``first_copies`` is above 0 for the row to keep of each class, the one with
    the smallest id, nulls last, and 0 for others.  It is above 1 if that row is
    repeated with id and text.  Equal texts
    are always one class.  Null texts and texts without words are no duplicates:
    each is its own class.  Input columns named like a result are replaced; other
    names that clash with helpers start with ``_class`` or ``_first``.
    """
    names = {"_class_id": "class_id", "_class_size": "class_size", "_first_copies": "first_copies"}
    return _classified(docs.drop(*names.values()), text, doc_id, similarity).withColumnsRenamed(names)


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """Keep one row of each class of near-duplicates, with all its own columns
    as they are."""
    columns = docs.columns
    found = stored(_classified(docs, text, doc_id, similarity).where("_first_copies > 0"), run_folder(docs.sparkSession, "near-duplicates"), "first")
    once, repeated = found.where("_first_copies = 1"), found.where("_first_copies > 1")
    return once.union(repeated.dropDuplicates([doc_id, text])).select(columns)
