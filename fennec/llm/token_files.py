"""Token ids of a corpus in succinct files that can be searched unopened.

The ids of many documents, in ascending order of document id, form one shard.
A shard is stored as a wavelet matrix: one bit-plane for each bit of the ids,
highest first, where after each plane the ids with a 0 move before those with a
1 and keep their order.  With a count of ones every few hundred bits, this
answers which token stands at a position, how often a token occurs in a range
and where its k-th occurrence is, in a handful of steps and from the same bytes
that store the ids.
"""

import functools
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fennec.llm.common import text_or_empty
from fennec.llm.token_counts import BYTE_LETTERS

SHARD_TOKENS = 2_000_000
TASK_BYTES, LEAST_TASK_BYTES = 256_000_000, 2_000_000  # text that one task encodes, less where cores would be idle
MEMO_WORDS, MEMO_PIECES = 400_000, 200_000  # remembered by each worker, and as many older ones
BLOCK_BITS = 512


def _latin_pieces() -> re.Pattern:
    """The tokenizer's cutting rule for lower-case Latin text.  Below U+0250
    every character is in normal form already."""
    chars = [chr(c) for c in range(0x250)]
    letters, numbers = (re.escape("".join(c for c in chars if unicodedata.category(c)[0] == kind)) for kind in "LN")
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^\t-\r \x85\xa0{letters}{numbers}]+")


class Memo(dict):
    """Remembers what ``new`` gives for a key.  A full memo starts afresh but
    takes over what is asked for again, so that frequent keys stay."""

    older: dict = {}

    def __missing__(self, key: str) -> bytes:
        ids = self.older.get(key)
        if ids is None:
            ids = self.new(key)
        self[key] = ids
        return ids

    def limit(self, size: int) -> None:
        if len(self) > size:
            self.older = dict(self)
            self.clear()


class Pieces(Memo):
    """The ids of pieces of words, each encoded by the tokenizer's own model
    when it is first asked for."""

    def __init__(self, tokenizer):
        self.model = tokenizer.model
        self.id_bytes = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def new(self, piece: str) -> bytes:
        return b"".join([self.id_bytes[t.id] for t in self.model.tokenize(piece)])


class Words(Memo):
    """The ids of words, each cut into pieces when it is first asked for."""

    def __init__(self, tokenizer, pieces: Pieces):
        self.tokenizer, self.pieces, self.latin = tokenizer, pieces, _latin_pieces()

    def new(self, word: str) -> bytes:
        if word.isascii():
            pieces = self.latin.findall(word.lower())
            if not word.isprintable():
                pieces = [p.translate(BYTE_LETTERS) for p in pieces]
        elif max(word) < "\u0250" and "\u0130" not in word:  # whose lower case is two characters
            pieces = [p.encode().decode("latin-1").translate(BYTE_LETTERS) for p in self.latin.findall(word.lower())]
        else:
            pieces = [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word))]
        return b"".join([self.pieces[p] for p in pieces])


class WordEncoder:
    """Token ids of texts under a tokenizer that never joins words across
    blanks.  Each distinct word is cut into pieces once, and each distinct piece
    is encoded once, as long as they are remembered."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = Pieces(self.tokenizer)
        self.words = Words(self.tokenizer, self.pieces)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.special):
            return b"".join([self.pieces.id_bytes[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])
        self.words.limit(MEMO_WORDS)
        self.pieces.limit(MEMO_PIECES)
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@functools.cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class WaveletMatrix:
    """Bit-planes over unsigned integers with rank and select."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self.planes = size, planes
        ones = [np.bitwise_count(p).reshape(-1, BLOCK_BITS // 8).sum(1, dtype=np.int64) for p in planes]
        self.before = [np.concatenate([[0], np.cumsum(x)]) for x in ones]  # ones before each block
        self.zeros = [size - int(b[-1]) for b in self.before]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> "WaveletMatrix":
        planes, padded = [], -(-len(ids) // BLOCK_BITS) * BLOCK_BITS
        for bit in reversed(range(bits)):
            ones = (ids >> bit & 1).astype(bool)
            plane = np.zeros(padded // 8, np.uint8)
            plane[: -(-len(ids) // 8)] = np.packbits(ones)
            planes.append(plane)
            ids = np.concatenate([ids.take(np.flatnonzero(~ones)), ids.take(np.flatnonzero(ones))])
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        return b"".join(p.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, data: bytes, size: int, bits: int) -> "WaveletMatrix":
        return cls(size, list(np.frombuffer(data, np.uint8).reshape(bits, -1)))

    def _rank(self, level: int, at: int) -> int:
        """Ones among the first ``at`` bits of a plane."""
        block, plane = at // BLOCK_BITS, self.planes[level]
        rest = plane[block * BLOCK_BITS // 8 : at // 8]
        partial = int(plane[at // 8] >> (8 - at % 8)).bit_count() if at % 8 else 0
        return int(self.before[level][block]) + int(np.bitwise_count(rest).sum()) + partial

    def access(self, at: int) -> int:
        """The token at a position."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at // 8]) >> (7 - at % 8) & 1
            ones = self._rank(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            a, b = self._rank(level, start), self._rank(level, stop)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, stop = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, stop = start - a, stop - b
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often a token occurs in a range of positions."""
        first, last = self._range(token, start, self.size if stop is None else stop)
        return last - first

    def select(self, token: int, k: int) -> int:
        """Position of the k-th occurrence of a token, counted from 0."""
        first, last = self._range(token, 0, self.size)
        if not 0 <= k < last - first:
            raise IndexError(f"token {token} has no occurrence {k}")
        low, high = 0, self.size  # the shortest prefix with k + 1 occurrences
        while low < high:
            middle = (low + high) // 2
            if self.count(token, 0, middle) > k:
                high = middle
            else:
                low = middle + 1
        return low - 1

    def decode(self) -> np.ndarray:
        """All tokens in order: the planes are undone from the last to the first."""
        ids = np.zeros(self.size, np.uint32)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.size).astype(bool)
            ids[self.zeros[level] :] |= np.uint32(1 << (len(self.planes) - 1 - level))
            before = np.empty_like(ids)
            before[np.flatnonzero(~ones)], before[np.flatnonzero(ones)] = ids[: self.zeros[level]], ids[self.zeros[level] :]
            ids = before
        return ids


SHARD = "part int, shard int, bits int, n_tokens long, planes binary, documents array<struct<doc_id: long, n_tokens: long>>"
SHARD_ARROW = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("bits", pa.int32()), ("n_tokens", pa.int64()), ("planes", pa.binary()),
     ("documents", pa.list_(pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64())])))]
)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the shards to ``path``.

    The tokenizer defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR`` and
    must treat blanks as word borders.  A null or empty text has only the end
    id.  Documents without an id come first; equal ids are ordered by their
    texts' hashes.  Other columns are not read.  The files are Parquet with one row a
    shard, so that any storage that Spark can write to will do.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    bits = max(end_id, _encoder(tokenizer_path).tokenizer.get_vocab_size() - 1).bit_length()
    end = np.array([end_id], "<u4").tobytes()
    narrow = np.dtype("<u2" if bits <= 16 else "<u4")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_path), TaskContext.get().partitionId()
        shard, ids, members, size = 0, [], [], 0

        def packed() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(ids), bits)
            return pa.RecordBatch.from_pylist([{"part": part, "shard": shard, "bits": bits, "n_tokens": size, "planes": matrix.to_bytes(), "documents": members}], SHARD_ARROW)

        for batch in batches:
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids.append(np.frombuffer(encoder.encode(text.as_py()) + end, "<u4").astype(narrow))
                members.append({"doc_id": key, "n_tokens": len(ids[-1])})
                size += len(ids[-1])
                if size >= SHARD_TOKENS:
                    yield packed()
                    shard, ids, members, size = shard + 1, [], [], 0
        if members:
            yield packed()

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    tasks = 1 + max(size // TASK_BYTES, min(size // LEAST_TASK_BYTES, 4 * docs.sparkSession.sparkContext.defaultParallelism))
    tie = F.xxhash64("text")
    ordered = texts.repartitionByRange(int(tasks), "doc_id", tie).sortWithinPartitions("doc_id", tie, "text")
    ordered.mapInArrow(shards, SHARD).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    files = spark.read.schema(SHARD).parquet(path)
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i] for name in batch.schema.names}
                size, bits = row["n_tokens"].as_py(), row["bits"].as_py()
                ids = WaveletMatrix.from_bytes(row["planes"].as_buffer(), size, bits).decode()
                members, at = row["documents"].as_py(), 0
                first, out = row["start"].as_py(), {"doc_id": [], "start": [], "n_tokens": [], "ids": []}
                for member in members:
                    n = member["n_tokens"]
                    for name, value in zip(out, (member["doc_id"], first + at, n, ids[at : at + n].astype("<u4").tobytes()), strict=True):
                        out[name].append(value)
                    at += n
                yield pa.RecordBatch.from_pydict(out, pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]))

    # One small row for each shard of megabytes, so the shards need not move.
    return files.join(F.broadcast(starts), ["part", "shard"]).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
