"""Token counts of whole texts by a compiled finite-state tokenizer.

A byte-level BPE tokenizer first cuts a text into pieces (a word with its
leading blank, a number, a run of symbols, ...) and then encodes each piece by
itself.  ``compile_counter`` turns the cutting rule into a deterministic
transducer whose transitions say where pieces start.  Its transition functions
form a finite monoid, so the effect of any stretch of text is one small
number, and two neighbouring stretches combine by one table lookup.  A batch
of texts is therefore cut into short chunks that are all read at the same
time: every chunk is reduced to its state map, a parallel prefix scan composes
the maps into the state in which each chunk starts, and a second reading emits
the pieces.  Each piece then adds the number of tokens that the tokenizer's own
model emits for it, which is looked up once per distinct piece and remembered.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennec.llm.common import text_or_empty

CHUNK = 256  # characters that one chunk's state map covers
SLICE_CHARS = 4_000_000  # characters held as arrays at once
MEMO_BITS = 20  # remembered pieces per worker: 2**MEMO_BITS
END = 0x110000  # stands between texts; no character has this number

LETTER, NUMBER, OTHER, SPACE, BLANK, QUOTE, S_T_M_D, R_V, E, L, STOP = range(11)
N_SYMBOLS = 11
(START, IN_LETTERS, IN_NUMBERS, IN_OTHERS, ONE_SPACE, ONE_BLANK, MORE_SPACE, MORE_BLANK,
 AFTER_QUOTE, AFTER_QUOTE_RV, AFTER_QUOTE_L, CONTRACTED) = range(12)
N_STATES = 12
STARTS_HERE, STARTS_BEFORE = 1, 2


def transition(state: int, symbol: int) -> tuple[int, int]:
    """Next state and output of the cutting rule
    ``'s|'t|'re|'ve|'m|'ll|'d| ?letters| ?numbers| ?others|blanks(?!nonblank)|blanks``.

    The output says whether a piece starts at this character, at the one
    before it, both or neither; the second is needed where the rule looks ahead.
    """
    if state == AFTER_QUOTE and symbol in (S_T_M_D, R_V, L):
        return {S_T_M_D: CONTRACTED, R_V: AFTER_QUOTE_RV, L: AFTER_QUOTE_L}[symbol], 0
    if (state, symbol) in ((AFTER_QUOTE_RV, E), (AFTER_QUOTE_L, L)):
        return CONTRACTED, 0
    before = 0
    if state in (AFTER_QUOTE_RV, AFTER_QUOTE_L):  # no contraction after all
        state, before = IN_LETTERS, STARTS_BEFORE
    elif state == AFTER_QUOTE:
        state = IN_OTHERS
    if symbol == STOP:
        return START, STARTS_HERE | before
    if symbol in (SPACE, BLANK):
        if state in (ONE_SPACE, ONE_BLANK, MORE_SPACE, MORE_BLANK):
            return (MORE_SPACE if symbol == SPACE else MORE_BLANK), before
        return (ONE_SPACE if symbol == SPACE else ONE_BLANK), STARTS_HERE | before
    into = {NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, QUOTE: IN_OTHERS}.get(symbol, IN_LETTERS)
    if state in (MORE_SPACE, MORE_BLANK):  # the last blank of a run leaves it
        before = STARTS_BEFORE
    if state in (ONE_SPACE, MORE_SPACE) or state == into:
        return into, before
    return (AFTER_QUOTE if symbol == QUOTE else into), STARTS_HERE | before


@dataclass
class TokenCounter:
    """The compiled tables; small, and sent to the executors as they are."""

    tokenizer_path: str
    symbol_of: np.ndarray  # by code point
    next_state: np.ndarray  # by state * N_SYMBOLS + symbol
    output: np.ndarray
    after_symbol: np.ndarray  # by map * N_SYMBOLS + symbol: the longer map
    after_map: np.ndarray  # [first map, second map]: their composition
    from_start: np.ndarray  # by map: the state it leads to from START
    special: list[str]
    _memo: dict = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"_memo": {}}

    def piece_starts(self, codes: np.ndarray) -> np.ndarray:
        """Positions at which pieces start in ``codes``, texts each ended by END."""
        n = len(codes)
        rows = -(-n // CHUNK)
        symbols = np.full(rows * CHUNK, STOP, np.int16)
        symbols[:n] = self.symbol_of[codes]
        columns = np.ascontiguousarray(symbols.reshape(rows, CHUNK).T)
        maps = np.zeros(rows, np.int32)  # map 0 is the identity
        for column in columns:
            maps = self.after_symbol[maps * N_SYMBOLS + column]
        step = 1
        while step < rows:  # inclusive scan: each round doubles the reach
            maps[step:] = self.after_map[maps[:-step], maps[step:]]
            step *= 2
        state = np.full(rows, START, np.int32)
        state[1:] = self.from_start[maps[:-1]]
        out = np.empty((CHUNK, rows), np.uint8)
        for column, emitted in zip(columns, out, strict=True):
            at = state * N_SYMBOLS + column
            emitted[:] = self.output[at]
            state = self.next_state[at]
        out = out.T.reshape(-1)[:n]
        starts = (out & STARTS_HERE).astype(bool)
        starts[:-1] |= (out[1:] & STARTS_BEFORE).astype(bool)
        return np.flatnonzero(starts)

    def _setup(self) -> dict:
        if not self._memo:
            from tokenizers import Tokenizer

            powers = np.full(SLICE_CHARS + 1, 0x9E3779B97F4A7C15, np.uint64)
            powers[0] = 1
            inverse = np.full(SLICE_CHARS + 1, pow(0x9E3779B97F4A7C15, -1, 2**64), np.uint64)
            inverse[0] = 1
            self._memo = {
                "model": Tokenizer.from_file(self.tokenizer_path).model,
                "powers": np.multiply.accumulate(powers),
                "inverse": np.multiply.accumulate(inverse),
                "keys": np.zeros(1 << MEMO_BITS, np.uint64),
                "counts": np.zeros(1 << MEMO_BITS, np.int64),
            }
        return self._memo

    def _tokens_of(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Tokens of each piece; the END pieces have none."""
        memo = self._setup()
        if len(codes) > SLICE_CHARS:  # one very long text
            size = len(codes) + 1
            powers = np.full(size, 0x9E3779B97F4A7C15, np.uint64)
            inverse = np.full(size, pow(0x9E3779B97F4A7C15, -1, 2**64), np.uint64)
            powers[0] = inverse[0] = 1
            powers, inverse = np.multiply.accumulate(powers), np.multiply.accumulate(inverse)
        else:
            powers, inverse = memo["powers"], memo["inverse"]
        mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        mixed *= powers[: len(codes)]
        total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(mixed, out=total[1:])
        ends = np.append(starts[1:], len(codes))
        keys = (total[ends] - total[starts]) * inverse[starts]
        keys ^= keys >> np.uint64(29)
        keys *= np.uint64(0xBF58476D1CE4E5B9)
        keys |= np.uint64(1)  # 0 marks a free slot
        slots = (keys >> np.uint64(64 - MEMO_BITS)).astype(np.int64)
        counts = memo["counts"][slots]
        counts[codes[starts] == END] = 0
        missing = np.flatnonzero((memo["keys"][slots] != keys) & (codes[starts] != END))
        if len(missing):
            new, first, which = np.unique(keys[missing], return_index=True, return_inverse=True)
            found = np.empty(len(new), np.int64)
            tokenize = memo["model"].tokenize
            for i, at in enumerate(missing[first]):
                piece = codes[starts[at] : ends[at]].tobytes().decode("utf-32-le", "surrogatepass")
                found[i] = len(tokenize(piece.encode("utf-8", "replace").decode("latin-1").translate(BYTE_LETTERS)))
            counts[missing] = found[which]
            memo["keys"][slots[missing]] = keys[missing]
            memo["counts"][slots[missing]] = counts[missing]
        return counts

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        parts, owner, extra = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if any(s in text for s in self.special):
                pieces = self._around_special(text)
                extra[i] = len(pieces) - 1
            else:
                pieces = [text]
            parts += pieces
            owner += [i] * len(pieces)
        result, at = extra, 0
        while at < len(parts):
            upto, size = at, 0
            while upto < len(parts) and (upto == at or size + len(parts[upto]) + 1 <= SLICE_CHARS):
                size += len(parts[upto]) + 1
                upto += 1
            end = np.array([END], "<u4").tobytes()
            codes = np.frombuffer(b"".join(x for p in parts[at:upto] for x in (p.encode("utf-32-le", "surrogatepass"), end)), "<u4")
            starts = self.piece_starts(codes)
            counts = np.concatenate([[0], np.cumsum(self._tokens_of(codes, starts))])
            ended = np.flatnonzero(codes[starts] == END)
            np.add.at(result, owner[at:upto], np.diff(counts[ended], prepend=0))
            at = upto
        return result

    def _around_special(self, text: str) -> list[str]:
        """The parts of a text between special tokens, each of which counts one."""
        parts = [text]
        for special in self.special:
            parts = [x for part in parts for x in part.split(special)]
        return parts


def _byte_letters() -> dict[int, str]:
    """The letters by which byte-level vocabularies write the 256 bytes:
    visible Latin-1 characters stand for themselves, the others follow from 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in plain else next(others)) for b in range(256)}


BYTE_LETTERS = _byte_letters()


def _symbols(tokenizer) -> np.ndarray:
    """The symbol of every code point, found by asking the tokenizer itself, so
    that its own version of Unicode decides what a letter is."""
    split = tokenizer.pre_tokenizer.pre_tokenize_str

    def kind(char: str) -> int:
        joined = [symbol for symbol, probe in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")) if len(split(probe + char)) == 1]
        return joined[0] if joined else BLANK

    table = np.full(END + 1, OTHER, np.uint8)
    for code in range(128):
        table[code] = kind(chr(code))
    rest = "".join(map(chr, [*range(128, 0xD800), *range(0xE000, END)]))
    for _, (start, stop) in split(rest):  # a piece holds characters of one kind
        first, last = ord(rest[start]), ord(rest[stop - 1])
        table[first : last + 1] = kind(rest[start])
    for symbol, chars in ((SPACE, " "), (QUOTE, "'"), (S_T_M_D, "stmd"), (R_V, "rv"), (E, "e"), (L, "l")):
        table[[ord(c) for c in chars]] = symbol
    table[END] = STOP
    return table


def compile_counter(tokenizer_path: str) -> TokenCounter:
    """Compile the byte-level BPE tokenizer of a ``.json`` file."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    steps = [[transition(state, symbol) for symbol in range(N_SYMBOLS)] for state in range(N_STATES)]
    letters = [tuple(steps[state][symbol][0] for state in range(N_STATES)) for symbol in range(N_SYMBOLS)]
    known = {tuple(range(N_STATES)): 0}
    maps = list(known)
    for done in maps:  # grows while new maps appear
        for letter in letters:
            longer = tuple(letter[state] for state in done)
            if longer not in known:
                known[longer] = len(maps)
                maps.append(longer)
    return TokenCounter(
        tokenizer_path=tokenizer_path,
        symbol_of=_symbols(tokenizer),
        next_state=np.array([[n for n, _ in row] for row in steps], np.int32).ravel(),
        output=np.array([[o for _, o in row] for row in steps], np.uint8).ravel(),
        after_symbol=np.array([[known[tuple(letter[s] for s in m)] for letter in letters] for m in maps], np.int32).ravel(),
        after_map=np.array([[known[tuple(b[s] for s in a)] for b in maps] for a in maps], np.int32),
        from_start=np.array([m[START] for m in maps], np.int32),
        special=[t.content for t in tokenizer.get_added_tokens_decoder().values()],
    )


def token_count(text: str | Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text column (0 for null), without added ones."""
    counter = compile_counter(tokenizer_path)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(counter.count(batch.to_pylist()), pa.int64())

    return count(text_or_empty(text))


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None, text: str = "text", limit: int = 512) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens) to every row.

    The tokenizer defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.  A
    null or empty text has 0 bytes and 0 tokens; repeated rows and rows with
    null ids are counted like any other; input columns with the names of the
    results are replaced; an empty table gives an empty table.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = docs.withColumns({"n_bytes": F.octet_length(text_or_empty(text)).cast("long"), "n_tokens": token_count(text, path)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
