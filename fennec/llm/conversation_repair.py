"""Repair of the order of roles in conversations, at the least cost.

A sound conversation has at most one system turn, then user and assistant turns
in alternation, and ends with an assistant.  Turns can be kept, given another
role, deleted or inserted.  What a turn may cost depends only on its role and
fault, its symbol.  Each symbol has a min-plus matrix that takes the least cost
of the turns after it to that of the turns from it on, for each state that the
conversation can be in.  Runs of equal symbols are passed by powers of two of
their matrix, which are kept once made.  With the costs known, the edits are
unrolled from the front; of equally cheap ones the first by letter is taken.

Turns are sorted over all tasks, and a conversation that spans several is
handled in blocks: a block has one matrix, as a turn has, and only these are
brought together.  A conversation of any length thus needs no task of its own.
"""

import functools
import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennec.llm.common import run_folder, stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1  # costs; the last one adds to a truncated turn that stays
OPEN, SYSTEM, USER, ASSISTANT = range(4)  # states: by the last turn, OPEN before the first one
STATES = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # what an inserted or changed turn leads to
AFTER_ROLE = {"s": {OPEN: SYSTEM}, "u": {OPEN: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLE = {USER: "user", ASSISTANT: "assistant"}
DROPPED = "x"  # the symbol of a turn that must go; others are a role's initial, upper case if truncated
NEVER = 1 << 60
AT_END = (0, 2 * INSERT, INSERT, 0)  # least cost from each state when no turn is left

Costs = tuple[int, ...]
Matrix = tuple[Costs, ...]

BLANK = r"^[\x20\x09-\x0D]*\z"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"


@functools.cache
def choices(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """(letter, cost, next state) of what can be done with a turn."""
    found = [("D", DELETE, state)]
    if symbol != DROPPED:
        extra = TRUNCATED if symbol.isupper() else 0
        kept = AFTER_ROLE.get(symbol.lower(), {}).get(state)
        found += [("K", KEEP + extra, kept)] if kept is not None else []
        found += [("R", REROLE + extra, NEXT[state])]
    return found


def product(first: Matrix, then: Matrix) -> Matrix:
    return tuple(tuple(min(a + row[q] for a, row in zip(costs, then, strict=True)) for q in STATES) for costs in first)


def before(matrix: Matrix, costs: Costs) -> Costs:
    return tuple(min(a + b for a, b in zip(row, costs, strict=True)) for row in matrix)


@functools.cache
def power(symbol: str, k: int) -> Matrix:
    """The matrix of 2**k equal turns, insertions before each of them included."""
    if k:
        return product(power(symbol, k - 1), power(symbol, k - 1))
    rows = []
    for start in STATES:
        costs, state, paid = [NEVER] * 4, start, 0
        for _ in range(3):  # more insertions lead nowhere new
            for _, cost, after in choices(symbol, state):
                costs[after] = min(costs[after], paid + cost)
            state, paid = NEXT[state], paid + INSERT
        rows.append(tuple(costs))
    return tuple(rows)


def advance(symbol: str, n: int, costs: Costs) -> Costs:
    """Least costs from each state before ``n`` equal turns, from those after them."""
    for k in range(n.bit_length()):
        if n >> k & 1:
            costs = before(power(symbol, k), costs)
    return costs


def runs(symbols: str) -> list[tuple[str, int]]:
    return [(symbol, len(list(turns))) for symbol, turns in groupby(symbols)]


@functools.lru_cache(1 << 12)
def block_matrix(symbols: str) -> Matrix:
    """The matrix of a whole block of turns."""
    columns = []
    for end in STATES:
        costs = tuple(0 if s == end else NEVER for s in STATES)
        for symbol, n in reversed(runs(symbols)):
            costs = advance(symbol, n, costs)
        columns.append(costs)
    return tuple(zip(*columns, strict=True))


def _unroll(symbol: str, n: int, state: int, costs: Costs, edits: list[list[str]]) -> int:
    """Append the edits of ``n`` equal turns; returns the state after them."""
    if n > 1:
        half = n // 2
        state = _unroll(symbol, n - half, state, advance(symbol, half, costs), edits)
        return _unroll(symbol, half, state, costs, edits)
    here = before(power(symbol, 0), costs)
    steps = []
    while True:
        options = [(letter, cost + costs[after], after) for letter, cost, after in choices(symbol, state)]
        options.append(("I", INSERT + here[NEXT[state]], NEXT[state]))
        letter, _, after = min(o for o in options if o[1] == here[state])
        steps.append(letter + (ROLE[after] if letter in "IR" else ""))
        state = after
        if letter != "I":
            edits.append(steps)
            return state


def block_edits(symbols: str, state: int, costs: Costs) -> tuple[int, list[list[str]]]:
    """The state after a block, and the edits of each of its turns: insertions
    before it, then its own.  New roles follow the letter."""
    later = []
    for symbol, n in reversed(runs(symbols)):
        later.append(costs)
        costs = advance(symbol, n, costs)
    edits: list[list[str]] = []
    for (symbol, n), after in zip(runs(symbols), reversed(later), strict=True):
        state = _unroll(symbol, n, state, after, edits)
    return state, edits


_usual_edits = functools.lru_cache(1 << 14)(block_edits)


def _by_row(result: str, function: Callable) -> Callable[..., Column]:
    """A column function that calls ``function`` on each row's values."""

    @F.arrow_udf(result)
    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array([function(*row) for row in zip(*(c.to_pylist() for c in columns), strict=True)], RESULTS[result])

    return apply


EDITS = "array<struct<state:int,edits:array<array<string>>>>"
RESULTS = {
    "array<long>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()),
    "array<array<long>>": pa.list_(pa.list_(pa.int64())),
    EDITS: pa.list_(pa.struct([("state", pa.int32()), ("edits", pa.list_(pa.list_(pa.string())))])),
}


def _matrix(symbols: str) -> list[int]:
    return [cost for row in block_matrix(symbols) for cost in row]


def _costs_after(matrices: list[list[int]]) -> list[Costs]:
    """Least costs after each block of a conversation."""
    costs = [AT_END]
    for matrix in reversed(matrices[1:]):
        costs.append(before([matrix[i : i + 4] for i in range(0, 16, 4)], costs[-1]))
    return costs[::-1]


def _edits_by_state(symbols: str, costs: list[int] | None) -> list[dict]:
    """The edits of a block for each state before it; a conversation that is one
    block (without ``costs``) starts in the first."""
    if costs is None:
        found = [(_usual_edits if len(symbols) < 50 else block_edits)(symbols, OPEN, AT_END)]
    else:
        found = [block_edits(symbols, state, tuple(costs)) for state in STATES]
    return [{"state": state, "edits": edits} for state, edits in found]


def _states_before(after: list[list[int]]) -> list[int]:
    """The state before each block, from the state after it by that before it."""
    states = [OPEN]
    for block in after[:-1]:
        states.append(block[states[-1]])
    return states


def _marked(turns: DataFrame, folder: str) -> DataFrame:
    """Distinct turns with their ``copies``, ``fault`` and ``symbol``."""
    counted = stored(turns.groupBy("conv", "turn", "role", "text").agg(F.count("*").alias("copies")), folder, "counted")
    same = ["conv", "role", F.md5("text").alias("digest")]
    again = counted.groupBy(*same).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = counted.withColumn("digest", F.md5("text")).join(stored(again, folder, "again"), ["conv", "role", "digest"], "left")
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(F.col("text").rlike(BLANK), "blank")
        .when(F.col("first").isNotNull() & (F.col("first") != F.struct("turn")), "duplicate")
        .when(~F.col("text").rlike(FINISHED), "truncated")
    )
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), DROPPED).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    return marked.withColumn("fault", fault).withColumn("symbol", symbol).select(*counted.columns, "fault", "symbol")


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct turn of a conversation: ``conv`` (a struct of
    its id), ``turn``, ``role``, ``text``, ``copies``, ``fault`` (blank,
    duplicate, truncated or null), ``place`` (ascending within a conversation),
    ``edits`` and ``ending``.

    ``edits`` lists what happens at the turn: ``I`` and a role for each turn
    inserted before it, then ``K`` (keep), ``D`` (delete) or ``R`` and the new
    role.  Further copies of a row are duplicates and deleted.  ``ending`` lists
    insertions after the last turn.  Turns are ordered by number, nulls first,
    and equal numbers by role and text.  A null text is blank, a null or empty
    role fits no place, and null ids are one conversation.  Other columns are
    left out, and no rows give none.
    """
    folder = run_folder(turns.sparkSession, "conversations")
    unknown = F.coalesce(F.nullif(F.col(role).cast("string"), F.lit("")), F.lit(" "))
    rows = turns.select(F.struct(F.col(conv_id).alias("id")).alias("conv"), F.col(turn).alias("turn"), unknown.alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    order = ["conv", "turn", "role", "text"]
    placed = _marked(rows, folder).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = stored(placed, folder, "placed")

    # The upper bits of a place are the number of the task that sorted it.
    turn_of = F.array_sort(F.collect_list(F.struct("place", "symbol")))
    blocks = placed.groupBy("conv", F.shiftright("place", 33).alias("block")).agg(turn_of.alias("turns"))
    blocks = blocks.select("conv", "block", F.col("turns.place").alias("places"), F.array_join("turns.symbol", "").alias("symbols"))
    blocks = stored(blocks, folder, "blocks")
    several = blocks.groupBy("conv").agg(F.count("*").alias("n")).where("n > 1").select("conv")
    parts = blocks.join(several, "conv", "left_semi").select("conv", "block", _by_row("array<long>", _matrix)("symbols").alias("matrix"))

    def in_order(rows: DataFrame, column: str, result: str, function: Callable, name: str) -> DataFrame:
        """Give the blocks of each conversation, in order, to ``function``."""
        listed = rows.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("block", column))).alias("all"))
        listed = listed.select("conv", F.col("all.block").alias("block"), _by_row(result, function)(F.col(f"all.{column}")).alias(name))
        return listed.select("conv", F.element_at("block", -1).alias("last"), F.inline(F.arrays_zip("block", name)))

    costs = stored(in_order(parts, "matrix", "array<array<long>>", _costs_after, "costs"), folder, "costs")
    edits = blocks.join(costs, ["conv", "block"], "left").withColumn("found", _by_row(EDITS, _edits_by_state)("symbols", "costs"))
    edits = stored(edits.select("conv", "block", "places", "found", F.col("costs").isNotNull().alias("part")), folder, "edits")
    states = edits.where("part").select("conv", "block", F.col("found.state").alias("after"))
    states = stored(in_order(states, "after", "array<int>", _states_before, "before"), folder, "states")
    chosen = edits.join(states, ["conv", "block"], "left").withColumn("found", F.get("found", F.coalesce("before", F.lit(0))))
    nothing = F.array().cast("array<string>")
    ending = F.when(F.col("block") < F.col("last"), nothing).when(F.col("found.state") == SYSTEM, F.array(F.lit("Iuser"), F.lit("Iassistant")))
    ending = ending.when(F.col("found.state") == USER, F.array(F.lit("Iassistant"))).otherwise(nothing)
    by_turn = chosen.select(ending.alias("ending"), F.element_at("places", -1).alias("last"), F.inline(F.arrays_zip("places", F.col("found.edits").alias("edits"))))
    by_turn = by_turn.select(F.col("places").alias("place"), "edits", F.when(F.col("places") == F.col("last"), F.col("ending")).otherwise(nothing).alias("ending"))
    return placed.drop("symbol").join(by_turn, "place")


def repaired_turns(edited: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, from ``repair_conversations``:
    the id, ``place`` and ``step`` (their order), ``role`` and ``text``."""
    steps = edited.select("conv.id", "place", F.posexplode(F.concat("edits", "ending")).alias("step", "edit"), "role", "text")
    new_role = F.nullif(F.substr("edit", F.lit(2)), F.lit(""))
    text = F.when(F.col("edit").startswith("I"), "").otherwise(F.col("text"))
    return steps.where("edit != 'D'").select("id", "place", "step", F.coalesce(new_role, "role").alias("role"), text.alias("text"))


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT_FIELDS = [*((name, pa.int64()) for name in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())]
REPORT = "conv {conv}, " + ", ".join(f"{name} long" for name in COUNTS) + ", audit string, repaired_sha256 string"
FAULTS = ("blank", "duplicate", "truncated")
SOUND = ("su", "ua", "au")
COSTS = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}


class _Report:
    """What is known of a conversation after some of its turns."""

    def __init__(self, conv: dict):
        self.conv, self.counts, self.cost, self.illegal = conv, dict.fromkeys(FAULTS, 0), 0, 0
        self.first = self.turn = None
        self.turns, self.initial, self.audit, self.digest, self.between = 0, None, [], hashlib.sha256(), ""

    def add(self, row: dict) -> None:
        copies, fault, initial = row["copies"] - 1, row["fault"], row["role"][:1]
        if row["turn"] is not None and row["turn"] != self.turn:
            self.first, self.turn, self.turns = row["turn"] if self.first is None else self.first, row["turn"], self.turns + 1
        if fault:
            self.counts[fault] += 1
        self.counts["blank" if fault == "blank" else "duplicate"] += copies
        self.illegal += copies + (self.initial is not None and self.initial + initial not in SOUND)
        self.initial = initial
        letters = "".join(edit[0] for edit in row["edits"]) + "D" * copies + "I" * len(row["ending"])
        self.cost += sum(COSTS[letter] * letters.count(letter) for letter in COSTS) + TRUNCATED * (fault == "truncated" and row["edits"][-1] != "D")
        for edit in row["edits"] + row["ending"]:
            if edit != "D":
                line = f"{edit[1:] or row['role']}:{row['text'] if edit[0] != 'I' else ''}"
                self.digest.update((self.between + line).encode())
                self.between = "\n"
        self.audit.append(letters)

    def result(self) -> dict:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        own = {"conv": self.conv, "gaps": gaps, **self.counts, "illegal": self.illegal, "cost": self.cost}
        return own | {"audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def conversation_report(edited: DataFrame) -> DataFrame:
    """One row for each conversation from ``repair_conversations``: its ``conv``,
    missing turn numbers (``gaps``), faults by kind, neighbours whose roles don't
    follow each other (``illegal``), the ``cost`` and letters (``audit``) of all
    edits, and the SHA-256 of the repaired ``role:text`` lines.

    The digest has to read a conversation in order, so one task does, but it
    holds only a batch of turns at a time.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, schema = None, None
        for batch in batches:
            schema, done = pa.schema([batch.schema.field("conv"), *map(pa.field, *zip(*REPORT_FIELDS, strict=True))]), []
            for row in batch.to_pylist():
                if current is None or row["conv"] != current.conv:
                    done += [current.result()] if current else []
                    current = _Report(row["conv"])
                current.add(row)
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([current.result()], schema)

    together = edited.repartition("conv").sortWithinPartitions("conv", "place")
    return together.mapInArrow(report, REPORT.format(conv=edited.schema["conv"].dataType.simpleString()))
