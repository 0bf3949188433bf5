"""Repairs against a plain search for the cheapest edits.  All turns are made up
for the tests, faulty ones included."""

import hashlib
import heapq
import random

from fennec.llm.conversation_repair import conversation_report, repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, extra string"
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def plain_repair(turns: list[tuple]) -> tuple[int, str, tuple[str, ...]]:
    """(cost, audit, lines): the cheapest edits in order of their letters."""
    turns = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, lines = heapq.heappop(queue)
        if i == len(turns) and state in ("", "a"):
            return cost, audit, lines
        if (i, state) in done:
            continue
        done.add((i, state))
        new = NEXT[state]
        heapq.heappush(queue, (cost + 2, audit + "I", i, new[0], (*lines, f"{new}:")))
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, state, lines))
            if text.strip() and (role, text) not in [t[1:] for t in turns[:i]]:
                extra = text.strip()[-1] not in ".!?"
                heapq.heappush(queue, (cost + 2 + extra, audit + "R", i + 1, new[0], (*lines, f"{new}:{text}")))
                if role[0] == new[0] or (role[0] == "s" and not lines):
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, role[0], (*lines, f"{role}:{text}")))


def check(spark, rows: list[tuple]) -> list:
    edited = repair_conversations(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).cache()
    report = conversation_report(edited).collect()
    turns = repaired_turns(edited).orderBy("place", "step").collect()
    assert len(report) == len({r[0] for r in rows})
    for row in report:
        cost, audit, lines = plain_repair([r[1:] for r in rows if r[0] == row.conv.id])
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
        assert tuple(f"{t.role}:{t.text}" for t in turns if t.id == row.conv.id) == lines
    return report


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(1)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Well", "Why? ", "", " \n", None, "Then."]
    rows = [(rng.choice([None, *range(150)]), rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(900)]
    check(spark, rows)
    assert conversation_report(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0


def test_a_long_conversation_is_repaired_in_blocks(spark):
    rng = random.Random(2)
    rows = [(1, i, rng.choice(["user", "assistant"]), f"Turn {i}{rng.choice('.. ')}") for i in range(1500)]
    rows += [(1, 700, "user", "Turn again.")] * 50 + [(2, 1, "user", "Hello."), (2, 4, "user", "cut")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        first, second = sorted(check(spark, rows), key=lambda r: r.conv)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (first.duplicate, first.gaps) == (49, 0)
    assert (second.gaps, second.truncated, second.illegal, second.cost, second.audit) == (2, 1, 1, 3, "KR")
