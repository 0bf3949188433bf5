"""Fingerprints and their components against plain versions, on made-up texts."""

import random
import re

import xxhash

from fennec.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_version(spark, monkeypatch):
    rng = random.Random(1)
    texts = [None, "", " \t", "One", "one TWO", "ÄÖ a\x85b\xa0c d", "a b c", *(" ".join(rng.choices("abcdXY", k=n)) for n in (3, 4, 50, 500))]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").select("doc_id", simhash.simhash("text").alias("f"))
    assert {r.doc_id: r.f % 2**64 for r in rows.collect()} == {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    monkeypatch.setattr(simhash, "PART_BYTES", 7)  # a long text is read in parts
    assert all(simhash.fingerprint((t or "").encode()) == plain_fingerprint(t) for t in texts)


def test_components_equal_a_plain_search(spark):
    rng = random.Random(2)
    prints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(500):  # chains and dense groups of fingerprints that differ in 1 to 4 bits
        changed = rng.choice(prints[:90])
        for _ in range(rng.randint(1, 4)):
            changed ^= 1 << rng.randrange(64)
        prints.append(changed)
    rows = [(i, f) for i, f in enumerate(prints + prints[:5] + [prints[7]] * 200)]
    parent = list(range(len(rows)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in rows:
        for j, b in rows[:i]:
            if (a ^ b).bit_count() <= 2:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    signed = [(i, f - 2**64 if f >= 2**63 else f, "clash") for i, f in rows]
    table = spark.createDataFrame([*signed, (None, signed[3][1], "clash"), (9999, None, "clash")], "doc_id long, fingerprint long, component_id string")
    found = simhash.link_fingerprints(table).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id not in (None, 9999)} == {i: root(i) for i, _ in rows}
    assert {(r.doc_id, r.component_id) for r in found if r.doc_id in (None, 9999)} == {(None, root(3)), (9999, 9999)}
    assert simhash.link_fingerprints(table.limit(0)).count() == 0
