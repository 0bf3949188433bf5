"""The registered corpus queries over small tables, against plain versions.
Every text, address and number is made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

import corpus_pipeline
from fennec.llm import personal_data, queries

WORDS = [a + b for a in ("amber", "birch", "cedar", "delta", "ember", "fjord") for b in ("grove", "heath", "inlet", "knoll", "larch", "maple")]
ENTITIES = ["jo@ex.org", "10.0.0.1", "10.0.0.999", "4111 1111 1111 1111", "4111 1111 1111 1112", "+49 30 1234567", "+1 23"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    rng, folder = random.Random(1), str(tmp_path_factory.mktemp("tables"))

    def prose(n: int) -> str:
        return " ".join(rng.choice(WORDS) for _ in range(n)) + "."

    texts = [None, "", " "]
    for i in range(400):
        junk = i % 4 == 0
        text = "".join(rng.choice("#$%&=<>{}0123456789 ") for _ in range(300)) if junk else prose(rng.randint(20, 60))
        texts.append(text + "".join(f" {rng.choice(ENTITIES)} and" for _ in range(rng.randint(0, 3) * (i % 3 == 0))))
    texts += texts[5:25] + [texts[6] + " more"] * 3
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 5}", i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(bool(re.match("[a-z]", t or ""))), 0) for i, t, *_ in rows if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(texts[10].split()[3:18]))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def documents(spark, tables: str) -> dict:
    return {r.doc_id: r for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def luhn(digits: str) -> bool:
    return sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_entities(text: str) -> list[tuple[int, int, int]]:
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]")
    found = []
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else 0, 12 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15)[kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


@pytest.mark.parametrize("held", [200_000, 0])
def test_personal_data(spark, tables, monkeypatch, held):
    monkeypatch.setattr(personal_data, "WORKER_TERMS", held)
    docs, kinds, seen = documents(spark, tables), personal_data.KINDS, set()
    for row in queries.personal_data_spans(spark, tables).collect():
        found = plain_entities(docs[row.doc_id].text or "")
        assert [row[f"n_{k}"] for k in kinds] == [sum(kind == k for _, kind, _ in found) for k in range(4)]
        listed = [f"{kinds[k]}:{a}:{b}" for a, k, b in found]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        spans = row.spans.split(",") if row.spans else []
        assert [s for s in spans if not s.startswith("term")] == listed
        seen |= {tuple(row)}
    test_personal_data.results = getattr(test_personal_data, "results", seen)
    assert test_personal_data.results == seen and len(seen) == len(docs)


def test_source_mix(spark, tables):
    docs = documents(spark, tables)
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for i, r in docs.items()}
    by_source = defaultdict(int)
    for i, r in docs.items():
        by_source[r.source] += sizes[i]
    order = sorted((s for s in by_source if s is not None), key=lambda s: s.encode("utf-32-be")) + [None]
    weights, targets, left = {s: 1 + i % 3 for i, s in enumerate(order)}, {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in targets]
        over = [s for s in free if left * weights[s] / sum(weights[f] for f in free) > 3 * by_source[s]]
        if not over:
            targets |= {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
            break
        for s in over:
            targets[s] = 3 * by_source[s]
        left = sum(sizes.values()) - sum(targets.values())
    taken = defaultdict(int)
    for row in queries.mixed_documents(spark, tables).collect():
        source = docs[row.doc_id].source
        assert (row["size"], row.source_size) == (sizes[row.doc_id], by_source[source]) and row.target == pytest.approx(targets[source])
        assert row.taken <= 3 * row["size"]
        taken[source] += row.taken
    assert all(abs(taken[s] - targets[s]) <= 120 for s in order)


@pytest.mark.parametrize(("query", "divisor", "remainder"), [(queries.document_quality, 3, 1), (queries.document_toxicity, 5, 0)])
def test_scores_of_all_documents(spark, tables, query, divisor, remainder):
    docs, rows = documents(spark, tables), query(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % divisor == remainder) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    if query is queries.document_quality:
        held = [r for r in rows if r.held_out and r.doc_id % 2]
        assert sum(r.predicted == bool(re.match("[a-z]", docs[r.doc_id].text or "")) for r in held) >= 0.95 * len(held)


def test_pipeline_keeps_good_documents_once(spark, tables):
    docs = documents(spark, tables)
    stage = spark.read.parquet(f"{tables}/documents.parquet").withColumns({"size": queries.F.lit("own"), "n_words": queries.F.lit("own"), "class_id": queries.F.lit("own")})
    columns = stage.columns
    for _, step in corpus_pipeline.STAGES[:-1]:
        stage = step(spark, stage, tables)
        assert stage.columns == columns
        stage = stage.cache()
    kept = stage.collect()
    assert {(r["size"], r.n_words, r.class_id) for r in kept} == {("own",) * 3}
    texts = {r.text for r in kept}
    assert docs[10].text not in texts and len(texts) > 100 and sum(bool(re.match("[a-z]", t)) for t in texts) >= 0.95 * len(texts)
    final = corpus_pipeline.run(spark, tables)
    assert final.columns == ["doc_id", "start", "n_tokens"] and final.count() > 100
