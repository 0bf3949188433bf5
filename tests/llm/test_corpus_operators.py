"""The corpus operators against plain versions, on small rows made up for the
tests: nulls, empty and repeated rows, ties and clashing columns included."""

import os
import pickle
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fennec.llm import decontamination, mixing, near_duplicates, personal_data, quality, repeated_passages, token_counts, token_files, toxicity, vector_search

WORDS = ["amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heath", "inlet", "knoll", "larch", "maple"]
SCHEMA = "doc_id long, text string, source string, n_tokens string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    long = [prose(rng, 120) for _ in range(12)]
    texts = [None, "", "one", *long, long[0], long[1].replace(" ", "  ", 3), "start " + long[2], "x" * 3000]
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, long[3], "a", "clash")], SCHEMA).cache()


def odd_texts(n: int) -> list[str]:
    rng = random.Random(2)
    signs = [*"  \n\t'''stmdrvelSTRİΣςéE..a1²Ⅷ中!\x1c\x85́\xa0", "<|endoftext|>"]
    return ["".join(rng.choices(signs, k=rng.randint(0, 25))) for _ in range(n)]


def test_token_counts_equal_the_library(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, texts = Tokenizer.from_file(path), odd_texts(5000)
    assert token_counts.compile_counter(path).count(texts).tolist() == [len(e) for e in library.encode_batch(texts, add_special_tokens=False)]
    for row in token_counts.count_tokens(docs).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False))
    assert token_counts.count_tokens(docs.limit(0)).count() == 0


def test_token_files_round_trip(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, texts = Tokenizer.from_file(path), odd_texts(5000)
    encoder = token_files.WordEncoder(path)
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected.ids
    token_files.write_token_files(docs, f"{tmp_path}/files")
    rows = token_files.read_token_files(spark, f"{tmp_path}/files").orderBy("start").collect()
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0)) and len(rows) == docs.count()
    assert Counter(bytes(r.ids) for r in rows) == Counter(encoder.encode(r.text or "") + b"\1\0\0\0" for r in docs.collect())
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(3).integers(0, 50, 3000).astype("<u2")
    matrix = token_files.WaveletMatrix.from_bytes(token_files.WaveletMatrix.build(ids, 16).to_bytes(), len(ids), 16)
    assert (matrix.decode() == ids).all() and [matrix.access(i) for i in range(99)] == ids[:99].tolist()
    assert matrix.count(7, 100, 2000) == (ids[100:2000] == 7).sum()
    assert [matrix.select(7, k) for k in range(5)] == np.flatnonzero(ids == 7)[:5].tolist()


def test_benchmark_passages_equal_a_plain_search(spark, docs):
    texts = [r.text or "" for r in docs.collect()]
    items = [(1, " ".join(texts[5].split()[20:35]).upper()), (2, "One!"), (3, ""), (None, None), (4, "no such words here")]
    found = decontamination.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    for row in found:
        words, hit, ids = re.findall(r"[a-z0-9]+", (row.text or "").lower()), set(), set()
        for item, text in items:
            own = re.findall(r"[a-z0-9]+", (text or "").lower())
            size = min(10, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
            at = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in windows]
            hit |= {j for i in at for j in range(i, i + size)}
            ids |= {str(item)} if at else set()
        assert (row.n_words, row.n_hit, row.hit_items) == (len(words), len(hit), sorted(ids))
    assert sum(r.contaminated for r in found) >= 2


def test_benchmark_search_handles_odd_texts():
    texts = ["", "  ", "a b " * 400, "b", "x " * 300 + "one two, THREE", "one", "two three", "é ü é"]
    items = [("ab", "a b " * 6), ("three", "two three"), ("again", "Two  three!"), ("e", "É ü é"), ("é", "é ü"), ("none", "...")]
    found = decontamination.Matcher(items).match(texts)
    assert [r["n_words"] for r in found] == [0, 0, 800, 1, 303, 1, 2, 3]
    assert [r["items"] for r in found] == [[], [], ["ab"], [], ["again", "three"], [], ["again", "three"], ["é"]]
    assert [[(s["start"], s["end"]) for s in r["spans"]] for r in found] == [[], [], [(0, 800)], [], [(301, 303)], [], [(0, 2)], [(0, 2)]]
    assert not any(r["items"] for r in decontamination.Matcher([]).match(texts))


def test_benchmark_tables_stay_small():
    rng = random.Random(3)
    items = [(str(i), " ".join(f"w{rng.randrange(10**5)}" for _ in range(200))) for i in range(300)]
    assert len(pickle.dumps(decontamination.Matcher(items))) < 10 * sum(len(text) for _, text in items)


def test_repeated_passages_equal_a_plain_search(spark, docs):
    texts, length = [(r.text or "").encode() for r in docs.collect()], 60
    times = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    expected = Counter()
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if times[text[i : i + length]] > 1:
                gone[i : i + length] = True
        expected[bytes(np.frombuffer(text, np.uint8)[~gone]), int(gone.sum())] += 1
    found = repeated_passages.remove_repeated_passages(docs, length=length).collect()
    assert Counter((bytes(r.kept), r.n_removed) for r in found) == expected
    whole, parts = (repeated_passages.shortened_texts(docs, length=length, batches=n).collect() for n in (1, 3))
    assert sorted(whole) == sorted(parts)


def test_frequent_beginnings_are_reduced_before_they_are_joined(spark):
    new, *levels = (spark.createDataFrame([(b,) for b in (*own, *[7] * 500)], "beginning long") for own in ([1, 1, 2, 3], [2, 4, 4], [3, 5]))
    shared = repeated_passages.shared_beginnings(new, levels)
    plan = shared._jdf.queryExecution().executedPlan().toString().splitlines()
    sent = [plan[i + 1] for i, line in enumerate(plan) if "Exchange hashpartitioning(beginning" in line]
    assert len(sent) >= 5 and all("HashAggregate" in line for line in sent)
    assert sorted(r.beginning for r in shared.collect()) == [1, 2, 3, 7]


def test_near_duplicates_form_classes(docs):
    rows = near_duplicates.near_duplicate_classes(docs).collect()
    classes = {r.doc_id: r.class_id for r in rows if r.doc_id is not None}
    assert {i: c for i, c in classes.items() if i != c} == {15: 3, 16: 4, 17: 5}
    assert next(r.class_id for r in rows if r.doc_id is None) == 6
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [*range(15), 18]


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 60), "aaaabc"[i % 6] if i % 7 else None) for i in range(1500)]
    docs = spark.createDataFrame([*rows, rows[1], (None, None, None)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs)).toPandas()
    sources = mixed.groupby("source", dropna=False).agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(sources.target.sum() - mixed["size"].sum()) < 1e-6 and (sources.target <= 3 * sources["size"] + 1e-6).all()
    assert (abs(sources.taken - sources.target) <= 60).all() and (mixed.taken <= 3 * mixed["size"]).all()


def test_nearest_vectors_are_found(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.standard_normal(16)]) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 420)] + [(500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (None, rows[1][1]), rows[7]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    plain, hits = {i: np.array(v) for i, v in rows[:420]}, 0
    for query in range(0, 420, 50):
        score = {i: v @ plain[query] / np.linalg.norm(v) / np.linalg.norm(plain[query]) for i, v in plain.items() if i != query}
        best = sorted(score, key=lambda i: (-round(score[i], 12), i))[:5]
        hits += len({*best} & {r.vec_id for r in found if r.query_id == query})
    assert len(found) == 45 and hits >= 0.9 * 45
    assert [r.vec_id for r in found if r.query_id == 0] == [400, 401, 402, 403, 404]


def test_personal_data(spark):
    # Every address and number here is invented.
    text = "write to jo@ex.org or 10.0.0.1 not 10.0.0.999, card 4111 1111 1111 1111, call +49 30 1234567"
    rows = [(i, f"zanzibar {text}") for i in range(4)] + [(9, None), (10, "")] + [(i, "plain words") for i in range(20, 60)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [found[0].text[s.start : s.end] for s in found[0].pii_spans if s.kind < 4] == ["jo@ex.org", "10.0.0.1", "4111 1111 1111 1111", "+49 30 1234567"]
    assert any(found[0].text[s.start : s.end] == "zanzibar" for s in found[0].pii_spans if s.kind == 4)
    assert all(not r.pii_spans for r in found[4:])


def test_terms_disclose_rare_entities(spark):
    # Every name and address here is invented.
    texts = ["ask zanzibar at jo@ex.org", "ask the office at al@ex.org", "ask the quillon at bo@ex.org", "quillon again: bo@ex.org"]
    texts += ["daily news from all@ex.org"] * 30 + [f"ask the office at noon {'x' * i} news from" for i in range(3, 9)]
    rows = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    found = {(r.text[s.start : s.end], s.action) for r in rows for s in r.pii_spans if s.kind == 4}
    assert found == {(term, "generalise") for term in ("zanzibar", "quillon", "again", "daily")}


def test_disclosing_terms_are_masked_everywhere(spark):
    # The name and the address are invented.
    far = " and so on" * 30
    texts = [f"ask quillon at bo@ex.org{far} Quillon", "mail quillon: bo@ex.org", "only quillon here", *(f"other text {'x' * i}" for i in range(9))]
    cleaned = personal_data.sanitise(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert len(cleaned) == 12 and not any("quillon" in r.text.lower() for r in cleaned)


def test_quality_rules_separate_symbols_from_prose(spark):
    rng = random.Random(6)
    rows = [(prose(rng, 40) if i % 3 else " ".join(f"{w}###" for w in prose(rng, 40).split()), int(i % 3 > 0)) for i in range(300)]
    labelled = spark.createDataFrame(rows, "text string, quality int")
    scored = quality.score_quality(labelled, quality.fit_quality(labelled.limit(200))).collect()
    assert np.mean([(r.quality_score >= 0.5) == r.quality for r in scored]) > 0.95


def test_toxicity_does_not_depend_on_the_group():
    x = np.array([[1, 1, 0], [1, 1, 0], [0, 0, 1], [0, 0, 0]] * 20, float)  # insult, group a, group b
    y = np.array([1, 1, 0, 0] * 20, float)
    change = np.array([[0, -1, 1], [0, -1, 1], [0, 1, -1]] * 20, float)
    free, _ = toxicity.fit_weights(x, y, change[:0])
    fair, _ = toxicity.fit_weights(x, y, change)
    assert free[1] - free[2] > 1 and abs(fair[1] - fair[2]) < 0.3 and fair[0] > 1


def test_frequent_words_outlast_a_full_memo():
    asked = []

    class Lengths(token_files.Memo):
        def new(self, key):
            asked.append(key)
            return bytes([len(key)])

    memo = Lengths()
    for i in range(50):
        assert memo["often"] == b"\x05" and memo[f"once{i}"] == bytes([len(f"once{i}")])
        memo.limit(10)
    assert asked.count("often") == 1 and len(memo) + len(memo.older) <= 24
