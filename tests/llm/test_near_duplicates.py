"""Classes of near-duplicates in large groups."""

import random

import numpy as np

from fennec.llm.near_duplicates import _unshared, drop_near_duplicates, near_duplicate_classes, odd_sketches, shingles


def edited(rng: random.Random, text: list[str], n: int) -> list[str]:
    text = text.copy()
    for at in rng.sample(range(len(text)), n):
        text[at] = f"new{rng.random()}".replace(".", "")
    return text


def written(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_copies_do_not_hide_a_near_copy(spark):
    rng = random.Random(7)
    hot = written(rng, 200)
    texts = [hot] * 100 + [edited(rng, hot, 2)] + [written(rng, 200) for _ in range(200)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.class_size for r in near_duplicate_classes(docs).where("doc_id <= 100").collect()} == {101}


def test_differing_near_copies_stay_linked(spark):
    rng = random.Random(8)
    first = written(rng, 200)
    texts = [edited(rng, first, 1) for _ in range(100)] + [written(rng, 200) for _ in range(200)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.class_size for r in near_duplicate_classes(docs).where("doc_id < 100").collect()} == {100}


def test_versions_of_versions_are_one_class(spark):
    rng, texts = random.Random(9), []
    for _ in range(120):
        group = [written(rng, 200)]
        while len(group) < 20:
            group.append(edited(rng, rng.choice(group), 3))
        texts += group
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.class_size for r in near_duplicate_classes(docs).collect()} == {20}


def test_classes_do_not_depend_on_the_layout(spark):
    rng, texts = random.Random(10), []
    shared = written(rng, 40)
    for _ in range(60):
        first = written(rng, 60) + shared
        texts += [first, edited(rng, first, 1), edited(rng, first, 3), edited(rng, first, 9)]
    docs = spark.createDataFrame([(i, " ".join(t), 1, 2, "own") for i, t in enumerate(texts)], "doc_id long, text string, n int, own int, class_id string")
    one, many = (sorted((r.doc_id, r.class_id) for r in near_duplicate_classes(docs.repartition(parts)).collect()) for parts in (1, 60))
    assert one == many and len({c for _, c in one}) < 200
    kept = drop_near_duplicates(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted({c for _, c in one}) and {(r.n, r.own, r.class_id) for r in kept} == {(1, 2, "own")}


def test_odd_sketches_tell_unlike_versions_apart(spark):
    rng = random.Random(11)
    first = written(rng, 150)
    texts = [first, *(edited(rng, first, n) for n in (1, 2, 6, 7, 8))]
    keys = [k for k, _ in shingles([" ".join(t) for t in texts])]
    bits = odd_sketches(np.concatenate(keys), np.cumsum([0, *map(len, keys[:-1])]))
    rows = [(i, j, bits[i].tolist(), bits[j].tolist()) for i in range(len(keys)) for j in range(i)]
    counted = spark.createDataFrame(rows, "i int, j int, a array<long>, b array<long>").select("i", "j", _unshared("a", "b").alias("n")).collect()
    apart = {(r.i, r.j): (r.n, len(np.setxor1d(keys[r.i], keys[r.j])), len(keys[r.i]) + len(keys[r.j])) for r in counted}
    assert all(n <= exact for n, exact, _ in apart.values())
    # At a similarity of 0.8 two texts don't share a ninth of their shingles.
    assert {pair for pair, (n, _, size) in apart.items() if n > size / 9} == {(i, j) for i, j in apart if i >= 3}
