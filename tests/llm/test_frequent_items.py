"""Items that many texts share, against a plain count."""

import random
from collections import Counter

import numpy as np
import pytest

from fennec.llm import frequent_items


def items_of(texts: list[str]) -> list[np.ndarray]:
    return [np.array(sorted({int(n) for n in text.split()}), np.uint64) for text in texts]


@pytest.mark.parametrize("parts", [1, 40])
def test_counts_do_not_depend_on_the_layout(spark, tmp_path, monkeypatch, parts):
    monkeypatch.setattr(frequent_items, "LEAST_COUNTERS", 100)
    rng = random.Random(1)
    texts = [" ".join(str(min(2**40, int(1 / (rng.random() + 1e-9) ** 2))) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    # One item is common in the last rows only.
    texts = [t + " 77777777" * (i > 2900) for i, t in enumerate(texts)]
    counts = Counter(int(n) for items in items_of(texts) for n in items)
    rows, found = frequent_items.frequent_items(spark.createDataFrame([(t,) for t in texts], "text string").repartitionByRange(parts, "text"), items_of, 0.02, str(tmp_path))
    assert rows == 3000 and found == {item: n for item, n in counts.items() if n >= 60} and 77777777 in found


def test_no_texts_have_no_items(spark, tmp_path):
    assert frequent_items.frequent_items(spark.createDataFrame([], "text string"), items_of, 0.5, str(tmp_path)) == (0, {})
