"""Toxicity scores that do not depend on which group a text mentions.

A logistic model over words and word beginnings is fitted on labelled texts.
Labelled data often mention some groups mostly in toxic texts, and a plain model
then learns the group's name.  So every training text that names a group is also
shown with the name swapped for that of another group, and the model is penalised
for the square of the change in its score (counterfactual regularisation).
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennec.llm.common import run_folder, stored, text_or_empty

MAX_TEXTS = 10_000  # labelled texts used for fitting
MAX_FEATURES = 1_000
MIN_TOXIC = 3  # toxic texts that must hold a feature
MIN_CHI2 = 15.0
PREFIXES = (4, 5, 6, 7)
MEMO_WORDS = 300_000
COUNTERFACTUAL, RIDGE = 10.0, 1e-5

WORD = re.compile(r"[^\W\d_]+")

#: Names of groups that may replace each other in a sentence, by language.
IDENTITY_TERMS = (
    ("women", "men", "muslims", "christians", "jews", "hindus", "immigrants", "gays", "lesbians", "africans", "asians", "europeans"),
    ("muslim", "christian", "jewish", "hindu", "gay", "lesbian", "black", "white", "asian", "african", "european", "transgender"),
    ("frauen", "männer", "muslime", "christen", "juden", "einwanderer", "schwule", "lesben", "afrikaner", "asiaten"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "homosexuels", "lesbiennes", "africains", "asiatiques"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "homosexuales", "lesbianas", "africanos", "asiáticos"),
)


def swaps(groups: tuple[tuple[str, ...], ...]) -> dict[str, str]:
    """Each term with the next one of its group."""
    return {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}


def features_of(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n)]


def text_features(words: list[str]) -> Counter:
    found: Counter[str] = Counter()
    for word, n in Counter(words).items():
        for feature in features_of(word):
            found[feature] += n
    return found


@dataclass
class ToxicityModel:
    """Weights of the chosen features; an unknown word adds nothing."""

    weights: dict[str, float]
    bias: float
    _memo: dict = field(default_factory=dict)

    def score(self, text: str) -> float:
        memo, found = self._memo, Counter()
        if len(memo) > MEMO_WORDS:
            memo.clear()
        for word in WORD.findall(text.lower()):
            known = memo.get(word)
            if known is None:
                known = memo[word] = [f for f in features_of(word) if f in self.weights]
            if known:
                found.update(known)
        total = self.bias + sum(self.weights[f] * np.log1p(n) for f, n in found.items())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_weights(x: np.ndarray, y: np.ndarray, change: np.ndarray, strength: float = COUNTERFACTUAL, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic weights by gradient descent (Adam).  ``change`` has one row for
    each swapped text: its features minus those of the original."""
    w, m, v = (np.zeros(x.shape[1] + 1) for _ in range(3))
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    w[-1] = np.log(share / (1 - share))
    for step in range(1, rounds + 1):
        current = w[:-1].astype(x.dtype)  # of one type with the features, which saves copying them
        error = (1 / (1 + np.exp(-np.clip(x @ current + w[-1], -30, 30))) - y).astype(x.dtype)
        gradient = np.append(error @ x / len(y) + RIDGE * w[:-1], error.mean())
        if len(change):
            gradient[:-1] += 2 * strength * ((change @ current) @ change) / len(change)
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
            (toxic if label else clean).update(text_features(WORD.findall(text.lower())).keys())
        yield pa.RecordBatch.from_pydict(
            {"feature": [*toxic, *clean], "toxic": pa.array([*toxic.values(), *[0] * len(clean)], pa.int64()), "clean": pa.array([*[0] * len(toxic), *clean.values()], pa.int64())}
        )
        toxic.clear(), clean.clear()


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", identity_terms=IDENTITY_TERMS, max_texts: int = MAX_TEXTS) -> ToxicityModel:
    """Fit on at most about ``max_texts`` labelled texts, chosen by a hash of
    the text.  Rows without a label are left out; with one class only, or none,
    every text gets the same score."""
    rows = labelled.select(text_or_empty(text).alias("text"), F.col(label).cast("int").alias("label")).where("label is not null")
    total = rows.count()
    if total > max_texts:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * max_texts / total))
    rows = stored(rows, run_folder(labelled.sparkSession, "toxicity"), "texts")
    n_toxic, n_clean = rows.agg(F.coalesce(F.sum("label"), F.lit(0)), F.coalesce(F.sum(1 - F.col("label")), F.lit(0))).first()
    if not n_toxic or not n_clean:
        return ToxicityModel({}, 2.0 if n_toxic else -2.0)

    counts = rows.mapInArrow(_feature_counts, "feature string, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b"))
    a, b, n = F.col("a"), F.col("b"), float(n_toxic + n_clean)
    chi2 = n * (a * n_clean - b * n_toxic) ** 2 / ((a + b) * (n - a - b) * n_toxic * n_clean)
    chosen = counts.where((a >= MIN_TOXIC) & (a / n_toxic > b / n_clean)).withColumn("chi2", F.when(a + b < n, chi2).otherwise(0.0))
    names = [r.feature for r in chosen.where(F.col("chi2") > MIN_CHI2).orderBy(F.desc("chi2"), "feature").limit(MAX_FEATURES).collect()]
    other = swaps(identity_terms)
    names = sorted({*names, *other})
    index = {name: i for i, name in enumerate(names)}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def vector(words: list[str]) -> dict:
            return {index[f]: float(np.log1p(n)) for f, n in text_features(words).items() if f in index}

        for batch in batches:
            out = []
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                words = WORD.findall(text.lower())
                original = vector(words)
                swapped = vector([other.get(w, w) for w in words]) if any(w in other for w in words) else {}
                out.append({"label": label, "ids": list(original), "values": list(original.values()), "other_ids": list(swapped), "other_values": list(swapped.values())})
            yield pa.RecordBatch.from_pylist(out, VECTORS)

    found = rows.mapInArrow(vectors, "label int, ids array<int>, values array<float>, other_ids array<int>, other_values array<float>").collect()
    x, change = np.zeros((len(found), len(names)), np.float32), []
    for at, row in enumerate(found):
        x[at, row.ids] = row["values"]
        if row.other_ids:
            difference = -x[at]
            difference[row.other_ids] += np.array(row.other_values, np.float32)
            change.append(difference)
    weights, bias = fit_weights(x, np.array([r.label for r in found], np.float32), np.array(change, np.float32).reshape(-1, len(names)))
    return ToxicityModel({name: float(w) for name, w in zip(names, weights, strict=True) if abs(w) > 1e-3}, bias)


VECTORS = pa.schema([("label", pa.int32()), ("ids", pa.list_(pa.int32())), ("values", pa.list_(pa.float32())), ("other_ids", pa.list_(pa.int32())), ("other_values", pa.list_(pa.float32()))])


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a text column; null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.score(t.as_py()) for t in batch], pa.float64())

    return score(text_or_empty(text))
