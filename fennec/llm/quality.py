"""Text quality by a sparse ensemble of rules.

Each text is described by a few statistics.  Shallow boosted trees over these
statistics propose rules: every path from a root is a conjunction such as
``symbols > 0.04 and distinct_words <= 0.5``.  A logistic model with a lasso
penalty weighs the rules and drops most of them.  What remains is compiled into
one Spark column expression, so scoring needs no Python.
"""

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennec.llm.common import run_folder, stored, text_or_empty

MAX_TEXTS = 20_000  # labelled texts used for fitting
TREES, DEPTH = 12, 3
LASSO = 0.002
STATISTICS = ("chars", "symbols", "upper", "digits", "word_length", "distinct_words", "pair_repeats")

Condition = tuple[str, bool, float]  # statistic, greater than (else at most), threshold


def statistics(text: str | Column) -> Column:
    """The statistics of a text column as a struct; null counts as empty."""
    text = text_or_empty(text)
    chars = F.length(text)
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    size = F.greatest(F.size(words), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / F.greatest(chars, F.lit(1))

    return F.struct(
        F.log1p(chars).alias("chars"),
        share(r"[^\p{L}\p{N}\s.,]").alias("symbols"),
        share(r"\p{Lu}").alias("upper"),
        share(r"[0-9]").alias("digits"),
        (chars / size).alias("word_length"),
        (F.size(F.array_distinct(words)) / size).alias("distinct_words"),
        (F.regexp_count(text, F.lit(r"(?<!\S)(\S{1,40}+) \1(?!\S)")) / size).alias("pair_repeats"),
    )


@dataclass
class RuleEnsemble:
    """Weighted conjunctions; the score is the logistic of their sum."""

    rules: list[tuple[float, tuple[Condition, ...]]]
    bias: float

    def score(self, stats: Column) -> Column:
        """The score from 0 to 1 as an expression over a ``statistics`` struct."""
        total = F.lit(self.bias)
        for weight, rule in self.rules:
            total = total + F.when(compiled(rule, stats), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def compiled(rule: tuple[Condition, ...], stats: Column) -> Column:
    holds = F.lit(True)
    for name, greater, threshold in rule:
        holds = holds & ((stats[name] > threshold) if greater else (stats[name] <= threshold))
    return holds


def tree_paths(description: str) -> set[tuple[Condition, ...]]:
    """Every path from a root in Spark's description of trees as a rule, inner
    nodes included.  Several bounds on one side of a statistic become one."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(found[2]), found[3] == ">", float(found[4])))]
            bounds: dict[tuple[int, bool], float] = {}
            for _, (feature, greater, threshold) in path:
                old = bounds.get((feature, greater), threshold)
                bounds[feature, greater] = max(old, threshold) if greater else min(old, threshold)
            rules.add(tuple((STATISTICS[f], g, t) for (f, g), t in sorted(bounds.items())))
        elif "Tree" in line:
            path = []
    return rules


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality", max_texts: int = MAX_TEXTS) -> RuleEnsemble:
    """Fit on at most about ``max_texts`` labelled texts, chosen by a hash of
    the text.  Rows without a label are left out; with one class only, or none,
    every text gets the same score."""
    rows = labelled.select(text_or_empty(text).alias("text"), F.col(label).cast("double").alias("label")).where("label is not null")
    total = rows.count()
    if total > max_texts:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * max_texts / total))
    folder = run_folder(labelled.sparkSession, "quality")
    rows = stored(rows.select("label", statistics("text").alias("s")).select("label", "s.*"), folder, "statistics").coalesce(4)
    good, n = rows.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if good in (0, n):
        return RuleEnsemble([], -2.0 if n and not good else 2.0)

    assembled = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, minInstancesPerNode=5, stepSize=0.3, seed=7).fit(assembled)
    rules = sorted(tree_paths(trees.toDebugString))
    stats = F.struct(*STATISTICS)
    held = rows.select("label", *[compiled(rule, stats).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=60, standardization=False).fit(held)
    weighted = [(float(w), rule) for w, rule in zip(lasso.coefficients, rules, strict=True) if not math.isclose(w, 0, abs_tol=1e-6)]
    return RuleEnsemble(weighted, float(lasso.intercept))


def score_quality(docs: DataFrame, model: RuleEnsemble, text: str = "text", output: str = "quality_score") -> DataFrame:
    """Add the score to every row; an input column of that name is replaced."""
    return docs.withColumn("_statistics", statistics(text)).withColumn(output, model.score(F.col("_statistics"))).drop("_statistics")
