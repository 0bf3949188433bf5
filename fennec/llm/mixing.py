"""Mixing sources to target weights by balanced sampling (the cube method).

Every document of a source is due the same number of copies: the source's
target over its size.  The whole part is taken as it is.  The fraction is an
inclusion probability, and the cube method turns these fractions into yes or no
while the number of documents and of words taken stay on target: three
documents at a time move along the direction in which neither total changes,
until one of them reaches 0 or 1 and makes room for the next.  At most two
undecided documents remain.  Sources are worked on in blocks; what the blocks
leave undecided is balanced again, until one small landing problem per source
remains.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fennec.llm.common import run_folder, stored, text_or_empty

MOST_COPIES = 3
BLOCK_UNITS = 50_000
TINY = 1e-9


def word_count(text: str) -> Column:
    """Number of stretches without blanks; 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``sizes`` (source, source_size, weight) with each source's ``target``.

    The total size is shared by weight.  A target stops at ``most`` times its
    source's size and the excess is shared again among the others.  In the end
    every source has ``min(most * size, level * weight)`` with one common
    level, which follows from running totals over the sources in the order in
    which they fill up.
    """
    by_fill = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    filled = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    ranked = sizes.withColumns(
        {
            "_left": F.sum("source_size").over(Window.partitionBy()) - most * F.coalesce(F.sum("source_size").over(filled), F.lit(0)),
            "_weight": F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)),
        }
    )
    # The level that holds if this source and all after it share what is left;
    # it is the true one at the first source that does not fill up.
    level = ranked.withColumn("_level", F.col("_left") / F.col("_weight"))
    true_level = F.min(F.when(F.col("_level") * F.col("weight") <= most * F.col("source_size"), F.struct(F.col("source_size") / F.col("weight"), F.col("_level").alias("level"))))
    level = level.withColumn("_true", true_level.over(Window.partitionBy())["level"])
    target = F.least((most * F.col("source_size")).cast("double"), F.col("_true") * F.col("weight"))
    return level.withColumn("target", F.coalesce(target, F.lit(0.0))).drop("_left", "_weight", "_level", "_true")


def flight(chances: list[float], totals: list[tuple[float, float]]) -> list[float]:
    """Move inclusion probabilities to 0 or 1 without changing the sums of
    ``chance * total`` for both totals; at most two stay in between."""
    chances = list(chances)
    open_units: list[int] = []
    for i in range(len(chances)):
        if TINY < chances[i] < 1 - TINY:
            open_units.append(i)
        while len(open_units) == 3:
            (a1, a2), (b1, b2), (c1, c2) = (totals[k] for k in open_units)
            along = [b1 * c2 - b2 * c1, c1 * a2 - c2 * a1, a1 * b2 - a2 * b1]
            if not any(along):  # equal units: exchange between the first two
                along = [b1, -a1, 0.0] if a1 or b1 else [1.0, 0.0, 0.0]
            _move(chances, open_units, along)
            open_units = [k for k in open_units if TINY < chances[k] < 1 - TINY]
    return chances


def landing(chances: list[float], totals: list[tuple[float, float]]) -> list[float]:
    """Decide what a flight left open: first keep only the second total
    balanced, then round the last document to the nearer side.  What this
    rounding adds to the second total or takes from it is made up for by
    exchanging smaller documents."""
    aim = sum(p * t[1] for p, t in zip(chances, totals, strict=True))
    chances = list(chances)
    open_units = [i for i, p in enumerate(chances) if TINY < p < 1 - TINY]
    while len(open_units) >= 2:
        pair = open_units[:2]
        (_, a), (_, b) = (totals[k] for k in pair)
        _move(chances, pair, [b, -a] if a or b else [1.0, 0.0])
        open_units = [k for k in open_units if TINY < chances[k] < 1 - TINY]
    rounded = [float(p >= 0.5) for p in chances]
    missing = aim - sum(p * t[1] for p, t in zip(rounded, totals, strict=True))
    for k, (_, size) in enumerate(totals):
        if 0 < size <= missing + TINY and not rounded[k]:
            rounded[k], missing = 1.0, missing - size
        elif 0 < size <= TINY - missing and rounded[k]:
            rounded[k], missing = 0.0, missing + size
    return rounded


def _move(chances: list[float], units: list[int], along: list[float]) -> None:
    """Go along a direction until the first probability reaches 0 or 1."""
    reach = [((1 - chances[k]) / d if d > 0 else chances[k] / -d, k, d) for k, d in zip(units, along, strict=True) if d]
    step, first, direction = min(reach)
    for k, d in zip(units, along, strict=True):
        chances[k] += step * d
    chances[first] = 1.0 if direction > 0 else 0.0


def _balanced(units: DataFrame, decide) -> DataFrame:
    """Apply ``decide`` to the units of each source and block, large ones first
    so that those left over are small."""

    def block(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = pd.concat(frames, ignore_index=True).sort_values(["words", "draw", "doc_id"], ascending=[False, True, True], na_position="last")
        totals = list(zip(frame.copies.astype(float), frame.words.astype(float), strict=True))
        yield frame.assign(chance=decide(frame.chance.tolist(), totals))

    return units.groupBy("source", "block").applyInPandas(block, units.schema)


def mix_sources(docs: DataFrame, weights: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``taken`` (words
    that the mix takes from this document, repeats counted) to every row.

    ``weights`` has one row (source, weight) for each source, null included.
    No document is taken more than three times.  Rows that agree in id, source
    and size share one decision, so repeated rows and null ids are safe; texts
    without words have size 0 and take nothing.  Input columns named like a result
    are replaced, others stay.  The decisions depend only on
    the rows, not on how they are spread over files or tasks.
    """
    folder = run_folder(docs.sparkSession, "mixing")
    docs = docs.drop("size", "source_size", "target", "taken").withColumn("size", word_count(text))
    units = docs.groupBy(F.col(doc_id).cast("string").alias("doc_id"), F.col(source).alias("source"), "size").agg(F.count("*").alias("copies"))
    units = stored(units, folder, "units")
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"), F.count("*").alias("n_units"))
    sizes = sizes.join(weights.select(F.col("source").alias("_source"), "weight"), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    targets = stored(source_targets(sizes.fillna(0, ["weight"]).where("weight > 0")), folder, "targets")

    copies_due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    renamed = targets.select(F.col("source").alias("_source"), "source_size", "target", "n_units", copies_due.alias("due"))
    draw = F.xxhash64(F.col("doc_id"), F.col("source"), F.col("size"))
    open_units = (
        units.join(renamed, F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "source", "size", "copies", (F.col("size") * F.col("copies")).alias("words"), draw.alias("draw"),
                (F.col("due") - F.floor("due")).alias("chance"), F.pmod(draw, F.ceil(F.col("n_units") / BLOCK_UNITS)).alias("block"))
    )
    undecided = (F.col("chance") > TINY) & (F.col("chance") < 1 - TINY)
    most, decided, n = targets.agg(F.max("n_units")).first()[0] or 0, [], 0
    while most > BLOCK_UNITS:
        flown = stored(_balanced(open_units, flight), folder, f"flight_{n}")
        decided.append(flown.where(~undecided))
        most, n = 2 * (1 + most // BLOCK_UNITS), n + 1
        open_units = flown.where(undecided).withColumn("block", F.pmod("draw", F.lit(1 + most // BLOCK_UNITS)))
    decided.append(_balanced(open_units, lambda chances, totals: landing(flight(chances, totals), totals)))
    chosen = decided[0]
    for more in decided[1:]:
        chosen = chosen.unionByName(more)
    chosen = chosen.where(F.col("chance") > 0.5).select(F.col("doc_id").alias("_id"), F.col("source").alias("_from"), F.col("size").alias("_size"))

    shares = renamed.select("_source", "source_size", "target", F.col("due").alias("_due"))
    result = docs.join(shares, F.col(source).eqNullSafe(F.col("_source")), "left").join(
        stored(chosen, folder, "chosen"),
        F.col(doc_id).cast("string").eqNullSafe(F.col("_id")) & F.col(source).eqNullSafe(F.col("_from")) & (F.col("size") == F.col("_size")),
        "left",
    )
    # A fraction within TINY of one is a whole copy.
    taken = F.col("size") * (F.floor(F.col("_due") + TINY) + F.col("_size").isNotNull().cast("long"))
    return result.withColumns({"taken": F.coalesce(taken, F.lit(0)).cast("long"), "source_size": F.coalesce("source_size", F.lit(0)), "target": F.coalesce("target", F.lit(0.0))}).drop(
        "_source", "_due", "_id", "_from", "_size"
    )


def cycled_weights(docs: DataFrame, source: str = "source", cycle: int = 3) -> DataFrame:
    """Weights 1 to ``cycle``, repeating, for the sources in code point order,
    null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = docs.select(F.col(source).alias("source")).distinct()
    return sources.withColumn("weight", (F.row_number().over(order) - 1) % cycle + 1)
