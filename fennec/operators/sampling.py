"""Sampling.

``bernoulli_sample`` is Spark's seeded sampler: each row is kept
independently with the given probability, in every task at once, with no
shuffle; which rows are kept depends on how the input is split.

``keyed_sample`` keeps a row when a hash of the seed and the row's key falls
below ``fraction`` of the hash range, so the same rows come out however the
input is split, ordered or repeated.  The hash is the first 8 hexadecimal
digits of MD5 of ``"<seed>:<key>"``, read as an unsigned 32-bit number.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def keyed_threshold(fraction: float) -> str:
    """``floor(fraction * 2**32)`` as 8 lower-case hexadecimal digits."""
    return format(min(math.floor(fraction * 2**32), 2**32), "08x")


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    if fraction >= 1:  # the threshold would need a ninth digit
        return df
    # Fixed-width lower-case hex compares like the unsigned number it spells.
    digest = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))), 1, 8)
    return df.where(digest < F.lit(keyed_threshold(fraction)))
