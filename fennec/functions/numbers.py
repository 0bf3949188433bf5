"""Column expressions that turn number-like text into typed numbers.

Every helper is a plain ``Column -> Column`` function built from Spark's
built-in expressions, so it stays inside whole-stage code generation and
never depends on the session's ANSI setting: text is checked against a
pattern first and only then cast with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers: an optional sign followed by ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Decimal numbers: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_integer(c: Column | str, dtype: str = "int") -> Column:
    """Text with surrounding blanks removed, cast to ``dtype`` when it is an
    optional sign and digits; anything else (``6.0``, ``?``, empty, overflow)
    gives NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(dtype))


def all_digits(c: Column | str, dtype: str = "int") -> Column:
    """Cast when the text is nothing but ASCII digits, verbatim (no blanks,
    no sign); otherwise NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast(dtype))


def decimal_number(c: Column | str, dtype: str = "double") -> Column:
    """Blank-trimmed decimal text with an optional sign cast to ``dtype``;
    ``-``, empty, ``1,5``, ``NaN`` and other text give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(dtype))


def strip_chars(c: Column | str, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def parse_count(c: Column | str, strip: str = "+,", dtype: str = "bigint") -> Column:
    """Install-count text such as ``1,000,000+``: delete ``strip`` characters,
    then a whole number or NULL."""
    return strict_integer(strip_chars(c, strip), dtype)


def parse_amount(c: Column | str, strip: str = "$,", dtype: str = "decimal(12,2)") -> Column:
    """Money text such as ``$1,299.99`` or ``$ 5.99``: delete ``strip``
    characters, trim blanks, then a decimal number or NULL."""
    return decimal_number(strip_chars(c, strip), dtype)


def nan_or_number(c: Column | str, nan_value: float = 0.0) -> Column:
    """``NaN`` in any letter case becomes ``nan_value``; numeric text its
    value as a double; NULL and anything else NULL."""
    return F.when(F.lower(_col(c)) == "nan", F.lit(float(nan_value))).otherwise(decimal_number(c))


def flexible_boolean(c: Column | str) -> Column:
    """``true``/``false`` in any letter case after trimming; else NULL."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))
