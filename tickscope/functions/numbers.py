"""Strict reading of decimal number text.

Spark's string-to-double cast also takes suffixes such as ``1.5d`` and hex
floats such as ``0x1p3``. Trade data only allows plain decimal text, so the
text is checked against a decimal grammar before the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction (or a bare fraction), an
# optional exponent; white space may surround it.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# Non-finite values written as text.
NON_FINITE_PATTERN = r"^\s*[+-]?(NaN|Infinity)\s*$"
# A bare NaN or Infinity token in JSON; the JSON reader renders such tokens
# (and numbers too large for a double) as the quoted text below.
NON_FINITE_TOKEN_PATTERN = r'^"[+-]?(NaN|Infinity)"$'


def number_from_text(text: Column) -> Column:
    """Double read from number text, NULL when the text is not a number."""
    plain = text.rlike(DECIMAL_PATTERN) | text.rlike(NON_FINITE_PATTERN)
    return F.when(plain, text.try_cast("double"))


def number_from_json_text(text: Column) -> Column:
    """Double from a JSON field rendered as text by the JSON reader.

    Accepts JSON numbers, bare NaN/Infinity tokens and JSON strings that hold
    number text; everything else (booleans, objects, other text) is NULL.
    """
    token = F.regexp_replace(text, '"', "")
    return (
        F.when(text.rlike(NON_FINITE_TOKEN_PATTERN), token.try_cast("double"))
        .otherwise(number_from_text(text))
    )


def is_finite_positive(value: Column) -> Column:
    """NULL-safe test for a finite value above zero."""
    return F.coalesce(
        (value > 0) & ~F.isnan(value) & (value < F.lit(float("inf"))), F.lit(False)
    )
