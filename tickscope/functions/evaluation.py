"""Evaluating expensive column expressions once per row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: Sequence[str], columns: Mapping[str, Column]) -> DataFrame:
    """``keep`` plus ``columns``, computed behind a one-row generator.

    The optimizer inlines projected expressions into every later reference and
    pushes filters beneath projections, so a parse used by several rules would
    run several times. Generator output cannot be inlined, so each expression
    here runs once per row and later rules read the result.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(packed)))
