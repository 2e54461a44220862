"""Cluster assignment, anomaly score, threshold and flag.

Scoring is plain column arithmetic against literal centres, so it stays in
whole-stage code generation and needs no UDF, join or shuffle: every row is
scored where it lies. Distances are summed left to right over the slots, which
makes scores reproducible bit for bit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Half the width, in shares of the rows left, of the range an exact quantile is sought in.
_BRACKET = 0.002


def squared_distance(slots: Sequence[Column], centre: Sequence[float]) -> Column:
    """Sum of squared differences, accumulated left to right."""
    if len(slots) != len(centre):
        raise ValueError(f"feature width {len(slots)} does not match centre width {len(centre)}")
    total = None
    for slot, c in zip(slots, centre):
        diff = slot - F.lit(float(c))
        term = diff * diff
        total = term if total is None else total + term
    return total


def assign_and_score(df: DataFrame, slots: Sequence[Column], centres: Sequence[Sequence[float]]) -> DataFrame:
    """Add ``cluster`` (nearest centre, ties to the lowest index) and
    ``anomaly_score`` (Euclidean distance to that centre, not squared)."""
    if not centres:
        raise ValueError("at least one centre is needed")
    d2 = [squared_distance(slots, c) for c in centres]
    scored = df.withColumn("_d2", F.array(*d2))
    best = F.array_min(F.col("_d2"))
    return (
        scored.withColumns(
            {
                "cluster": (F.array_position(F.col("_d2"), best) - 1).cast("int"),
                "anomaly_score": F.sqrt(best),
            }
        ).drop("_d2")
    )


def flag(df: DataFrame, threshold: float) -> DataFrame:
    """``anomaly_prediction`` = 1 when the score is at or above ``threshold``."""
    return df.withColumn(
        "anomaly_prediction", (F.col("anomaly_score") >= F.lit(float(threshold))).cast("int")
    )


def _rank_target(n: int, p: float) -> int:
    if n <= 0:
        raise ValueError("cannot take a quantile of no rows")
    return min(max(int(math.ceil(p * n - 1e-9)), 1), n)


def exact_quantile(df: DataFrame, column: str, p: float) -> tuple[int, float]:
    """The value at rank ``ceil(p * n)`` (ascending, 1-based) and ``n``.

    Distributed selection: an approximate quantile sketch picks two values close
    around the target rank, and a counting pass tells whether the rank lies on
    one of them, between them or beyond. The search goes on strictly within that
    range, so every pass drops at least the values it has tried, ties cost
    nothing and no rows reach the driver. NULL values are ignored.
    """
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    n = inside = values.count()
    target = _rank_target(n, p)
    below = 0  # rows under the range that is left
    while True:
        place = (target - below) / inside
        ends = values.approxQuantile("v", [max(place - _BRACKET, 0.0), min(place + _BRACKET, 1.0)], _BRACKET / 4)
        low, high = min(ends), max(ends)
        v = F.col("v")
        counts = values.agg(*(F.count(F.when(c, 1)) for c in (v < low, v <= low, v < high, v <= high))).first()
        under_low, to_low, under_high, to_high = (below + c for c in counts)
        if under_low < target <= to_low:
            return n, float(low)
        if under_high < target <= to_high:
            return n, float(high)
        if target <= under_low:
            values, inside = values.where(v < low), under_low - below
        elif target > to_high:
            values, inside, below = values.where(v > high), below + inside - to_high, to_high
        else:
            values, inside, below = values.where((v > low) & (v < high)), under_high - to_low, to_low


def approx_quantile(df: DataFrame, column: str, p: float, relative_error: float) -> tuple[int, float]:
    """Approximate quantile with the given relative rank error, and ``n``."""
    accuracy = max(int(round(1.0 / relative_error)), 1) if relative_error > 0 else 1_000_000
    row = df.agg(
        F.count(F.col(column)).alias("n"),
        F.percentile_approx(F.col(column), F.lit(p), F.lit(accuracy)).alias("q"),
    ).first()
    if not row.n:
        raise ValueError("cannot take a quantile of no rows")
    return int(row.n), float(row.q)


def score_threshold(df: DataFrame, p: float, relative_error: float = 0.0) -> tuple[int, float]:
    """Threshold at quantile ``p``: exact when ``relative_error`` is 0."""
    if relative_error and relative_error > 0:
        return approx_quantile(df, "anomaly_score", p, relative_error)
    return exact_quantile(df, "anomaly_score", p)


def threshold_summary(df: DataFrame, p: float, relative_error: float = 0.0) -> DataFrame:
    """One row: ``scored_rows``, ``threshold``, ``flagged``."""
    n, threshold = score_threshold(df, p, relative_error)
    return df.agg(
        F.lit(n).cast("long").alias("scored_rows"),
        F.lit(threshold).alias("threshold"),
        F.count(F.when(F.col("anomaly_score") >= F.lit(threshold), 1)).cast("long").alias("flagged"),
    )
