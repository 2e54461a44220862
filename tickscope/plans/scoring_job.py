"""Scoring clean trades against centres, with the exact or approximate threshold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickscope.config import DEFAULT_CENTRES, DEFAULT_QUANTILE
from tickscope.operators.features import (
    CATEGORY_COLUMNS,
    NUMERIC_FEATURES,
    CategoryIndex,
    feature_columns,
    fit_category_index,
    with_time_features,
)
from tickscope.operators.scoring import assign_and_score, flag, score_threshold
from tickscope.plans.cleaning_job import clean_trades
from tickscope.plans.staging import materialize


@dataclass
class ScoredTrades:
    """Scored rows plus what scoring them needed."""

    scored: DataFrame
    index: CategoryIndex
    centres: tuple[tuple[float, ...], ...]
    threshold: float
    rows: int


def clean_features(spark: SparkSession, raw_path: str, layout: str = "lines") -> DataFrame:
    """Clean trades with time features, materialised once for the passes that follow."""
    return materialize(spark, with_time_features(clean_trades(spark, raw_path, layout)), "clean-features")


def check_width(index: CategoryIndex, centres: Sequence[Sequence[float]]) -> None:
    """Fail clearly when the fitted encoding does not match the centres."""
    width = len(NUMERIC_FEATURES) + sum(index.size(c) for c in CATEGORY_COLUMNS)
    expected = {len(c) for c in centres}
    if expected != {width}:
        raise ValueError(
            f"feature width {width} (sides {index.labels.get('side')}, symbols "
            f"{index.labels.get('symbol')}) does not match centre width {sorted(expected)}"
        )


def score_features(features: DataFrame, index: CategoryIndex, centres: Sequence[Sequence[float]],
                   p: float = DEFAULT_QUANTILE, relative_error: float = 0.0) -> ScoredTrades:
    """Assign, score, compute the threshold over all rows, and flag.

    Scores are written once; the threshold's passes and whatever reads the result use them.
    """
    check_width(index, centres)
    scored = materialize(features.sparkSession, assign_and_score(features, feature_columns(index), centres), "scores")
    rows, threshold = score_threshold(scored, p, relative_error)
    return ScoredTrades(flag(scored, threshold), index, tuple(map(tuple, centres)), threshold, rows)


def fixed_centre_scores(spark: SparkSession, raw_path: str,
                        centres: Sequence[Sequence[float]] = DEFAULT_CENTRES,
                        p: float = DEFAULT_QUANTILE, relative_error: float = 0.0,
                        layout: str = "lines") -> ScoredTrades:
    """Clean the raw zone, fit labels, score against ``centres`` and flag."""
    features = clean_features(spark, raw_path, layout)
    index = fit_category_index(features)
    return score_features(features, index, centres, p, relative_error)
