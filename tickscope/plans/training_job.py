"""Training and scoring jobs: fit the model, score, flag, save and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.config import DEFAULT_K, DEFAULT_QUANTILE, DEFAULT_SEED
from tickscope.operators.cleaning import clean_records, training_rows
from tickscope.operators.features import (
    CATEGORY_COLUMNS,
    CategoryIndex,
    feature_array,
    label_index,
    one_hot,
    with_time_features,
)
from tickscope.operators.model import AnomalyModel, fit_pipeline, pipeline_parts, save_pipeline
from tickscope.operators.scoring import assign_and_score, flag
from tickscope.plans.cleaning_job import RECORD_KEY, read_clean_zone
from tickscope.plans.scoring_job import check_width, score_features

EXPORT_COLUMNS = (
    "price", "volume", "side", "symbol", "timestamp", "ts", "hour_of_day", "day_of_week",
    "side_index", "symbol_index", "side_ohe", "symbol_ohe", "features",
    "cluster", "anomaly_score", "anomaly_prediction",
)


def export_layout(scored: DataFrame, index: CategoryIndex, key=RECORD_KEY) -> DataFrame:
    """The full scored layout: indexes, one-hot slots and features as arrays."""
    extra = {}
    for c in CATEGORY_COLUMNS:
        labels = index.labels.get(c, ())
        extra[f"{c}_index"] = label_index(c, labels)
        extra[f"{c}_ohe"] = F.array(*one_hot(c, labels))
    extra["features"] = feature_array(index)
    return scored.withColumns(extra).select(*key, *EXPORT_COLUMNS)


def write_scored(scored: DataFrame, index: CategoryIndex, output_path: str, key=RECORD_KEY) -> None:
    """Write the scored dataset as Parquet to ``output_path``, a new version folder."""
    export_layout(scored, index, key).write.mode("errorifexists").parquet(output_path)


def _check_apart(model_path: str, output_path: str) -> None:
    m, o = model_path.rstrip("/") + "/", output_path.rstrip("/") + "/"
    if o.startswith(m) or m.startswith(o):
        raise ValueError("keep the scored output outside the model folder; saving a model replaces it")


def run_training_job(spark: SparkSession, clean_path: str, model_path: str, output_path: str,
                     k: int = DEFAULT_K, seed: int = DEFAULT_SEED, p: float = DEFAULT_QUANTILE,
                     relative_error: float = 0.0, fmt: str = "parquet") -> AnomalyModel:
    """Fit on every clean trade, score, flag, save model and threshold, export scores."""
    _check_apart(model_path, output_path)
    training = training_rows(with_time_features(read_clean_zone(spark, clean_path, fmt)))
    rows = training.count()
    print(f"training rows: {rows}")
    if rows == 0:
        raise ValueError(f"no training rows in {clean_path}")
    pipeline = fit_pipeline(training, k, seed)
    index, centres = pipeline_parts(pipeline)
    result = score_features(training, index, centres, p, relative_error)
    print(f"anomaly threshold (quantile {p}): {result.threshold}")
    model = AnomalyModel(index, centres, result.threshold, p, relative_error, rows)
    save_pipeline(pipeline, model_path)
    model.save(spark, model_path)
    write_scored(result.scored, index, output_path)
    return model


def score_with_model(features: DataFrame, model: AnomalyModel) -> DataFrame:
    """Score clean trades (with time features) against a loaded model."""
    check_width(model.index, model.centres)
    from tickscope.operators.features import feature_columns

    scored = assign_and_score(features, feature_columns(model.index), model.centres)
    return flag(scored, model.threshold)


def clean_features_of(typed: DataFrame, keep) -> DataFrame:
    """Clean typed records with time features."""
    return with_time_features(clean_records(typed, keep=keep))
