"""A registry of published anomaly models, and scoring with the one in force at a record's time."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.operators.features import NUMERIC_FEATURES
from tickscope.operators.ingest import decode_topic_payloads
from tickscope.plans.training_job import clean_features_of
from tickscope.sources.versions import child_names
from tickscope.streaming.jobs import write_batch_once
from tickscope.streaming.runner import run_stream

MODEL_SCHEMA = (
    "model_no int, published_at timestamp, side_labels array<string>, symbol_labels array<string>, "
    "centres array<array<double>>, threshold double"
)
RECORD_KEY = ("partition", "offset")


def published_models(spark: SparkSession, registry: str) -> DataFrame:
    """All models of the registry, one row each."""
    return spark.read.schema(MODEL_SCHEMA).option("recursiveFileLookup", True).parquet(registry)


def with_model_in_force(rows: DataFrame, models: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Adds to each row the model published last at or before its time; rows before the first model are dropped.

    Only the models' numbers and times reach the driver. Of models published at
    the same moment the last one counts.
    """
    published = models.select("model_no", F.unix_micros("published_at").alias("at")).orderBy("at", "model_no").collect()
    times, numbers = F.array(*(F.lit(r.at) for r in published)), F.array(*(F.lit(r.model_no) for r in published))
    earlier = F.size(F.filter(times, lambda at: at <= F.unix_micros(time_col)))
    return rows.withColumn("model_no", F.when(earlier > 0, F.get(numbers, earlier - 1))).join(models.drop("published_at"), "model_no")


def score_with_own_model(features: DataFrame) -> DataFrame:
    """Score clean trades, each against the model in its own row.

    Distances are summed up left to right over the slots, so scores equal those
    of :func:`tickscope.operators.scoring.assign_and_score` bit for bit.
    """
    def slots(column: str):
        return F.transform(f"{column}_labels", lambda label: (label == F.col(column)).cast("double"))

    vector = F.concat(F.array(*(F.col(c).cast("double") for c in NUMERIC_FEATURES)), slots("side"), slots("symbol"))

    def distance(centre):
        squares = F.zip_with("_vector", centre, lambda x, c: (x - c) * (x - c))
        return F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)

    scored = features.withColumn("_vector", vector).withColumn("_d2", F.transform("centres", distance))
    nearest = F.array_min("_d2")
    return scored.withColumns({
        "cluster": (F.array_position("_d2", nearest) - 1).cast("int"),
        "anomaly_score": F.sqrt(nearest),
        "anomaly_prediction": (F.sqrt(nearest) >= F.col("threshold")).cast("int"),
    }).drop("_vector", "_d2")


def model_rollover_stream(records: DataFrame, registry: str, out_dir: str, checkpoint: str, every: str | None = None) -> None:
    """Score topic records as they arrive, each with the model in force at its own time.

    Every micro-batch looks the registry up anew, so a model published meanwhile
    counts from the next batch on, without a restart. Each batch is appended
    once: partition, offset, model_no, cluster, anomaly_score, anomaly_prediction.
    """
    def score(batch: DataFrame, batch_id: int) -> None:
        typed = decode_topic_payloads(batch.withColumnRenamed("timestamp", "sent_at"), (*RECORD_KEY, "sent_at"))
        features = clean_features_of(typed, (*RECORD_KEY, "sent_at"))
        scored = score_with_own_model(with_model_in_force(features, published_models(batch.sparkSession, registry), "sent_at"))
        columns = scored.select(*RECORD_KEY, "model_no", "cluster", "anomaly_score", "anomaly_prediction")
        write_batch_once(columns, f"{out_dir.rstrip('/')}/batch={batch_id:012d}", lambda w, path: w.parquet(path))

    run_stream(records.writeStream.foreachBatch(score), checkpoint, every)
