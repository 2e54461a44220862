"""Queries over the raw zone: typing, cleaning, quarantine and counts."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickscope.config import table_path, work_dir
from tickscope.operators.cleaning import is_training_row, outcome_counts, with_outcome
from tickscope.operators.features import (
    CATEGORY_COLUMNS,
    category_index_table,
    collect_category_index,
    feature_array,
    with_time_features,
)
from tickscope.plans.cleaning_job import (
    RECORD_KEY,
    clean_trades,
    replace_clean_zone,
    run_quarantine_job,
    typed_raw_records,
)
from tickscope.functions.json_fields import is_object, parse_object
from tickscope.plans.staging import materialize
from tickscope.sources.raw_zone import non_blank, read_raw_zone

# Field that stands for lines which are no JSON object.
CORRUPT = "_corrupt_record"


def infer_raw_schema(spark: SparkSession, lines: DataFrame) -> list[tuple[str, str]]:
    """Infer the raw records' schema as the cleaning job reports it.

    Spark's JSON reader takes the lines that are one JSON object straight from
    the raw zone, so nothing is copied and names that differ only in case stay
    apart. Other non-blank lines only add the corrupt-record column. Returns
    ``(field, type)`` pairs.
    """
    records = non_blank(lines).select("line", is_object(parse_object(F.col("line"), ())).alias("whole"))
    text = getattr(records.where("whole").select("line")._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    schema = StructType.fromJson(json.loads(spark.read.option("allowSingleQuotes", False)._jreader.json(text).schema().json()))
    fields = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    if not records.where("NOT whole").isEmpty() and all(name != CORRUPT for name, _ in fields):
        fields.append((CORRUPT, "string"))
    print("raw schema:")
    print("\n".join(f" |-- {name}: {data_type}" for name, data_type in fields))
    return fields


def raw_schema_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per top-level field of the raw records with its inferred type."""
    fields = infer_raw_schema(spark, read_raw_zone(spark, _raw(sf_dir)))
    return spark.createDataFrame(fields, "field string, data_type string")


def _raw(sf_dir: str) -> str:
    return table_path(sf_dir, "raw_zone_lines")


def typed_raw_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every non-blank raw line typed; values that do not convert are NULL."""
    return typed_raw_records(spark, _raw(sf_dir))


def raw_zone_cleaning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace a clean zone with the raw zone's clean trades and return its rows."""
    return replace_clean_zone(spark, _raw(sf_dir), work_dir(spark, "clean-zone"))


def raw_reject_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write rejected records to a quarantine folder and return them."""
    path = work_dir(spark, "quarantine")
    run_quarantine_job(spark, _raw(sf_dir), path)
    return spark.read.parquet(path)


def reject_reason_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Record count per cleaning outcome."""
    return outcome_counts(typed_raw_records(spark, _raw(sf_dir)))


def clean_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw, clean and training record counts in one pass over the raw zone."""
    typed = with_time_features(with_outcome(typed_raw_records(spark, _raw(sf_dir))))
    is_clean = F.col("outcome") == "clean"
    return typed.agg(
        F.count(F.lit(1)).cast("long").alias("raw_records"),
        F.count(F.when(is_clean, 1)).cast("long").alias("clean_records"),
        F.count(F.when(is_clean & is_training_row(), 1)).cast("long").alias("training_records"),
    )


def time_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """UTC hour of day and day of week of each clean trade."""
    return with_time_features(clean_trades(spark, _raw(sf_dir))).select(
        *RECORD_KEY, "ts", "hour_of_day", "day_of_week"
    )


def category_index_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Side and symbol label indexes fitted on the clean trades."""
    return category_index_table(clean_trades(spark, _raw(sf_dir)), CATEGORY_COLUMNS)


def feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each clean trade's unscaled feature vector."""
    features = materialize(spark, with_time_features(clean_trades(spark, _raw(sf_dir))), "clean-features")
    index = collect_category_index(category_index_table(features))
    return features.select(*RECORD_KEY, feature_array(index).alias("features"))
