"""Serving queries: stage the scored rows, load the serving table, inspect it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickscope.config import DEFAULT_CENTRES, table_path, work_dir
from tickscope.operators.features import fit_category_index, with_time_features
from tickscope.plans.cleaning_job import replace_clean_zone
from tickscope.plans.scoring_job import fixed_centre_scores, score_features
from tickscope.plans.serving_job import infer_columns, run_warehouse_load
from tickscope.plans.training_job import write_scored
from tickscope.sources.versions import current_version, make_current, new_version

SERVING_COLUMNS = (
    "object_key", "line_no", "symbol", "ts", "hour_of_day", "day_of_week",
    "cluster", "anomaly_score", "anomaly_prediction",
)
DEFAULT_TABLE = "scored_trades"


def stage_scored_rows(spark: SparkSession, sf_dir: str, files: int = 4) -> str:
    """Write the fixed-centre scored rows as Parquet files into a fresh stage."""
    stage = work_dir(spark, "stage")
    scored = fixed_centre_scores(spark, table_path(sf_dir, "raw_zone_lines")).scored
    scored.select(*SERVING_COLUMNS).repartition(files).write.parquet(stage)
    return stage


def load_serving_table(spark: SparkSession, stage: str, table: str = DEFAULT_TABLE,
                       columns=None) -> DataFrame:
    """Refresh ``table`` from ``stage`` and return the per-file load report."""
    return run_warehouse_load(spark, stage, table, work_dir(spark, f"table-{table}"), columns)


def warehouse_load(spark: SparkSession, sf_dir: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """Stage the scored rows, refresh the serving table from them, return the table."""
    load_serving_table(spark, stage_scored_rows(spark, sf_dir), table)
    return spark.table(table)


def inferred_table_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Columns and types the serving table gets from the staged files."""
    columns = infer_columns(spark, stage_scored_rows(spark, sf_dir))
    return spark.createDataFrame(
        [(i + 1, name, t) for i, (name, t) in enumerate(columns)],
        "ordinal int, column_name string, data_type string",
    )


def serving_table_preview(spark: SparkSession, sf_dir: str, n: int = 50, table: str = DEFAULT_TABLE) -> DataFrame:
    """Any ``n`` rows of the freshly loaded serving table."""
    warehouse_load(spark, sf_dir, table)
    return spark.table(table).limit(n)


def run_serving_refresh(spark: SparkSession, raw_path: str, clean_zone: str, scored_dataset: str, table: str,
                        table_location: str, centres=DEFAULT_CENTRES, layout: str = "lines") -> None:
    """Clean the raw zone, score it and refresh the serving table from the full scored dataset.

    ``clean_zone`` and ``scored_dataset`` keep their names from run to run; each
    run makes its own version the current one when it is complete.
    """
    features = with_time_features(replace_clean_zone(spark, raw_path, clean_zone, layout))
    index = fit_category_index(features)
    version = new_version(scored_dataset)
    write_scored(score_features(features, index, centres).scored, index, version)
    make_current(spark, scored_dataset, version)
    run_warehouse_load(spark, current_version(spark, scored_dataset), table, table_location)


def serving_refresh(spark: SparkSession, sf_dir: str, table: str = "served_trades") -> DataFrame:
    """Run the whole batch from the raw zone to the serving table and return the table."""
    places = (work_dir(spark, name) for name in ("clean-zone", "scored", f"table-{table}"))
    clean_zone, scored_dataset, location = places
    run_serving_refresh(spark, table_path(sf_dir, "raw_zone_lines"), clean_zone, scored_dataset, table, location)
    return spark.table(table)
