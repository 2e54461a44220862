"""Queries over trades scored against the default fixed centres.

Fixed centres make scoring reproducible; the same code serves a fitted model
(see :mod:`tickscope.plans.training_job`). The reports stand in for the
serving table's dashboards and ad-hoc queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.config import APPROX_RELATIVE_ERROR, DEFAULT_QUANTILE, table_path, work_dir
from tickscope.operators import reports
from tickscope.operators.scoring import approx_quantile
from tickscope.plans.cleaning_job import RECORD_KEY
from tickscope.plans.scoring_job import ScoredTrades, fixed_centre_scores
from tickscope.sources.tables import read_table

SCORED_COLUMNS = (
    "object_key", "line_no", "symbol", "ts", "hour_of_day", "day_of_week",
    "cluster", "anomaly_score", "anomaly_prediction",
)


def _scored(spark: SparkSession, sf_dir: str) -> ScoredTrades:
    return fixed_centre_scores(spark, table_path(sf_dir, "raw_zone_lines"))


def score_with_fixed_centres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nearest default centre, distance to it and the exact 0.99 flag per clean trade."""
    return _scored(spark, sf_dir).scored.select(*SCORED_COLUMNS)


def score_threshold_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The exact 0.99-quantile score, the row count and how many rows it flags."""
    result = _scored(spark, sf_dir)
    return result.scored.agg(
        F.lit(result.rows).cast("long").alias("scored_rows"),
        F.lit(result.threshold).alias("threshold"),
        F.count(F.when(F.col("anomaly_prediction") == 1, 1)).cast("long").alias("flagged"),
    )


def score_threshold_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The approximate 0.99 quantile with relative error 0.01, and its flag count."""
    scored = _scored(spark, sf_dir).scored
    rows, threshold = approx_quantile(scored, "anomaly_score", DEFAULT_QUANTILE, APPROX_RELATIVE_ERROR)
    return scored.agg(
        F.lit(rows).cast("long").alias("scored_rows"),
        F.lit(threshold).alias("threshold"),
        F.count(F.when(F.col("anomaly_score") >= F.lit(threshold), 1)).cast("long").alias("flagged"),
    )


def cluster_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trades and flagged trades per assigned cluster."""
    return reports.cluster_sizes(_scored(spark, sf_dir).scored)


def flagged_trades_ranked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All flagged trades, highest score first, with their rank."""
    return reports.ranked_anomalies(_scored(spark, sf_dir).scored)


def top_anomalies(spark: SparkSession, sf_dir: str, k: int = 100) -> DataFrame:
    """The k highest-scoring flagged trades."""
    return reports.top_anomalies(_scored(spark, sf_dir).scored, k)


def top_anomalies_per_symbol(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Each symbol's k highest-scoring trades with their flag."""
    return reports.top_per_symbol(_scored(spark, sf_dir).scored, k)


def anomalies_by_symbol(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trades, anomalies, rate and top score per symbol."""
    return reports.anomaly_summary(_scored(spark, sf_dir).scored, ["symbol"])


def anomalies_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trades, anomalies, rate and top score per UTC hour."""
    return reports.anomaly_summary(_scored(spark, sf_dir).scored, ["hour_of_day"])


def anomalies_by_weekday_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trades, anomalies, rate and top score per UTC weekday and hour."""
    return reports.anomaly_summary(_scored(spark, sf_dir).scored, ["day_of_week", "hour_of_day"])


def run_monitor_job(scored: DataFrame, monitor_path: str, bucket: str = "1 hour") -> DataFrame:
    """Write the dashboard's monitoring table and return it as written."""
    monitor = reports.anomaly_monitor(scored, bucket)
    monitor.write.mode("errorifexists").parquet(monitor_path)
    return scored.sparkSession.read.parquet(monitor_path)


def anomaly_monitor(spark: SparkSession, sf_dir: str, bucket: str = "1 hour") -> DataFrame:
    """Per-symbol, per-bucket anomaly monitor, written for the dashboard."""
    return run_monitor_job(_scored(spark, sf_dir).scored, work_dir(spark, "monitor"), bucket)


def enrich_anomalies_with_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flagged trades joined to the product list."""
    flagged = (
        _scored(spark, sf_dir).scored.where(F.col("anomaly_prediction") == 1)
        .select(*RECORD_KEY, "symbol", "ts", "anomaly_score")
    )
    return reports.enrich_with_products(flagged, read_table(spark, sf_dir, "products"))
