"""Materialising intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickscope.config import work_dir


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Used where a result feeds several passes (label fit, threshold, scoring):
    the expensive upstream work runs once, the lineage is cut, and a lost
    executor costs a re-read instead of a recomputation.
    """
    path = work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
