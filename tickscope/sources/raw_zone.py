"""The raw zone: append-only NDJSON objects of trade records.

Inside the library the raw zone is a DataFrame of lines keyed by
``(object_key, line_no)``. It comes either from a captured lines table or from
the NDJSON objects themselves. Objects are small by construction (the lander
flushes a bounded number of records per object), so an object is read whole
and split into numbered lines inside its task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_COLUMNS = ("object_key", "line_no", "line")


def read_raw_objects(spark: SparkSession, raw_path: str) -> DataFrame:
    """Read every NDJSON object under ``raw_path`` as numbered lines."""
    objects = (
        spark.read.option("wholetext", True)
        .option("recursiveFileLookup", True)
        .text(raw_path)
        .select(F.col("_metadata.file_path").alias("object_key"), "value")
    )
    return objects.select(
        "object_key",
        F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"),
    ).select(
        "object_key",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
    )


def read_raw_zone(spark: SparkSession, raw_path: str, layout: str = "lines") -> DataFrame:
    """Read the raw zone.

    ``layout="lines"`` reads a Parquet table of ``object_key, line_no, line``;
    ``layout="ndjson"`` reads the NDJSON objects under the folder.
    """
    if layout == "lines":
        return (
            spark.read.schema("object_key string, line_no int, line string")
            .parquet(raw_path)
            .select(*LINES_COLUMNS)
        )
    if layout == "ndjson":
        return read_raw_objects(spark, raw_path)
    raise ValueError(f"unknown raw-zone layout {layout!r}; use 'lines' or 'ndjson'")


def non_blank(lines: DataFrame) -> DataFrame:
    """Drop blank lines, which hold no record."""
    return lines.where(~F.col("line").rlike(r"^\s*$"))
