"""Rewriting the raw zone's many small objects into few large files per landing day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.config import work_dir
from tickscope.functions.times import utc_date
from tickscope.sources.tables import read_table

TARGET_FILE_BYTES = 256 * 1024 * 1024


def run_compaction_job(lines: DataFrame, compacted_path: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Copy raw lines as they are into files of about ``target_bytes`` of text, by landing day.

    ``compacted_path`` is a new folder; the raw objects stay untouched. Every
    line keeps the object and line number it came from.
    """
    rows = lines.select("object_key", "line_no", "line", utc_date("last_modified").alias("landed_on"))
    size = F.sum(F.octet_length("line") + F.octet_length("object_key"))
    days = rows.groupBy("landed_on").agg(F.greatest(F.ceil(size / target_bytes), F.lit(1)).alias("files"))
    files = days.agg(F.sum("files")).first()[0] or 1
    dealt = rows.join(days, "landed_on").withColumn("file", F.pmod(F.xxhash64("object_key"), F.col("files"))).drop("files")
    dealt.repartitionByRange(files, "landed_on", "file").drop("file").write.partitionBy("landed_on").parquet(compacted_path)
    return lines.sparkSession.read.schema(rows.schema).parquet(compacted_path)


def raw_zone_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The raw zone in large files per landing day, read back."""
    return run_compaction_job(read_table(spark, sf_dir, "raw_zone_lines"), work_dir(spark, "compacted-raw-zone"))
