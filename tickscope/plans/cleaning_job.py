"""The cleaning job: raw zone in, typed and validated clean zone out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickscope.operators.cleaning import (
    TYPED_COLUMNS,
    clean_records,
    rejected_records,
    type_trade_text,
)
from tickscope.sources.raw_zone import non_blank, read_raw_zone
from tickscope.sources.versions import current_version, make_current, new_version

RECORD_KEY = ("object_key", "line_no")


def typed_raw_records(spark: SparkSession, raw_path: str, layout: str = "lines",
                      keep_line: bool = False) -> DataFrame:
    """Every non-blank raw line typed as a trade record, keyed by object and line."""
    lines = non_blank(read_raw_zone(spark, raw_path, layout))
    keep = (*RECORD_KEY, "line") if keep_line else RECORD_KEY
    return type_trade_text(lines, "line", keep)


def clean_trades(spark: SparkSession, raw_path: str, layout: str = "lines") -> DataFrame:
    """Clean trades of the raw zone (lazy)."""
    return clean_records(typed_raw_records(spark, raw_path, layout), keep=RECORD_KEY)


def run_cleaning_job(spark: SparkSession, raw_path: str, clean_path: str,
                     layout: str = "lines", fmt: str = "parquet") -> int:
    """Write a new clean zone at ``clean_path`` from the clean raw records.

    The clean zone is replaced by version: each run writes a new folder (an
    existing one is refused, never deleted) and readers switch to it. Reads the
    raw zone once with a declared schema, counts the clean rows with an
    observation on the write itself (no second scan) and prints the count.
    Duplicates are kept. Parquet is the default format because NDJSON output
    cuts timestamps to milliseconds.
    """
    clean = clean_trades(spark, raw_path, layout)
    seen = Observation("clean_zone")
    (
        clean.observe(seen, F.count(F.lit(1)).alias("rows"))
        .write.mode("errorifexists")
        .format(fmt)
        .save(clean_path)
    )
    rows = int(seen.get["rows"])
    print(f"clean rows written to {clean_path}: {rows}")
    return rows


def read_clean_zone(spark: SparkSession, clean_path: str, fmt: str = "parquet") -> DataFrame:
    """Read a clean zone written by :func:`run_cleaning_job`."""
    schema = (
        "object_key string, line_no int, symbol string, price double, volume double, "
        "side string, timestamp string, ts timestamp"
    )
    return spark.read.schema(schema).format(fmt).load(clean_path).select(*RECORD_KEY, *TYPED_COLUMNS)


def replace_clean_zone(spark: SparkSession, raw_path: str, clean_zone: str, layout: str = "lines") -> DataFrame:
    """Clean the raw zone into a new version of the zone named ``clean_zone`` and return what readers now see."""
    version = new_version(clean_zone)
    run_cleaning_job(spark, raw_path, version, layout)
    make_current(spark, clean_zone, version)
    return read_clean_zone(spark, current_version(spark, clean_zone))


def run_quarantine_job(spark: SparkSession, raw_path: str, quarantine_path: str,
                       layout: str = "lines") -> int:
    """Write every rejected raw record with its reason and original line."""
    typed = typed_raw_records(spark, raw_path, layout, keep_line=True)
    rejected = rejected_records(typed, keep=(*RECORD_KEY, "line"))
    seen = Observation("quarantine")
    (
        rejected.select(*RECORD_KEY, "reason", "line")
        .observe(seen, F.count(F.lit(1)).alias("rows"))
        .write.mode("errorifexists")
        .parquet(quarantine_path)
    )
    rows = int(seen.get["rows"])
    print(f"rejected records written to {quarantine_path}: {rows}")
    return rows
