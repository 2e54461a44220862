"""The whole chain from received frames to ranked anomalies.

Ingest publishes trades (keyed by their frame id) to the topic folder, the
lander writes the topic into NDJSON raw objects, the cleaner writes the clean
zone, scoring writes the scored dataset, and the serving query ranks the
flagged trades. Each stage reads what the previous stage wrote, exactly as
the separately scheduled jobs do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.config import DEFAULT_CENTRES, RAW_OBJECT_RECORDS, table_path, work_dir
from tickscope.operators.cleaning import clean_records, type_trade_text
from tickscope.operators.features import fit_category_index, with_time_features
from tickscope.operators.reports import ranked_anomalies
from tickscope.plans.ingest_job import run_feed_ingest_job
from tickscope.plans.scoring_job import score_features
from tickscope.plans.training_job import write_scored
from tickscope.sources.raw_zone import non_blank
from tickscope.sources.tables import read_table

TRADE_KEY = ("frame_id",)


def land_topic_folder(spark: SparkSession, topic_dir: str, raw_prefix: str,
                      max_records: int = RAW_OBJECT_RECORDS) -> None:
    """Copy topic payloads unparsed into NDJSON objects of at most ``max_records``
    lines, with an index that names the frame of each line."""
    records = spark.read.parquet(topic_dir)
    records.select("value").write.option("maxRecordsPerFile", max_records).text(f"{raw_prefix}/objects")
    records.select(F.col("key").cast("long").alias("frame_id"), F.col("value").alias("line")).write.parquet(f"{raw_prefix}/index")


def clean_landed_trades(spark: SparkSession, raw_prefix: str, clean_path: str) -> DataFrame:
    """Clean the landed lines keyed by their frame id; write the clean zone."""
    typed = type_trade_text(non_blank(spark.read.parquet(f"{raw_prefix}/index")), "line", TRADE_KEY)
    clean = clean_records(typed, keep=TRADE_KEY)
    clean.write.mode("errorifexists").parquet(clean_path)
    return spark.read.parquet(clean_path)


def run_feed_chain(spark: SparkSession, frames: DataFrame, work: str,
                   centres=DEFAULT_CENTRES, p: float = 0.99) -> DataFrame:
    """Frames to ranked anomalies, writing every intermediate zone under ``work``."""
    topic_dir = f"{work}/topic"
    raw_prefix = f"{work}/raw"
    run_feed_ingest_job(spark, frames, topic_dir)
    land_topic_folder(spark, f"{topic_dir}/ticker-trades", raw_prefix)
    clean = clean_landed_trades(spark, raw_prefix, f"{work}/clean")
    features = with_time_features(clean)
    index = fit_category_index(features)
    result = score_features(features, index, centres, p)
    write_scored(result.scored, index, f"{work}/scored", key=TRADE_KEY)
    scored = spark.read.parquet(f"{work}/scored")
    return ranked_anomalies(scored, tie_keys=TRADE_KEY, columns=("frame_id", "symbol", "ts", "anomaly_score"))


def feed_to_ranked_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ingest, landing, cleaning, scoring and ranking over the captured frames."""
    return run_feed_chain(spark, read_table(spark, sf_dir, "feed_frames"), work_dir(spark, "feed-chain"))
