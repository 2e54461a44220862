"""The ingest job: frames in, trade payloads on the topic out."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickscope.operators.ingest import encode_trades, frames_with_drop_reason, ingest_frames, published_trades

def run_feed_ingest_job(spark: SparkSession, frames: DataFrame, topic_path: str | None = None,
                        topic: str = "ticker-trades", brokers: str | None = None) -> DataFrame:
    """Ingest frames, publish the trades as UTF-8 JSON records and return them.

    With ``brokers`` the records go to the Kafka ``topic``. Without, each run
    adds a folder of records under ``topic_path/<topic>``, which any file or
    stream reader can consume, and the trades are read back from there.
    """
    if not brokers and topic_path is None:
        raise ValueError("give either brokers or a topic folder")
    trades = ingest_frames(frames)
    seen = Observation("ingest")
    writer = encode_trades(trades).observe(seen, F.count(F.lit(1)).alias("trades")).write
    run = f"{(topic_path or '').rstrip('/')}/{topic}/run={uuid.uuid4().hex}"
    if brokers:
        writer.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic).save()
    else:
        writer.parquet(run)
    print(f"trades published to {topic}: {seen.get['trades']}")
    return trades if brokers else published_trades(spark.read.parquet(run))


def run_frame_quarantine_job(spark: SparkSession, frames: DataFrame, quarantine_path: str) -> int:
    """Write every frame that ingest drops, with the first rule it fails."""
    keep = ["frame_id", "conn_id", "received_at", "value"]
    rejected = (
        frames_with_drop_reason(frames, keep)
        .where(F.col("reason") != "kept")
        .select("frame_id", "conn_id", "received_at", "reason", "value")
    )
    seen = Observation("frame_quarantine")
    rejected.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(quarantine_path)
    rows = int(seen.get["rows"])
    print(f"dropped frames written to {quarantine_path}: {rows}")
    return rows
