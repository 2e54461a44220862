"""Queries over captured feed frames and topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.config import work_dir
from tickscope.operators.cleaning import clean_records
from tickscope.operators.ingest import (
    decode_frames,
    decode_topic_payloads,
    frames_with_drop_reason,
    subscribed_frames,
)
from tickscope.plans.ingest_job import run_feed_ingest_job, run_frame_quarantine_job
from tickscope.sources.tables import read_table


def frame_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The six ticker fields of every frame that is a JSON object."""
    decoded = decode_frames(read_table(spark, sf_dir, "feed_frames"))
    return decoded.where("is_object").drop("is_object")


def feed_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize frames into trades and publish them to a topic folder."""
    topic_path = work_dir(spark, "topic")
    return run_feed_ingest_job(spark, read_table(spark, sf_dir, "feed_frames"), topic_path)


def frame_drop_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Frame count per first failed ingest rule (or kept)."""
    frames = frames_with_drop_reason(read_table(spark, sf_dir, "feed_frames"), ["frame_id"])
    return frames.groupBy("reason").agg(F.count(F.lit(1)).alias("frames"))


def frame_reject_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every dropped frame with its reason to a quarantine folder."""
    path = work_dir(spark, "frame-quarantine")
    run_frame_quarantine_job(spark, read_table(spark, sf_dir, "feed_frames"), path)
    return spark.read.parquet(path)


def subscribed_product_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ticker frames for traded products the frame's own session subscribed to."""
    decoded = decode_frames(read_table(spark, sf_dir, "feed_frames"), ["frame_id", "conn_id"])
    sessions = read_table(spark, sf_dir, "feed_sessions")
    return subscribed_frames(decoded, sessions).select("frame_id", "conn_id", "product_id")


def topic_payload_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every topic record's payload as a typed trade record."""
    decoded = decode_topic_payloads(read_table(spark, sf_dir, "topic_records"))
    return decoded.drop("ts")



def late_trades(spark: SparkSession, sf_dir: str, min_delay_seconds: int = 60) -> DataFrame:
    """Clean topic trades whose trade time lies well before the record's send time.

    Late trades fall in the bucket of their own trade time, so a dashboard
    bucket can change long after it closed; this report shows how late.
    """
    records = read_table(spark, sf_dir, "topic_records").withColumnRenamed("timestamp", "sent_at")
    keep = ("partition", "offset", "sent_at")
    clean = clean_records(decode_topic_payloads(records, keep), keep=keep)
    delay = (F.unix_micros("sent_at") - F.unix_micros("ts")) / F.lit(1_000_000)
    return (
        clean.select("partition", "offset", "symbol", "ts", "sent_at", delay.alias("delay_seconds"))
        .where(F.col("delay_seconds") >= F.lit(min_delay_seconds))
    )
