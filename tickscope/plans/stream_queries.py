"""Streaming queries run over everything available, then read back.

Each query starts from a fresh checkpoint, processes all input with an
available-now trigger, stops, and returns what its sink holds. Running the
same job again on the same checkpoint picks up only new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.config import table_path, work_dir
from tickscope.operators.model import AnomalyModel
from tickscope.plans.landing_job import committed_positions, run_landing_from_commits
from tickscope.plans.model_queries import save_fixed_centre_model
from tickscope.sources.tables import read_table
from tickscope.sources.versions import current_version, make_current, new_version
from tickscope.streaming import jobs
from tickscope.streaming.sources import frame_stream, published_stream, raw_line_stream, topic_stream


def feed_ingest_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the captured frames as a stream and return the published trades."""
    topic_dir = work_dir(spark, "topic")
    checkpoint = work_dir(spark, "ingest-checkpoint")
    jobs.feed_ingest_stream(frame_stream(spark, table_path(sf_dir, "feed_frames")), topic_dir, checkpoint)
    return jobs.read_published_trades(spark, topic_dir)


def live_trades_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Carry the feed through the topic into the raw zone, with each exchange trade once."""
    topic, raw_prefix = work_dir(spark, "topic"), work_dir(spark, "raw-zone")
    jobs.publish_trades_once(frame_stream(spark, table_path(sf_dir, "feed_frames")), topic, work_dir(spark, "publish-checkpoint"))
    jobs.land_trades_once(published_stream(spark, topic), raw_prefix, work_dir(spark, "landing-checkpoint"))
    return jobs.read_landed_trades(spark, raw_prefix)


def topic_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the topic from the earliest offset into NDJSON raw objects."""
    raw_prefix = work_dir(spark, "raw-zone")
    checkpoint = work_dir(spark, "landing-checkpoint")
    jobs.topic_landing_stream(topic_stream(spark, table_path(sf_dir, "topic_records")), raw_prefix, checkpoint)
    return jobs.read_landing_index(spark, raw_prefix)


def raw_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace a clean zone by replaying the raw zone as a stream with a fresh checkpoint."""
    return replay_clean_zone(spark, table_path(sf_dir, "raw_zone_lines"), work_dir(spark, "clean-zone"))


def replay_clean_zone(spark: SparkSession, raw_path: str, clean_zone: str) -> DataFrame:
    """Rebuild the zone named ``clean_zone`` from all raw lines; readers see it once the replay is complete."""
    version = new_version(clean_zone)
    jobs.raw_replay_stream(raw_line_stream(spark, raw_path), version, work_dir(spark, "replay-checkpoint"))
    make_current(spark, clean_zone, version)
    return spark.read.parquet(current_version(spark, clean_zone))


def _fixed_model(spark: SparkSession, sf_dir: str) -> AnomalyModel:
    model_path = work_dir(spark, "model")
    save_fixed_centre_model(spark, table_path(sf_dir, "raw_zone_lines"), model_path)
    return AnomalyModel.load(spark, model_path)


def stream_score_with_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the topic as a stream with a stored model loaded once."""
    model = _fixed_model(spark, sf_dir)
    out = work_dir(spark, "topic-scores")
    checkpoint = work_dir(spark, "scoring-checkpoint")
    jobs.scored_topic_stream(topic_stream(spark, table_path(sf_dir, "topic_records")), model, out, checkpoint)
    return spark.read.parquet(out)


def anomaly_monitor_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-symbol, per-hour anomaly monitor maintained over the scored topic stream."""
    model = _fixed_model(spark, sf_dir)
    updates = work_dir(spark, "monitor-updates")
    checkpoint = work_dir(spark, "monitor-checkpoint")
    jobs.monitor_stream(topic_stream(spark, table_path(sf_dir, "topic_records")), model, updates, checkpoint)
    return jobs.current_monitor(spark, updates)


def live_anomaly_alerts(spark: SparkSession, sf_dir: str, every: str | None = None) -> DataFrame:
    """An alert for each anomalous trade, raised while frames arrive.

    With ``every`` the job runs on at that interval until it is stopped.
    """
    alerts = work_dir(spark, "alerts")
    frames = frame_stream(spark, table_path(sf_dir, "feed_frames"))
    jobs.alert_stream(frames, _fixed_model(spark, sf_dir), work_dir(spark, "topic"), alerts, work_dir(spark, "alerts-checkpoint"), every)
    return spark.read.parquet(alerts).drop("batch")


def landing_restart_from_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume landing from the raw-landing group's committed positions."""
    return run_landing_from_commits(
        spark,
        read_table(spark, sf_dir, "topic_records"),
        read_table(spark, sf_dir, "consumer_offsets"),
        work_dir(spark, "raw-zone"),
        work_dir(spark, "commits"),
    )


def consumer_lag(spark: SparkSession, sf_dir: str, group: str = "raw-landing",
                 topic: str = "ticker-trades") -> DataFrame:
    """Per topic partition: the end offset, the group's committed position and the lag.

    A partition the group never committed has no position and no lag.
    """
    records = read_table(spark, sf_dir, "topic_records").where(F.col("topic") == topic)
    ends = records.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))
    positions = committed_positions(read_table(spark, sf_dir, "consumer_offsets"), group, topic)
    return ends.join(positions, "partition", "full_outer").select(
        F.col("partition"),
        F.col("end_offset"),
        F.col("position").alias("committed_offset"),
        (F.col("end_offset") - F.col("position")).alias("lag"),
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# for the lines a full landing writes, the records a resumed landing takes and
# the consumer lag report.
LANDED_LINES_SQL = """
SELECT partition, "offset", decode(value) AS line
FROM topic_records
WHERE topic = 'ticker-trades' AND value IS NOT NULL
"""

LANDING_FROM_COMMITS_SQL = """
WITH ranked AS (
    SELECT partition, committed_offset,
           row_number() OVER (PARTITION BY partition
                              ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM consumer_offsets
    WHERE group_id = 'raw-landing' AND topic = 'ticker-trades'
), positions AS (
    SELECT partition, committed_offset AS position FROM ranked WHERE rn = 1
)
SELECT r.partition, r."offset", decode(r.value) AS line
FROM topic_records r JOIN positions p ON r.partition = p.partition
WHERE r.topic = 'ticker-trades' AND r.value IS NOT NULL AND r."offset" >= p.position
"""

CONSUMER_LAG_SQL = """
WITH ranked AS (
    SELECT partition, committed_offset,
           row_number() OVER (PARTITION BY partition
                              ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM consumer_offsets
    WHERE group_id = 'raw-landing' AND topic = 'ticker-trades'
), positions AS (
    SELECT partition, committed_offset FROM ranked WHERE rn = 1
), ends AS (
    SELECT partition, max("offset") + 1 AS end_offset
    FROM topic_records WHERE topic = 'ticker-trades' GROUP BY partition
)
SELECT coalesce(e.partition, p.partition) AS partition, e.end_offset, p.committed_offset,
       e.end_offset - p.committed_offset AS lag
FROM ends e FULL OUTER JOIN positions p ON e.partition = p.partition
"""
