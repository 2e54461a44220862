"""Streams equal batch, across micro-batches and restarts from the checkpoint."""

import os
import shutil
from dataclasses import replace

from pyspark.sql import functions as F

from tickscope.operators.ingest import ingest_frames
from tickscope.plans.cleaning_job import clean_trades
from tickscope.sources.tables import read_table
from tickscope.streaming import jobs
from tickscope.streaming.sources import frame_stream, raw_line_stream, topic_stream


def _split(df, key, parts, folder):
    """Write ``df`` as ``parts`` files ordered by ``key``; return their folders."""
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    out = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond &= F.col(key) > edges[i]
        if edges[i + 1] is not None:
            cond &= F.col(key) <= edges[i + 1]
        path = os.path.join(folder, f"part{i}")
        df.where(cond).coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _arrive(parts, source):
    """Copy staged parts into the stream's source folder (new files arrive)."""
    os.makedirs(source, exist_ok=True)
    for part in parts:
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                shutil.copyfile(os.path.join(part, name), os.path.join(source, f"{os.path.basename(part)}-{name}"))


def test_feed_ingest_stream_restart_equals_batch(spark, odd_dir, scratch):
    frames = read_table(spark, odd_dir, "feed_frames")
    parts = _split(frames, "frame_id", 3, os.path.join(scratch, "staged"))
    source, topic, ckpt = (os.path.join(scratch, d) for d in ("source", "topic", "ckpt"))
    _arrive(parts[:2], source)
    jobs.feed_ingest_stream(frame_stream(spark, source, max_files=1), topic, ckpt)
    first = jobs.read_published_trades(spark, topic).count()
    _arrive(parts[2:], source)
    jobs.feed_ingest_stream(frame_stream(spark, source, max_files=1), topic, ckpt)
    published = jobs.read_published_trades(spark, topic)
    batch = ingest_frames(frames)
    assert 0 < first < published.count() == batch.count()
    assert published.select("frame_id").distinct().count() == published.count()
    assert published.exceptAll(batch.select(*published.columns)).count() == 0


def test_topic_landing_restart_lands_each_record_once(spark, odd_dir, scratch):
    records = read_table(spark, odd_dir, "topic_records")
    parts = _split(records.withColumn("seq", F.monotonically_increasing_id()), "seq", 3,
                   os.path.join(scratch, "staged"))
    source, raw, ckpt = (os.path.join(scratch, d) for d in ("source", "raw", "ckpt"))
    _arrive(parts[:1], source)
    jobs.topic_landing_stream(topic_stream(spark, source, max_files=1), raw, ckpt, max_records=7)
    _arrive(parts[1:], source)
    jobs.topic_landing_stream(topic_stream(spark, source, max_files=1), raw, ckpt, max_records=7)
    landed = jobs.read_landing_index(spark, raw)
    expected = records.where(F.col("value").isNotNull())
    assert landed.count() == expected.count()
    assert landed.select("partition", "offset").distinct().count() == landed.count()
    per_file = spark.read.text(raw).groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in per_file) <= 7
    assert sum(r["count"] for r in per_file) == expected.count()


def test_raw_replay_equals_batch_cleaning(spark, odd_dir, scratch):
    lines = read_table(spark, odd_dir, "raw_zone_lines")
    parts = _split(lines.withColumn("seq", F.monotonically_increasing_id()), "seq", 2, os.path.join(scratch, "staged"))
    source, clean, ckpt = (os.path.join(scratch, d) for d in ("source", "clean", "ckpt"))
    _arrive(parts[:1], source)
    jobs.raw_replay_stream(raw_line_stream(spark, source), clean, ckpt)
    _arrive(parts[1:], source)
    jobs.raw_replay_stream(raw_line_stream(spark, source), clean, ckpt)
    replayed = spark.read.parquet(clean)
    batch = clean_trades(spark, os.path.join(odd_dir, "raw_zone_lines.parquet"))
    assert replayed.count() == batch.count()
    assert replayed.exceptAll(batch.select(*replayed.columns)).count() == 0
