"""Streaming jobs of the pipeline."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.config import RAW_OBJECT_RECORDS, TRADE_FIELDS
from tickscope.functions.times import parse_trade_time
from tickscope.operators.cleaning import clean_records, type_trade_text
from tickscope.operators.features import with_time_features
from tickscope.operators.ingest import decode_frames, encode_trades, ingest_frames, normalize_trades, published_trades
from tickscope.operators.model import AnomalyModel
from tickscope.operators.reports import anomaly_monitor
from tickscope.sources.raw_zone import non_blank
from tickscope.sources.versions import child_names
from tickscope.streaming.runner import run_stream

RECORD_KEY = ("object_key", "line_no")
LANDING_INDEX_DIR = "_landing_index"
# Parts of the monitor that are merged into one part of the next level.
MERGED_PARTS = 10


def feed_ingest_stream(frames: DataFrame, topic_dir: str, checkpoint: str,
                       brokers: str | None = None, topic: str = "ticker-trades",
                       every: str | None = None) -> None:
    """Ingest a frame stream and publish each trade once as UTF-8 JSON.

    The folder transport is a Parquet file sink, exactly once through its commit
    log; with ``brokers`` the records go to Kafka instead.
    """
    records = encode_trades(ingest_frames(frames))
    if brokers:
        writer = (
            records.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("topic", topic)
        )
    else:
        writer = records.writeStream.format("parquet").option("path", topic_dir)
    run_stream(writer, checkpoint, every)


def read_published_trades(spark: SparkSession, topic_dir: str) -> DataFrame:
    """Trades published to a topic folder, decoded from their payloads."""
    return published_trades(spark.read.schema("key string, value string").parquet(topic_dir))


def write_batch_once(df: DataFrame, folder: str, write) -> None:
    """Run ``write(df.write, folder)`` unless an earlier attempt already finished.

    Each attempt writes a hidden folder of its own, which readers ignore, and
    renames it when it is complete. What an attempt that died has left behind
    is never seen, so a replayed batch neither loses nor repeats records.
    """
    spark = df.sparkSession
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    final = hadoop_path(folder)
    store = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(final):
        return
    attempt = f"{folder.rpartition('/')[0]}/_attempt-{uuid.uuid4().hex}"
    write(df.write, attempt)
    if not store.rename(hadoop_path(attempt), final):
        raise OSError(f"could not publish {folder}")


def land_batch(batch: DataFrame, raw_prefix: str, name: str,
               max_records: int = RAW_OBJECT_RECORDS, key: Sequence[str] = ("partition", "offset")) -> None:
    """Write one micro-batch of payloads as NDJSON objects plus a landing index.

    Objects go to their own batch folder, so no earlier object is ever
    replaced, and a replayed batch is written at most once. ``key`` names the
    columns that the index keeps beside each line.
    """
    landed = batch.where(F.col("value").isNotNull()).select(
        *key, F.col("value").cast("string").alias("line")
    ).persist()
    try:
        folder = f"{raw_prefix.rstrip('/')}/batch={name}"
        write_batch_once(
            landed.select("line"), folder,
            lambda w, path: w.option("maxRecordsPerFile", max_records).text(path),
        )
        index = f"{raw_prefix.rstrip('/')}/{LANDING_INDEX_DIR}/batch={name}"
        write_batch_once(landed, index, lambda w, path: w.parquet(path))
    finally:
        landed.unpersist()


def topic_landing_stream(records: DataFrame, raw_prefix: str, checkpoint: str,
                         max_records: int = RAW_OBJECT_RECORDS, every: str | None = None) -> None:
    """Land every topic record, unparsed, into the raw zone."""
    writer = records.writeStream.foreachBatch(
        lambda df, batch_id: land_batch(df, raw_prefix, f"{batch_id:012d}", max_records)
    )
    run_stream(writer, checkpoint, every)


def read_landing_index(spark: SparkSession, raw_prefix: str, name: str | None = None) -> DataFrame:
    """Landed lines, of all batches or the named one, with the partition and offset they came from."""
    batch = f"/batch={name}" if name else ""
    return spark.read.parquet(f"{raw_prefix.rstrip('/')}/{LANDING_INDEX_DIR}{batch}").select(
        "partition", "offset", "line"
    )


def raw_replay_stream(lines: DataFrame, clean_dir: str, checkpoint: str, every: str | None = None) -> None:
    """Rebuild a clean zone from a stream of raw lines (Parquet file sink)."""
    typed = type_trade_text(non_blank(lines), "line", RECORD_KEY)
    clean = clean_records(typed, keep=RECORD_KEY)
    run_stream(clean.writeStream.format("parquet").option("path", clean_dir), checkpoint, every)


def scored_topic_stream(records: DataFrame, model: AnomalyModel, out_dir: str, checkpoint: str,
                        every: str | None = None) -> None:
    """Score topic records as they arrive with a model loaded once."""
    from tickscope.plans.model_queries import score_topic_batch

    scored = score_topic_batch(records, model)
    run_stream(scored.writeStream.format("parquet").option("path", out_dir), checkpoint, every)


def monitor_stream(records: DataFrame, model: AnomalyModel, updates_dir: str, checkpoint: str,
                   bucket: str = "1 hour", every: str | None = None) -> None:
    """Keep per-symbol, per-bucket anomaly measures current as trades arrive.

    Every micro-batch appends the measures of its own trades, and
    :func:`current_monitor` adds them up. No state is kept between batches, so
    a trade counts in its bucket however late it comes. Whenever enough parts of
    one level are there, they are merged into one part of the next level, so the
    monitor stays a few parts however many batches there have been.
    """
    from tickscope.operators.ingest import decode_topic_payloads
    from tickscope.plans.training_job import clean_features_of, score_with_model

    typed = decode_topic_payloads(records, ("partition", "offset"))
    scored = score_with_model(clean_features_of(typed, ("partition", "offset")), model)

    spark, made = records.sparkSession, set()

    def append_measures(df: DataFrame, batch_id: int) -> None:
        part = monitor_part(updates_dir, 0, batch_id)
        write_batch_once(anomaly_monitor(df, bucket), part, lambda w, path: w.parquet(path))
        made.add(part)
        level, done = 0, batch_id + 1
        while done % MERGED_PARTS == 0:
            done //= MERGED_PARTS
            names = set(child_names(spark, updates_dir))
            parts = [monitor_part(updates_dir, level, n) for n in range((done - 1) * MERGED_PARTS, done * MERGED_PARTS)]
            there = [p for p in parts if p.rpartition("/")[2] in names]
            level += 1
            merged = monitor_part(updates_dir, level, done - 1)
            write_batch_once(_added_up(spark.read.parquet(*there)).coalesce(1), merged, lambda w, path: w.parquet(path))
            made.add(merged)
            # Parts of this run that were merged one round ago have no readers left.
            for n in range((done - 2) * MERGED_PARTS, (done - 1) * MERGED_PARTS):
                old = monitor_part(updates_dir, level - 1, n)
                if old in made:
                    made.remove(old)
                    _delete_folder(spark, old)

    run_stream(scored.writeStream.foreachBatch(append_measures), checkpoint, every)


def alert_stream(frames: DataFrame, model: AnomalyModel, topic_dir: str, alerts_dir: str, checkpoint: str,
                 every: str | None = None) -> None:
    """Publish the trades of arriving frames and raise an alert for each anomalous one.

    Every micro-batch appends its payloads to ``topic_dir`` and its alerts to
    ``alerts_dir``, each once, however often the batch is tried.
    """
    from tickscope.plans.training_job import score_with_model

    def publish_and_alert(batch: DataFrame, batch_id: int) -> None:
        trades = ingest_frames(batch).persist()
        try:
            part = f"batch={batch_id:012d}"
            write_batch_once(encode_trades(trades), f"{topic_dir.rstrip('/')}/{part}", lambda w, path: w.parquet(path))
            clean = clean_records(trades.withColumn("ts", parse_trade_time(F.col("timestamp"))), keep=("frame_id",))
            alerts = score_with_model(with_time_features(clean), model).where("anomaly_prediction = 1")
            write_batch_once(
                alerts.select("frame_id", "symbol", "price", "volume", "side", "ts", "cluster", "anomaly_score"),
                f"{alerts_dir.rstrip('/')}/{part}", lambda w, path: w.parquet(path))
        finally:
            trades.unpersist()

    run_stream(frames.writeStream.foreachBatch(publish_and_alert), checkpoint, every)


def publish_trades_once(frames: DataFrame, topic_dir: str, checkpoint: str, every: str | None = None) -> None:
    """Publish each exchange trade with the frame that first delivered it, whenever others bring it again.

    Frames of one product and trade id are one trade; frames without an id stand
    for themselves. The state keeps one row per trade, so long-running jobs should
    use the RocksDB state store. When a trade is delivered again, its record may be
    published again, unchanged; :func:`land_trades_once` leaves such copies out.
    """
    numbered = decode_frames(frames, extra_fields=("trade_id",)).withColumn("trade_id", F.nullif("trade_id", F.lit("")))
    trades = normalize_trades(numbered, ("frame_id", "trade_id"))
    alone = F.when(F.col("trade_id").isNull(), F.col("frame_id")).alias("alone")
    first = trades.groupBy("symbol", "trade_id", alone).agg(F.min_by(F.struct("frame_id", *TRADE_FIELDS[1:]), "frame_id").alias("t"))
    fields = [F.col(f"t.{name}") if name != "symbol" else F.col(name) for name in TRADE_FIELDS]
    records = first.select(F.col("t.frame_id").cast("string").alias("key"), F.to_json(F.struct(*fields, "trade_id")).alias("value"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, f"{topic_dir.rstrip('/')}/batch={batch_id:012d}", lambda w, path: w.parquet(path))

    run_stream(records.writeStream.outputMode("update").foreachBatch(publish), checkpoint, every)


def land_trades_once(records: DataFrame, raw_prefix: str, checkpoint: str, every: str | None = None) -> None:
    """Land published trades in the raw zone, each record once however often it was published."""
    writer = records.dropDuplicates(["key"]).writeStream.foreachBatch(
        lambda df, batch_id: land_batch(df, raw_prefix, f"{batch_id:012d}", key=("key",))
    )
    run_stream(writer, checkpoint, every)


def read_landed_trades(spark: SparkSession, raw_prefix: str) -> DataFrame:
    """Landed trades with the frame and the exchange's trade id that they came from."""
    index = spark.read.parquet(f"{raw_prefix.rstrip('/')}/{LANDING_INDEX_DIR}")
    payload = F.from_json("line", "trade_id string, symbol string, price double, volume double, side string, timestamp string")
    return index.select(F.col("key").cast("long").alias("frame_id"), payload.alias("t")).select("frame_id", "t.*")


def monitor_part(updates_dir: str, level: int, number: int) -> str:
    """Folder of one part of the monitor; a part of level n holds MERGED_PARTS^n batches."""
    return f"{updates_dir.rstrip('/')}/level-{level}-{number:012d}"


def _delete_folder(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def monitor_parts(spark: SparkSession, updates_dir: str) -> list[str]:
    """The parts that make up the monitor now: those that are in no merged part."""
    parts = {tuple(map(int, name.split("-")[1:])) for name in child_names(spark, updates_dir)}
    top = max((level for level, _ in parts), default=0)

    def merged(level: int, number: int) -> bool:
        return any((higher, number // MERGED_PARTS ** (higher - level)) in parts for higher in range(level + 1, top + 1))

    return [monitor_part(updates_dir, *part) for part in sorted(parts) if not merged(*part)]


def current_monitor(spark: SparkSession, updates_dir: str) -> DataFrame:
    """The monitor table: the measures of all batches together."""
    return _added_up(spark.read.parquet(*monitor_parts(spark, updates_dir)))


def _added_up(measures: DataFrame) -> DataFrame:
    trades, anomalies = F.sum("trades"), F.sum("anomalies")
    return (
        measures.groupBy("symbol", "window_start", "window_end")
        .agg(trades.alias("trades"), anomalies.alias("anomalies"), (anomalies / trades).alias("anomaly_rate"),
             F.max("max_score").alias("max_score"))
    )
