"""Reports on the health of the feed, the topic and the raw zone, and price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscope.functions.times import utc_date
from tickscope.operators.cleaning import clean_records, type_trade_text
from tickscope.operators.ingest import decode_frames
from tickscope.sources.raw_zone import non_blank
from tickscope.sources.tables import read_table

COPY_ORDER = ("object_key", "line_no")


def offset_gaps(spark: SparkSession, sf_dir: str, range_offsets: int = 1 << 20) -> DataFrame:
    """Missing offsets per topic partition, told apart by their likely cause.

    Offsets below the lowest one fell to retention. Compaction removes only
    keyed records, so other gaps are explained by it only where all are keyed.
    Gaps are found within ranges of offsets, and between the ends of neighbouring
    ranges, so no task sees a whole topic partition.
    """
    whole = ["topic", "partition"]
    rows = read_table(spark, sf_dir, "topic_records").groupBy(*whole, "offset").agg(
        F.min("timestamp").alias("at"), F.bool_and(F.col("key").isNotNull()).alias("keyed"))
    rows = rows.withColumn("range", F.floor(F.col("offset") / range_offsets))

    before = Window.partitionBy(*whole, "range").orderBy("offset")
    inner = rows.select(*whole, F.lag("offset").over(before).alias("previous"), F.lag("at").over(before).alias("previous_at"),
                        "offset", F.col("at").alias("next_at")).where("previous IS NOT NULL")
    ends = rows.groupBy(*whole, "range").agg(
        F.min("offset").alias("offset"), F.min_by("at", "offset").alias("next_at"),
        F.max("offset").alias("last"), F.max_by("at", "offset").alias("last_at"), F.bool_and("keyed").alias("keyed"))
    before = Window.partitionBy(*whole).orderBy("range")
    between = ends.select(*whole, F.lag("last").over(before).alias("previous"), F.lag("last_at").over(before).alias("previous_at"), "offset", "next_at")

    keyed = ends.groupBy(*whole).agg(F.bool_and("keyed").alias("all_keyed"))
    first = F.coalesce(F.col("previous") + 1, F.lit(0)).cast("long")
    cause = (
        F.when(F.col("previous").isNull(), "retention").when(F.col("all_keyed"), "compaction").otherwise("unexplained")
    )
    return inner.union(between).where(F.col("offset") > first).join(keyed, whole).select(
        *whole, first.alias("first_missing"), (F.col("offset") - 1).alias("last_missing"),
        (F.col("offset") - first).alias("missing"), "previous_at", "next_at", cause.alias("cause"),
    )


def session_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each websocket session received, also of sessions that received nothing."""
    sessions = read_table(spark, sf_dir, "feed_sessions")
    decoded = decode_frames(read_table(spark, sf_dir, "feed_frames"), ["conn_id", "received_at"])
    # Frames shrink to one row per session and product before they meet the sessions.
    ticker = F.when(F.col("is_object") & (F.col("type") == "ticker"), F.col("product_id"))
    received = decoded.groupBy("conn_id", ticker.alias("product")).agg(
        F.count("*").alias("n"), F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))
    subscribed = F.coalesce(F.array_contains("product_ids", F.col("product")), F.lit(False))
    per_session = sessions.select("conn_id", "product_ids").join(received, "conn_id", "left").groupBy("conn_id").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("frames"),
        F.coalesce(F.sum(F.when(subscribed, F.col("n"))), F.lit(0)).alias("ticker_frames"),
        F.count(F.when(subscribed, 1)).alias("heard"),
        F.min("first_at").alias("first_frame_at"),
        F.max("last_at").alias("last_frame_at"),
    )
    products = F.size(F.array_distinct(F.filter(F.coalesce("product_ids", F.array().cast("array<string>")), lambda p: p.isNotNull())))
    covered = (F.unix_micros("last_frame_at") - F.unix_micros("first_frame_at")) / 1_000_000
    return sessions.select("conn_id", products.alias("products")).join(per_session, "conn_id").select(
        "conn_id", "frames", "ticker_frames", (F.col("products") - F.col("heard")).cast("long").alias("silent_products"),
        "first_frame_at", "last_frame_at", covered.alias("covered_seconds"),
    )


def _clean_with_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean trades beside the raw line that each came from, in one read of the raw zone."""
    keep = (*COPY_ORDER, "line", "last_modified")
    return clean_records(type_trade_text(non_blank(read_table(spark, sf_dir, "raw_zone_lines")), "line", keep), keep=keep)


def duplicate_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trade records that resends or restarts repeated, with their extra copies per symbol and day."""
    first = F.min(F.struct("last_modified", *COPY_ORDER))
    repeated = _clean_with_lines(spark, sf_dir).groupBy("line").agg(
        F.first("symbol").alias("symbol"), F.first(utc_date("ts")).alias("trade_date"),
        F.count("*").alias("copies"), F.countDistinct("object_key").alias("objects"), first.alias("first"),
    ).where("copies > 1")
    extra = repeated.groupBy("symbol", "trade_date").agg(F.sum(F.col("copies") - 1).alias("day_extra_copies"))
    return repeated.join(extra, ["symbol", "trade_date"]).select(
        "line", "symbol", "trade_date", "copies", "objects", F.col("first.object_key").alias("first_object_key"),
        F.col("first.line_no").alias("first_line_no"), "day_extra_copies",
    )


def trade_bars(spark: SparkSession, sf_dir: str, seconds: int = 60) -> DataFrame:
    """Price bars per symbol; copies of one raw line count as one trade."""
    first = F.min(F.struct(*COPY_ORDER, "symbol", "ts", "price", "volume"))
    trades = _clean_with_lines(spark, sf_dir).groupBy("line").agg(first.alias("t")).select("t.*")
    start = F.timestamp_seconds(F.floor(F.unix_micros("ts") / (seconds * 1_000_000)) * seconds)
    order = F.struct("ts", *COPY_ORDER)
    return trades.groupBy("symbol", start.alias("bar_start")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.sum("volume").alias("volume"),
        (F.sum(F.col("price") * F.col("volume")) / F.sum("volume")).alias("vwap"), F.count("*").alias("trades"),
    )
