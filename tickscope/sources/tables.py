"""Declared schemas of the captured feed tables and a Parquet table reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickscope.config import table_path

SCHEMAS = {
    "products": (
        "product_id string, base_currency string, quote_currency string, "
        "display_name string, status string, base_increment string, "
        "quote_increment string, min_market_funds string, listed_at timestamp, "
        "trading_disabled boolean"
    ),
    "feed_sessions": (
        "conn_id bigint, opened_at timestamp, closed_at timestamp, endpoint string, "
        "channels array<string>, product_ids array<string>, close_code int, "
        "close_reason string"
    ),
    "feed_frames": "frame_id bigint, conn_id bigint, received_at timestamp, value string",
    "topic_records": (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestamp_type int"
    ),
    "consumer_offsets": (
        "group_id string, topic string, partition int, committed_offset bigint, "
        "committed_at timestamp, metadata string"
    ),
    "raw_zone_lines": "object_key string, line_no int, line string, last_modified timestamp",
}


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(sf_dir, name))
