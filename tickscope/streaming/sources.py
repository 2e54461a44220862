"""Stream sources: the ticker feed, the trade topic and the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.sources.tables import SCHEMAS

TOPIC_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type")


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def _file_stream(spark: SparkSession, path: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        # A single captured file: the file source only takes folders or glob
        # patterns, so the file is named by a pattern that matches only itself
        # and its folder is the base (no partition columns are inferred).
        path = path.rstrip("/")
        reader = reader.option("basePath", path.rsplit("/", 1)[0])
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def topic_stream(spark: SparkSession, source: str, topic: str = "ticker-trades",
                 brokers: str | None = None, starting_offsets: str = "earliest",
                 max_files: int | None = None, group: str = "raw-landing") -> DataFrame:
    """Records of the trade topic with the Kafka source's columns.

    With ``brokers`` it subscribes to Kafka as consumer ``group``; otherwise ``source`` is a folder
    (or file) of captured topic records replayed as a file stream.
    """
    if brokers:
        stream = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("subscribe", topic)
            .option("kafka.group.id", group)
            .option("startingOffsets", starting_offsets)
            .load()
        )
        return stream.withColumnRenamed("timestampType", "timestamp_type").select(*TOPIC_COLUMNS)
    return _file_stream(spark, source, SCHEMAS["topic_records"], max_files).where(
        F.col("topic") == topic
    )


def published_stream(spark: SparkSession, topic_dir: str, max_files: int | None = None) -> DataFrame:
    """Records published to a topic folder, as they come in."""
    return _file_stream(spark, topic_dir, "key string, value string", max_files)


def frame_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Received websocket frames replayed from a folder of captured frames."""
    return _file_stream(spark, source, SCHEMAS["feed_frames"], max_files)


def raw_line_stream(spark: SparkSession, source: str, layout: str = "lines",
                    max_files: int | None = None) -> DataFrame:
    """Raw-zone lines as a stream: a lines table, or NDJSON objects read whole."""
    if layout == "lines":
        return _file_stream(
            spark, source, "object_key string, line_no int, line string", max_files
        ).select("object_key", "line_no", "line")
    reader = spark.readStream.option("wholetext", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    objects = reader.text(source).select(F.input_file_name().alias("object_key"), "value")
    return objects.select(
        "object_key", F.posexplode(F.split("value", "\n", -1)).alias("pos", "line")
    ).select("object_key", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
