"""Domain constants, defaults and scratch-location handling."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# The five products the feed subscribes to and the cleaner accepts, in the
# order the ingest process lists them.
TRADED_SYMBOLS = ("BTC-USD", "ETH-USD", "SOL-USD", "DOGE-USD", "ADA-USD")

# Trade sides the cleaner accepts (exact, case-sensitive).
VALID_SIDES = ("buy", "sell")

# Fields of a trade record as published on the trade topic.
TRADE_FIELDS = ("symbol", "price", "volume", "side", "timestamp")

# Ticker-frame fields the ingest step reads.
FRAME_FIELDS = ("type", "product_id", "price", "last_size", "side", "time")

# Default k-means settings: five clusters, fixed seed for reproducible fits.
DEFAULT_K = 5
DEFAULT_SEED = 42

# Flag threshold: the 0.99 quantile of the anomaly score.
DEFAULT_QUANTILE = 0.99
# Relative rank error of the approximate threshold rule.
APPROX_RELATIVE_ERROR = 0.01

# Fixed cluster centres used for reproducible scoring. Slots: price, volume,
# hour of day, day of week, two side slots, five symbol slots.
DEFAULT_CENTRES = (
    (10.0, 6.0, 12.0, 4.0, 1.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0),
    (40.0, 6.0, 12.0, 4.0, 0.0, 1.0, 0.0, 1.0, 0.0, 0.0, 0.0),
    (80.0, 6.0, 12.0, 4.0, 1.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0),
    (140.0, 6.0, 12.0, 4.0, 0.0, 1.0, 0.0, 0.0, 0.0, 1.0, 0.0),
    (240.0, 6.0, 12.0, 4.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0),
)

# Raw-zone objects hold this many records at most.
RAW_OBJECT_RECORDS = 100


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch output.

    It is the location named by ``spark.checkpoint.dir`` so every executor can
    reach it. Only a local-mode session without that setting gets a private
    temporary folder, which is then registered as the checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "reachable from every executor"
            )
        base = tempfile.mkdtemp(prefix="tickscope-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the shared folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, name: str) -> str:
    """Location of one Parquet table in a folder of tables."""
    return os.path.join(sf_dir, f"{name}.parquet")
