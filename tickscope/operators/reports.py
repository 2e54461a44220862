"""Serving-layer reports over scored trades.

All summaries are grouped aggregations with map-side partial aggregation, so
a hot symbol costs no more than any other. Global rankings are computed
without funnelling rows through one task: rows are range-partitioned by the
ranking order and each partition's offset is added to the row's position in
its partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscope.config import shared_dir

RANKED_COLUMNS = ("object_key", "line_no", "symbol", "ts", "anomaly_score")
_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition above bit 33


def _score_order(tie_keys: Sequence[str]) -> list[Column]:
    return [F.desc("anomaly_score"), *[F.asc(k) for k in tie_keys]]


def global_rank(
    df: DataFrame, order: Sequence[Column], rank_col: str = "score_rank"
) -> DataFrame:
    """Add a 1-based dense position over a total ``order`` (ties broken by keys).

    The frame is sorted with range partitioning, and each row's position is its
    partition's starting offset plus its place inside the partition. Only one
    count per partition reaches the driver.
    """
    shared_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    # Pin the sorted layout so both passes below see the same partitions.
    sorted_df = sorted_df.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _PARTITION_SHIFT)
    counts = {r.p: r["count"] for r in sorted_df.groupBy(part.alias("p")).count().collect()}
    if not counts:
        return sorted_df.drop("_mid").withColumn(rank_col, F.lit(None).cast("int"))
    # Rows before each partition, by partition number.
    before = list(accumulate((counts.get(p, 0) for p in range(max(counts))), initial=0))
    local = F.col("_mid") - F.shiftleft(part, _PARTITION_SHIFT)
    rank = (F.array(*map(F.lit, before))[part.cast("int")] + local + F.lit(1)).cast("int")
    return sorted_df.withColumn(rank_col, rank).drop("_mid")


def ranked_anomalies(scored: DataFrame, tie_keys: Sequence[str] = ("object_key", "line_no"),
                     columns: Sequence[str] = RANKED_COLUMNS) -> DataFrame:
    """Flagged trades with their 1-based rank by score, highest first."""
    flagged = scored.where(F.col("anomaly_prediction") == 1).select(*columns)
    ranked = global_rank(flagged, _score_order(tie_keys))
    return ranked.select("score_rank", *columns).orderBy("score_rank")


def top_anomalies(scored: DataFrame, k: int = 100, tie_keys: Sequence[str] = ("object_key", "line_no"),
                  columns: Sequence[str] = RANKED_COLUMNS) -> DataFrame:
    """The ``k`` highest-scoring flagged trades, ranked (a bounded top-k)."""
    flagged = scored.where(F.col("anomaly_prediction") == 1).select(*columns)
    top = flagged.orderBy(*_score_order(tie_keys)).limit(k)
    # At most k rows remain, so one ordered window over them is cheap.
    rank = F.row_number().over(Window.orderBy(*_score_order(tie_keys))).cast("int")
    return top.select(rank.alias("score_rank"), *columns).orderBy("score_rank")


def top_per_symbol(scored: DataFrame, k: int = 10, tie_keys: Sequence[str] = ("object_key", "line_no")) -> DataFrame:
    """Each symbol's ``k`` highest-scoring trades, flagged or not.

    The rank filter is planned as a per-partition group limit before the
    shuffle, so a symbol with most of the rows ships only ``k`` rows per task.
    """
    w = Window.partitionBy("symbol").orderBy(*_score_order(tie_keys))
    return (
        scored.withColumn("symbol_rank", F.row_number().over(w).cast("int"))
        .where(F.col("symbol_rank") <= k)
        .select("symbol", "symbol_rank", *tie_keys, "ts", "anomaly_score", "anomaly_prediction")
    )


def _measures() -> list[Column]:
    trades = F.count(F.lit(1))
    anomalies = F.count(F.when(F.col("anomaly_prediction") == 1, 1))
    return [
        trades.cast("long").alias("trades"),
        anomalies.cast("long").alias("anomalies"),
        (anomalies / trades).alias("anomaly_rate"),
        F.max("anomaly_score").alias("max_score"),
    ]


def anomaly_summary(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Trades, anomalies, anomaly rate and highest score per group."""
    return scored.groupBy(*by).agg(*_measures())


def anomaly_monitor(scored: DataFrame, bucket: str = "1 hour", ts_col: str = "ts") -> DataFrame:
    """The dashboard table: measures per symbol and epoch-aligned time bucket."""
    return (
        scored.groupBy("symbol", F.window(ts_col, bucket).alias("w"))
        .agg(*_measures())
        .select(
            "symbol",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "trades",
            "anomalies",
            "anomaly_rate",
            "max_score",
        )
    )


def cluster_sizes(scored: DataFrame) -> DataFrame:
    """Rows and flagged rows per assigned cluster."""
    return scored.groupBy("cluster").agg(
        F.count(F.lit(1)).cast("long").alias("trades"),
        F.count(F.when(F.col("anomaly_prediction") == 1, 1)).cast("long").alias("flagged"),
    )


def enrich_with_products(flagged: DataFrame, products: DataFrame,
                         columns: Sequence[str] = ("base_currency", "quote_currency", "display_name", "status")) -> DataFrame:
    """Left-join trades to the product list on exact symbol = product_id."""
    side = products.select(F.col("product_id").alias("_pid"), *columns)
    return flagged.join(side, flagged["symbol"] == side["_pid"], "left").drop("_pid")
