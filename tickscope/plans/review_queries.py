"""Reviews of flagged trades: market episodes, the quotes around them, and threshold drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscope.config import TRADED_SYMBOLS, table_path
from tickscope.functions.evaluation import evaluate_once
from tickscope.functions.json_fields import with_parsed_object
from tickscope.functions.numbers import is_finite_positive, number_from_json_text
from tickscope.functions.times import utc_date
from tickscope.plans.scoring_job import fixed_centre_scores
from tickscope.plans.staging import materialize
from tickscope.plans.threshold_job import period_thresholds, score_counts
from tickscope.sources.tables import read_table

TRADE = ("object_key", "line_no", "symbol", "ts", "price", "anomaly_score")


def _scored(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fixed_centre_scores(spark, table_path(sf_dir, "raw_zone_lines")).scored


def _flagged(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _scored(spark, sf_dir).where("anomaly_prediction = 1").select(*TRADE)


def episodes(flagged: DataFrame, gap_seconds: float) -> DataFrame:
    """Flagged trades grouped where at most ``gap_seconds`` lie between neighbours.

    Trades are first grouped within each day, so that a busy symbol is spread
    over tasks; the few groups left are then joined across midnight.
    """

    def numbered(rows: DataFrame, parts: list, start: str, end: str) -> DataFrame:
        order = Window.partitionBy(*parts).orderBy(start)
        pause = F.unix_micros(start) - F.unix_micros(F.lag(end).over(order))
        rows = rows.withColumn("opens", F.coalesce((pause > gap_seconds * 1_000_000).cast("int"), F.lit(0)))
        return rows.withColumn("episode", F.sum("opens").over(order))

    daily = numbered(flagged.withColumn("day", utc_date("ts")), ["symbol", "day"], "ts", "ts")
    # The smallest of these is the highest score, then the first trade.
    peak = F.struct((-F.col("anomaly_score")).alias("below"), "object_key", "line_no")
    daily = daily.groupBy("symbol", "day", "episode").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count("*").alias("anomalies"), F.min(peak).alias("peak")).drop("episode")
    whole = numbered(daily, ["symbol"], "started_at", "ended_at").groupBy("symbol", "episode").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("anomalies").alias("anomalies"), F.min("peak").alias("peak"))
    return whole.select(
        "symbol", "started_at", "ended_at", "anomalies", (-F.col("peak.below")).alias("peak_score"),
        F.col("peak.object_key").alias("peak_object_key"), F.col("peak.line_no").alias("peak_line_no"),
    )


def anomaly_episodes(spark: SparkSession, sf_dir: str, gap_seconds: float = 300) -> DataFrame:
    """One row per market event: flagged trades of a symbol that follow closely on each other."""
    return episodes(_flagged(spark, sf_dir), gap_seconds)


def quotes(frames: DataFrame) -> DataFrame:
    """Usable bids and asks of ticker frames: symbol, at and quote."""
    keep = ("frame_id", "received_at")
    parsed = with_parsed_object(frames, "value", ("type", "product_id", "best_bid", "best_ask"), keep, "f")
    ticker = parsed.where((F.col("f.type") == "ticker") & F.col("f.product_id").isin(*TRADED_SYMBOLS)).select(*keep, "f.*")
    bid, ask = (number_from_json_text(F.col(c)) for c in ("best_bid", "best_ask"))
    numbers = evaluate_once(ticker, (*keep, "product_id"), {"best_bid": bid, "best_ask": ask})
    usable = numbers.where(is_finite_positive(F.col("best_bid")) & is_finite_positive(F.col("best_ask")))
    quote = F.struct(F.col("received_at").alias("quoted_at"), "frame_id", "best_bid", "best_ask")
    return usable.select(F.col("product_id").alias("symbol"), F.col("received_at").alias("at"), quote.alias("quote"))


def with_last_quote(trades: DataFrame, quoted: DataFrame) -> DataFrame:
    """Each trade beside the last quote at or before it, found hour by hour.

    A trade takes the last quote of its own hour, or else the last one of the
    hours before. No task sees more than one hour of a symbol.
    """
    no_trade = F.lit(None).cast(trades.select(F.struct(*trades.columns)).schema[0].dataType)
    no_quote = F.lit(None).cast(quoted.schema["quote"].dataType)
    both = trades.select("symbol", F.col("ts").alias("at"), F.struct(*trades.columns).alias("trade"), no_quote.alias("quote")).union(
        quoted.select("symbol", "at", no_trade, "quote"))
    both = both.withColumn("hour", F.floor(F.unix_micros("at") / 3_600_000_000))
    # Of equal times, quotes come before trades.
    so_far = Window.partitionBy("symbol", "hour").orderBy("at", F.col("trade").isNotNull(), "quote.frame_id").rowsBetween(Window.unboundedPreceding, 0)
    near = both.withColumn("quote", F.last("quote", ignorenulls=True).over(so_far)).where("trade IS NOT NULL")
    before = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy("symbol", "hour").agg(F.max("quote").alias("latest"))
    hours = hours.withColumn("earlier", F.last("latest", ignorenulls=True).over(before)).drop("latest")
    return near.join(hours, ["symbol", "hour"]).select("trade.*", F.coalesce("quote", "earlier").alias("quote"))


def anomaly_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flagged trades beside the last bid and ask, to tell market moves from bad prints."""
    rows = with_last_quote(_flagged(spark, sf_dir), quotes(read_table(spark, sf_dir, "feed_frames")))
    middle = (F.col("quote.best_bid") + F.col("quote.best_ask")) / 2
    return rows.select(*TRADE, "quote.frame_id", "quote.quoted_at", "quote.best_bid", "quote.best_ask", (F.col("price") / middle).alias("price_to_mid"))


def renewed_thresholds(scored: DataFrame, days: int) -> DataFrame:
    """Per date with trades, the exact 0.99 quantile of the scores of the ``days`` before it.

    ``scored`` holds ts and anomaly_score. Trades are counted once per date and
    narrow range of scores; each history adds up the counts of its dates, so no
    trade is copied and memory doesn't grow with the number of dates.
    """
    counts = materialize(scored.sparkSession, score_counts(scored), "score-counts")
    histories = counts.select(F.date_sub("date", days).alias("from_date"), F.date_sub("date", 1).alias("to_date"))
    found = period_thresholds(scored, counts, histories)
    return found.select(F.date_add("to_date", 1).alias("trade_date"), F.col("trades").alias("history_trades"), "threshold")


def walk_forward_flags(spark: SparkSession, sf_dir: str, days: int = 7) -> DataFrame:
    """Trades that a threshold renewed daily from the days before would have flagged."""
    scored = _scored(spark, sf_dir)
    scores = scored.select(utc_date("ts").alias("trade_date"), "anomaly_score")
    flagged = F.count(F.when(F.col("anomaly_score") >= F.col("threshold"), 1))
    return scores.join(renewed_thresholds(scored, days), "trade_date").groupBy("trade_date", "history_trades", "threshold").agg(
        F.count("*").alias("trades"), flagged.alias("flagged"), (flagged / F.count("*")).alias("flag_rate"))
