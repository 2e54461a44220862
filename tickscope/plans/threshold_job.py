"""Flag thresholds of any date range, from a stored scored dataset.

Beside the scores lies a count of trades per date and narrow score bucket. Counts
of several dates add up, so they tell exactly in which bucket a range's threshold
lies, without reading a score. Only the scores of that bucket are then read, for
all ranges in one pass. No task ever sorts a range's scores: a bucket's scores are
counted in finer buckets first, and equal scores are one row.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscope.config import DEFAULT_QUANTILE, work_dir
from tickscope.functions.times import utc_date
from tickscope.plans.staging import materialize

# Buckets between a score and its double, and finer ones in each of them.
BUCKETS = 1024
FINER = 1024
RANGE = ("from_date", "to_date")


def _bucket(score: Column, buckets: int) -> Column:
    """A number that never falls as the score rises; scores of zero have one of their own."""
    return F.when(score > 0, F.floor(F.log2(score) * buckets)).otherwise(-(2**62))


def score_counts(scored: DataFrame) -> DataFrame:
    """Trades per UTC date and score bucket: date, bucket, n. One pass, added up before it is shuffled."""
    rows = scored.select(utc_date("ts").alias("date"), _bucket(F.col("anomaly_score"), BUCKETS).alias("bucket"))
    return rows.where("date IS NOT NULL AND bucket IS NOT NULL").groupBy("date", "bucket").agg(F.count("*").alias("n"))


def default_ranges(counts: DataFrame) -> DataFrame:
    """Every date with trades, every week from Monday to Sunday, and all dates together."""
    dates = counts.select("date").distinct()
    monday = F.trunc("date", "week")
    whole = dates.agg(F.min("date").alias("from_date"), F.max("date").alias("to_date")).where("from_date IS NOT NULL")
    return dates.select(F.col("date"), F.col("date")).union(dates.select(monday, F.date_add(monday, 6))).union(whole).toDF(*RANGE).distinct()


def _place_of_rank(counts: DataFrame, place: str) -> DataFrame:
    """For every range, the place whose trades hold the wanted rank.

    ``rank`` then counts from that place's first trade, and ``below`` has grown by
    the trades of the places before it.
    """
    before = F.sum("n").over(Window.partitionBy(*RANGE).orderBy(place)) - F.col("n")
    found = counts.withColumn("before", before).where("before < rank AND rank <= before + n")
    return found.withColumns({"rank": F.col("rank") - F.col("before"), "below": F.col("below") + F.col("before")}).drop("before", "n")


def period_thresholds(scored: DataFrame, counts: DataFrame, ranges: DataFrame, p: float = DEFAULT_QUANTILE) -> DataFrame:
    """The score at rank ceil(p n) of every date range: from_date, to_date, trades, threshold, flagged.

    ``counts`` is what :func:`score_counts` says about ``scored``. Both ends of a
    range are included, equal ranges count once, and ranges without trades are
    left out. ``flagged`` counts the trades at or above the threshold.
    """
    spark = scored.sparkSession
    share = Fraction(str(p))
    days = ranges.select(*RANGE).distinct().where("from_date <= to_date").withColumn("date", F.explode(F.sequence(*RANGE)))
    per_bucket = days.join(counts, "date").groupBy(*RANGE, "bucket").agg(F.sum("n").alias("n"))
    trades = F.sum("n").over(Window.partitionBy(*RANGE))
    rank = F.expr(f"greatest((trades * {share.numerator}L + {share.denominator - 1}L) div {share.denominator}L, 1L)")
    ranked = per_bucket.withColumn("trades", trades).withColumns({"rank": rank, "below": F.lit(0).cast("long")})
    buckets = materialize(spark, _place_of_rank(ranked, "bucket"), "threshold-buckets")

    # The only pass over scores: those of the dates and buckets that hold a threshold.
    score = F.col("anomaly_score")
    rows = scored.select(utc_date("ts").alias("date"), _bucket(score, BUCKETS).alias("bucket"), score.alias("score"))
    wanted = buckets.join(days, list(RANGE)).select("date", "bucket", *RANGE)
    equal = rows.join(wanted, ["date", "bucket"]).groupBy(*RANGE, "score").agg(F.count("*").alias("n"))
    equal = materialize(spark, equal.withColumn("finer", _bucket(F.col("score"), BUCKETS * FINER)), "threshold-scores")
    finer = equal.groupBy(*RANGE, "finer").agg(F.sum("n").alias("n")).join(buckets, list(RANGE))
    found = _place_of_rank(_place_of_rank(finer, "finer").join(equal, [*RANGE, "finer"]), "score")
    return found.select(*RANGE, "trades", F.col("score").alias("threshold"), (F.col("trades") - F.col("below")).alias("flagged"))


def run_period_thresholds(spark: SparkSession, scored_path: str, counts_path: str | None = None,
                          ranges: DataFrame | None = None, p: float = DEFAULT_QUANTILE) -> DataFrame:
    """Thresholds of date ranges over the scored dataset at ``scored_path``.

    The counts at ``counts_path`` answer any later ranges too; without it they
    are made anew.
    """
    scored = spark.read.parquet(scored_path)
    if counts_path is None:
        counts_path = write_score_counts(spark, scored_path, work_dir(spark, "score-counts"))
    counts = spark.read.parquet(counts_path)
    return period_thresholds(scored, counts, default_ranges(counts) if ranges is None else ranges, p)


def write_score_counts(spark: SparkSession, scored_path: str, counts_path: str) -> str:
    """Write the counts of a scored dataset to the new folder ``counts_path`` and return it."""
    score_counts(spark.read.parquet(scored_path)).write.parquet(counts_path)
    return counts_path
