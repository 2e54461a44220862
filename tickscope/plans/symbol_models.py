"""One anomaly model per symbol, on standardised features.

Distances in raw units mostly tell dear coins from cheap ones. Here every symbol
is measured by its own spread, so that unusual trades of cheap coins stand out too.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.config import DEFAULT_K, DEFAULT_QUANTILE, DEFAULT_SEED, table_path, work_dir
from tickscope.operators.scoring import exact_quantile
from tickscope.plans.cleaning_job import RECORD_KEY
from tickscope.plans.scoring_job import clean_features
from tickscope.plans.staging import materialize

# Steps per standard deviation within which prices and volumes are summed up for clustering.
SUMMARY_STEPS = 32
MODEL_SCHEMA = "symbol string, means array<double>, deviations array<double>, centres array<array<double>>, threshold double"


def _measures() -> list[Column]:
    """Logarithms of price and volume, hour, weekday, and 1 for a purchase."""
    return [F.log("price"), F.log("volume"), *(F.col(c).cast("double") for c in ("hour_of_day", "day_of_week")), (F.col("side") == "buy").cast("double")]


def standardised(trades: DataFrame) -> DataFrame:
    """Trades with ``features``: each measure's distance from its symbol's mean, in standard deviations.

    A measure that is the same in all of a symbol's trades becomes 0. The
    symbol's ``means`` and ``deviations`` come along.
    """
    measures = _measures()
    spread = [F.when(F.min(m) == F.max(m), 0.0).otherwise(F.stddev_pop(m)) for m in measures]
    scales = trades.groupBy("symbol").agg(F.array(*map(F.avg, measures)).alias("means"), F.array(*spread).alias("deviations"))
    scaled = [
        F.when(F.col("deviations")[i] > 0, (m - F.col("means")[i]) / F.col("deviations")[i]).otherwise(0.0)
        for i, m in enumerate(measures)
    ]
    return trades.join(scales, "symbol").withColumn("features", F.array(*scaled))


def _summary(rows: DataFrame) -> DataFrame:
    """Means of nearly equal feature vectors with their number as weight: symbol, features, weight.

    Its size depends on the spread of the features, not on the number of trades.
    """
    slots = [F.col("features")[i] for i in range(len(_measures()))]
    near = [F.floor(s * SUMMARY_STEPS).alias(f"step_{i}") for i, s in enumerate(slots)]
    means = array_to_vector(F.array(*map(F.avg, slots))).alias("features")
    return rows.groupBy("symbol", *near).agg(means, F.count("*").cast("double").alias("weight")).select("symbol", "features", "weight")


def _with_nearest_centre(rows: DataFrame) -> DataFrame:
    """Add cluster, centre and anomaly_score from the row's ``centres``; ties go to the lowest number."""

    def distance(centre: Column) -> Column:
        squares = F.zip_with(centre, "features", lambda a, b: (a - b) * (a - b))
        return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))

    least = F.array_min("distances")
    rows = rows.withColumn("distances", F.transform("centres", distance))
    rows = rows.withColumns({"anomaly_score": least, "cluster": (F.array_position("distances", least) - 1).cast("int")})
    return rows.withColumn("centre", F.col("centres")[F.col("cluster")]).drop("distances", "centres")


def run_symbol_models(trades: DataFrame, models_path: str, scored_path: str, k: int = DEFAULT_K,
                      seed: int = DEFAULT_SEED, p: float = DEFAULT_QUANTILE) -> DataFrame:
    """Fit every symbol's model, save all models and the scored trades, and return the latter.

    ``trades`` are clean trades with time features; both paths are new folders.
    Clean trades have a handful of symbols, which are fitted one after the other,
    each by all executors. Without trades both outputs are empty.
    """
    spark = trades.sparkSession
    rows = materialize(spark, standardised(trades), "standardised-trades")
    summary = materialize(spark, _summary(rows), "standardised-summary")
    scales = rows.groupBy("symbol").agg(F.first("means"), F.first("deviations")).orderBy("symbol").collect()
    fits = []
    for symbol, *_ in scales:
        own = summary.where(F.col("symbol") == symbol)
        centres = [row.features for row in own.select("features").limit(k + 1).collect()]
        if len(centres) > k:  # fewer vectors are centres themselves
            centres = KMeans(k=k, seed=seed, weightCol="weight").fit(own).clusterCenters()
        fits.append((symbol, [[float(x) for x in centre] for centre in centres]))
    fitted = spark.createDataFrame(fits, "symbol string, centres array<array<double>>")
    scored = materialize(spark, _with_nearest_centre(rows.drop("means", "deviations").join(F.broadcast(fitted), "symbol")), "symbol-scores")

    models = [
        (*scale, centres, exact_quantile(scored.where(F.col("symbol") == symbol), "anomaly_score", p)[1])
        for scale, (symbol, centres) in zip(scales, fits, strict=True)
    ]
    spark.createDataFrame(models, MODEL_SCHEMA).coalesce(1).write.parquet(models_path)
    thresholds = spark.read.schema(MODEL_SCHEMA).parquet(models_path).select("symbol", "threshold")
    flagged = scored.join(F.broadcast(thresholds), "symbol").withColumn("anomaly_prediction", F.expr("int(anomaly_score >= threshold)"))
    columns = (*RECORD_KEY, "symbol", "features", "cluster", "centre", "anomaly_score", "threshold", "anomaly_prediction")
    flagged.select(*columns).write.parquet(scored_path)
    return spark.read.parquet(scored_path)


def symbol_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every clean trade scored by its own symbol's model."""
    trades = clean_features(spark, table_path(sf_dir, "raw_zone_lines"))
    return run_symbol_models(trades, work_dir(spark, "symbol-models"), work_dir(spark, "symbol-scored"))
