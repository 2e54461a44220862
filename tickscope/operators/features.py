"""Time and category features and the numeric feature vector.

The vector is price, volume, hour of day, day of week, then one slot per side
label and one per symbol label in label-index order. Values are not scaled:
the score is defined on these raw units.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscope.functions.times import utc_day_of_week, utc_hour

CATEGORY_COLUMNS = ("side", "symbol")
NUMERIC_FEATURES = ("price", "volume", "hour_of_day", "day_of_week")


def with_time_features(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add UTC ``hour_of_day`` (0-23) and ``day_of_week`` (1 Sunday .. 7 Saturday)."""
    ts = F.col(ts_col)
    return df.withColumns({"hour_of_day": utc_hour(ts), "day_of_week": utc_day_of_week(ts)})


def category_index_table(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Labels per column by falling frequency, ties by label (code point order).

    One scan with map-side partial counts; the result has one row per distinct
    label: ``column_name, label, label_count, label_index``.
    """
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label"))
                    for c in columns
                ]
            )
        ).alias("c")
    ).select("c.column_name", "c.label")
    counts = (
        stacked.where(F.col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(F.count(F.lit(1)).alias("label_count"))
    )
    order = Window.partitionBy("column_name").orderBy(F.desc("label_count"), F.asc("label"))
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("int"))


@dataclass(frozen=True)
class CategoryIndex:
    """Fitted label orders per category column."""

    labels: dict[str, tuple[str, ...]]

    def size(self, column: str) -> int:
        return len(self.labels.get(column, ()))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (c, label, i) for c, labels in self.labels.items() for i, label in enumerate(labels)
        ]
        return spark.createDataFrame(rows, "column_name string, label string, label_index int")


def collect_category_index(table: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> CategoryIndex:
    """Bring a fitted label table to the driver; clean trades have two sides and five symbols."""
    rows = table.select("column_name", "label", "label_index").collect()
    labels: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
    for r in rows:
        labels.setdefault(r.column_name, []).append((r.label_index, r.label))
    return CategoryIndex({c: tuple(l for _, l in sorted(v)) for c, v in labels.items()})


def fit_category_index(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> CategoryIndex:
    """Fit label orders on ``df``."""
    return collect_category_index(category_index_table(df, columns), columns)


def label_index(column: str, labels: Sequence[str]) -> Column:
    """Index of the row's label; unseen labels and NULL get ``len(labels)``."""
    expr = F.lit(float(len(labels)))
    for i in reversed(range(len(labels))):
        expr = F.when(F.col(column) == F.lit(labels[i]), F.lit(float(i))).otherwise(expr)
    return expr


def one_hot(column: str, labels: Sequence[str]) -> list[Column]:
    """One 0/1 slot per label; an unseen label gives all zeros."""
    return [
        F.coalesce((F.col(column) == F.lit(label)).cast("double"), F.lit(0.0)) for label in labels
    ]


def feature_columns(index: CategoryIndex, columns: Sequence[str] = CATEGORY_COLUMNS) -> list[Column]:
    """Feature slots as separate double columns, in vector order."""
    slots = [F.col(c).cast("double") for c in NUMERIC_FEATURES]
    for c in columns:
        slots.extend(one_hot(c, index.labels.get(c, ())))
    return slots


def feature_array(index: CategoryIndex, columns: Sequence[str] = CATEGORY_COLUMNS) -> Column:
    """The feature vector as ``array<double>``."""
    return F.array(*feature_columns(index, columns))
