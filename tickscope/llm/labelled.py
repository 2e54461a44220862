"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hash values that a row's place in a sample is drawn from.
DRAWS = 1 << 30


def id_remainder(doc_id: str, modulus: int):
    """CRC-32 of the id's decimal text, modulo ``modulus``: a fixed split into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus


def sample_per_label(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, all of them where there are fewer.

    Rows are drawn by a hash of ``key``, so the same input gives the same
    sample. Rows with a null label or key are left out. ``label`` must have few
    values: their counts are read to the driver.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    counts = rows.groupBy(label).count().collect()
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(11)), F.lit(DRAWS))
    keep = F.lit(False)
    for value, count in counts:
        keep |= (F.col(label) == F.lit(value)) & (draw < int(min(1.0, per_label / count) * DRAWS))
    return rows.where(keep)


def labelled_documents(documents: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """Texts of a bounded sample of labelled documents: doc_id, text, label, weight.

    The sample is drawn from the narrow label table first, so it is small enough
    to broadcast and no text is shuffled. A row's weight is the number of
    labelled rows it stands for: weighted sums keep the labels' true shares,
    whichever labels were cut down.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where("doc_id IS NOT NULL AND label IS NOT NULL")
    drawn = sample_per_label(known, "label", "doc_id", per_label)
    counts, weight = dict(known.groupBy("label").count().collect()), F.lit(1.0)
    for value, taken in drawn.groupBy("label").count().collect():
        weight = F.when(F.col("label") == F.lit(value), F.lit(counts[value] / taken)).otherwise(weight)
    drawn = drawn.withColumn("weight", weight)
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
