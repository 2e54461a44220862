"""Typing, validation and quarantine of raw trade records.

A record is clean when its time parsed, price and volume are finite and above
zero, the side is exactly ``buy`` or ``sell`` and the symbol is exactly one of
the traded symbols. Every other record gets the first rule it fails, in the
order time, price, volume, side, symbol, so cleaning and quarantine partition
the raw zone exactly. Duplicates are kept: the raw zone is the record of what
arrived, and deduplication is a separate decision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.config import TRADE_FIELDS, TRADED_SYMBOLS, VALID_SIDES
from tickscope.functions.evaluation import evaluate_once
from tickscope.functions.json_fields import object_field, with_parsed_object
from tickscope.functions.numbers import is_finite_positive, number_from_json_text
from tickscope.functions.times import parse_trade_time

TYPED_COLUMNS = ("symbol", "price", "volume", "side", "timestamp", "ts")
REJECT_RULES = ("time", "price", "volume", "side", "symbol")


def type_trade_text(df: DataFrame, text_col: str, keep: Sequence[str],
                    extra_fields: Sequence[str] = ()) -> DataFrame:
    """Type the JSON trade record held in ``text_col``.

    Text fields keep their JSON text; price and volume become doubles (NULL
    when they do not read as numbers); ``ts`` is the parsed trade time. A value
    that is not one JSON object gives NULL in every field. ``extra_fields``
    are carried as text after the trade fields.
    """
    parsed = with_parsed_object(df, text_col, (*TRADE_FIELDS, *extra_fields), keep, "_rec")
    rec = F.col("_rec")
    timestamp = object_field(rec, "timestamp")
    return evaluate_once(
        parsed,
        keep,
        {
            "symbol": object_field(rec, "symbol"),
            "price": number_from_json_text(object_field(rec, "price")),
            "volume": number_from_json_text(object_field(rec, "volume")),
            "side": object_field(rec, "side"),
            "timestamp": timestamp,
            **{f: object_field(rec, f) for f in extra_fields},
            "ts": parse_trade_time(timestamp),
        },
    )


def _member(column: Column, values: Sequence[str]) -> Column:
    return F.coalesce(column.isin(*values), F.lit(False))


def reject_reason(
    symbols: Sequence[str] = TRADED_SYMBOLS, sides: Sequence[str] = VALID_SIDES
) -> Column:
    """First cleaning rule a typed record fails, NULL when it is clean."""
    return (
        F.when(F.col("ts").isNull(), F.lit("time"))
        .when(~is_finite_positive(F.col("price")), F.lit("price"))
        .when(~is_finite_positive(F.col("volume")), F.lit("volume"))
        .when(~_member(F.col("side"), sides), F.lit("side"))
        .when(~_member(F.col("symbol"), symbols), F.lit("symbol"))
    )


def with_outcome(typed: DataFrame, **rules) -> DataFrame:
    """Add ``outcome``: ``clean`` or the first failed rule."""
    return typed.withColumn("outcome", F.coalesce(reject_reason(**rules), F.lit("clean")))


def clean_records(typed: DataFrame, keep: Sequence[str] = (), **rules) -> DataFrame:
    """Keep the clean records with their typed columns."""
    return typed.where(reject_reason(**rules).isNull()).select(*keep, *TYPED_COLUMNS)


def rejected_records(typed: DataFrame, keep: Sequence[str] = (), **rules) -> DataFrame:
    """Records that fail cleaning with the first rule they fail."""
    return (
        typed.withColumn("reason", reject_reason(**rules))
        .where(F.col("reason").isNotNull())
        .select(*keep, "reason")
    )


def outcome_counts(typed: DataFrame, **rules) -> DataFrame:
    """Record count per cleaning outcome (``clean`` or a rule name)."""
    return (
        with_outcome(typed, **rules)
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("records"))
    )


TRAINING_INPUTS = ("price", "volume", "side", "symbol", "timestamp", "hour_of_day", "day_of_week")


def is_training_row() -> Column:
    """True when no model input is NULL or NaN."""
    ok = F.lit(True)
    for c in TRAINING_INPUTS:
        ok = ok & F.col(c).isNotNull()
    for c in ("price", "volume"):
        ok = ok & ~F.isnan(F.col(c))
    return F.coalesce(ok, F.lit(False))


def training_rows(features: DataFrame) -> DataFrame:
    """Rows usable for training: no NULL or NaN in any model input."""
    return features.where(is_training_row())
