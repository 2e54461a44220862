"""Feed ingest: ticker frames to normalized trade records, and topic payloads.

A frame is kept when it is a JSON object whose ``type`` is exactly ``ticker``,
whose ``product_id`` is one of the traded symbols, whose price, size, side and
time are present and not empty, and whose price and size read as numbers.
Only presence is checked here; validity (positive prices, known sides, times
that parse) is the cleaner's job, so ingest never loses a record that a later
rule change might accept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.config import FRAME_FIELDS, TRADE_FIELDS, TRADED_SYMBOLS
from tickscope.functions.evaluation import evaluate_once
from tickscope.functions.json_fields import is_object, with_parsed_object
from tickscope.functions.numbers import number_from_json_text
from tickscope.operators.cleaning import type_trade_text

DROP_RULES = ("malformed", "not_ticker", "product", "missing", "number")


def decode_frames(frames: DataFrame, keep: Sequence[str] = ("frame_id",), value_col: str = "value",
                  extra_fields: Sequence[str] = ()) -> DataFrame:
    """Each frame's six ticker fields and ``extra_fields`` as text, plus ``is_object``.

    Fields are NULL when the frame is not a JSON object; the caller decides
    whether to skip such frames.
    """
    fields = (*FRAME_FIELDS, *extra_fields)
    parsed = with_parsed_object(frames, value_col, fields, keep, "_f")
    f = F.col("_f")
    return parsed.select(
        *keep,
        is_object(f).alias("is_object"),
        *[F.when(is_object(f), f[name]).alias(name) for name in fields],
    )


def _with_numbers(decoded: DataFrame) -> DataFrame:
    """Add the numbers read from price and size, each read once per frame."""
    cols = [c for c in decoded.columns]
    return evaluate_once(
        decoded,
        cols,
        {
            "_price": number_from_json_text(F.col("price")),
            "_size": number_from_json_text(F.col("last_size")),
        },
    )


def _present(c: Column) -> Column:
    return F.coalesce(F.length(c) > 0, F.lit(False))


def drop_reason(symbols: Sequence[str] = TRADED_SYMBOLS) -> Column:
    """First ingest rule a decoded frame fails; NULL when the frame is kept.

    Expects the numbers read from price and size in ``_price`` and ``_size``.
    """
    price = F.col("_price")
    size = F.col("_size")
    return (
        F.when(~F.col("is_object"), F.lit("malformed"))
        .when(~F.coalesce(F.col("type") == "ticker", F.lit(False)), F.lit("not_ticker"))
        .when(~F.coalesce(F.col("product_id").isin(*symbols), F.lit(False)), F.lit("product"))
        .when(
            ~(_present(F.col("price")) & _present(F.col("last_size")) & _present(F.col("side")) & _present(F.col("time"))),
            F.lit("missing"),
        )
        .when(price.isNull() | size.isNull(), F.lit("number"))
    )


def normalize_trades(decoded: DataFrame, keep: Sequence[str] = ("frame_id",),
                     symbols: Sequence[str] = TRADED_SYMBOLS) -> DataFrame:
    """Kept frames as trade records: symbol, price, volume, side, timestamp."""
    return _with_numbers(decoded).where(drop_reason(symbols).isNull()).select(
        *keep,
        F.col("product_id").alias("symbol"),
        F.col("_price").alias("price"),
        F.col("_size").alias("volume"),
        F.col("side"),
        F.col("time").alias("timestamp"),
    )


def ingest_frames(frames: DataFrame, keep: Sequence[str] = ("frame_id",),
                  symbols: Sequence[str] = TRADED_SYMBOLS) -> DataFrame:
    """Frames to trade records, dropping unusable frames (never failing on them)."""
    return normalize_trades(decode_frames(frames, keep), keep, symbols)


def frames_with_drop_reason(frames: DataFrame, keep: Sequence[str],
                            symbols: Sequence[str] = TRADED_SYMBOLS) -> DataFrame:
    """Every frame with ``reason``: the first failed rule, or ``kept``."""
    return _with_numbers(decode_frames(frames, keep)).withColumn(
        "reason", F.coalesce(drop_reason(symbols), F.lit("kept"))
    ).drop("_price", "_size")


def encode_trades(trades: DataFrame) -> DataFrame:
    """Trades as topic records: the frame id as key, the UTF-8 JSON payload as value."""
    return trades.select(
        F.col("frame_id").cast("string").alias("key"), F.to_json(F.struct(*TRADE_FIELDS)).alias("value")
    )


def published_trades(records: DataFrame) -> DataFrame:
    """Trades read back from the records that :func:`encode_trades` made."""
    payload = F.from_json("value", "symbol string, price double, volume double, side string, timestamp string")
    return records.select(F.col("key").cast("long").alias("frame_id"), payload.alias("t")).select("frame_id", "t.*")


def decode_topic_payloads(records: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Topic payloads as typed trade records; undecodable payloads give NULLs."""
    text = records.select(*keep, F.col("value").cast("string").alias("_text"))
    return type_trade_text(text, "_text", keep)


def subscribed_frames(decoded: DataFrame, sessions: DataFrame,
                      symbols: Sequence[str] = TRADED_SYMBOLS) -> DataFrame:
    """Ticker frames whose product is traded and in the session's subscription.

    Sessions are exploded to (conn_id, product_id) pairs within the traded
    symbols and semi-joined on both keys.
    """
    tickers = decoded.where(
        F.col("is_object")
        & F.coalesce(F.col("type") == "ticker", F.lit(False))
        & F.coalesce(F.col("product_id").isin(*symbols), F.lit(False))
    )
    pairs = (
        sessions.select("conn_id", F.explode("product_ids").alias("product_id"))
        .where(F.col("product_id").isin(*symbols))
        .distinct()
    )
    return tickers.join(pairs, ["conn_id", "product_id"], "left_semi")
