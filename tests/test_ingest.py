"""Feed ingest and topic decoding against row-by-row Python rules."""

import math
import os

import pytest

from rule_statements import SYMBOLS, frame_reason, number_of, parse_object, text_of, typed_record
from tickscope.operators.ingest import decode_frames, decode_topic_payloads, ingest_frames, subscribed_frames
from tickscope.plans import feed_queries
from tickscope.sources.tables import read_table


@pytest.fixture(scope="module")
def frames(spark, odd_dir):
    df = read_table(spark, odd_dir, "feed_frames")
    return df, {r.frame_id: r for r in df.collect()}


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return math.isnan(b)
    return a == b


def test_drop_reasons_match_rules(spark, odd_dir, frames):
    _, by_id = frames
    expected = {}
    for r in by_id.values():
        reason = frame_reason(r.value)
        expected[reason] = expected.get(reason, 0) + 1
    got = {r.reason: r.frames for r in feed_queries.frame_drop_reasons(spark, odd_dir).collect()}
    assert got == expected


def test_kept_frames_normalized(spark, frames):
    df, by_id = frames
    got = {r.frame_id: r for r in ingest_frames(df).collect()}
    kept = {fid for fid, r in by_id.items() if frame_reason(r.value) == "kept"}
    assert set(got) == kept
    for fid in kept:
        obj = parse_object(by_id[fid].value)
        row = got[fid]
        assert row.symbol == obj["product_id"]
        assert _same(row.price, number_of(obj["price"]))
        assert _same(row.volume, number_of(obj["last_size"]))
        assert row.side == text_of(obj["side"]) and row.timestamp == text_of(obj["time"])


def test_frame_decode_keeps_objects_only(spark, frames):
    df, by_id = frames
    decoded = {r.frame_id: r for r in decode_frames(df).where("is_object").collect()}
    objects = {fid for fid, r in by_id.items() if parse_object(r.value) is not None}
    assert set(decoded) == objects
    for fid in objects:
        obj = parse_object(by_id[fid].value)
        for field in ("type", "product_id", "price", "last_size", "side", "time"):
            assert decoded[fid][field] == text_of(obj.get(field)), (fid, field)


def test_quarantine_complements_ingest(spark, odd_dir, frames):
    _, by_id = frames
    rejected = feed_queries.frame_reject_quarantine(spark, odd_dir)
    kept = feed_queries.feed_ingest(spark, odd_dir)
    assert rejected.count() + kept.count() == len(by_id)
    assert rejected.join(kept, "frame_id").count() == 0
    sample = {r.frame_id: r for r in rejected.collect()}
    for fid, r in sample.items():
        assert r.value == by_id[fid].value
        assert r.reason == frame_reason(by_id[fid].value)


def test_subscribed_filter_matches_reference(spark, odd_dir, frames):
    df, by_id = frames
    sessions = {r.conn_id: set(r.product_ids) for r in read_table(spark, odd_dir, "feed_sessions").collect()}
    want = set()
    for fid, r in by_id.items():
        obj = parse_object(r.value)
        if obj is None or obj.get("type") != "ticker":
            continue
        pid = text_of(obj.get("product_id"))
        if pid in SYMBOLS and pid in sessions.get(r.conn_id, set()):
            want.add(fid)
    got = feed_queries.subscribed_product_filter(spark, odd_dir)
    assert {r.frame_id for r in got.collect()} == want
    assert got.count() == len(want)


def test_topic_payloads_decoded_keeping_every_record(spark, odd_dir):
    records = read_table(spark, odd_dir, "topic_records")
    raw = {(r.partition, r.offset): r.value for r in records.collect()}
    got = {(r.partition, r.offset): r for r in decode_topic_payloads(records).collect()}
    assert set(got) == set(raw)
    for key, value in raw.items():
        text = None if value is None else bytes(value).decode("utf-8", errors="replace")
        want = typed_record(text)
        for c in ("symbol", "price", "volume", "side", "timestamp"):
            assert _same(got[key][c], want[c]), (key, c, text)


def test_made_up_frames(spark):
    # Made-up ticker frames covering presence and number rules.
    values = [
        '{"type":"ticker","product_id":"BTC-USD","price":"0","last_size":"-1","side":"x","time":"t"}',
        '{"type":"ticker","product_id":"BTC-USD","price":" 1e3 ","last_size":NaN,"side":"buy","time":"t"}',
        '{"type":"ticker","product_id":"BTC-USD","price":"1_000","last_size":"1","side":"buy","time":"t"}',
        '{"type":"ticker","product_id":"BTC-USD","price":"1","last_size":"1","side":"","time":"t"}',
        '{"type":"ticker","product_id":"BTC‐USD","price":"1","last_size":"1","side":"buy","time":"t"}',
        '{"type":"Ticker","product_id":"BTC-USD","price":"1","last_size":"1","side":"buy","time":"t"}',
        '[{"a":1}]',
        "",
    ]
    df = spark.createDataFrame(list(enumerate(values)), "frame_id long, value string")
    from tickscope.operators.ingest import frames_with_drop_reason

    got = {r.frame_id: r.reason for r in frames_with_drop_reason(df, ["frame_id"]).collect()}
    assert got == {0: "kept", 1: "kept", 2: "number", 3: "missing", 4: "product", 5: "not_ticker",
                   6: "malformed", 7: "malformed"}
    trades = {r.frame_id: r for r in ingest_frames(df).collect()}
    assert trades[1].price == 1000.0 and math.isnan(trades[1].volume)
