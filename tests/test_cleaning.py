"""Typing, cleaning and quarantine against a row-by-row Python statement of the rules."""

import math
import os

import pytest
from pyspark.sql import functions as F

from rule_statements import epoch_micros, reject_reason, typed_record
from tickscope.operators.cleaning import outcome_counts, type_trade_text
from tickscope.plans import raw_zone_queries
from tickscope.plans.cleaning_job import read_clean_zone, replace_clean_zone, run_cleaning_job, typed_raw_records
from tickscope.plans.stream_queries import replay_clean_zone


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@pytest.fixture(scope="module")
def raw_lines(odd_dir, spark):
    path = os.path.join(odd_dir, "raw_zone_lines.parquet")
    rows = spark.read.parquet(path).select("object_key", "line_no", "line").collect()
    return path, {(r.object_key, r.line_no): r.line for r in rows}


def test_typed_records_match_rules(spark, raw_lines):
    path, lines = raw_lines
    got = {
        (r.object_key, r.line_no): r
        for r in typed_raw_records(spark, path).withColumn("us", F.unix_micros("ts")).collect()
    }
    expected_keys = {k for k, line in lines.items() if line.strip()}
    assert set(got) == expected_keys
    for key in expected_keys:
        want = typed_record(lines[key])
        row = got[key]
        for c in ("symbol", "price", "volume", "side", "timestamp"):
            assert _same(row[c], want[c]), (key, c, row[c], want[c])
        assert row.us == epoch_micros(want["ts"]), (key, lines[key])


def test_outcomes_partition_the_records(spark, raw_lines):
    path, lines = raw_lines
    expected = {}
    for line in lines.values():
        if line.strip():
            reason = reject_reason(typed_record(line)) or "clean"
            expected[reason] = expected.get(reason, 0) + 1
    got = {r.outcome: r.records for r in outcome_counts(typed_raw_records(spark, path)).collect()}
    assert got == expected


def test_cleaning_job_writes_versions_and_never_deletes(spark, raw_lines, scratch):
    path, lines = raw_lines
    v1, v2 = os.path.join(scratch, "clean-v1"), os.path.join(scratch, "clean-v2")
    first = run_cleaning_job(spark, path, v1)
    second = run_cleaning_job(spark, path, v2)
    assert first == second == read_clean_zone(spark, v1).count() == read_clean_zone(spark, v2).count()
    with pytest.raises(Exception):
        run_cleaning_job(spark, path, v1)
    assert read_clean_zone(spark, v1).count() == first
    want = sum(1 for line in lines.values() if line.strip() and reject_reason(typed_record(line)) is None)
    assert first == want


def test_time_features_ignore_session_zone(spark):
    df = spark.createDataFrame([("2026-03-09T01:30:00+02:00",), ("2026-03-08T23:59:59.999999Z",)], "t string")
    from tickscope.functions.times import parse_trade_time, utc_day_of_week, utc_hour

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            ts = parse_trade_time(F.col("t"))
            got = df.select(utc_hour(ts).alias("h"), utc_day_of_week(ts).alias("d")).collect()
            assert [(r.h, r.d) for r in got] == [(23, 1), (23, 1)], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_quarantine_and_clean_are_disjoint_and_complete(spark, odd_dir):
    clean = raw_zone_queries.raw_zone_cleaning(spark, odd_dir).select("object_key", "line_no")
    rejected = raw_zone_queries.raw_reject_quarantine(spark, odd_dir)
    assert clean.join(rejected, ["object_key", "line_no"]).count() == 0
    total = typed_raw_records(spark, os.path.join(odd_dir, "raw_zone_lines.parquet")).count()
    assert clean.count() + rejected.count() == total
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {
        "time", "price", "volume", "side", "symbol"
    }


EDGE_LINES = [
    # Made-up trade records covering the edge cases of the rules.
    ('{"symbol": "BTC-USD", "price": " 1.5 ", "volume": "1e3", "side": "buy", "timestamp": "2024-01-07T23:59:59.123456789Z"}', None),
    ('{"symbol": "BTC-USD", "price": 1.5, "volume": 2, "side": "sell", "timestamp": "2024-01-08T01:30:00+02:00"}', None),
    ('{"symbol": "BTC-USD", "price": NaN, "volume": 2, "side": "sell", "timestamp": "2024-01-08T01:30:00Z"}', "price"),
    ('{"symbol": "BTC-USD", "price": "Infinity", "volume": 2, "side": "sell", "timestamp": "2024-01-08T01:30:00Z"}', "price"),
    ('{"symbol": "BTC-USD", "price": "1_000", "volume": 2, "side": "sell", "timestamp": "2024-01-08T01:30:00Z"}', "price"),
    ('{"symbol": "BTC-USD", "price": "1.5d", "volume": 2, "side": "sell", "timestamp": "2024-01-08T01:30:00Z"}', "price"),
    ('{"symbol": "BTC-USD", "price": 1, "volume": 0, "side": "sell", "timestamp": "2024-01-08T01:30:00Z"}', "volume"),
    ('{"symbol": "BTC-USD", "price": 1, "volume": 1, "side": "BUY", "timestamp": "2024-01-08T01:30:00Z"}', "side"),
    ('{"symbol": "BTC-USD", "price": 1, "volume": 1, "side": " buy", "timestamp": "2024-01-08T01:30:00Z"}', "side"),
    ('{"symbol": "btc-usd", "price": 1, "volume": 1, "side": "buy", "timestamp": "2024-01-08T01:30:00Z"}', "symbol"),
    ('{"symbol": "BTC-USD", "price": 1, "volume": 1, "side": "buy", "timestamp": "2024-02-30T00:00:00Z"}', "time"),
    ('{"symbol": "BTC-USD", "price": 1, "volume": 1, "side": "buy", "timestamp": "1704067200"}', "time"),
    ('{"symbol": "BTC-USD", "price": 1, "volume": 1, "side": "buy", "timestamp": "2024-01-08"}', "time"),
    ('{"symbol": "BTC-USD", "price": 1, "volume": 1, "side": "buy", "timestamp": null}', "time"),
    ('{"symbol": "BTC-USD", "price": "12', "time"),
    ('[{"a":1}]', "time"),
    ("null", "time"),
    ("{oops", "time"),
    ("{'symbol': 'BTC-USD'}", "time"),
]


def test_edge_cases(spark):
    rows = [(i, line) for i, (line, _) in enumerate(EDGE_LINES)]
    df = spark.createDataFrame(rows, "line_no int, line string")
    typed = type_trade_text(df, "line", ["line_no"])
    from tickscope.operators.cleaning import with_outcome

    got = {r.line_no: r for r in with_outcome(typed).withColumn("us", F.unix_micros("ts")).collect()}
    for i, (line, reason) in enumerate(EDGE_LINES):
        assert got[i].outcome == (reason or "clean"), line
        want = typed_record(line)
        assert got[i].us == epoch_micros(want["ts"]), line
    assert got[0].price == 1.5 and got[0].volume == 1000.0
    # Offsets are applied: 01:30 at +02:00 is 23:30 UTC the day before.
    from tickscope.operators.features import with_time_features

    feats = {r.line_no: r for r in with_time_features(typed).collect()}
    assert (feats[0].hour_of_day, feats[0].day_of_week) == (23, 1)
    assert (feats[1].hour_of_day, feats[1].day_of_week) == (23, 1)


def test_a_clean_zone_is_replaced_by_name(spark, odd_dir, scratch):
    raw = f"{odd_dir}/raw_zone_lines.parquet"
    spark.read.parquet(raw).where("line_no % 2 = 0").write.parquet(f"{scratch}/fewer")
    counts = [replace_clean_zone(spark, path, f"{scratch}/zone").count() for path in (raw, f"{scratch}/fewer")]
    assert 0 < counts[1] < counts[0] == replay_clean_zone(spark, raw, f"{scratch}/zone").count()
