"""Feed and topic reports, price bars and strict parsing against plain statements of their rules."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tickscope.functions.times import parse_trade_time
from tickscope.operators.ingest import decode_frames
from tickscope.operators.scoring import exact_quantile
from tickscope.plans import landing_job, monitoring_queries
from tickscope.plans.cleaning_job import clean_trades
from tickscope.plans.raw_zone_queries import infer_raw_schema
from tickscope.sources.tables import read_table
from tickscope.streaming import jobs


def test_offset_gaps(spark, odd_dir):
    offsets = defaultdict(set)
    for r in read_table(spark, odd_dir, "topic_records").select("topic", "partition", "offset").collect():
        offsets[r.topic, r.partition].add(r.offset)
    gaps = {(*key, low + 1, high - 1) for key, have in offsets.items() for low, high in zip([-1, *sorted(have)], sorted(have), strict=False) if high - low > 1}
    got = monitoring_queries.offset_gaps(spark, odd_dir, range_offsets=100).collect()
    assert set(got) == set(monitoring_queries.offset_gaps(spark, odd_dir).collect()) and len(set(got)) == len(got)
    assert {(r.topic, r.partition, r.first_missing, r.last_missing) for r in got} == gaps
    assert all(r.missing == r.last_missing - r.first_missing + 1 for r in got)
    assert all((r.cause == "retention") == (r.previous_at is None) for r in got)


def test_session_coverage(spark, odd_dir):
    products = {r.conn_id: set(r.product_ids or ()) - {None} for r in read_table(spark, odd_dir, "feed_sessions").collect()}
    frames, tickers, heard = Counter(), Counter(), defaultdict(set)
    for r in decode_frames(read_table(spark, odd_dir, "feed_frames"), ["conn_id"]).collect():
        frames[r.conn_id] += 1
        if r.type == "ticker" and r.product_id in products.get(r.conn_id, ()):
            tickers[r.conn_id] += 1
            heard[r.conn_id].add(r.product_id)
    got = {r.conn_id: (r.frames, r.ticker_frames, r.silent_products) for r in monitoring_queries.session_coverage(spark, odd_dir).collect()}
    assert got == {c: (frames[c], tickers[c], len(p - heard[c])) for c, p in products.items()}


def test_duplicates_and_bars(spark, odd_dir):
    lines = {(r.object_key, r.line_no): r.line for r in read_table(spark, odd_dir, "raw_zone_lines").collect()}
    clean = clean_trades(spark, f"{odd_dir}/raw_zone_lines.parquet").collect()
    copies = Counter(lines[r.object_key, r.line_no] for r in clean)
    got = {r.line: r.copies for r in monitoring_queries.duplicate_payloads(spark, odd_dir).collect()}
    assert got == {line: n for line, n in copies.items() if n > 1}
    bars = monitoring_queries.trade_bars(spark, odd_dir).collect()
    assert sum(r.trades for r in bars) == len(copies)
    assert all(r.low <= min(r.open, r.close) and r.high >= max(r.open, r.close) for r in bars)
    assert all(r.low - 1e-9 <= r.vwap <= r.high + 1e-9 for r in bars)


def test_only_one_whole_object_counts(spark):
    # Deliberately damaged texts, made up for this test.
    bad = ['{"type":"a"} x', '{"type":"a"}}', '{"type":"a"}{"type":"b"}', '{"type":"a"},{"type":"b"}', "[{}]", "null", "5", "", '{"type":"a"', '{"type":"a"}]']
    good = ['{"type":"a"}', ' {"type":"a","_x":[1,{"y":2}]} ', "{}"]
    df = spark.createDataFrame(list(enumerate(good + bad)), "frame_id long, value string")
    assert {r.frame_id for r in decode_frames(df).where("is_object").collect()} == set(range(len(good)))


def test_bare_numbers_keep_their_text(spark):
    # Made-up frames.
    texts = ["0.00045", "12345678.5", "1.50", "-3E+2", "7", "123456789012345678901234567890"]
    rows = [(i, '{"type":"5 \\" 6","x":[-1,{"y":NaN}],"price":%s, "last_size" : %s}' % (t, t)) for i, t in enumerate(texts)]
    rows += [(10, '{"price":01}'), (11, '{"price":1.}'), (12, '{"price":1x}'), (13, '{"side":"' + '\\\\ 1' * 20_000 + '","price":2.0}')]
    got = {r.frame_id: r for r in decode_frames(spark.createDataFrame(rows, "frame_id long, value string")).collect()}
    assert [(got[i].price, got[i].last_size, got[i].type) for i in range(len(texts))] == [(t, t, '5 " 6') for t in texts]
    assert [got[i].is_object for i in (10, 11, 12)] == [False] * 3
    assert got[13].price == "2.0"


def test_time_with_a_line_break_is_no_time(spark):
    df = spark.createDataFrame([("2026-03-02T00:00:00Z",), ("2026-03-02T00:00:00Z\n",), ("2026-03-02T00:00:00\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_trade_time(F.col("t"))).collect()] == [False, True, True]


def test_schema_keeps_names_that_differ_in_case(spark):
    df = spark.createDataFrame([('{"price":1,"Price":"x","n":1}',), ('{"n":1.5}',), ("{cut",), (" ",)], "line string")
    assert set(infer_raw_schema(spark, df)) == {("price", "bigint"), ("Price", "string"), ("n", "double"), ("_corrupt_record", "string")}


@pytest.mark.parametrize("values", [[1.0] * 5000 + [2.0], [float(i % 7) for i in range(3000)], [float(i) for i in range(9000)], [3.0]])
def test_exact_quantile_with_ties(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for p in (0.01, 0.5, 0.99, 1.0):
        assert exact_quantile(df, "v", p) == (len(values), sorted(values)[math.ceil(p * len(values) - 1e-9) - 1])


def test_landing_resumes_twice_and_ignores_dead_attempts(spark, scratch):
    schema = "topic string, partition int, offset long, value binary"
    offsets = spark.createDataFrame([("g", "t", 0, 0)], "group_id string, topic string, partition int, committed_offset long")
    offsets = offsets.withColumn("committed_at", F.timestamp_seconds(F.lit(0)))
    raw, commits = f"{scratch}/raw", f"{scratch}/commits"

    def resume(end):
        records = spark.createDataFrame([("t", 0, i, b"x%d" % i) for i in range(end)], schema)
        return landing_job.run_landing_from_commits(spark, records, offsets, raw, commits, "g", "t").count()

    assert resume(10) == 10
    offsets = spark.read.parquet(commits)
    assert resume(25) == 15
    assert spark.read.text(raw).count() == 25
    # A write that died half-way, as a replayed batch finds it.
    batch = spark.createDataFrame([("t", 1, i, b"y%d" % i) for i in range(6)], schema)
    batch.select(F.col("value").cast("string")).limit(3).write.text(f"{raw}/_attempt-dead")
    for _ in range(2):
        jobs.land_batch(batch, raw, "000000000007")
    assert spark.read.text(raw).count() == 31
