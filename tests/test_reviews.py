"""Episodes, quotes, renewed thresholds, cluster counts, compaction and alerts by plain restatement."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tickscope.plans import compaction_job, review_queries, scoring_queries
from tickscope.sources.tables import read_table


@pytest.fixture(scope="module")
def scored(spark, odd_dir):
    return scoring_queries.score_with_fixed_centres(spark, odd_dir).collect()


def test_episodes(spark, odd_dir, scored):
    gap, expected = timedelta(hours=5), []
    flagged = sorted((r for r in scored if r.anomaly_prediction), key=lambda r: (r.symbol, r.ts))
    for r in flagged:
        if not expected or expected[-1][-1].symbol != r.symbol or r.ts - expected[-1][-1].ts > gap:
            expected.append([])
        expected[-1].append(r)
    want = set()
    for group in expected:
        peak = min(group, key=lambda r: (-r.anomaly_score, r.object_key, r.line_no))
        want.add((group[0].symbol, group[0].ts, group[-1].ts, len(group), peak.anomaly_score, peak.object_key, peak.line_no))
    got = review_queries.anomaly_episodes(spark, odd_dir, gap.total_seconds())
    assert {tuple(r) for r in got.collect()} == want and len(want) < len(flagged)


def test_last_quotes(spark):
    # Made-up trades and quotes, in seconds since 1970.
    trades = [("A", 5000), ("A", 100), ("A", 90), ("A", 20000), ("B", 7), ("A", 4000)]
    quoted = [("A", 100, 1), ("A", 100, 3), ("A", 4500, 2), ("A", 6000, 9), ("B", 8, 5)]
    left = spark.createDataFrame(trades, "symbol string, t long").select("symbol", F.timestamp_seconds("t").alias("ts"), "t")
    right = spark.createDataFrame(quoted, "symbol string, t long, frame_id long").select(
        "symbol", F.timestamp_seconds("t").alias("at"), F.struct(F.timestamp_seconds("t").alias("quoted_at"), "frame_id").alias("quote"))
    got = {(r.symbol, r.t): r.quote and r.quote.frame_id for r in review_queries.with_last_quote(left, right).collect()}
    assert got == {(s, t): max(((u, f) for q, u, f in quoted if q == s and u <= t), default=(0, None))[1] for s, t in trades}


def test_quotes_keep_every_flagged_trade(spark, odd_dir, scored):
    got = review_queries.anomaly_quotes(spark, odd_dir).collect()
    assert Counter((r.object_key, r.line_no) for r in got) == Counter((r.object_key, r.line_no) for r in scored if r.anomaly_prediction)
    assert all(r.frame_id is None or (r.quoted_at <= r.ts and r.price_to_mid == r.price / ((r.best_bid + r.best_ask) / 2)) for r in got)


def test_renewed_thresholds(spark, odd_dir, scored):
    days = defaultdict(list)
    for r in scored:
        days[r.ts.date()].append(r.anomaly_score)
    want = {}
    for day, own in days.items():
        history = sorted(s for d in range(1, 4) for s in days.get(day - timedelta(days=d), ()))
        if history:
            threshold = history[math.ceil(len(history) * 99 / 100) - 1]
            want[day] = (len(history), threshold, len(own), sum(s >= threshold for s in own))
    got = review_queries.walk_forward_flags(spark, odd_dir, 3).collect()
    assert {r.trade_date: (r.history_trades, r.threshold, r.trades, r.flagged) for r in got} == want


def test_histories_need_no_object_per_date_in_memory(spark, odd_dir):
    plan = review_queries.walk_forward_flags(spark, odd_dir)._jdf.queryExecution().toString()
    # Unlike rows, such objects stay in memory, one for each date in every task.
    assert "HashAggregate" in plan and "ObjectHashAggregate" not in plan and "Generate explode" not in plan


def test_compaction_keeps_every_line(spark, odd_dir, scratch):
    lines = read_table(spark, odd_dir, "raw_zone_lines")
    got = compaction_job.run_compaction_job(lines, f"{scratch}/z", target_bytes=20_000)
    key = lambda rows: Counter((r.object_key, r.line_no, r.line) for r in rows)
    assert key(got.collect()) == key(lines.collect())
    assert got.where("landed_on IS NULL").count() == 0
