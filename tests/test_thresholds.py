"""Thresholds of date ranges against sorting every range's scores."""

import datetime as dt
import math
import random

from tickscope.plans.threshold_job import run_period_thresholds, write_score_counts


def test_thresholds_of_overlapping_ranges(spark, scratch):
    rng, start = random.Random(4), dt.datetime(2026, 3, 5)
    # Made-up scores: ties, zeros, very close ones, and a day on which all are equal.
    draw = [lambda: 0.0, lambda: 5.0, lambda: 5.0 + rng.random() * 1e-9, lambda: rng.expovariate(0.01)]
    rows = [(start + dt.timedelta(days=rng.choice([0, 1, 2, 9, 10]), seconds=rng.randrange(86400)), rng.choice(draw)()) for _ in range(3000)]
    rows += [(start + dt.timedelta(days=20), 7.0)] * 200
    spark.createDataFrame([*rows, (None, 1.0)], "ts timestamp, anomaly_score double").write.parquet(f"{scratch}/scored")

    def plain(first, last, p):
        scores = sorted(s for ts, s in rows if first <= ts.date() <= last)
        threshold = scores[math.ceil(round(p * 100) * len(scores) / 100 - 1e-9) - 1]
        return first, last, len(scores), threshold, sum(s >= threshold for s in scores)

    days = {ts.date() for ts, _ in rows}
    weeks = {(d - dt.timedelta(days=d.weekday()), d + dt.timedelta(days=6 - d.weekday())) for d in days}
    ranges = {(d, d) for d in days} | weeks | {(min(days), max(days))}
    counts = write_score_counts(spark, f"{scratch}/scored", f"{scratch}/counts")
    found = run_period_thresholds(spark, f"{scratch}/scored", counts).collect()
    assert sorted(map(tuple, found)) == sorted(plain(*r, 0.99) for r in ranges)
    # Further ranges come from the same stored counts; one has no trades, one is given twice.
    asked = [(dt.date(2026, 3, 6), dt.date(2026, 3, 14)), (dt.date(2026, 1, 1), dt.date(2026, 1, 9))]
    asked = spark.createDataFrame([*asked, asked[0]], "from_date date, to_date date")
    found = run_period_thresholds(spark, f"{scratch}/scored", counts, asked, p=0.5).collect()
    assert [tuple(r) for r in found] == [plain(dt.date(2026, 3, 6), dt.date(2026, 3, 14), 0.5)]
