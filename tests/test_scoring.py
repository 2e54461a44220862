"""Scoring, thresholds and rankings against brute-force Python."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickscope.config import DEFAULT_CENTRES
from tickscope.operators import reports, scoring
from tickscope.operators.features import CategoryIndex, feature_columns
from tickscope.plans import scoring_queries
from tickscope.plans.scoring_job import check_width


def _scores(spark, values, partitions=4):
    rows = [(i, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id long, anomaly_score double").repartition(partitions)


def _exact(values, p):
    ordered = sorted(values)
    return ordered[math.ceil(p * len(ordered)) - 1]


def test_exact_quantile_of_one_to_thousand(spark):
    df = _scores(spark, range(1, 1001))
    n, t = scoring.exact_quantile(df, "anomaly_score", 0.99)
    assert (n, t) == (1000, 990.0)
    assert scoring.flag(df, t).where("anomaly_prediction = 1").count() == 11


def test_exact_quantile_bracketing_path(spark):
    rng = random.Random(7)
    values = [round(rng.lognormvariate(0, 2), 3) for _ in range(20000)] + [5.0] * 3000
    df = _scores(spark, values, 8)
    for p in (0.5, 0.9, 0.99, 0.999, 1.0):
        assert scoring.exact_quantile(df, "anomaly_score", p)[1] == _exact(values, p), p


def test_all_equal_scores_flag_every_row(spark):
    df = _scores(spark, [3.5] * 200)
    n, t = scoring.exact_quantile(df, "anomaly_score", 0.99)
    assert scoring.flag(df, t).where("anomaly_prediction = 1").count() == 200


def test_approx_threshold_rank_within_error(spark):
    values = list(range(1, 5001))
    df = _scores(spark, values)
    n, t = scoring.approx_quantile(df, "anomaly_score", 0.99, 0.01)
    rank = sorted(values).index(t) + 1
    assert math.floor(0.98 * n) <= rank <= n


def test_empty_input_is_an_error(spark):
    with pytest.raises(ValueError):
        scoring.exact_quantile(_scores(spark, []).where("id < 0"), "anomaly_score", 0.99)


def test_assign_and_score_match_numpy(spark):
    rng = np.random.default_rng(3)
    feats = rng.normal(size=(300, 3)) * 10
    centres = [[0.0, 0.0, 0.0], [10.0, 0.0, 0.0], [0.0, 10.0, 5.0]]
    feats[0] = [5.0, 0.0, 0.0]  # equidistant from centres 0 and 1: lowest index wins
    df = spark.createDataFrame([(i, *map(float, f)) for i, f in enumerate(feats)], "id long, a double, b double, c double")
    got = {r.id: r for r in scoring.assign_and_score(df, [F.col("a"), F.col("b"), F.col("c")], centres).collect()}
    for i, f in enumerate(feats):
        d = [math.sqrt(sum((f[j] - c[j]) ** 2 for j in range(3))) for c in centres]
        best = min(range(3), key=lambda k: (d[k], k))
        assert got[i].cluster == best
        assert abs(got[i].anomaly_score - d[best]) <= 1e-9 * max(1.0, d[best])
    assert got[0].cluster == 0


def test_width_must_match_centres():
    with pytest.raises(ValueError):
        check_width(CategoryIndex({"side": ("buy",), "symbol": ("BTC-USD",)}), DEFAULT_CENTRES)


def test_global_rank_is_dense_and_ordered(spark):
    rng = random.Random(11)
    rows = [(f"k{rng.randrange(50)}", i, float(rng.randrange(30))) for i in range(3000)]
    df = spark.createDataFrame(rows, "object_key string, line_no int, anomaly_score double").repartition(6)
    ranked = reports.global_rank(df, [F.desc("anomaly_score"), F.asc("object_key"), F.asc("line_no")]).collect()
    want = sorted(rows, key=lambda r: (-r[2], r[0], r[1]))
    got = sorted(ranked, key=lambda r: r.score_rank)
    assert [r.score_rank for r in got] == list(range(1, len(rows) + 1))
    assert [(r.object_key, r.line_no) for r in got] == [(r[0], r[1]) for r in want]


def test_top_per_symbol_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ABC"), f"o{i % 7}", i, float(rng.randrange(20)), rng.randrange(2)) for i in range(2000)]
    # One hot symbol holds most rows, as in the feed.
    rows += [("A", "hot", i, float(rng.randrange(20)), 0) for i in range(5000)]
    df = spark.createDataFrame(rows, "symbol string, object_key string, line_no int, anomaly_score double, anomaly_prediction int")
    df = df.withColumn("ts", F.current_timestamp())
    got = reports.top_per_symbol(df, k=10).collect()
    for sym in "ABC":
        want = sorted([r for r in rows if r[0] == sym], key=lambda r: (-r[3], r[1], r[2]))[:10]
        mine = sorted([r for r in got if r.symbol == sym], key=lambda r: r.symbol_rank)
        assert [(r.object_key, r.line_no) for r in mine] == [(w[1], w[2]) for w in want]


def test_fixed_centre_reports_are_consistent(spark, odd_dir):
    scored = scoring_queries.score_with_fixed_centres(spark, odd_dir)
    rows = scored.collect()
    n = len(rows)
    scores = sorted(r.anomaly_score for r in rows)
    threshold = scores[math.ceil(0.99 * n) - 1]
    flagged = [r for r in rows if r.anomaly_score >= threshold]
    assert sum(r.anomaly_prediction for r in rows) == len(flagged) >= n - math.ceil(0.99 * n) + 1
    summary = scoring_queries.score_threshold_exact(spark, odd_dir).first()
    assert (summary.scored_rows, summary.threshold, summary.flagged) == (n, threshold, len(flagged))
    ranked = scoring_queries.flagged_trades_ranked(spark, odd_dir).collect()
    want = sorted(flagged, key=lambda r: (-r.anomaly_score, r.object_key, r.line_no))
    assert [(r.object_key, r.line_no) for r in ranked] == [(w.object_key, w.line_no) for w in want]
    assert [r.score_rank for r in ranked] == list(range(1, len(want) + 1))
    top = scoring_queries.top_anomalies(spark, odd_dir, k=5).collect()
    assert [(r.object_key, r.line_no) for r in top] == [(w.object_key, w.line_no) for w in want[:5]]
    sizes = {r.cluster: (r.trades, r.flagged) for r in scoring_queries.cluster_sizes(spark, odd_dir).collect()}
    assert sum(t for t, _ in sizes.values()) == n and sum(f for _, f in sizes.values()) == len(flagged)
    monitor = scoring_queries.anomaly_monitor(spark, odd_dir).collect()
    assert sum(r.trades for r in monitor) == n
    for r in monitor:
        assert (r.window_end - r.window_start).total_seconds() == 3600
        assert r.window_start.minute == 0 and r.window_start.second == 0
    by_symbol = {r.symbol: r for r in scoring_queries.anomalies_by_symbol(spark, odd_dir).collect()}
    for sym, r in by_symbol.items():
        mine = [x for x in rows if x.symbol == sym]
        assert r.trades == len(mine) and r.max_score == max(x.anomaly_score for x in mine)
        assert r.anomalies == sum(x.anomaly_prediction for x in mine)
