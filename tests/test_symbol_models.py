"""Per-symbol models against NumPy over the same trades."""

import math

import numpy as np
import pytest

from tickscope.plans.scoring_job import clean_features
from tickscope.plans.symbol_models import run_symbol_models


@pytest.fixture(scope="module")
def trades(spark, odd_dir):
    return clean_features(spark, f"{odd_dir}/raw_zone_lines.parquet")


def test_scores_follow_from_saved_models(spark, trades, scratch):
    found = run_symbol_models(trades, f"{scratch}/models", f"{scratch}/scored").toPandas()
    models = {m.symbol: m for m in spark.read.parquet(f"{scratch}/models").collect()}
    source = trades.toPandas()
    assert len(found) == len(source) and set(models) == set(source.symbol)
    for symbol, own in source.groupby("symbol"):
        raw = np.column_stack([np.log(own.price), np.log(own.volume), own.hour_of_day, own.day_of_week, own.side == "buy"]).astype(float)
        spread = np.where(np.ptp(raw, axis=0) == 0, 0, raw.std(0))
        expected = np.divide(raw - raw.mean(0), spread, out=np.zeros_like(raw), where=spread > 0)
        rows, model = found[found.symbol == symbol], models[symbol]
        features, centres = np.array(rows.features.tolist()), np.array(model.centres)
        key = lambda df, x: sorted((o, n, *np.round(f, 6) + 0.0) for o, n, f in zip(df.object_key, df.line_no, x, strict=True))
        assert np.allclose([r[2:] for r in key(rows, features)], [r[2:] for r in key(own, expected)], atol=1e-5)
        distance = np.linalg.norm(features[:, None] - centres, axis=2)
        assert len(centres) <= 5 and np.allclose(distance.min(1), rows.anomaly_score)
        assert (np.array(rows.centre.tolist()) == centres[rows.cluster]).all()
        assert set(rows.threshold) == {model.threshold} == {np.sort(rows.anomaly_score)[math.ceil(0.99 * len(rows)) - 1]}
        assert ((rows.anomaly_score >= rows.threshold) == (rows.anomaly_prediction == 1)).all()
        assert (rows.anomaly_score**2).sum() <= (features**2).sum() + 1e-6


def test_a_coin_with_equal_trades_and_no_trades(trades, scratch):
    one = trades.limit(1)
    row = run_symbol_models(one.union(one), f"{scratch}/m1", f"{scratch}/s1").distinct().collect()
    assert [(r.features, r.anomaly_score, r.anomaly_prediction) for r in row] == [([0.0] * 5, 0.0, 1)]
    assert run_symbol_models(trades.limit(0), f"{scratch}/m0", f"{scratch}/s0").count() == 0
