"""Features, scores, alerts and reports, value by value, against plain Python over the same rows."""

import math
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from rule_statements import  reject_reason, typed_record
from tickscope.config import DEFAULT_CENTRES
from tickscope.plans import raw_zone_queries, scoring_queries
from tickscope.sources.tables import read_table


def by_frequency(values):
    return [v for v, _ in sorted(Counter(values).items(), key=lambda item: (-item[1], item[0]))]


def vector(trade, sides, symbols):
    """Price, volume, hour, weekday from Sunday = 1, then one slot per side and symbol."""
    slots = [float(trade["side"] == s) for s in sides] + [float(trade["symbol"] == s) for s in symbols]
    return [trade["price"], trade["volume"], float(trade["ts"].hour), float(trade["ts"].isoweekday() % 7 + 1), *slots]


def nearest(features):
    distances = [math.sqrt(sum((x - c) ** 2 for x, c in zip(features, centre, strict=True))) for centre in DEFAULT_CENTRES]
    return distances.index(min(distances)), min(distances)


@pytest.fixture(scope="module")
def clean(spark, odd_dir):
    rows = {(r.object_key, r.line_no): typed_record(r.line) for r in read_table(spark, odd_dir, "raw_zone_lines").collect()}
    return {key: trade for key, trade in rows.items() if trade["ts"] and reject_reason(trade) is None}


@pytest.fixture(scope="module")
def labels(clean):
    return by_frequency(t["side"] for t in clean.values()), by_frequency(t["symbol"] for t in clean.values())


def test_feature_slots_are_in_their_order(spark, odd_dir, clean, labels):
    found = {(r.object_key, r.line_no): r.features for r in raw_zone_queries.feature_vectors(spark, odd_dir).collect()}
    assert found == {key: vector(trade, *labels) for key, trade in clean.items()}


def test_reports_add_up_the_scored_trades(spark, odd_dir, clean, labels):
    scores = {key: nearest(vector(trade, *labels)) for key, trade in clean.items()}
    ranked = sorted(score for _, score in scores.values())
    threshold = ranked[math.ceil(0.99 * len(ranked) - 1e-9) - 1]
    hours, slots = defaultdict(list), defaultdict(list)
    for key, trade in clean.items():
        hours[trade["ts"].hour,].append(scores[key][1])
        slots[trade["ts"].isoweekday() % 7 + 1, trade["ts"].hour].append(scores[key][1])

    def summary(groups):
        return {k: (len(v), sum(s >= threshold for s in v), pytest.approx(sum(s >= threshold for s in v) / len(v)), pytest.approx(max(v))) for k, v in groups.items()}

    measures = ("trades", "anomalies", "anomaly_rate", "max_score")
    for query, keys, groups in ((scoring_queries.anomalies_by_hour, ["hour_of_day"], hours), (scoring_queries.anomalies_by_weekday_hour, ["day_of_week", "hour_of_day"], slots)):
        found = query(spark, odd_dir).collect()
        assert {tuple(r[k] for k in keys): tuple(r[m] for m in measures) for r in found} == summary(groups)

    products = {r.product_id: (r.base_currency, r.quote_currency, r.display_name, r.status) for r in read_table(spark, odd_dir, "products").collect()}
    found = {(r.object_key, r.line_no): tuple(r)[2:] for r in scoring_queries.enrich_anomalies_with_products(spark, odd_dir).collect()}
    flagged = {key for key, (_, score) in scores.items() if score >= threshold}
    assert found.keys() == flagged and flagged
    assert all(row[0] == clean[key]["symbol"] and row[-4:] == products.get(row[0], (None,) * 4) for key, row in found.items())
