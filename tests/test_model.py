"""Model fit, save/load and scoring invariants."""

import math
import os

import numpy as np
import pytest

from tickscope.operators.features import CategoryIndex, category_index_table, collect_category_index
from tickscope.operators.scoring import assign_and_score
from tickscope.plans.cleaning_job import run_cleaning_job
from tickscope.plans.training_job import run_training_job


def test_label_order_by_frequency_then_label(spark):
    df = spark.createDataFrame([("b", "x"), ("a", "x"), ("c", "y"), ("c", "y")], "side string, symbol string")
    index = collect_category_index(category_index_table(df))
    assert index.labels["side"] == ("c", "a", "b")
    assert index.labels["symbol"] == ("x", "y") or index.labels["symbol"] == ("y", "x")


@pytest.fixture(scope="module")
def trained(spark, odd_dir, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("train"))
    clean, model, out = (os.path.join(base, d) for d in ("clean", "model", "scored"))
    run_cleaning_job(spark, os.path.join(odd_dir, "raw_zone_lines.parquet"), clean)
    fitted = run_training_job(spark, clean, model, out)
    return fitted, model, out


def test_rows_agree_with_saved_centres_and_threshold(spark, trained):
    fitted, _, out = trained
    rows = spark.read.parquet(out).collect()
    centres = np.array(fitted.centres)
    for r in rows:
        d = np.sqrt(((centres - np.array(r.features)) ** 2).sum(axis=1))
        assert r.cluster == int(np.argmin(d))
        assert abs(r.anomaly_score - d[r.cluster]) <= 1e-9 * max(1.0, d[r.cluster])
        assert r.anomaly_prediction == int(r.anomaly_score >= fitted.threshold)
    n = len(rows)
    assert sum(r.anomaly_prediction for r in rows) >= n - math.ceil(0.99 * n) + 1
    assert fitted.training_rows == n


def test_empty_training_input_fails_clearly(spark, tmp_path):
    empty = spark.createDataFrame([], "object_key string, line_no int, symbol string, price double, "
                                      "volume double, side string, timestamp string, ts timestamp")
    clean = str(tmp_path / "clean")
    empty.write.parquet(clean)
    with pytest.raises(ValueError, match="no training rows"):
        run_training_job(spark, clean, str(tmp_path / "model"), str(tmp_path / "out"))


def test_output_must_stay_outside_model_folder(spark, tmp_path):
    with pytest.raises(ValueError, match="outside the model folder"):
        run_training_job(spark, str(tmp_path / "c"), str(tmp_path / "m"), str(tmp_path / "m" / "scored"))
