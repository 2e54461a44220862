"""Loading staged Parquet files into the serving table."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickscope.plans.serving_job import infer_columns, run_warehouse_load, stage_listing
from tickscope.plans.serving_queries import run_serving_refresh
from tickscope.sources.staged_files import wider_number
from tickscope.sources.versions import current_version

COLUMNS = [("trade_key", "bigint"), ("symbol", "string"), ("anomaly_score", "double"), ("cluster", "int")]


def _rows(spark, start, n):
    # Made-up scored rows for the load tests.
    return spark.createDataFrame(
        [(i, "BTC-USD" if i % 2 else "ETH-USD", float(i) / 10, i % 5) for i in range(start, start + n)],
        "trade_key bigint, symbol string, anomaly_score double, cluster int",
    )


def test_infer_and_load_plain_stage(spark, scratch):
    stage = os.path.join(scratch, "stage")
    _rows(spark, 0, 40).repartition(3).write.parquet(stage)
    assert infer_columns(spark, stage) == COLUMNS
    report = run_warehouse_load(spark, stage, "t_plain", os.path.join(scratch, "t"))
    assert spark.table("t_plain").count() == 40
    assert report.agg(F.sum("rows_loaded")).first()[0] == 40
    run_warehouse_load(spark, stage, "t_plain", os.path.join(scratch, "t2"))
    assert spark.table("t_plain").count() == 40  # a refresh, never doubled


def test_load_matches_names_ignoring_case(spark, scratch):
    stage = os.path.join(scratch, "stage")
    _rows(spark, 0, 10).write.parquet(f"{stage}/plain")
    _rows(spark, 10, 10).select("trade_key", F.col("symbol").alias("Symbol"),
                                F.col("anomaly_score").alias("ANOMALY_SCORE"), "cluster").write.parquet(f"{stage}/upper")
    _rows(spark, 20, 10).drop("cluster").write.parquet(f"{stage}/missing")
    _rows(spark, 30, 10).withColumn("extra", F.lit("x")).write.parquet(f"{stage}/extra")
    run_warehouse_load(spark, stage, "t_names", os.path.join(scratch, "t"), COLUMNS)
    table = spark.table("t_names")
    assert table.columns == [c for c, _ in COLUMNS]
    got = {r.trade_key: r for r in table.collect()}
    assert set(got) == set(range(40))
    assert got[15].symbol == "BTC-USD" and got[15].anomaly_score == 1.5
    assert got[25].cluster is None and got[35].cluster == 0


def test_bad_files_are_skipped_and_reported(spark, scratch):
    stage = os.path.join(scratch, "stage")
    _rows(spark, 0, 30).repartition(2).write.parquet(f"{stage}/good")
    # A text file and a file whose score column holds text, made up for the test.
    spark.createDataFrame([("not parquet",)], "v string").write.text(f"{stage}/junk")
    _rows(spark, 30, 5).withColumn("anomaly_score", F.lit("n/a")).write.parquet(f"{stage}/wrong")
    _rows(spark, 0, 0).write.parquet(f"{stage}/no rows+")
    with open(f"{stage}/junk/nothing.parquet", "w"):
        pass
    report = run_warehouse_load(spark, stage, "t_bad", os.path.join(scratch, "t"), COLUMNS).collect()
    listed = {r.path for r in stage_listing(spark, stage).collect()}
    assert {r.path for r in report} == listed
    status = {r.path.split("/")[-2]: r.status for r in report}
    assert status == {"good": "loaded", "junk": "skipped", "wrong": "skipped", "no rows+": "loaded"}
    assert any(r.path.endswith("nothing.parquet") for r in report)
    assert sum(r.rows_loaded for r in report) == spark.table("t_bad").count() == 30


def test_a_file_damaged_in_the_middle_adds_no_rows(spark, scratch):
    stage = os.path.join(scratch, "stage")
    _rows(spark, 0, 10).write.parquet(f"{stage}/good")
    os.makedirs(f"{stage}/damaged")
    table = pa.table({"trade_key": np.arange(50_000), "anomaly_score": np.random.default_rng(1).random(50_000)})
    path = f"{stage}/damaged/part.parquet"
    pq.write_table(table, path, row_group_size=10_000)
    place = pq.read_metadata(path).row_group(3).column(1).data_page_offset
    with open(path, "r+b") as file:  # deliberate damage in the fourth of five row groups
        file.seek(place)
        file.write(b"\xff" * 2000)
    report = run_warehouse_load(spark, stage, "t_damaged", os.path.join(scratch, "t"), COLUMNS).collect()
    status = {r.path.split("/")[-2]: (r.status, r.rows_loaded) for r in report}
    assert status["damaged"] == ("skipped", 0) and {v for k, v in status.items() if k == "good"} <= {("loaded", 10), ("loaded", 5), ("loaded", 3), ("loaded", 2)}
    assert spark.table("t_damaged").count() == sum(r.rows_loaded for r in report) == 10


def test_files_of_other_shapes_widen_the_table_or_are_set_aside(spark, scratch):
    stage = os.path.join(scratch, "stage")
    _rows(spark, 0, 5).write.parquet(f"{stage}/plain")
    _rows(spark, 5, 5).withColumn("cluster", F.col("cluster") + F.lit(2**40)).write.parquet(f"{stage}/wide")
    _rows(spark, 10, 5).withColumnRenamed("symbol", "SYMBOL").withColumn("note", F.lit("x")).write.parquet(f"{stage}/more")
    # Made-up text where other files hold numbers.
    _rows(spark, 15, 5).withColumns({"anomaly_score": F.lit("n/a"), "unseen": F.lit(1)}).write.parquet(f"{stage}/text")
    for _ in range(2):
        report = run_warehouse_load(spark, stage, "t_mixed", os.path.join(scratch, "t")).collect()
    assert {r.reason for r in report if "/text/" in r.path} == {"type of column anomaly_score"}
    assert all(r.status == "loaded" for r in report if "/text/" not in r.path)
    table = spark.table("t_mixed")
    assert sorted((c.lower(), t) for c, t in table.dtypes) == [("anomaly_score", "double"), ("cluster", "bigint"), ("note", "string"), ("symbol", "string"), ("trade_key", "bigint")]
    rows = {r.trade_key: r for r in table.collect()}
    assert sorted(rows) == list(range(15)) and rows[7].cluster == 2 + 2**40 and rows[3].note is None and rows[12].note == "x"


@pytest.mark.parametrize(("a", "b", "wider"), [
    ("int", "bigint", "bigint"), ("float", "int", "double"), ("bigint", "double", None), ("decimal(5,2)", "int", "decimal(12,2)"),
    ("decimal(10,0)", "decimal(4,3)", "decimal(13,3)"), ("decimal(38,0)", "decimal(38,9)", None), ("smallint", "tinyint", "smallint")])
def test_wider_numbers_hold_all_values(a, b, wider):
    a, b = (StructType.fromDDL(f"x {t}")["x"].dataType for t in (a, b))
    found = wider_number(a, b), wider_number(b, a)
    assert [t and t.simpleString() for t in found] == [wider, wider]


def test_refresh_replaces_everything_on_the_second_run(spark, odd_dir, scratch):
    raw = spark.read.parquet(f"{odd_dir}/raw_zone_lines.parquet")
    raw.where("line_no % 2 = 0").write.parquet(f"{scratch}/fewer")
    counts = []
    for path in (f"{odd_dir}/raw_zone_lines.parquet", f"{scratch}/fewer"):
        run_serving_refresh(spark, path, f"{scratch}/clean", f"{scratch}/scored", "t_refreshed", f"{scratch}/table")
        table = spark.table("t_refreshed")
        assert dict(table.dtypes)["features"] == "array<double>"
        zones = [spark.read.parquet(current_version(spark, f"{scratch}/{zone}")).count() for zone in ("clean", "scored")]
        assert zones == [table.count()] * 2
        counts.append(table.count())
    assert 0 < counts[1] < counts[0]
