"""Resumed landing and consumer lag against their reference SQL in DuckDB."""

import os

import duckdb
import pytest

from tickscope.plans import stream_queries


def _duckdb(tables_dir, sql):
    con = duckdb.connect()
    for name in ("topic_records", "consumer_offsets"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_landing_from_commits_matches_sql(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    got = sorted(tuple(r) for r in stream_queries.landing_restart_from_offsets(spark, tables).collect())
    want = sorted(tuple(r) for r in _duckdb(tables, stream_queries.LANDING_FROM_COMMITS_SQL))
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_consumer_lag_matches_sql(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    got = sorted(tuple(r) for r in stream_queries.consumer_lag(spark, tables).collect())
    want = sorted(tuple(r) for r in _duckdb(tables, stream_queries.CONSUMER_LAG_SQL))
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_topic_landing_matches_sql(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    got = sorted(tuple(r) for r in stream_queries.topic_landing(spark, tables).collect())
    want = sorted(tuple(r) for r in _duckdb(tables, stream_queries.LANDED_LINES_SQL))
    assert got == want
