"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.helpers import rows_of
from wordweave.plans import cluster_jobs, embedding_jobs, index_jobs, landing_jobs
from wordweave.plans.sql import oracle_queries

JOB_MODULES = [landing_jobs, index_jobs, cluster_jobs, embedding_jobs]
TABLES = ["file_landings", "file_lines", "stop_words", "centroid_files", "embeddings", "documents"]


def _job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql(spark, data_dir, folder_name, name):
    folder = os.path.join(data_dir, folder_name)
    if not os.path.exists(folder):
        pytest.skip(f"{folder} missing")
    cols, expected = _duck(folder, oracle_queries()[name])
    got = _job(name)(spark, folder)
    assert got.columns == cols
    assert rows_of(got.collect()) == rows_of(expected)
