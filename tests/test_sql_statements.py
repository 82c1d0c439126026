"""The jobs that have an SQL statement of their result agree with it in DuckDB."""

import math

import duckdb
import pytest

from chaffsieve.plans import basic_jobs, load_jobs, point_jobs
from chaffsieve.plans.oracle import ORACLE_SQL

JOBS = {
    "store_get": load_jobs.store_get,
    "scan_vectors": point_jobs.scan_vectors,
    "scan_labeled_points": point_jobs.scan_labeled_points,
    "count_examples": point_jobs.count_examples,
    "project_scaled": basic_jobs.project_scaled,
    "filter_threshold": basic_jobs.filter_threshold,
}
TABLES = ["id_requests", "message_store", "labeled_lines", "vector_lines", "chat_export",
          "lineitem"]


def _norm(rows):
    rows = [tuple(list(v) if isinstance(v, list) else v for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, folder, name):
    from conftest import data_dir

    path = f"{data_dir()}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    want = _norm(con.execute(ORACLE_SQL[name]).fetchall())
    got = _norm(JOBS[name](spark, path).collect())
    assert len(want) == len(got)
    assert all(all(_same(a, b) for a, b in zip(x, y)) for x, y in zip(want, got))
