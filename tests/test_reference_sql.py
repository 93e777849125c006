"""Every job with reference SQL returns exactly the rows DuckDB computes.

Checked on the medium folder and, where present, on the folder of odd rows
beside it (nulls, repeated rows and repeated keys).

The SQL states each result independently (all-pairs joins where the jobs
use a spatial grid, windows where they use aggregates), so agreement checks
the distributed plan, not just the arithmetic.
"""

from __future__ import annotations

import os

import pytest

from mdspark.plans import analysis, files
from mdspark.plans.reference_sql import reference_sql
from mdspark.streaming import jobs as streaming

from compare import assert_same_rows, duckdb_rows

SQL = reference_sql()


def _job(name: str):
    return getattr(analysis, name, None) or getattr(files, name, None) or getattr(streaming, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, medium, name):
    got = _job(name)(spark, medium).toPandas()
    want = duckdb_rows(medium, SQL[name])
    assert_same_rows(got, want, rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no folder of odd rows")
    got = _job(name)(spark, odd).toPandas()
    want = duckdb_rows(odd, SQL[name])
    assert_same_rows(got, want, rel=1e-9, abs_tol=1e-9)
