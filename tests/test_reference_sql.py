"""Each job with reference SQL returns the same rows as DuckDB does for it."""

from __future__ import annotations

import pytest

import compare
from vinledger import jobs
from vinledger.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, table, name):
    tables_dir = f"{data_root}/{table}"
    result = getattr(jobs, name)(spark, tables_dir)
    problem = compare.diff(result, tables_dir, REFERENCE_SQL[name])
    assert problem is None, problem
