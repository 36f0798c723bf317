"""Plan checks: every job stays on the JVM and results do not depend on partitioning."""

from __future__ import annotations

import collections
import inspect

import pytest

from vinledger import jobs

# Jobs that write files or fold state while they are built; their plans are
# covered through the jobs they are made of.
WRITERS = {"trade_ledger_run", "report_csv_roundtrip", "ledger_csv_roundtrip",
           "ledger_incremental_merge", "ledger_restart_resume", "quote_history_merge",
           "ledger_late_file", "ledger_reprice", "ledger_catalog_update"}
NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
               if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in WRITERS)
FORBIDDEN = ("EvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_python_or_pair_joins(spark, small_tables, name):
    df = getattr(jobs, name)(spark, small_tables)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]


@pytest.mark.parametrize("name", ["ledger_build", "running_position", "brand_ranking",
                                  "log_entries", "quote_returns"])
def test_results_do_not_depend_on_partitions(spark, small_tables, name):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            # Each result is collected while its setting is in force.
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = getattr(jobs, name)(spark, small_tables).collect()
            results.append(collections.Counter(tuple(r) for r in rows))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
