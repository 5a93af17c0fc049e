"""Batch query plans stay on built-in operators: no Python UDF, no cartesian product."""

from __future__ import annotations

import inspect

import pytest

from smogwatch.plans import batch

QUERIES = [name for name, fn in inspect.getmembers(batch, inspect.isfunction)
           if not name.startswith("_") and fn.__module__ == batch.__name__
           and name not in ("city_profile_clusters",)]


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_udf_or_cartesian_product(spark, tiny_dir, name):
    plan = getattr(batch, name)(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_readings_scan_reads_only_the_payload(spark, tiny_dir):
    plan = batch.sliding_averages(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:binary>" in plan
