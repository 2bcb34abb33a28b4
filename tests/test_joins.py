"""Joins with a measured side are broadcast by its size in bytes, and keep the same rows either way."""

from __future__ import annotations

import pytest

from quire.operators.joins import measured

LIMIT = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize("limit,broadcast", [("10MB", True), ("10B", False)])
def test_size_decides_the_join(spark, limit, broadcast):
    before = spark.conf.get(LIMIT)
    spark.conf.set(LIMIT, limit)
    try:
        facts = spark.range(1000).selectExpr("id % 10 AS k", "id")
        joined = facts.join(measured(spark.range(5).withColumnRenamed("id", "k")), "k", "left_semi")
        plan = joined._jdf.queryExecution().sparkPlan().toString()
        assert ("BroadcastHashJoin" in plan) == broadcast
        assert joined.count() == 500
    finally:
        spark.conf.set(LIMIT, before)
