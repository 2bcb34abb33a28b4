"""Splits, cleaning, RMSE and candidate selection on small made-up rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quire.operators import evaluation as E


def test_drop_missing_then_rmse(spark):
    df = spark.createDataFrame(
        [(4.0, 3.0), (2.0, 4.0), (5.0, 5.0), (3.0, float("nan")), (1.0, None)],
        "rating double, prediction double",
    )
    kept = E.drop_missing(df)
    assert kept.count() == 3
    row = E.rmse(kept).first()
    assert row.n == 3 and abs(row.rmse - math.sqrt(5 / 3)) < 1e-12


def test_rmse_of_nothing_fails(spark):
    empty = spark.createDataFrame([], "rating double, prediction double")
    with pytest.raises(Exception, match="nothing was scored"):
        E.rmse(empty).collect()


@pytest.mark.parametrize(
    "scores,expected",
    [
        ([(1, 12, 0.8), (2, 4, 0.8), (3, 8, 0.9)], 12),
        ([(1, 4, float("nan")), (2, 8, 0.9)], 8),
        ([(1, 4, 0.5 + 1e-15), (2, 8, 0.5)], 4),
    ],
)
def test_best_candidate(spark, scores, expected):
    df = spark.createDataFrame(scores, "position int, rank int, rmse double")
    assert E.best_candidate(df).first()["rank"] == expected


def test_best_candidate_needs_a_finite_score(spark):
    df = spark.createDataFrame([(1, 4, float("nan")), (2, 8, float("inf"))], "position int, rank int, rmse double")
    with pytest.raises(ValueError, match="finite"):
        E.best_candidate(df)


def test_positional_union(spark):
    a = spark.sql("SELECT 1 AS a, 2 AS b")
    b = spark.sql("SELECT 1 AS b, 2 AS a")
    assert [tuple(r) for r in a.union(b).collect()] == [(1, 2), (1, 2)]


def test_hash_split_is_layout_free(spark):
    rows = [(u, m, 3.0) for u in range(60) for m in range(50)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    a = {(r.user_id, r.movie_id): r.split for r in E.hash_split(df.repartition(7)).collect()}
    b = {(r.user_id, r.movie_id): r.split for r in E.hash_split(df.coalesce(1)).collect()}
    assert a == b
    shares = {s: list(a.values()).count(s) / len(a) for s in E.SPLIT_NAMES}
    assert abs(shares["train"] - 0.6) < 0.03 and abs(shares["test"] - 0.2) < 0.03


def test_random_split_is_disjoint_complete_and_weighted(spark):
    df = spark.range(20000).withColumn("rating", F.lit(3.0))
    labelled = E.random_split(df).cache()
    assert labelled.count() == 20000
    assert labelled.select("id").distinct().count() == 20000
    shares = {r.split: r["count"] / 20000 for r in labelled.groupBy("split").count().collect()}
    assert abs(shares["train"] - 0.6) < 0.01 and abs(shares["validation"] - 0.2) < 0.01
    again = {r.id: r.split for r in E.random_split(df).collect()}
    assert again == {r.id: r.split for r in labelled.collect()}
