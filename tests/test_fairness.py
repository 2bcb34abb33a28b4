"""Fair ratings solve the penalized least-squares problem they are defined by."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from quire.operators.fairness import fair_ratings
from quire.plans.recommender import RATINGS_SCHEMA


def exact_biases(rows: list[tuple]) -> tuple[float, dict]:
    keys = sorted({("user", row[0]) for row in rows} | {("item", row[1]) for row in rows})
    design = np.zeros((len(rows), len(keys)))
    for i, row in enumerate(rows):
        design[i, keys.index(("user", row[0]))] = design[i, keys.index(("item", row[1]))] = 1
    stars = np.array([row[2] for row in rows])
    biases = np.linalg.solve(design.T @ design + 10 * np.eye(len(keys)), design.T @ (stars - stars.mean()))
    return stars.mean(), dict(zip(keys, biases, strict=True))


def test_fair_ratings_equal_the_exact_solution(spark):
    # Made-up ratings: film 1 is rated by everyone, user 5 rates at random, some rows repeat or are invalid.
    chance, now = random.Random(5), dt.datetime(2020, 1, 1)
    rows = [(user, film, chance.randint(1, 10) / 2, 0, now) for user in range(30) for film in range(20) if film == 1 or chance.random() < 0.3]
    rows += rows[:40]
    odd = [(None, 1, 3.0, 0, now), (3, 99, float("nan"), 0, now), (98, 1, 7.0, 0, now)]
    found = fair_ratings(spark.createDataFrame(rows + odd, RATINGS_SCHEMA)).collect()
    mean, biases = exact_biases(rows)
    assert {(row.side, row.id) for row in found} == set(biases) and len(found) == len(biases)
    for row in found:
        assert row.fair_rating == pytest.approx(mean + biases[row.side, row.id], abs=1e-5)
    assert sum(row.n for row in found if row.side == "item") == len(rows)


def test_no_valid_ratings_give_no_rows(spark):
    assert fair_ratings(spark.createDataFrame([], RATINGS_SCHEMA)).isEmpty()
