"""ALS jobs: normal equations, cold starts, tuning quality and exact top-N."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from quire.operators import evaluation as E
from quire.plans import recommender as P


@pytest.fixture(scope="module")
def parts(spark, sf_mid):
    return {k: v.cache() for k, v in P.splits(spark, sf_mid).items()}


def test_csv_inputs_are_parsed_once(spark, tmp_path):
    (tmp_path / "movies.csv").write_text('movieId,title,genres\n1,"A, b",Drama\n')
    for name in ("ratings.csv", "myratings.csv"):
        (tmp_path / name).write_text("userId,movieId,rating,timestamp\n5,1,4.0,10\n5,x,4.0,10\n")
    tables = P.read_csv_inputs(spark, str(tmp_path))
    assert all(path.endswith(".parquet") for table in tables.values() for path in table.inputFiles())
    assert {r.dataset: (r.n, r.n_usable) for r in P.recommender_csv_load(spark, str(tmp_path)).collect()} == {
        "movies": (1, 1), "ratings": (2, 1), "personal_ratings": (2, 1)
    }


def test_hash_split_parts_are_disjoint(parts):
    total = sum(p.count() for p in parts.values())
    keys = parts["train"].select("user_id", "movie_id").intersect(parts["test"].select("user_id", "movie_id"))
    assert total > 0 and keys.count() == 0
    assert set(E.SPLIT_NAMES) == set(parts)


def test_recommender_run_quality_bar(spark, sf_small):
    out = P.recommender_run(spark, sf_small).collect()
    assert [(r.phase, r.position, r.rank) for r in out] == [
        (p, i + 1, k) for p in ("base", "personal") for i, k in enumerate((4, 8, 12))
    ]
    parts = P.splits(spark, sf_small)
    personal = P.personal_rows(spark, sf_small)
    trains = {
        "base": parts["train"].select(*P.FIT_COLUMNS),
        "personal": parts["train"].select(*P.FIT_COLUMNS).union(personal),
    }
    for phase, train in trains.items():
        rows = [r for r in out if r.phase == phase]
        chosen = [r for r in rows if r.chosen]
        assert len(chosen) == 1
        best = min(r.validation_rmse for r in rows)
        assert chosen[0].validation_rmse == best
        assert chosen[0].position == min(r.position for r in rows if r.validation_rmse == best)
        assert all(r.test_rmse is None for r in rows if not r.chosen)
        # The training mean, scored on the same test rows ALS could score.
        users = train.select("user_id").distinct()
        movies = train.select("movie_id").distinct()
        scored = parts["test"].join(users, "user_id", "left_semi").join(movies, "movie_id", "left_semi")
        mean = train.agg(F.avg("rating")).first()[0]
        base = scored.agg(F.sqrt(F.avg(F.pow(F.lit(mean) - F.col("rating"), 2)))).first()[0]
        assert chosen[0].n_scored_test == scored.count()
        assert chosen[0].test_rmse < base


def test_workflow_splits_the_ratings_once(spark, sf_small, monkeypatch):
    plans = []

    def search(spark, train, validation, test, blocks=None):
        plans.extend(part._jdf.queryExecution().executedPlan().toString() for part in (train, validation, test))
        return None, []

    monkeypatch.setattr(P, "_search_and_test", search)
    P.recommender_run(spark, sf_small)
    assert len(plans) == 6 and all("InMemoryTableScan" in plan for plan in plans)


def test_chosen_model_can_be_loaded(spark, sf_small, tmp_path):
    results = P.als_rank_search(spark, sf_small, model_dir=f"{tmp_path}/model", blocks=3).collect()
    assert ALSModel.load(f"{tmp_path}/model").rank == next(r.rank for r in results if r.chosen)


@pytest.fixture(scope="module")
def saved_model(spark, sf_small, tmp_path_factory):
    folder = f"{tmp_path_factory.mktemp('saved')}/model"
    P.als_rank_search(spark, sf_small, model_dir=folder)
    return folder


def test_new_users_solve_the_equation_of_the_fit(spark, sf_small, saved_model, tmp_path):
    out = P.new_user_factors(spark, sf_small, saved_model, f"{tmp_path}/new").collect()
    users = {r.id: np.array(r.features, dtype=float) for r in out if r.side == "user"}
    items = {r.id: np.array(r.features, dtype=float) for r in out if r.side == "item"}
    old = ALSModel.load(saved_model)
    assert {film: v.tolist() for film, v in items.items()} == {r.id: list(r.features) for r in old.itemFactors.collect()}
    rows = P.personal_rows(spark, sf_small).toPandas()
    rows = rows[rows.movie_id.isin(items)]
    assert set(users) == set(rows.user_id)
    errors, baseline = [], []
    mean = P.splits(spark, sf_small)["train"].agg(F.avg("rating")).first()[0]
    for user, given in rows.groupby("user_id"):
        V, r = np.stack([items[m] for m in given.movie_id]), given.rating.to_numpy()
        left = (V.T @ V + 0.1 * len(r) * np.eye(V.shape[1])) @ users[user]
        assert np.linalg.norm(left - V.T @ r) <= 1e-4 * np.linalg.norm(V.T @ r)
        errors.extend(V @ users[user] - r)
        baseline.extend(mean - r)
    assert np.square(errors).mean() < np.square(baseline).mean()


def test_every_user_gets_their_best_unrated_films(spark, sf_small):
    out = P.recommend_top_n_batch(spark, sf_small)
    rows = spark.read.parquet(f"{sf_small}/ratings.parquet").unionByName(spark.read.parquet(f"{sf_small}/personal_ratings.parquet"))
    used = P.valid(rows)
    assert out.join(rows, ["user_id", "movie_id"], "left_semi").isEmpty()
    films = used.select("movie_id").distinct().join(spark.read.parquet(f"{sf_small}/movies.parquet"), "movie_id", "left_semi")
    candidates = {r.user_id: 0 for r in used.select("user_id").distinct().collect()}
    n_films = films.count()
    rated = rows.join(films, "movie_id", "left_semi").groupBy("user_id").agg(F.count_distinct("movie_id").alias("n"))
    seen = {r.user_id: r.n for r in rated.collect()}
    expected = {user: min(10, n_films - seen.get(user, 0)) for user in candidates if n_films > seen.get(user, 0)}
    assert {r.user_id: r["count"] for r in out.groupBy("user_id").count().collect()} == expected
    assert out.where("pos = 1").agg(F.avg("score")).first()[0] > used.agg(F.avg("rating")).first()[0]
