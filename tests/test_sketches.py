"""Sketch-based estimates stay within their stated bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quire.operators import ratings as R
from quire.operators import words as W
from quire.plans import corpus, ratings_reports
from quire.sources.parquet import read_table


@pytest.fixture(scope="module")
def ratings(spark, sf_mid):
    return read_table(spark, sf_mid, "ratings")


def test_distinct_users_per_movie_within_5_percent(ratings):
    est = R.approx_distinct_users_per_movie(ratings)
    exact = R.valid(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_exact"), F.count_distinct("user_id").alias("d")
    )
    rows = est.join(exact, "movie_id", "full").collect()
    assert rows and all(r.n == r.n_exact for r in rows)
    assert all(abs(r.distinct_users - r.d) <= 0.05 * r.d for r in rows)


def test_median_rank_bound(spark, ratings):
    est = {r.movie_id: r.median_rating for r in R.approx_median_per_movie(ratings).collect()}
    per_movie = R.valid(ratings).groupBy("movie_id").agg(F.collect_list("rating").alias("v")).collect()
    for r in per_movie:
        n = len(r.v)
        m = est[r.movie_id]
        below = sum(1 for x in r.v if x < m)
        above = sum(1 for x in r.v if x > m)
        assert m in r.v
        assert below <= 0.51 * n + 1 and above <= 0.51 * n + 1


def test_top_movies_thresholds(spark, sf_mid, ratings):
    got = {r.movie_id: r.n_estimate for r in ratings_reports.approx_top_movies(spark, sf_mid).collect()}
    named = ratings.where(F.col("movie_id").isNotNull())
    total = named.count()
    exact = {r.movie_id: r["count"] for r in named.groupBy("movie_id").count().collect()}
    for mid, n in exact.items():
        if n >= total / 100:
            assert mid in got
        if n < total / 200:
            assert mid not in got
    assert all(abs(got[m] - exact[m]) <= 0.02 * exact[m] for m in got)


def test_word_sketches(spark, sf_mid):
    lines = corpus.corpus_lines(spark, sf_mid)
    counts = W.word_count(lines)
    exact = {r.word: r.n for r in counts.collect()}
    total = sum(exact.values())
    row = W.approx_distinct_words(lines).first()
    assert row.n_tokens == total
    assert abs(row.distinct_words - len(exact)) <= 0.05 * len(exact)
    top = {r.word: r.n_estimate for r in W.approx_top_words(lines).collect()}
    for w, n in exact.items():
        if n >= total / 1000:
            assert w in top
        if n < total / 2000:
            assert w not in top
    assert all(abs(top[w] - exact[w]) <= 0.02 * exact[w] for w in top)
