"""Agreement of raters, means as of a moment, and file keywords on small hand-computed cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from quire.operators import ratings as R
from quire.operators import words as W

RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint, received_at timestamp"


def at(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


def test_own_ratings_never_enter_the_mean_compared_with(spark):
    rows = [(1, 7, 5.0), (1, 7, 5.0), (2, 7, 3.0), (3, 7, 1.0), (1, 8, 4.0), (2, 9, 2.0), (3, 9, 2.0), (4, 10, 1.0), (5, 7, math.nan), (None, 7, 1.0)]
    got = R.rater_agreement(spark.createDataFrame([(*r, 0, None) for r in rows], RATINGS)).collect()
    want = {
        1: (2, 3.0),  # twice 5 against the mean 2; nobody else rated film 8
        2: (2, math.sqrt(((3 - 11 / 3) ** 2 + 0) / 2)),
        3: (2, math.sqrt(((1 - 13 / 3) ** 2 + 0) / 2)),
    }
    assert {r.user_id: (r.n, pytest.approx(r.rms_diff)) for r in got} == want


def test_a_rating_counts_from_its_arrival_on(spark):
    day = 86_400
    rows = [
        (1, 7, 5.0, 100, at(100.5)),
        (2, 7, 3.0, 100, at(101)),  # the same moment as the first: neither sees the other
        (3, 7, 1.0, 101, at(5 * day)),  # sees the first only; arrives days later
        (4, 7, 2.0, 3 * day, at(3 * day)),  # sees the first two
        (5, 7, 2.0, 5 * day, at(5 * day)),  # the late one arrives at this very second
        (6, 7, 2.0, 5 * day + 1, at(5 * day + 1)),
        (6, 7, 2.0, 5 * day + 1, at(5 * day + 1)),  # a repeat does not see itself
        (1, 8, 4.0, 10 * day, at(10 * day)),
        (1, 8, 4.0, None, at(0)),
        (9, 8, 4.0, 2**62, at(0)),
    ]
    got = R.means_as_of(spark.createDataFrame(rows, RATINGS)).collect()
    seen = sorted((r.user_id, r.movie_id, r.n_before, r.mean_before) for r in got)
    assert seen == [
        (1, 7, 0, None), (1, 8, 0, None), (2, 7, 0, None), (3, 7, 1, 5.0), (4, 7, 2, 4.0), (5, 7, 3, 10 / 3), (6, 7, 5, 2.6), (6, 7, 5, 2.6), (9, 8, 1, 4.0),
    ]


def test_keywords_of_files(spark):
    lines = [("a", "The cat, the CAT"), ("a", "owl elk"), ("b", "the dog"), ("b", "«the»"), ("c", "--- ..."), ("d", "")]
    lines = spark.createDataFrame(lines, "path string, line string")
    got = [(r.path, r.pos, r.word, r.n, r.n_files, round(r.score, 6)) for r in W.file_keywords(lines, lines, k=3).orderBy("path", "pos").collect()]
    once, shared = round(math.log(5 / 2), 6), round(math.log(5 / 3), 6)
    assert got == [
        ("a", 1, "cat", 2, 1, round(2 * math.log(5 / 2), 6)),
        ("a", 2, "the", 2, 2, round(2 * math.log(5 / 3), 6)),
        ("a", 3, "elk", 1, 1, once),
        ("b", 1, "dog", 1, 1, once),
        ("b", 2, "«the»", 1, 1, once),
        ("b", 3, "the", 1, 2, shared),
    ]


def test_histogram_shares(spark):
    rows = spark.createDataFrame([(1, 1, 4.0, 0, None), (2, 1, 4.0, 0, None), (3, 1, 2.5, 0, None)], RATINGS)
    assert {(r.rating, r.n, round(r.share, 6)) for r in R.rating_histogram(rows).collect()} == {(4.0, 2, 0.666667), (2.5, 1, 0.333333)}
    assert R.rating_histogram(rows.limit(0)).isEmpty()


def test_summary_counts_copies_wherever_they_are_dealt(spark, monkeypatch):
    monkeypatch.setattr(R, "ROWS_PER_TASK", 2)
    rows = [(1, 7, 5.0, 10, at(20))] * 3 + [(1, 8, 5.0, 10, at(9_000))] * 2 + [(2, 7, math.nan, 10, at(20))] * 2
    rows += [(None, 7, 4.0, None, at(20))] * 2 + [(2**40, 9, 1.0, 5, at(20)), (3, 7, 0.5, None, at(20))]
    want = {"n_rows": 11, "n_valid": 6, "n_distinct_rows": 6, "n_users": 2, "n_movies": 2, "min_ts": 10, "max_ts": 10, "n_late": 2}
    assert R.summary(spark.createDataFrame(rows, RATINGS)).first().asDict() == want
    none = R.summary(spark.createDataFrame([], RATINGS)).first().asDict()
    assert none == {**dict.fromkeys(want, 0), "min_ts": None, "max_ts": None}
