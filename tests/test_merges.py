"""Snapshot merges: reruns add nothing, a merge stopped before its commit is redone."""

from __future__ import annotations

from quire.operators.words import word_count
from quire.plans import snapshots
from quire.plans.ratings_reports import merge_latest
from quire.plans.word_count import merge_files


def _lines(spark, rows):
    return spark.createDataFrame(rows, "path string, line string")


def test_merge_files_is_idempotent_and_restartable(spark, tmp_path):
    store = str(tmp_path / "store")
    old = [("a.txt", "x y"), ("a.txt", "x")]
    new = [("b.txt", "y z"), ("c.txt", "")]
    merge_files(spark, store, _lines(spark, old))
    # A merge that wrote its part but stopped before the commit.
    spark.createDataFrame([("x", 100)], "word string, n bigint").write.parquet(f"{store}/parts/1-stopped/rows")
    spark.createDataFrame([("b.txt",)], "unit string").write.parquet(f"{store}/parts/1-stopped/units")
    merge_files(spark, store, _lines(spark, new))
    got = merge_files(spark, store, _lines(spark, old + new))
    want = word_count(_lines(spark, old + new))
    assert {(r.word, r.n) for r in got.collect()} == {(r.word, r.n) for r in want.collect()}
    assert len(snapshots.state(spark, store).parts) == 2


def test_merge_files_compacts_without_changing_counts(spark, tmp_path):
    store = str(tmp_path / "store")
    batches = [[("a.txt", "x y")], [("b.txt", "y")], [("c.txt", "z x")], [("d.txt", "")]]
    for rows in batches:
        got = merge_files(spark, store, _lines(spark, rows), max_deltas=1)
    want = word_count(_lines(spark, [r for b in batches for r in b]))
    assert {(r.word, r.n) for r in got.collect()} == {(r.word, r.n) for r in want.collect()}
    current = snapshots.state(spark, store)
    assert current.parts[0][1] == snapshots.BASE and len(current.parts) <= 2
    again = merge_files(spark, store, _lines(spark, batches[0]))
    assert {(r.word, r.n) for r in again.collect()} == {(r.word, r.n) for r in want.collect()}


def test_a_merge_of_many_files_commits_with_one_file(spark, tmp_path):
    store = tmp_path / "store"
    many = spark.createDataFrame([(f"{i}.txt", "x") for i in range(50)], "path string, line string").repartition(8)
    assert merge_files(spark, str(store), many).first().n == 50
    assert len(list((store / "log").glob("*.parquet"))) == 1


def test_merge_latest_keeps_newest_and_skips_repeated_batches(spark, tmp_path):
    store = str(tmp_path / "latest")
    a = spark.sql(
        "SELECT * FROM VALUES (1L, 10L, 3.0D, 100L, TIMESTAMP'2020-01-01 00:00:00'),"
        " (1L, 10L, 4.0D, 200L, TIMESTAMP'2020-01-02 00:00:00'),"
        " (1L, 10L, 4.0D, 200L, TIMESTAMP'2020-01-02 00:00:00'),"
        " (2L, 10L, 9.0D, 300L, TIMESTAMP'2020-01-03 00:00:00')"
        " AS t(user_id, movie_id, rating, ts, received_at)"
    )
    b = spark.sql(
        "SELECT * FROM VALUES (1L, 10L, 5.0D, 200L, TIMESTAMP'2020-01-05 00:00:00')"
        " AS t(user_id, movie_id, rating, ts, received_at)"
    )
    merge_latest(spark, store, a, "a")
    merge_latest(spark, store, b, "b")
    rows = merge_latest(spark, store, b, "b").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.user_id, r.movie_id, r.rating, r.ts, r.n_events) == (1, 10, 5.0, 200, 4)
