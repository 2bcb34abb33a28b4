"""Pattern counts and managed tables on a small made-up catalogue."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quire.operators.catalogue import matching, number_status, pattern_counts, rows_per_musical_key, rows_per_value
from quire.session import fresh_database
from quire.sources.tables import drop_table, query_table, replace_table, save_table

WORKS = [
    (1, "D minor"),
    (2, "G major"),
    (3, "A Minor"),
    (4, None),
    (None, "C minor"),
    (6, "E major "),
    (7, "minor"),
    (2, "G major"),
]


@pytest.fixture()
def works(spark):
    return spark.createDataFrame(WORKS, "K int, Key string")


def test_pattern_counts_count_rows_not_values(works):
    row = pattern_counts(works, "Key", {"minor": "%minor", "major": "%major", "none": "%dorian"}).first()
    assert (row.minor, row.major, row.none) == (3, 2, 0)


def test_matching_keeps_repeats_and_null_numbers(works):
    assert sorted(r.K or 0 for r in matching(works, "Key", "%major").collect()) == [2, 2]
    assert matching(works, "Key", "%minor").count() == 3


def test_rows_per_value_groups_null(works):
    got = {r.Key: r.n for r in rows_per_value(works, "Key").collect()}
    assert got[None] == 1 and got["G major"] == 2 and sum(got.values()) == len(WORKS)


def test_save_replace_drop(spark, works):
    db = fresh_database(spark, "test")
    name = f"{db}.works"
    save_table(works, name)
    with pytest.raises(Exception, match="(?i)already exists"):
        save_table(works.limit(1), name)
    assert spark.table(name).count() == len(WORKS)
    replace_table(spark, works.where(F.col("K").isNotNull()), name)
    replace_table(spark, works.where(F.col("K").isNotNull()), name)
    assert spark.table(name).count() == len(WORKS) - 1
    got = query_table(spark, "SELECT count(*) AS n FROM IDENTIFIER(:t) WHERE Key LIKE :p", t=name, p="%minor")
    assert got.first().n == 2
    drop_table(spark, name)
    drop_table(spark, name)
    assert not spark.catalog.tableExists(name)


def test_replace_from_rows_of_the_same_table(spark, works):
    name = f"{fresh_database(spark, 'test')}.works"
    save_table(works, name)
    replace_table(spark, spark.table(name).where(F.col("K").isNotNull()), name)
    assert sorted(r.K for r in spark.table(name).collect()) == [1, 2, 2, 3, 4, 6, 7]
    assert [t.name for t in spark.catalog.listTables(name.split(".")[0])] == ["works"]


def test_musical_keys_in_all_spellings(spark):
    keys = ["Eb min.", "E♭ minor", " EB  MINOR ", "c# dorian", "major", "dorian", "D major / A major", "H major", "B minor.", None, "a maj"]
    rows = rows_per_musical_key(spark.createDataFrame([(k,) for k in keys], "key string")).collect()
    assert {(r.tonic, r.mode): (r.n, r.raw_keys) for r in rows} == {
        ("Eb", "minor"): (3, [" EB  MINOR ", "Eb min.", "E♭ minor"]),
        ("C#", "dorian"): (1, ["c# dorian"]),
        ("A", "major"): (1, ["a maj"]),
        (None, "major"): (1, ["major"]),
        (None, None): (5, ["B minor.", "D major / A major", "H major", "dorian"]),
    }


def test_reused_and_missing_numbers_are_set_aside(works):
    got = {(r.K, r.Key): (r.n_copies, r.status) for r in number_status(works, "K").collect()}
    assert got[(2, "G major")] == (2, "clean")
    assert got[(None, "C minor")] == (1, "no_number")
    assert sum(n for n, _ in got.values()) == len(WORKS)
    reused = works.union(works.where("K = 1").withColumn("Key", F.lit("d minor")))
    assert {r.status for r in number_status(reused, "K").where("K = 1").collect()} == {"number_reused"}
