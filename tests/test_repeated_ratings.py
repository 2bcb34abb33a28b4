"""Ratings sent again are kept out of the table, whatever the batches."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quire.plans.recommender import RATINGS_SCHEMA
from quire.streaming import repeats

START = dt.datetime(2021, 3, 4)


def made_up_feed() -> list[tuple]:
    # Made-up rating events: few different ones, sent again after minutes or weeks, some without values.
    chance = random.Random(3)
    rows = []
    for hour in range(0, 60 * 24, 7):
        rating = chance.choice([4.0, 2.5, None, float("nan")])
        row = (chance.choice([1, 2, None]), 7, rating, chance.choice([0, 1_600_000_000]), START + dt.timedelta(hours=hour))
        rows += [row] * chance.choice([1, 1, 2])
    week = dt.timedelta(days=7)
    edge = START + dt.timedelta(days=61)
    rows += [(9, 9, 3.0, 1, edge), (9, 9, 3.0, 1, edge + week), (9, 9, 3.0, 1, edge + week + dt.timedelta(microseconds=1))]
    return rows


def kept_one_by_one(rows: list[tuple]) -> list[str]:
    last, kept = {}, []
    for row in rows:
        event = str(row[:4])
        if event not in last or row[4] - last[event] > dt.timedelta(days=7):
            last[event] = row[4]
            kept.append(str(row))
    return sorted(kept)


@pytest.mark.parametrize("size", [40, 1000])
def test_kept_rows_equal_a_row_by_row_pass(spark, tmp_path, size):
    rows = made_up_feed()
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    for at in range(0, len(rows), size):
        spark.createDataFrame(rows[at : at + size], RATINGS_SCHEMA).write.mode("append").parquet(landing)
        repeats.start_distinct(spark, landing, store, str(tmp_path / "progress")).awaitTermination()
    assert sorted(str(tuple(row)) for row in repeats.read_distinct(spark, store).collect()) == kept_one_by_one(rows)
