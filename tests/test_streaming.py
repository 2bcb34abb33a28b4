"""Streaming jobs stopped and restarted between arrivals equal their batch answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quire.operators.words import record_lines, word_count
from quire.plans.recommender import RATINGS_SCHEMA
from quire.streaming import ratings as S
from quire.streaming import words as SW


def _feed_rows(n_days=40):
    # Made-up rating events: one per film and hour, some late, some invalid.
    rows = []
    base = 1_600_000_000
    for i in range(n_days * 24):
        ts = base + i * 3600
        late = 0 if i % 7 else 100 * 86400 if i % 14 == 0 else 2 * 86400
        rating = 4.0 if i % 11 else float("nan")
        rows.append((i % 5 + 1, i % 3 + 1, rating, ts, dt.datetime.fromtimestamp(ts + late + 5, dt.timezone.utc)))
    rows.append((None, 1, 3.0, base, dt.datetime.fromtimestamp(base + 5, dt.timezone.utc)))
    return sorted(rows, key=lambda r: r[4])


def test_feed_jobs_survive_restarts(spark, tmp_path):
    rows = _feed_rows()
    full = spark.createDataFrame(rows, RATINGS_SCHEMA)
    landing, target = str(tmp_path / "landing"), str(tmp_path / "target")
    store = str(tmp_path / "daily")
    for i, cut in enumerate(range(0, len(rows), 200)):
        spark.createDataFrame(rows[cut : cut + 200], RATINGS_SCHEMA).write.mode("append").parquet(landing)
        S.start_ingest(spark, landing, target, str(tmp_path / "ck-ingest")).awaitTermination()
        S.start_daily(spark, landing, store, str(tmp_path / "ck-daily")).awaitTermination()
    def as_text(df):
        return sorted(str(tuple(r)) for r in df.collect())

    assert as_text(spark.read.parquet(target)) == as_text(full)

    batch = (
        full.where(
            F.col("user_id").isNotNull() & ~F.isnan("rating")
            & (F.unix_micros("received_at") - F.col("ts") * 1_000_000 <= 90 * 86400 * 1_000_000)
        )
        .groupBy("movie_id", F.to_date(F.timestamp_seconds("ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"))
    )
    got = {(r.movie_id, r.day): (r.n, r.rating_sum) for r in S.read_daily(spark, store).collect()}
    want = {(r.movie_id, r.day): (r.n, r.rating_sum) for r in batch.collect()}
    assert got == want


def test_streaming_word_count_equals_batch(spark, tmp_path):
    # Made-up text records, with a byte-order mark, CRLF and a lone CR.
    records = [
        (1, "a.txt", 1, "\ufeffThe cat  sat\r"),
        (2, "a.txt", 2, "the cat\rran "),
        (3, "b.txt", 1, ""),
        (4, "b.txt", 2, "   "),
        (5, "b.txt", 3, "\ufeffthe"),
    ]
    schema = "line_id bigint, path string, line_no bigint, value string"
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    for chunk in (records[:2], records[2:4], records[4:]):
        spark.createDataFrame(chunk, schema).write.mode("append").parquet(landing)
        SW.start_word_count(spark, landing, store, str(tmp_path / "ck")).awaitTermination()
    got = {r.word: r.n for r in SW.read_counts(spark, store).collect()}
    want = {r.word: r.n for r in word_count(record_lines(spark.createDataFrame(records, schema))).collect()}
    assert got == want
    assert got["the"] == 1 and got["The"] == 1 and got["\ufeffthe"] == 1 and got[""] == 2


def test_hourly_counts_drop_rows_behind_the_watermark(spark, tmp_path):
    # Made-up events: batch one moves event time to 12:30, so the watermark is
    # 11:30.  In batch two a row for 10:20 falls in a window that ended at 11:00
    # and is dropped; one for 11:00 still belongs to an open window and counts.
    day = dt.datetime(2021, 3, 4, tzinfo=dt.timezone.utc)

    def at(h, m):
        return day + dt.timedelta(hours=h, minutes=m)

    def row(h, m):
        ts = int(at(h, m).timestamp())
        return (1, 7, 4.0, ts, at(h, m) + dt.timedelta(seconds=5))

    landing, store = str(tmp_path / "landing"), str(tmp_path / "hourly")
    batches = [[row(10, 5), row(10, 50), row(12, 30)], [row(10, 20), row(11, 0), row(11, 45), row(12, 40)]]
    for rows in batches:
        spark.createDataFrame(rows, RATINGS_SCHEMA).write.mode("append").parquet(landing)
        S.start_hourly(spark, landing, store, str(tmp_path / "ck")).awaitTermination()
    got = {r.hour.replace(tzinfo=None): r.n for r in S.read_hourly(spark, store).collect()}
    base = day.replace(tzinfo=None)
    assert got == {
        base + dt.timedelta(hours=10): 2,
        base + dt.timedelta(hours=11): 2,
        base + dt.timedelta(hours=12): 2,
    }


def test_daily_counts_do_not_depend_on_files_per_batch(spark, tmp_path):
    # Made-up events: days in falling order, one file each, and one dated far in the future.
    base = 1_600_000_000
    days = [400, 120, 80, 3, 0]
    landing = str(tmp_path / "landing")
    for day in days:
        ts = base + day * 86400
        row = (1, 7, 4.0, ts, dt.datetime.fromtimestamp(min(ts, base + 200 * 86400) + 5, dt.timezone.utc))
        spark.createDataFrame([row], RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    for files in (1, 1000):
        store = str(tmp_path / f"daily-{files}")
        S.start_daily(spark, landing, store, str(tmp_path / f"ck-{files}"), max_files_per_trigger=files).awaitTermination()
        assert sorted(r.n for r in S.read_daily(spark, store).collect()) == [1] * len(days)


def test_a_repeated_batch_adds_nothing(spark, tmp_path):
    from quire.plans import snapshots
    from quire.plans.word_count import add_counts, current_counts

    store = str(tmp_path / "store")
    for batch in ("0", "1", "1", "2", "0", "3"):  # compacted on the way
        rows = spark.createDataFrame([("a", 1), (batch, 2)], "word string, n bigint")
        snapshots.merge_batch(spark, store, rows, batch, add_counts, max_deltas=1)
    got = {r.word: r.n for r in current_counts(spark, snapshots.state(spark, store)).collect()}
    assert got == {"a": 4, "0": 2, "1": 2, "2": 2, "3": 2}
