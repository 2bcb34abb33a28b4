"""Keep ratings that were sent again out of the ratings table, as they stream in.

The table of kept rows is its own memory.  Each batch is compared with the rows kept
in the seven days before it; since the table is partitioned by month of arrival, older
months are never read and so forgotten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.plans.recommender import RATINGS_SCHEMA
from quire.streaming.ratings import MAX_FILES, feed, start
from quire.streaming.sinks import committed_rows, new_attempt, record_commit

EVENT = ["user_id", "movie_id", "rating", "ts"]
MEMORY_DAYS = 7
KEPT_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint, received_at timestamp, latest timestamp, month date"


def same_event(left: DataFrame, right: DataFrame):
    """Join condition: all four columns are equal, null and NaN each equal to itself."""
    condition = F.lit(True)
    for column in EVENT:
        condition &= left[column].eqNullSafe(right[column])
    return condition


def after_memory(rows: DataFrame, kept: DataFrame, days: int) -> DataFrame:
    """``rows`` that no row of ``kept`` (at most one per event) explains: those received over ``days`` after it."""
    known = kept.select(*EVENT, F.col("received_at").alias("kept_at"))
    over = rows["received_at"] > known["kept_at"] + F.make_dt_interval(F.lit(days))
    return rows.join(known, same_event(rows, known), "left").where(known["kept_at"].isNull() | over).select(*(rows[c] for c in rows.columns))


def write_first_sent(rows: DataFrame, kept: DataFrame, target: str, days: int = MEMORY_DAYS) -> None:
    """Write each event of ``rows`` once per ``days`` below ``target``, given the last ones ``kept`` before.

    Every pass keeps the earliest open row of each event, an aggregate that combines
    before the shuffle.  Only events that were sent again more than ``days`` later need another pass,
    so a batch that spans less time takes one, however often an event repeats.
    """
    spark, turn = rows.sparkSession, 0
    open_rows = after_memory(rows, kept, days)
    while True:
        firsts = open_rows.groupBy(*EVENT).agg(F.min("received_at").alias("received_at"), F.max("received_at").alias("latest"))
        path = f"{target}/turn={turn}"
        # A backlog of years gives one file a month, and a busy month several.
        firsts.withColumn("month", F.trunc("received_at", "month")).hint("rebalance", "month").write.partitionBy("month").parquet(path)
        written = spark.read.schema(KEPT_SCHEMA).parquet(path)
        again = written.where(F.col("latest") > F.col("received_at") + F.make_dt_interval(F.lit(days)))
        if again.isEmpty():
            return
        known = again.select(*EVENT, F.col("received_at").alias("kept_at"))
        later = same_event(rows, known) & (rows["received_at"] > known["kept_at"] + F.make_dt_interval(F.lit(days)))
        open_rows, turn = rows.join(known, later, "left_semi"), turn + 1


def start_distinct(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    trigger_once: bool = True,
    max_files_per_trigger: int = MAX_FILES,
    days: int = MEMORY_DAYS,
) -> StreamingQuery:
    """Append the feed to ``store`` without the rows whose event was kept at most ``days`` before.

    Rows are the same event if user, film, rating and ``ts`` are equal.  Files must land in
    order of arrival; then neither their number per batch nor a restart changes the result.
    A batch that is repeated after a failure compares itself with earlier batches only.
    """

    def keep(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        try:
            since = batch.agg(F.min("received_at")).first()[0]
            if since is None:
                return
            before = committed_rows(session, store, KEPT_SCHEMA, before=batch_id)
            edge = F.lit(since) - F.make_dt_interval(F.lit(days))
            recent = before.where((F.col("month") >= F.trunc(edge, "month")) & (F.col("received_at") >= edge))
            kept = recent.groupBy(*EVENT).agg(F.max("received_at").alias("received_at"))
            attempt = new_attempt(store, batch_id)
            write_first_sent(batch, kept, attempt, days)
            record_commit(session, store, batch_id, attempt)
        finally:
            batch.unpersist()

    writer = feed(spark, landing, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
    return start(writer.foreachBatch(keep), trigger_once)


def read_distinct(spark: SparkSession, store: str) -> DataFrame:
    """The kept rows of all batches so far, with the columns of the feed."""
    return committed_rows(spark, store, KEPT_SCHEMA).select(RATINGS_SCHEMA.fieldNames())
