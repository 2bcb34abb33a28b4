"""Streaming jobs over a ratings feed that lands as Parquet files.

Each job reads the landing folder as a file stream with a declared schema,
keeps its progress in a checkpoint folder and may be stopped and started
again at any point: the checkpoint records which files each batch took,
and the sinks are idempotent per batch.  A store belongs to one checkpoint.
``trigger_once=True`` runs ``availableNow``: every file present is processed,
then the query stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.functions.validity import is_valid
from quire.operators.ratings import lateness_seconds
from quire.plans import snapshots
from quire.plans.recommender import RATINGS_SCHEMA

DAY_SECONDS = 86_400
MAX_FILES = 1000


def feed(spark: SparkSession, landing: str, max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """The landing folder as a stream of rating rows, at most ``max_files_per_trigger``
    new files per micro-batch (oldest first), so a backlog is taken in bounded steps."""
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)


def start(writer, trigger_once: bool) -> StreamingQuery:
    """Start a stream over what is there now, or over all that will come."""
    timing = {"availableNow": True} if trigger_once else {"processingTime": "10 seconds"}
    return writer.trigger(**timing).start()


def start_ingest(
    spark: SparkSession, landing: str, target: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Append every feed row, unchanged, to a Parquet table at ``target``.

    The file sink commits each batch in its own log, so a restarted query
    neither loses nor repeats rows; readers of ``target`` see only
    committed batches.
    """
    writer = (
        feed(spark, landing)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return start(writer, trigger_once)


def daily_counts(rows: DataFrame, allowed_lateness_days: int = 90) -> DataFrame:
    """Per film and UTC day: ``n`` and ``rating_sum`` of the valid rows with a ``ts``
    that arrived at most the allowance after it."""
    on_time = lateness_seconds() <= allowed_lateness_days * DAY_SECONDS
    day = F.date_from_unix_date(F.floor(F.col("ts") / DAY_SECONDS).try_cast("int"))
    return (
        rows.where(is_valid() & F.col("ts").isNotNull() & on_time)
        .groupBy("movie_id", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"))
    )


def _add_days(counts: DataFrame) -> DataFrame:
    return counts.groupBy("movie_id", "day").agg(F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum"))


def start_daily(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    trigger_once: bool = True,
    max_files_per_trigger: int = MAX_FILES,
) -> StreamingQuery:
    """Keep the daily counts of the feed in ``store``.

    Every batch adds its own counts, so neither the order of the files nor their
    number per batch matters, and no row is late but by its own arrival time.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        snapshots.merge_batch(batch.sparkSession, store, daily_counts(batch), str(batch_id), _add_days)

    writer = feed(spark, landing, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
    return start(writer.foreachBatch(add), trigger_once)


def read_daily(spark: SparkSession, store: str) -> DataFrame:
    """``movie_id, day, n, rating_sum, rating_mean`` of all batches so far."""
    counts = snapshots.read_live(spark, snapshots.state(spark, store))
    if counts is None:
        counts = spark.createDataFrame([], "movie_id bigint, day date, n bigint, rating_sum double")
    return _add_days(counts).withColumn("rating_mean", F.col("rating_sum") / F.col("n"))


def hourly_counts(rows: DataFrame, watermark: str = "1 hour") -> DataFrame:
    """Per film and hour of event time: ``n``; rows later than the watermark are dropped.

    The watermark trails the newest event time of the batches before, so which rows
    are late depends on the order in which files land.
    """
    agg = (
        rows.where(is_valid() & F.col("ts").isNotNull())
        .withColumn("event_time", F.timestamp_seconds("ts"))
        .withWatermark("event_time", watermark)
        .groupBy("movie_id", F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return agg.select("movie_id", F.col("window.start").alias("hour"), "n")


def _highest_counts(counts: DataFrame) -> DataFrame:
    # An hour's count only grows, so its newest version is the highest.
    return counts.groupBy("movie_id", "hour").agg(F.max("n").alias("n"))


def start_hourly(
    spark: SparkSession, landing: str, store: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Keep the watermarked hourly counts of the feed in ``store``."""

    def update(batch: DataFrame, batch_id: int) -> None:
        # A repeated batch is merged again, harmlessly: skipping it would leave its state unsaved.
        session = batch.sparkSession
        units = session.createDataFrame([(str(batch_id),)], "unit string")
        snapshots.merge(session, store, batch, units, _highest_counts, snapshots.state(session, store))

    writer = hourly_counts(feed(spark, landing)).writeStream.outputMode("update")
    return start(writer.option("checkpointLocation", checkpoint).foreachBatch(update), trigger_once)


def read_hourly(spark: SparkSession, store: str) -> DataFrame:
    """``movie_id, hour, n`` of all batches so far."""
    counts = snapshots.read_live(spark, snapshots.state(spark, store))
    if counts is None:
        counts = spark.createDataFrame([], "movie_id bigint, hour timestamp, n bigint")
    return _highest_counts(counts)
