"""Stored intermediate tables and exact ranks, shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import scratch_path

# Rows of one key that a single window task numbers.
ROWS_PER_RANK_TASK = 500_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it back.

    Later steps then read columns of a Parquet table instead of computing the
    rows again, also after an executor is lost.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_rank(df: DataFrame, key: str, place: Column, ties: list[str], rows: int, into: str) -> DataFrame:
    """Number the rows of each ``key`` from 0, without gaps, in order of ``place``.

    ``place`` is an evenly spread signed 64-bit hash.  A key of any size is
    cut into ranges of it, so no task numbers much more than
    ``ROWS_PER_RANK_TASK`` rows; ``rows`` is the size of the largest key.
    ``ties`` order rows of equal ``place``; rows equal in those, too, are
    interchangeable.
    """
    bits = max(0, (rows // ROWS_PER_RANK_TASK).bit_length())
    # Two shifts, since a single one by 64 would leave the value as it is.
    placed = df.withColumn("__place", place).withColumn("__range", F.shiftright(F.shiftright("__place", 63 - bits), 1))
    before = Window.partitionBy(key).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(key, "__range").agg(F.count(F.lit(1)).alias("__n"))
    starts = starts.select(
        F.col(key).alias("__key"),
        F.col("__range").alias("__start_range"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"),
    )
    inside = Window.partitionBy(key, "__range").orderBy("__place", *ties)
    numbered = placed.withColumn("__row", F.row_number().over(inside) - 1)
    joined = numbered.join(starts, (F.col(key) == F.col("__key")) & (F.col("__range") == F.col("__start_range")))
    return joined.withColumn(into, F.col("__start") + F.col("__row")).drop(
        "__place", "__range", "__key", "__start_range", "__start", "__row"
    )
