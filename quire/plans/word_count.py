"""Word count of a folder of text files, and a restartable merge of new files.

``word_count`` is the classic job: read every line of every file below a
folder, split lines into space-separated tokens, count each token and write
``(word,n)`` lines into a new folder.

``merge_files`` keeps a stored count table up to date as files arrive: a
snapshot store (:mod:`quire.plans.snapshots`) that lists every merged file.  A
merge counts only files absent from that list, so rerunning it, or restarting
one that stopped midway, adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.words import word_count as count_words
from quire.plans import snapshots as S
from quire.sources.text import read_lines, write_counts


def word_count(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Count the tokens of all text files below ``source``.

    With ``target``, also write the counts there as ``(word,n)`` lines; the
    job fails before writing anything if ``target`` already exists.
    Returns the ``word, n`` DataFrame.
    """
    counts = count_words(read_lines(spark, source).withColumnRenamed("value", "line"))
    if target is not None:
        write_counts(counts, target)
    return counts


def add_counts(counts: DataFrame) -> DataFrame:
    """One row per word from the counts of several batches."""
    return counts.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


def current_counts(spark: SparkSession, current: S.StoreState) -> DataFrame:
    """The committed ``word, n`` table of a store (empty before the first merge)."""
    live = S.read_live(spark, current)
    return spark.createDataFrame([], "word string, n bigint") if live is None else add_counts(live)


def merge_files(
    spark: SparkSession, store: str, lines: DataFrame, max_deltas: int = S.MAX_DELTAS
) -> DataFrame:
    """Add the counts of files in ``lines`` (columns ``path, line``) not yet merged.

    Only the new files are counted and written; the stored counts are their
    sum with earlier merges.  After ``max_deltas`` merges the counts are
    compacted into a new base.  Returns the committed table after the merge.
    """
    current = S.state(spark, store)
    if current.parts:
        done = S.merged_units(spark, current).withColumnRenamed("unit", "path")
        lines = lines.join(done, "path", "left_anti")
    units = lines.select(F.col("path").alias("unit")).distinct()
    if not units.isEmpty():
        current = S.merge(spark, store, count_words(lines), units, add_counts, current, max_deltas)
    return current_counts(spark, current)
