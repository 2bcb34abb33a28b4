"""A word index of text files: where each word stands, and where phrases do."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.tokens import tokens
from quire.operators.words import fold_case
from quire.sources.tables import save_table

BLOCK_WORDS = 100_000
LINES_PER_TASK = 100_000


def plain_words(line: Column) -> Column:
    """The words of a line without case, composition and outer ASCII punctuation; empty ones are left out."""
    bare = F.transform(tokens(fold_case(line)), lambda word: F.btrim(word, F.lit(string.punctuation)))
    return F.filter(bare, lambda word: word != "")


def word_index(lines: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word, path, block, positions`` of ``lines`` (line_id, path, line_no, piece, line).

    The words of a file are numbered from 1 in reading order, on across lines.  A block spans
    ``block_words`` numbers, so no list is longer.  Files are numbered in ranges of ``LINES_PER_TASK`` lines,
    whose sizes are added up first: one long file is shared by many tasks.
    """
    found = lines.select("line_id", "path", "line_no", "piece", plain_words(F.col("line")).alias("words")).where(F.size("words") > 0)
    ranged = found.withColumn("range", F.floor(F.col("line_no") / LINES_PER_TASK)).withColumn("size", F.size("words").cast("long"))
    ranges = ranged.groupBy("path", "range").agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(F.col("path").alias("of_path"), F.col("range").alias("of_range"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    above = Window.partitionBy("path", "range").orderBy("line_no", "line_id", "piece").rowsBetween(Window.unboundedPreceding, -1)
    same_range = F.col("path").eqNullSafe(F.col("of_path")) & (F.col("range") == F.col("of_range"))
    placed = ranged.withColumn("above", F.coalesce(F.sum("size").over(above), F.lit(0))).join(starts, same_range)
    single = placed.select("path", F.posexplode("words").alias("at", "word"), (F.col("start") + F.col("above") + 1).alias("first"))
    numbered = single.select("word", "path", (F.col("first") + F.col("at")).alias("position"))
    block = F.floor((F.col("position") - 1) / block_words)
    return numbered.groupBy("word", "path", block.alias("block")).agg(F.array_sort(F.collect_list("position")).alias("positions"))


def save_index(index: DataFrame, table: str) -> None:
    """Save an index as a managed table in order of its words, so a lookup by word skips nearly all of its row groups."""
    order = ["word", "path", "block"]
    save_table(index.repartitionByRange(*order).sortWithinPartitions(*order), table)


def phrase_places(index: DataFrame, phrase: str) -> DataFrame:
    """``path, position`` of every place where the words of ``phrase`` follow each other, also across lines.

    Only the index rows of these words are read.  A phrase without words is nowhere.
    """
    line = index.sparkSession.createDataFrame([(phrase,)], "line string")
    wanted = line.select(F.posexplode(plain_words(F.col("line"))).alias("at", "word"))
    words = [row.word for row in wanted.collect()]
    places = index.where(F.col("word").isin(words)).join(F.broadcast(wanted), "word").select("path", "at", F.explode("positions").alias("position"))
    starts = places.groupBy("path", (F.col("position") - F.col("at")).alias("position")).agg(F.count(F.lit(1)).alias("n"))
    return starts.where(F.col("n") == len(words)).select("path", "position")
