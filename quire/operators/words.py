"""Word counting over lines of text.

Lines arrive in one of two shapes:

* as text files read by :func:`quire.sources.text.read_lines`, where the
  line reader has already cut records at LF, CRLF and lone CR and dropped the
  byte-order mark at the start of each file, or
* as a table of LF-terminated records (``path, line_no, value``), which
  :func:`record_lines` cuts into the same lines.

Counting is a single hash aggregate on the token: Spark combines counts inside
each map task before the shuffle, so a very frequent word costs one row per
task, not one row per occurrence.
"""

from __future__ import annotations

import string
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.tokens import cr_pieces, drop_file_bom, tokens


def record_lines(
    records: DataFrame,
    value: str = "value",
    line_no: str = "line_no",
    keep: tuple[str, ...] = ("line_id", "path"),
) -> DataFrame:
    """One row per line of a table of LF-terminated records.

    Output: the ``keep`` columns, ``piece`` (1-based line within the record)
    and ``line``.  A byte-order mark opening line 1 of a file is dropped.
    """
    text = drop_file_bom(value, F.col(line_no) == 1)
    return records.select(
        *keep, F.posexplode(cr_pieces(text)).alias("piece0", "line")
    ).select(*keep, (F.col("piece0") + 1).cast("int").alias("piece"), "line")


def split_tokens(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "piece")) -> DataFrame:
    """Each line with its token list: ``keep`` columns and ``tokens``."""
    return lines.select(*keep, tokens("line").alias("tokens"))


def explode_tokens(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "piece")) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, ``pos`` (0-based) and ``token``."""
    return lines.select(
        *keep, F.posexplode(tokens("line")).alias("pos", "token")
    ).withColumn("pos", F.col("pos").cast("int"))


def words(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence, as column ``word`` (plus ``keep``)."""
    return lines.select(*keep, F.explode(tokens(line)).alias("word"))


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per distinct key combination as ``n``; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """``word, n``: occurrences of each token over all lines."""
    return count_by(words(lines, line), "word")


def word_count_by_file(lines: DataFrame, line: str = "line", path: str = "path") -> DataFrame:
    """``path, word, n``: occurrences of each token within each file."""
    return count_by(words(lines, line, keep=(path,)), path, "word")


def adjacent_words(lines: DataFrame, line: str = "line", path: str = "path") -> DataFrame:
    """``path, first, second, n``: neighbouring tokens of one line, per file and, with path NULL, overall.

    Pairs keep their order and may overlap; none spans two lines.  The overall
    counts add up those of the files, so the lines are read once.
    """
    found = tokens(line)
    others = F.greatest(F.size(found) - 1, F.lit(0))
    pairs = F.zip_with(
        F.slice(found, F.lit(1), others), F.slice(found, F.lit(2), others), lambda a, b: F.struct(a.alias("first"), b.alias("second"))
    )
    by_file = count_by(lines.select(F.col(path).alias("path"), F.inline(pairs)), "path", "first", "second")
    sets = [["path", "first", "second"], ["first", "second"]]
    return by_file.groupingSets(sets, "path", "first", "second").agg(F.sum("n").alias("n"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: ``rank, word, n``.

    Ties break on the word in binary UTF-8 order.  ``orderBy().limit()`` runs
    as a per-partition top-k followed by one merge of at most ``k`` rows per
    partition, so only ``k`` rows ever meet in one task.
    """
    order = [F.col("n").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "n"
    )


@F.pandas_udf(T.StringType())
def fold_case(words_: pd.Series) -> pd.Series:
    """Unicode NFC, then the locale-independent default lower-case mapping."""
    return words_.map(lambda w: None if w is None else unicodedata.normalize("NFC", w).lower())


def case_folded_counts(counts: DataFrame) -> DataFrame:
    """Re-key exact word counts by their case-folded NFC form and add them up.

    Folding runs after the exact count, so Python sees each distinct word
    once per partition instead of every token.
    """
    return counts.groupBy(fold_case(F.col("word")).alias("word")).agg(
        F.sum("n").cast("bigint").alias("n")
    )


def file_keywords(lines: DataFrame, files: DataFrame, line: str = "line", path: str = "path", k: int = 10) -> DataFrame:
    """The ``k`` words that best set each file apart: ``path, pos, word, n, n_files, score``.

    Words are tokens without case, composition and outer ASCII punctuation.  The score is
    ``n * ln((F + 1) / (n_files + 1))`` for a word found n times in the file and in n_files of all F
    files, the distinct paths of ``files``; ties go to the smaller word.  Words are counted per
    file before anything else, and each task keeps at most ``k`` words of a file for the ranking.
    """
    counts = word_count_by_file(lines, line, path)
    word = F.btrim(fold_case(F.col("word")), F.lit(string.punctuation))
    counts = counts.select(F.col(path).alias("path"), word.alias("word"), "n").where("word != ''")
    counts = counts.groupBy("path", "word").agg(F.sum("n").alias("n"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    n_files = files.agg(F.count_distinct(path)).first()[0]
    scored = counts.join(spread, "word").withColumn("score", F.col("n") * F.log(F.lit(n_files + 1.0) / (F.col("n_files") + 1)))
    order = Window.partitionBy("path").orderBy(F.col("score").desc(), F.col("word").asc())
    ranked = scored.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= k)
    return ranked.select("path", "pos", "word", "n", "n_files", "score")


def file_line_stats(lines: DataFrame, line: str = "line", path: str = "path") -> DataFrame:
    """Per file: lines, empty lines, blank lines, tokens, characters, most tokens on a line."""
    n_tok = F.size(tokens(line))
    ln = F.col(line)
    return lines.groupBy(path).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(ln == "").alias("n_empty"),
        F.count_if((ln != "") & (F.rtrim(ln) == "")).alias("n_blank"),
        F.sum(n_tok).cast("bigint").alias("n_tokens"),
        F.sum(F.char_length(ln)).cast("bigint").alias("n_chars"),
        F.max(n_tok).cast("bigint").alias("max_tokens"),
    )


def approx_distinct_words(lines: DataFrame, line: str = "line", lg_k: int = 14) -> DataFrame:
    """``n_tokens`` (exact) and ``distinct_words`` (HyperLogLog estimate).

    A 2^14-bucket sketch has a relative standard error near 0.8%; sketches
    merge across tasks, so the pass needs no shuffle of the tokens.
    """
    w = words(lines, line)
    return w.agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("double").alias("distinct_words"),
    )


def heavy_hitters(
    items: DataFrame, column: str, min_share: float, out: str
) -> DataFrame:
    """Items holding at least ``min_share`` of the non-null rows, with their counts.

    Pass one finds candidates with Spark's frequent-items sketch at half the
    support: it keeps at most ``2 / min_share`` counters per task, never misses
    an item above the support and may add false positives.  Pass two counts
    the candidates exactly while every other row falls into one NULL group,
    so the same aggregate also yields the total; its result has at most
    ``2 / min_share + 1`` rows.  Output: ``column`` and ``out`` (DOUBLE).
    """
    present = items.where(F.col(column).isNotNull()).select(column)
    support = min_share / 2.0
    cand = present.freqItems([column], support).select(
        F.explode(F.col(f"{column}_freqItems")).alias(column), F.lit(True).alias("_hit")
    )
    # The sketch holds at most 1 / support items: a proven bound for broadcast.
    flagged = present.join(F.broadcast(cand), column, "left")
    grouped = flagged.groupBy(F.when(F.col("_hit"), F.col(column)).alias(column)).agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return (
        grouped.withColumn("total", total)
        .where(F.col(column).isNotNull() & (F.col("n") >= F.col("total") * F.lit(min_share)))
        .select(column, F.col("n").cast("double").alias(out))
    )


def approx_top_words(lines: DataFrame, line: str = "line", min_share: float = 0.001) -> DataFrame:
    """Words holding at least ``min_share`` of all tokens: ``word, n_estimate``."""
    return heavy_hitters(words(lines, line), "word", min_share, "n_estimate")

