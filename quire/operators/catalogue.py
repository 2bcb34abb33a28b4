"""Counting and filtering a catalogue by SQL ``LIKE`` patterns.

``LIKE`` here is Spark's: case-sensitive, no trimming, ``%`` matches any
run of characters including none and ``_`` exactly one.  A NULL value
never matches.  (Spark reserves the backslash as escape character, so a
pattern meant to match a literal backslash must double it.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matching(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose ``column`` matches ``pattern``; repeated rows kept."""
    return df.where(F.col(column).like(pattern))


def pattern_counts(df: DataFrame, column: str, patterns: dict[str, str]) -> DataFrame:
    """One row with a BIGINT count per labelled pattern, all from one scan.

    Rows are counted, not values: a row matching counts once per pattern it
    matches, whatever its other columns hold; no match gives 0.
    """
    return df.agg(
        *[
            F.count_if(F.coalesce(F.col(column).like(p), F.lit(False))).alias(label)
            for label, p in patterns.items()
        ]
    )


# A musical key as people type it: an optional tonic, spaces, and the mode's name.
KEY_PATTERN = r"\A *(?:([A-Ga-g])([#♯bB♭]?) +)?([A-Za-z]+|(?:[Mm][Aa][Jj]|[Mm][Ii][Nn])\.) *\z"
MODES = {"maj": "major", "maj.": "major", "min": "minor", "min.": "minor"}


def rows_per_musical_key(df: DataFrame, key: str = "key") -> DataFrame:
    """``tonic, mode, n, raw_keys``: rows per musical key, whatever its spelling.

    'Eb min.', 'E♭ minor' and 'EB MINOR' are all (Eb, minor).  'major' and
    'minor' may stand without a tonic; NULL and everything else that is no key
    share one row with tonic and mode NULL.  ``raw_keys`` lists the spellings,
    ascending.  Rows are counted per spelling first, so a frequent one costs one
    row per task.
    """
    spellings = rows_per_value(df.select(F.col(key).alias("raw")), "raw")
    letter, accidental, word = (F.regexp_extract("raw", KEY_PATTERN, group) for group in (1, 2, 3))
    sign = F.when(accidental == "", "").when(accidental.isin("#", "♯"), "#").otherwise("b")
    named = spellings.select("raw", "n", F.concat(F.upper(letter), sign).alias("tonic"), F.lower(word).alias("word"))
    mode = F.col("word")
    for short, full in MODES.items():
        mode = F.when(F.col("word") == short, full).otherwise(mode)
    named = named.withColumn("mode", mode)
    parsed = (F.col("mode") != "") & ((F.col("tonic") != "") | F.col("mode").isin("major", "minor"))
    return (
        named.groupBy(F.when(parsed & (F.col("tonic") != ""), F.col("tonic")).alias("tonic"), F.when(parsed, F.col("mode")).alias("mode"))
        .agg(F.sum("n").alias("n"), F.sort_array(F.collect_list("raw")).alias("raw_keys"))
    )


def rows_per_value(df: DataFrame, column: str) -> DataFrame:
    """``column, n``: rows per exact value, NULL as one group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def number_status(works: DataFrame, number: str = "k") -> DataFrame:
    """One row per distinct row of ``works``, with ``n_copies`` and ``status``.

    'no_number' if ``number`` is NULL, 'number_reused' if another distinct row has the same one,
    else 'clean'.  Copies collapse before the shuffle; rows without a number never meet in a join.
    """
    distinct = works.groupBy(*works.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    per_number = distinct.where(F.col(number).isNotNull()).groupBy(F.col(number).alias("_number")).agg(F.count(F.lit(1)).alias("_rows"))
    reused = per_number.where("_rows > 1").select("_number", F.lit(True).alias("_reused"))
    status = F.when(F.col(number).isNull(), "no_number").when(F.col("_reused"), "number_reused").otherwise("clean")
    joined = distinct.join(reused, F.col(number) == F.col("_number"), "left")
    return joined.select(*works.columns, "n_copies", status.alias("status"))


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` in either table: ``n_old`` and ``n_new`` distinct rows, and ``status``.

    The status is ``added``, ``removed``, ``same`` (both tables hold the same distinct rows) or
    ``changed``.  Null equals null; repeated rows count once.  Both aggregates combine before the shuffle,
    so a key of many rows is no burden.
    """
    sides = old.withColumn("__new", F.lit(False)).unionByName(new.withColumn("__new", F.lit(True)))
    rows = sides.groupBy(*old.columns).agg(F.bool_or(~F.col("__new")).alias("in_old"), F.bool_or("__new").alias("in_new"))
    counts = rows.groupBy(key).agg(
        F.count_if("in_old").alias("n_old"), F.count_if("in_new").alias("n_new"), F.bool_and(F.col("in_old") & F.col("in_new")).alias("same")
    )
    status = F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "removed").when(F.col("same"), "same").otherwise("changed")
    return counts.select(key, "n_old", "n_new", status.alias("status"))
