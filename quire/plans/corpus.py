"""Word jobs over a table of text-file lines (``corpus_lines``).

The table holds one row per LF-terminated record of each file: ``line_id,
path, line_no, value``.  :func:`quire.operators.words.record_lines` turns
records into the lines a line reader sees (CR ends a line too, a leading
byte-order mark on a file's first line is dropped), so every job here gives
the same answer as reading the files themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import words as W
from quire.operators.indexing import save_index, word_index
from quire.session import fresh_database
from quire.sources.parquet import read_table


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, path, piece, line`` for every line of the corpus."""
    records = read_table(spark, data_dir, "corpus_lines").select(
        "line_id", "path", "line_no", "value"
    )
    return W.record_lines(records)


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's token list: ``line_id, piece, tokens``."""
    return W.split_tokens(corpus_lines(spark, data_dir))


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence: ``line_id, piece, pos, token``."""
    return W.explode_tokens(corpus_lines(spark, data_dir))


def word_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, n`` over the whole corpus."""
    return W.word_count(corpus_lines(spark, data_dir))


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, word, n`` per file."""
    return W.word_count_by_file(corpus_lines(spark, data_dir))


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of neighbouring words per file, and over the corpus with path NULL."""
    return W.adjacent_words(corpus_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with gap-free ranks."""
    return W.top_words(word_count_table(spark, data_dir), k)


def word_count_case_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts with case and composed/decomposed spellings merged."""
    return W.case_folded_counts(word_count_table(spark, data_dir))


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that best set each file apart from the rest of the corpus."""
    return W.file_keywords(corpus_lines(spark, data_dir), read_table(spark, data_dir, "corpus_lines"))


def file_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, empty and blank lines, tokens, characters, longest line in tokens."""
    return W.file_line_stats(corpus_lines(spark, data_dir))


def corpus_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each word stands in each file, saved as a table that finds words and phrases without the texts."""
    records = read_table(spark, data_dir, "corpus_lines").select("line_id", "path", "line_no", "value")
    name = f"{fresh_database(spark, 'index')}.word_places"
    save_index(word_index(W.record_lines(records, keep=("line_id", "path", "line_no"))), name)
    return spark.table(name)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token total and a sketch estimate of the vocabulary size."""
    return W.approx_distinct_words(corpus_lines(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words holding at least 1/1000 of all tokens, with their counts."""
    return W.approx_top_words(corpus_lines(spark, data_dir), min_share=0.001)


# DuckDB: the same lines and tokens, as a reusable prefix of CTEs.
CORPUS_TOKENS_CTE = """
WITH rec AS (
  SELECT line_id, path,
         CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2)
              ELSE value END AS v
  FROM corpus_lines),
rec2 AS (
  SELECT line_id, path,
         string_split(CASE WHEN suffix(v, chr(13)) THEN substr(v, 1, length(v) - 1) ELSE v END,
                      chr(13)) AS parts
  FROM rec),
lines AS (
  SELECT line_id, path, unnest(range(1, len(parts) + 1)) AS piece, unnest(parts) AS line
  FROM rec2),
toks AS (
  SELECT line_id, path, piece, line,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
  FROM lines),
words AS (SELECT path, unnest(tokens) AS word FROM toks)
"""

SPLIT_TOKENS_SQL = CORPUS_TOKENS_CTE + """
SELECT line_id, CAST(piece AS INTEGER) AS piece, tokens FROM toks
"""

EXPLODE_TOKENS_SQL = CORPUS_TOKENS_CTE + """
SELECT line_id, CAST(piece AS INTEGER) AS piece, CAST(pos AS INTEGER) AS pos, token
FROM (SELECT line_id, piece, unnest(range(0, len(tokens))) AS pos, unnest(tokens) AS token
      FROM toks)
"""

WORD_COUNT_SQL = CORPUS_TOKENS_CTE + """
SELECT word, count(*) AS n FROM words GROUP BY word
"""

WORD_COUNT_BY_FILE_SQL = CORPUS_TOKENS_CTE + """
SELECT path, word, count(*) AS n FROM words GROUP BY path, word
"""

WORD_COOCCURRENCE_SQL = CORPUS_TOKENS_CTE + """
, pairs AS (
  SELECT path, unnest(tokens[:len(tokens) - 1]) AS first, unnest(tokens[2:]) AS second
  FROM toks WHERE len(tokens) > 1)
SELECT path, first, second, count(*) AS n FROM pairs GROUP BY path, first, second
UNION ALL
SELECT NULL, first, second, count(*) FROM pairs GROUP BY first, second
"""

TOP_WORDS_SQL = CORPUS_TOKENS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n FROM words GROUP BY word)
ORDER BY rank LIMIT 100
"""

WORD_COUNT_CASE_FOLDED_SQL = CORPUS_TOKENS_CTE + """
SELECT lower(nfc_normalize(word)) AS word, count(*) AS n FROM words GROUP BY 1
"""

FILE_KEYWORDS_SQL = CORPUS_TOKENS_CTE + r"""
, counts AS (
  SELECT path, trim(lower(nfc_normalize(word)), '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~') AS word, count(*) AS n FROM words GROUP BY 1, 2),
spread AS (SELECT word, count(*) AS n_files FROM counts WHERE word <> '' GROUP BY word),
scored AS (
  SELECT path, word, n, n_files, n * ln(((SELECT count(DISTINCT path) FROM corpus_lines) + 1.0::DOUBLE) / (n_files + 1)) AS score
  FROM counts JOIN spread USING (word))
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS INTEGER) AS pos, word, n, n_files, score
FROM scored QUALIFY pos <= 10
"""

FILE_LINE_STATS_SQL = CORPUS_TOKENS_CTE + """
SELECT path, count(*) AS n_lines,
       count(*) FILTER (WHERE line = '') AS n_empty,
       count(*) FILTER (WHERE line <> '' AND rtrim(line, ' ') = '') AS n_blank,
       CAST(sum(len(tokens)) AS BIGINT) AS n_tokens,
       CAST(sum(length(line)) AS BIGINT) AS n_chars,
       CAST(max(len(tokens)) AS BIGINT) AS max_tokens
FROM toks GROUP BY path
"""

# Old and new batches of the merge job: file names ending in doc_<six digits>.txt
# with an even number form the old batch.
OLD_BATCH_PATTERN = r"/doc_([0-9]{6})\.txt$"


def is_old_batch(path: str = "path"):
    num = F.regexp_extract(F.col(path), OLD_BATCH_PATTERN, 1)
    return (num != "") & (num.cast("int") % 2 == 0)


def word_count_merge(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Build a stored count table from the old files, then upsert the new ones.

    The new batch is merged twice to show that a repeated merge adds nothing.
    """
    from quire.plans.word_count import merge_files
    from quire.session import scratch_path

    store = store_dir or scratch_path(spark, "word-count-store")
    lines = corpus_lines(spark, data_dir)
    old = lines.where(is_old_batch())
    new = lines.where(~is_old_batch())
    merge_files(spark, store, old)
    merge_files(spark, store, new)
    return merge_files(spark, store, new)
