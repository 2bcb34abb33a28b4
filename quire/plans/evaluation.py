"""Jobs that split the ratings and measure predictions without a model.

Every job reads the valid rows of ``ratings`` from a data folder.  The
hash split labels rows by a seeded MD5 of the ids, so its result can be
stated in SQL and checked; the random split is checked by its laws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.validity import VALID_RATING_SQL
from quire.operators import evaluation as E
from quire.operators.ratings import RATING_COLUMNS, valid
from quire.sources.parquet import read_table

# Constant predictions scored by the candidate-selection job, in order.
CANDIDATE_PREDICTIONS = [2.5, 3.0, 3.5, 4.0, 3.5, float("nan")]


def valid_ratings(spark: SparkSession, data_dir: str, table: str = "ratings") -> DataFrame:
    return valid(read_table(spark, data_dir, table).select(*RATING_COLUMNS))


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings labelled train/validation/test (60/20/20) by the id hash."""
    return E.hash_split(valid_ratings(spark, data_dir))


HASH_SPLIT_CTE = f"""
WITH s AS (
  SELECT user_id, movie_id, rating, ts, received_at,
         CASE WHEN b < 60 THEN 'train' WHEN b < 80 THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT *, CAST('0x' || substr(md5(concat_ws(':', '1222121193', user_id, movie_id)), 1, 8)
                       AS BIGINT) % 100 AS b
        FROM ratings WHERE {VALID_RATING_SQL}))
"""

HASH_SPLIT_SQL = HASH_SPLIT_CTE + "SELECT * FROM s"


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings labelled at random, weights 0.6/0.2/0.2, seed 1222121193."""
    return E.random_split(valid_ratings(spark, data_dir))


def cold_start_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows whose user or film never occurs in training."""
    return E.cold_start_counts(hash_split(spark, data_dir))


COLD_START_COUNTS_SQL = HASH_SPLIT_CTE + """,
tr AS (SELECT * FROM s WHERE split = 'train'),
h AS (SELECT split, user_id IN (SELECT user_id FROM tr) AS us,
             movie_id IN (SELECT movie_id FROM tr) AS ms
      FROM s WHERE split <> 'train')
SELECT split, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT us) AS n_cold_user,
       count(*) FILTER (WHERE NOT ms) AS n_cold_movie,
       count(*) FILTER (WHERE NOT us OR NOT ms) AS n_cold
FROM h GROUP BY split
"""


def training_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of predicting the training mean for every held-out row."""
    return E.training_mean_baseline(hash_split(spark, data_dir))


TRAINING_MEAN_BASELINE_SQL = HASH_SPLIT_CTE + """,
tr AS (SELECT * FROM s WHERE split = 'train'),
m AS (SELECT avg(rating) AS m FROM tr),
h AS (SELECT split, rating, user_id IN (SELECT user_id FROM tr)
                            AND movie_id IN (SELECT movie_id FROM tr) AS scored
      FROM s WHERE split <> 'train')
SELECT split, (SELECT m FROM m) AS mean_rating, count(*) AS n,
       sqrt(avg(((SELECT m FROM m) - rating) ^ 2)) AS rmse,
       count(*) FILTER (WHERE scored) AS n_scored,
       sqrt(avg(((SELECT m FROM m) - rating) ^ 2) FILTER (WHERE scored)) AS rmse_scored
FROM h GROUP BY split
"""


def stand_in_prediction():
    """A fixed, model-free prediction: NaN for user ids divisible by 17, NULL for
    those divisible by 19 (and for NULL ids), else 2 + movie_id mod 3."""
    user, movie = F.col("user_id"), F.col("movie_id")
    return (
        F.when(user.isNull() | movie.isNull(), F.lit(None).cast("double"))
        .when(user % 17 == 0, F.lit(float("nan")))
        .when(user % 19 == 0, F.lit(None).cast("double"))
        .otherwise((F.lit(2) + movie % 3).cast("double"))
    )


def drop_missing_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rating rows scored by the stand-in, without rows lacking a prediction."""
    rows = read_table(spark, data_dir, "ratings").select(
        "user_id", "movie_id", "rating", stand_in_prediction().alias("prediction")
    )
    return E.drop_missing(rows)


STAND_IN_SQL = """CASE WHEN user_id IS NULL OR movie_id IS NULL THEN NULL
            WHEN user_id % 17 = 0 THEN 'NaN'::DOUBLE
            WHEN user_id % 19 = 0 THEN NULL
            ELSE CAST(2 + movie_id % 3 AS DOUBLE) END"""

DROP_MISSING_PREDICTIONS_SQL = f"""
SELECT * FROM (SELECT user_id, movie_id, rating, {STAND_IN_SQL} AS prediction FROM ratings)
WHERE prediction IS NOT NULL AND NOT isnan(prediction)
"""


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the stand-in prediction over valid rows that have one."""
    rows = valid_ratings(spark, data_dir).select(
        "rating", stand_in_prediction().alias("prediction")
    )
    return E.rmse(E.drop_missing(rows))


RMSE_SQL = f"""
SELECT sqrt(avg((prediction - rating) ^ 2)) AS rmse, count(*) AS n
FROM (SELECT rating, {STAND_IN_SQL} AS prediction FROM ratings WHERE {VALID_RATING_SQL})
WHERE prediction IS NOT NULL AND NOT isnan(prediction)
"""


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best of six constant predictions by RMSE; ties go to the first listed."""
    scores = E.candidate_rmse(valid_ratings(spark, data_dir), CANDIDATE_PREDICTIONS)
    return E.best_candidate(scores)


BEST_CANDIDATE_SQL = f"""
WITH v AS (SELECT rating FROM ratings WHERE {VALID_RATING_SQL}),
c AS (SELECT * FROM (VALUES (1, 2.5), (2, 3.0), (3, 3.5), (4, 4.0), (5, 3.5), (6, 'NaN'::DOUBLE))
      AS t(position, prediction)),
s AS (SELECT c.position, c.prediction, sqrt(avg((c.prediction - v.rating) ^ 2)) AS rmse
      FROM c, v GROUP BY c.position, c.prediction)
SELECT CAST(position AS INTEGER) AS position, CAST(prediction AS DOUBLE) AS prediction, rmse
FROM s WHERE NOT isnan(rmse) ORDER BY round(rmse, 9), position LIMIT 1
"""


def union_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with the valid personal ratings appended by position."""
    cols = ["user_id", "movie_id", "rating", "ts"]
    train = E.parts(hash_split(spark, data_dir))["train"].select(*cols)
    personal = valid_ratings(spark, data_dir, "personal_ratings").select(*cols)
    return train.union(personal)


UNION_RATINGS_SQL = HASH_SPLIT_CTE + f"""
SELECT user_id, movie_id, rating, ts FROM s WHERE split = 'train'
UNION ALL
SELECT user_id, movie_id, rating, ts FROM personal_ratings WHERE {VALID_RATING_SQL}
"""
