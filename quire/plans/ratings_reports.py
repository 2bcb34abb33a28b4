"""Jobs that profile, check and merge the ratings feed and the film catalogue.

Each job takes the session and a data folder holding ``movies``,
``ratings`` and ``personal_ratings`` as Parquet tables and returns a
DataFrame.  The SQL constants state the same results for DuckDB over views
of those tables; the tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.validity import VALID_RATING_SQL
from quire.operators import fairness
from quire.operators import ratings as R
from quire.operators import similarity as S
from quire.operators.catalogue import rows_per_value
from quire.operators.words import heavy_hitters
from quire.plans import snapshots
from quire.session import scratch_path
from quire.sources.parquet import read_table

log = logging.getLogger(__name__)

RATING_COLS = list(R.RATING_COLUMNS)


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings").select(*RATING_COLS)


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies").select("movie_id", "title", "genres")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each dataset the recommender loads, every row counted."""
    names = ("movies", "ratings", "personal_ratings")
    return R.row_counts({n: read_table(spark, data_dir, n) for n in names})


TABLE_ROW_COUNTS_SQL = """
SELECT 'movies' AS dataset, count(*) AS n FROM movies
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'personal_ratings', count(*) FROM personal_ratings
"""


def ratings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the feed before modelling."""
    return R.summary(_ratings(spark, data_dir))


RATINGS_SUMMARY_SQL = f"""
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE {VALID_RATING_SQL}) AS n_valid,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id, rating, ts, received_at
                              FROM ratings)) AS n_distinct_rows,
       count(DISTINCT user_id) FILTER (WHERE {VALID_RATING_SQL}) AS n_users,
       count(DISTINCT movie_id) FILTER (WHERE {VALID_RATING_SQL}) AS n_movies,
       min(ts) FILTER (WHERE {VALID_RATING_SQL}) AS min_ts,
       max(ts) FILTER (WHERE {VALID_RATING_SQL}) AS max_ts,
       count(*) FILTER (WHERE ts IS NOT NULL AND (epoch_us(received_at) - ts * 1000000) / 1e6 > 3600) AS n_late
FROM ratings
"""


def rating_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and share of each half-star value per month of the feed."""
    return R.drift_by_month(_ratings(spark, data_dir))


RATING_DRIFT_BY_MONTH_SQL = f"""
WITH used AS (
  SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER)) AS DATE) AS month, rating
  FROM ratings WHERE {VALID_RATING_SQL} AND ts BETWEEN -62135596800 AND 253402300799),
months AS (SELECT month, count(*) AS n_month, avg(rating) AS mean_rating FROM used GROUP BY month),
stars AS (SELECT CAST(i AS DOUBLE) / 2 AS rating FROM range(1, 11) AS t(i)),
given AS (SELECT month, rating, count(*) AS n FROM used GROUP BY month, rating)
SELECT m.month, s.rating, coalesce(g.n, 0) AS n, coalesce(g.n, 0) / m.n_month AS share, m.n_month, m.mean_rating
FROM months m CROSS JOIN stars s LEFT JOIN given g ON g.month = m.month AND g.rating = s.rating
"""


def preview_movies(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` films with the smallest ids, numbered in id order."""
    return R.preview(_movies(spark, data_dir), n, "movie_id")


PREVIEW_MOVIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY movie_id) AS INTEGER) AS pos, movie_id, title, genres
FROM movies ORDER BY movie_id LIMIT 3
"""


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue film with its count of valid ratings, raters and mean."""
    return R.movie_rating_stats(_movies(spark, data_dir), _ratings(spark, data_dir))


MOVIE_RATING_STATS_SQL = f"""
WITH s AS (SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS n_users,
                  avg(rating) AS mean_rating
           FROM ratings WHERE {VALID_RATING_SQL} GROUP BY movie_id)
SELECT m.movie_id, m.title, coalesce(s.n, 0) AS n, coalesce(s.n_users, 0) AS n_users,
       s.mean_rating
FROM movies m LEFT JOIN s ON m.movie_id = s.movie_id
"""


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best-rated films with at least 50 valid ratings."""
    return R.top_rated(_movies(spark, data_dir), _ratings(spark, data_dir), 50, 20)


TOP_RATED_MOVIES_SQL = f"""
WITH s AS (SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating
           FROM ratings WHERE {VALID_RATING_SQL} GROUP BY movie_id),
     j AS (SELECT m.movie_id, m.title, s.n, s.mean_rating
           FROM movies m JOIN s ON m.movie_id = s.movie_id WHERE s.n >= 50)
SELECT CAST(row_number() OVER (ORDER BY round(mean_rating, 9) DESC, n DESC, movie_id)
            AS INTEGER) AS rank,
       movie_id, title, n, mean_rating
FROM j ORDER BY rank LIMIT 20
"""


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: valid ratings, distinct films, first and last time, mean rating."""
    return R.user_activity(_ratings(spark, data_dir))


USER_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS n_movies,
       min(ts) AS first_ts, max(ts) AS last_ts, avg(rating) AS mean_rating
FROM ratings WHERE {VALID_RATING_SQL} GROUP BY user_id
"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of valid rating values."""
    return R.rating_histogram(_ratings(spark, data_dir))


RATING_HISTOGRAM_SQL = f"""
SELECT rating, count(*) AS n, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM ratings WHERE {VALID_RATING_SQL} GROUP BY rating
"""


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: films listing it, their valid ratings and mean rating."""
    return R.genre_stats(_movies(spark, data_dir), _ratings(spark, data_dir))


GENRE_STATS_SQL = f"""
WITH v AS (SELECT movie_id, count(*) AS n, sum(rating) AS s
           FROM ratings WHERE {VALID_RATING_SQL} GROUP BY movie_id),
     g AS (SELECT DISTINCT movie_id, genre
           FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre
                 FROM movies WHERE genres IS NOT NULL))
SELECT genre, count(*) AS n_movies, CAST(coalesce(sum(v.n), 0) AS BIGINT) AS n_ratings,
       sum(v.s) / sum(v.n) AS mean_rating
FROM g LEFT JOIN v ON g.movie_id = v.movie_id GROUP BY genre
"""


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the feed per film id, NULL ids as one group, every row counted."""
    return rows_per_value(_ratings(spark, data_dir), "movie_id")


COUNT_BY_KEY_SQL = "SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id"


def movies_without_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue films that no ratings row names, valid or not."""
    return R.movies_without_ratings(_movies(spark, data_dir), _ratings(spark, data_dir))


MOVIES_WITHOUT_RATINGS_SQL = """
SELECT m.movie_id, m.title FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id)
"""


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows that name a film missing from the catalogue."""
    return R.orphan_ratings(_ratings(spark, data_dir), _movies(spark, data_dir))


ORPHAN_RATINGS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.ts, r.received_at FROM ratings r
WHERE r.movie_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late rows reach the feed, in buckets from 'early' to 'over_30d'."""
    return R.late_arrival_profile(_ratings(spark, data_dir))


LATE_ARRIVAL_PROFILE_SQL = """
WITH l AS (SELECT (epoch_us(received_at) - ts * 1000000) / 1e6 AS late_s FROM ratings WHERE ts IS NOT NULL),
     b AS (SELECT CASE WHEN late_s < 0 THEN 'early'
                       WHEN late_s < 60 THEN 'under_1m'
                       WHEN late_s < 3600 THEN '1m_1h'
                       WHEN late_s < 86400 THEN '1h_1d'
                       WHEN late_s < 604800 THEN '1d_7d'
                       WHEN late_s < 2592000 THEN '7d_30d'
                       ELSE 'over_30d' END AS bucket, late_s FROM l)
SELECT bucket, count(*) AS n, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share,
       max(late_s) AS max_late_s
FROM b GROUP BY bucket
"""


def ratings_validate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag every row with the first failed check and store clean and quarantined rows.

    One pass writes both outcomes as partitions of one Parquet dataset
    (``outcome=clean`` and ``outcome=quarantine``) below ``out_dir`` (a new
    scratch folder by default); the returned DataFrame reads them back.
    The number of rows per reason is logged.
    """
    out_dir = out_dir or scratch_path(spark, "ratings-validate")
    tagged = R.with_reason(_ratings(spark, data_dir)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    )
    tagged.write.mode("errorifexists").partitionBy("outcome").parquet(out_dir)
    stored = spark.read.parquet(out_dir)
    per_reason = stored.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()
    log.info("rating rows per reason: %s", {r["reason"]: r["n"] for r in per_reason})
    return stored.select(*RATING_COLS, "reason")


RATINGS_VALIDATE_SQL = """
SELECT user_id, movie_id, rating, ts, received_at,
       CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'null_id'
            WHEN user_id NOT BETWEEN -2147483648 AND 2147483647
              OR movie_id NOT BETWEEN -2147483648 AND 2147483647 THEN 'id_range'
            WHEN rating IS NULL OR isnan(rating) OR rating < 0.5 OR rating > 5.0 THEN 'bad_rating'
       END AS reason
FROM ratings
"""


def approx_distinct_users_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated film: exact rows and a sketch estimate of distinct raters."""
    return R.approx_distinct_users_per_movie(_ratings(spark, data_dir))


def approx_rating_median_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated film: exact rows and an approximate median rating."""
    return R.approx_median_per_movie(_ratings(spark, data_dir))


def approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films holding at least 1% of the rows that name a film, with their counts."""
    return heavy_hitters(_ratings(spark, data_dir), "movie_id", 0.01, "n_estimate")


def _upsert_input(df: DataFrame) -> DataFrame:
    return R.valid(df.select(*RATING_COLS)).where(F.col("ts").isNotNull())


def merge_latest(
    spark: SparkSession, store: str, batch: DataFrame, batch_id: str, max_deltas: int = snapshots.MAX_DELTAS
) -> DataFrame:
    """Merge one batch of rating events into the current-rating table at ``store``.

    Only valid rows with a ``ts`` take part.  Per ``(user_id, movie_id)`` the
    table keeps the row with the greatest ``ts``, then ``received_at``, then
    ``rating``, and ``n_events`` counts the events merged so far.  The merge
    writes only the batch's own collapsed rows; since keeping the newest
    row and adding up events give the same result in any grouping, the
    stored deltas combine on read, and a compaction after ``max_deltas``
    merges writes a new base.  A batch id that was merged before is
    skipped, so merging a batch again changes nothing.
    """
    delta = R.latest_per_pair(_upsert_input(batch))
    current = snapshots.merge_batch(spark, store, delta, batch_id, R.latest_per_pair, max_deltas)
    return R.latest_per_pair(snapshots.read_live(spark, current))


def ratings_upsert_latest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the feed, then the personal ratings, then the personal ratings again."""
    store = store or scratch_path(spark, "current-ratings")
    merge_latest(spark, store, _ratings(spark, data_dir), "ratings")
    personal = read_table(spark, data_dir, "personal_ratings")
    merge_latest(spark, store, personal, "personal_ratings")
    return merge_latest(spark, store, personal, "personal_ratings")


RATINGS_UPSERT_LATEST_SQL = f"""
WITH u AS (
  SELECT user_id, movie_id, rating, ts, received_at FROM ratings
  WHERE {VALID_RATING_SQL} AND ts IS NOT NULL
  UNION ALL
  SELECT user_id, movie_id, rating, ts, received_at FROM personal_ratings
  WHERE {VALID_RATING_SQL} AND ts IS NOT NULL)
SELECT user_id, movie_id, rating, ts, received_at, n_events
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                   ORDER BY ts DESC, received_at DESC, rating DESC) AS rn,
             count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
      FROM u)
WHERE rn = 1
"""


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each account's ratings lie from what others gave the same films."""
    return R.rater_agreement(_ratings(spark, data_dir))


RATER_AGREEMENT_SQL = f"""
WITH used AS (SELECT user_id, movie_id, rating FROM ratings WHERE {VALID_RATING_SQL}),
own AS (SELECT user_id, movie_id, count(*) AS n, sum(rating) AS s FROM used GROUP BY ALL),
film AS (SELECT movie_id, sum(n) AS n, sum(s) AS s FROM own GROUP BY movie_id)
SELECT user_id, count(*) AS n, sqrt(avg(pow(rating - (film.s - own.s) / (film.n - own.n), 2))) AS rms_diff
FROM used JOIN own USING (user_id, movie_id) JOIN film USING (movie_id)
WHERE film.n > own.n GROUP BY user_id
"""


def ratings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating with its film's mean as known just before it, for training without seeing the future."""
    return R.means_as_of(_ratings(spark, data_dir))


RATINGS_AS_OF_SQL = f"""
WITH used AS (
  SELECT *, row_number() OVER () AS id, greatest(ts, CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT)) AS known
  FROM ratings WHERE {VALID_RATING_SQL} AND ts IS NOT NULL)
SELECT r.user_id, r.movie_id, r.rating, r.ts, r.received_at, count(o.id) AS n_before, avg(o.rating) AS mean_before
FROM used r LEFT JOIN used o ON o.movie_id = r.movie_id AND o.known < r.ts
GROUP BY r.id, r.user_id, r.movie_id, r.rating, r.ts, r.received_at
"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each film the ten that its raters judge most alike."""
    return S.similar_by_raters(_movies(spark, data_dir), _ratings(spark, data_dir))


SIMILAR_MOVIES_SQL = f"""
WITH given AS (
  SELECT user_id, movie_id, avg(rating) AS stars FROM ratings SEMI JOIN movies USING (movie_id) WHERE {VALID_RATING_SQL} GROUP BY ALL),
dev AS (SELECT user_id, movie_id, stars - avg(stars) OVER (PARTITION BY user_id) AS d FROM given),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_users, sum(a.d * b.d) AS ab, sum(a.d * a.d) AS aa, sum(b.d * b.d) AS bb
  FROM dev a JOIN dev b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL HAVING count(*) >= 50),
alike AS (SELECT movie_id, similar_id, ab / sqrt(aa * bb) AS similarity, n_users FROM pairs WHERE aa > 1e-9 AND bb > 1e-9)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id) AS INTEGER) AS pos,
       similar_id, similarity, n_users
FROM alike QUALIFY pos <= 10
"""


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of films with equal or nearly equal titles: double entries, remakes, misspellings."""
    return S.similar_titles(_movies(spark, data_dir))


SIMILAR_TITLES_SQL = r"""
WITH texts AS (SELECT movie_id, regexp_replace(trim(lower(nfc_normalize(title)), ' '), ' *\([0-9]{4}\)$', '') AS t FROM movies WHERE title IS NOT NULL),
sets AS (SELECT DISTINCT movie_id, substr(t, unnest(range(1, greatest(length(t) - 2, 1) + 1)), 3) AS piece FROM texts WHERE t <> ''),
sizes AS (SELECT movie_id, count(*) AS n FROM sets GROUP BY movie_id),
shared AS (
  SELECT a.movie_id, b.movie_id AS other_id, count(*) AS n FROM sets a JOIN sets b ON a.piece = b.piece AND a.movie_id < b.movie_id GROUP BY ALL)
SELECT s.movie_id, other_id, s.n / (x.n + y.n - s.n) AS similarity
FROM shared s JOIN sizes x ON x.movie_id = s.movie_id JOIN sizes y ON y.movie_id = other_id
WHERE s.n * 5 >= (x.n + y.n - s.n) * 4
"""


def film_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of films that many users like together, for bundles and themed lists."""
    return S.liked_sets(_ratings(spark, data_dir))


def fair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films judged apart from the generosity of their raters, and raters apart from their films."""
    return fairness.fair_ratings(_ratings(spark, data_dir))
