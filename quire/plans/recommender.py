"""Recommender jobs: fit, score, tune the rank, test, retrain with personal ratings.

All jobs use the valid rows of ``ratings`` split by the seeded id hash
(60/20/20) and fixed settings: 5 iterations, regularization 0.1,
seed 1222121193, ranks 4, 8 and 12.  Personal ratings are appended to the
training rows only; validation and test rows never change.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.validity import passes_checks, reject_reason
from quire.operators import evaluation as E
from quire.operators import recommender as M
from quire.operators.joins import measured
from quire.operators.ratings import preview, row_counts, valid
from quire.session import scratch_path
from quire.sources.csv import MOVIES_CSV_SCHEMA, RATINGS_CSV_SCHEMA, read_csv_typed

log = logging.getLogger(__name__)

# Declared schemas for the recommender's inputs.
MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)
RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
FIT_COLUMNS = ["user_id", "movie_id", "rating", "ts"]
UNSEEN_USER = -7


def _read(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def splits(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Valid ratings split by the id hash into train, validation and test."""
    ratings = valid(_read(spark, data_dir, "ratings", RATINGS_SCHEMA))
    return E.parts(E.hash_split(ratings))


def personal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid(_read(spark, data_dir, "personal_ratings", RATINGS_SCHEMA)).select(*FIT_COLUMNS)


def als_fit(spark: SparkSession, data_dir: str, rank: int = 8, blocks: int | None = None) -> DataFrame:
    """Factors of a rank-8 model fitted on the training split."""
    return M.factors(M.fit(splits(spark, data_dir)["train"], rank, blocks=blocks))


def als_score(spark: SparkSession, data_dir: str, rank: int = 8, blocks: int | None = None) -> DataFrame:
    """Predictions for validation rows, and for the same rows under an unseen user."""
    parts = splits(spark, data_dir)
    model = M.fit(parts["train"], rank, blocks=blocks)
    # Each validation row once as is and once under the unseen user, from one scan.
    both = F.explode(F.array(F.col("user_id"), F.lit(UNSEEN_USER).cast("bigint")))
    pairs = parts["validation"].select(both.alias("user_id"), "movie_id", "rating")
    return M.score(model, pairs).select("user_id", "movie_id", "rating", "prediction")


def als_rank_search(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, blocks: int | None = None
) -> DataFrame:
    """Validation RMSE of ranks 4, 8 and 12; the lowest is chosen.

    The chosen model is saved to ``model_dir``, by default a new folder below the
    session's checkpoint folder, whose name is logged.
    """
    parts = splits(spark, data_dir)
    best, results = M.search_rank(parts["train"], parts["validation"], blocks=blocks)
    model_dir = model_dir or scratch_path(spark, "rank-model")
    best.model.save(model_dir)
    log.info("model of rank %d saved to %s", best.rank, model_dir)
    return M.search_table(spark, best, results)


def als_holdout_rmse(spark: SparkSession, data_dir: str, blocks: int | None = None) -> DataFrame:
    """Test RMSE of the rank chosen on validation, cold-start rows counted apart."""
    parts = splits(spark, data_dir)
    best, _ = M.search_rank(parts["train"], parts["validation"], blocks=blocks)
    return M.assess(best.model, parts["test"])


def _search_and_test(
    spark: SparkSession, train: DataFrame, validation: DataFrame, test: DataFrame, blocks: int | None = None
) -> tuple[M.Candidate, list[tuple]]:
    best, results = M.search_rank(train, validation, blocks=blocks)
    t = M.assess(best.model, test).first()
    rows = [
        (
            c.position,
            c.rank,
            c.rmse,
            c.n_scored,
            c.position == best.position,
            t["rmse"] if c.position == best.position else None,
            t["n_scored"] if c.position == best.position else None,
        )
        for c in results
    ]
    return best, rows


PHASE_COLUMNS = (
    "position int, rank int, validation_rmse double, n_scored_validation bigint, "
    "chosen boolean, test_rmse double, n_scored_test bigint"
)


def _retrain_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    parts = splits(spark, data_dir)
    train = parts["train"].select(*FIT_COLUMNS).union(personal_rows(spark, data_dir))
    return train, parts


def als_retrain(spark: SparkSession, data_dir: str, blocks: int | None = None) -> DataFrame:
    """The rank search and test after appending personal ratings to training."""
    train, parts = _retrain_parts(spark, data_dir)
    _, rows = _search_and_test(spark, train, parts["validation"], parts["test"], blocks)
    return spark.createDataFrame(rows, PHASE_COLUMNS)


def recommend_top_n(spark: SparkSession, data_dir: str, n: int = 10, blocks: int | None = None) -> DataFrame:
    """Ten unrated catalogue films per personal user from the retrained winner."""
    train, parts = _retrain_parts(spark, data_dir)
    best, _ = M.search_rank(train, parts["validation"], blocks=blocks)
    personal = _read(spark, data_dir, "personal_ratings", RATINGS_SCHEMA)
    movies = _read(spark, data_dir, "movies", MOVIES_SCHEMA)
    return M.recommend(best.model, personal.select("user_id"), personal, movies, n)


def recommend_top_n_batch(spark: SparkSession, data_dir: str, n: int = 10, blocks: int | None = None) -> DataFrame:
    """Ten unrated catalogue films for every user of the feed and every personal user.

    The rank is the one chosen after retraining; the model is then fitted to all valid rows.
    Films that any row, valid or not, pairs with a user are left out.
    """
    train, parts = _retrain_parts(spark, data_dir)
    best, _ = M.search_rank(train, parts["validation"], blocks=blocks)
    tables = [_read(spark, data_dir, name, RATINGS_SCHEMA) for name in ("ratings", "personal_ratings")]
    rows = tables[0].unionByName(tables[1])
    used = valid(rows)
    model = M.fit(used, best.rank, blocks=blocks)
    return M.recommend(model, used.select("user_id"), rows, _read(spark, data_dir, "movies", MOVIES_SCHEMA), n)


def new_user_factors(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, target_dir: str | None = None
) -> DataFrame:
    """Add the personal users to a saved model and return their factors and those of all films.

    ``model_dir`` is a model that :func:`als_rank_search` saved; without one, that search runs
    first.  The model with the new users is saved to ``target_dir``, by default a new folder below the
    session's checkpoint folder, and scores them like any other user.
    """
    if model_dir is None:
        model_dir = scratch_path(spark, "rank-model")
        als_rank_search(spark, data_dir, model_dir)
    target_dir = target_dir or scratch_path(spark, "model-with-new-users")
    personal = personal_rows(spark, data_dir)
    model = M.add_users(spark, model_dir, personal, target_dir)
    log.info("model with new users saved to %s", target_dir)
    everyone = M.factors(model)
    return everyone.join(personal.select(F.col("user_id").alias("id"), F.lit("user").alias("side")).distinct(), ["side", "id"], "left_semi").unionByName(
        everyone.where("side = 'item'")
    )


def recommender_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommender workflow over the tables movies, ratings and personal_ratings."""
    return run_workflow(
        _read(spark, data_dir, "movies", MOVIES_SCHEMA),
        _read(spark, data_dir, "ratings", RATINGS_SCHEMA),
        _read(spark, data_dir, "personal_ratings", RATINGS_SCHEMA),
    )


def read_csv_inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The recommender's tables from ``movies.csv``, ``ratings.csv`` and ``myratings.csv`` in ``folder``.

    Files are parsed once, into Parquet below the session's checkpoint folder, since every later step reads the tables again.
    """
    films = read_csv_typed(spark, f"{folder}/movies.csv", MOVIES_CSV_SCHEMA, multi_line=True)
    tables = {"movies": films.toDF("movie_id", "title", "genres")}
    for name, file in (("ratings", "ratings.csv"), ("personal_ratings", "myratings.csv")):
        tables[name] = read_csv_typed(spark, f"{folder}/{file}", RATINGS_CSV_SCHEMA).toDF(*FIT_COLUMNS)
    return {name: measured(table) for name, table in tables.items()}


def recommender_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """``dataset, n, n_usable`` for a folder of CSV files, after logging a preview and the rejected rows."""
    tables = read_csv_inputs(spark, folder)
    report_inputs(**tables)
    usable = {name: F.col("movie_id").isNotNull() if name == "movies" else passes_checks() for name in tables}
    counts = [
        table.agg(F.count(F.lit(1)).alias("n"), F.count_if(usable[name]).alias("n_usable")).select(F.lit(name).alias("dataset"), "n", "n_usable")
        for name, table in tables.items()
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def report_inputs(movies: DataFrame, ratings: DataFrame, personal_ratings: DataFrame) -> None:
    """Log the first films and ratings, the row counts, and how many ratings cannot be used."""
    log.info("first films: %s", [tuple(r) for r in preview(movies, 3, "movie_id").collect()])
    log.info("some ratings: %s", [tuple(r) for r in ratings.limit(3).collect()])
    counts = row_counts({"movies": movies, "ratings": ratings, "personal_ratings": personal_ratings})
    log.info("rows loaded: %s", {r["dataset"]: r["n"] for r in counts.collect()})
    for name, rows in (("ratings", ratings), ("personal ratings", personal_ratings)):
        reasons = rows.groupBy(reject_reason().alias("reason")).count().where("reason is not null")
        log.info("%s rejected before fitting: %s", name, {r[0]: r[1] for r in reasons.collect()})


def run_workflow(movies: DataFrame, ratings: DataFrame, personal: DataFrame, blocks: int | None = None) -> DataFrame:
    """The whole recommender workflow, one row per phase and rank.

    Logs a preview and the row counts, drops and counts rows ALS cannot take,
    splits by the id hash, tunes the rank on validation and tests the winner
    (phase 'base'), then repeats with personal ratings appended to training
    ('personal').  ``blocks`` is passed to every fit.
    """
    spark = ratings.sparkSession
    report_inputs(movies, ratings, personal)
    # Both phases use all three parts, so rows are checked and hashed once.
    labelled = E.hash_split(valid(ratings)).select(*FIT_COLUMNS, "split").persist(StorageLevel.MEMORY_AND_DISK)
    parts = E.parts(labelled)
    try:
        _, base = _search_and_test(spark, parts["train"], parts["validation"], parts["test"], blocks)
        extra = valid(personal).select(*FIT_COLUMNS)
        train2 = parts["train"].union(extra)
        _, pers = _search_and_test(spark, train2, parts["validation"], parts["test"], blocks)
    finally:
        labelled.unpersist()
    rows = [("base", *r) for r in base] + [("personal", *r) for r in pers]
    return spark.createDataFrame(rows, "phase string, " + PHASE_COLUMNS)

