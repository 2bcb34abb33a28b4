"""Splitting rating rows and measuring predictions.

Splits come in two kinds: :func:`random_split` mirrors ``randomSplit`` (a
seeded uniform draw per row, reproducible for the same data layout), while
:func:`hash_split` derives the split from the ids alone, so it is the same
on any cluster, partitioning or row order and every (user, film) pair
stays in one split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.joins import measured

SEED = 1222121193
SPLIT_NAMES = ("train", "validation", "test")
SPLIT_WEIGHTS = (0.6, 0.2, 0.2)


def hash_bucket(seed: int = SEED, user: str = "user_id", movie: str = "movie_id") -> Column:
    """0..99 from the first 8 hex digits of md5('<seed>:<user>:<movie>')."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(user), F.col(movie)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def hash_split(
    df: DataFrame, seed: int = SEED, weights: tuple[float, ...] = SPLIT_WEIGHTS
) -> DataFrame:
    """Add ``split`` from the seeded id hash; bucket ranges follow ``weights``."""
    b = F.col("_bucket")  # hashed once per row
    label = F.lit(SPLIT_NAMES[-1])
    edge = 0.0
    bounds = []
    for name, w in zip(SPLIT_NAMES, weights):
        edge += w * 100
        bounds.append((name, round(edge)))
    for name, upper in reversed(bounds[:-1]):
        label = F.when(b < upper, F.lit(name)).otherwise(label)
    return df.withColumn("_bucket", hash_bucket(seed)).withColumn("split", label).drop("_bucket")


def random_split(
    df: DataFrame, seed: int = SEED, weights: tuple[float, ...] = SPLIT_WEIGHTS
) -> DataFrame:
    """Add ``split`` from one seeded uniform draw per row, as ``randomSplit`` does.

    One pass over the data labels every row; the assignment repeats for the
    same data, partitioning and seed.
    """
    # The draw is made once per row in its own column: every reference to
    # rand() in an expression would draw again.
    u = F.col("_draw")
    total = float(sum(weights))
    label = F.lit(SPLIT_NAMES[len(weights) - 1])
    cum = 0.0
    edges = []
    for name, w in zip(SPLIT_NAMES, weights):
        cum += w / total
        edges.append((name, cum))
    for name, upper in reversed(edges[:-1]):
        label = F.when(u < upper, F.lit(name)).otherwise(label)
    return df.withColumn("_draw", F.rand(seed)).withColumn("split", label).drop("_draw")


def parts(labelled: DataFrame) -> dict[str, DataFrame]:
    """Split a labelled DataFrame into one DataFrame per split name."""
    return {
        name: labelled.where(F.col("split") == name).drop("split") for name in SPLIT_NAMES
    }


def drop_missing(df: DataFrame, cols: tuple[str, ...] = ("prediction",)) -> DataFrame:
    """Drop rows whose ``cols`` are NULL or NaN; other columns do not matter."""
    return df.na.drop(how="any", subset=list(cols))


def rmse(df: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row ``rmse, n`` over all rows of ``df``; fails when ``df`` is empty."""
    err = F.col(prediction).cast("double") - F.col(label)
    agg = df.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        F.when(F.col("n") == 0, F.raise_error(F.lit("RMSE of zero rows: nothing was scored")))
        .otherwise(F.col("rmse"))
        .cast("double")
        .alias("rmse"),
        "n",
    )


def candidate_rmse(df: DataFrame, predictions: list[float], label: str = "rating") -> DataFrame:
    """RMSE of each constant prediction in one pass: ``position, prediction, rmse``."""
    aggs = [
        F.sqrt(F.avg(F.pow(F.lit(float(p)) - F.col(label), 2))).alias(f"r{i}")
        for i, p in enumerate(predictions)
    ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(float(p)).alias("prediction"),
                F.col(f"r{i}").alias("rmse"),
            )
            for i, p in enumerate(predictions)
        ]
    )
    return wide.select(F.inline(rows))


def best_candidate(
    scores: DataFrame, rmse_col: str = "rmse", position: str = "position", rel_tol: float = 1e-12
) -> DataFrame:
    """The lowest-RMSE candidate of a small score table, as one row.

    NaN, NULL and infinite scores never win.  Scores within ``rel_tol`` of
    the best count as tied and the lowest position wins.  Fails with a
    clear message if no score is finite.
    """
    r = F.col(rmse_col)
    finite = scores.where(r.isNotNull() & ~F.isnan(r) & (r < F.lit(float("inf"))))
    everything = Window.partitionBy(F.lit(0))
    tied = finite.withColumn("_best", F.min(r).over(everything)).where(r <= F.col("_best") * (1 + rel_tol)).drop("_best")
    # One row, taken once: the scores may come from a scan of the whole feed.
    winner = tied.orderBy(position).take(1)
    if not winner:
        raise ValueError("no candidate has a finite RMSE; nothing can be chosen")
    return scores.sparkSession.createDataFrame(winner, scores.schema)


def unseen_ids(labelled: DataFrame) -> DataFrame:
    """Users and films that occur only outside the train split.

    One scan feeds both groupings (``groupingSets`` on user and on film), and
    each is a hash aggregate combined map-side, so a hot film costs one row
    per task.  Output: ``user_id, movie_id`` with exactly one of them set.
    Unseen ids are few even when the ids themselves are many.
    """
    is_train = (F.col("split") == "train").cast("int")
    return (
        labelled.groupingSets([["user_id"], ["movie_id"]], "user_id", "movie_id")
        .agg(F.max(is_train).alias("_trained"), F.grouping_id().alias("_by"))
        .where(F.col("_trained") == 0)
        .select(
            F.when(F.col("_by") == 1, F.col("user_id")).alias("user_id"),
            F.when(F.col("_by") == 2, F.col("movie_id")).alias("movie_id"),
        )
    )


def seen_flags(labelled: DataFrame) -> DataFrame:
    """Held-out rows with ``user_seen`` and ``movie_seen``: does each id occur in train?

    The rows are joined with the small sets of unseen ids, not with every
    training id.  Both sets are written once, so Spark broadcasts
    them if their size in bytes allows; otherwise the joins shuffle.
    """
    held = labelled.where(F.col("split") != "train")
    unseen = measured(unseen_ids(labelled))
    cold_users = unseen.where(F.col("user_id").isNotNull()).select(
        "user_id", F.lit(True).alias("_cold_user")
    )
    cold_movies = unseen.where(F.col("movie_id").isNotNull()).select(
        "movie_id", F.lit(True).alias("_cold_movie")
    )
    out = held.join(cold_users, "user_id", "left").join(cold_movies, "movie_id", "left")
    return (
        out.withColumn("user_seen", F.col("_cold_user").isNull())
        .withColumn("movie_seen", F.col("_cold_movie").isNull())
        .drop("_cold_user", "_cold_movie")
    )


def _held_out_splits(labelled: DataFrame) -> DataFrame:
    """``split``: every name but train, so that a split without rows is reported, too."""
    return labelled.sparkSession.createDataFrame([(name,) for name in SPLIT_NAMES if name != "train"], "split string")


def cold_start_counts(labelled: DataFrame) -> DataFrame:
    """Validation and test rows whose user, film, or either is absent from train."""
    flagged = seen_flags(labelled)
    counts = flagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.col("user_seen")).alias("n_cold_user"),
        F.count_if(~F.col("movie_seen")).alias("n_cold_movie"),
        F.count_if(~F.col("user_seen") | ~F.col("movie_seen")).alias("n_cold"),
    )
    return _held_out_splits(labelled).join(counts, "split", "left").fillna(0)


def training_mean_baseline(labelled: DataFrame) -> DataFrame:
    """RMSE of always predicting the training mean, on all and on scored rows."""
    m = labelled.where(F.col("split") == "train").agg(F.avg("rating")).first()[0]
    flagged = seen_flags(labelled)
    sq = F.pow(F.lit(m) - F.col("rating"), 2)
    scored = F.col("user_seen") & F.col("movie_seen")
    errors = flagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(sq)).alias("rmse"),
        F.count_if(scored).alias("n_scored"),
        F.sqrt(F.avg(F.when(scored, sq))).alias("rmse_scored"),
    )
    joined = _held_out_splits(labelled).join(errors, "split", "left").fillna(0, ["n", "n_scored"])
    return joined.select("split", F.lit(m).cast("double").alias("mean_rating"), "n", "rmse", "n_scored", "rmse_scored")
