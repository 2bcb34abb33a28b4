"""How good films are apart from how generous their raters are.

Every user and every film gets a bias, chosen so that the overall mean plus both biases
comes closest to the ratings, with a penalty on large biases.  Users follow directly from the films,
which leaves one linear system over films; conjugate gradients solve it with two joins of the ratings a step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.ratings import valid
from quire.session import checkpoint_root

PENALTY = 10.0
MAX_ERROR = 1e-6


def _side(pairs: DataFrame, key: str, mean: float) -> DataFrame:
    """Per user or film: its rows ``n``, the sum of its ratings and how far that is from the overall mean."""
    sums = pairs.groupBy(key).agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"))
    return sums.withColumn("off", F.col("stars") - mean * F.col("n"))


def _spread(pairs: DataFrame, films: DataFrame, value: str) -> DataFrame:
    """``user_id, given``: the sum of a film column over each user's ratings."""
    return pairs.join(films.select("movie_id", value), "movie_id").groupBy("user_id").agg(F.sum(F.col("n") * F.col(value)).alias("given"))


def fair_ratings(ratings: DataFrame, penalty: float = PENALTY, max_error: float = MAX_ERROR) -> DataFrame:
    """``side, id, n, mean_rating, fair_rating`` of every user (``user``) and film (``item``) with valid ratings.

    ``fair_rating`` is the overall mean plus the bias.  No bias is further than ``max_error`` from the
    exact one: every equation's own weight exceeds its others by ``penalty``, so the largest error is
    at most the largest remainder over ``penalty``.  Ratings are added up per user and film first; a hot film
    then costs one row per user.  Without valid ratings there are no rows.
    """
    checkpoint_root(ratings.sparkSession)
    pairs = valid(ratings).groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars")).checkpoint()
    n, stars = pairs.agg(F.sum("n"), F.sum("stars")).first()
    mean = stars / n if n else 0.0
    users = _side(pairs, "user_id", mean).withColumn("weight", F.col("n") + penalty).checkpoint()
    films = _side(pairs, "movie_id", mean).withColumn("weight", F.col("n") + penalty).checkpoint()

    def returned(per_user: DataFrame, value: str) -> DataFrame:
        """``movie_id, back``: what a film gets back from its raters, each sharing out ``value`` by weight."""
        shares = per_user.join(users.select("user_id", "weight"), "user_id").select("user_id", (F.col(value) / F.col("weight")).alias("share"))
        return pairs.join(shares, "user_id").groupBy("movie_id").agg(F.sum(F.col("n") * F.col("share")).alias("back"))

    state = films.join(returned(users.select("user_id", "off"), "off"), "movie_id").select(
        "movie_id", "weight", F.lit(0.0).alias("bias"), (F.col("off") - F.col("back")).alias("rest")
    )
    state = state.withColumn("way", F.col("rest") / F.col("weight")).checkpoint()
    measure = F.sum(F.col("rest") * F.col("rest") / F.col("weight")), F.max(F.abs("rest"))
    size, worst = state.agg(*measure).first()
    while worst is not None and worst > max_error * penalty:
        push = returned(_spread(pairs, state, "way"), "given")
        state = state.join(push, "movie_id").withColumn("pull", F.col("weight") * F.col("way") - F.col("back")).drop("back").checkpoint()
        step = size / state.agg(F.sum(F.col("way") * F.col("pull"))).first()[0]
        state = state.withColumn("bias", F.col("bias") + step * F.col("way")).withColumn("rest", F.col("rest") - step * F.col("pull")).drop("pull")
        before, (size, worst) = size, state.agg(*measure).first()
        state = state.withColumn("way", F.col("rest") / F.col("weight") + size / before * F.col("way"))

    of_users = users.join(_spread(pairs, state, "bias"), "user_id").withColumn("bias", (F.col("off") - F.col("given")) / F.col("weight"))
    of_films = films.join(state.select("movie_id", "bias"), "movie_id")

    def judged(side: DataFrame, name: str, key: str) -> DataFrame:
        return side.select(
            F.lit(name).alias("side"), F.col(key).alias("id"), "n", (F.col("stars") / F.col("n")).alias("mean_rating"), (mean + F.col("bias")).alias("fair_rating")
        )

    return judged(of_users, "user", "user_id").unionByName(judged(of_films, "item", "movie_id"))
