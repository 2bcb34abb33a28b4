"""Profiles and clean-up of a ratings feed and a film catalogue.

Ratings have the columns ``user_id, movie_id, rating, ts, received_at``;
the catalogue ``movie_id, title, genres``.  "Valid" always means
:func:`quire.functions.validity.is_valid`; repeated rows count each time.

Skew: a single film may hold a tenth of the feed and single accounts a
percent.  Every per-film or per-user statistic is a hash aggregate, which
combines rows inside each map task before the shuffle, so a hot key costs
one row per task.  Catalogue joins happen after aggregation, on one row per
film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.validity import is_valid, passes_checks, reject_reason
from quire.operators.joins import measured
from quire.session import checkpoint_root

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts", "received_at")

# Lateness buckets (upper bound in seconds, exclusive), in order.
LATENESS_BUCKETS = (
    ("early", 0),
    ("under_1m", 60),
    ("1m_1h", 3600),
    ("1h_1d", 86400),
    ("1d_7d", 604800),
    ("7d_30d", 2592000),
)
LATEST_BUCKET = "over_30d"
DAY_SECONDS = 86_400
ROWS_PER_TASK = 500_000
MAX_EXACT_SECONDS = 9 * 10**12

HALF_STARS = tuple(n / 2 for n in range(1, 11))
# First and last second of the years 1 to 9999.
CALENDAR_SECONDS = (-62_135_596_800, 253_402_300_799)


def with_reason(ratings: DataFrame) -> DataFrame:
    """All rows with ``reason``: NULL when valid, else the first failed check."""
    return ratings.select(*RATING_COLUMNS, reject_reason().alias("reason"))


def valid(ratings: DataFrame) -> DataFrame:
    """Rows ALS can take (both ids present and 32-bit, rating real and on scale)."""
    return ratings.where(passes_checks())


def lateness_seconds(received_at: str = "received_at", ts: str = "ts"):
    """Seconds, with fractions, between event time ``ts`` and arrival.

    The difference is taken in whole microseconds and divided once, so no
    precision is lost to the size of the epoch values.  A ``ts`` so far from now
    that its microseconds leave 64 bits is compared in seconds.
    """
    arrived, event = F.unix_micros(F.col(received_at)), F.col(ts)
    exact = (arrived - event * F.lit(1_000_000)) / F.lit(1e6)
    return F.when(event.between(-MAX_EXACT_SECONDS, MAX_EXACT_SECONDS), exact).otherwise(arrived / F.lit(1e6) - event)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``dataset, n``: one row per named DataFrame with its row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("dataset"), "n")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, n: int, order_by: str) -> DataFrame:
    """The ``n`` rows with the smallest ``order_by``, numbered by ``pos`` from 1."""
    top = df.orderBy(F.col(order_by).asc()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col(order_by).asc())).cast("int").alias("pos"),
        *df.columns,
    )


def summary(ratings: DataFrame) -> DataFrame:
    """One row: volume, validity, distinct rows, distinct users and films, span, late rows.

    Rows are dealt over tasks before copies are looked for, so a task holds about ``ROWS_PER_TASK``
    distinct rows, however many the feed has.
    """
    ok = is_valid()
    late = F.col("ts").isNotNull() & (lateness_seconds() > 3600)
    spread = ratings.select(*RATING_COLUMNS).repartition(ratings.count() // ROWS_PER_TASK + 1, "user_id", "movie_id", "ts", "received_at")
    distinct = spread.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    totals = distinct.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(ok, F.col("n"))), F.lit(0)).alias("n_valid"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.min(F.when(ok, F.col("ts"))).alias("min_ts"),
        F.max(F.when(ok, F.col("ts"))).alias("max_ts"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("n_late"),
    )
    users, films = (valid(ratings).select(key).distinct().agg(F.count(F.lit(1)).alias(name)) for key, name in (("user_id", "n_users"), ("movie_id", "n_movies")))
    return totals.crossJoin(users).crossJoin(films).select("n_rows", "n_valid", "n_distinct_rows", "n_users", "n_movies", "min_ts", "max_ts", "n_late")


def per_movie(ratings: DataFrame) -> DataFrame:
    """``movie_id, n, n_users, rating_sum`` over valid rows, one row per rated film."""
    return (
        valid(ratings)
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("user_id").alias("n_users"),
            F.sum("rating").alias("rating_sum"),
        )
    )


def movie_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every catalogue film with its valid ratings: ``n, n_users, mean_rating``."""
    stats = per_movie(ratings)
    return movies.select("movie_id", "title").join(stats, "movie_id", "left").select(
        "movie_id",
        "title",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
        (F.col("rating_sum") / F.col("n")).alias("mean_rating"),
    )


def top_rated(movies: DataFrame, ratings: DataFrame, min_n: int = 50, k: int = 20) -> DataFrame:
    """Best mean rating among films with at least ``min_n`` valid ratings.

    Means are compared rounded to 9 decimals, then more ratings first, then
    the smaller id.
    """
    stats = movie_rating_stats(movies, ratings).where(F.col("n") >= min_n)
    order = [F.round("mean_rating", 9).desc(), F.col("n").desc(), F.col("movie_id").asc()]
    top = stats.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "movie_id",
        "title",
        "n",
        "mean_rating",
    )


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user over valid rows: ``n, n_movies, first_ts, last_ts, mean_rating``."""
    return (
        valid(ratings)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def rater_agreement(ratings: DataFrame) -> DataFrame:
    """``user_id, n, rms_diff``: how far a user's valid ratings lie from what others gave the same films.

    A film's mean without the user comes from the film's sums minus the user's own, so a film
    that everyone rated costs one row per user in the join, and one row per task before it.
    Ratings of films that nobody else rated are not compared; users with no others have no row.
    """
    cells = valid(ratings).groupBy("user_id", "movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    own = cells.groupBy("user_id", "movie_id").agg(
        F.sum("n").alias("own_n"), F.sum(F.col("n") * F.col("rating")).alias("own_sum"), F.collect_list(F.struct("rating", "n")).alias("given")
    )
    films = own.groupBy("movie_id").agg(F.sum("own_n").alias("film_n"), F.sum("own_sum").alias("film_sum"))
    others = (F.col("film_sum") - F.col("own_sum")) / (F.col("film_n") - F.col("own_n"))
    compared = own.join(films, "movie_id").where("film_n > own_n").select("user_id", others.alias("others"), F.inline("given"))
    square = F.pow(F.col("rating") - F.col("others"), 2)
    return compared.groupBy("user_id").agg(F.sum("n").alias("n"), F.sqrt(F.sum(F.col("n") * square) / F.sum("n")).alias("rms_diff"))


def means_as_of(ratings: DataFrame) -> DataFrame:
    """Valid ratings with a ``ts``, each with ``n_before`` and ``mean_before``: its film as known just before.

    A rating is known from its ``ts`` or its arrival on, whichever is later, and counts for
    ratings with a greater ``ts``.  Both moments of every rating are put in order within a film and
    day; what earlier days add comes from one total per film and day, so no task holds a whole film.
    """
    used = valid(ratings).where(F.col("ts").isNotNull()).select(*RATING_COLUMNS)
    # In whole seconds: a rating that arrives within a second is not known at its start.
    known = F.greatest("ts", F.floor(F.unix_micros("received_at") / 1_000_000))
    moments = F.array(F.struct(F.col("ts").alias("at"), F.lit(0).alias("known")), F.struct(known.alias("at"), F.lit(1).alias("known")))
    events = used.select(*RATING_COLUMNS, F.inline(moments)).withColumn("day", F.floor(F.col("at") / DAY_SECONDS))
    counted = [F.sum("known").alias("n"), F.sum(F.col("known") * F.col("rating")).alias("total")]
    earlier = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("movie_id", "day").agg(*counted)
    days = days.select("movie_id", "day", F.sum("n").over(earlier).alias("days_n"), F.sum("total").over(earlier).alias("days_total"))
    # At equal times the rating that asks comes before those that become known.
    today = Window.partitionBy("movie_id", "day").orderBy("at", "known")
    asked = events.select("*", *[c.over(today).alias(name) for c, name in zip((F.sum("known"), F.sum(F.col("known") * F.col("rating"))), ("n", "total"))])
    joined = asked.where("known = 0").join(days, ["movie_id", "day"])
    n = F.coalesce("days_n", F.lit(0)) + F.col("n")
    total = F.coalesce("days_total", F.lit(0.0)) + F.col("total")
    return joined.select(*RATING_COLUMNS, n.alias("n_before"), F.when(n > 0, total / n).alias("mean_before"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """``rating, n, share`` over valid rows.

    Off-grid values are rows of their own, so the number of distinct values
    is not bounded by construction; the total is therefore taken as one
    number rather than by a window that would gather every value in one task.
    """
    checkpoint_root(ratings.sparkSession)
    counts = valid(ratings).groupBy("rating").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.select("rating", "n", (F.col("n") / F.lit(float(total))).alias("share"))


def drift_by_month(ratings: DataFrame) -> DataFrame:
    """Ten rows per UTC month of ``ts``, one per half-star value, to spot changes of scale.

    Returns month (its first day), rating, n, share (of the month's valid
    rows), n_month and mean_rating.  Values off the grid count only in the last
    two; rows whose ``ts`` is NULL or outside the years 1 to 9999 are left out.
    """
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int"))
    dated = valid(ratings).where(F.col("ts").between(*CALENDAR_SECONDS)).select(F.trunc(day, "month").alias("month"), "rating")
    months = dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_month"),
        F.avg("rating").alias("mean_rating"),
        F.array(*[F.count_if(F.col("rating") == stars) for stars in HALF_STARS]).alias("given"),
    )
    values = [F.struct(F.lit(stars).alias("rating"), F.col("given")[i].alias("n")) for i, stars in enumerate(HALF_STARS)]
    rows = months.select("month", F.inline(F.array(*values)), "n_month", "mean_rating")
    return rows.select("month", "rating", "n", (F.col("n") / F.col("n_month")).alias("share"), "n_month", "mean_rating")


def movie_genres(movies: DataFrame) -> DataFrame:
    """``movie_id, genre``: each genre a film lists, once per film; NULL lists none."""
    return movies.select(
        "movie_id", F.explode(F.array_distinct(F.split("genres", r"\|", -1))).alias("genre")
    )


def genre_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: films listing it, valid ratings of those films and their mean."""
    stats = per_movie(ratings).select("movie_id", "n", "rating_sum")
    joined = movie_genres(movies).join(stats, "movie_id", "left")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings"),
        (F.sum("rating_sum") / F.sum("n")).alias("mean_rating"),
    )


def movies_without_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue films no ratings row names.  Rated ids are de-duplicated first,
    so the anti-join sees one row per film however hot it is."""
    rated = ratings.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    return movies.join(rated, "movie_id", "left_anti").select("movie_id", "title")


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows whose film id is set but missing from the catalogue.

    The set of orphan ids is found on distinct ids first; the full feed is
    then filtered by a semi-join against it, broadcast when its size allows.
    """
    named = ratings.where(F.col("movie_id").isNotNull())
    ids = named.select("movie_id").distinct()
    orphan_ids = ids.join(movies.select("movie_id"), "movie_id", "left_anti")
    return named.join(measured(orphan_ids), "movie_id", "left_semi").select(
        *RATING_COLUMNS
    )


def late_arrival_profile(ratings: DataFrame) -> DataFrame:
    """``bucket, n, share, max_late_s`` of the lateness of rows with a ``ts``."""
    lat = lateness_seconds()
    bucket = F.lit(LATEST_BUCKET)
    for name, upper in reversed(LATENESS_BUCKETS):
        bucket = F.when(lat < upper, F.lit(name)).otherwise(bucket)
    counts = (
        ratings.where(F.col("ts").isNotNull())
        .select(bucket.alias("bucket"), lat.alias("late_s"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.max("late_s").alias("max_late_s"))
    )
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return counts.select("bucket", "n", (F.col("n") / total).alias("share"), "max_late_s")


def approx_distinct_users_per_movie(ratings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per film over valid rows: exact ``n`` and a HyperLogLog ``distinct_users``.

    Sketches merge map-side, so even the hottest film costs one small
    sketch per task in the shuffle (2^14 buckets: about 0.8% standard error).
    """
    return (
        valid(ratings)
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias(
                "distinct_users"
            ),
        )
    )


def approx_median_per_movie(ratings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per film over valid rows: exact ``n`` and an approximate ``median_rating``.

    ``percentile_approx`` keeps a mergeable quantile summary whose rank error
    is at most ``1 / accuracy`` of the film's rows; the answer is always one
    of the film's own rating values.
    """
    return (
        valid(ratings)
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
        )
    )


def latest_per_pair(rows: DataFrame) -> DataFrame:
    """Collapse rating events to one row per ``(user_id, movie_id)``.

    The row kept has the greatest ``ts``, then ``received_at``, then
    ``rating``; ``n_events`` adds up the events (a column ``n_events`` on
    the input, as in an already merged table, is summed, otherwise each row
    is one event).  The result does not depend on input order or batching.
    """
    events = F.col("n_events") if "n_events" in rows.columns else F.lit(1)
    agg = rows.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("ts", "received_at", "rating")).alias("latest"),
        F.sum(events).cast("bigint").alias("n_events"),
    )
    return agg.select(
        "user_id",
        "movie_id",
        F.col("latest.rating").alias("rating"),
        F.col("latest.ts").alias("ts"),
        F.col("latest.received_at").alias("received_at"),
        "n_events",
    )
