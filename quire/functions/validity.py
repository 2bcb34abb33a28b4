"""Row checks for rating rows, as column expressions.

A rating row can be fitted by alternating least squares only when both ids
are present and fit in 32 bits and the rating is a real number on the
0.5 to 5.0 star scale.  Timestamps are not checked; repeated rows, repeated
(user, film) pairs and films missing from the catalogue are all valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
MIN_STARS = 0.5
MAX_STARS = 5.0

# Reasons, in the order the checks are applied; the first failing one wins.
NULL_ID = "null_id"
ID_RANGE = "id_range"
BAD_RATING = "bad_rating"
REASONS = (NULL_ID, ID_RANGE, BAD_RATING)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reject_reason(
    user: Column | str = "user_id",
    movie: Column | str = "movie_id",
    rating: Column | str = "rating",
) -> Column:
    """STRING reason a rating row cannot be fitted, NULL when it is valid."""
    user, movie, rating = _col(user), _col(movie), _col(rating)
    return (
        F.when(user.isNull() | movie.isNull(), F.lit(NULL_ID))
        .when(
            ~user.between(INT32_MIN, INT32_MAX) | ~movie.between(INT32_MIN, INT32_MAX),
            F.lit(ID_RANGE),
        )
        .when(
            rating.isNull() | F.isnan(rating) | (rating < MIN_STARS) | (rating > MAX_STARS),
            F.lit(BAD_RATING),
        )
        .otherwise(F.lit(None).cast("string"))
    )


def passes_checks(
    user: Column | str = "user_id",
    movie: Column | str = "movie_id",
    rating: Column | str = "rating",
) -> Column:
    """Condition for ``where``: plain comparisons, which reach the Parquet scan.

    NULL, and so no match, when a column is NULL.
    """
    user, movie, rating = _col(user), _col(movie), _col(rating)
    return (
        user.between(INT32_MIN, INT32_MAX)
        & movie.between(INT32_MIN, INT32_MAX)
        & ~F.isnan(rating)
        & rating.between(MIN_STARS, MAX_STARS)
    )


def is_valid(
    user: Column | str = "user_id",
    movie: Column | str = "movie_id",
    rating: Column | str = "rating",
) -> Column:
    """BOOLEAN, never NULL: the row passes every check of :func:`reject_reason`."""
    return F.coalesce(passes_checks(user, movie, rating), F.lit(False))


# SQL text of the same validity rule, for oracle queries in DuckDB.
VALID_RATING_SQL = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL "
    "AND user_id BETWEEN -2147483648 AND 2147483647 "
    "AND movie_id BETWEEN -2147483648 AND 2147483647 "
    "AND rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0"
)
