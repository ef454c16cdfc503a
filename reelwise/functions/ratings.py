"""Expressions over ratings and predicted ratings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint

from reelwise import defaults

STAR_SCALE = tuple(half_stars / 2 for half_stars in range(1, 11))


def is_complete() -> Column:
    """Check whether ``user_id``, ``movie_id`` and ``rating`` are all non-null."""
    return (
        col("user_id").isNotNull()
        & col("movie_id").isNotNull()
        & col("rating").isNotNull()
    )


def has_rating_in(values: Iterable[float]) -> Column:
    """Check whether the rating exactly matches one of the given values."""
    return col("rating").isin([float(value) for value in values])


def has_min_ratings(min_ratings: int = defaults.MIN_RATINGS) -> Column:
    """Check whether ``n_ratings`` meets the minimum for a movie to be recommended."""
    return col("n_ratings") >= min_ratings


def half_star(prediction: Column, ties_to_whole: bool = True) -> Column:
    """Round to the nearest half star. Ties round to the whole star if ``ties_to_whole``, otherwise away from zero.

    The result is not clamped to the rating scale, and negative zero is normalized to 0.0.
    """
    round_fn = rint if ties_to_whole else F.round
    return round_fn(prediction * 2) / 2 + 0.0


def squared_error(actual: Column, predicted: Column) -> Column:
    """Compute the squared error between the actual and predicted ratings."""
    return F.pow(actual - predicted, 2)
