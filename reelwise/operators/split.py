"""Deterministic, hash-based splits of ratings.

A row's split is determined by the MD5 digest of ``<seed>:<user_id>:<movie_id>``. Unlike ``randomSplit``, this
needs no sort, is stable across repartitioning and task retries, keeps all ratings of a user-movie pair in the
same split, and can be reproduced in any SQL engine.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, shiftright, substring

from reelwise import defaults
from reelwise.functions.ratings import is_complete

USER_MOVIE_KEY = ("user_id", "movie_id")
_NUM_HASH_BUCKETS = 2**32


def _position(seed: int, keys: Sequence[str] = USER_MOVIE_KEY) -> Column:
    """Return the row's hash bucket: the first eight hex digits of its digest, as an integer below 2^32."""
    digest = md5(concat_ws(":", lit(seed), *keys))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def _compute_upper_bounds(weights: Sequence[float]) -> list[int]:
    """Compute the exclusive upper bound of each split's hash bucket range, using exact arithmetic."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    if sum(exact_weights) <= 0 or min(exact_weights) < 0:
        raise ValueError(f"Weights must not be negative or all zero: {list(weights)}")
    return [
        math.ceil(cumulative * _NUM_HASH_BUCKETS / sum(exact_weights))
        for cumulative in accumulate(exact_weights)
    ]


def drop_incomplete_ratings(ratings: DataFrame) -> DataFrame:
    """Select (user_id, movie_id, rating), dropping rows where any of them is missing."""
    return ratings.filter(is_complete()).select(*USER_MOVIE_KEY, "rating")


def weighted_split(
    df: DataFrame,
    weights: Mapping[str, float],
    seed: int = defaults.SPLIT_SEED,
    keys: Sequence[str] = USER_MOVIE_KEY,
) -> DataFrame:
    """Add a ``split`` column that assigns keys to the named splits roughly in proportion to their weights."""
    split_expr = F
    for name, bound in zip(weights, _compute_upper_bounds(list(weights.values()))):
        split_expr = split_expr.when(col("_position") < bound, name)
    return (
        df.withColumn("_position", _position(seed, keys))
        .withColumn("split", split_expr)
        .drop("_position")
    )


def train_test_split(
    ratings: DataFrame,
    weights: tuple[float, float] = defaults.RATING_SPLIT_WEIGHTS,
    seed: int = defaults.SPLIT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split the complete ratings into a training set and a test set."""
    is_train = _position(seed) < _compute_upper_bounds(weights)[0]
    complete_ratings = drop_incomplete_ratings(ratings)
    return complete_ratings.filter(is_train), complete_ratings.filter(~is_train)


def held_out(
    ratings: DataFrame,
    weights: tuple[float, float] = defaults.RATING_SPLIT_WEIGHTS,
    seed: int = defaults.SPLIT_SEED,
) -> DataFrame:
    """Return the test set from ``train_test_split``."""
    return train_test_split(ratings, weights, seed)[1]


def assign_folds(
    ratings: DataFrame, n_folds: int, seed: int = defaults.SPLIT_SEED
) -> DataFrame:
    """Assign each complete rating a ``fold`` from 1 to ``n_folds``. With five folds, the last is the default test set."""
    return drop_incomplete_ratings(ratings).withColumn(
        "fold", (shiftright(_position(seed) * n_folds, 32) + 1).cast("int")
    )


def union_with_profiles(ratings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Union ratings and profiles as (user_id, movie_id, rating), keeping duplicates."""
    return ratings.select(*USER_MOVIE_KEY, "rating").unionByName(
        profiles.select(*USER_MOVIE_KEY, "rating")
    )


def assign_splits_with_profiles(
    ratings: DataFrame,
    profiles: DataFrame,
    rating_weights: tuple[float, float] = defaults.RATING_SPLIT_WEIGHTS,
    profile_weights: tuple[float, float] = defaults.PROFILE_SPLIT_WEIGHTS,
    seed: int = defaults.SPLIT_SEED,
) -> DataFrame:
    """Union the complete rating and profile rows, labelled with their ``source`` and ``split`` ('train' or 'test').

    Profiles have few ratings, so a larger fraction is held out to leave enough for evaluation.
    """

    def assign_splits(
        df: DataFrame, source: str, weights: tuple[float, float]
    ) -> DataFrame:
        with_source = drop_incomplete_ratings(df).select(
            lit(source).alias("source"), "*"
        )
        return weighted_split(
            with_source, dict(zip(("train", "test"), weights, strict=True)), seed
        )

    return assign_splits(ratings, "ratings", rating_weights).unionByName(
        assign_splits(profiles, "profile", profile_weights)
    )


def train_test_split_with_profiles(
    ratings: DataFrame, profiles: DataFrame, seed: int = defaults.SPLIT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Return the splits of ``assign_splits_with_profiles`` as separate training and test sets."""
    train, test = train_test_split(ratings, defaults.RATING_SPLIT_WEIGHTS, seed)
    profile_train, profile_test = train_test_split(
        profiles, defaults.PROFILE_SPLIT_WEIGHTS, seed
    )
    return union_with_profiles(train, profile_train), union_with_profiles(
        test, profile_test
    )
