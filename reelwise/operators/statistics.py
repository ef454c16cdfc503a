"""Rating counts, averages and rankings.

For additive metrics, ratings are pre-aggregated to one row per movie. A heavily rated movie then shuffles only
one row per task, and the catalog is joined to the aggregates instead of to individual ratings.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    rint,
)

from reelwise import defaults
from reelwise.functions.movies import genre_list, has_genre, year_list
from reelwise.functions.ratings import has_min_ratings
from reelwise.operators import titles
from reelwise.operators.joins import (
    hash_join,
    lookup_join,
    estimate_key_skew,
    with_size_stats,
)
from reelwise.operators.ranking import top_k, top_k_per_group
from reelwise.operators.split import USER_MOVIE_KEY, drop_incomplete_ratings

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB per group.
_SKETCH_BITS = 14

# Target ratings per task for aggregations that hold every distinct (user, movie) pair in memory.
_TASK_RATINGS = 500_000


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Return each movie's support as ``n_ratings``, counting duplicate and incomplete rows too."""
    return (
        ratings.filter(col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(count("*").alias("n_ratings"))
    )


def rating_total_exprs() -> list[Column]:
    """Return aggregate expressions for the count (``n_ratings``) and sum (``stars``) of non-null ratings."""
    return [count("rating").alias("n_ratings"), F.sum("rating").alias("stars")]


def compute_rating_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate ``rating_total_exprs`` for each movie_id that has a non-null rating."""
    return (
        ratings.filter(col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(*rating_total_exprs())
    )


def movie_means(ratings: DataFrame) -> DataFrame:
    """Return the count (``n_ratings``) and mean (``avg_rating``) of non-null ratings per movie_id."""
    avg_rating = col("stars") / col("n_ratings")
    return compute_rating_totals(ratings).select(
        "movie_id", "n_ratings", avg_rating.alias("avg_rating")
    )


def compute_avg_rating_by_title(
    movies: DataFrame, rating_totals: DataFrame
) -> DataFrame:
    """Compute each title's mean rating from ``compute_rating_totals`` output, combining movies with the same title."""
    n_ratings = F.sum(col("n_ratings") * col("copies"))
    return (
        titles.count_catalog_entries(movies)
        .join(rating_totals, "movie_id")
        .groupBy("title")
        .agg(
            count("*").alias("n_movies"),
            n_ratings.alias("n_ratings"),
            (F.sum(col("stars") * col("copies")) / n_ratings).alias("avg_rating"),
        )
    )


def avg_rating_desc() -> Column:
    """Return a descending sort key on ``avg_rating``, rounded to ignore floating-point error from summation order."""
    return rint(col("avg_rating") * 1e12).desc()


def get_top_titles_in_genre(
    movies: DataFrame,
    rating_totals: DataFrame,
    genre: str = defaults.GENRE,
    k: int = defaults.TOP_K,
) -> DataFrame:
    """Return a genre's top k titles by mean rating from ``compute_rating_totals`` output, with no minimum support."""
    title_means = compute_avg_rating_by_title(
        movies.filter(has_genre(genre)), rating_totals
    ).drop("n_movies")
    return top_k(title_means, [avg_rating_desc(), asc_nulls_last("title")], k)


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return the distinct (movie_id, genre) pairs."""
    return _explode_labels(movies, genre_list(), "genre")


def extract_release_years(movies: DataFrame) -> DataFrame:
    """Return the distinct (movie_id, release_year) pairs."""
    return _explode_labels(movies, year_list(), "release_year")


def _explode_labels(movies: DataFrame, labels: Column, name: str) -> DataFrame:
    movies_with_id = movies.filter(col("movie_id").isNotNull())
    return movies_with_id.select("movie_id", explode(labels).alias(name)).distinct()


def get_top_movies_per_genre(
    movies: DataFrame,
    ratings: DataFrame,
    min_ratings: int = defaults.MIN_RATINGS,
    k: int = defaults.TOP_K,
) -> DataFrame:
    """Return the top k movies per genre by mean rating, among those with at least ``min_ratings`` ratings."""
    return _get_top_movies_per_label(
        movies, ratings, movie_genres(movies), "genre", min_ratings, k
    )


def get_top_movies_per_year(
    movies: DataFrame,
    ratings: DataFrame,
    min_ratings: int = defaults.MIN_RATINGS,
    k: int = defaults.TOP_K,
) -> DataFrame:
    """Return the top k movies per release year by mean rating, among those with at least ``min_ratings`` ratings."""
    return _get_top_movies_per_label(
        movies, ratings, extract_release_years(movies), "release_year", min_ratings, k
    )


def _get_top_movies_per_label(
    movies: DataFrame,
    ratings: DataFrame,
    labels: DataFrame,
    label_col: str,
    min_ratings: int,
    k: int,
) -> DataFrame:
    candidates = (
        movie_means(ratings)
        .filter(has_min_ratings(min_ratings))
        .join(titles.deduplicate_movies(movies), "movie_id")
        .join(labels, "movie_id")
        .select(label_col, "movie_id", "title", "n_ratings", "avg_rating")
    )
    return top_k_per_group(
        candidates, label_col, [avg_rating_desc(), asc("movie_id")], k
    )


def estimate_raters_per_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each genre's exact rating count and a HyperLogLog estimate of its distinct users."""
    user_movie_pairs = ratings.filter(col("user_id").isNotNull()).select(
        *USER_MOVIE_KEY
    )
    approx_users = hll_sketch_estimate(hll_sketch_agg("user_id", _SKETCH_BITS))
    return (
        lookup_join(
            user_movie_pairs,
            with_size_stats(movie_genres(movies), "movie-genres"),
            "movie_id",
        )
        .groupBy("genre")
        .agg(count("*").alias("n_ratings"), approx_users.alias("approx_users"))
    )


def summarize_user_ratings(ratings: DataFrame) -> DataFrame:
    """Return each user's rating and movie counts, their mean rating, and the all-user mean for the same movies."""
    complete_ratings = drop_incomplete_ratings(ratings)
    means = with_size_stats(
        movie_means(complete_ratings).select(
            "movie_id", col("avg_rating").alias("movie_mean")
        ),
        "movie-means",
    )
    n_rows, key_skew = estimate_key_skew(
        complete_ratings, [("user_id",), ("movie_id",)]
    )
    n_partitions = max(
        complete_ratings.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / _TASK_RATINGS),
    )
    agg_exprs = [
        count("*").alias("n_ratings"),
        count_distinct("movie_id").alias("n_movies"),
        avg("rating").alias("avg_rating"),
        avg("movie_mean").alias("avg_movie_rating"),
    ]
    # Repartition non-skewed users by user_id into bounded partitions. Spark distributes the few skewed users by movie.
    skewed_user_ids = (
        [row.user_id for row in key_skew["user_id",].collect()]
        if ("user_id",) in key_skew
        else []
    )
    is_skewed = col("user_id").isin(skewed_user_ids)
    non_skewed, skewed = (
        hash_join(complete_ratings.filter(predicate), means, "movie_id", key_skew)
        for predicate in (~is_skewed, is_skewed)
    )
    summaries = (
        non_skewed.repartition(n_partitions, "user_id")
        .groupBy("user_id")
        .agg(*agg_exprs)
    )
    return summaries.unionByName(skewed.groupBy("user_id").agg(*agg_exprs))


def find_similar_users(
    ratings: DataFrame,
    profiles: DataFrame,
    user_id: int = defaults.NEW_USER_ID,
    k: int = defaults.TOP_K,
) -> DataFrame:
    """Return the k users with the most movies in common with a profile, and their mean absolute rating difference.

    If a user rated a movie more than once, only their highest rating counts.
    """
    profile_ratings = drop_incomplete_ratings(profiles).filter(
        col("user_id") == user_id
    )
    profile_ratings = with_size_stats(
        profile_ratings.groupBy("movie_id").agg(F.max("rating").alias("own_rating")),
        "profile",
    )
    overlap = (
        lookup_join(
            drop_incomplete_ratings(ratings).filter(col("user_id") != user_id),
            profile_ratings,
            "movie_id",
        )
        .groupBy(*USER_MOVIE_KEY)
        .agg(F.abs(F.max("rating") - F.max("own_rating")).alias("gap"))
        .groupBy("user_id")
        .agg(count("*").alias("n_common"), avg("gap").alias("mean_gap"))
    )
    return top_k(overlap, [desc("n_common"), asc("mean_gap"), asc("user_id")], k)
