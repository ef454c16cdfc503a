"""Movie title queries: the seven saved queries and their variants.

The tables have no primary keys and may contain duplicates. Unless a function says that its result is distinct,
a movie with k catalog rows and n matching ratings produces k * n rows.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last

from reelwise import defaults
from reelwise.functions.movies import released_in_years, has_all_genres, has_genre
from reelwise.functions.ratings import has_rating_in
from reelwise.operators.joins import lookup_join, with_size_stats


def filter_by_genre(movies: DataFrame, genre: str = defaults.GENRE) -> DataFrame:
    """Return the title of each catalog row in the given genre."""
    return movies.filter(has_genre(genre)).select("title")


def filter_by_years(
    movies: DataFrame, years: Iterable[int] = defaults.YEARS
) -> DataFrame:
    """Return the title of each catalog row released in one of ``years`` (individual years, not range bounds)."""
    return movies.filter(released_in_years(years)).select("title")


def filter_by_rating(
    movies: DataFrame, ratings: DataFrame, stars: float = defaults.TOP_RATING
) -> DataFrame:
    """Return the distinct titles with at least one rating equal to ``stars``."""
    rated_movies = ratings.filter(has_rating_in([stars])).select("movie_id").distinct()
    return (
        lookup_join(movies.select("movie_id", "title"), rated_movies, "movie_id")
        .select("title")
        .distinct()
    )


def filter_by_genres_and_rating(
    movies: DataFrame,
    ratings: DataFrame,
    genres: Iterable[str] = defaults.GENRE_PAIR,
    stars: float = defaults.TOP_RATING,
) -> DataFrame:
    """Return the titles that have all the given genres, with one row per rating equal to ``stars``."""
    matching_movies = with_size_stats(
        movies.filter(has_all_genres(genres)).select("movie_id", "title"),
        "genre-titles",
    )
    return lookup_join(
        ratings.filter(has_rating_in([stars])).select("movie_id"),
        matching_movies,
        "movie_id",
    ).select("title")


def filter_low_rated(
    movies: DataFrame,
    ratings: DataFrame,
    stars: tuple[float, float] = defaults.LOW_RATINGS,
    year: int = defaults.LOW_RATED_YEAR,
) -> DataFrame:
    """Return a title for each rating of ``stars[0]``, and for each rating of ``stars[1]`` on a movie from ``year``.

    See ``count_low_ratings_for_year`` for the variant that applies the release year filter to both values.
    """
    low_ratings = ratings.filter(has_rating_in(stars)).select("movie_id", "rating")
    joined = lookup_join(low_ratings, movies.select("movie_id", "title"), "movie_id")
    return joined.filter(has_rating_in(stars[:1]) | released_in_years([year])).select(
        "title"
    )


def count_low_ratings_for_year(
    movies: DataFrame,
    ratings: DataFrame,
    stars: Iterable[float] = defaults.LOW_RATINGS,
    year: int = defaults.LOW_RATED_YEAR,
) -> DataFrame:
    """Return the titles released in ``year`` that have ratings in ``stars``, counting the matches as ``n_ratings``."""
    rating_counts = (
        ratings.filter(has_rating_in(stars))
        .groupBy("movie_id")
        .agg(count("*").alias("n"))
    )
    catalog_counts = count_catalog_entries(movies.filter(released_in_years([year])))
    return (
        catalog_counts.join(rating_counts, "movie_id")
        .groupBy("title")
        .agg(F.sum(col("n") * col("copies")).alias("n_ratings"))
    )


def get_title_rating_pairs(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the distinct (title, rating) pairs, ordered by ``sort_by_rating_desc``."""
    distinct_ratings = ratings.select("movie_id", "rating").distinct()
    return sort_by_rating_desc(
        count_catalog_entries(movies)
        .join(distinct_ratings, "movie_id")
        .select("title", "rating")
        .distinct()
    )


def sort_by_rating_desc(title_ratings: DataFrame) -> DataFrame:
    """Sort by rating descending, then by title, with nulls last. The sort is range-partitioned."""
    return title_ratings.orderBy(desc_nulls_last("rating"), asc_nulls_last("title"))


def count_catalog_entries(movies: DataFrame) -> DataFrame:
    """Count the catalog rows per (movie_id, title) as ``copies``."""
    return movies.groupBy("movie_id", "title").agg(count("*").alias("copies"))


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Return one row per non-null movie_id, keeping the lexicographically smallest title."""
    return (
        movies.filter(col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.min("title").alias("title"))
    )


def join_with_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the movie's title and genres to each rating, dropping ratings with no match in the catalog."""
    return lookup_join(ratings, movies, "movie_id").select(
        *ratings.columns, "title", "genres"
    )
