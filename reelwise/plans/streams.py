"""Streaming jobs that run until all available input in the data folder has been processed.

Rerunning a plan with the same ``output`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from reelwise import defaults
from reelwise.jobs import models
from reelwise.operators import recommend
from reelwise.plans.sql_terms import (
    ERROR_METRICS,
    IS_COMPLETE,
    VALID_RATINGS_CTE,
    dot_product,
    half_star,
)
from reelwise.sources import tables
from reelwise.sources.workspace import resolve_output_folder
from reelwise.streaming import ratings, scoring


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw rating lines into a typed table exactly once, and quarantine invalid lines."""
    lines_stream = tables.read_stream(spark, data_dir, "rating_lines")
    return ratings.ingest(
        lines_stream, resolve_output_folder(spark, output, "ingest")
    ).finish()


STREAM_INGEST_RATINGS_SQL = f"WITH {VALID_RATINGS_CTE} FROM valid_ratings"


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming ratings into a table of the latest rating per user and movie."""
    ratings_stream = tables.read_stream(spark, data_dir, "ratings")
    return ratings.latest_ratings(
        ratings_stream, resolve_output_folder(spark, output, "latest-ratings")
    ).finish()


STREAM_LATEST_RATINGS_SQL = f"""
FROM ratings WHERE {IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""


def stream_movie_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each movie's rating count, average rating and eligibility."""
    ratings_stream = tables.read_stream(spark, data_dir, "ratings")
    return ratings.movie_stats(
        ratings_stream, resolve_output_folder(spark, output, "movie-stats")
    ).finish()


STREAM_MOVIE_STATS_SQL = """
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating, max(rated_at) AS last_rated_at,
       count(*) >= 25 AS supported
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id"""


def stream_top_rated_in_genre(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    genre: str = defaults.GENRE,
) -> DataFrame:
    """Incrementally update the baseline ranking of a genre's top-rated titles."""
    ratings_stream = tables.read_stream(spark, data_dir, "ratings")
    movies = tables.read(spark, data_dir, "movies")
    return ratings.start_top_rated_in_genre(
        ratings_stream,
        movies,
        resolve_output_folder(spark, output, "top-rated"),
        genre=genre,
    ).finish()


STREAM_TOP_RATED_IN_GENRE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg(rating) DESC, title NULLS LAST) AS INT) AS place,
       title, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM movies JOIN ratings USING (movie_id)
WHERE contains(genres, 'Mystery') AND rating IS NOT NULL GROUP BY title QUALIFY place <= 25"""


def stream_model_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the saved model's daily error metrics and cold-start counts on incoming ratings."""
    ratings_stream = tables.read_stream(spark, data_dir, "ratings")
    model = models.read(spark, data_dir)
    return scoring.model_error(
        ratings_stream, model, resolve_output_folder(spark, output, "model-error")
    ).finish()


STREAM_MODEL_ERROR_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INT) AS rated_on,
       count(half_star) AS n, count(*) - count(half_star) AS n_cold, {ERROR_METRICS}
FROM (SELECT rating, rated_at, {half_star(dot_product("u.features", "m.features"))} AS half_star
      FROM ratings LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
      WHERE {IS_COMPLETE} AND rated_at IS NOT NULL)
GROUP BY rated_on"""


def stream_new_user_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh each new user's recommendations as their profile ratings arrive, using the saved movie factors."""
    movie_factors, movies, historical_ratings = tables.read_all(
        spark, data_dir, "movie_factors", "movies", "ratings"
    )
    eligible = recommend.eligible_movies(movie_factors, movies, historical_ratings)
    ratings_stream = tables.read_stream(spark, data_dir, "new_user_ratings")
    return scoring.start_new_user_recommendations(
        ratings_stream,
        movie_factors,
        eligible,
        resolve_output_folder(spark, output, "lists"),
    ).finish()
