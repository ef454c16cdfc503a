"""Individual job steps exposed as standalone plans, for inspecting intermediate results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, get

from reelwise import defaults
from reelwise.functions import fields
from reelwise.functions.movies import released_in_years, has_all_genres, has_genre
from reelwise.functions.ratings import half_star, has_min_ratings, has_rating_in
from reelwise.jobs import loading, models
from reelwise.operators import evaluation, ranking, recommend, split, statistics, titles
from reelwise.plans import raw_files, sql_terms
from reelwise.plans.sql_terms import (
    ERROR_METRICS,
    HASH_FRACTION,
    RATING_FIELDS_CTE,
    SCORED_HOLDOUT_CTE,
    SUPPORT_CTE,
    TITLES_CTE,
    VALID_RATINGS_CTE,
)
from reelwise.sources import catalog, schemas, store, tables
from reelwise.sources.workspace import resolve_output_folder


def new_user_profile(
    spark: SparkSession,
    data_dir: str,
    user_id: int = defaults.NEW_USER_ID,
    profile: Sequence[tuple[int, float]] = defaults.NEW_USER_PROFILE,
) -> DataFrame:
    """Return a profile's ratings, enriched with each movie's rating count and mean from the ratings table."""
    movie_means = statistics.movie_means(tables.read(spark, data_dir, "ratings"))
    enriched_profile = tables.create_user_profile(spark, user_id, profile).join(
        movie_means, "movie_id", "left"
    )
    return enriched_profile.select(
        *schemas.PROFILES.names, "n_ratings", "avg_rating"
    ).fillna({"n_ratings": 0})


NEW_USER_PROFILE_SQL = f"""
SELECT CAST(0 AS BIGINT) AS user_id, CAST(movie_id AS BIGINT) AS movie_id, CAST(stars AS DOUBLE) AS rating,
       count(r.rating) AS n_ratings, avg(r.rating) AS avg_rating
FROM (VALUES {", ".join(map(str, defaults.NEW_USER_PROFILE))}) profile(movie_id, stars)
LEFT JOIN ratings r USING (movie_id) GROUP BY ALL"""


def external_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create both external tables over the raw files, and join them to find titles with a five-star rating."""
    output = resolve_output_folder(spark, output, "external-tables")
    movies = raw_files.external_movies_table(spark, data_dir, f"{output}/movies")
    return titles.filter_by_rating(
        movies, raw_files.external_ratings_table(spark, data_dir, f"{output}/ratings")
    )


EXTERNAL_TABLES_SQL = f"""
SELECT DISTINCT title FROM ({raw_files.EXTERNAL_MOVIES_TABLE_SQL})
JOIN ({raw_files.EXTERNAL_RATINGS_TABLE_SQL}) USING (movie_id) WHERE rating = 5"""


def temp_view_sql(
    spark: SparkSession, data_dir: str, genre: str = defaults.GENRE
) -> DataFrame:
    """Register movies and ratings as temporary views, and query a genre's titles with Spark SQL."""
    catalog.register_views(*tables.read_all(spark, data_dir, "movies", "ratings"))
    return spark.sql(
        "SELECT title FROM movies WHERE contains(genres, :genre)", {"genre": genre}
    )


TEMP_VIEW_SQL_SQL = "SELECT title FROM movies WHERE genres LIKE '%Mystery%'"


def write_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the distinct (title, rating) pairs to CSV files, and read them back."""
    title_ratings = titles.get_title_rating_pairs(
        *tables.read_all(spark, data_dir, "movies", "ratings")
    )
    return store.publish(
        title_ratings, resolve_output_folder(spark, output, "csv"), "csv"
    ).read()


WRITE_RESULTS_SQL = (
    "SELECT DISTINCT title, rating FROM movies JOIN ratings USING (movie_id)"
)


def partition_and_cache(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Load and cache the raw files, with one partition per core by default, and write each movie's rating count."""
    paths = (tables.path(data_dir, name) for name in ("rating_lines", "movie_lines"))
    with loading.in_memory(
        spark, *paths, partitions or spark.sparkContext.defaultParallelism
    ) as inputs:
        return store.publish(
            statistics.rating_counts(inputs.ratings),
            resolve_output_folder(spark, output, "counts"),
        ).read()


PARTITION_AND_CACHE_SQL = f"WITH {VALID_RATINGS_CTE} SELECT movie_id, count(*) AS n_ratings FROM valid_ratings GROUP BY ALL"


def project_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings without the timestamp column, which no model uses."""
    return tables.read(spark, data_dir, "ratings").select(*schemas.PROFILES.names)


PROJECT_RATINGS_SQL = "SELECT user_id, movie_id, rating FROM ratings"


def project_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table from movie_id to title, with one row per movie."""
    return titles.deduplicate_movies(tables.read(spark, data_dir, "movies"))


PROJECT_TITLES_SQL = f"WITH {TITLES_CTE} FROM titles"


def reshape_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (movie_id, rating, title) for each rating of a movie in the catalog."""
    joined = titles.join_with_ratings(
        *tables.read_all(spark, data_dir, "movies", "ratings")
    )
    return joined.select("movie_id", "rating", "title")


RESHAPE_JOINED_SQL = (
    "SELECT movie_id, rating, title FROM ratings JOIN movies USING (movie_id)"
)


def filter_genre(
    spark: SparkSession, data_dir: str, genre: str = defaults.GENRE
) -> DataFrame:
    """Return the catalog rows in the given genre."""
    return tables.read(spark, data_dir, "movies").filter(has_genre(genre))


FILTER_GENRE_SQL = "FROM movies WHERE genres LIKE '%Mystery%'"


def filter_all_genres(
    spark: SparkSession, data_dir: str, genres: Sequence[str] = defaults.GENRE_PAIR
) -> DataFrame:
    """Return the catalog rows that have all the given genres."""
    return tables.read(spark, data_dir, "movies").filter(has_all_genres(genres))


FILTER_ALL_GENRES_SQL = (
    "FROM movies WHERE genres LIKE '%Fantasy%' AND genres LIKE '%Adventure%'"
)


def filter_years(
    spark: SparkSession, data_dir: str, years: Sequence[int] = defaults.YEARS
) -> DataFrame:
    """Return the catalog rows for movies released in any of the given years."""
    return tables.read(spark, data_dir, "movies").filter(released_in_years(years))


FILTER_YEARS_SQL = "FROM movies WHERE title LIKE '%(2016)%' OR title LIKE '%(2018)%'"


def filter_rating(
    spark: SparkSession, data_dir: str, stars: Sequence[float] = defaults.LOW_RATINGS
) -> DataFrame:
    """Return the ratings equal to one of the values in ``stars``."""
    return tables.read(spark, data_dir, "ratings").filter(has_rating_in(stars))


FILTER_RATING_SQL = "FROM ratings WHERE rating IN (1, 2)"


def filter_min_support(
    spark: SparkSession, data_dir: str, min_ratings: int = defaults.MIN_RATINGS
) -> DataFrame:
    """Return the rating counts of movies that meet the minimum support for recommendation."""
    return statistics.rating_counts(tables.read(spark, data_dir, "ratings")).filter(
        has_min_ratings(min_ratings)
    )


FILTER_MIN_SUPPORT_SQL = f"WITH {SUPPORT_CTE} FROM support WHERE n_ratings >= 25"


def candidate_pairs(
    spark: SparkSession, data_dir: str, user_id: int = defaults.NEW_USER_ID
) -> DataFrame:
    """Return the candidate (user_id, movie_id) pairs to score for a new user."""
    movies, profiles = tables.read_all(spark, data_dir, "movies", "new_user_ratings")
    return recommend.unrated_movies(movies, profiles, user_id).select(
        *split.USER_MOVIE_KEY
    )


CANDIDATE_PAIRS_SQL = """
SELECT CAST(0 AS BIGINT) AS user_id, movie_id FROM movies WHERE movie_id IS NOT NULL
EXCEPT SELECT user_id, movie_id FROM new_user_ratings"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (movie_id, rating) pairs, the only rating data that the DISTINCT queries need."""
    return (
        tables.read(spark, data_dir, "ratings").select("movie_id", "rating").distinct()
    )


DISTINCT_ROWS_SQL = "SELECT DISTINCT movie_id, rating FROM ratings"


def top_k(spark: SparkSession, data_dir: str, k: int = defaults.TOP_K) -> DataFrame:
    """Return the top k titles by mean rating across the whole catalog."""
    movies, ratings = tables.read_all(spark, data_dir, "movies", "ratings")
    title_means = statistics.compute_avg_rating_by_title(
        movies, statistics.compute_rating_totals(ratings)
    ).select("title", "avg_rating")
    return ranking.top_k(
        title_means, [statistics.avg_rating_desc(), asc_nulls_last("title")], k
    )


TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg(rating) DESC, title NULLS LAST) AS INT) AS place,
       title, avg(rating) AS avg_rating
FROM movies JOIN ratings USING (movie_id) WHERE rating IS NOT NULL GROUP BY title QUALIFY place <= 25"""


def sort_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (title, rating) pairs, globally sorted by rating descending."""
    return titles.get_title_rating_pairs(
        *tables.read_all(spark, data_dir, "movies", "ratings")
    )


SORT_BY_RATING_SQL = (
    f"{WRITE_RESULTS_SQL} ORDER BY rating DESC NULLS LAST, title NULLS LAST"
)


def union_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ratings with the new users' profiles, keeping duplicates."""
    return split.union_with_profiles(
        *tables.read_all(spark, data_dir, "ratings", "new_user_ratings")
    )


UNION_RATINGS_SQL = (
    "SELECT user_id, movie_id, rating FROM ratings UNION ALL FROM new_user_ratings"
)


def weighted_split(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Assign each complete rating to a ``split``, by default 'train' or 'test'."""
    weights = weights or dict(zip(("train", "test"), defaults.RATING_SPLIT_WEIGHTS))
    return split.weighted_split(
        split.drop_incomplete_ratings(tables.read(spark, data_dir, "ratings")), weights
    )


WEIGHTED_SPLIT_SQL = f"""
SELECT user_id, movie_id, rating, CASE WHEN {HASH_FRACTION} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM ratings WHERE {sql_terms.IS_COMPLETE}"""


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first four comma-separated fields of each rating line after the header, as strings."""
    data_lines = tables.read(spark, data_dir, "rating_lines").filter(
        col("line_no") != 1
    )
    field_exprs = (
        get("pieces", index).alias(name)
        for index, name in enumerate(schemas.RATINGS.names)
    )
    return data_lines.withColumn("pieces", fields.split_plain(col("line_text"))).select(
        "file_path", "line_no", *field_exprs
    )


SPLIT_FIELDS_SQL = """
SELECT file_path, line_no, f[1] AS user_id, f[2] AS movie_id, f[3] AS rating, f[4] AS rated_at
FROM (SELECT *, string_split(line_text, ',') AS f FROM rating_lines WHERE line_no <> 1)"""


def cast_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the first four fields of each rating line after the header to numbers. Invalid values become null."""
    cast_exprs = {
        field.name: fields.cast_or_null(col(field.name), field.dataType.simpleString())
        for field in schemas.RATINGS
    }
    return split_fields(spark, data_dir).withColumns(cast_exprs)


CAST_FIELDS_SQL = (
    f"WITH {RATING_FIELDS_CTE} SELECT * EXCLUDE (line_text) FROM rating_fields"
)


def _score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.score(
        models.read(spark, data_dir),
        split.held_out(tables.read(spark, data_dir, "ratings")),
    )


def round_half_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the saved model's holdout predictions to half stars under both tie-breaking rules."""
    rounded_away_from_zero = half_star(col("prediction"), ties_to_whole=False).alias(
        "half_star_away_from_zero"
    )
    return _score_holdout(spark, data_dir).select(
        *split.USER_MOVIE_KEY, "prediction", "half_star", rounded_away_from_zero
    )


ROUND_HALF_STAR_SQL = f"""
WITH {SCORED_HOLDOUT_CTE}
SELECT user_id, movie_id, prediction, half_star, round(prediction * 2) / 2 AS half_star_away_from_zero FROM scored"""


def squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared error for each holdout rating that the saved model can score."""
    return _score_holdout(spark, data_dir).drop("prediction")


SQUARED_ERROR_SQL = f"""
WITH {SCORED_HOLDOUT_CTE} SELECT * EXCLUDE (prediction), (rating - half_star) ** 2 AS squared_error FROM scored"""


def _compute_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.with_error_metrics(
        evaluation.error_totals(_score_holdout(spark, data_dir))
    )


def scored_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the holdout ratings that the saved model can score."""
    return _compute_holdout_errors(spark, data_dir).select("n")


SCORED_COUNT_SQL = f"WITH {SCORED_HOLDOUT_CTE} SELECT count(*) AS n FROM scored"


def mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's mean squared error on the holdout ratings."""
    return _compute_holdout_errors(spark, data_dir).select("mse")


MSE_SQL = (
    f"WITH {SCORED_HOLDOUT_CTE} SELECT mse FROM (SELECT {ERROR_METRICS} FROM scored)"
)


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's root mean squared error on the holdout ratings."""
    return _compute_holdout_errors(spark, data_dir).select("rmse")


RMSE_SQL = (
    f"WITH {SCORED_HOLDOUT_CTE} SELECT rmse FROM (SELECT {ERROR_METRICS} FROM scored)"
)
