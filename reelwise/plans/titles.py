"""Saved queries and their variants over the typed tables. Each result is written to its own folder."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelwise import defaults
from reelwise.jobs import saved_queries
from reelwise.operators import titles
from reelwise.sources import catalog, schemas, store, tables
from reelwise.sources.workspace import resolve_output_folder


def _publish_and_read(result: DataFrame, output: str | None) -> DataFrame:
    return store.publish(
        result, resolve_output_folder(result.sparkSession, output, "titles")
    ).read()


def titles_by_genre(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    genre: str = defaults.GENRE,
) -> DataFrame:
    """Return the titles in the given genre."""
    return _publish_and_read(
        titles.filter_by_genre(tables.read(spark, data_dir, "movies"), genre), output
    )


TITLES_BY_GENRE_SQL = "SELECT title FROM movies WHERE contains(genres, 'Mystery')"


def titles_by_year(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = defaults.YEAR,
) -> DataFrame:
    """Return the titles released in the given year."""
    return titles_by_years(spark, data_dir, output, [year])


TITLES_BY_YEAR_SQL = "SELECT title FROM movies WHERE contains(title, '(2018)')"


def titles_by_years(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: Sequence[int] = defaults.YEARS,
) -> DataFrame:
    """Return the titles released in any of the given years."""
    return _publish_and_read(
        titles.filter_by_years(tables.read(spark, data_dir, "movies"), years), output
    )


TITLES_BY_YEARS_SQL = "SELECT title FROM movies WHERE contains(title, '(2016)') OR contains(title, '(2018)')"


def titles_with_rating(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stars: float = defaults.TOP_RATING,
) -> DataFrame:
    """Return the distinct titles that received the given rating at least once."""
    return _publish_and_read(
        titles.filter_by_rating(
            *tables.read_all(spark, data_dir, "movies", "ratings"), stars
        ),
        output,
    )


TITLES_WITH_RATING_SQL = (
    "SELECT DISTINCT title FROM movies JOIN ratings USING (movie_id) WHERE rating = 5"
)


def genre_titles_with_rating(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    genres: Sequence[str] = defaults.GENRE_PAIR,
    stars: float = defaults.TOP_RATING,
) -> DataFrame:
    """Return the titles that match all the given genres and the given rating, one row per matching rating."""
    movies, ratings = tables.read_all(spark, data_dir, "movies", "ratings")
    return _publish_and_read(
        titles.filter_by_genres_and_rating(movies, ratings, genres, stars), output
    )


GENRE_TITLES_WITH_RATING_SQL = """
SELECT title FROM movies JOIN ratings USING (movie_id)
WHERE rating = 5 AND contains(genres, 'Fantasy') AND contains(genres, 'Adventure')"""


def genre_titles_with_rating_distinct(
    spark: SparkSession,
    data_dir: str,
    genres: Sequence[str] = defaults.GENRE_PAIR,
    stars: float = defaults.TOP_RATING,
) -> DataFrame:
    """Return the distinct titles of ``genre_titles_with_rating``, using parameterized SQL over temporary views."""
    catalog.register_views(*tables.read_all(spark, data_dir, "movies", "ratings"))
    genre_params = {f"genre_{index}": genre for index, genre in enumerate(genres)}
    conditions = "".join(f" AND contains(genres, :{param})" for param in genre_params)
    rated_movies_sql = "SELECT DISTINCT movie_id FROM ratings WHERE rating = :stars"
    query = f"SELECT DISTINCT title FROM movies WHERE movie_id IN ({rated_movies_sql}){conditions}"
    return spark.sql(query, {"stars": stars, **genre_params})


GENRE_TITLES_WITH_RATING_DISTINCT_SQL = (
    f"SELECT DISTINCT title FROM ({GENRE_TITLES_WITH_RATING_SQL})"
)


def low_rated_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one title row for each one-star rating and for each two-star rating of a 1995 movie."""
    return _publish_and_read(
        titles.filter_low_rated(*tables.read_all(spark, data_dir, "movies", "ratings")),
        output,
    )


LOW_RATED_TITLES_SQL = """
SELECT title FROM movies JOIN ratings USING (movie_id) WHERE rating = 1 OR (rating = 2 AND contains(title, '(1995)'))"""


def low_rated_titles_of_year(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stars: Sequence[float] = defaults.LOW_RATINGS,
    year: int = defaults.LOW_RATED_YEAR,
) -> DataFrame:
    """Count low ratings per title for the given release year."""
    movies, ratings = tables.read_all(spark, data_dir, "movies", "ratings")
    return _publish_and_read(
        titles.count_low_ratings_for_year(movies, ratings, stars, year), output
    )


LOW_RATED_TITLES_OF_YEAR_SQL = """
SELECT title, count(*) AS n_ratings FROM movies JOIN ratings USING (movie_id)
WHERE rating IN (1, 2) AND contains(title, '(1995)') GROUP BY title"""


def title_rating_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the distinct (title, rating) pairs, sorted by rating descending."""
    published = _publish_and_read(
        titles.get_title_rating_pairs(
            *tables.read_all(spark, data_dir, "movies", "ratings")
        ),
        output,
    )
    # Sort again: the part files are ordered by name, but Spark reads the largest first.
    return titles.sort_by_rating_desc(published)


TITLE_RATING_PAIRS_SQL = """
SELECT DISTINCT title, rating FROM movies JOIN ratings USING (movie_id)
ORDER BY rating DESC NULLS LAST, title NULLS LAST"""


def join_ratings_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join ratings with movie titles and genres into a denormalized table."""
    return _publish_and_read(
        titles.join_with_ratings(
            *tables.read_all(spark, data_dir, "movies", "ratings")
        ),
        output,
    )


JOIN_RATINGS_MOVIES_SQL = """
SELECT user_id, movie_id, rating, rated_at, title, genres FROM ratings JOIN movies USING (movie_id)"""

# Default query for ``run_ad_hoc_sql``: rating count and average rating per genre combination.
RATINGS_BY_GENRES_QUERY = """
SELECT genres, CAST(sum(n) AS BIGINT) AS n_ratings, sum(stars) / sum(n) AS avg_rating
FROM movies JOIN (
    SELECT movie_id, count(*) AS n, sum(rating) AS stars FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
) AS totals USING (movie_id)
GROUP BY genres"""


def run_ad_hoc_sql(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    query: str = RATINGS_BY_GENRES_QUERY,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register the typed tables, run the given SQL query against them, and publish the result."""
    movies, ratings = (
        catalog.register_table(
            spark,
            tables.path(data_dir, name),
            schemas.SCHEMAS_BY_TABLE[name],
            defaults.DATABASE,
            table,
        )
        for name, table in (
            ("movies", defaults.MOVIES_TABLE),
            ("ratings", defaults.RATINGS_TABLE),
        )
    )
    return saved_queries.run_sql(
        movies, ratings, query, resolve_output_folder(spark, output, "sql"), parameters
    ).read()


RUN_AD_HOC_SQL_SQL = """
SELECT genres, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM movies JOIN ratings USING (movie_id) WHERE rating IS NOT NULL GROUP BY genres"""
