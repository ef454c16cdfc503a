"""Aggregations, rankings and data quality checks over the typed tables."""

from pyspark.sql import DataFrame, SparkSession

from reelwise import defaults
from reelwise.functions.ratings import has_min_ratings
from reelwise.operators import quality, statistics
from reelwise.plans.sql_terms import GENRES_CTE, IS_COMPLETE, SUPPORT_CTE, TITLES_CTE
from reelwise.sources import tables


def rating_counts(
    spark: SparkSession, data_dir: str, min_ratings: int = defaults.MIN_RATINGS
) -> DataFrame:
    """Count ratings per movie and flag the movies with enough ratings to be recommended."""
    counts = statistics.rating_counts(tables.read(spark, data_dir, "ratings"))
    return counts.withColumn("supported", has_min_ratings(min_ratings))


RATING_COUNTS_SQL = (
    f"WITH {SUPPORT_CTE} SELECT *, n_ratings >= 25 AS supported FROM support"
)


def avg_rating_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating per title."""
    movies, ratings = tables.read_all(spark, data_dir, "movies", "ratings")
    return statistics.compute_avg_rating_by_title(
        movies, statistics.compute_rating_totals(ratings)
    )


AVG_RATING_BY_TITLE_SQL = """
SELECT title, count(DISTINCT movie_id) AS n_movies, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM movies JOIN ratings USING (movie_id) WHERE rating IS NOT NULL GROUP BY title"""


def _build_top_movies_sql(group_table: str, group_column: str) -> str:
    return f"""
SELECT {group_column}, CAST(row_number() OVER (PARTITION BY {group_column} ORDER BY avg_rating DESC, movie_id) AS INT) AS place,
       movie_id, title, n_ratings, avg_rating
FROM (SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS avg_rating FROM ratings GROUP BY ALL)
JOIN {group_table} USING (movie_id) JOIN titles USING (movie_id)
WHERE n_ratings >= 25 QUALIFY place <= 25"""


def top_rated_per_genre(
    spark: SparkSession, data_dir: str, min_ratings: int = defaults.MIN_RATINGS
) -> DataFrame:
    """Return the top movies per genre by average rating."""
    return statistics.get_top_movies_per_genre(
        *tables.read_all(spark, data_dir, "movies", "ratings"), min_ratings
    )


TOP_RATED_PER_GENRE_SQL = (
    f"WITH {TITLES_CTE}, {GENRES_CTE} {_build_top_movies_sql('genres', 'genre')}"
)


def top_rated_per_year(
    spark: SparkSession, data_dir: str, min_ratings: int = defaults.MIN_RATINGS
) -> DataFrame:
    """Return the top movies per release year by average rating."""
    return statistics.get_top_movies_per_year(
        *tables.read_all(spark, data_dir, "movies", "ratings"), min_ratings
    )


TOP_RATED_PER_YEAR_SQL = f"""
WITH {TITLES_CTE},
years AS (
    SELECT DISTINCT movie_id, CAST(unnest(regexp_extract_all(title, '[(]([0-9]{{4}})[)]', 1)) AS INT) AS release_year
    FROM movies)
{_build_top_movies_sql("years", "release_year")}"""


def approx_raters_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated movies in each genre."""
    return statistics.estimate_raters_per_genre(
        *tables.read_all(spark, data_dir, "movies", "ratings")
    )


def user_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's ratings alongside the average ratings of the movies they rated."""
    return statistics.summarize_user_ratings(tables.read(spark, data_dir, "ratings"))


USER_RATING_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
       avg(movie_mean) AS avg_movie_rating
FROM (SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS movie_mean FROM ratings WHERE {IS_COMPLETE})
GROUP BY user_id"""


def like_minded_users(
    spark: SparkSession, data_dir: str, user_id: int = defaults.NEW_USER_ID
) -> DataFrame:
    """Return the users who share the most rated movies with a new user, with the mean absolute rating difference."""
    return statistics.find_similar_users(
        *tables.read_all(spark, data_dir, "ratings", "new_user_ratings"), user_id
    )


LIKE_MINDED_USERS_SQL = f"""
WITH own AS (
    SELECT movie_id, max(rating) AS own FROM new_user_ratings WHERE user_id = 0 AND {IS_COMPLETE} GROUP BY ALL),
others AS (
    SELECT user_id, movie_id, max(rating) AS other FROM ratings WHERE user_id <> 0 AND {IS_COMPLETE} GROUP BY ALL),
overlap AS (
    SELECT user_id, count(*) AS n_common, avg(abs(own - other)) AS mean_gap
    FROM own JOIN others USING (movie_id) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n_common DESC, mean_gap, user_id) AS INT) AS place, *
FROM overlap QUALIFY place <= 25"""


def ratings_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in the typed tables that would distort training or silently drop ratings."""
    return quality.integrity_report(
        *tables.read_all(spark, data_dir, "ratings", "movies", "new_user_ratings")
    )


RATINGS_INTEGRITY_REPORT_SQL = f"""
SELECT 'incomplete' AS check_name, count(*) AS n_rows FROM ratings WHERE NOT ({IS_COMPLETE})
UNION ALL SELECT 'off_scale', count(*) FROM ratings
    WHERE rating NOT BETWEEN 0.5 AND 5 OR rating * 2 <> floor(rating * 2)
UNION ALL SELECT 'unlisted_movie', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
UNION ALL SELECT 'new_user_id_taken', count(*) FROM ratings
    WHERE user_id = 0 OR user_id IN (SELECT user_id FROM new_user_ratings)
UNION ALL SELECT 'movie_without_id', count(*) FROM movies WHERE movie_id IS NULL
UNION ALL SELECT 'repeated_movie', count(movie_id) - count(DISTINCT movie_id) FROM movies
UNION ALL SELECT 'never_rated', count(movie_id) FROM movies ANTI JOIN ratings USING (movie_id)"""
