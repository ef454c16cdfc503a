"""Plans for validating, loading, registering and merging the raw rating and movie files."""

from pyspark.sql import DataFrame, SparkSession

from reelwise import defaults
from reelwise.jobs import loading, merges
from reelwise.operators import parsing, quality
from reelwise.operators.parsing import MOVIE_LINES, RATING_LINES
from reelwise.plans.sql_terms import (
    IS_COMPLETE,
    RATING_FIELDS_CTE,
    VALID_MOVIES_CTE,
    VALID_RATINGS_CTE,
    try_cast_integer,
)
from reelwise.sources import lines, schemas, tables
from reelwise.sources.workspace import resolve_output_folder


def load_ratings_csv(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the rating lines into a typed table, and quarantine malformed lines."""
    raw_lines = lines.read(spark, tables.path(data_dir, "rating_lines"))
    return loading.rows(
        loading.load(
            raw_lines,
            RATING_LINES,
            resolve_output_folder(spark, output, "ratings"),
            strict,
        )
    )


LOAD_RATINGS_CSV_SQL = f"WITH {VALID_RATINGS_CTE} FROM valid_ratings"


def load_movies_csv(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the movie lines into a typed table, handling quoted titles, and quarantine malformed lines."""
    raw_lines = lines.read(spark, tables.path(data_dir, "movie_lines"))
    return loading.rows(
        loading.load(
            raw_lines,
            MOVIE_LINES,
            resolve_output_folder(spark, output, "movies"),
            strict,
        )
    )


LOAD_MOVIES_CSV_SQL = f"WITH {VALID_MOVIES_CTE} FROM valid_movies"


def external_ratings_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the rating files and create an external table that reads invalid fields as null."""
    raw_lines = tables.read(spark, data_dir, "rating_lines")
    return loading.stage_as_text(
        raw_lines,
        resolve_output_folder(spark, output, "ratings"),
        schemas.RATINGS,
        defaults.RATINGS_TABLE,
    )


EXTERNAL_RATINGS_TABLE_SQL = f"""
WITH {RATING_FIELDS_CTE}
SELECT user_id, movie_id, rating, rated_at FROM rating_fields WHERE trim(line_text, ' ') <> ''"""


def external_movies_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the movie files and create an external table that splits on every comma, even inside quotes."""
    raw_lines = tables.read(spark, data_dir, "movie_lines")
    return loading.stage_as_text(
        raw_lines,
        resolve_output_folder(spark, output, "movies"),
        schemas.MOVIES,
        defaults.MOVIES_TABLE,
    )


EXTERNAL_MOVIES_TABLE_SQL = f"""
SELECT {try_cast_integer("f[1]")} AS movie_id, nullif(f[2], '') AS title, nullif(f[3], '') AS genres
FROM (SELECT string_split(line_text, ',') AS f FROM movie_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> '')"""


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop headers from the rating lines, treating any line equal to its file's first line as a header."""
    return parsing.drop_header_lines(tables.read(spark, data_dir, "rating_lines"))


DROP_HEADER_LINES_SQL = """
FROM rating_lines ANTI JOIN (FROM rating_lines WHERE line_no = 1) USING (file_path, line_text)"""


def validate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw file would fail a strict load, and at which line."""
    ratings_report = quality.validate_files(
        tables.read(spark, data_dir, "rating_lines"), RATING_LINES
    )
    return ratings_report.unionByName(
        quality.validate_files(tables.read(spark, data_dir, "movie_lines"), MOVIE_LINES)
    )


VALIDATE_RAW_FILES_SQL = f"""
WITH {VALID_RATINGS_CTE}, {VALID_MOVIES_CTE},
lines AS (
    SELECT 'ratings' AS source, l.*, v.movie_id IS NOT NULL AS valid
    FROM rating_lines l LEFT JOIN valid_ratings v USING (file_path, line_no)
    UNION ALL
    SELECT 'movies', l.*, v.movie_id IS NOT NULL
    FROM movie_lines l LEFT JOIN valid_movies v USING (file_path, line_no)),
classed AS (
    SELECT *, CASE WHEN valid THEN 'valid'
                   WHEN line_text = max(line_text) FILTER (line_no = 1) OVER (PARTITION BY source, file_path)
                       THEN 'header'
                   WHEN line_text = '' THEN 'blank' ELSE 'bad' END AS kind
    FROM lines)
SELECT source, file_path, count(*) AS n_lines, count(*) FILTER (kind = 'valid') AS n_valid,
       count(*) FILTER (kind = 'header') AS n_header, count(*) FILTER (kind = 'blank') AS n_blank,
       count(*) FILTER (kind = 'bad') AS n_bad, min(line_no) FILTER (kind IN ('blank', 'bad')) AS first_error_line,
       first_error_line IS NULL AS passed
FROM classed GROUP BY source, file_path"""


def merge_rating_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the rating lines into the ratings table, keeping each user's latest rating of a movie."""
    rating_lines, ratings = tables.read_all(spark, data_dir, "rating_lines", "ratings")
    return merges.merge_ratings(
        rating_lines, resolve_output_folder(spark, output, "ratings"), ratings
    ).read()


MERGE_RATING_DELIVERY_SQL = f"""
WITH {VALID_RATINGS_CTE},
both_sides AS (
    SELECT user_id, movie_id, rating, rated_at, true AS is_old FROM ratings WHERE {IS_COMPLETE}
    UNION ALL SELECT user_id, movie_id, rating, rated_at, false FROM valid_ratings)
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN is_old THEN 'kept' WHEN bool_or(is_old) OVER pair THEN 'updated' ELSE 'inserted' END AS change
FROM both_sides WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (pair ORDER BY rated_at DESC NULLS LAST, rating DESC, is_old DESC) = 1"""


def merge_movie_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the movie lines into the catalog, leaving one row per movie."""
    movie_lines, movies = tables.read_all(spark, data_dir, "movie_lines", "movies")
    return merges.merge_movies(
        movie_lines, resolve_output_folder(spark, output, "movies"), movies
    ).read()


MERGE_MOVIE_RELEASE_SQL = f"""
WITH {VALID_MOVIES_CTE},
listed AS (
    FROM movies WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title NULLS LAST, genres NULLS LAST) = 1),
released AS (
    FROM valid_movies QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_path DESC, line_no DESC) = 1)
SELECT movie_id, r.title, r.genres,
       CASE WHEN l.movie_id IS NULL THEN 'inserted'
            WHEN r.title IS DISTINCT FROM l.title OR r.genres IS DISTINCT FROM l.genres THEN 'updated'
            ELSE 'kept' END AS change
FROM released r LEFT JOIN listed l USING (movie_id)
UNION ALL SELECT movie_id, title, genres, 'kept' FROM listed ANTI JOIN released USING (movie_id)"""
