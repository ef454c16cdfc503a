"""Data quality checks to run on raw files and typed tables before training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from reelwise import defaults
from reelwise.functions.ratings import STAR_SCALE, is_complete, has_rating_in
from reelwise.operators.parsing import LineFormat


def validate_files(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Count valid, header, blank and bad lines per file, and find the first line that would fail a strict load.

    Invalid lines are grouped by text, so repeated headers fall into the same group as line 1. This takes a
    single scan and no join.
    """
    invalid_text = when(~line_format.is_valid(), col("line_text"))
    line_groups = lines.groupBy("file_path", invalid_text.alias("odd_text")).agg(
        count("*").alias("n"),
        F.min("line_no").alias("first_line"),
        bool_or(col("line_no") == 1).alias("is_header"),
    )
    line_type = (
        when(col("odd_text").isNull(), "valid")
        .when(col("is_header"), "header")
        .when(col("odd_text") == "", "blank")
        .otherwise("bad")
    )
    file_stats = line_groups.groupBy("file_path").agg(
        F.sum("n").alias("n_lines"),
        *(
            _sum_where("n", line_type == name).alias(f"n_{name}")
            for name in ("valid", "header", "blank", "bad")
        ),
        F.min(when(line_type.isin("blank", "bad"), col("first_line"))).alias(
            "first_error_line"
        ),
    )
    passed = col("first_error_line").isNull()
    return file_stats.select(
        lit(line_format.name).alias("source"), "*", passed.alias("passed")
    )


def integrity_report(
    ratings: DataFrame,
    movies: DataFrame,
    profiles: DataFrame,
    new_user_id: int = defaults.NEW_USER_ID,
) -> DataFrame:
    """Count the rows that fail each of eight integrity checks: (check_name, n_rows). A row can fail multiple checks.

    Rating checks are ``incomplete``, ``off_scale``, ``unlisted_movie``, ``repeated_pair`` and ``new_user_id_taken``
    (the id is reserved for a new user). Catalog checks are ``movie_without_id``, ``repeated_movie`` and
    ``never_rated``. Duplicate counts exclude the first occurrence.
    """
    has_movie_id = col("movie_id").isNotNull()
    rating_stats = ratings.groupBy("movie_id").agg(
        count("*").alias("n_ratings"),
        count_if(~is_complete()).alias("n_incomplete"),
        count_if(~has_rating_in(STAR_SCALE)).alias("n_off_scale"),
        (count("user_id") - count_distinct("user_id")).alias("n_repeats"),
    )
    catalog_counts = movies.groupBy("movie_id").agg(
        count("*").alias("n_listings"), (count("*") - 1).alias("n_relistings")
    )
    movie_checks = rating_stats.join(catalog_counts, "movie_id", "full").agg(
        _sum_where("n_incomplete").alias("incomplete"),
        _sum_where("n_off_scale").alias("off_scale"),
        _sum_where("n_ratings", has_movie_id & col("n_listings").isNull()).alias(
            "unlisted_movie"
        ),
        _sum_where("n_repeats", has_movie_id).alias("repeated_pair"),
        _sum_where("n_listings", ~has_movie_id).alias("movie_without_id"),
        _sum_where("n_relistings", has_movie_id).alias("repeated_movie"),
        _sum_where("n_listings", has_movie_id & col("n_ratings").isNull()).alias(
            "never_rated"
        ),
    )

    new_users = profiles.groupBy("user_id").agg(lit(True).alias("is_new"))
    user_counts = ratings.groupBy("user_id").count().join(new_users, "user_id", "left")
    is_reserved_id = col("is_new") | (col("user_id") == new_user_id)
    user_checks = user_counts.agg(
        _sum_where("count", is_reserved_id).alias("new_user_id_taken")
    )

    movie_checks, user_checks = (
        checks.unpivot([], None, "check_name", "n_rows")
        for checks in (movie_checks, user_checks)
    )
    return movie_checks.unionByName(user_checks)


def _sum_where(column_name: str, condition: Column | None = None) -> Column:
    """Sum a column over the rows that match the condition, returning zero if none match."""
    values = (
        col(column_name) if condition is None else when(condition, col(column_name))
    )
    return coalesce(F.sum(values), lit(0))
