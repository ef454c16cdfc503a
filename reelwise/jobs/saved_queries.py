"""Saved query job: stage both inputs, register tables over them, and write the results of seven saved queries."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from reelwise import defaults
from reelwise.jobs import loading, steps
from reelwise.jobs.loading import Inputs
from reelwise.operators import parsing, titles
from reelwise.operators.parsing import MOVIE_LINES, RATING_LINES, LineFormat
from reelwise.sources import catalog, files, lines, store, tables
from reelwise.sources.workspace import scratch_cleanup_scope
from reelwise.threads import run_concurrently

QUERIES: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "query_1": lambda movies, ratings: titles.filter_by_genre(movies),
    "query_2": lambda movies, ratings: titles.filter_by_years(movies, [defaults.YEAR]),
    "query_3": lambda movies, ratings: titles.filter_by_years(movies),
    "query_4": titles.filter_by_rating,
    "query_5": titles.filter_by_genres_and_rating,
    "query_6": titles.filter_low_rated,
    "query_7": titles.get_title_rating_pairs,
}


class FailedQueriesError(RuntimeError):
    """Raised when the latest run's results are incomplete because some queries failed."""


def run(
    spark: SparkSession,
    rating_path: str,
    movie_path: str,
    output: str,
    partitions: int | None = None,
    database: str = defaults.DATABASE,
    file_format: str = "parquet",
) -> store.Version:
    """Write each query result to ``<output>/query_<n>``, separate from the tables, and return the run log."""
    inputs = stage_and_register_inputs(
        spark, rating_path, movie_path, output, partitions, database
    )
    return _run_queries(inputs, output, file_format)


def run_in_place(
    spark: SparkSession,
    rating_path: str,
    movie_path: str,
    output: str,
    database: str = defaults.DATABASE,
    file_format: str = "parquet",
) -> store.Version:
    """Like ``run``, but skip the load step and query the tables from ``register_raw_tables``."""
    return _run_queries(
        register_raw_tables(spark, rating_path, movie_path, output, database),
        output,
        file_format,
    )


def _run_queries(inputs: Inputs, output: str, file_format: str) -> store.Version:
    queries = {
        name: partial(run_query, name, inputs, file_format=file_format)
        for name in QUERIES
    }
    return steps.run(inputs.ratings.sparkSession, queries, output)


def stage_inputs(
    spark: SparkSession,
    rating_path: str,
    movie_path: str,
    output: str,
    partitions: int | None = None,
) -> Inputs:
    """Stage the valid lines as Parquet under ``<output>/tables`` and return them, without using the catalog.

    Staging parses the text once for all queries, and skips parsing if the input files are unchanged.
    """
    sources = {RATING_LINES: rating_path, MOVIE_LINES: movie_path}.items()
    stage = partial(loading.stage, spark, partitions=partitions)
    tasks = (
        partial(stage, path, line_format, _table_folder(output, line_format))
        for line_format, path in sources
    )
    ratings, movies = run_concurrently(spark, tasks)
    invalid_lines = {
        RATING_LINES.name: ratings.notes["invalid_lines"],
        MOVIE_LINES.name: movies.notes["invalid_lines"],
    }
    return Inputs(
        *(
            loading.rows(version).drop(*parsing.LINEAGE_COLUMNS)
            for version in (ratings, movies)
        ),
        invalid_lines,
        partitions,
    )


def register_staged_tables(
    staged: Inputs, output: str, database: str = defaults.DATABASE
) -> Inputs:
    """Register and return the ratings and movies tables over the output of ``stage_inputs``."""
    spark = staged.ratings.sparkSession

    def register(line_format: LineFormat, table: str) -> DataFrame:
        version = store.require_latest_version(
            spark, _table_folder(output, line_format)
        )
        folder = f"{version.location(loading.LINES)}/outcome={parsing.LOADED}"
        files.make_folder(spark, folder)
        return catalog.register_table(
            spark, folder, line_format.schema, database, table
        )

    ratings = register(RATING_LINES, defaults.RATINGS_TABLE)
    movies = register(MOVIE_LINES, defaults.MOVIES_TABLE)
    return replace(staged, ratings=ratings, movies=movies)


def stage_and_register_inputs(
    spark: SparkSession,
    rating_path: str,
    movie_path: str,
    output: str,
    partitions: int | None = None,
    database: str = defaults.DATABASE,
) -> Inputs:
    """Stage both inputs and register the ratings and movies tables over them."""
    return register_staged_tables(
        stage_inputs(spark, rating_path, movie_path, output, partitions),
        output,
        database,
    )


def register_raw_tables(
    spark: SparkSession,
    rating_path: str,
    movie_path: str,
    output: str,
    database: str = defaults.DATABASE,
) -> Inputs:
    """Register the ratings and movies tables over the current raw files, treating every comma as a delimiter.

    An input that is a table of lines is first written back out as its source files under ``<output>/tables``.
    """

    def register(path: str, line_format: LineFormat, table: str) -> DataFrame:
        if not lines.is_table(path):
            return catalog.register_delimited_table(
                spark, path, line_format.schema, database, table
            )
        folder = _table_folder(output, line_format)
        return loading.stage_as_text(
            lines.read(spark, path), folder, line_format.schema, table, database
        )

    catalog.create_database(spark, database)
    ratings, movies = run_concurrently(
        spark,
        [
            partial(register, rating_path, RATING_LINES, defaults.RATINGS_TABLE),
            partial(register, movie_path, MOVIE_LINES, defaults.MOVIES_TABLE),
        ],
    )
    return Inputs(ratings, movies, invalid_lines={})


def _table_folder(output: str, line_format: LineFormat) -> str:
    return f"{output}/tables/{line_format.name}"


@scratch_cleanup_scope()
def run_query(
    name: str, inputs: Inputs, output: str, file_format: str = "parquet", **notes
) -> store.Version:
    """Run one of the ``QUERIES`` and publish its result. Any sort order is preserved across the output files."""
    return store.publish(
        QUERIES[name](inputs.movies, inputs.ratings), output, file_format, **notes
    )


def read_results(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest run's results as (query_no, title, rating, n_rows), with one row per distinct result row.

    Raises ``FailedQueriesError`` if any query failed, since a failure would otherwise look like an empty result.
    The successful queries' folders can still be read directly.
    """
    if (
        failures := store.read(spark, f"{output}/{steps.RUN_LOG}")
        .dropna(subset="error")
        .collect()
    ):
        raise FailedQueriesError(
            "; ".join(f"{row.step_name}: {row.error}" for row in failures)
        )
    results = [
        store.read(spark, f"{output}/{name}").withColumn("query_no", lit(query_no))
        for query_no, name in enumerate(QUERIES, start=1)
    ]
    empty_df = tables.create_local_df(
        spark, [], "query_no int, title string, rating double"
    )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        results,
        empty_df,
    )
    return combined_df.groupBy(*empty_df.columns).agg(count("*").alias("n_rows"))


def run_sql(
    movies: DataFrame,
    ratings: DataFrame,
    query: str,
    output: str,
    parameters: Mapping[str, object] | None = None,
    file_format: str = "parquet",
) -> store.Version:
    """Run a custom SQL query against the views from ``catalog.register_views`` and publish its result.

    ``parameters`` are bound to the query's ``:name`` markers as values, so they are never parsed as SQL. Output files
    cannot contain duplicate column names, so duplicates get a numeric suffix, as in ``movie_id_2``.
    """
    catalog.register_views(movies, ratings)
    result = movies.sparkSession.sql(query, dict(parameters or {}))
    return store.publish(
        result.toDF(*_make_names_unique(result.columns)), output, file_format, sql=query
    )


def _make_names_unique(names: list[str]) -> list[str]:
    original_names = {name.lower() for name in names}
    unique_names = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in unique_names or (
            suffix > 1 and candidate.lower() in original_names
        ):
            suffix += 1
            candidate = f"{name}_{suffix}"
        unique_names[candidate.lower()] = candidate
    return list(unique_names.values())
