"""Command-line interface with one subcommand per job."""

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelwise import defaults
from reelwise.jobs import (
    baseline,
    crawl,
    loading,
    merges,
    recommender,
    release,
    run_all,
    saved_queries,
    sizing,
)
from reelwise.operators import als, quality
from reelwise.operators.parsing import MOVIE_LINES, RATING_LINES
from reelwise.plans import all_plans
from reelwise.session import build_session
from reelwise.sources import lines, store
from reelwise.sources.workspace import scratch_cleanup_scope

_LINE_FORMATS = {
    line_format.name: line_format for line_format in (RATING_LINES, MOVIE_LINES)
}
_SHOWN_ROWS = 50
_SHOWN_WIDTH = 80

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 if a step failed or the input was rejected."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("reelwise")
    logger.setLevel(logging.INFO if arguments.verbose else logging.WARNING)
    spark = build_session(f"reelwise {arguments.command}")
    if not arguments.verbose:
        spark.sparkContext.setLogLevel("ERROR")
    try:
        with scratch_cleanup_scope():
            return arguments.run(spark, arguments)
    except (loading.MalformedLineError, recommender.UntrainedProfileError) as error:
        logger.error("%s", error)
        return 1


def _run_recommend(spark: SparkSession, arguments: Arguments) -> int:
    """Train on the ratings and a new user's profile, and list the best movies that they have not seen."""
    settings = als.Settings(
        arguments.rank, arguments.iterations, arguments.penalty, arguments.seed
    )
    request = recommender.Request(
        arguments.user_id,
        arguments.profile,
        arguments.top,
        arguments.min_ratings,
        arguments.split_seed,
        settings,
    )
    return _print_report(
        recommender.run(spark, *_get_paths(arguments), arguments.partitions, request)
    )


def _run_baseline(spark: SparkSession, arguments: Arguments) -> int:
    """List the titles of a genre with the highest mean rating."""
    return _print_report(
        baseline.run(
            spark,
            *_get_paths(arguments),
            arguments.partitions,
            arguments.genre,
            arguments.top,
        )
    )


def _run_saved_queries(spark: SparkSession, arguments: Arguments) -> int:
    """Register both inputs as tables and store the results of the seven saved queries."""
    if arguments.as_they_lie:
        return _print_report(
            saved_queries.run_in_place(
                spark, *_get_paths(arguments), arguments.database, arguments.format
            )
        )
    run_log = saved_queries.run(
        spark,
        *_get_paths(arguments),
        arguments.partitions,
        arguments.database,
        arguments.format,
    )
    return _print_report(run_log)


def _run_all(spark: SparkSession, arguments: Arguments) -> int:
    """Run the recommender, the baseline and the saved queries, continuing if a step fails."""
    return _print_report(
        run_all.run(spark, *_get_paths(arguments), arguments.partitions)
    )


def _run_sql(spark: SparkSession, arguments: Arguments) -> int:
    """Run a custom SQL query against the movies and ratings tables, and store its result."""
    if arguments.as_they_lie:
        inputs = saved_queries.register_raw_tables(
            spark, *_get_paths(arguments), arguments.database
        )
    else:
        inputs = saved_queries.stage_and_register_inputs(
            spark, *_get_paths(arguments), arguments.partitions, arguments.database
        )
    output = f"{arguments.output}/{arguments.name}"
    parameters = dict(arguments.set)
    version = saved_queries.run_sql(
        inputs.movies,
        inputs.ratings,
        arguments.text,
        output,
        parameters,
        arguments.format,
    )
    return _print_report(version)


def _run_sizing(spark: SparkSession, arguments: Arguments) -> int:
    """Benchmark the recommender and the baseline at several partition counts."""
    return _print_report(
        sizing.run(spark, *_get_paths(arguments), arguments.partitions)
    )


def _run_validate(spark: SparkSession, arguments: Arguments) -> int:
    """Report which raw files would fail a strict load, and at which line."""
    validation_df = quality.validate_files(
        lines.read(spark, arguments.files), _LINE_FORMATS[arguments.kind]
    )
    version = store.publish(validation_df, arguments.output)
    failed_df = version.read().filter("NOT passed")
    _print_report(version, failed_df)
    return int(not failed_df.isEmpty())


def _run_load(spark: SparkSession, arguments: Arguments) -> int:
    """Load raw files into a typed table, and show the rejected lines."""
    raw_df = lines.read(spark, arguments.files)
    version = loading.load(
        raw_df, _LINE_FORMATS[arguments.kind], arguments.output, arguments.strict
    )
    return _print_report(version, loading.rejected(version))


def _merge(spark: SparkSession, arguments: Arguments) -> int:
    """Upsert raw files into the table that is stored in the output folder."""
    merge = (
        merges.merge_ratings
        if arguments.kind == RATING_LINES.name
        else merges.merge_movies
    )
    version = merge(lines.read(spark, arguments.files), arguments.output)
    return _print_report(version, version.read().groupBy("change").count())


def _run_release(spark: SparkSession, arguments: Arguments) -> int:
    """Merge a batch of ratings, train a candidate model, and promote it if it outperforms the live model."""
    return _print_report(
        release.run(
            lines.read(spark, arguments.files), arguments.output, arguments.first_model
        )
    )


def _run_crawl(spark: SparkSession, arguments: Arguments) -> int:
    """Refresh a landing area's catalog and SQL tables, and show their columns."""
    area = crawl.Area.at(spark, arguments.files)
    version = crawl.refresh_catalog(area, arguments.output, arguments.day)
    crawl.register_tables(
        version, area, f"{arguments.output}/tables", arguments.database
    )
    return _print_report(version, version.read("columns").orderBy("folder", "ordinal"))


def _run_plan(spark: SparkSession, arguments: Arguments) -> int:
    """Run a predefined plan on a data folder."""
    plan = all_plans()[arguments.name]
    if "output" in inspect.signature(plan).parameters:
        result_df = plan(spark, arguments.data, output=arguments.output)
    else:
        result_df = store.publish(plan(spark, arguments.data), arguments.output).read()
    result_df.show(_SHOWN_ROWS, _SHOWN_WIDTH)
    return 0


def _get_paths(arguments: Arguments) -> tuple[str, str, str]:
    return arguments.ratings, arguments.movies, arguments.output


def _print_report(version: store.Version, display_df: DataFrame | None = None) -> int:
    (version.read() if display_df is None else display_df).show(
        _SHOWN_ROWS, _SHOWN_WIDTH
    )
    for name, value in {"stored_in": version.path, **version.notes}.items():
        print(f"{name}: {json.dumps(value)}")
    return int(bool(version.notes.get("failed")))


def _parse_rating(text: str) -> tuple[int, float]:
    movie_id, _, rating = text.partition(":")
    try:
        return int(movie_id), float(rating)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not MOVIE:STARS, such as 260:4.5"
        ) from None


def _parse_parameter(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelwise", description="Movie rating analytics and recommendations."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], int]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--output", required=True, help="the folder to store results in"
        )
        subparser.add_argument(
            "--verbose", action="store_true", help="log progress and Spark's warnings"
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_job_command(
        name: str, handler: Callable, partitions_nargs: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--ratings",
            required=True,
            help="a file or folder of user,movie,stars,time lines",
        )
        subparser.add_argument(
            "--movies",
            required=True,
            help="a file or folder of movie,title,genres lines",
        )
        subparser.add_argument(
            "--partitions",
            type=int,
            nargs=partitions_nargs,
            help="how many tasks share the input",
        )
        return subparser

    def add_ingest_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("kind", choices=_LINE_FORMATS)
        subparser.add_argument("files", help="a raw file or a folder of them")
        return subparser

    recommend_parser = add_job_command("recommend", _run_recommend)
    baseline_parser = add_job_command("baseline", _run_baseline)
    for subparser in (recommend_parser, baseline_parser):
        subparser.add_argument(
            "--top", type=int, default=defaults.TOP_K, help="the length of the list"
        )
    baseline_parser.add_argument("--genre", default=defaults.GENRE)
    recommend_parser.add_argument("--user-id", type=int, default=defaults.NEW_USER_ID)
    recommend_parser.add_argument(
        "--profile",
        type=_parse_rating,
        nargs="+",
        default=defaults.NEW_USER_PROFILE,
        metavar="MOVIE:STARS",
    )
    recommend_parser.add_argument(
        "--min-ratings", type=int, default=defaults.MIN_RATINGS
    )
    recommend_parser.add_argument("--split-seed", type=int, default=defaults.SPLIT_SEED)
    recommend_parser.add_argument("--rank", type=int, default=defaults.RANK)
    recommend_parser.add_argument("--iterations", type=int, default=defaults.ITERATIONS)
    recommend_parser.add_argument("--penalty", type=float, default=defaults.REG_PARAM)
    recommend_parser.add_argument("--seed", type=int, default=defaults.MODEL_SEED)

    queries_parser = add_job_command("saved-queries", _run_saved_queries)
    sql_parser = add_job_command("sql", _run_sql)
    for subparser in (queries_parser, sql_parser):
        subparser.add_argument("--database", default=defaults.DATABASE)
        subparser.add_argument(
            "--format", choices=store.FORMAT_OPTIONS, default="parquet"
        )
        subparser.add_argument(
            "--as-they-lie",
            action="store_true",
            help="query the files in place, split at every comma",
        )
    sql_parser.add_argument("text", help="a query, which may have :name markers")
    sql_parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="bind a marker",
    )
    sql_parser.add_argument(
        "--name", default="sql", help="the result's folder below the output folder"
    )

    add_job_command("run-all", _run_all)
    add_job_command("size", _run_sizing, partitions_nargs="+")
    add_ingest_command("validate", _run_validate)
    add_ingest_command("load", _run_load).add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )
    add_ingest_command("merge", _merge)

    crawl_parser = add_command("crawl", _run_crawl)
    crawl_parser.add_argument(
        "files", help="the landing area, with files at <folder>/day=<yyyy-mm-dd>/<name>"
    )
    crawl_parser.add_argument(
        "--day",
        type=datetime.date.fromisoformat,
        help="crawl this day in place of all new files",
    )
    crawl_parser.add_argument(
        "--database",
        default=crawl.DATABASE,
        help="where to declare a table for each folder",
    )

    release_parser = add_command("release", _run_release)
    release_parser.add_argument("files", help="a raw rating file or a folder of them")
    release_parser.add_argument(
        "--first-model",
        required=True,
        help="the folder of the model to beat on the first run",
    )

    plan_parser = add_command("plan", _run_plan)
    plan_parser.add_argument(
        "name", choices=sorted(all_plans()), metavar="NAME", help="one of %(choices)s"
    )
    plan_parser.add_argument(
        "--data", required=True, help="a folder with one <table>.parquet per table"
    )
    return parser
