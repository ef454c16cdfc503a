"""Single entry point for the recommender, the baseline and the seven saved queries."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import SparkSession

from reelwise.jobs import baseline, recommender, saved_queries, steps
from reelwise.jobs.loading import Inputs
from reelwise.sources import files, store


def run(
    spark: SparkSession,
    rating_path: str,
    movie_path: str,
    output: str,
    partitions: int | None = None,
) -> store.Version:
    """Run the nine steps in order, each writing to its own folder under ``output``, and return the run log.

    If a step fails, the failure is recorded and the remaining steps still run. Inputs are parsed once for all steps,
    and only the queries need the SQL catalog. Reruns are idempotent: steps whose stored result matches the input
    fingerprints are skipped, so an interrupted or failed run resumes without duplicating output.
    """

    @cache
    def get_input_fingerprints() -> list[str]:
        return [files.fingerprint(spark, path) for path in (rating_path, movie_path)]

    @cache
    def get_staged_inputs() -> Inputs:
        return saved_queries.stage_inputs(
            spark, rating_path, movie_path, output, partitions
        )

    @cache
    def get_registered_inputs() -> Inputs:
        return saved_queries.register_staged_tables(get_staged_inputs(), output)

    def run_if_stale(
        job: Callable[..., store.Version], get_inputs: Callable[[], Inputs], folder: str
    ) -> store.Version:
        latest = store.find_latest_version(spark, folder)
        return (
            latest
            if latest and latest.notes.get("source") == get_input_fingerprints()
            else job(get_inputs(), folder, source=get_input_fingerprints())
        )

    jobs = {
        "recommender": (recommender.run_on, get_staged_inputs),
        "baseline": (baseline.run_on, get_staged_inputs),
    }
    jobs.update(
        {
            name: (partial(saved_queries.run_query, name), get_registered_inputs)
            for name in saved_queries.QUERIES
        }
    )
    return steps.run(
        spark, {name: partial(run_if_stale, *job) for name, job in jobs.items()}, output
    )
