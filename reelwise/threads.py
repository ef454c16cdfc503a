"""Run independent Spark jobs concurrently to use otherwise idle cores."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENCY = 5


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], object]],
    max_workers: int = MAX_CONCURRENCY,
) -> list:
    """Run the jobs and return their results in order. Threads inherit the caller's job group and cleanup scope."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
