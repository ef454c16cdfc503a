"""Run a job's steps in sequence, continuing after failures."""

import logging
import time
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

from reelwise.sources import store, tables

log = logging.getLogger(__name__)

RUN_LOG = "run_log"
_RUN_LOG_SCHEMA = "step_no int, step_name string, status string, n_rows bigint, seconds double, error string"


class StepResult(NamedTuple):
    """A row of the run log. ``status`` is 'ok' with ``n_rows`` set, or 'failed' with ``error`` set."""

    step_no: int
    step_name: str
    status: str
    n_rows: int | None
    seconds: float
    error: str | None


def run(
    spark: SparkSession,
    steps: Mapping[str, Callable[[str], store.Version]],
    output: str,
) -> store.Version:
    """Run each step in order with ``<output>/<name>`` as its output path, and write the log to ``<output>/run_log``.

    Failed steps are listed under ``failed`` in the log's notes.
    """
    results = []
    for step_no, (name, step) in enumerate(steps.items(), start=1):
        start_time = time.monotonic()
        try:
            status, n_rows, error = "ok", step(f"{output}/{name}").read().count(), None
        except Exception as exc:
            log.exception("Step %s failed", name)
            status, n_rows, error = "failed", None, f"{type(exc).__name__}: {exc}"
        results.append(
            StepResult(
                step_no, name, status, n_rows, time.monotonic() - start_time, error
            )
        )
    failed_steps = [result.step_name for result in results if result.error]
    return store.publish(
        tables.create_local_df(spark, results, _RUN_LOG_SCHEMA).coalesce(1),
        f"{output}/{RUN_LOG}",
        failed=failed_steps,
    )
