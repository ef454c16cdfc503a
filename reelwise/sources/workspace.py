"""Scratch tables in a shared folder accessible to every node in the cluster."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of values to restore, one for each active ``shuffle_cleanup_scope``.
_saved_cleanup_settings: dict[SparkSession, list[str]] = {}
_cleanup_lock = threading.Lock()

_scoped_scratch_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "written_in_scope"
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return _get_local_temp_folder(sc.applicationId)


@cache
def _get_local_temp_folder(application: str) -> str:
    return tempfile.mkdtemp(prefix=f"reelwise-{application}-")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in this application's scratch folder."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/reelwise-{app_id}/{name}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return ``output`` if provided, otherwise a new scratch path."""
    return output or new_scratch_path(spark, name)


def materialize(table: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write a table to the shared folder and read it back.

    The result has no lineage, survives executor loss, and gives Spark size statistics for choosing a join
    strategy. Set ``large_rows`` to write one file per row when rows are many megabytes each, since Parquet
    readers and writers would otherwise buffer hundreds of them.
    """
    return _write_and_read(
        table, new_scratch_path(table.sparkSession, name), large_rows
    )


class ScratchTables:
    """Manage an iterative job's scratch tables. If ``keep`` is set, retain only that many of the most recent."""

    def __init__(self, spark: SparkSession, keep: int | None = None):
        self._spark, self._keep = spark, keep
        self._folders: list[str] = []

    def materialize(
        self, table: DataFrame, name: str, large_rows: bool = False
    ) -> DataFrame:
        """Materialize a table like the module-level ``materialize``, then apply the retention limit."""
        folder = new_scratch_path(self._spark, name)
        self._folders.append(folder)
        materialized_df = _write_and_read(table, folder, large_rows)
        if self._keep is not None:
            self.clear(self._keep)
        return materialized_df

    def clear(self, keep: int = 0) -> None:
        """Delete the tables written by this instance, oldest first, until at most ``keep`` remain."""
        while len(self._folders) > keep:
            files.remove_owned_folder(self._spark, self._folders.pop(0))


@contextmanager
def scratch_cleanup_scope() -> Iterator[None]:
    """Delete the scratch tables written within a block or decorated function when it exits.

    Use this for work that persists its result elsewhere, such as a job or a streaming micro-batch.
    """
    scratch_paths = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for spark, folder in scratch_paths:
            files.remove_owned_folder(spark, folder)


@contextmanager
def shuffle_cleanup_scope(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query until the last active scope in any thread exits.

    Otherwise shuffle files remain until the JVM runs garbage collection, and can fill the disk during a long job.
    """
    with _cleanup_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(
                _SHUFFLE_CLEANUP_SETTING, _saved_cleanup_settings[spark].pop()
            )
            if not _saved_cleanup_settings[spark]:
                del _saved_cleanup_settings[spark]


def _write_and_read(table: DataFrame, folder: str, large_rows: bool) -> DataFrame:
    _scoped_scratch_paths.get([]).append((table.sparkSession, folder))
    table.write.option("maxRecordsPerFile", 1 if large_rows else 0).parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
