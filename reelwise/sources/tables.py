"""Readers for a data directory containing one ``<name>.parquet`` file or directory per table."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise import defaults
from reelwise.sources import files, schemas


def path(data_dir: str, name: str) -> str:
    """Return the table's Parquet path."""
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
        path(data_dir, name)
    )


def read_all(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read(spark, data_dir, name) for name in names]


def read_stream(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream.

    ``bytes_per_batch`` splits a backlog into micro-batches to limit reprocessing after a restart.
    """
    if not files.exists(spark, path(data_dir, name)):
        raise FileNotFoundError(f"There is no table at {path(data_dir, name)}")
    # The file source treats a plain path as a directory; a glob also matches single-file tables.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(schemas.SCHEMAS_BY_TABLE[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(pattern)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without executing it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no Python worker to read."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_user_profile(
    spark: SparkSession,
    user_id: int = defaults.NEW_USER_ID,
    profile: Iterable[tuple[int, float]] = defaults.NEW_USER_PROFILE,
) -> DataFrame:
    """Create a ratings DataFrame from one user's (movie_id, rating) pairs."""
    rows = [(user_id, movie_id, float(rating)) for movie_id, rating in profile]
    return create_local_df(spark, rows, schemas.PROFILES)
