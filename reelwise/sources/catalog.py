"""Register tables in the session's SQL catalog.

All tables are external, so registering or dropping one never modifies the underlying files.
"""

import datetime
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from reelwise import defaults
from reelwise.functions import fields
from reelwise.sources import files, lines, store, workspace

_TEXT_SUFFIX = "_text"

# Select all lines of a text table except each file's header. A scan cannot identify the header row, but rows are
# unordered, so dropping any identical line from that file is equivalent: count the n matches and emit n - 1. Headers
# are broadcast as two hashes per file, which is smaller than Spark's own file listing. No other lines are shuffled.
_LATER_LINES_SQL = f"""
WITH lines AS (
    SELECT _metadata.file_path AS path, _metadata.file_block_start AS split, value,
           xxhash64(_metadata.file_path) AS file, xxhash64(value) AS content
    FROM {{table}}),
first_lines AS (
    SELECT xxhash64(path) AS file, CASE WHEN path NOT RLIKE r'{lines.CONTINUATION_CHUNK_PATTERN}' THEN first(content) END AS content
    FROM lines WHERE split = 0 GROUP BY path)
SELECT /*+ BROADCAST(first_lines) */ value FROM lines ANTI JOIN first_lines USING (file, content)
UNION ALL
SELECT value
FROM (SELECT /*+ BROADCAST(first_lines) */ value, count(*) AS n
      FROM lines SEMI JOIN first_lines USING (file, content) GROUP BY file, value)
LATERAL VIEW explode(array_repeat(true, int(n) - 1)) copies"""


def _validate_identifier(name: str) -> str:
    """Validate an identifier and quote it for safe use in SQL."""
    if not re.fullmatch(r"\w+(\.\w+)?", name, re.ASCII):
        raise ValueError(f"Not a table or database name: {name!r}")
    return ".".join(f"`{part}`" for part in name.split("."))


def _build_location_clause(spark: SparkSession, folder: str) -> str:
    """Build a LOCATION clause from the folder's fully qualified, escaped path."""
    escaped_path = (
        files.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"


def create_database(spark: SparkSession, database: str = defaults.DATABASE) -> None:
    """Create the database if it does not exist. Its folder stays empty because its tables are external."""
    if not spark.catalog.databaseExists(_validate_identifier(database)):
        location = _build_location_clause(
            spark, workspace.new_scratch_path(spark, "database")
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_validate_identifier(database)} {location}"
        )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table or view if it exists, along with a view's backing text table. Data files are kept."""
    if not spark.catalog.tableExists(_validate_identifier(name)):
        return
    table_type = spark.catalog.getTable(_validate_identifier(name)).tableType
    if table_type not in ("EXTERNAL", "VIEW"):
        raise ValueError(
            f"{name} is a {table_type.lower()} table, whose data would be dropped with it"
        )
    spark.sql(
        f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {_validate_identifier(name)}"
    )
    if table_type == "VIEW":
        drop_table(spark, name + _TEXT_SUFFIX)


def register_stored_table(
    version: store.Version, stored_name: str, database: str, table: str
) -> DataFrame:
    """Register a table from a stored version, replacing any existing definition."""
    file_format = version.tables[stored_name]["format"]
    options = store.FORMAT_OPTIONS[file_format]
    folder = version.location(stored_name)
    schema = version.schema(stored_name)
    return register_table(
        version.spark, folder, schema, database, table, file_format, **options
    )


def register_table(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    database: str,
    table: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Register an external table over the files at a path, replacing any existing definition."""
    name = f"{database}.{table}"
    create_database(spark, database)
    drop_table(spark, name)
    return spark.catalog.createTable(
        _validate_identifier(name),
        files.qualify_path(spark, folder),
        file_format,
        schema,
        **options,
    )


def register_daily_table(
    spark: SparkSession,
    partition_paths: Mapping[datetime.date, str],
    column_types: Mapping[str, str],
    partition_column: str,
    database: str,
    table: str,
    label: str,
) -> DataFrame:
    """Register a date-partitioned table with one Parquet folder per day, replacing any existing definition.

    ``column_types`` defines the non-partition columns. Columns missing from a partition's files are read as null.
    ``label`` is a single word, stored as the table comment so that the table can be found through ``labels``.
    """
    name = f"{database}.{table}"
    create_database(spark, database)
    drop_table(spark, name)
    columns = "".join(
        f"`{column.replace('`', '``')}` {data_type}, "
        for column, data_type in column_types.items()
    )
    partition_key = _validate_identifier(partition_column)
    table_path = workspace.new_scratch_path(spark, "table")
    files.make_folder(spark, table_path)
    spark.sql(
        f"CREATE TABLE {_validate_identifier(name)} ({columns}{partition_key} date) USING parquet PARTITIONED BY ({partition_key}) "
        f"{_build_location_clause(spark, table_path)} COMMENT '{_validate_identifier(label).strip('`')}'"
    )
    if partition_paths:
        partition_specs = (
            f"PARTITION ({partition_key} = '{date.isoformat()}') {_build_location_clause(spark, path)}"
            for date, path in partition_paths.items()
        )
        spark.sql(
            f"ALTER TABLE {_validate_identifier(name)} ADD {' '.join(partition_specs)}"
        )
    return spark.table(_validate_identifier(name))


def labels(spark: SparkSession, database: str) -> dict[str, str | None]:
    """Map each table and view in the database to its label (the table comment), or None if it has none."""
    create_database(spark, database)
    return {
        table.name: table.description
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    }


def register_delimited_table(
    spark: SparkSession, folder: str, schema: StructType, database: str, table: str
) -> DataFrame:
    """Register a typed table over comma-delimited files, applying the schema on read. No lines are rejected.

    Each file's first line is skipped regardless of content, as are lines containing only spaces. Fields are mapped by
    position, and missing, empty or invalid values are read as null. Spark's CSV reader would parse ``NaN`` or
    ``1e3`` as numbers and skip a row after a blank header. To avoid this, the raw lines are registered as
    ``<table>_text``, and the table is a view that parses them.
    """
    name = f"{database}.{table}"
    create_database(spark, database)
    drop_table(spark, name)
    text_schema = StructType().add("value", "string")
    register_table(
        spark,
        folder,
        text_schema,
        database,
        table + _TEXT_SUFFIX,
        "text",
        recursiveFileLookup="true",
    )
    data_lines_sql = _LATER_LINES_SQL.format(
        table=_validate_identifier(name + _TEXT_SUFFIX)
    )
    split_sql = f"SELECT split(value, ',', {len(schema) + 1}) AS pieces FROM ({data_lines_sql}) WHERE trim(value) <> ''"
    columns = ", ".join(
        _build_cast_sql(f"get(pieces, {position})", column)
        for position, column in enumerate(schema)
    )
    spark.sql(
        f"CREATE VIEW {_validate_identifier(name)} AS SELECT {columns} FROM ({split_sql})"
    )
    return spark.table(_validate_identifier(name))


def _build_cast_sql(expr: str, column: StructField) -> str:
    name = _validate_identifier(column.name)
    data_type = column.dataType.simpleString()
    if data_type == "string":
        return f"nullif({expr}, '') AS {name}"
    pattern = fields.anchor_pattern(fields.VALUE_PATTERNS[data_type])
    return f"CASE WHEN {expr} RLIKE r'{pattern}' THEN try_cast({expr} AS {data_type}) END AS {name}"


def register_views(movies: DataFrame, ratings: DataFrame) -> None:
    """Register movies and ratings as temporary views under both their short and catalog names."""
    for name in ("movies", defaults.MOVIES_TABLE):
        movies.createOrReplaceTempView(name)
    for name in ("ratings", defaults.RATINGS_TABLE):
        ratings.createOrReplaceTempView(name)
