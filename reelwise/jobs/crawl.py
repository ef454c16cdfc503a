"""Catalog the landing area, register its folders as SQL tables, and merge a folder into a persistent table.

The stored catalog consists of ``tables``, ``columns`` and ``partitions``. These are derived from two state tables,
``files`` and ``profiles``, which track per-file metadata so that a daily crawl parses only new and changed files.
"""

import datetime
import re
import uuid
from collections.abc import Callable, Container, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    explode,
    lit,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from reelwise.operators import landing
from reelwise.operators.joins import lookup_join, with_size_stats
from reelwise.operators.parsing import LINEAGE_COLUMNS
from reelwise.sources import catalog, files, lines, store, tables
from reelwise.sources.workspace import scratch_cleanup_scope, materialize
from reelwise.threads import run_concurrently

DATABASE = "landing"

# Label for the SQL tables that the crawler owns and may therefore replace or drop.
CRAWLED = "crawled"

_BATCH = "_batch"
_MERGED_FILES_SCHEMA = "file_path string, fingerprint bigint, names array<string>"


class Area(NamedTuple):
    """A landing area's current (file_path, fingerprint) listing, with a line reader for selected files or all files."""

    files: DataFrame
    lines_of: Callable[[DataFrame | None], DataFrame]

    @classmethod
    def of(cls, landed: "DataFrame | Area") -> "Area":
        """Wrap a DataFrame of lines as an ``Area``. Detecting changed files requires a full scan."""
        if isinstance(landed, cls):
            return landed

        def read_lines(files_df: DataFrame | None) -> DataFrame:
            if files_df is None:
                return landed
            return lookup_join(
                landed,
                with_size_stats(files_df.select("file_path"), "files"),
                "file_path",
                "left_semi",
            )

        return cls(landing.list_files(landed), read_lines)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Area":
        """Create an ``Area`` from a path.

        Text files are fingerprinted by size and modification time, so unchanged files are never opened.
        """
        if lines.is_table(path):
            return cls.of(lines.read(spark, path))

        def read_lines(files_df: DataFrame | None) -> DataFrame:
            file_paths = (
                None
                if files_df is None
                else [name for (name,) in files_df.select("file_path").collect()]
            )
            return lines.read_text_files(spark, path, file_paths)

        return cls(lines.list_text_files(spark, path), read_lines)


@scratch_cleanup_scope()
def refresh_catalog(
    landed: DataFrame | Area,
    catalog_folder: str,
    day: datetime.date | None = None,
    database: str = DATABASE,
) -> store.Version:
    """Incrementally refresh the catalog from the full landing area, given as an ``Area`` or a DataFrame of lines.

    By default, all unregistered files are crawled. If ``day`` is set, that day's files are crawled instead, even if
    already registered. Changed files are always recrawled. Deleted files are removed from the catalog, along with any
    partitions, columns and tables left without a file. The catalog is also registered in the SQL ``database``.
    """
    files_df, read_lines = Area.of(landed)
    spark = files_df.sparkSession
    previous_version = store.find_latest_version(spark, catalog_folder)
    is_target_day = landing.landed_on() == lit(day)
    if previous_version:
        files_df = files_df.join(
            previous_version.read("files").withColumnRenamed("fingerprint", "known_as"),
            "file_path",
            "left",
        )
        is_registered = col("known_as").isNotNull()
        needs_crawl = (col("known_as") != col("fingerprint")) | (
            is_target_day if day else ~is_registered
        )
        files_df = materialize(
            files_df.withColumn("due", needs_crawl.eqNullSafe(True)).filter(
                is_registered | col("due")
            ),
            "files",
        )
        retained_profiles_df = previous_version.read("profiles").join(
            files_df.filter(~col("due")), "file_path", "left_semi"
        )
        profiles_df = retained_profiles_df.unionByName(
            landing.profile_columns(read_lines(files_df.filter("due")))
        )
    elif day:
        files_df, profiles_df = files_df.filter(is_target_day), landing.profile_columns(
            read_lines(files_df.filter(is_target_day))
        )
    else:
        profiles_df = landing.profile_columns(read_lines(None))

    with store.new_version(spark, catalog_folder) as version:
        files_df, profiles_df = version.write_all(
            files=files_df.select("file_path", "fingerprint"), profiles=profiles_df
        )
        columns_df = landing.merge_schemas(profiles_df)
        partitions_df = landing.partitions(files_df, profiles_df)
        version.write_all(
            tables=landing.tables(files_df, columns_df),
            columns=columns_df,
            partitions=partitions_df,
        )
    for name in ("tables", "columns", "partitions"):
        catalog.register_stored_table(version, name, database, name)
    return version


def read_table(
    crawled: store.Version, landed: DataFrame | Area, folder: str
) -> DataFrame:
    """Read a folder's registered files as one table, applying the merged, inferred schema to every partition."""
    columns_df = (
        crawled.read("columns").filter(col("folder") == folder).orderBy("ordinal")
    )
    column_types = dict(columns_df.select("column_name", "data_type").collect())
    lines_df = Area.of(landed).lines_of(
        crawled.read("files").filter(landing.folder() == folder)
    )
    return landing.align_to_schema(
        lines_df,
        landing.extract_headers(lines_df),
        landing.extend_column_mapping({}, column_types),
    )


@scratch_cleanup_scope()
def register_tables(
    crawled: store.Version,
    landed: DataFrame | Area,
    output: str,
    database: str = DATABASE,
) -> store.Version:
    """Register each folder of an up-to-date crawl as a typed SQL table, partitioned by ``landed_on``.

    Files without a landing date are skipped. Rows are stored as Parquet under ``output``, and a partition is rewritten
    only if one of its files or their column types has changed. Each table is named after its folder, with underscores
    replacing invalid characters or appended to avoid name collisions. Crawled tables with no remaining files are
    dropped. The version's notes record each folder's ``table`` and its ``columns``, keyed by header name.
    """
    spark, area = crawled.spark, Area.of(landed)
    previous_version = store.find_latest_version(spark, output)
    labels = catalog.labels(spark, database)
    used_names = {name for name, label in labels.items() if label != CRAWLED}
    crawled_folders = _folders(crawled)
    table_names = {}
    for folder in crawled_folders:
        table_names[folder] = _unique_table_name(folder, used_names)
        used_names.add(table_names[folder])

    def convert_to_parquet(folder: str) -> tuple[str, dict]:
        column_mapping, fingerprints = crawled_folders[folder]
        existing_partitions = (
            previous_version.notes.get(folder, {}).get("days", {})
            if previous_version
            else {}
        )
        partitions = {
            day: partition
            for day, partition in existing_partitions.items()
            if partition["source"] == fingerprints.get(day)
        }
        if pending_days := sorted(fingerprints.keys() - partitions.keys()):
            is_pending = (landing.folder() == folder) & landing.landed_on().cast(
                "string"
            ).isin(pending_days)
            lines_df = area.lines_of(crawled.read("files").filter(is_pending))
            batch_df = landing.align_to_schema(
                lines_df, landing.extract_headers(lines_df), column_mapping
            ).drop(*LINEAGE_COLUMNS)
            location = f"{output}/data/{_new_batch_id()}"
            batch_df.write.partitionBy("landed_on").parquet(location)
            partitions |= {
                day: {
                    "source": fingerprints[day],
                    "folder": f"{location}/landed_on={day}",
                }
                for day in pending_days
            }
        return folder, {
            "table": table_names[folder],
            "columns": column_mapping,
            "days": partitions,
        }

    with store.new_version(spark, output) as version:
        version.notes.update(
            run_concurrently(
                spark,
                (partial(convert_to_parquet, folder) for folder in crawled_folders),
            )
        )

    for entry in version.notes.values():
        partition_paths = {
            datetime.date.fromisoformat(day): partition["folder"]
            for day, partition in entry["days"].items()
        }
        column_types = dict(entry["columns"].values())
        catalog.register_daily_table(
            spark,
            partition_paths,
            column_types,
            "landed_on",
            database,
            entry["table"],
            CRAWLED,
        )
    for name in labels.keys() - used_names:
        catalog.drop_table(spark, f"{database}.{name}")
    return version


def _folders(crawled: store.Version) -> dict[str, tuple[dict, dict[str, str]]]:
    """Return each folder's column mapping and per-day fingerprints for change detection, ignoring undated files."""
    profiles_df = crawled.read("profiles").filter(landing.landed_on().isNotNull())
    types_by_folder = {}
    for column in (
        landing.merge_schemas(profiles_df).orderBy("folder", "ordinal").collect()
    ):
        types_by_folder.setdefault(column.folder, {})[
            column.column_name
        ] = column.data_type
    folder_metadata = {
        folder: (landing.extend_column_mapping({}, column_types), {})
        for folder, column_types in types_by_folder.items()
    }
    partitions_df = (
        profiles_df.join(crawled.read("files"), "file_path")
        .groupBy(
            landing.folder().alias("folder"),
            landing.landed_on().cast("string").alias("day"),
        )
        .agg(
            bit_xor(xxhash64("fingerprint", "position")),
            sort_array(collect_set("column_name")),
        )
    )
    for folder, day, digest, column_names in partitions_df.collect():
        column_mapping, fingerprints = folder_metadata[folder]
        fingerprints[day] = repr((digest, *map(column_mapping.get, column_names)))
    return folder_metadata


def _new_batch_id() -> str:
    return f"b{uuid.uuid4().hex}"


def _unique_table_name(folder: str, used_names: Container[str]) -> str:
    name = re.sub(r"\W", "_", folder.lower(), flags=re.ASCII)
    while name in used_names:
        name += "_"
    return name


@scratch_cleanup_scope()
def merge_folder(
    landed: DataFrame | Area,
    table_folder: str,
    folder: str = "ratings",
    known_columns: Mapping[str, tuple[str, str]] = landing.RATING_COLUMNS,
    max_columns: int | None = None,
) -> store.Version:
    """Merge a landing folder's new and changed files into a table partitioned by ``landed_on``.

    A changed file's rows replace its previous rows, and rows from deleted files are retained. Header names missing from
    ``known_columns`` are added as string columns, so later values cannot cause type conflicts. Only partitions with a
    changed file are rewritten; ``read_merged`` reads the others with the table's latest schema. If ``max_columns`` is
    set, exceeding that many distinct header names raises ``ValueError``, since the files probably lack header rows.
    """
    files_df, read_lines = Area.of(landed)
    spark = files_df.sparkSession
    previous_version = store.find_latest_version(spark, table_folder)
    merged_files_df = (
        previous_version.read("files")
        if previous_version
        else tables.create_local_df(spark, [], _MERGED_FILES_SCHEMA)
    )
    files_df = files_df.filter(col("file_path").startswith(f"{folder}/"))
    pending_files_df = materialize(
        files_df.join(merged_files_df, ["file_path", "fingerprint"], "left_anti"),
        "due-files",
    )
    lines_df = read_lines(pending_files_df)
    pending_files_df = materialize(
        pending_files_df.join(landing.extract_headers(lines_df), "file_path", "left"),
        "due-layouts",
    )
    changed_files_df = merged_files_df.join(pending_files_df, "file_path", "left_semi")
    merged_files_df = merged_files_df.join(
        pending_files_df, "file_path", "left_anti"
    ).unionByName(pending_files_df.drop("header"))

    header_names = {
        name
        for (name,) in merged_files_df.select(explode("names")).distinct().collect()
    }
    if max_columns is not None and len(header_names) > max_columns:
        raise ValueError(
            f"The files name {len(header_names)} different columns. Do they have headers?"
        )
    column_mapping = (
        previous_version.notes["columns"] if previous_version else known_columns
    )
    column_mapping = {
        name: column
        for name, column in column_mapping.items()
        if name in header_names or name in known_columns
    }
    column_mapping = landing.extend_column_mapping(
        column_mapping, dict.fromkeys(sorted(header_names), "string"), [_BATCH]
    )
    batch_df = landing.align_to_schema(
        lines_df, pending_files_df.drop("fingerprint"), column_mapping
    )
    partition_paths = []
    if previous_version:
        changed_days = [
            day
            for (day,) in changed_files_df.select(landing.landed_on())
            .distinct()
            .collect()
        ]
        stale_paths = [
            path
            for path in previous_version.notes["parts"]
            if _parse_partition_date(path) in changed_days
        ]
        partition_paths = [
            path for path in previous_version.notes["parts"] if path not in stale_paths
        ]
        existing_df = _read_partitions(
            spark, table_folder, stale_paths, batch_df.schema
        )
        batch_df = batch_df.unionByName(
            lookup_join(
                existing_df,
                pending_files_df.select("file_path"),
                "file_path",
                "left_anti",
            )
        )

    batch_dir = f"{_BATCH}={_new_batch_id()}"
    with store.new_version(spark, table_folder) as version:
        batch_df.write.partitionBy("landed_on").parquet(
            f"{table_folder}/data/{batch_dir}"
        )
        partition_paths += [
            f"{batch_dir}/{name}"
            for name in files.list_names(spark, f"{table_folder}/data/{batch_dir}")
            if "=" in name
        ]
        version.write("files", merged_files_df)
        version.notes.update(
            columns=column_mapping,
            parts=partition_paths,
            schema=batch_df.schema.jsonValue(),
        )
    return version


def read_merged(spark: SparkSession, table_folder: str) -> DataFrame:
    """Read the table maintained by ``merge_folder``. Filters on ``landed_on`` use partition pruning."""
    metadata = store.require_latest_version(spark, table_folder).notes
    return _read_partitions(
        spark, table_folder, metadata["parts"], StructType.fromJson(metadata["schema"])
    )


def _read_partitions(
    spark: SparkSession,
    table_folder: str,
    partition_paths: list[str],
    schema: StructType,
) -> DataFrame:
    """Read the given partition folders, each of which holds one day of one batch."""
    if not partition_paths:
        return tables.create_local_df(spark, [], schema)
    reader = spark.read.schema(schema).option("basePath", f"{table_folder}/data")
    return reader.parquet(
        *(f"{table_folder}/data/{path}" for path in partition_paths)
    ).drop(_BATCH)


def _parse_partition_date(partition_path: str) -> datetime.date | None:
    day = partition_path.rpartition("=")[2]
    return datetime.date.fromisoformat(day) if day[0].isdigit() else None
