"""Schema and partition discovery for a landing area of CSV files whose headers evolve over time.

Files are stored at ``<folder>/day=<yyyy-mm-dd>/<name>``: each folder is a table and each day is a partition. Column
names are the comma-separated header fields, trimmed of spaces and lower-cased; duplicate names resolve to the first
occurrence. A *data line* is a non-empty line after the header that differs from it and has the same field count when
parsed as quoted CSV. Spark's CSV reader is unsuitable because it applies one header to all files and matches by position.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract,
    row_number,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from reelwise.functions import fields
from reelwise.operators.joins import lookup_join
from reelwise.operators.parsing import LINEAGE_COLUMNS, headers

# Candidate types for inference, narrowest first. A column gets the first that fits all its values, falling back to 'string'.
TYPES = ("bigint", "double", "boolean")

# Column mapping for landed rating files: header name -> (table column, type).
RATING_COLUMNS = {
    "user_id": ("user_id", "bigint"),
    "movie_id": ("movie_id", "bigint"),
    "rating": ("rating", "double"),
    "timestamp": ("rated_at", "bigint"),
    "device": ("device", "string"),
    "verified": ("verified", "boolean"),
    "review": ("review", "string"),
}


def folder() -> Column:
    """Extract the table folder: the part of file_path before the first slash."""
    return substring_index("file_path", "/", 1)


def landed_on() -> Column:
    """Extract the partition date from file_path; null if the path does not match the layout or the date is invalid."""
    pattern = fields.anchor_pattern(
        r"[^/]+/day=((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+"
    )
    return regexp_extract("file_path", pattern, 1).try_cast("date")


def list_files(lines: DataFrame) -> DataFrame:
    """Return each file_path with a content ``fingerprint`` for change detection, without parsing any lines."""
    return lines.groupBy("file_path").agg(
        bit_xor(xxhash64(*LINEAGE_COLUMNS, "line_text")).alias("fingerprint")
    )


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return (file_path, header, names) for each file that has a header."""
    names = transform(fields.split_plain(col("header")), lambda name: lower(trim(name)))
    return headers(lines).withColumn("names", names)


def data_lines(lines: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Return the data lines joined to ``file_headers``, with their raw, still-quoted fields in ``pieces``."""
    body_lines = lines.filter((col("line_no") > 1) & (col("line_text") != ""))
    with_header = lookup_join(
        body_lines, file_headers.withColumn("width", size("names")), "file_path"
    )
    # Explode a single-element array so each line is split once; filtering on an alias would evaluate the split twice.
    tokenized = with_header.withColumn(
        "pieces", explode(array(fields.split_quoted(col("line_text"))))
    )
    return tokenized.filter(
        (col("line_text") != col("header")) & (size("pieces") == col("width"))
    )


def profile_columns(lines: DataFrame) -> DataFrame:
    """Profile all values in a single pass, returning one row per file and column.

    The output has file_path, column_name, position, n_rows (data lines in the file), n_values (non-empty values),
    and ``all_<type>`` for each of ``TYPES``. Profiles of different files are independent and can be unioned.
    """
    file_headers = extract_headers(lines)
    column_positions = (
        file_headers.select(
            "file_path", posexplode("names").alias("position", "column_name")
        )
        .groupBy("file_path", "column_name")
        .agg(F.min("position").alias("position"))
    )
    value = col("value")
    narrowest_type = when(value.isNull(), None)
    for data_type in TYPES:
        narrowest_type = narrowest_type.when(
            fields.has_type(value, data_type), data_type
        )
    value_stats = (
        data_lines(lines, file_headers)
        .select("file_path", posexplode("pieces").alias("position", "piece"))
        .withColumn("value", fields.unquote(col("piece")))
        .withColumn("narrowest", narrowest_type.otherwise("string"))
        .groupBy("file_path", "position")
        .agg(
            count("*").alias("n_rows"),
            count("narrowest").alias("n_values"),
            bool_and(col("narrowest") == "bigint").alias("all_bigint"),
            bool_and(col("narrowest").isin("bigint", "double")).alias("all_double"),
            bool_and(col("narrowest") == "boolean").alias("all_boolean"),
        )
    )
    return column_positions.join(value_stats, ["file_path", "position"], "left").fillna(
        0, ["n_rows", "n_values"]
    )


def merge_schemas(profiles: DataFrame) -> DataFrame:
    """Merge column profiles into one schema per folder: (folder, column_name, data_type, n_files, n_values, ordinal).

    ``ordinal`` orders columns by first appearance, so new columns are appended to the schema.
    """
    data_type = coalesce(
        *(when(bool_and(f"all_{name}"), name) for name in TYPES), lit("string")
    )
    columns = profiles.groupBy(folder().alias("folder"), "column_name").agg(
        data_type.alias("data_type"),
        count("*").alias("n_files"),
        F.sum("n_values").alias("n_values"),
        F.min(struct("file_path", "position")).alias("first_seen"),
    )
    ordinal = row_number().over(Window.partitionBy("folder").orderBy("first_seen"))
    return columns.withColumn("ordinal", ordinal).drop("first_seen")


def tables(files: DataFrame, columns: DataFrame) -> DataFrame:
    """Return ``n_files`` and ``n_columns`` per folder. ``columns`` is the output of ``merge_schemas``."""
    file_counts = files.groupBy(folder().alias("folder")).agg(
        count("*").alias("n_files")
    )
    column_counts = columns.groupBy("folder").agg(count("*").alias("n_columns"))
    return file_counts.join(column_counts, "folder", "left").fillna(0)


def partitions(files: DataFrame, profiles: DataFrame) -> DataFrame:
    """Summarize each folder's daily partitions: (folder, landed_on, n_files, n_rows, new_columns, n_columns).

    ``new_columns`` lists the columns first seen in the partition, and ``n_columns`` is the cumulative column count.
    Files without a partition date in their path are excluded.
    """
    partition_keys = ["folder", "landed_on"]
    file_columns = (
        files.join(profiles, "file_path", "left")
        .withColumns({"folder": folder(), "landed_on": landed_on()})
        .filter(col("landed_on").isNotNull())
    )
    partition_counts = (
        file_columns.filter(coalesce("position", lit(0)) == 0)
        .groupBy(*partition_keys)
        .agg(
            count("*").alias("n_files"),
            coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        )
    )
    new_columns = (
        file_columns.groupBy("folder", "column_name")
        .agg(F.min("landed_on").alias("landed_on"))
        .groupBy(*partition_keys)
        .agg(sort_array(collect_list("column_name")).alias("names"))
    )
    names = coalesce("names", array())
    cumulative_window = Window.partitionBy("folder").orderBy("landed_on")
    return partition_counts.join(new_columns, partition_keys, "left").select(
        *partition_keys,
        "n_files",
        "n_rows",
        array_join(names, ",").alias("new_columns"),
        F.sum(size(names)).over(cumulative_window).cast("int").alias("n_columns"),
    )


def align_to_schema(
    lines: DataFrame, file_headers: DataFrame, columns: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Align data lines to a target schema by column name, adding the lineage columns and ``landed_on``.

    ``columns`` maps a header name to its (table column, type). Missing columns, empty fields and type mismatches
    all become null. Column positions are resolved once per file rather than once per line.
    """
    positions = array(
        *((array_position("names", lit(name)) - 1).cast("int") for name in columns)
    )
    layouts = file_headers.withColumns(
        {"positions": positions, "landed_on": landed_on()}
    )
    texts = [
        fields.unquote(get("pieces", col("positions")[i])).alias(f"text_{i}")
        for i in range(len(columns))
    ]
    values = [
        fields.cast_or_null(col(f"text_{i}"), data_type).alias(name)
        for i, (name, data_type) in enumerate(columns.values())
    ]
    return (
        data_lines(lines, layouts)
        .select(*LINEAGE_COLUMNS, *texts, "landed_on")
        .select(*LINEAGE_COLUMNS, *values, "landed_on")
    )


def extend_column_mapping(
    columns: Mapping[str, tuple[str, str]],
    types: Mapping[str, str],
    reserved: Iterable[str] = (),
) -> dict[str, tuple[str, str]]:
    """Extend an ``align_to_schema`` column mapping with any unmapped header names in ``types``.

    A new column uses its header name, with underscores appended if that name is empty or already in use.
    """
    merged = dict(columns)
    used_names = {
        "",
        *LINEAGE_COLUMNS,
        "landed_on",
        *reserved,
        *(name for name, _ in merged.values()),
    }
    for header_name, data_type in types.items():
        if header_name not in merged:
            name = header_name
            while name in used_names:
                name += "_"
            used_names.add(name)
            merged[header_name] = (name, data_type)
    return merged


def daily_column_stats(
    df: DataFrame, columns: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Compute row, null and distinct counts and numeric min/max per ``landed_on`` and column of ``align_to_schema`` output."""

    def to_struct(header_name: str, name: str, data_type: str) -> Column:
        value = col(f"`{name.replace('`', '``')}`")
        is_numeric = data_type in ("bigint", "double")
        # Add zero to normalize -0.0 to 0.0; otherwise they would count as distinct strings.
        text, number = (
            ((value + 0).cast("string"), value)
            if is_numeric
            else (value.cast("string"), lit(None))
        )
        labels = lit(header_name).alias("column_name"), lit(data_type).alias(
            "data_type"
        )
        return struct(
            *labels, text.alias("text"), number.cast("double").alias("number")
        )

    unpivoted = df.select(
        "landed_on",
        inline(array(*(to_struct(name, *column) for name, column in columns.items()))),
    )
    return unpivoted.groupBy("landed_on", "column_name", "data_type").agg(
        count("*").alias("n_rows"),
        count_if(col("text").isNull()).alias("n_null"),
        count_distinct("text").alias("n_distinct"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )
