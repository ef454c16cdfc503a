"""Read and write text files as DataFrames of (file_path, line_no, line_text)."""

import math
import re
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat_ws,
    count,
    floor,
    format_string,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    right,
    url_decode,
    when,
    xxhash64,
)

from reelwise.sources import files, schemas, tables
from reelwise.sources.workspace import materialize

# Files are written in chunks of this many lines so that no single task has to write a large file.
LINES_PER_CHUNK = 5_000_000

# Matches the path of any chunk after a file's first. These chunks have no header.
CONTINUATION_CHUNK_PATTERN = r"/piece=0*[1-9][0-9]*/[^/]+$"

# Spark's minimum input split size, and the smaller size at which parsing already justifies a separate task.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 512 << 10


def read(
    spark: SparkSession,
    path: str,
    partitions: int | None = None,
    with_line_numbers: bool = True,
) -> DataFrame:
    """Read lines from a table if the path ends in ``.parquet``, otherwise from a text file or a folder, recursively.

    For text files, file_path is relative to that folder. Numbering their lines requires materializing a copy, so
    callers that only need to identify headers can disable ``with_line_numbers``: line_no is then null after line 1.

    ``partitions`` sets the number of output partitions. By default Spark's input partitioning is kept, unless a
    table has too few splits to use the available cores for parsing.
    """
    if not is_table(path):
        lines = (
            read_text_files(spark, path)
            if with_line_numbers
            else _read_lines_with_marked_headers(spark, path)
        )
        return lines.repartition(partitions) if partitions else lines
    lines = spark.read.schema(schemas.LINES).parquet(path)
    if partitions is None:
        size_bytes = tables.estimate_size_bytes(lines)
        cores = spark.sparkContext.defaultParallelism
        if 2 * _MIN_TASK_BYTES < size_bytes < cores * _MIN_SPLIT_BYTES / 2:
            partitions = min(cores, math.ceil(size_bytes / _MIN_TASK_BYTES))
    return (
        lines.repartition(partitions, "file_path", "line_no") if partitions else lines
    )


def is_table(path: str) -> bool:
    """Return whether the path refers to a Parquet table of lines rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def list_text_files(spark: SparkSession, path: str) -> DataFrame:
    """List each file_path with a ``fingerprint`` of its URI, size and modification time, without opening any files."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    listing = listing.withColumn("uri", col("_metadata.file_path"))
    return listing.select(
        _relative_file_path(spark, path),
        xxhash64("uri", "length", "modificationTime").alias("fingerprint"),
    )


def read_text_files(
    spark: SparkSession, path: str, include_paths: Collection[str] | None = None
) -> DataFrame:
    """Read text files with line numbers. If ``include_paths`` lists file_path values, only those files are opened.

    Lines are numbered within each split and offset by the preceding splits' line counts, so no file has to be sorted
    or read by a single task. The scan is materialized first because all numbering must come from the same read.
    """
    scan = (
        _scan_lines(spark, path)
        if include_paths is None
        else _scan_lines(spark, path).filter(
            _relative_file_path(spark, path).isin(*include_paths)
        )
    )
    scanned = materialize(
        scan.withColumn("serial", monotonically_increasing_id()), "lines"
    )
    lines_before = F.sum("n").over(Window.partitionBy("uri").orderBy("split")) - col(
        "n"
    )
    split_offsets = (
        scanned.groupBy("uri", "split")
        .agg(count("*").alias("n"), F.min("serial").alias("first_serial"))
        .select(
            "uri",
            "split",
            _relative_file_path(spark, path),
            (lines_before + 1 - col("first_serial")).alias("shift"),
        )
    )
    # Safe to broadcast: there is one row per split, like the list Spark already held in memory to plan the scan.
    numbered = scanned.join(
        broadcast(materialize(split_offsets, "splits")), ["uri", "split"]
    )
    return numbered.select(
        "file_path", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )


def write_text_files(
    lines: DataFrame, folder: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> None:
    """Write the lines to a new folder, partitioned by source file, preserving their content and order.

    Each source file gets a subfolder named after it, containing chunks of ``lines_per_chunk`` lines. Concatenating
    the chunks in path order reconstructs the file. If a file's line 1 is missing, an empty line is written so that no
    data line is mistaken for the header.
    """
    missing_headers = (
        lines.groupBy("file_path")
        .agg(F.min("line_no").alias("line_no"))
        .filter(col("line_no") > 1)
    )
    safe_path = regexp_replace(right("file_path", lit(100)), r"[^A-Za-z0-9.-]", "_")
    file_key = concat_ws("-", safe_path, F.hex(xxhash64("file_path")))
    chunk_index = floor((col("line_no") - 1) / lines_per_chunk)
    (
        lines.unionByName(
            missing_headers.withColumns({"line_no": lit(1), "line_text": lit("")})
        )
        .repartition("file_path", chunk_index)
        .select(
            file_key.alias("file"),
            format_string("%06d", chunk_index).alias("piece"),
            "line_no",
            "line_text",
        )
        .sortWithinPartitions("file", "piece", "line_no")
        .drop("line_no")
        .write.partitionBy("file", "piece")
        .text(folder)
    )


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line_text with its file's ``uri`` and the byte offset of its input ``split``."""
    scan = spark.read.option("recursiveFileLookup", True).text(path)
    return scan.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).toDF("uri", "split", "line_text")


def _relative_file_path(spark: SparkSession, path: str) -> Column:
    """Return ``uri`` relative to the input folder, or the file name if the input is a single file."""
    root = files.qualify_path(spark, path)
    prefix_pattern = rf"\A(?:{re.escape(root)}|{re.escape(root.rpartition('/')[0])})/"
    return regexp_replace(
        url_decode(replace("uri", lit("+"), lit("%2B"))), prefix_pattern, ""
    ).alias("file_path")


def _read_lines_with_marked_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read lines, marking the first row of each file's first split as line 1. Only a split hash leaves the JVM."""

    @arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = None
        for batch in batches:
            values = batch.to_numpy()
            yield pa.array(np.r_[values[0] != previous, values[1:] != values[:-1]])
            previous = values[-1]

    # Mark the UDF as nondeterministic so that Spark does not push filters below it.
    is_split_start = differs_from_previous.asNondeterministic()(
        xxhash64("uri", "split")
    )
    line_no = when(col("opens_split") & (col("split") == 0), lit(1).cast("long")).alias(
        "line_no"
    )
    marked = _scan_lines(spark, path).withColumn("opens_split", is_split_start)
    return marked.select(_relative_file_path(spark, path), line_no, "line_text")
