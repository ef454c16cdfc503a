"""WARC archive writer and reader for web pages.

Records are serialized with column expressions and saved by Spark's built-in writer, so any file system is supported and
a failed task leaves no partial file. That writer names the archives ``part-*.txt.gz``. The reader parses each file in a
task, regardless of its name, and shuffles only the segments of long records, which may span multiple files.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    length,
    lit,
    lower,
    map_entries,
    map_from_entries,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from reelwise.llm import batches, frames, warc_format
from reelwise.llm.frames import bind
from reelwise.llm.warc_format import CONTINUATION, HTTP_TYPE, RESPONSE, REVISIT, Record
from reelwise.sources.workspace import scratch_cleanup_scope, materialize

_LINE_END = "\r\n"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_WRITER_OPTIONS = {"lineSep": 2 * _LINE_END, "zlib.compress.level": "BEST_SPEED"}

_PARSED_SCHEMA = "file string, fields map<string, string>, block binary, error string"
_PARSED_ARROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class Layout:
    """Archive layout settings. File size is roughly bounded by ``records_per_file`` times ``segment_bytes``."""

    least_revisit_bytes: int = 100
    chunk_bytes: int = 4096
    segment_bytes: int = 16_384
    records_per_file: int = 4096
    date: str = "1970-01-01T00:00:00Z"


@scratch_cleanup_scope()
def write(pages: DataFrame, folder: str, layout: Layout = Layout()) -> None:
    """Write one record per (page_id, url, html) row to gzipped WARC files in a new directory.

    The payload is the UTF-8 html with chunked transfer encoding. Long responses are segmented, never truncated.
    Identical payloads of at least ``least_revisit_bytes`` are deduplicated: the row with the lowest page_id becomes the
    response and the others become revisit records. Null html is written as an empty payload. A null url or page_id
    omits that header field, and null ids sort last. Distinct rows sharing an id are disambiguated by a hash, and
    duplicate rows produce identical records. Empty input produces archives with no records, and extra columns are
    ignored.
    """
    captures = pages.select(
        "page_id",
        "url",
        frames.row_key("url", id_column="page_id").alias("key"),
        frames.text_or_empty("html").alias("html"),
    ).withColumn("digest", sha2("html", 256))
    originals = (
        captures.filter(octet_length("html") >= layout.least_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("key").alias("original"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    is_revisit = coalesce(col("key") != col("original"), lit(False))
    message = concat(
        lit(_HTTP_HEADER),
        when(is_revisit, "").otherwise(
            _encode_chunked(col("html"), layout.chunk_bytes)
        ),
    )
    segments = captures.join(
        materialize(originals, "originals"), "digest", "left"
    ).select(
        "page_id",
        "url",
        "digest",
        _record_id(col("key"), col("digest")).alias("record_id"),
        when(is_revisit, _record_id(col("original"), col("digest"))).alias("refers_to"),
        inline(bind(message, partial(_split_into_segments, size=layout.segment_bytes))),
    )
    options = {**_WRITER_OPTIONS, "maxRecordsPerFile": layout.records_per_file}
    segments.select(_serialize_record(layout.date)).write.options(**options).text(
        folder, compression="gzip"
    )


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files under ``path``, reassembling segmented records.

    The output columns are file, record_id, record_type, page_id, url, refers_to (a record_id), fields (all header
    fields), payload and error. The payload of an HTTP message is its body with chunked encoding removed; revisit
    records have none (see ``resolve_revisits``). Corrupt records are retained with a null payload and an error message.
    Duplicate segments count once. Each file, at its stored size, must fit in a task's memory.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )
    # Scanning the files twice is cheaper than materializing or shuffling the many unsegmented records.
    unsegmented, segments = (
        files.mapInArrow(partial(_parse_files, segmented), _PARSED_SCHEMA)
        for segmented in (False, True)
    )
    decoded = unsegmented.unionByName(
        _reassemble_segments(segments).mapInArrow(_decode_payloads, _PARSED_SCHEMA)
    )
    expected_digest = regexp_extract(
        _header_field("warc-payload-digest"), r"(?i)\Asha256:([0-9a-f]{64})\z", 1
    )
    has_digest_mismatch = (expected_digest != "") & (
        lower(expected_digest) != sha2("block", 256)
    )
    return decoded.withColumn(
        "error", coalesce("error", when(has_digest_mismatch, "wrong payload digest"))
    ).select(
        "file",
        _header_field("warc-record-id").alias("record_id"),
        _header_field("warc-type").alias("record_type"),
        _header_field("page-id").try_cast("long").alias("page_id"),
        _header_field("warc-target-uri").alias("url"),
        _header_field("warc-refers-to").alias("refers_to"),
        "fields",
        when(col("error").isNull(), col("block")).alias("payload"),
        "error",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct of ``columns``, taken from a revisit's response or otherwise from the record itself.

    The struct is null if the referenced response is missing. ``records`` is scanned twice, so select only the required
    columns and materialize it first.
    """
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    responses = (
        records.filter((col("record_type") == RESPONSE) & col("error").isNull())
        .groupBy(col("record_id").alias("refers_to"))
        .agg(first(struct(*columns)).alias("original"))
    )
    revisits = frames.skew_join(
        records.drop("original").filter(is_revisit), responses, "refers_to", "left"
    )
    return (
        records.filter(~is_revisit)
        .withColumn("original", struct(*columns))
        .unionByName(revisits)
    )


def _record_id(*parts: Column) -> Column:
    """Build a deterministic, name-based UUID so that reruns write identical records."""
    hex_digest = md5(concat_ws(" ", *(part.cast("string") for part in parts)))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _split_bytes(content: Column, size: int) -> Column:
    """Split a string every ``size`` bytes. Spark strings can hold arbitrary bytes, so a split may fall mid-character."""

    def split_into_chunks(raw_bytes: Column) -> Column:
        starts = sequence(lit(1), greatest(length(raw_bytes), lit(1)), lit(size))
        return array_remove(
            transform(
                starts, lambda start: substring(raw_bytes, start, size).cast("string")
            ),
            "",
        )

    return bind(content.cast("binary"), split_into_chunks)


def _encode_chunked(payload: Column, size: int) -> Column:
    def encode_chunk(chunk: Column) -> Column:
        return concat(F.hex(octet_length(chunk)), lit(_LINE_END), chunk, lit(_LINE_END))

    return array_join(
        transform(array_append(_split_bytes(payload, size), ""), encode_chunk), ""
    )


def _split_into_segments(message: Column, size: int) -> Column:
    """Split a message into (number, block, total_length) segments.

    Only the last segment has a total_length. If there is just one segment, both number and total_length are null.
    """
    total_length = octet_length(message)

    def build_segment(block: Column, index: Column) -> Column:
        return struct(
            when(total_length > size, index + 1).alias("number"),
            block.alias("block"),
            when(
                (total_length > size) & (total_length - index * size <= size),
                total_length,
            ).alias("total_length"),
        )

    return transform(_split_bytes(message, size), build_segment)


def _serialize_record(date: str) -> Column:
    """Serialize a segment row as a WARC record, excluding the two trailing CRLFs."""
    segment_number = col("number")
    record_id = col("record_id")
    refers_to = col("refers_to")
    is_first = coalesce(segment_number, lit(1)) == 1
    url = col("url")
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    fields = {
        "WARC-Type": when(~is_first, CONTINUATION)
        .when(refers_to.isNull(), RESPONSE)
        .otherwise(REVISIT),
        "WARC-Record-ID": when(is_first, record_id).otherwise(
            _record_id(record_id, segment_number)
        ),
        "WARC-Date": lit(date),
        "WARC-Target-URI": url,
        "Page-ID": when(is_first, col("page_id")),
        "WARC-Payload-Digest": when(is_first, concat(lit("sha256:"), "digest")),
        "WARC-Profile": when(refers_to.isNotNull(), _REVISIT_PROFILE),
        "WARC-Refers-To": refers_to,
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Origin-ID": when(~is_first, record_id),
        "WARC-Segment-Total-Length": col("total_length"),
        "Content-Type": when(is_first, f"{HTTP_TYPE};msgtype=response"),
        "Content-Length": octet_length("block"),
    }
    return concat_ws(
        _LINE_END, lit("WARC/1.1"), *_header_lines(fields), lit(""), "block"
    )


def _header_lines(fields: Mapping[str, Column]) -> list[Column]:
    return [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]


def _header_field(name: str) -> Column:
    return col("fields")[name]


def _parse_files(
    segmented: bool, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse files into raw segments if ``segmented``, otherwise into all other records with their payloads decoded."""
    return _to_record_batches(
        (path, record if segmented else warc_format.with_payload(record))
        for batch in files
        for path, content in zip(batch["path"].to_pylist(), batch["content"])
        for record in warc_format.records(content.as_py())
        if segmented
        == ("warc-segment-number" in record.fields and record.error is None)
    )


def _decode_payloads(reassembled: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each reassembled record's block with its decoded payload."""
    rows = (row.as_py() for batch in reassembled for row in batch.to_struct_array())
    return _to_record_batches(
        (
            row["file"],
            warc_format.with_payload(
                Record(dict(row["fields"]), row["block"], row["error"])
            ),
        )
        for row in rows
    )


def _to_record_batches(
    records: Iterable[tuple[str, Record]],
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for path, record in records:
        rows.append({"file": path, **record._asdict()})
        batch_bytes += (
            len(record.block or b"") + sum(map(len, record.fields.values())) + len(path)
        )
        if batch_bytes >= batches.PIECE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _PARSED_ARROW_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _PARSED_ARROW_SCHEMA)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segments in order. Emit one row per copy of its first segment, or one if it is missing."""
    segment_number = _header_field("warc-segment-number").try_cast("int")
    header = struct("file", map_entries("fields").alias("fields"))
    segment = struct(
        segment_number.alias("number"), col("block").cast("string").alias("block")
    )
    grouped = segments.groupBy(
        coalesce(
            _header_field("warc-segment-origin-id"), _header_field("warc-record-id")
        )
    ).agg(
        sort_array(collect_set(segment)).alias("parts"),
        F.max(_header_field("warc-segment-total-length").try_cast("long")).alias(
            "total_length"
        ),
        F.min(struct(segment_number.alias("number"), header.alias("head")))[
            "head"
        ].alias("head"),
        count_if(segment_number == 1).cast("int").alias("copies"),
    )
    block = array_join("parts.block", "")
    is_complete = (col("parts.number") == sequence(lit(1), F.size("parts"))) & col(
        "total_length"
    ).isNotNull()
    error = when(~is_complete, "missing or conflicting segments").when(
        octet_length(block) != col("total_length"), "wrong total length"
    )
    return grouped.select(
        explode(array_repeat("head.file", greatest("copies", lit(1)))).alias("file"),
        map_from_entries("head.fields").alias("fields"),
        block.cast("binary").alias("block"),
        error.alias("error"),
    )
