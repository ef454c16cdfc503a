"""Parse the raw lines of rating and movie files into typed rows.

The input is a DataFrame of (file_path, line_no, line_text). Line 1 of each file is always treated as its header;
line_no may be null for other lines. Each line is parsed independently with column expressions, so files of any size
are distributed across the cluster and a malformed quote affects only its own line.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, size, when
from pyspark.sql.types import StructType

from reelwise.functions import fields
from reelwise.operators.joins import lookup_join, with_size_stats
from reelwise.sources import schemas

LINEAGE_COLUMNS = ("file_path", "line_no")

# Possible parse outcomes for a line.
HEADER = "header"
LOADED = "loaded"
REJECTED = "rejected"

_INTEGER = fields.VALUE_PATTERNS["bigint"]
_DECIMAL = fields.VALUE_PATTERNS["double"]


@dataclass(frozen=True)
class LineFormat:
    """Parsing rules for one file type. Fields are matched to schema columns by position."""

    name: str
    schema: StructType
    valid_pattern: str
    quoted: bool
    min_fields: int
    required: tuple[str, ...]

    def is_valid(self) -> Column:
        """Return whether the line is a non-header line that matches ``valid_pattern``."""
        return ~col("line_no").eqNullSafe(1) & col("line_text").rlike(
            self.valid_pattern
        )

    def pieces(self) -> Column:
        """Split the line into an array of raw fields."""
        return (fields.split_quoted if self.quoted else fields.split_plain)(
            col("line_text")
        )

    def columns(self, raw_fields: Column) -> list[Column]:
        """Cast a valid line's raw fields to typed columns. Required fields are already validated by ``valid_pattern``."""
        columns = []
        for column in self.schema:
            text = self._text(raw_fields, column.name)
            data_type = column.dataType.simpleString()
            value = (
                text.try_cast(data_type)
                if column.name in self.required
                else fields.cast_or_null(text, data_type)
            )
            columns.append(value.alias(column.name))
        return columns

    def fault(self) -> Column:
        """Return the rejection reason for an invalid, non-header line."""
        raw_fields = self.pieces()
        reason = (
            when(col("line_text") == "", "blank line")
            .when(raw_fields.isNull(), "broken quotes")
            .when(size(raw_fields) < self.min_fields, "too few fields")
        )
        for name in self.required:
            value = fields.cast_or_null(
                self._text(raw_fields, name), self.schema[name].dataType.simpleString()
            )
            reason = reason.when(value.isNull(), f"bad {name}")
        return reason.otherwise("too many fields")

    def _text(self, raw_fields: Column, name: str) -> Column:
        raw_field = get(raw_fields, self.schema.names.index(name))
        return fields.unquote(raw_field) if self.quoted else raw_field


# user,movie,rating[,timestamp[,...]]. A non-integer timestamp becomes null, and extra fields are ignored.
RATING_LINES = LineFormat(
    name="ratings",
    schema=schemas.RATINGS,
    valid_pattern=rf"\A{_INTEGER},{_INTEGER},{_DECIMAL}(?:,|\z)",
    quoted=False,
    min_fields=3,
    required=("user_id", "movie_id", "rating"),
)

# movie,title,genres as quoted CSV, with exactly these three fields.
MOVIE_LINES = LineFormat(
    name="movies",
    schema=schemas.MOVIES,
    valid_pattern=fields.anchor_pattern(
        f'(?:{_INTEGER}|"{_INTEGER}"),{fields.QUOTED_FIELD},{fields.QUOTED_FIELD}'
    ),
    quoted=True,
    min_fields=3,
    required=("movie_id",),
)


def parse_valid_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse valid lines into typed columns, keeping the lineage columns."""
    tokenized = lines.filter(line_format.is_valid()).withColumn(
        "pieces", line_format.pieces()
    )
    return tokenized.select(*LINEAGE_COLUMNS, *line_format.columns(col("pieces")))


def classify_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return one row per input line with its parse ``outcome``.

    Loaded lines have typed columns. All other lines keep their ``line_text``, and rejected lines also have a ``reason``.
    """
    outcome = (
        when(line_format.is_valid(), LOADED)
        .when(col("line_no") == 1, HEADER)
        .otherwise(REJECTED)
    )
    is_loaded = col("outcome") == LOADED
    return (
        lines.withColumn("outcome", outcome)
        .withColumn("pieces", when(is_loaded, line_format.pieces()))
        .select(
            *LINEAGE_COLUMNS,
            *line_format.columns(col("pieces")),
            when(~is_loaded, col("line_text")).alias("line_text"),
            when(is_rejected(), line_format.fault()).alias("reason"),
            "outcome",
        )
    )


def is_rejected() -> Column:
    """Return whether a line in the output of ``classify_lines`` was rejected."""
    return col("outcome") == REJECTED


def loaded_rows(classified: DataFrame) -> DataFrame:
    """Select the successfully parsed rows from the output of ``classify_lines``."""
    return classified.filter(col("outcome") == LOADED).drop(
        "line_text", "reason", "outcome"
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Select the rejected lines from the output of ``classify_lines``: (file_path, line_no, line_text, reason)."""
    return classified.filter(is_rejected()).select(
        *LINEAGE_COLUMNS, "line_text", "reason"
    )


def headers(lines: DataFrame) -> DataFrame:
    """Return (file_path, header) for each file that has a line 1."""
    return with_size_stats(
        lines.filter(col("line_no") == 1).select(
            "file_path", col("line_text").alias("header")
        ),
        "headers",
    )


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop every line equal to its file's header, including the repeated headers in concatenated exports."""
    with_header = lookup_join(lines, headers(lines), "file_path", "left")
    return with_header.filter(~col("line_text").eqNullSafe(col("header"))).select(
        *lines.columns
    )
