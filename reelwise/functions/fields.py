"""Expressions for splitting text lines into fields and casting them.

Numeric parsing is stricter than Spark's casts: ``NaN``, ``1e3`` and ``+4`` are rejected, since in a
rating file they indicate a corrupt export. All repetition quantifiers in the patterns are possessive, so matching
takes linear time and constant stack space on lines of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Regex for valid values of each Spark type. Eighteen digits always fit in 64 bits.
VALUE_PATTERNS = {
    "bigint": r" *+-?[0-9]{1,18}+ *+",
    "double": r" *+-?[0-9]{1,18}+(?:\.[0-9]{1,18}+)?+ *+",
    "boolean": r"(?i:true|false)",
}

# Matches one CSV field: quoted with "" as an escaped quote, unquoted up to the next comma, or empty.
QUOTED_FIELD = r'(?>"(?:[^"]++|"")*+"|[^",][^,]*+|)'


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex so that it must match the entire string."""
    return rf"\A{pattern}\z"


def has_type(text: Column, data_type: str) -> Column:
    """Check whether the text is a valid value of ``data_type``, which must be a key of ``VALUE_PATTERNS``."""
    return text.rlike(anchor_pattern(VALUE_PATTERNS[data_type]))


def cast_or_null(text: Column, data_type: str) -> Column:
    """Cast the text to ``data_type``, returning null for invalid values."""
    if data_type == "string":
        return text
    return when(has_type(text, data_type), text.try_cast(data_type))


def split_plain(line: Column) -> Column:
    """Split a line on every comma, treating quotes as ordinary characters."""
    return split(line, ",")


def split_quoted(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes. Return null if the quoting is malformed."""
    is_well_formed = line.rlike(anchor_pattern(f"{QUOTED_FIELD}(?:,{QUOTED_FIELD})*+"))
    fields = regexp_extract_all(concat(line, lit(",")), lit(rf"\G({QUOTED_FIELD}),"))
    return when(~line.contains('"'), split_plain(line)).when(is_well_formed, fields)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from ``split_quoted``. Empty fields become null, whether quoted or not."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
