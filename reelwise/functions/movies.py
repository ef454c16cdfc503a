"""Expressions over the movie catalog's ``title`` and ``genres`` columns.

The predicates are literal, case-sensitive substring matches, which Spark pushes down to the scan.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_extract_all


def has_genre(genre: str) -> Column:
    """Check whether the ``genres`` column contains the genre as a substring."""
    return col("genres").contains(genre)


def has_all_genres(genres: Iterable[str]) -> Column:
    """Check whether the ``genres`` column contains every given genre as a substring."""
    return reduce(operator.and_, map(has_genre, genres), lit(True))


def released_in_years(years: Iterable[int]) -> Column:
    """Check whether the title contains any of the given years in parentheses."""
    return reduce(
        operator.or_, (col("title").contains(f"({year})") for year in years), lit(False)
    )


def genre_list() -> Column:
    """Split the pipe-delimited ``genres`` column into non-empty values, trimming surrounding spaces."""
    return regexp_extract_all("genres", lit(r"[^| ](?:[^|]*[^| ])?"), 0)


def year_list() -> Column:
    """Extract every year of the form ``(YYYY)`` from the title."""
    return regexp_extract_all("title", lit(r"\(([0-9]{4})\)")).cast("array<int>")
