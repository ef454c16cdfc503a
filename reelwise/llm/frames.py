"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from reelwise.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_ID = (1 << 63) - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str = "text") -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def row_key(*columns: Column | str, id_column: str = "doc_id") -> Column:
    """Build a non-null key that sorts by id with nulls last and distinguishes different rows sharing an id."""
    non_null_id = coalesce(col(id_column).cast("long"), lit(MAX_ID))
    return struct(
        non_null_id.alias("id"),
        xxhash64(*columns, *map(isnull, (id_column, *columns))).alias("tag"),
    )


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct so they pass through an operator without name collisions."""
    return struct("*").alias("row")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark inlines a named column wherever it is used, so inside a lambda it would be recomputed for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def skew_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table aggregated by the join key, allowing a hot key's rows to be split across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Regenerating the
    lookup's key hides its existing partitioning, which would otherwise put the aggregation and join in one stage.
    """
    return facts.join(lookup.withColumn(key, explode(array(key))), key, how)


def most_frequent(partial_counts: DataFrame, key: str, max_keys: int) -> DataFrame:
    """Return up to ``max_keys`` keys with the highest sums of column ``n``. Ties spanning the cutoff are excluded.

    A limit would send every partition's top rows to a single task. This collects only the distinct sums, which number
    fewer than sqrt(2 * total).
    """
    counts = materialize(
        partial_counts.groupBy(key).agg(F.sum("n").alias("n")), "counts"
    )
    n_keys = 0
    for n, n_tied_keys in sorted(counts.groupBy("n").count().collect(), reverse=True):
        if (n_keys := n_keys + n_tied_keys) > max_keys:
            return counts.filter(col("n") > n).select(key)
    return counts.select(key)


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each action ends, instead of at a later garbage collection.

    Intended for a sequence of steps that each materialize a table and so never reuse their shuffle output.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
