"""Skew-aware joins between a large fact table and lookup tables."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructField

from reelwise.sources import tables
from reelwise.sources.workspace import scratch_cleanup_scope, materialize

# Fraction of rows sampled to detect hot keys. This affects only partitioning, never the join result.
_SAMPLE_FRACTION = 0.01

# Maximum number of copies of one row that a task generates at a time.
_CHUNK_ROWS = 100_000

# Maximum number of rows per lookup table that a grid join task holds in a hash table.
SHARD_ROWS = 500_000

# Above this many replicated lookup rows per fact row, shuffling the facts twice moves less data than a grid join.
_MAX_COPIES_PER_FACT = 0.5

JoinKeys = tuple[str, ...]


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether Spark's size estimate for the table is within the session's broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return tables.estimate_size_bytes(table) <= threshold


def with_size_stats(lookup: DataFrame, name: str) -> DataFrame:
    """Materialize a derived lookup table to get accurate size statistics, unless it can already be broadcast.

    Spark estimates a filtered or aggregated table to be about as large as its input, and would shuffle a large
    table to join it with only a few rows. Materializing the lookup gives the planner its actual size.
    """
    return lookup if fits_broadcast(lookup) else materialize(lookup, name)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Perform a skew-aware equivalent of ``facts.join(lookup, on, how)``.

    A lookup within the broadcast threshold is broadcast. If neither side fits, both are shuffled, each hot key is
    salted across tasks in proportion to its frequency, and only the lookup rows of hot keys are replicated.
    Detecting hot keys takes an extra scan, so set ``costly`` to first materialize facts that are expensive to compute.
    """
    return lookup_joins(
        facts, {on if isinstance(on, str) else tuple(on): lookup}, how, costly
    )


def lookup_joins(
    facts: DataFrame,
    lookups: Mapping[str | JoinKeys, DataFrame],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Chain one ``lookup_join`` per lookup, each on columns of ``facts``, detecting all hot keys in a single pass."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup join cannot be a {how} join")
    steps = [
        ((on,) if isinstance(on, str) else on, lookup) for on, lookup in lookups.items()
    ]
    shuffle_join_keys = [keys for keys, lookup in steps if not fits_broadcast(lookup)]
    salt_factors = {}
    if shuffle_join_keys and not fits_broadcast(facts):
        facts = materialize(facts, "facts") if costly else facts
        _, salt_factors = estimate_key_skew(facts, shuffle_join_keys)
    return _join_sequentially(facts, steps, how, salt_factors)


def grid_join(
    facts: DataFrame,
    lookups: Mapping[str, DataFrame],
    how: str = "inner",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return the same result as ``lookup_joins`` on two keys, without shuffling a wide lookup row with every fact row.

    Each lookup is sharded by its join key, with one task per pair of shards. Each fact row is shuffled once, to the
    task that holds both its matching lookup rows, and the facts are never sorted. Each lookup row is replicated once
    per shard of the other lookup, so replication grows faster than the tables.

    If replication would be excessive, the facts are first sort-merge joined to the smaller lookup. They are then
    shuffled to the shards of the larger one without another sort. Identical lookup values remain adjacent, so that
    shuffle compresses well.
    """
    # Join broadcast lookups last so that their columns are not shuffled.
    lookups = dict(sorted(lookups.items(), key=lambda item: fits_broadcast(item[1])))
    if any(map(fits_broadcast, [facts, *lookups.values()])):
        return lookup_joins(facts, lookups, how)
    n_facts, salt_factors = estimate_key_skew(facts, [(key,) for key in lookups])
    row_counts = {key: lookup.count() for key, lookup in lookups.items()}
    shard_counts = {
        key: max(1, math.ceil(n_rows / shard_rows))
        for key, n_rows in row_counts.items()
    }
    parallelism = facts.sparkSession.sparkContext.defaultParallelism
    while (n_tiles := math.prod(shard_counts.values())) < parallelism:
        shard_counts[
            max(shard_counts, key=lambda key: row_counts[key] / shard_counts[key])
        ] += 1
    if (
        sum(row_counts[key] * (n_tiles // shard_counts[key] - 1) for key in lookups)
        > _MAX_COPIES_PER_FACT * n_facts
    ):
        smaller_key, larger_key = sorted(lookups, key=row_counts.get)
        n_shards = max(shard_counts[larger_key], parallelism)
        shard_column = f"_{larger_key}_shard"
        # Assign shards before the first shuffle, while the input partition ID still distinguishes duplicate rows.
        sharded_facts, replicated_lookup = (
            _with_shard(df, facts.schema[larger_key], n_shards, salt_factors, salt)
            for df, salt in (
                (facts, _assign_salt([larger_key, *facts.columns])),
                (lookups[larger_key], _explode_salts()),
            )
        )
        joined = _join_sequentially(
            sharded_facts,
            [((smaller_key,), lookups[smaller_key].hint("merge"))],
            how,
            salt_factors,
        )
        left, right = (
            df.repartitionById(n_shards, shard_column)
            for df in (joined, replicated_lookup)
        )
        return left.join(
            right.hint("shuffle_hash"), [shard_column, larger_key], how
        ).drop(shard_column)

    first_key, second_key = lookups
    tile_id = (
        col(f"_{first_key}_shard") * shard_counts[second_key]
        + col(f"_{second_key}_shard")
    ).cast("int")

    def repartition_by_tile(df: DataFrame) -> DataFrame:
        tiled = df.withColumn("_tile", tile_id).drop(
            f"_{first_key}_shard", f"_{second_key}_shard"
        )
        return tiled.repartitionById(n_tiles, "_tile")

    def with_shard(df: DataFrame, key: str, salt: Column) -> DataFrame:
        return _with_shard(df, facts.schema[key], shard_counts[key], salt_factors, salt)

    joined = facts
    for key in lookups:
        joined = with_shard(joined, key, _assign_salt([key, *facts.columns]))
    joined = repartition_by_tile(joined)
    for key, other_key in ((first_key, second_key), (second_key, first_key)):
        shard_ids = explode(sequence(lit(0), lit(shard_counts[other_key] - 1)))
        replicated_lookup = with_shard(lookups[key], key, _explode_salts()).withColumn(
            f"_{other_key}_shard", shard_ids
        )
        joined = joined.join(
            repartition_by_tile(replicated_lookup).hint("shuffle_hash"),
            ["_tile", key],
            how,
        )
    return joined.drop("_tile")


def hash_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_factors: dict[JoinKeys, DataFrame],
) -> DataFrame:
    """Perform an inner ``lookup_join`` to a narrow lookup, using salt factors from ``estimate_key_skew``.

    Each task builds a hash table from its lookup partition and streams the facts.
    """
    return _join_sequentially(
        facts, [((key,), lookup)], "inner", salt_factors, hashed=True
    )


def join_with_duplicates(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two tables that may both contain heavily duplicated rows.

    Each side is aggregated to distinct rows with counts before the join. Each match is then expanded back to its
    full row count in chunks, which are distributed across all tasks.
    """
    left_counts, right_counts = (
        table.groupBy(*table.columns).agg(count("*").alias("_n"))
        for table in (left, right)
    )
    n_rows = left_counts["_n"] * right_counts["_n"]
    matches = (
        left_counts.join(right_counts, list(on)).withColumn("_rows", n_rows).drop("_n")
    )
    chunks = matches.withColumn(
        "_start", explode(sequence(lit(0), col("_rows") - 1, lit(_CHUNK_ROWS)))
    )
    copies = array_repeat(
        lit(True), least(col("_rows") - col("_start"), lit(_CHUNK_ROWS)).cast("int")
    )
    # Pass an explicit partition count so that AQE does not coalesce these tiny partitions.
    repartitioned = chunks.repartition(
        int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), *chunks.columns
    )
    return repartitioned.withColumn("_copy", explode(copies)).drop(
        "_rows", "_start", "_copy"
    )


@scratch_cleanup_scope()
def estimate_key_skew(
    facts: DataFrame, joins: list[JoinKeys]
) -> tuple[int, dict[JoinKeys, DataFrame]]:
    """Return the estimated fact row count and, for each skewed join, a table of its hot keys and their salt factors.

    The salt factor, ``_spread``, is the number of buckets to split a key into. A key is hot if it would fill over a
    quarter of a shuffle partition, so there are at most four hot keys per partition, regardless of table size.
    """
    spark = facts.sparkSession
    sample = materialize(
        facts.select(*sorted(set().union(*joins))).sample(_SAMPLE_FRACTION, seed=0),
        "probe",
    )
    n_sampled = sample.count()
    rows_per_bucket = max(
        1.0, n_sampled / (4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    salt_factors = {}
    for keys in joins:
        bucket_counts = sample.groupBy(*keys).agg(
            ceil(count("*") / rows_per_bucket).cast("int").alias("_spread")
        )
        if hot_keys := bucket_counts.filter(col("_spread") > 1).collect():
            salt_factors[keys] = broadcast(
                tables.create_local_df(spark, hot_keys, bucket_counts.schema)
            )
    return round(n_sampled / _SAMPLE_FRACTION), salt_factors


def _join_sequentially(
    facts: DataFrame,
    steps: list[tuple[JoinKeys, DataFrame]],
    how: str,
    salt_factors: dict[JoinKeys, DataFrame],
    hashed: bool = False,
) -> DataFrame:
    joined = facts
    for keys, lookup in steps:
        if fits_broadcast(lookup):
            joined = joined.join(broadcast(lookup), list(keys), how)
        elif keys in salt_factors:
            joined = _salted_join(
                joined,
                lookup,
                list(keys),
                how,
                salt_factors[keys],
                facts.columns,
                hashed,
            )
        else:
            joined = joined.join(
                lookup.hint("shuffle_hash") if hashed else lookup, list(keys), how
            )
    return joined


def _with_shard(
    df: DataFrame,
    key_field: StructField,
    n_shards: int,
    salt_factors: dict[JoinKeys, DataFrame],
    salt: Column,
) -> DataFrame:
    """Add a shard ID by hashing the fact table's ``key_field``. Hot keys span several shards, selected by ``salt``."""
    key = key_field.name
    shard_id = pmod(
        xxhash64(lit(key), col(key).try_cast(key_field.dataType)), lit(n_shards)
    )
    if (key,) in salt_factors:
        salt_factor = least(coalesce("_spread", lit(1)), lit(n_shards))
        df = (
            df.join(salt_factors[key,], key, "left")
            .withColumn("_spread", salt_factor)
            .withColumn("_salt", salt)
        )
        shard_id = (shard_id + col("_salt")) % n_shards
    return df.withColumn(f"_{key}_shard", shard_id.cast("int")).drop("_spread", "_salt")


def _assign_salt(salt_columns: list[str]) -> Column:
    # The input partition ID distinguishes duplicate rows across partitions and is stable across task retries.
    return coalesce(
        pmod(F.hash(spark_partition_id(), *salt_columns), col("_spread")), lit(0)
    )


def _explode_salts() -> Column:
    return explode(sequence(lit(0), coalesce("_spread", lit(1)) - 1))


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    salt_factors: DataFrame,
    salt_columns: list[str],
    hashed: bool,
) -> DataFrame:
    salted_facts = facts.join(salt_factors, keys, "left").withColumn(
        "_salt", _assign_salt(salt_columns)
    )
    replicated_lookup = (
        lookup.join(salt_factors, keys, "left")
        .withColumn("_salt", _explode_salts())
        .drop("_spread")
    )
    replicated_lookup = (
        replicated_lookup.hint("shuffle_hash") if hashed else replicated_lookup
    )
    return (
        salted_facts.drop("_spread")
        .join(replicated_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )
