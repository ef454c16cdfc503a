"""Mix sources according to target weights, in blocks with a fixed word count.

The mix is a sequence of shards with the same number of blocks. Sainte-Lague apportionment assigns each block to the
source with the highest quotient, target / (2 * allocated blocks + 1), so every shard gets an integer quota from each
source and has the same proportions as the overall mix.

Each source's documents are concatenated in a seeded order and split into blocks. Its quotas consume the blocks
sequentially, wrapping around when the source has to be upsampled. The seed therefore determines what is sampled, and
no document is repeated until every document in its source has been sampled once.
"""

import heapq
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    broadcast,
    coalesce,
    col,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from reelwise.llm import frames
from reelwise.sources import tables
from reelwise.sources.workspace import materialize

Weights = Mapping[str | None, float]

# Split each source into 2 ** _BUCKET_BITS buckets so that a skewed source is not sorted by a single task.
_BUCKET_BITS = 12

_PLAN_SCHEMA = "source string, target double, quotas array<struct<shard:int, start:long, stop:long>>"


@dataclass(frozen=True)
class Settings:
    """Mix configuration: size as a multiple of the corpus, maximum epochs per source, shard layout and seed."""

    scale: float = 1.0
    most_epochs: int = 2
    n_shards: int = 64
    blocks_per_shard: int = 2048
    seed: int = 0


def compute_mix(
    documents: DataFrame, weights: Weights, settings: Settings = Settings()
) -> DataFrame:
    """Compute how much each (doc_id, text, source) row contributes to the mix.

    - size, source_size: the word counts of the document and of its source;
    - target: the source's target word count, capped at ``most_epochs`` times its size. Any excess is redistributed to
      the other sources by weight;
    - taken: the number of words sampled from this document, including repeats. The total per source is within about
      one block of the target;
    - spans: (shard, start, n_words) for each sampled span, with zero-based word offsets.

    Null is treated as a regular source, and sources without a weight are not sampled. Texts are never truncated; null
    or empty texts have size 0 and are never sampled. Tied quotients go to the source listed first. Every input row is
    counted and produces one output row, including duplicate rows and rows with a duplicate or null doc_id. Empty input
    gives an empty result, and other columns are ignored. The result depends on the seed, but not on partitioning.
    """
    return _allocate_rows(
        materialize(
            _with_size_and_order(documents, settings.seed).drop("row"), "sizes"
        ),
        weights,
        settings,
    )


def sample_documents(
    documents: DataFrame, weights: Weights, settings: Settings = Settings()
) -> DataFrame:
    """Return rows with all their columns, repeated as often as ``compute_mix`` samples them, in seeded random order.

    Documents are never split: if a source's last block ends mid-document, that copy is included when at least half
    of it is sampled.
    """
    n_copies = floor(try_divide("taken", "size") + 0.5).cast("int")
    mixed_df = _allocate_rows(
        _with_size_and_order(documents, settings.seed), weights, settings, "row"
    )
    return mixed_df.select(inline(array_repeat("row", n_copies)))


def targets(
    sizes: Sequence[int], weights: Sequence[float], budget: Fraction, max_epochs: int
) -> list[Fraction]:
    """Distribute the word budget by weight, capping each source at ``max_epochs`` times its size."""
    shares = [Fraction(0)] * len(sizes)
    nonzero_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    remaining_weight = sum(nonzero_weights.values())
    for source in sorted(
        nonzero_weights, key=lambda source: sizes[source] / nonzero_weights[source]
    ):
        shares[source] = min(
            budget * nonzero_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        budget -= shares[source]
        remaining_weight -= nonzero_weights[source]
    return shares


def sainte_lague(
    weights: Sequence[float], max_blocks: Sequence[int], n_blocks: int
) -> list[int]:
    """Return the source index for each block in Sainte-Lague order, capping each source at its ``max_blocks``."""
    quotients = sorted(
        (-weight, source, 0)
        for source, weight in enumerate(weights)
        if weight and max_blocks[source]
    )
    assignments = []
    while quotients and len(assignments) < n_blocks:
        _, source, n_allocated = heapq.heappop(quotients)
        assignments.append(source)
        if (n_allocated := n_allocated + 1) < max_blocks[source]:
            heapq.heappush(
                quotients,
                (-weights[source] / (2 * n_allocated + 1), source, n_allocated),
            )
    return assignments


def _plan_quotas(
    sizes: Mapping[str | None, int],
    corpus_size: int,
    weights: Weights,
    settings: Settings,
) -> list[tuple]:
    """Build one row per weighted source with each shard's word range. Offsets continue across epochs."""
    source_sizes = [sizes.get(source, 0) for source in weights]
    source_weights = list(weights.values())
    shares = targets(
        source_sizes,
        source_weights,
        Fraction(settings.scale) * corpus_size,
        settings.most_epochs,
    )
    block_size = max(
        1, math.ceil(sum(shares) / (settings.n_shards * settings.blocks_per_shard))
    )
    max_words = [settings.most_epochs * size for size in source_sizes]
    max_blocks = [-(-words // block_size) for words in max_words]
    # An exhausted source ends in a partial block, which still counts as a full block in the allocation.
    target_blocks = [
        cap if share == words else share / block_size
        for share, words, cap in zip(shares, max_words, max_blocks)
    ]
    assignments = sainte_lague(
        list(map(float, target_blocks)), max_blocks, round(sum(target_blocks))
    )

    quotas = Counter(
        (source, i * settings.n_shards // len(assignments))
        for i, source in enumerate(assignments)
    )
    word_ranges = [[] for _ in weights]
    for (source, shard), quota in quotas.items():
        start = word_ranges[source][-1]["stop"] if word_ranges[source] else 0
        stop = min(start + quota * block_size, max_words[source])
        word_ranges[source].append({"shard": shard, "start": start, "stop": stop})
    return list(zip(weights, map(float, shares), word_ranges))


def _with_size_and_order(documents: DataFrame, seed: int) -> DataFrame:
    """Add each row's word count, plus the bucket and sort key that give its seeded position within its source."""
    key = frames.row_key("text")
    seeded_hash = xxhash64(lit(seed), key)
    return documents.select(
        "doc_id",
        frames.row_struct(),
        struct(
            "source", shiftright(seeded_hash, 64 - _BUCKET_BITS).alias("number")
        ).alias("bucket"),
        struct(seeded_hash.alias("lot"), key.alias("key")).alias("order"),
        F.size(frames.words()).cast("long").alias("size"),
    )


def _allocate_rows(
    df: DataFrame, weights: Weights, settings: Settings, *passthrough_cols: str
) -> DataFrame:
    """Build the ``compute_mix`` columns from sized rows. Only one row per weight is collected and broadcast."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    spark = df.sparkSession
    buckets_df = materialize(
        df.groupBy("bucket").agg(F.sum("size").alias("n_words")), "buckets"
    )
    sources_df = broadcast(
        tables.create_local_df(spark, [(source,) for source in weights], "name string")
    )
    weighted_buckets_df = buckets_df.join(
        sources_df, col("bucket.source").eqNullSafe(col("name"))
    )
    sizes = dict(weighted_buckets_df.groupBy("name").agg(F.sum("n_words")).collect())
    corpus_size = buckets_df.agg(F.sum("n_words")).first()[0] or 0
    plan_df = tables.create_local_df(
        spark, _plan_quotas(sizes, corpus_size, weights, settings), _PLAN_SCHEMA
    )

    source_window = Window.partitionBy("bucket.source")
    bucket_offsets_df = buckets_df.select(
        "bucket",
        (
            F.sum("n_words").over(source_window.orderBy("bucket.number"))
            - col("n_words")
        ).alias("bucket_start"),
        F.sum("n_words").over(source_window).alias("source_size"),
    )
    running_window = (
        Window.partitionBy("bucket")
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    allocated_df = (
        df.join(bucket_offsets_df, "bucket")
        .withColumn(
            "start",
            col("bucket_start") + F.sum("size").over(running_window) - col("size"),
        )
        .join(
            broadcast(plan_df), col("bucket.source").eqNullSafe(col("source")), "left"
        )
        .withColumn("spans", _quota_overlaps(settings.most_epochs))
    )
    return allocated_df.select(
        "doc_id",
        "size",
        "source_size",
        coalesce("target", lit(0.0)).alias("target"),
        aggregate("spans.n_words", lit(0).cast("long"), lambda acc, n: acc + n).alias(
            "taken"
        ),
        "bucket.source",
        "spans",
        *passthrough_cols,
    )


def _quota_overlaps(max_epochs: int) -> Column:
    """Return the spans where the document overlaps a shard's quota, across all epochs of its source."""

    def get_epoch_spans(epoch: Column) -> Column:
        doc_start = epoch * col("source_size") + col("start")

        def intersect_quota(quota: Column) -> Column:
            start = greatest(doc_start, quota["start"])
            stop = least(doc_start + col("size"), quota["stop"])
            shard = quota["shard"].alias("shard")
            span = struct(
                shard,
                (start - doc_start).alias("start"),
                (stop - start).alias("n_words"),
            )
            return when(start < stop, span)

        return array_compact(transform(coalesce("quotas", array()), intersect_quota))

    return flatten(transform(sequence(lit(0), lit(max_epochs - 1)), get_epoch_spans))
