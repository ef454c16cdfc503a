"""Group near-duplicate documents using bottom-k MinHash sketches (Broder, 1997; Cohen and Kaplan, 2007).

1. Sketch every text, and collapse texts with identical shingle sets into one vertex.
2. Build an inverted index from sketch values to vertices, with prefix filtering. Similar sets share many values, so
   each set is indexed under just enough of its rarest values to guarantee one in common. Boilerplate therefore only
   produces posting lists for documents that are mostly boilerplate.
3. Choose the vertex with the lowest rarity in each posting list as its pivot. Lists with the same pivot form a
   neighbourhood, so two similar sets always share a neighbourhood.
4. Compare each pivot with its neighbours, which connects a group of duplicates in linear time. Then compare only the
   neighbours left outside the largest component with the rest.

Each comparison estimates similarity from the sketch of the union, then verifies passing candidates against the full
sets. Comparisons run on tiles of bounded size and return a spanning forest, so candidate pairs are never materialized.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelwise.functions import arrays
from reelwise.llm import batches, components, frames
from reelwise.llm.frames import skew_join
from reelwise.llm.key_filter import might_contain
from reelwise.llm.shingles import ShingleBlock, SimilaritySettings, shingle_sets
from reelwise.sources.workspace import ScratchTables, materialize

# A tile is a pair of blocks of about BLOCK_SHINGLES shingles each. Every text counts as at least _LEAST_WEIGHT.
BLOCK_SHINGLES = 1_000_000
_LEAST_WEIGHT = 1000

# To increase parallelism, spread texts over up to this many small blocks even if they would fit into fewer.
_SPREAD_BLOCKS = 16
_SMALL_BLOCK_TEXTS = 100

_VERTEX = "struct<id: long, tag: long>"
_ARROW_VERTEX = pa.struct({"id": pa.int64(), "tag": pa.int64()})
_LINKS_AT_ONCE = 50_000


def find_groups(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group near-duplicates and return (doc_id, n_shingles, component_id, kept) for each (doc_id, text) row.

    component_id is the smallest doc_id in the connected component of similar texts, and that document is marked as
    kept. Texts are never truncated, and the similarity threshold is inclusive. Null or empty texts have no shingles
    and match nothing.

    Every input row is evaluated on its own text and produces one output row, even if the row or its doc_id is
    duplicated. A null doc_id sorts last, so component_id is null only if every doc_id in the group is null. Empty
    input gives an empty result, and other columns are ignored. ``block_shingles`` bounds memory per task and does not
    affect the result.
    """
    grouped_df = _assign_groups(documents, similarity, block_shingles)
    component_id = when(col("root.id") == col("vertex.id"), col("doc_id")).otherwise(
        col("root.id")
    )
    is_canonical = component_id.eqNullSafe(col("doc_id"))
    return grouped_df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def deduplicate(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep exactly one row per ``find_groups`` group, the one with the smallest doc_id, with all its columns.

    Only potential duplicates are shuffled.
    """
    key_counts_df = (
        _assign_groups(documents, similarity, block_shingles)
        .groupBy("vertex", "root")
        .count()
    )
    is_duplicate = col("vertex") != col("root")
    affected_df = materialize(
        key_counts_df.filter(is_duplicate | (col("count") > 1)), "affected"
    )
    keyed_df = documents.select(
        frames.row_key("text").alias("vertex"), frames.row_struct()
    )
    is_candidate = might_contain(affected_df, "vertex")
    deduped_df = (
        keyed_df.filter(is_candidate)
        .dropDuplicates(["vertex"])
        .join(affected_df.filter(is_duplicate), "vertex", "left_anti")
    )
    return keyed_df.filter(~is_candidate).unionByName(deduped_df).select("row.*")


def _assign_groups(
    documents: DataFrame, similarity: SimilaritySettings, block_shingles: int
) -> DataFrame:
    """Return each row's doc_id, n_shingles, row key (``vertex``) and the smallest key in its group (``root``)."""
    texts = documents.select(
        col("doc_id").cast("long"), frames.row_key("text").alias("vertex"), "text"
    )
    schema = f"doc_id long, vertex {_VERTEX}, n_shingles long, fingerprint binary, sketch array<long>"
    with frames.shuffle_cleanup(documents.sparkSession):
        sketches_df = materialize(
            texts.mapInArrow(partial(_compute_sketches, similarity), schema), "sketches"
        )
        by_fingerprint = sketches_df.filter(col("n_shingles") > 0).groupBy(
            "fingerprint", "n_shingles"
        )
        sets_df = materialize(
            by_fingerprint.agg(
                F.min("vertex").alias("vertex"), first("sketch").alias("sketch")
            ),
            "sets",
        )
        roots_df = _find_component_roots(sets_df, texts, similarity, block_shingles)
    root_or_self = coalesce("root", "vertex").alias("root")
    set_roots_df = sets_df.join(roots_df, "vertex", "left").select(
        "fingerprint", root_or_self
    )
    return sketches_df.join(set_roots_df, "fingerprint", "left").select(
        "doc_id", "n_shingles", "vertex", root_or_self
    )


def _find_component_roots(
    sets_df: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    block_shingles: int,
) -> DataFrame:
    """Return (vertex, root) for each shingle set that is connected to a vertex with a smaller key."""
    scratch = ScratchTables(sets_df.sparkSession)
    members = scratch.materialize(
        _build_neighbourhoods(
            scratch.materialize(_build_posting_lists(sets_df, similarity), "lists")
        ),
        "members",
    )
    member_texts_df = (
        texts.select("vertex", "text")
        .filter(might_contain(members, "vertex"))
        .dropDuplicates(["vertex"])
    )
    member_texts_df = scratch.materialize(member_texts_df, "texts")

    def find_edges(candidates_df: DataFrame) -> DataFrame:
        tiles_df = (
            _tiles(candidates_df, block_shingles)
            .join(member_texts_df, "vertex")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        return tiles_df.mapInArrow(
            partial(_verify_candidates, similarity), f"vertex {_VERTEX}, root {_VERTEX}"
        )

    pivot_candidates_df = members.withColumns(
        {"root": col("vertex"), "asks": col("vertex") == col("pivot")}
    )
    roots_df = components.connected_components(find_edges(pivot_candidates_df))
    roots_df = components.connected_components(
        roots_df.union(
            find_edges(
                scratch.materialize(
                    _cross_component_candidates(members, roots_df), "outsiders"
                )
            )
        )
    )
    scratch.clear()
    return roots_df


def _compute_sketches(
    similarity: SimilaritySettings, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches.split_text_batches(rows):
        sets = shingle_sets(batch["text"], similarity.n_words)
        sizes = np.array([len(values) for values in sets])
        sketch_values = np.concatenate(
            [values[: similarity.sketch_size] for values in sets]
        )
        yield (
            batch.drop_columns("text")
            .append_column("n_shingles", pa.array(sizes))
            .append_column(
                "fingerprint", pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
            )
            .append_column(
                "sketch",
                arrays.to_lists(sketch_values, sizes.clip(max=similarity.sketch_size)),
            )
        )


def _min_sketch_overlap(n_shingles: Column, similarity: SimilaritySettings) -> Column:
    """Return the minimum number of sketch values that a set shares with any similar set.

    If their union fits into a sketch, the overlap is their full intersection. Otherwise, the number of unshared values
    in the union's sketch is bounded by the size of their symmetric difference, and with high probability the number
    of shared values meets the estimator's threshold.
    """
    threshold_pct = similarity.percent
    sketch_size = similarity.sketch_size
    max_difference = floor(n_shingles * (100 - threshold_pct) / threshold_pct)
    min_overlap = greatest(
        sketch_size - max_difference,
        lit(max(1, int(similarity.least_matches[sketch_size]))),
    )
    return least(ceil(n_shingles * threshold_pct / 100), min_overlap).cast("int")


def _build_posting_lists(
    sets_df: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return (value, vertex, n_shingles, rarity) for each set's rarest sketch values, excluding those unique to it."""
    postings_df = sets_df.select(
        "vertex", "n_shingles", explode("sketch").alias("value")
    )
    value_counts_df = (
        postings_df.groupBy("value").agg(count("*").alias("n")).filter(col("n") > 1)
    )
    prefix_length = (
        size("shared") - _min_sketch_overlap(col("n_shingles"), similarity) + 1
    )
    n_unshared = least("n_shingles", lit(similarity.sketch_size)) - size("shared")
    rarity = aggregate(
        "shared.n", n_unshared.cast("double"), lambda acc, n: acc + 1 / n
    )
    return (
        skew_join(postings_df, value_counts_df, "value")
        .groupBy("vertex", "n_shingles")
        .agg(sort_array(collect_list(struct("n", "value"))).alias("shared"))
        .filter(prefix_length > 0)
        .select(
            "vertex",
            "n_shingles",
            rarity.alias("rarity"),
            F.slice("shared.value", 1, prefix_length).alias("value"),
        )
        .withColumn("value", explode("value"))
    )


def _build_neighbourhoods(postings_df: DataFrame) -> DataFrame:
    """Return (pivot, vertex, weight) for all members of posting lists with two or more entries, pivots included."""
    pivots_df = (
        postings_df.groupBy("value")
        .agg(
            F.min(struct("rarity", "vertex"))["vertex"].alias("pivot"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
    )
    weight = greatest("n_shingles", lit(_LEAST_WEIGHT)).alias("weight")
    return (
        skew_join(postings_df, pivots_df, "value")
        .select("pivot", "vertex", weight)
        .distinct()
    )


def _cross_component_candidates(members: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Return neighbourhoods spanning multiple components, flagging members outside the largest as probes (``asks``).

    Pivots are excluded because they have already been compared with all their neighbours.
    """
    labelled_df = members.filter(col("vertex") != col("pivot")).join(
        roots_df, "vertex", "left"
    )
    labelled_df = labelled_df.withColumn("root", coalesce("root", "vertex"))
    largest_components_df = (
        labelled_df.groupBy("pivot", "root")
        .count()
        .groupBy("pivot")
        .agg(
            F.max(struct("count", "root"))["root"].alias("largest"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
    )
    is_probe = col("root") != col("largest")
    return skew_join(labelled_df, largest_components_df, "pivot").select(
        *labelled_df.columns, is_probe.alias("asks")
    )


def _tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each neighbourhood into blocks, and pair each probe block with itself and every other block."""
    is_probe = col("asks")

    def count_blocks(predicate: Column) -> Column:
        min_blocks = least(
            ceil(F.sum(when(predicate, col("weight"))) / block_shingles),
            count_if(predicate),
        )
        return greatest(
            min_blocks,
            least(ceil(count_if(predicate) / _SMALL_BLOCK_TEXTS), lit(_SPREAD_BLOCKS)),
        )

    block_counts_df = members.groupBy("pivot").agg(
        count_blocks(is_probe).alias("n_asking"),
        count_blocks(~is_probe).alias("n_other"),
        count_if(is_probe).alias("n_askers"),
    )
    n_probe_blocks = col("n_asking")
    vertex_hash = xxhash64("vertex")
    block = when(is_probe, pmod(vertex_hash, n_probe_blocks)).otherwise(
        n_probe_blocks + pmod(vertex_hash, "n_other")
    )
    paired_blocks = sequence(
        lit(0).cast("long"),
        when(is_probe, n_probe_blocks + col("n_other")).otherwise(n_probe_blocks) - 1,
    )
    paired_block = col("partner")
    return (
        skew_join(members, block_counts_df, "pivot")
        .withColumn("partner", explode(paired_blocks))
        .filter((block != paired_block) | (col("n_askers") > 1))
        .select(
            xxhash64(
                "pivot", least(block, paired_block), greatest(block, paired_block)
            ).alias("tile"),
            "vertex",
            "root",
            (block <= paired_block).alias("asks"),
            (block >= paired_block).alias("answers"),
        )
    )


def _verify_candidates(
    similarity: SimilaritySettings, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the verified edges within each tile. Input rows must be sorted by tile."""

    def iter_shingled_rows() -> Iterator[dict]:
        for batch in batches.split_text_batches(rows):
            sets = shingle_sets(batch["text"], similarity.n_words)
            yield from (
                row | {"set": values}
                for row, values in zip(batch.drop_columns("text").to_pylist(), sets)
            )

    edges = []
    schema = pa.schema({"vertex": _ARROW_VERTEX, "root": _ARROW_VERTEX})
    for _, tile in groupby(iter_shingled_rows(), lambda row: row["tile"]):
        tile, root_to_group = list(tile), {}
        groups = np.array(
            [
                root_to_group.setdefault(
                    tuple(row["root"].values()), len(root_to_group)
                )
                for row in tile
            ]
        )
        is_probe, is_target = (
            np.array([row[role] for row in tile]) for role in ("asks", "answers")
        )
        for src, dst in ShingleBlock([row["set"] for row in tile], similarity).links(
            is_probe, is_target, groups
        ):
            edges.append({"vertex": tile[src]["root"], "root": tile[dst]["root"]})
        if len(edges) >= _LINKS_AT_ONCE:
            yield pa.RecordBatch.from_pylist(edges, schema)
            edges = []
    yield pa.RecordBatch.from_pylist(edges, schema)
