"""Exact top-k search by inner product over sharded M-trees.

Vectors are hash-partitioned by row into shards of bounded size, so duplicate vectors do not cause skew. Each shard is
indexed once and stored with one row per page. Queries search every shard's tree in blocks of bounded size, and tasks
emit at most k hits per query and shard.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from reelwise.functions import arrays
from reelwise.llm import mtree
from reelwise.sources.workspace import materialize

_PAGES_SCHEMA = (
    "shard long, page long, squared_length double, is_leaf boolean, targets array<long>, vectors array<long>, "
    "radii array<double>, parent_distances array<double>"
)


@dataclass(frozen=True)
class Index:
    """A sharded M-tree index, with one row per tree page."""

    pages: DataFrame
    n_shards: int


def quantize(vector: Column | str, scale: int) -> Column:
    """Return floor(scale * x) per component, or null if the vector is null or has a null or non-finite component."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def build_index(
    vectors: DataFrame, shard_rows: int = 16_384, page_size: int = 128
) -> Index:
    """Build an index over (vec_id, vector) rows, where each vector is an array of integers.

    Rows with a null id, vector or component are skipped. Duplicate rows are kept, and other columns are ignored.
    """
    if page_size < 2:
        raise ValueError("A page must hold at least two entries")
    n_shards = max(1, math.ceil(vectors.count() / shard_rows))

    def build_pages(shard: pa.Table) -> pa.Table:
        tree = mtree.build(
            shard["vec_id"].to_numpy(), _to_padded_matrix(shard["vector"]), page_size
        )
        shard_fields = {
            "shard": shard["shard"][0].as_py(),
            "squared_length": tree.squared_length,
        }
        return pa.Table.from_pylist(
            [
                {
                    **shard_fields,
                    "page": page_id,
                    **page._replace(vectors=page.vectors.ravel())._asdict(),
                }
                for page_id, page in enumerate(tree.pages)
            ]
        )

    # Hash the row id to spread even identical rows. Materialize the assignment so a task retry cannot change it.
    sharded = _filter_valid_vectors(vectors).withColumn(
        "shard", pmod(xxhash64(monotonically_increasing_id()), lit(n_shards))
    )
    shards = materialize(sharded, "shards").groupBy("shard")
    return Index(
        materialize(shards.applyInArrow(build_pages, _PAGES_SCHEMA), "pages"), n_shards
    )


def top_k(
    index: Index, queries: DataFrame, k: int, block_rows: int = 4096
) -> DataFrame:
    """Return up to k highest inner products per (vec_id, vector) query, as (query_id, rank, vec_id, score).

    A query never matches its own id, and ties go to the smaller id. Vectors may be empty or differ in length; they are
    zero-padded. Scores saturate at the int64 limits. Queries with a null id, vector or component are skipped, duplicate
    queries are deduplicated, and different queries sharing an id are ranked separately. Empty input on either side
    gives an empty result, and other columns are ignored.
    """
    distinct_queries = materialize(
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("tag", xxhash64("vec_id", "vector")),
        "queries",
    )
    n_blocks = max(1, math.ceil(distinct_queries.count() / block_rows))

    def group_by_task(df: DataFrame, shard: Column, block: Column):
        assigned = df.withColumn("shard", shard).withColumn("block", block)
        return assigned.withColumn(
            "task", col("shard") * n_blocks + col("block")
        ).groupBy("task")

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(count - 1).cast("long")))

    def search_shard(pages: pa.Table, block: pa.Table) -> pa.Table:
        query_indices = ids = scores = np.zeros(0, np.int64)
        if len(pages) and len(block):
            tree = _deserialize_tree(pages)
            matrix = _to_padded_matrix(block["vector"], tree.pages[0].vectors.shape[1])
            query_indices, ids, scores, _ = mtree.search(
                tree, block["vec_id"].to_numpy(), matrix, k
            )
        query_rows = block.take(query_indices)
        return pa.table(
            {
                "query_id": query_rows["vec_id"],
                "tag": query_rows["tag"],
                "vec_id": ids,
                "score": scores,
            }
        )

    trees = group_by_task(index.pages, col("shard"), explode_range(n_blocks))
    blocks = group_by_task(
        distinct_queries, explode_range(index.n_shards), pmod("tag", lit(n_blocks))
    )
    hits = trees.cogroup(blocks).applyInArrow(
        search_shard, "query_id long, tag long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "tag").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack the vectors as rows of a zero-padded matrix, truncated to ``width`` columns if given."""
    lengths = arrays.list_lengths(vectors)
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = arrays.flatten_lists(
        vectors
    )
    return matrix[:, :width]


def _deserialize_tree(page_table: pa.Table) -> mtree.Tree:
    page_table = page_table.sort_by("page")
    array_columns = (
        [cell.values.to_numpy() for cell in page_table[name]]
        for name in mtree.Page._fields[1:]
    )
    pages = (
        mtree.Page(*fields)
        for fields in zip(page_table["is_leaf"].to_pylist(), *array_columns)
    )
    reshaped_pages = [
        page._replace(vectors=page.vectors.reshape(len(page.targets), -1))
        for page in pages
    ]
    return mtree.Tree(reshaped_pages, page_table["squared_length"][0].as_py())
