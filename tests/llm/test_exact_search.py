"""Tests for M-tree search against a brute-force reference."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm import exact_search, mtree, queries, query_sql
from reelwise.sources import tables
from tests.llm.support import assert_leading_columns_match_sql, with_conflicting_columns
from tests.support import rows


def brute_force_top_k(query_rows, index_rows, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        dot_products = (
            (vec_id, sum(a * b for a, b in zip(query, vector)))
            for vec_id, vector in index_rows
            if vec_id != query_id
        )
        ranked = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id)
            for vec_id, score in dot_products
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return sorted(results)


def make_vectors_df(spark, vector_rows):
    return with_conflicting_columns(
        tables.create_local_df(spark, vector_rows, "vec_id long, vector array<long>")
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    n=st.integers(1, 200),
    dim=st.integers(1, 6),
    max_abs=st.sampled_from([0, 1, 3, 256, 10**9, 2**62]),
    k=st.integers(1, 12),
    page_size=st.sampled_from([2, 3, 16]),
)
def test_single_tree_search_matches_brute_force(seed, n, dim, max_abs, k, page_size):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(n)
    vectors = rng.integers(-max_abs, max_abs + 1, (n, dim))
    tree = mtree.build(ids, vectors, page_size)
    hits = mtree.search(tree, ids[:7], vectors[:7], k)
    index_rows = list(zip(ids.tolist(), vectors.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(
            index_rows[:7], index_rows, k
        )
    ]
    assert sorted(zip(ids[hits.queries], hits.ids, hits.scores)) == sorted(expected)
    assert max(len(page.targets) for page in tree.pages) <= page_size


def test_pruning_skips_most_dot_products_for_clustered_vectors():
    rng = np.random.default_rng(0)
    centers = rng.integers(-200, 200, (100, 16))
    vectors = centers[rng.integers(100, size=16_000)] + rng.integers(
        -9, 9, (16_000, 16)
    )
    ids = np.arange(len(vectors))
    hits = mtree.search(mtree.build(ids, vectors, 32), ids[:50], vectors[:50], 5)
    dot_products = vectors[:50] @ vectors.T
    np.fill_diagonal(dot_products, -(2**62))
    assert hits.scores.tolist() == np.sort(dot_products)[:, :-6:-1].ravel().tolist()
    assert hits.n_computed < 0.25 * dot_products.size


@pytest.mark.parametrize("k", [4, 1000])
def test_sharded_search_matches_brute_force_with_ties_and_edge_cases(spark, k):
    random_vectors = np.random.default_rng(1).integers(-3, 4, (300, 4)).tolist()
    index_rows = [
        (vec_id, [2, 2, 2, 2] if vec_id % 3 == 0 else vector)
        for vec_id, vector in enumerate(random_vectors)
    ]
    index_rows += [index_rows[1], (1, [9, 9]), (-(2**63), []), (2**63 - 1, [1] * 500)]
    invalid_rows = [(None, [5, 5, 5, 5]), (400, None), (401, [50, None, 50, 50])]
    query_rows = [*index_rows[:20], *index_rows[-3:]]

    index = exact_search.build_index(
        make_vectors_df(spark, index_rows + invalid_rows), shard_rows=64, page_size=4
    )
    result_df = exact_search.top_k(
        index,
        make_vectors_df(spark, query_rows + query_rows[:2] + invalid_rows),
        k,
        block_rows=8,
    )
    assert index.n_shards == 5
    assert sorted(rows(result_df)) == brute_force_top_k(query_rows, index_rows, k)


def test_empty_index_or_queries_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, [1]), (2, [2])])
    empty_df = make_vectors_df(spark, [])
    assert (
        rows(exact_search.top_k(exact_search.build_index(vectors_df), empty_df, 3))
        == []
    )
    assert (
        rows(exact_search.top_k(exact_search.build_index(empty_df), vectors_df, 3))
        == []
    )


def test_only_finite_vectors_are_quantized(spark):
    embeddings = [
        [0.5, -0.001, 0.0039],
        [],
        None,
        [1.0, None],
        [math.nan],
        [1.0, -math.inf],
    ]
    embeddings_df = tables.create_local_df(
        spark, [(vector,) for vector in embeddings], "embedding array<float>"
    )
    assert rows(embeddings_df.select(exact_search.quantize("embedding", 256))) == [
        ([128, -1, 0],),
        ([],),
        *[(None,)] * 4,
    ]


def test_nearest_neighbours_match_sql(spark, corpus_dir):
    assert_leading_columns_match_sql(
        queries.find_nearest_vectors(spark, corpus_dir),
        query_sql.NEAREST_VECTORS_SQL,
        corpus_dir,
    )
