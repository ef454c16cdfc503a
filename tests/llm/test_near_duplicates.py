"""Tests for near-duplicate grouping against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lower, when

from reelwise.llm import components, frames, near_duplicates, queries, query_sql
from reelwise.sources import tables
from tests.llm.support import (
    assert_leading_columns_match_sql,
    make_edge_case_rows,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan, rows


def shingle_set(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_connected_components(vertices, edges) -> dict:
    groups = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups[src] |= groups[dst]
            groups.update(dict.fromkeys(groups[dst], groups[src]))
    return {vertex: min(group) for vertex, group in groups.items()}


def brute_force_duplicate_groups(texts: list[str | None]) -> list[tuple]:
    shingles = dict(enumerate(map(shingle_set, texts)))
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b]) > 0
    ]
    return [
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in find_connected_components(shingles, edges).items()
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_borderline_texts() -> list[str]:
    """Generate groups straddling the similarity threshold, transitive chains, and texts sharing only boilerplate."""
    rng, texts = random.Random(0), []
    for seed, n_words in enumerate([9, 20, 45, 100, 130, 400, 1500]):
        texts += [
            apply_random_edits(
                generate_text(seed, n_words), rng.randint(0, 1 + n_words // 35), rng
            )
            for _ in range(25)
        ]
    chain_words = generate_text(50, 700).split()
    texts += [" ".join(chain_words[start : start + 204]) for start in range(0, 500, 25)]
    texts += [f"{generate_text(60, 80)} {generate_text(100 + n, n)}" for n in range(60)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("block_shingles", [near_duplicates.BLOCK_SHINGLES, 4000])
def test_borderline_groups_match_brute_force_at_any_tile_size(
    spark, no_broadcast, block_shingles
):
    texts = make_borderline_texts()
    groups_df = near_duplicates.find_groups(
        make_texts_df(spark, enumerate(texts)), block_shingles=block_shingles
    )
    assert sorted(rows(groups_df)) == brute_force_duplicate_groups(texts)


def test_pairs_match_at_threshold_but_not_below(spark):
    texts = []
    for seed, n_shingles in enumerate([4, 8, 96, 100, 128, 400, 4000] * 10):
        words = generate_text(seed, n_shingles + 4).split()
        texts += [" ".join(words), " ".join(words[n_shingles // 4 + seed % 2 :])]
    actual = sorted(
        rows(near_duplicates.find_groups(make_texts_df(spark, enumerate(texts))))
    )
    assert [kept for *_, kept in actual] == [True, False, True, True] * 35


def test_corpus_groups_match_sql(spark, corpus_dir):
    groups_df = queries.group_near_duplicates(spark, corpus_dir)
    assert_leading_columns_match_sql(
        groups_df, query_sql.NEAR_DUPLICATE_GROUPS_SQL, corpus_dir
    )


def test_edge_case_groups_match_brute_force(spark):
    texts = [text for _, text in make_edge_case_rows()] * 2 + [
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "x " * 9,
        "X " * 5,
        "x " * 4,
    ]
    groups_df = near_duplicates.find_groups(
        with_conflicting_columns(make_texts_df(spark, enumerate(texts)))
    )
    assert sorted(rows(groups_df)) == brute_force_duplicate_groups(texts)


def test_handles_null_and_duplicate_ids(spark):
    input_rows = [
        (None, "a"),
        (7, "a"),
        (7, "a"),
        (7, "A"),
        (7, "b"),
        (3, "b"),
        (None, "c"),
        (None, "C"),
    ]
    input_rows += [(8, None), (9, "")]
    documents_df = with_conflicting_columns(make_texts_df(spark, input_rows))
    component_ids = [7, 7, 7, 7, 3, 3, None, None, 8, 9]
    expected = Counter(
        (doc_id, component_id, doc_id == component_id)
        for (doc_id, _), component_id in zip(input_rows, component_ids)
    )
    assert (
        to_multiset(near_duplicates.find_groups(documents_df).drop("n_shingles"))
        == expected
    )

    deduplicated_df = near_duplicates.deduplicate(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes and to_multiset(
        deduplicated_df
    ) <= to_multiset(documents_df)
    assert to_multiset(deduplicated_df.select("doc_id", lower("text"))) == Counter(
        [(7, "a"), (3, "b"), (None, "c"), (8, None), (9, "")]
    )


def test_large_group_and_boilerplate_need_linear_work_in_bounded_tiles(
    spark, monkeypatch
):
    rng = random.Random(1)
    tile_sizes = []
    original_tiles = near_duplicates._tiles
    variants = [
        generate_text(0, 150),
        *(
            f"{apply_random_edits(generate_text(0, 150), 1, rng)} n{n}"
            for n in range(999)
        ),
    ]
    texts = (
        variants
        + [generate_text(0, 150)] * 1000
        + [f"{generate_text(1, 50)} {generate_text(2 + n, 150)}" for n in range(1000)]
    )

    def record_tile_sizes(*args):
        tile_sizes.extend(
            n for _, n in rows(original_tiles(*args).groupBy("tile").count())
        )
        return original_tiles(*args)

    monkeypatch.setattr(near_duplicates, "_tiles", record_tile_sizes)
    groups_df = near_duplicates.find_groups(
        make_texts_df(spark, enumerate(texts)), block_shingles=50_000
    )
    assert sorted(rows(groups_df.select("doc_id", "component_id"))) == [
        (n, n if n >= 2000 else 0) for n in range(3000)
    ]
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 5 * len(variants)


def test_connected_components_on_long_paths_and_random_edges(spark, no_broadcast):
    rng = random.Random(2)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(170)),
        (9, 9),
    ]
    expected = [
        (vertex, root)
        for vertex, root in find_connected_components(range(500), edges).items()
        if vertex != root
    ]
    assert (
        sorted(
            rows(
                components.connected_components(
                    tables.create_local_df(spark, edges, "a int, b int")
                )
            )
        )
        == expected
    )


def test_skew_join_splits_hot_key_when_joining_to_aggregate(
    spark, no_broadcast, configure
):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = spark.range(0, 50_000, 1, 8).withColumn(
        "key", when(col("id") % 10 > 0, 0).otherwise(col("id"))
    )
    assert "skew=true" in get_executed_plan(
        frames.skew_join(facts_df, facts_df.groupBy("key").count(), "key")
    )
