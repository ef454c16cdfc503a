"""Tests for apportionment and weighted source mixing."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm import mixing, queries
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read,
    with_conflicting_columns,
)
from tests.support import to_multiset

WEIGHTS = {"hot": 1, "small": 5, None: 2}
SETTINGS = mixing.Settings(scale=1.0, n_shards=4, blocks_per_shard=100)


def compute_capped_allocations(
    sizes: list[int], weights: list[int], total: Fraction
) -> list[Fraction]:
    """Allocate the total by weight, capping each source at twice its size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = [i for i in range(len(sizes)) if i not in capped]
        allocations = {
            i: (total - sum(capped.values()))
            * weights[i]
            / sum(weights[j] for j in uncapped)
            for i in uncapped
        }
        newly_capped = {
            i: 2 * sizes[i] for i in uncapped if allocations[i] > 2 * sizes[i]
        }
        if not newly_capped:
            return [(allocations | capped)[i] for i in range(len(sizes))]
        capped |= newly_capped


@pytest.fixture
def corpus(spark):
    sources = ["hot"] * 12 + [None] * 7 + ["small", "unweighted"]
    return make_documents_df(
        spark, [(n, generate_text(n, n % 37), sources[n % 21]) for n in range(600)]
    )


@settings(database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 9)), min_size=1, max_size=8)
)
def test_targets_match_capped_allocations(sources):
    sizes, weights = map(list, zip(*sources))
    total = Fraction(3, 2) * sum(sizes)
    assert mixing.targets(sizes, weights, total, 2) == compute_capped_allocations(
        sizes, weights, total
    )


def test_sainte_lague_allocates_by_highest_quotient():
    assert mixing.sainte_lague([53, 24, 23], [9, 9, 9], 7) == [0, 1, 2, 0, 0, 1, 2]
    assert mixing.sainte_lague([1, 3, 1, 0], [9, 9, 9, 9], 4) == [1, 0, 1, 2]
    assert mixing.sainte_lague([100, 1], [2, 3], 9) == [0, 0, 1, 1, 1]


def test_corpus_mix_meets_targets(spark, corpus_dir):
    doc_sizes = {
        row["doc_id"]: (row["source"], len(row["text"].encode().split()))
        for row in read(corpus_dir, "documents")
    }
    source_sizes = Counter()
    for source, size in sorted(doc_sizes.values()):
        source_sizes[source] += size
    weights = [weight for _, weight in zip(source_sizes, cycle((5, 2, 1)))]
    allocations = compute_capped_allocations(
        list(source_sizes.values()), weights, Fraction(3, 2) * source_sizes.total()
    )
    expected = dict(zip(source_sizes, map(float, allocations)))
    sampled_words = Counter()

    mix_rows = queries.mix_sources(spark, corpus_dir).collect()
    assert {
        row.doc_id: (row.source, row.size) for row in mix_rows
    } == doc_sizes and len(mix_rows) == len(doc_sizes)
    for row in mix_rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            expected[row.source],
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(expected, abs=10)


def test_shards_contain_whole_blocks_in_target_proportions(corpus):
    mix_rows = mixing.compute_mix(corpus, WEIGHTS, SETTINGS).collect()
    targets = {row.source: row.target for row in mix_rows}
    word_counts = defaultdict(Counter)
    for row in mix_rows:
        assert all(
            0 <= span.start < span.start + span.n_words <= row.size
            for span in row.spans
        )
        for span in row.spans:
            word_counts[row.source][span.shard] += span.n_words
    block_size = -(-sum(targets.values()) // 400)
    assert targets["unweighted"] == 0 and word_counts.keys() == WEIGHTS.keys()
    assert all(
        n % block_size == 0
        for source in ("hot", None)
        for n in word_counts[source].values()
    )
    for source in WEIGHTS:
        assert [word_counts[source][shard] for shard in range(4)] == pytest.approx(
            [targets[source] / 4] * 4, abs=2 * block_size
        )


def test_sampling_depends_on_seed_but_not_partitioning(corpus, no_broadcast):
    def collect_sample(documents_df, seed: int) -> Counter:
        return to_multiset(
            mixing.compute_mix(
                documents_df, WEIGHTS, mixing.Settings(seed=seed)
            ).select("doc_id", "taken")
        )

    assert (
        collect_sample(corpus, 0)
        == collect_sample(corpus.repartition(7), 0)
        != collect_sample(corpus, 1)
    )


def test_sample_documents_repeats_whole_rows_by_rounded_sampling_ratio(corpus):
    documents_df = with_conflicting_columns(corpus)
    sampled_df = mixing.sample_documents(documents_df, WEIGHTS, SETTINGS)
    copy_counts = Counter(row.doc_id for row in sampled_df.collect())
    assert (
        sampled_df.dtypes == documents_df.dtypes
        and to_multiset(sampled_df).keys() <= to_multiset(documents_df).keys()
    )
    for row in mixing.compute_mix(documents_df, WEIGHTS, SETTINGS).collect():
        assert copy_counts[row.doc_id] == (
            int(row.taken / row.size + 0.5) if row.size else 0
        )


def test_mix_includes_every_edge_case_row(spark):
    documents_df = make_documents_df(
        spark, [(*row, None) for row in make_edge_case_rows()]
    )
    mix_df = mixing.compute_mix(
        documents_df, {None: 1, "absent": 9}, mixing.Settings(scale=5)
    )
    sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(mix_df.select("doc_id", "size", "taken")) == Counter(
        (doc_id, size, 2 * size) for doc_id, size in sizes
    )


def test_corpus_without_words_has_zero_allocations(spark):
    mix_df = mixing.compute_mix(
        make_documents_df(spark, [(1, None, "a"), (2, " ", None)]), {"a": 1, None: 1}
    )
    assert to_multiset(mix_df.select("target", "taken")) == {(0.0, 0): 2}


def test_rejects_negative_weight(corpus):
    with pytest.raises(ValueError, match="negative"):
        mixing.compute_mix(corpus, {"hot": -1})
