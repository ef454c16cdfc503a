"""End-to-end tests for the corpus pipeline, and empty-input tests for every query."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelwise.llm import near_duplicates, pre_tokens, queries
from reelwise.sources.workspace import materialize
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    read,
    with_conflicting_columns,
)
from tests.support import to_multiset, rows

QUERIES = [
    queries.count_tokens,
    queries.mix_sources,
    queries.group_near_duplicates,
    queries.scan_licences,
    queries.find_nearest_vectors,
    queries.score_quality,
    queries.archive_pages,
    queries.filter_urls,
    queries.apply_quality_rules,
    queries.encode_and_decode,
    corpus_pipeline.run,
]


def test_pipeline_applies_every_stage(spark, corpus_dir):
    stage_dfs = [queries.read(spark, corpus_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    input_ids, cleaned_ids, high_quality_ids, deduplicated_ids, sampled_ids = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert (
        input_ids.keys()
        > cleaned_ids.keys()
        > high_quality_ids.keys()
        > deduplicated_ids.keys()
        > sampled_ids.keys()
    )

    assert cleaned_ids.keys() == {
        row.doc_id
        for row in queries.apply_quality_rules(spark, corpus_dir).collect()
        if row.kept
    }
    labels = [row for row in read(corpus_dir, "labels") if row["doc_id"] in cleaned_ids]
    confusion_matrix = Counter(
        (row["quality"], row["doc_id"] in high_quality_ids) for row in labels
    )
    assert (
        confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] >= 5 * confusion_matrix[0, True]
    )
    assert deduplicated_ids == Counter(
        {
            row.component_id
            for row in near_duplicates.find_groups(stage_dfs[2]).collect()
        }
    )
    assert set(sampled_ids.values()) == {1, 2}

    tokenizer = Tokenizer.from_file(
        pre_tokens.resolve_tokenizer_path(queries.ENCODING_TOKENIZER)
    )
    encoded = corpus_pipeline.run(spark, corpus_dir).collect()
    assert all(row.n_tokens == len(row.ids) for row in encoded)
    decoded = Counter((row.doc_id, tokenizer.decode(row.ids)) for row in encoded)
    assert decoded == to_multiset(stage_dfs[-1].select("doc_id", "text"))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, corpus_dir, name, stage
):
    input_rows = [
        (doc_id, text, None if i % 2 else "a")
        for i, (doc_id, text) in enumerate(make_edge_case_rows())
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, input_rows))
    result_df = stage(spark, documents_df, corpus_dir)
    if stage is corpus_pipeline.encode:
        assert to_multiset(result_df.select("doc_id")) == to_multiset(
            documents_df.select("doc_id")
        )
    else:
        assert result_df.dtypes == documents_df.dtypes
        assert set() < set(rows(result_df)) < set(rows(documents_df))


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_give_empty_results(spark, empty_corpus_dir, query):
    assert rows(query(spark, empty_corpus_dir)) == []
