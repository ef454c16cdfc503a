"""Tests for token counting, encoding and decoding against the tokenizers library."""

import hashlib
import json
import struct
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from reelwise.functions import arrays
from reelwise.llm import batches, bpe, pre_tokens, queries, token_counts
from reelwise.sources import tables
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    read,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan, rows

BYTES, WORDS = map(
    pre_tokens.resolve_tokenizer_path,
    (queries.ENCODING_TOKENIZER, queries.COUNTING_TOKENIZER),
)
REFERENCE_TOKENIZERS = {path: Tokenizer.from_file(path) for path in (BYTES, WORDS)}
MERGES = {
    path: bpe.build_merge_table(tokenizer)
    for path, tokenizer in REFERENCE_TOKENIZERS.items()
}

FRAGMENTS = [*"  \n\t\r'aaeEsß1.!\u00a0\u0085\u2003\u3000\u1680\u0301é日", "'ll", "the"]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", ".\n", *'İΣЖÄ×µ,")']
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(exclude_categories=["Cs"]), max_size=30
).map("".join)


def encode_with_reference(path: str, text: str | None) -> list[int]:
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", REFERENCE_TOKENIZERS)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.none() | TEXTS, min_size=1, max_size=5))
def test_batch_encoding_matches_reference(path, texts):
    pre_tokenized = pre_tokens.split(
        REFERENCE_TOKENIZERS[path], pa.array(texts, pa.string())
    )
    ids, lengths = batches.expand_tokens(
        pre_tokenized, *bpe.encode_words(MERGES[path], pre_tokenized.distinct)
    )
    actual = [row_ids.tolist() for row_ids in np.split(ids, np.cumsum(lengths)[:-1])]
    assert actual == [encode_with_reference(path, text) for text in texts]


@pytest.mark.parametrize("path", REFERENCE_TOKENIZERS)
def test_tokenization_matches_reference_for_fragment_sequences_and_unicode_characters(
    path,
):
    texts = list(
        map("".join, product([*" \n'sÉ.1\u00a0\u0301×", "<|endoftext|>"], repeat=4))
    )
    texts += [f"{c}. {c}{c},\n{c}A{c}\n\n{c} a{c}\n{c}" for c in map(chr, range(0x600))]
    pre_tokenized = pre_tokens.split(REFERENCE_TOKENIZERS[path], pa.array(texts))
    ids, _ = batches.expand_tokens(
        pre_tokenized, *bpe.encode_words(MERGES[path], pre_tokenized.distinct)
    )
    assert ids.tolist() == [
        token_id for text in texts for token_id in encode_with_reference(path, text)
    ]


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFKD()),
        lambda tokenizer: setattr(tokenizer.pre_tokenizer, "add_prefix_space", True),
        lambda tokenizer: tokenizer.add_special_tokens(["[turn:end]", "STOP"]),
    ],
)
def test_falls_back_to_tokenizer_for_words_it_modifies(change):
    tokenizer = Tokenizer.from_file(BYTES)
    text = "Café, ĳs.\nNext[turn:end] nonSTOPping: words!\nÉté"
    change(tokenizer)
    pre_tokenized = pre_tokens.split(tokenizer, pa.array([text]))
    ids, _ = batches.expand_tokens(
        pre_tokenized,
        *bpe.encode_words(bpe.build_merge_table(tokenizer), pre_tokenized.distinct),
    )
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoding_long_word_needs_near_linear_work(monkeypatch):
    word = generate_text(1, 40_000).replace(" ", "")
    lookup_sizes = []
    original_ranks_at = bpe._ranks_at
    monkeypatch.setattr(
        bpe,
        "_ranks_at",
        lambda *args: lookup_sizes.append(len(args[1])) or original_ranks_at(*args),
    )
    ids, _ = bpe.encode_words(MERGES[BYTES], pa.array([word]))
    assert ids.tolist() == encode_with_reference(BYTES, word)
    assert sum(lookup_sizes) < 30 * len(word)


@pytest.mark.parametrize("most_bytes, n_merged", [(0, 250), (2000, 150), (9000, 100)])
def test_cached_words_are_not_reencoded(monkeypatch, most_bytes, n_merged):
    words = generate_text(1, 100).split()
    encoder = bpe.CachedWordEncoder(MERGES[BYTES], most_bytes)
    miss_counts = []
    original_encode_words = bpe.encode_words
    monkeypatch.setattr(
        bpe,
        "encode_words",
        lambda merge_table, uncached: miss_counts.append(len(uncached))
        or original_encode_words(merge_table, uncached),
    )
    for batch in (words[::2], words, [], words[::-1]):
        ids, lengths = encoder.encode(pa.array(batch, pa.string()))
        assert arrays.to_lists(ids, lengths).to_pylist() == [
            encode_with_reference(BYTES, word) for word in batch
        ]
    assert sum(miss_counts) == n_merged


@pytest.mark.parametrize(
    "path, n_common", [(WORDS, 0), (WORDS, 20), (BYTES, 1_000_000)]
)
def test_edge_case_token_counts_are_independent_of_broadcast_pre_tokens(
    spark, no_broadcast, path, n_common
):
    documents_df = with_conflicting_columns(make_texts_df(spark, make_edge_case_rows()))
    expected = [
        (doc_id, len((text or "").encode()), len(encode_with_reference(path, text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(
        token_counts.count_tokens(documents_df, path, n_common, probe_documents=15)
    ) == Counter(expected)


def test_corpus_token_counts_match_reference(spark, corpus_dir):
    documents = read(corpus_dir, "documents")
    encodings = {
        row["doc_id"]: (row["text"].encode(), encode_with_reference(WORDS, row["text"]))
        for row in documents
    }
    expected = [
        (doc_id, len(text_bytes), len(ids), len(ids) > 2048)
        for doc_id, (text_bytes, ids) in encodings.items()
    ]
    assert sorted(rows(queries.count_tokens(spark, corpus_dir))) == sorted(expected)


def test_frequent_pre_tokens_are_not_shuffled(spark, working_tables):
    texts_df = make_texts_df(
        spark,
        [(n, f"{generate_text(0, 30)} {generate_text(1 + n, 30)}") for n in range(200)],
    ).repartition(6)
    token_counts.count_tokens(texts_df, WORDS, n_common=40)
    shuffled_counts = Counter(
        row.pre_token for row in working_tables[-1].dropna(subset="pre_token").collect()
    )
    assert len(shuffled_counts) > 5000 and max(shuffled_counts.values()) < 5


def test_edge_case_encodings_match_reference_and_round_trip(spark):
    encoded_df = bpe.encode(
        with_conflicting_columns(make_texts_df(spark, make_edge_case_rows())), BYTES
    )
    actual = rows(encoded_df.withColumn("text", bpe.decode(spark, "ids", BYTES)))
    assert actual == [
        (doc_id, encode_with_reference(BYTES, text), text or "")
        for doc_id, text in make_edge_case_rows()
    ]


def test_corpus_digests_match_reference_without_a_shuffle(spark, corpus_dir):
    expected = []
    for row in read(corpus_dir, "documents"):
        ids = encode_with_reference(BYTES, row["text"])
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            REFERENCE_TOKENIZERS[BYTES].decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    result_df = queries.encode_and_decode(spark, corpus_dir)
    assert sorted(rows(result_df)) == sorted(expected)
    assert "Exchange" not in get_executed_plan(result_df)


def test_decoding_arbitrary_ids_matches_reference(spark):
    id_lists = [
        *np.random.default_rng(0).integers(0, 300, (50, 12)).tolist(),
        [50256, 13],
        [60_000, 13],
        [],
    ]
    ids_df = tables.create_local_df(
        spark, [(ids,) for ids in [*id_lists, None, [None, -5, 13]]], "ids array<int>"
    )
    expected = [
        REFERENCE_TOKENIZERS[BYTES].decode(ids, skip_special_tokens=False)
        for ids in id_lists
    ]
    assert [
        text for (text,) in rows(ids_df.select(bpe.decode(spark, "ids", BYTES)))
    ] == [*expected, "", "."]


def test_end_of_word_suffixes_decode_to_spaces(spark):
    encoded_df = bpe.encode(make_texts_df(spark, [(1, "Two  WORDS")]), WORDS)
    assert rows(encoded_df.select(bpe.decode(spark, "ids", WORDS))) == [("two words ",)]


def test_invalid_utf8_encodes_as_replacement_character(spark):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert rows(bpe.encode(invalid_utf8_df, BYTES)) == [
        (1, encode_with_reference(BYTES, "a\ufffdb"))
    ]


def test_rejects_tokenizer_whose_pre_tokens_cross_word_boundaries(tmp_path):
    spec = json.loads(Path(BYTES).read_text(encoding="utf-8"))
    spec["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "whole.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="past the end of a word"):
        pre_tokens.load(str(tmp_path / "whole.json"))


def test_large_batches_are_split_at_row_boundaries(monkeypatch):
    monkeypatch.setattr(batches, "PIECE_BYTES", 10)
    texts = ["a" * 25, None, "b" * 4, "", "c" * 4, "d" * 4]
    chunks = [
        chunk["text"]
        for chunk in batches.split_text_batches([pa.record_batch({"text": texts})])
    ]
    assert [chunk.to_pylist() for chunk in chunks] == [texts[:1], texts[1:5], texts[5:]]
    assert batches.to_raw_bytes(chunks[1])[0].tobytes() == b"bbbbcccc"
    assert batches.split_words(chunks[1]).lengths.tolist() == [0, 1, 0, 1]
