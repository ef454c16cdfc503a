"""Count tokens per document without producing token ids.

A text's token count is the sum, over its pre-tokens, of frequency times subword count. Subword counts are computed
once per distinct pre-token in the corpus and joined to these frequencies.

Frequent pre-tokens would be hot keys in that join and account for most of its rows, so they are broadcast in a
size-limited lookup table and joined map-side. Only the long tail is shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    length,
    make_valid_utf8,
    monotonically_increasing_id,
    zeroifnull,
)

from reelwise.llm import batches, frames, pre_tokens
from reelwise.sources.workspace import scratch_cleanup_scope, materialize

_MAX_COMMON_PRE_TOKEN_LENGTH = 32


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    n_common: int = 200_000,
    probe_documents: int = 20_000,
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for each (doc_id, text) row, using the given tokenizer JSON file.

    Texts are never truncated and no tokens are added; a special token in the text counts as one token. A null or empty
    text has zero bytes and tokens. Duplicate rows and rows with a duplicate or null doc_id each produce an output row.
    Empty input returns an empty result, and other columns are ignored.

    Up to ``n_common`` frequent pre-tokens from a sample of about ``probe_documents`` documents are broadcast. Neither
    setting affects the counts.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer = sc.broadcast(pre_tokens.load(tokenizer_path))
    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    sample_fraction = probe_documents / max(texts.count(), probe_documents)
    common = sc.broadcast(
        _common_pre_tokens(texts.sample(sample_fraction, seed=0), tokenizer, n_common)
    )

    # Give each row a surrogate key. It is materialized once, so task retries cannot change it.
    keyed = texts.withColumn("serial", monotonically_increasing_id())
    schema = "serial long, doc_id long, n_bytes long, pre_token string, frequency long"
    frequencies = materialize(
        keyed.mapInArrow(partial(_count_pre_tokens, tokenizer, common), schema),
        "pre-tokens",
    )
    rare_pre_tokens = frequencies.filter(col("pre_token").isNotNull())
    subword_counts = (
        rare_pre_tokens.select("pre_token")
        .distinct()
        .withColumn("n_pieces", _count_subwords(tokenizer))
    )
    rare_totals = frames.skew_join(
        rare_pre_tokens, subword_counts, "pre_token"
    ).groupBy("serial")
    rare_totals = rare_totals.agg(
        F.sum(col("frequency") * col("n_pieces")).alias("of_rare")
    )
    row_totals = frequencies.filter(col("pre_token").isNull()).join(
        rare_totals, "serial", "left"
    )
    return row_totals.select(
        "doc_id",
        "n_bytes",
        (col("frequency") + zeroifnull("of_rare")).alias("n_tokens"),
    )


def _count_subwords(tokenizer: Broadcast) -> Column:
    @arrow_udf("int")
    def count_subwords_udf(tokens: pa.Array) -> pa.Array:
        tokenize = tokenizer.value.model.tokenize
        counts = (
            1 if token[0] == pre_tokens.SPECIAL_TOKEN_MARKER else len(tokenize(token))
            for token in tokens.to_pylist()
        )
        return pa.array(counts, pa.int32())

    return count_subwords_udf("pre_token")


@scratch_cleanup_scope()
def _common_pre_tokens(texts: DataFrame, tokenizer: Broadcast, most: int) -> pa.Table:
    """Return a (pre_token, n_pieces) lookup table for the most frequent short pre-tokens."""

    def count_frequencies(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_text_batches(rows):
            tokens = pre_tokens.split(tokenizer.value, batch["text"])
            yield pa.record_batch(
                {"pre_token": tokens.distinct, "n": np.bincount(tokens.codes)}
            )

    counts = texts.mapInArrow(count_frequencies, "pre_token string, n long").filter(
        length("pre_token") <= _MAX_COMMON_PRE_TOKEN_LENGTH
    )
    return (
        frames.most_frequent(counts, "pre_token", most)
        .withColumn("n_pieces", _count_subwords(tokenizer))
        .toArrow()
    )


def _count_pre_tokens(
    tokenizer: Broadcast, common: Broadcast, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's subword total for common pre-tokens (null pre_token) and a frequency row per rare one."""
    for batch in batches.split_text_batches(rows):
        tokens = pre_tokens.split(tokenizer.value, batch["text"])
        lookup_indices = pc.index_in(
            tokens.distinct, value_set=common.value["pre_token"].combine_chunks()
        )
        n_subwords = (
            common.value["n_pieces"]
            .take(lookup_indices)
            .fill_null(-1)
            .to_numpy()[tokens.codes]
        )
        yield pa.record_batch(
            {
                "serial": batch["serial"],
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"])
                .fill_null(0)
                .cast(pa.int64()),
                "pre_token": pa.nulls(len(batch), pa.string()),
                "frequency": batches.segment_sums(n_subwords.clip(0), tokens.lengths),
            }
        )
        is_rare = n_subwords < 0
        packed_keys, frequency = np.unique(
            tokens.owners()[is_rare] << 32 | tokens.codes[is_rare], return_counts=True
        )
        yield pa.record_batch(
            {
                "serial": batch["serial"].take(packed_keys >> 32),
                "doc_id": pa.nulls(len(packed_keys), pa.int64()),
                "n_bytes": pa.nulls(len(packed_keys), pa.int64()),
                "pre_token": tokens.distinct.take(packed_keys & 0xFFFFFFFF),
                "frequency": frequency,
            }
        )
