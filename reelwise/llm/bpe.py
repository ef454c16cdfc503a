"""Batched byte-pair encoding (BPE) and decoding of documents.

A batch's distinct pre-tokens are stored in one flat symbol array. Each pass finds every word's lowest-ranked pair by
binary search over the sorted pair keys, then merges those pairs in all words at once. Words are first split between
any two characters that no merge joins, so a very long word does not take thousands of passes.
There is no shuffle, and only the tokenizer file's tables are broadcast.
"""

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Tokenizer

from reelwise.functions import arrays
from reelwise.llm import batches, pre_tokens

_NO_MERGE = np.iinfo(np.int32).max
_IDS_AT_ONCE = batches.PIECE_BYTES // 4
_LEXICON_BYTES = 8 << 20
_BYTE_OF = {char: byte for byte, char in enumerate(pre_tokens.ALPHABET)}


class MergeTable(NamedTuple):
    """A tokenizer's vocabulary and merge rules as lookup arrays."""

    letter_ids: (
        np.ndarray
    )  # indexed by code point: the non-final and word-final symbol ids
    can_join: (
        np.ndarray
    )  # indexed by two code points: whether any merge joins those characters
    pair_keys: np.ndarray  # sorted, ending in a sentinel greater than any pair key
    pair_ranks: np.ndarray
    merged_ids: np.ndarray  # indexed by merge rank
    special_ids: dict[str, int]


class CachedWordEncoder:
    """``encode_words`` with a bounded cache of the first words a task sees, which include the frequent ones."""

    def __init__(self, table: MergeTable, max_bytes: int = _LEXICON_BYTES):
        self._table, self._most_bytes = table, max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pre-tokens and the id count per pre-token."""
        indices = (
            pc.index_in(words, value_set=self._words).fill_null(-1).to_numpy().copy()
        )
        uncached_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached_words))
        ids = pa.concat_arrays(
            [self._ids, arrays.to_lists(*encode_words(self._table, uncached_words))]
        )
        if self._words.nbytes + uncached_words.nbytes + ids.nbytes <= self._most_bytes:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        id_lists = ids.take(indices)
        return arrays.flatten_lists(id_lists), arrays.list_lengths(id_lists)


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode each (doc_id, text) row as (doc_id, ids), using a tokenizer loaded from a JSON file.

    Texts are not truncated and no tokens are added; a special token's string maps to its id. Null or empty text yields
    no ids. When identical pairs overlap, the left one is merged. Duplicate rows and rows with a duplicate or null
    doc_id each produce an output row. Empty input gives an empty result, and other columns are ignored.
    """
    driver_tokenizer = pre_tokens.load(tokenizer_path)
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        (driver_tokenizer, *build_merge_table(driver_tokenizer))
    )

    def encode_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer, *table_fields = tokenizer_bc.value
        encoder = CachedWordEncoder(MergeTable(*table_fields))
        for batch in batches.split_text_batches(record_batches):
            tokens = pre_tokens.split(tokenizer, batch["text"])
            ids, lengths = batches.expand_tokens(
                tokens, *encoder.encode(tokens.distinct)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": arrays.to_lists(ids, lengths)}
            )

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(encode_batches, "doc_id long, ids array<int>")


def decode(spark: SparkSession, ids: Column | str, tokenizer_path: str) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, invalid UTF-8 bytes become U+FFFD,
    and an end-of-word suffix becomes a space.
    """
    token_bytes_bc = spark.sparkContext.broadcast(
        _token_bytes_by_id(pre_tokens.load(tokenizer_path))
    )

    def decode_chunk(id_lists: pa.ListArray) -> pa.Array:
        token_ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_unknown = (token_ids < 0) | (token_ids >= len(token_bytes_bc.value))
        content, offsets = batches.to_raw_bytes(
            token_bytes_bc.value.take(pa.array(token_ids, mask=is_unknown))
        )
        raw_texts = batches.from_raw_bytes(
            content, offsets[batches.lengths_to_offsets(arrays.list_lengths(id_lists))]
        )
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts.to_pylist()],
            pa.string(),
        )

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        slices = batches.slice_by_size(arrays.list_lengths(id_lists), _IDS_AT_ONCE)
        return pa.concat_arrays(
            [decode_chunk(id_lists[row_slice]) for row_slice in slices]
        )

    return decode_ids(ids)


def build_merge_table(tokenizer: Tokenizer) -> MergeTable:
    """Build the lookup arrays for ``encode_words``. Raises ``ValueError`` for a vocabulary it would misencode."""
    spec = json.loads(tokenizer.to_str())
    model = spec["model"]
    vocabulary = spec["model"]["vocab"]
    suffixes = ("", model["end_of_word_suffix"] or "")
    has_missing_bytes = any(
        char + suffix not in vocabulary for char in _BYTE_OF for suffix in suffixes
    )
    if (
        has_missing_bytes
        or model["continuing_subword_prefix"]
        or model["ignore_merges"]
    ):
        raise ValueError(
            "The vocabulary must spell every byte and build every other token by merges"
        )
    char_ids = np.zeros((ord(max(_BYTE_OF)) + 1, 2), np.int32)
    for char in _BYTE_OF:
        char_ids[ord(char)] = [vocabulary[char + suffix] for suffix in suffixes]
    can_join = np.zeros((len(char_ids), len(char_ids)), bool)
    for left, right in model["merges"]:
        can_join[ord(left[-1]), ord(right[0])] = True

    merges = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in model["merges"]
    ]
    left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
    ranks = np.arange(len(merged))
    rank_by_token_id = np.full(max(vocabulary.values()) + 1, -1)
    np.maximum.at(rank_by_token_id, merged, ranks)
    if (np.maximum(rank_by_token_id[left], rank_by_token_id[right]) >= ranks).any():
        raise ValueError("A merge must rank after those that make its parts")
    keys = left << 32 | right
    order = np.argsort(keys)
    return MergeTable(
        char_ids,
        can_join,
        np.r_[keys[order], np.iinfo(np.int64).max],
        np.r_[order, _NO_MERGE].astype(np.int32),
        merged.astype(np.int32),
        {
            pre_tokens.SPECIAL_TOKEN_MARKER + token["content"]: token["id"]
            for token in spec["added_tokens"]
        },
    )


def encode_words(table: MergeTable, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all pre-tokens and the id count per pre-token."""
    symbols, segment_ids, segment_to_word = _initial_symbols(table, words)
    ranks = _ranks_at(table, symbols, segment_ids, np.arange(len(symbols)))
    finished = [(symbols[:0], segment_ids[:0])]
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, segment_ids[1:] != segment_ids[:-1]])
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols))
        )
        is_active = min_ranks != _NO_MERGE
        finished.append((symbols[~is_active], segment_ids[~is_active]))

        pair_starts = np.flatnonzero(is_active & (ranks == min_ranks))
        # Adjacent candidate pairs overlap, as in "aaa", so skip every second one.
        pair_starts = pair_starts[
            arrays.positions_in_runs(pair_starts - np.arange(len(pair_starts))) % 2 == 0
        ]
        symbols[pair_starts] = table.merged_ids[ranks[pair_starts]]
        ranks[pair_starts] = -1
        is_active[pair_starts + 1] = False
        symbols = symbols[is_active]
        segment_ids = segment_ids[is_active]
        ranks = ranks[is_active]

        merged_indices = np.flatnonzero(ranks < 0)
        stale_indices = np.r_[merged_indices, merged_indices[merged_indices > 0] - 1]
        ranks[stale_indices] = _ranks_at(table, symbols, segment_ids, stale_indices)
    symbols, segment_ids = map(np.concatenate, zip(*finished))
    return symbols[np.argsort(segment_ids, kind="stable")], np.bincount(
        segment_to_word[segment_ids], minlength=len(words)
    )


def _initial_symbols(
    table: MergeTable, words: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unmerged symbols of all words, each symbol's segment id, and each segment's word index.

    Words are split into segments at boundaries that no merge can cross. A special token is a single symbol.
    """
    special_indices = pc.index_in(
        words, value_set=pa.array(table.special_ids.keys(), pa.string())
    )
    masked_words = pc.if_else(
        special_indices.is_valid(), pre_tokens.SPECIAL_TOKEN_MARKER, words
    )
    code_points = np.frombuffer(
        batches.to_raw_bytes(masked_words)[0].tobytes().decode().encode("utf-16-le"),
        "<u2",
    )
    lengths = pc.utf8_length(masked_words).to_numpy()
    word_ends = np.cumsum(lengths) - 1
    symbols = table.letter_ids[code_points, 0]
    symbols[word_ends] = table.letter_ids[code_points[word_ends], 1]
    special_ids = pa.array(table.special_ids.values(), pa.int32())
    symbols[word_ends[special_indices.is_valid().to_numpy(False)]] = special_ids.take(
        special_indices.drop_null()
    ).to_numpy()

    is_segment_start = ~table.can_join[np.roll(code_points, 1), code_points]
    is_segment_start[word_ends - lengths + 1] = True
    return (
        symbols,
        np.cumsum(is_segment_start, dtype=np.int32) - 1,
        np.repeat(np.arange(len(words)), lengths)[is_segment_start],
    )


def _ranks_at(
    table: MergeTable, symbols: np.ndarray, owners: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Return the merge rank of the pair starting at each index in ``places``. Each distinct pair is looked up once."""
    next_indices = np.minimum(places + 1, len(symbols) - 1)
    pairs = pa.array(
        symbols[places].astype(np.int64) << 32 | symbols[next_indices]
    ).dictionary_encode()
    keys = pairs.dictionary.to_numpy()
    key_indices = np.searchsorted(table.pair_keys, keys)
    ranks = np.where(
        table.pair_keys[key_indices] == keys, table.pair_ranks[key_indices], _NO_MERGE
    )
    is_pair = (next_indices > places) & (owners[next_indices] == owners[places])
    return np.where(is_pair, ranks[pairs.indices.to_numpy()], _NO_MERGE)


def _token_bytes_by_id(tokenizer: Tokenizer) -> pa.LargeBinaryArray:
    """Return the decoded bytes of each token, indexed by token id."""
    vocabulary = tokenizer.get_vocab()
    suffix = tokenizer.model.end_of_word_suffix or ""
    bytes_by_id = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        chars = token.removesuffix(suffix)
        token_bytes = (
            bytes(map(_BYTE_OF.get, chars))
            if _BYTE_OF.keys() >= set(chars)
            else chars.encode()
        )
        bytes_by_id[token_id] = token_bytes if chars == token else token_bytes + b" "
    return pa.array(bytes_by_id, pa.large_binary())
