"""Random indexing word vectors (Kanerva et al., 2000; Sahlgren et al., 2008) and per-text pooling.

Each vocabulary word, word shape and word length has a sparse random index vector. Vocabulary words also have a context
vector: the sum of their neighbours' index vectors, rotated to encode left or right position. A word's vector is the
sum of its feature vectors, so out-of-vocabulary words have one too.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length

from reelwise.functions import arrays
from reelwise.llm import batches, frames
from reelwise.llm.batches import TokenizedTexts

_NONZEROS = 8

# Character classes that define a word's shape. All other bytes, including non-ASCII letters, share a default class.
_CHAR_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#*$%&|<>@/\\_=+~^`[]{}",
)
_CHAR_CLASS_BITS = np.array(
    [
        next((2 << i for i, chars in enumerate(_CHAR_CLASSES) if byte in chars), 1)
        for byte in range(256)
    ]
)
_N_SHAPES = 2 << len(_CHAR_CLASSES)
_N_LENGTHS = 32


@dataclass(frozen=True)
class WordSpace:
    """A vocabulary of frequent words and one vector per feature, ordered as shapes, lengths, then words."""

    vocabulary: pa.Array
    vectors: np.ndarray

    @property
    def n_features(self) -> int:
        """The number of columns returned by ``pool``."""
        return 2 * self.vectors.shape[1] + 1

    def pieces(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split record batches so that ``pool`` can process each in bounded memory."""
        return batches.split_text_batches(
            record_batches, row_bytes=2 * len(self.vectors)
        )

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean word vector, the contribution of repeated bigrams to it, and its log word count."""
        words = batches.split_words(texts)
        row_ids = words.owners()
        feature_ids = _word_feature_ids(words, self.vocabulary)
        n_bins = len(texts) * (len(self.vectors) + 1)

        def mean_pool(positions: np.ndarray | slice) -> np.ndarray:
            # Out-of-vocabulary words have feature id -1, which is counted in an extra column that is then dropped.
            row_offsets = row_ids[positions] * (len(self.vectors) + 1) + 1
            codes = words.codes[positions]
            counts = sum(
                np.bincount(row_offsets + ids[codes], minlength=n_bins)
                for ids in feature_ids
            )
            return (
                counts.reshape(len(texts), -1)[:, 1:]
                @ self.vectors
                / words.lengths.clip(1)[:, None]
            )

        pooled = (
            mean_pool(slice(None)),
            mean_pool(_find_repeated_bigrams(words, row_ids)),
            np.log1p(words.lengths),
        )
        return np.column_stack(pooled).astype(np.float32)


def fit(texts: DataFrame, n_words: int, width: int, seed: int) -> WordSpace:
    """Fit a ``WordSpace`` on the ``text`` column, limiting the vocabulary to the ``n_words`` most frequent words."""
    vocabulary = _frequent_words(texts, n_words)
    vocab_offset = _N_SHAPES + _N_LENGTHS
    rng = np.random.default_rng(seed)
    nonzero_dims = rng.random((vocab_offset + len(vocabulary), width)).argsort(axis=1)[
        :, :_NONZEROS
    ]
    signs = np.resize([1, -1], _NONZEROS)

    def sum_contexts(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(nonzero_dims) * width, np.int64)
        for batch in batches.split_text_batches(record_batches):
            words = batches.split_words(batch["text"])
            shape_ids, _, word_ids = _word_feature_ids(words, vocabulary)
            row_ids = words.owners()
            features = np.where(word_ids < 0, shape_ids, word_ids)[words.codes]
            starts = np.flatnonzero(row_ids[1:] == row_ids[:-1])
            for shift, target, context in (
                (1, features[starts], features[starts + 1]),
                (-1, features[starts + 1], features[starts]),
            ):
                for sign, rotated in zip(signs, ((nonzero_dims + shift) % width).T):
                    sums += sign * np.bincount(
                        target * width + rotated[context], minlength=len(sums)
                    )
        nonzero_ids = np.flatnonzero(sums.reshape(-1, width).any(axis=1))
        yield pa.record_batch(
            {
                "trait": nonzero_ids,
                "context": arrays.from_matrix(sums.reshape(-1, width)[nonzero_ids]),
            }
        )

    context_sums = (
        texts.select("text")
        .mapInArrow(sum_contexts, "trait long, context array<long>")
        .groupBy("trait")
        .agg(array(*(F.sum(col("context")[i]) for i in range(width))).alias("context"))
        .toArrow()
    )
    index_vectors, context_vectors = np.zeros((2, len(nonzero_dims), width))
    np.put_along_axis(index_vectors, nonzero_dims, signs, axis=1)
    context_vectors[context_sums["trait"].to_numpy()] = arrays.to_matrix(
        context_sums["context"], width
    )
    context_vectors[:vocab_offset] = 0
    return WordSpace(
        vocabulary, _normalize_rows(index_vectors) + _normalize_rows(context_vectors)
    )


def _frequent_words(texts: DataFrame, max_words: int) -> pa.Array:
    def count_words(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_text_batches(record_batches):
            words = batches.split_words(batch["text"])
            yield pa.record_batch(
                {"word": words.distinct, "n": np.bincount(words.codes)}
            )

    counts = (
        texts.select("text")
        .mapInArrow(count_words, "word string, n long")
        .filter(length("word") < _N_LENGTHS)
    )
    return (
        frames.most_frequent(counts, "word", max_words)
        .toArrow()["word"]
        .combine_chunks()
        .sort()
    )


def _word_feature_ids(
    words: TokenizedTexts, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shape, length and word feature ids of each distinct word. The word id is -1 if out of vocabulary."""
    raw_bytes, offsets = batches.to_raw_bytes(words.distinct)
    shape_ids = np.bitwise_or.reduceat(_CHAR_CLASS_BITS[raw_bytes], offsets[:-1])
    length_ids = _N_SHAPES + np.diff(offsets).clip(max=_N_LENGTHS - 1)
    word_ids = pc.add(
        pc.index_in(words.distinct, value_set=vocabulary), _N_SHAPES + _N_LENGTHS
    )
    return shape_ids, length_ids, word_ids.fill_null(-1).to_numpy()


def _find_repeated_bigrams(words: TokenizedTexts, row_ids: np.ndarray) -> np.ndarray:
    """Return the start positions of bigrams that already occurred earlier in the same text."""
    starts = np.flatnonzero(row_ids[1:] == row_ids[:-1])
    bigrams = words.codes[starts].astype(np.int64) << 32 | words.codes[starts + 1]
    order = np.argsort(bigrams, kind="stable")
    starts, bigrams = starts[order], bigrams[order]
    return starts[1:][
        (bigrams[1:] == bigrams[:-1]) & (row_ids[starts[1:]] == row_ids[starts[:-1]])
    ]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1)
