"""Quality classifier: random-indexing word vectors, pooled per document and fed to a small calibrated network.

Spark builds the word space and extracts features from a bounded sample of labelled documents, and the network is
fitted to those features. Scoring takes a single pass over the corpus, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from reelwise.functions import arrays
from reelwise.llm import frames, network, random_indexing
from reelwise.sources.workspace import scratch_cleanup_scope, materialize


@dataclass(frozen=True)
class Settings:
    """Hyperparameters: the maximum number of training examples and the sizes of the word space and network."""

    most_examples: int = 20_000
    n_words: int = 2048
    width: int = 96
    n_hidden: int = 32
    seed: int = 0


@dataclass(frozen=True)
class Model:
    """A trained model, self-contained for scoring. Its size depends on the settings, not the data."""

    space: random_indexing.WordSpace
    network: network.Network

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1, based only on the full text. Null is scored as an empty string."""

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            pooled = (
                self.space.pool(batch["text"])
                for batch in self.space.pieces([pa.record_batch({"text": texts})])
            )
            return pa.array(
                np.concatenate(
                    [self.network.probabilities(features) for features in pooled]
                )
            )

        return predict_quality(text)


@scratch_cleanup_scope()
def train(
    documents: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> Model:
    """Train on (doc_id, text) and (doc_id, label), using at most ``most_examples`` ids sampled by a seeded hash.

    Null ids, null labels and labels other than 0 or 1 are ignored. An id with multiple labels uses their mean, and an
    id with multiple texts uses the one that sorts first. Null and empty texts are valid examples. With no examples,
    the model scores every text 0.5. Other columns are ignored, and the result is independent of partitioning.
    """
    sample_hash = xxhash64(lit(settings.seed), "doc_id").alias("lot")
    labelled = (
        labels.filter(col("label").isin(0, 1))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    labelled = materialize(labelled, "labelled")
    # Downsample first so the limit does not collect most_examples ids from every partition.
    fraction = (2 * settings.most_examples + 100) / max(labelled.count(), 1)
    sampled_labels = (
        labelled.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash)
        .limit(settings.most_examples)
    )
    examples = (
        documents.select("doc_id", frames.text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(sample_hash, "label")
        .agg(F.min("text").alias("text"))
    )
    examples = materialize(examples, "examples")
    space = random_indexing.fit(
        examples, settings.n_words, settings.width, settings.seed
    )

    def extract_features(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in space.pieces(record_batches):
            yield batch.drop_columns("text").append_column(
                "features", arrays.from_matrix(space.pool(batch["text"]))
            )

    sample = (
        examples.mapInArrow(
            extract_features, "lot long, label double, features array<float>"
        )
        .toArrow()
        .sort_by("lot")
    )
    features = arrays.to_matrix(sample["features"], space.n_features)
    return Model(
        space,
        network.fit(
            features, sample["label"].to_numpy(), settings.n_hidden, settings.seed
        ),
    )


def classify(documents: DataFrame, model: Model, threshold: float) -> DataFrame:
    """Return (doc_id, score, predicted) for each (doc_id, text) row, predicting 1 when score >= ``threshold``.

    Texts are not truncated, and null or empty texts are also scored. Duplicate rows and rows with a duplicate or null
    doc_id each produce an output row. Empty input gives an empty result, and other columns are ignored.
    """
    scored = documents.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_score(documents: DataFrame, model: Model, threshold: float) -> DataFrame:
    """Return the rows for which ``classify`` predicts 1, preserving all columns."""
    return documents.filter(model.score() >= threshold)
