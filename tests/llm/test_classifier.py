"""Tests for the quality classifier's held-out accuracy and its individual components."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelwise.llm import classifier, network, queries, random_indexing
from reelwise.sources import tables
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    read,
    make_texts_df,
    with_conflicting_columns,
    write_tables,
)
from tests.support import to_multiset, get_executed_plan, rows

SMALL_SETTINGS = classifier.Settings(n_words=50, width=32, n_hidden=8)


def generate_corrupted_text(seed: int, n_words: int) -> str:
    """Generate synthetic, deliberately corrupted text."""
    return generate_text(seed, n_words).replace(" ", "$$$ ")


def make_labels_df(spark, records):
    return tables.create_local_df(spark, records, "doc_id long, label int")


@pytest.fixture(scope="module")
def examples(spark):
    texts = make_texts_df(
        spark,
        [
            (n, (generate_text if n % 3 else generate_corrupted_text)(n, 5 + n))
            for n in range(120)
        ],
    )
    return texts, make_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(120)])


@pytest.fixture(scope="module")
def model(examples) -> classifier.Model:
    return classifier.train(*examples, SMALL_SETTINGS)


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    scored = {
        row.doc_id: row for row in queries.score_quality(spark, corpus_dir).collect()
    }
    for doc_id, row in scored.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = {row["doc_id"]: row["quality"] for row in read(corpus_dir, "labels")}
    confusion = Counter(
        (label, scored[doc_id].predicted)
        for doc_id, label in labels.items()
        if scored[doc_id].held_out
    )
    assert (
        confusion[1, 1] >= 20 * confusion[1, 0]
        and confusion[0, 0] >= 4 * confusion[0, 1]
    )

    documents = [
        (row["doc_id"], row["text"], "other", None, 0)
        for row in read(corpus_dir, "documents")
    ]
    flipped = [
        (doc_id, label ^ scored[doc_id].held_out) for doc_id, label in labels.items()
    ]
    rescored = queries.score_quality(
        spark, write_tables(str(tmp_path), documents=documents[::-1], labels=flipped)
    )
    assert dict(rows(rescored.select("doc_id", "score"))) == pytest.approx(
        {doc_id: row.score for doc_id, row in scored.items()}
    )


def test_end_of_long_text_affects_prediction(spark, model):
    texts = make_texts_df(
        spark,
        [
            (1, generate_text(1, 200)),
            (2, f"{generate_text(1, 5000)} {generate_corrupted_text(2, 100_000)}"),
        ],
    )
    assert rows(
        classifier.classify(texts, model, 0.5).select("doc_id", "predicted")
    ) == [(1, 1), (2, 0)]


def test_scores_edge_case_rows_by_text_only_without_shuffle(spark, model):
    documents = with_conflicting_columns(make_texts_df(spark, make_edge_case_rows()))
    result = classifier.classify(documents, model, 0.5)
    actual = rows(result)
    expected_scores = [
        model.network.probabilities(model.space.pool(pa.array([text or ""])))[0]
        for _, text in make_edge_case_rows()
    ]
    assert [row[0] for row in actual] == [doc_id for doc_id, _ in make_edge_case_rows()]
    assert [row[1] for row in actual] == pytest.approx(
        expected_scores
    ) and "Exchange" not in get_executed_plan(result)
    positive_rows = [
        row for row, (*_, predicted) in zip(rows(documents), actual) if predicted
    ]
    assert to_multiset(classifier.filter_by_score(documents, model, 0.5)) == Counter(
        positive_rows
    )


def test_training_is_invariant_to_duplicates_nulls_and_partitioning(
    spark, examples, model
):
    texts, labels = examples
    texts = with_conflicting_columns(
        texts.union(texts)
        .union(make_texts_df(spark, [(None, "x"), (500, "y")]))
        .repartition(5)
    )
    labels = labels.union(labels).union(
        make_labels_df(spark, [(None, 1), (3, None), (500, 7), (404, 1)])
    )
    retrained = classifier.train(texts, labels, SMALL_SETTINGS)
    assert all(map(np.allclose, retrained.network.layers, model.network.layers))


def test_training_respects_example_limit(examples, monkeypatch):
    sizes, fit = [], network.fit
    monkeypatch.setattr(
        network,
        "fit",
        lambda features, *args: sizes.append(len(features)) or fit(features, *args),
    )
    classifier.train(*examples, classifier.Settings(most_examples=17))
    assert sizes == [17]


def test_empty_training_set_scores_one_half_and_threshold_is_inclusive(spark, examples):
    untrained = classifier.train(examples[0], make_labels_df(spark, []), SMALL_SETTINGS)
    assert set(
        rows(classifier.classify(examples[0], untrained, 0.5).drop("doc_id"))
    ) == {(0.5, 1)}


def test_trains_on_only_null_and_empty_texts(spark):
    texts = make_texts_df(spark, [(1, None), (2, "")])
    fitted = classifier.train(
        texts, make_labels_df(spark, [(1, 0), (2, 0)]), SMALL_SETTINGS
    )
    assert rows(classifier.classify(texts, fitted, 0.3).drop("score")) == [
        (1, 0),
        (2, 0),
    ]


def test_words_with_shared_contexts_have_similar_vectors(spark):
    sentences = [
        "the cat sleeps",
        "the dog sleeps",
        "a cat eats",
        "a dog eats",
        "we vote today",
        "they vote often",
    ]
    space = random_indexing.fit(
        make_texts_df(spark, enumerate(sentences)), n_words=20, width=256, seed=0
    )
    vectors = dict(
        zip(space.vocabulary.to_pylist(), space.vectors[-len(space.vocabulary) :])
    )
    assert (
        vectors["cat"] @ vectors["dog"]
        > 0.7
        > 0.4
        > abs(vectors["cat"] @ vectors["vote"])
    )


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (points.prod(axis=1) > 0).astype(float)
    fitted = network.fit(points[:2000], labels[:2000], n_hidden=16, seed=0)
    assert np.mean((fitted.probabilities(points[2000:]) > 0.5) == labels[2000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert network.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
