from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from civiclake.llm.subword_classifier import (
    ClassifierConfig,
    SubwordClassifier,
    _sample_labelled_docs,
)
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text
from tests.support import make_df

SMALL_SETTINGS = ClassifierConfig(bucket_bits=14, shards=2, cycles=2, steps=1500)


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, label int", rows)


def made_up_text(seed: int) -> str:
    """Generate unique words whose suffix is the only signal of the label (the seed's parity)."""
    return " ".join(
        word + ("ung", "zione")[seed % 2]
        for word in generate_text(seed, 30).split()[1::2]
    )


@pytest.fixture(scope="module")
def training(spark):
    docs = documents(spark, [(seed, made_up_text(seed)) for seed in range(100)])
    return docs, make_labels_df(spark, [(seed, seed % 2) for seed in range(100)])


@pytest.fixture(scope="module")
def model(training):
    return SubwordClassifier.train(*training, SMALL_SETTINGS)


def test_features_are_words_bigrams_and_subword_ngrams():
    features = ClassifierConfig().features
    # " abc " has three 3-grams, two 4-grams and one 5-gram; " é " has one 3-gram.
    assert (len(features("abc")), len(features("é"))) == (1 + 6, 1 + 1)
    single_word_features = Counter(features("abc")) + Counter(features("é"))
    assert (Counter(features(" abc\n é")) - single_word_features).total() == 1
    assert len(features(None)) == len(features(" \n")) == 0


def test_classifies_unseen_words_by_subwords(spark, model):
    unseen = documents(
        spark, [(seed, made_up_text(seed)) for seed in range(1000, 1200)]
    )
    assert all(
        (row.score > 0.5) == row.doc_id % 2 for row in model.score(unseen).collect()
    )


def reference_probabilities(
    weights: np.ndarray, config: ClassifierConfig, text: str
) -> np.ndarray:
    vectors = [weights[bucket].astype(float) for bucket in config.features(text)]
    exp_logits = np.exp(weights[-config.classes :] @ (sum(vectors) / len(vectors)))
    return exp_logits / exp_logits.sum()


def test_scores_match_reference_forward_pass(spark, model):
    texts = [
        f"{made_up_text(seed)[:20]} {made_up_text(seed + 1)[:20]}" for seed in range(20)
    ]
    scored = model.score(documents(spark, enumerate(texts)))
    scores = [row.score for row in sorted(scored.collect())]
    expected = [
        reference_probabilities(model.weights, SMALL_SETTINGS, text)[1]
        for text in texts
    ]
    assert scores == pytest.approx(expected, abs=1e-5)


def test_sgd_step_matches_numerical_gradient():
    config = ClassifierConfig(
        bucket_bits=4, dimensions=3, cycles=1, steps=1, learning_rate=1e-5
    )
    weights = np.random.default_rng(0).normal(size=(18, 3))
    text = "ab ab cde"
    example = pa.table({"text": [text], "label": [1]})
    updated_weights = SubwordClassifier(config, weights)._descend(example, 0)
    losses = [
        -np.log(
            reference_probabilities(
                weights + perturbation.reshape(18, 3), config, text
            )[1]
        )
        for perturbation in [np.zeros(54), *1e-7 * np.eye(54)]
    ]
    gradient = (np.reshape(losses[1:], (18, 3)) - losses[0]) / 1e-7
    np.testing.assert_allclose(
        (weights - updated_weights) / config.learning_rate, gradient, atol=1e-4
    )


def test_training_is_deterministic(training, model):
    docs, labels = training
    retrained = SubwordClassifier.train(docs.repartition(7), labels, SMALL_SETTINGS)
    assert np.array_equal(retrained.weights, model.weights)


def test_sample_respects_row_limit_and_excludes_invalid_rows(spark, training):
    assert (
        _sample_labelled_docs(
            *training, replace(SMALL_SETTINGS, max_labelled_rows=7)
        ).count()
        == 7
    )
    docs = documents(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels = make_labels_df(
        spark, [(1, 1), (1, 0), (2, 1), (3, None), (4, 7), (None, 1), (9, 1)]
    )
    sample = _sample_labelled_docs(docs, labels, SMALL_SETTINGS).select(
        "doc_id", "label", "text"
    )
    assert sorted(sample.collect()) == [(1, 0, "b"), (2, 1, None)]
    trained = SubwordClassifier.train(
        corpora.with_colliding_columns(docs), labels, SMALL_SETTINGS
    )
    assert np.isfinite(trained.weights).all()


def test_edge_case_rows(spark, model):
    mixed_class_text = " ".join([made_up_text(0)] * 5000 + [made_up_text(1)] * 20_000)
    rows = [(1, None), (2, " "), (3, mixed_class_text), (4, "xung"), (None, "xung")]
    scored = model.score(corpora.with_colliding_columns(documents(spark, rows)))
    scores = dict(scored.select("doc_id", "score").collect())
    assert scores[1] == scores[2] == 0.5 and scores[4] == scores[None] < 0.5 < scores[3]
    corpora.assert_other_columns_preserved(scored, "score")


def test_empty_inputs(spark, training):
    untrained = SubwordClassifier.train(
        documents(spark, []), make_labels_df(spark, []), SMALL_SETTINGS
    )
    assert {row.score for row in untrained.score(training[0]).collect()} == {0.5}
    assert untrained.score(documents(spark, [])).collect() == []
