"""Tests for the masked language model: gradients, normalisation and held-out perplexity."""

from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from slotgrid.llm.pseudo_likelihood import TrainingConfig, train_and_score
from slotgrid.llm.window_network import WindowNetwork
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    sort_rows,
    words,
)
from tests.support import rows_of


def make_sequential_text(rng, num_words):
    """Generate synthetic text in which the word index advances by one or two, modulo 30."""
    return " ".join(f"w{i % 30}" for i in np.cumsum(rng.choices([1, 2], k=num_words)))


@pytest.fixture(scope="module")
def trained(spark):
    rows = [
        (n, make_sequential_text(Random(n), 300)) for n in range(120)
    ] + make_edge_case_documents()
    config = TrainingConfig(vocabulary_size=40, batch_size=128)
    return rows, *train_and_score(
        make_documents_df(spark, rows), WindowNetwork(inputs=90), config
    )


def test_gradient_matches_finite_differences():
    network = WindowNetwork(5, 3, 1, 2, 4)
    rng = np.random.default_rng(0)
    point = rng.normal(size=len(network.initial(np.ones(3), 0)))
    examples = rng.integers(5, size=(9, 2)), rng.integers(3, size=9)

    def loss(parameters):
        return -network.log_probabilities(parameters, *examples).sum()

    expected = [
        (loss(point + step) - loss(point - step)) / 2e-6
        for step in 1e-6 * np.eye(len(point))
    ]
    assert network.gradient(point, *examples) == pytest.approx(expected, abs=1e-5)


def test_score_sums_word_log_probabilities_given_bidirectional_context(trained):
    rows, model, scores_df = trained
    vocab, expected = model.vocabulary, []
    word_counts = Counter(word for row in rows for word in words(row[1]))
    for doc_id, text, *_ in rows:
        ids = np.array([vocab.ids.get(word, 0) for word in words(text)], int)
        inputs, log_likelihood = [0, 0, *vocab.inputs[ids], 0, 0], vocab.within_class[
            ids
        ].sum()
        log_likelihood += sum(
            np.log(word_counts[word]) for word in words(text) if word not in vocab.ids
        )
        contexts = np.array(
            [inputs[i : i + 2] + inputs[i + 3 : i + 5] for i in range(len(ids))]
        )
        if len(ids):
            log_likelihood += model.network.log_probabilities(
                model.parameters, contexts, vocab.classes[ids]
            ).sum()
        expected.append(
            (
                doc_id,
                len(ids),
                log_likelihood,
                np.exp(-log_likelihood / len(ids)) if len(ids) else None,
            )
        )
    actual, expected = (
        np.array(records, float)
        for records in (rows_of(scores_df), sort_rows(expected))
    )
    assert actual == pytest.approx(expected, rel=1e-4, nan_ok=True)


def test_vocabulary_counts_all_words_and_probabilities_sum_to_one(trained):
    rows, model, _ = trained
    vocab = model.vocabulary
    all_words = [word for row in rows for word in words(row[1])]
    assert 30 <= len(vocab.ids) <= 40 and vocab.counts.sum() == len(all_words)
    context = np.tile(vocab.inputs[[3, 1, 4, 1]], (len(vocab.counts), 1))
    class_log_probs = model.network.log_probabilities(
        model.parameters, context, vocab.classes
    )
    word_probs = np.exp(class_log_probs + vocab.within_class)
    oov_counts = Counter(word for word in all_words if word not in vocab.ids)
    assert dict(rows_of(model.rare_counts)) == {
        word: n for word, n in oov_counts.items() if n > 1
    }
    smoothed_oov_count = oov_counts.total() + 1
    assert word_probs[1:].sum() + smoothed_oov_count * word_probs[0] == pytest.approx(
        1, abs=1e-4
    )


@pytest.mark.parametrize("size", [0, 1])
def test_scores_out_of_vocabulary_words_by_frequency(spark, spread_out, size):
    # Synthetic out-of-vocabulary words.
    oov_counts = {"once": 1, "twice": 2, "often": 7, "long" * 20: 5}
    text = " ".join(Counter(oov_counts, common=20).elements())
    model, _ = train_and_score(
        make_documents_df(spark, [(1, text)]), training=TrainingConfig(size)
    )
    assert not oov_counts.keys() & model.vocabulary.ids.keys()
    eval_rows = [
        (doc_id, f"{word} {word}")
        for doc_id in (None, 1)
        for word in ["unseen", *oov_counts]
    ]
    actual = np.array(
        [row[2] for row in rows_of(model.score(make_documents_df(spark, eval_rows)))]
    )
    assert actual - actual[0] == pytest.approx(
        2 * np.log([1, 1, 2, 5, 7] * 2), abs=1e-5
    )


def test_held_out_perplexity_is_below_shuffled_and_untrained_baselines(spark, trained):
    _, model, _ = trained
    text = make_sequential_text(Random(-1), 500)
    docs_df = make_documents_df(
        spark, [(1, text), (2, " ".join(Random(0).sample(words(text), 500)))]
    )
    class_counts = np.bincount(
        model.vocabulary.classes, model.vocabulary.counts, model.network.classes
    )
    untrained_model = replace(model, parameters=model.network.initial(class_counts, 0))
    (held_out_perplexity, shuffled_perplexity), (untrained_perplexity, _) = (
        [row[3] for row in rows_of(scorer.score(docs_df))]
        for scorer in (model, untrained_model)
    )
    assert held_out_perplexity < 3 and 20 < untrained_perplexity < shuffled_perplexity
