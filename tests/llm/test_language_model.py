"""Tests for the neural language model: gradient, normalisation, unigram baseline and held-out improvement."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.conftest import get_test_data_dir
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    create_edge_case_documents,
    generate_text,
    load_sample_texts,
    with_edge_case_texts,
)
from tillbook.llm.language_model import (
    NUM_CLASSES,
    _Vocabulary,
    score_documents,
    train_language_model,
)
from tillbook.llm.log_bilinear import LogBilinear
from tillbook.llm.queries import language_model_scores

NUM_SYMBOLS = 12


def create_random_model() -> LogBilinear:
    rng = np.random.default_rng(0)
    state = rng.normal(0, 0.5, LogBilinear.initial_state(NUM_SYMBOLS, 3, seed=0).shape)
    return LogBilinear(state, rng.dirichlet(np.ones(NUM_SYMBOLS)))


def compute_unigram_baseline(training_texts: list, texts: dict) -> tuple[int, dict]:
    """Return the number of training tokens, and ``(n_tokens, n_known, base_score)`` for each document."""
    counts = Counter(
        token for text in training_texts for token in (*brute_force.words(text), None)
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = {}
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in (*brute_force.words(text), None)]
        score = sum(math.log10((count + 1) / smoothed_total) for count in token_counts)
        expected[doc_id] = (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(score, rel=1e-9),
        )
    return counts.total(), expected


def test_gradient_matches_finite_differences_of_nce_loss():
    model = create_random_model()
    rng = np.random.default_rng(1)
    contexts, symbols, noise = (
        rng.integers(0, NUM_SYMBOLS, shape) for shape in ((8, 2), 8, (2, 3))
    )

    def nce_loss(weights: np.ndarray) -> float:
        target_embeddings, input_embeddings, position_weights = np.split(
            weights, [NUM_SYMBOLS, 2 * NUM_SYMBOLS]
        )
        scores = (input_embeddings[contexts].reshape(8, -1) @ position_weights)[
            :, :-1
        ] @ target_embeddings[:, :-1].T + target_embeddings[:, -1]
        logits = scores - math.log(3)
        noise_logits = np.take_along_axis(logits, noise.repeat(4, axis=0), axis=1)
        return (
            np.logaddexp(0, -logits[range(8), symbols]).sum()
            + np.logaddexp(0, noise_logits).sum()
        )

    weights = model.state[0]
    perturbations = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    numerical_gradient = [
        (nce_loss(weights + delta) - nce_loss(weights - delta)) / 2e-6
        for delta in perturbations
    ]
    assert model.gradient(contexts, symbols, noise).ravel() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_probabilities_sum_to_one_in_every_context():
    model = create_random_model()
    examples = np.indices((NUM_SYMBOLS, 5, NUM_SYMBOLS)).reshape(3, -1).T
    probabilities = np.exp(
        model.log_probabilities(
            examples[:, :2], examples[:, 2], model.log_normalisers(5)
        )
    )
    assert probabilities.reshape(-1, NUM_SYMBOLS).sum(axis=1) == pytest.approx(
        1, abs=1e-5
    )


def test_unlisted_token_counts_are_joined_and_class_probabilities_are_normalised(
    spark, as_if_huge
):
    rng = random.Random(10)
    texts = with_edge_case_texts(generate_text(rng, 50) for _ in range(40))
    docs = create_edge_case_documents(spark, texts)
    training_df = docs.filter("doc_id IS NULL OR doc_id % 2 <> 0")
    model = train_language_model(training_df, shortlist=20, listed=50)
    num_train_tokens, expected = compute_unigram_baseline(
        [row.text for row in training_df.collect()], texts
    )
    assert model.tokens == num_train_tokens
    assert (
        collect_by_id(score_documents(docs, model), "n_tokens", "n_known", "base_score")
        == expected
    )

    vocabulary, (seen_tokens, counts) = (
        _Vocabulary(*model.vocabulary.value),
        np.array(model.counts.collect()).T,
    )
    _, symbols, _ = vocabulary.examples(seen_tokens, np.array([len(seen_tokens)]))
    unseen_pseudocounts = np.arange(len(vocabulary.unigram)) < NUM_CLASSES
    assert np.bincount(symbols, counts + 1) + unseen_pseudocounts == pytest.approx(
        10**vocabulary.log_shares
    )


def test_model_learns_from_two_word_context(spark):
    rng = random.Random(11)
    phrases = ["red and blue", "up and down", "in and out", "hot and cold"]
    model = train_language_model(
        documents(
            spark,
            {doc_id: " ".join(rng.choices(phrases, k=400)) for doc_id in range(400)},
        )
    )
    eval_df = documents(
        spark, {1: "red and blue", 2: "red and cold", 3: None, 4: "", 5: "red and blue"}
    )
    scores = {
        doc_id: score
        for doc_id, (score,) in collect_by_id(
            score_documents(eval_df.coalesce(1), model), "score"
        ).items()
    }
    assert scores[1] > scores[2] + 1
    assert (scores[1], scores[3]) == pytest.approx((scores[5], scores[4]))


def test_sample_baseline_is_exact_and_model_beats_it_on_held_out_text(spark):
    texts = load_sample_texts("sf0.01")
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    num_train_tokens, expected = compute_unigram_baseline(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], texts
    )
    rows = language_model_scores(spark, get_test_data_dir("sf0.01")).collect()
    assert {
        row.doc_id: (row.n_tokens, row.n_known, row.base_score) for row in rows
    } == expected
    assert all(
        row.train_tokens == num_train_tokens
        and row.held_out == (row.doc_id in held_out_ids)
        for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.15 * sum(
        row.n_tokens for row in held_out_rows
    )


def test_handles_empty_documents_or_training_data(spark):
    model = train_language_model(documents(spark, {}))
    assert score_documents(documents(spark, {}), model).collect() == []
    actual = collect_by_id(
        score_documents(documents(spark, {1: "a b"}), model),
        "n_known",
        "base_score",
        "perplexity",
    )
    assert actual == {1: (0, 0, pytest.approx(NUM_CLASSES, rel=1e-4))}
