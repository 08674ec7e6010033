"""Test the masked language model and the quality model on held-out synthetic text."""

from __future__ import annotations

import tracemalloc
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    VOCABULARY,
    make_documents_df,
    collect_sorted,
    generate_text,
)
from wattmill.llm.arrays import counts_to_offsets
from wattmill.llm.likelihood import (
    _count_keys,
    _apply_adagrad_step,
    fit_masked_model,
    score_likelihood,
)
from wattmill.llm.quality import (
    fit_quality_model,
    fit_isotonic_regression,
    score_quality,
)
from wattmill.llm.window_network import (
    WordTokens,
    WindowNetwork,
    _add_to_rows,
    _blocked_matmul,
    _segment_sums,
)
from wattmill.llm.words import Words

NETWORK = WindowNetwork(
    np.array([0, 1, 3, 7]), window=2, embedding_size=3, hidden_size=4
)
LABELS_SCHEMA = "doc_id bigint, quality int"


def make_random_weights() -> np.ndarray:
    return np.random.default_rng(0).normal(
        size=len(NETWORK.initial_weights(np.ones(7), 0))
    )


def test_masked_token_probabilities_sum_to_one():
    sequences = np.array([[1, 5, token, 0, 7] for token in range(7)])
    assert np.exp(
        NETWORK.log_probabilities(make_random_weights(), sequences)
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    weights = make_random_weights()
    sequences = np.random.default_rng(1).integers(8, size=(3, 10))
    gradient = np.zeros_like(weights)
    loss = -NETWORK.log_probabilities(weights, sequences, gradient).sum()
    perturbed_losses = [
        -NETWORK.log_probabilities(weights + delta, sequences).sum()
        for delta in 1e-6 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-3
    )


def generate_word_pairs(rng: Random) -> str:
    """Generate random word pairs: right context determines the first word, and left context the second."""
    return " ".join(f"{word} {word}s" for word in rng.choices(VOCABULARY[:30], k=100))


def test_predicts_words_from_bidirectional_context(spark):
    rng = Random(8)
    model = fit_masked_model(
        make_documents_df(spark, [generate_word_pairs(rng) for _ in range(1500)]),
        epochs=3,
        rounds=1,
    )
    original = generate_word_pairs(rng)
    first_log_prob, second_log_prob = (
        model.log_probabilities(Words.of(pa.array([original])))
        .reshape(-1, 2)
        .mean(axis=0)
    )
    assert min(first_log_prob, second_log_prob) > np.log(0.5)

    shuffled = " ".join(rng.sample(original.split(), 200))
    rows = collect_sorted(
        score_likelihood(
            make_documents_df(spark, [original, shuffled, "q7#z xx%0 " * 100, None]),
            model,
        )
    )
    assert rows[0].log_likelihood == pytest.approx(
        100 * (first_log_prob + second_log_prob), rel=1e-4
    )
    assert 10 * rows[0].perplexity < rows[1].perplexity < rows[2].perplexity
    assert (rows[3].n_tokens, rows[3].log_likelihood, rows[3].perplexity) == (
        0,
        0,
        None,
    )


def test_predicts_rare_words_from_bidirectional_rare_word_context(spark):
    rng = Random(8)
    docs_df = make_documents_df(spark, [generate_word_pairs(rng) for _ in range(1500)])
    model = fit_masked_model(docs_df, vocabulary_size=2, epochs=3, rounds=1)
    first_log_prob, second_log_prob = (
        model.log_probabilities(Words.of(pa.array([generate_word_pairs(rng)])))
        .reshape(-1, 2)
        .mean(axis=0)
    )
    assert min(first_log_prob, second_log_prob) > np.log(0.5)

    # Synthetic words that are absent from the training data.
    unseen_words = [
        "abc",
        "abcd",
        "abcabc",
        "cba",
        "a",
        "a\0",
        "größe",
        "電力",
        "x" * 1000,
        "x" * 1001,
    ]
    word_tokens = model.spellings(Words.of(pa.array(unseen_words)))
    encodings = {
        tuple(word_tokens.tokens[start:][:size])
        for start, size in zip(word_tokens.first[:-1], word_tokens.sizes)
    }
    assert len(encodings) == len(unseen_words) and word_tokens.tokens.min() >= 0


def test_two_token_word_probabilities_sum_to_one():
    word_tokens = WordTokens(
        np.indices((7, 7)).T.ravel(), 2 * np.arange(49), np.full(49, 2)
    )
    sequences = np.array([[1, 30, word, 0, 17] for word in range(49)])
    assert np.exp(
        NETWORK.log_probabilities(make_random_weights(), sequences, None, word_tokens)
    ).sum() == pytest.approx(1)


def test_multi_token_word_gradient_matches_finite_differences(monkeypatch):
    monkeypatch.setattr("wattmill.llm.window_network._TOKENS_AT_ONCE", 11)
    rng = np.random.default_rng(1)
    weights = make_random_weights()
    word_tokens = WordTokens(
        np.append(7, rng.integers(7, size=20)), np.arange(8), np.arange(8) + 1
    )
    sequences = rng.integers(8, size=(3, 10))
    gradient = np.zeros_like(weights)
    loss = -NETWORK.log_probabilities(weights, sequences, gradient, word_tokens).sum()
    deltas = 1e-6 * np.eye(len(weights))
    perturbed_losses = [
        -NETWORK.log_probabilities(weights + delta, sequences, None, word_tokens).sum()
        for delta in deltas
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-3
    )


@pytest.mark.parametrize("groups", [1, 256, 700])
def test_optimized_row_operations_match_numpy(groups):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(900, 6))
    layer = rng.normal(size=(6, 4))
    offsets = np.append(0, rng.integers(1, 12, groups).cumsum())
    indices = rng.integers(900, size=offsets[-1])
    unique_indices = rng.permutation(900)[:groups]
    sums = _segment_sums(rows, indices, offsets)
    expected = rows.copy()
    assert sums == pytest.approx(np.add.reduceat(rows[indices], offsets[:-1]))
    assert _blocked_matmul(sums, layer) == pytest.approx(sums @ layer)
    expected[unique_indices] += sums
    _add_to_rows(rows, unique_indices, sums)
    assert np.array_equal(rows, expected)


def make_random_step_inputs(
    network: WindowNetwork, n_sequences: int
) -> tuple[np.ndarray, np.ndarray, WordTokens]:
    """Return random weights, 36-word sequences, and a tokenization with one to three tokens per word."""
    rng = np.random.default_rng(3)
    weights = rng.normal(
        0, 0.3, len(network.initial_weights(np.ones(network.padding), 0))
    )
    sizes = rng.integers(1, 4, 36 * n_sequences)
    word_tokens = WordTokens(
        rng.integers(network.padding, size=sizes.sum()),
        counts_to_offsets(sizes)[:-1],
        sizes,
    )
    return weights, rng.permutation(len(sizes)).reshape(n_sequences, -1), word_tokens


def test_scoring_does_not_materialize_all_token_probabilities():
    network = WindowNetwork(
        np.arange(0, 4001, 20), window=2, embedding_size=16, hidden_size=32
    )
    weights, sequences, word_tokens = make_random_step_inputs(network, 256)
    weights = weights.astype(np.float32)
    tracemalloc.start()
    try:
        network.log_probabilities(weights, sequences, None, word_tokens)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        peak_bytes
        < 200 * word_tokens.sizes[sequences[:, 2:-2]].sum() * weights.itemsize
    )


@pytest.mark.parametrize("n_strips", [1, 12, 40])
def test_chunked_forward_and_backward_passes_match_reference(n_strips):
    network = WindowNetwork(
        np.array([0, 1, 4, 70, 400, 900]), window=2, embedding_size=16, hidden_size=32
    )
    weights, sequences, word_tokens = make_random_step_inputs(network, n_strips)
    embeddings, context_layer, prefix_layer, class_layer, token_layer = network._layers(
        weights
    )
    words = np.split(word_tokens.tokens, word_tokens.first[1:])
    expected = []
    for window in np.lib.stride_tricks.sliding_window_view(
        sequences, 5, axis=1
    ).reshape(-1, 5):
        context = np.concatenate(
            [embeddings[words[word]].mean(axis=0) for word in window[[0, 1, 3, 4]]]
        )
        prev_tokens, log_prob = [network.padding] * 2, 0
        for token in words[window[2]]:
            hidden = np.append(
                1,
                (
                    context @ context_layer
                    + embeddings[prev_tokens].ravel() @ prefix_layer
                ).clip(-1, 1)[1:],
            )
            class_id = np.searchsorted(network.class_offsets, token, "right") - 1
            start, end = network.class_offsets[class_id : class_id + 2]
            for logits, target in (class_layer @ hidden, class_id), (
                token_layer[start:end] @ hidden,
                token - start,
            ):
                log_prob += logits[target] - np.log(np.exp(logits).sum())
            prev_tokens = [token, prev_tokens[0]]
        expected.append(log_prob)
    gradient = np.zeros_like(weights)
    assert network.log_probabilities(
        weights, sequences, gradient, word_tokens
    ) == pytest.approx(expected)

    for layer in range(5):
        direction = np.zeros_like(weights)
        np.random.default_rng(layer).standard_normal(
            out=network._layers(direction)[layer]
        )
        log_probs_minus, log_probs_plus = (
            network.log_probabilities(
                weights + eps * direction, sequences, None, word_tokens
            )
            for eps in (-1e-8, 1e-8)
        )
        assert gradient @ direction == pytest.approx(
            (log_probs_minus - log_probs_plus).sum() / 2e-8, rel=1e-5
        )


def test_adagrad_step_updates_all_weights_and_zeroes_gradient():
    weights, accumulator, gradient = np.random.default_rng(4).random((3, 70_000)) + 0.5
    expected_accumulator = accumulator + gradient**2
    expected = weights - 0.5 * gradient / np.sqrt(expected_accumulator)
    _apply_adagrad_step(weights, accumulator, gradient, np.float32(0.5))
    assert (
        np.array_equal(weights, expected)
        and np.array_equal(accumulator, expected_accumulator)
        and not gradient.any()
    )


def test_key_counts_are_aggregated_across_batches():
    batches = [
        pa.record_batch({"text": [text], "weight": [len(text)]})
        for text in [""] * 8 + ["a bb a"] * 11
    ]
    rows = [
        row
        for batch in _count_keys(batches, lambda words: words.end - words.start)
        for row in batch.to_pylist()
    ]
    assert sum((Counter({row["key"]: row["n"]}) for row in rows), Counter()) == {
        1: 22,
        2: 11,
    }
    assert len(rows) == 4


def test_isotonic_regression_pools_adjacent_violators():
    _, probabilities = fit_isotonic_regression(
        np.arange(4), positives=np.array([0, 3, 0, 2]), counts=np.array([2, 4, 2, 2])
    )
    assert list(probabilities) == [0, 0.5, 0.5, 1]


def test_quality_scores_are_calibrated_on_nonlinear_data(spark):
    rng = Random(9)
    # Medium-length documents are mostly high quality; short and long ones are mostly low quality.
    lengths = rng.choices([4, 40, 400], k=900)
    labels = [
        (doc_id, int(rng.random() < (0.9 if n_words == 40 else 0.2)))
        for doc_id, n_words in enumerate(lengths)
    ]
    labels = spark.createDataFrame(
        [*labels, (0, None), (None, 1), (5000, 1)], LABELS_SCHEMA
    )
    model = fit_quality_model(
        make_documents_df(spark, [generate_text(rng, n_words) for n_words in lengths]),
        labels,
    )
    rows = collect_sorted(
        score_quality(
            make_documents_df(
                spark, [generate_text(rng, n_words) for n_words in [4, 40, 400] * 50]
            ),
            model,
        )
    )
    assert np.reshape([row.score for row in rows], (-1, 3)).mean(
        axis=0
    ) == pytest.approx([0.2, 0.9, 0.2], abs=0.07)
    assert all(row.predicted == (row.score >= 0.7) for row in rows)


@pytest.mark.parametrize(
    "labels, score", [([], 1), ([(0, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_quality_with_no_labels_or_one_class(spark, labels, score):
    docs_df = make_documents_df(spark, ["some words", "", None])
    scored_df = score_quality(
        docs_df,
        fit_quality_model(
            docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), features=16
        ),
    )
    assert [row.score for row in scored_df.collect()] == [score] * 3
