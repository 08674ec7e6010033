"""Score documents by masked pseudo-likelihood: how well each word is predicted from its left and right context.

The model is trained on the whole corpus and has no out-of-vocabulary words. The most frequent words are one token each.
Other words are split into three-byte pieces, with byte fallback for pieces outside the vocabulary, so different words
never share a token sequence. In each round, every task trains the current network on its own partition, and the
resulting weights are averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.llm.arrays import enumerate_groups, group_sums, counts_to_offsets
from wattmill.llm.blocks import (
    Columns,
    split_into_blocks,
    sum_over_partitions,
    with_row_weight,
    with_computed_columns,
)
from wattmill.llm.window_network import WordTokens, WindowNetwork, aligned_copy
from wattmill.llm.words import Words, uint64_windows
from wattmill.workspace import discarding_scratch, materialize

_PIECE_BYTES = 3
# Piece key layout, from low to high bits: the piece's bytes, its length, and an end-of-word flag.
_SIZE_SHIFT = 8 * _PIECE_BYTES
_END_SHIFT = _SIZE_SHIFT + 8
_WORDS_PER_SEQUENCE = 32
_SEQUENCES_PER_STEP = 256
_WEIGHT_CHUNK_SIZE = 2**15
_BLOCKS_PER_COUNT = 8
_WORKING_BYTES = 31 * 2**20


@dataclass(frozen=True)
class MaskedModel:
    """Masked language model. ``vocabulary[i]`` is the word hash or piece key of token ``i``; every byte has a token."""

    vocabulary: np.ndarray
    network: WindowNetwork
    weights: np.ndarray

    def spellings(self, words: Words) -> WordTokens:
        """Return the token ids of each word, followed by one extra entry for padding."""
        word_ids = _lookup_token_ids(_hash_words(words), self.vocabulary)
        rare_indices = np.flatnonzero(word_ids < 0)
        word_idx, keys = _pieces(words, rare_indices)
        piece_ids = _lookup_token_ids(keys, self.vocabulary)
        tokens_per_piece = np.where(piece_ids < 0, _decode_piece_sizes(keys), 1)
        subword_ids = piece_ids.repeat(tokens_per_piece)
        subword_ids[subword_ids < 0] = _lookup_token_ids(
            _split_pieces_into_bytes(keys[piece_ids < 0])[1], self.vocabulary
        )
        sizes = np.ones(len(word_ids) + 1, np.int64)
        sizes[rare_indices] = np.bincount(word_idx, tokens_per_piece, len(rare_indices))
        token_ids = np.append(word_ids, self.network.padding).repeat(sizes)
        token_ids[token_ids < 0] = subword_ids
        return WordTokens(token_ids, counts_to_offsets(sizes)[:-1], sizes)

    def strips(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the network's input sequences, padded between texts, and each word's position in the output."""
        window = self.network.window
        word_indices = np.arange(len(words.start))
        positions = word_indices + window * enumerate_groups(words.counts)[0]
        n_sequences = positions.max(initial=0) // _WORDS_PER_SEQUENCE + 1
        padded = np.full(
            n_sequences * _WORDS_PER_SEQUENCE + 2 * window, len(word_indices)
        )
        padded[positions + window] = word_indices
        return (
            sliding_window_view(padded, _WORDS_PER_SEQUENCE + 2 * window)[
                ::_WORDS_PER_SEQUENCE
            ],
            positions,
        )

    def log_probabilities(self, words: Words) -> np.ndarray:
        """Return the log-probability of each word given its left and right context."""
        word_tokens, (sequences, positions) = self.spellings(words), self.strips(words)
        weights = aligned_copy(self.weights)
        minibatches = np.array_split(
            sequences, len(sequences) // _SEQUENCES_PER_STEP + 1
        )
        log_probs = [
            self.network.log_probabilities(weights, batch, spellings=word_tokens)
            for batch in minibatches
        ]
        return np.concatenate(log_probs)[positions]


def fit_masked_model(
    docs: DataFrame,
    vocabulary_size: int = 4096,
    window: int = 2,
    embedding_size: int = 16,
    hidden_size: int = 32,
    epochs: int = 1,
    rounds: int = 3,
    learning_rate: float = 0.1,
    seed: int = 0,
    n_pieces: int = 4096,
) -> MaskedModel:
    """Train on every word in ``docs`` for ``epochs`` epochs, with ``window`` words of context on each side.

    Text is ASCII-lowercased and split on ASCII whitespace. Each epoch has ``rounds`` rounds over disjoint subsets of
    the documents. Training is reproducible for the same partitioning and seed. The vocabulary holds ``vocabulary_size``
    words and ``n_pieces`` pieces; these sizes only affect how many steps it takes to predict a word. If the corpus has
    no words, the model treats all token sequences of the same length as equally likely.
    """
    texts = docs.select(F.col("text").cast("string")).dropna()
    vocabulary, counts = _build_vocabulary(texts, vocabulary_size, n_pieces)
    network = WindowNetwork(
        _build_frequency_classes(counts), window, embedding_size, hidden_size
    )
    model = MaskedModel(vocabulary, network, network.initial_weights(counts, seed))
    for round_idx in range(epochs * rounds):
        text_hash = F.xxhash64("text", F.lit(seed + round_idx // rounds))
        round_df = texts.filter(
            F.pmod(text_hash, F.lit(rounds)) == round_idx % rounds
        ).sortWithinPartitions(text_hash)
        model = _train_round(
            round_df, model, learning_rate / np.sqrt(1 + round_idx), seed + round_idx
        )
    return model


def score_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` (summed over all words) and ``perplexity`` (lower for typical text).

    Garbled text has high perplexity and repetitive text very low perplexity, so filters should trim both tails. A text
    that is null or has no words gets a log-likelihood of 0 and a null perplexity. Scores have single precision.
    """

    def score_block(block: pa.RecordBatch) -> Columns:
        words = _tokenize_words(block)
        return {
            "n_tokens": words.counts,
            "log_likelihood": group_sums(model.log_probabilities(words), words.offsets),
        }

    scored_df = with_computed_columns(
        docs, score_block, "n_tokens bigint, log_likelihood double", text=F.col("text")
    )
    loss = F.try_divide(-F.col("log_likelihood"), "n_tokens")
    # Cap the loss: hundreds of bytes without whitespace would otherwise overflow the perplexity to infinity.
    return scored_df.withColumn(
        "perplexity", F.exp(F.when(loss > 700, 700).otherwise(loss))
    )


def _tokenize_words(block: pa.RecordBatch) -> Words:
    # Freeing an array this large makes glibc reuse smaller allocations instead of paging them in again each time.
    np.empty(_WORKING_BYTES, np.uint8)
    return Words.of(pc.ascii_lower(block["text"]))


def _hash_words(words: Words) -> np.ndarray:
    return words.hashes().view(np.int64)


def _lookup_token_ids(keys: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the vocabulary index of each key, or -1 if it is missing."""
    return pc.index_in(keys, pa.array(vocabulary)).fill_null(-1).to_numpy()


def _encode_piece_keys(
    content: np.ndarray, size: np.ndarray | int, ends_word: np.ndarray
) -> np.ndarray:
    return (
        content & (1 << 8 * size) - 1
        | size << _SIZE_SHIFT
        | ends_word.astype(np.int64) << _END_SHIFT
    )


def _decode_piece_sizes(keys: np.ndarray) -> np.ndarray:
    return keys >> _SIZE_SHIFT & 0xFF


def _pieces(words: Words, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split the selected words into pieces and return each piece's word (as a position in ``indices``) and key."""
    start = words.start[indices]
    end = words.end[indices]
    word_idx, piece_idx = enumerate_groups(-((start - end) // _PIECE_BYTES))
    position = start[word_idx] + _PIECE_BYTES * piece_idx
    content = uint64_windows(words.data)[position].view(np.int64)
    remaining = end[word_idx] - position
    return word_idx, _encode_piece_keys(
        content, np.minimum(remaining, _PIECE_BYTES), remaining <= _PIECE_BYTES
    )


def _split_pieces_into_bytes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece index and single-byte key for each byte of the given pieces."""
    sizes = _decode_piece_sizes(keys)
    piece_idx, byte_idx = enumerate_groups(sizes)
    return piece_idx, _encode_piece_keys(
        keys[piece_idx] >> 8 * byte_idx,
        1,
        (keys[piece_idx] >> _END_SHIFT) & (byte_idx == sizes[piece_idx] - 1),
    )


def _build_vocabulary(
    texts: DataFrame, n_words: int, n_pieces: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and counts for frequent words, frequent pieces of other words and all bytes, by descending count."""
    word_keys, word_counts, _ = _find_most_frequent_keys(texts, _hash_words, n_words)

    def extract_piece_keys(words: Words) -> np.ndarray:
        return _pieces(
            words, np.flatnonzero(_lookup_token_ids(_hash_words(words), word_keys) < 0)
        )[1]

    piece_keys, piece_counts, rare_count = _find_most_frequent_keys(
        texts, extract_piece_keys, n_pieces
    )
    # Counts only initialize training, so assume rare pieces have the same byte distribution as frequent ones.
    piece_idx, used_bytes = _split_pieces_into_bytes(piece_keys)
    byte_counts = piece_counts[piece_idx] * (rare_count / max(piece_counts.sum(), 1))
    all_bytes = _encode_piece_keys(np.arange(512), 1, np.arange(512) >= 256)
    keys, key_idx = np.unique(
        np.concatenate([word_keys, piece_keys, used_bytes, all_bytes]),
        return_inverse=True,
    )
    counts = np.bincount(
        key_idx,
        np.concatenate(
            [word_counts, piece_counts, byte_counts, np.ones(len(all_bytes))]
        ),
    )
    order = np.argsort(-counts, kind="stable")
    return keys[order], counts[order]


@discarding_scratch()
def _find_most_frequent_keys(
    texts: DataFrame, keys_of: Callable[[Words], np.ndarray], size: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top ``size`` keys, their counts, and the total count of all other keys. Counts are exact."""
    counts = with_row_weight(texts).mapInArrow(
        partial(_count_keys, keys_of=keys_of), "key bigint, n bigint"
    )
    totals_df = materialize(counts.groupBy("key").agg(F.sum("n").alias("n")))
    # Derive a minimum count from a log2 histogram, so that not every partition sends its own top keys to the driver.
    histogram = (
        totals_df.groupBy(F.floor(F.log2("n")))
        .agg(F.min("n"), F.count("*"), F.sum("n"))
        .collect()
    )
    _, min_counts, n_keys, occurrences = (
        np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 4).T
    )
    frequent_df = totals_df.filter(
        F.col("n") >= int(min_counts[n_keys.cumsum() >= size].max(initial=1))
    )
    keys, counts = (
        np.array(frequent_df.orderBy(F.desc("n"), "key").take(size), np.int64)
        .reshape(-1, 2)
        .T.copy()
    )
    return keys, counts, occurrences.sum() - counts.sum()


def _count_keys(
    batches: Iterator[pa.RecordBatch], keys_of: Callable[[Words], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate key counts over several blocks at a time to reduce the rows Spark has to sum."""
    keys = (keys_of(_tokenize_words(block)) for block in split_into_blocks(batches))
    while key_arrays := list(islice(keys, _BLOCKS_PER_COUNT)):
        yield pa.record_batch(
            list(np.unique(np.concatenate(key_arrays), return_counts=True)),
            ["key", "n"],
        )


def _build_frequency_classes(counts: np.ndarray) -> np.ndarray:
    """Return class offsets that balance the sum of square-root frequencies across classes."""
    mass = counts_to_offsets(np.sqrt(counts).round().astype(np.int64))
    return np.unique(
        np.searchsorted(
            mass, np.linspace(0, mass[-1], int(np.sqrt(len(counts)) / 2) + 2)
        )
    )


def _apply_adagrad_step(
    weights: np.ndarray,
    accumulator: np.ndarray,
    gradient: np.ndarray,
    learning_rate: np.float32,
) -> None:
    """Apply one in-place AdaGrad update and zero the gradient, in chunks that fit in the CPU cache."""
    for start in range(0, len(weights), _WEIGHT_CHUNK_SIZE):
        chunk = slice(start, start + _WEIGHT_CHUNK_SIZE)
        update = gradient[chunk]
        sum_squares = accumulator[chunk]
        buffer = np.square(update)
        sum_squares += buffer
        update *= learning_rate
        update /= np.sqrt(sum_squares, out=buffer)
        weights[chunk] -= update
        update.fill(0)


def _train_round(
    texts: DataFrame, model: MaskedModel, learning_rate: float, seed: int
) -> MaskedModel:
    """Run AdaGrad on each partition and average the results, weighted by word count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        rng = np.random.default_rng(seed)
        weights = aligned_copy(model.weights)
        accumulator = aligned_copy(np.ones_like(model.weights))
        n_words = 0
        gradient = aligned_copy(np.zeros_like(weights))
        for words in map(_tokenize_words, split_into_blocks(batches)):
            word_tokens = model.spellings(words)
            sequences = rng.permutation(model.strips(words)[0])
            for minibatch in np.array_split(
                sequences, len(sequences) // _SEQUENCES_PER_STEP + 1
            ):
                model.network.log_probabilities(
                    weights, minibatch, gradient, word_tokens
                )
                _apply_adagrad_step(
                    weights, accumulator, gradient, np.float32(learning_rate)
                )
            n_words += len(words.start)
        return (
            np.concatenate([[n_words], np.float32(n_words) * (weights - model.weights)])
            if n_words
            else None
        )

    (n_words,), delta_sum = np.split(
        sum_over_partitions(
            with_row_weight(texts), train_partition, 1 + len(model.weights)
        ),
        [1],
    )
    return replace(
        model, weights=(model.weights + delta_sum / max(n_words, 1)).astype(np.float32)
    )
