"""A small neural network that predicts a word, token by token, from its left and right context.

A word's embedding is the mean of its token embeddings. The embeddings of the context words and of the word's preceding
tokens are concatenated and passed through one hidden layer. For speed, the output is a class-based softmax: first over
classes of tokens with similar frequency, then over the tokens within the class (Goodman, 2001).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, compress, pairwise
from math import prod

import numpy as np

from wattmill.llm.arrays import enumerate_groups, counts_to_offsets, run_offsets

_TOKENS_AT_ONCE = 2**15
_CACHED_ROWS = 1024
# OpenBLAS splits long dot products into blocks of this length too, so pre-splitting them does not change the rounding.
_TERMS_PER_BLOCK = 448
# A class with at most this many token scores would spend most of its compute on padding columns.
_SMALL_ODDS_SIZE = 2048
# Up to this many multiplications, BLAS uses the matmul operands directly, without copying them.
_SMALL_MATMUL_SIZE = 10**6
# Number of float32 values in a cache line, and in the widest SIMD register.
_LANES = 16


@dataclass(frozen=True)
class WordTokens:
    """Word-to-token mapping. Word ``i`` has ``sizes[i]`` tokens (at least one), starting at ``tokens[first[i]]``."""

    tokens: np.ndarray
    first: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Weights are stored as one flat vector so they can be averaged across tasks.

    Class ``c`` covers token IDs ``class_offsets[c]`` up to ``class_offsets[c + 1]``. The input is a matrix with one word
    sequence per row. All but the ``window`` words at each end are predicted. The ``padding`` token is never predicted.
    """

    class_offsets: np.ndarray
    window: int
    embedding_size: int
    hidden_size: int

    @property
    def padding(self) -> int:
        return int(self.class_offsets[-1])

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.padding + 1, self.embedding_size),
            (2 * self.window * self.embedding_size, self.hidden_size),
            (self.window * self.embedding_size, self.hidden_size),
            (len(self.class_offsets) - 1, self.hidden_size),
            (self.padding, self.hidden_size),
        ]

    def _layers(self, vector: np.ndarray) -> list[np.ndarray]:
        """Split a flat vector into views of the embeddings and the context, prefix, class and token layers."""
        shapes = self._shapes()
        bounds = pairwise(
            accumulate((n_rows * n_cols for n_rows, n_cols in shapes), initial=0)
        )
        return [
            vector[start:end].reshape(shape)
            for (start, end), shape in zip(bounds, shapes)
        ]

    def initial_weights(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Initialize weights to predict the unigram distribution. Hidden unit 0 is constant and acts as the bias unit."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(
            sum(n_rows * n_cols for n_rows, n_cols in self._shapes()), np.float32
        )
        embeddings, context_layer, prefix_layer, class_layer, token_layer = (
            self._layers(weights)
        )
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        for layer in (context_layer, prefix_layer):
            layer[:] = rng.normal(0, len(layer) ** -0.5, layer.shape)
        class_counts = np.add.reduceat(counts, self.class_offsets[:-1])
        class_layer[:, 0] = np.log(class_counts / counts.sum())
        token_layer[:, 0] = np.log(
            counts / np.repeat(class_counts, np.diff(self.class_offsets))
        )
        return weights

    def log_probabilities(
        self,
        weights: np.ndarray,
        sequences: np.ndarray,
        gradient: np.ndarray | None = None,
        spellings: WordTokens | None = None,
    ) -> np.ndarray:
        """Return the log-probability of each predicted word given its context, in row-major order; 0 for padding.

        Pass a zeroed vector as ``gradient`` to receive the gradient of the loss, the total negative log-likelihood.
        Without ``spellings``, each word is a single token with the same ID.
        """
        embeddings, context_layer, *_ = self._layers(weights)
        width = sequences.shape[1] - 2 * self.window
        shifts = [shift for shift in range(2 * self.window + 1) if shift != self.window]
        sizes = (
            spellings.sizes[sequences.ravel()]
            if spellings
            else np.ones(sequences.size, np.int64)
        )
        offsets = counts_to_offsets(sizes)
        word_idx = np.arange(sequences.size).repeat(sizes)
        tokens = sequences.ravel()
        if spellings:
            tokens = spellings.tokens[
                (spellings.first[tokens] - offsets[:-1])[word_idx]
                + np.arange(len(word_idx))
            ]
        inv_sizes = (1 / sizes).astype(weights.dtype).reshape(*sequences.shape, 1)
        word_vectors, longest_first = _sorted_segment_sums(embeddings, tokens, offsets)
        n_multi_token = np.count_nonzero(sizes > 1)
        word_vectors[:n_multi_token] *= inv_sizes.take(
            longest_first[:n_multi_token, None]
        )
        word_rows = _invert_permutation(longest_first).reshape(sequences.shape)
        neighbours = np.dstack(
            [word_rows[:, shift : shift + width] for shift in shifts]
        ).reshape(-1, len(shifts))
        context = _aligned_empty((len(neighbours), self.hidden_size), weights.dtype)
        for rows, inputs in _iter_layer_inputs(word_vectors, neighbours, context_layer):
            np.matmul(inputs, context_layer, out=context[rows])
        output_idx = np.full(sequences.shape, -1)
        output_idx[:, self.window : -self.window] = np.arange(len(context)).reshape(
            -1, width
        )
        output_idx = output_idx.ravel()[word_idx]
        target_idx = np.flatnonzero((output_idx >= 0) & (tokens != self.padding))
        prefixes = np.empty((len(tokens), self.window), np.int64)
        for source, lagged in pairwise([tokens, *prefixes.T]):
            lagged[1:], lagged[offsets[:-1]] = source[:-1], self.padding

        training = gradient is not None
        if training:
            d_embeddings, d_context_layer, d_prefix_layer, *_ = self._layers(gradient)
            d_context = np.zeros_like(context)
            d_tokens = np.zeros((len(tokens), self.embedding_size), weights.dtype)
        result = np.zeros(len(context))
        for start in range(0, len(target_idx), _TOKENS_AT_ONCE):
            batch = target_idx[start : start + _TOKENS_AT_ONCE]
            # Sort by token ID so that the positions of each class are contiguous.
            order = np.argsort(
                tokens[batch].astype(np.min_scalar_type(self.padding)), kind="stable"
            )
            out_rows = output_idx[batch]
            sorted_batch = batch[order]
            rank = _invert_permutation(order)
            hidden = self._hidden(
                weights,
                context,
                output_idx[sorted_batch],
                prefixes.take(sorted_batch, axis=0),
            )
            log_probs, d_hidden = self._predict(
                weights, hidden, tokens[sorted_batch], gradient
            )
            result += np.bincount(out_rows, log_probs[rank], len(result))
            if training:
                d_prefix = self._through_prefix(
                    weights,
                    d_hidden,
                    rank,
                    prefixes.take(batch, axis=0),
                    d_prefix_layer,
                )
                runs = run_offsets(out_rows)
                position = batch - offsets[word_idx[batch]]
                (_add_to_rows if start else _put_rows)(
                    d_context, out_rows[runs[:-1]], _segment_sums(d_hidden, rank, runs)
                )
                for slot in range(self.window):
                    valid = np.flatnonzero(position > slot)
                    _add_to_rows(
                        d_tokens,
                        batch[valid] - (slot + 1),
                        d_prefix.take(valid * self.window + slot, axis=0),
                    )
                    d_embeddings[self.padding] += (position <= slot).astype(
                        weights.dtype
                    ) @ d_prefix[slot :: self.window]

        if training:
            for rows, inputs in _iter_layer_inputs(
                word_vectors, neighbours, context_layer
            ):
                d_context_layer += inputs.T @ d_context[rows]
            d_word_vectors = self._through_context(
                weights, d_context.reshape(len(sequences), width, -1), shifts
            )
            d_word_vectors *= inv_sizes
            d_tokens += d_word_vectors.reshape(sequences.size, -1).take(
                word_idx, axis=0
            )
            d_embeddings += _sum_by_key(d_tokens, tokens, len(embeddings))
        return result

    def _hidden(
        self,
        weights: np.ndarray,
        context: np.ndarray,
        word_idx: np.ndarray,
        prefixes: np.ndarray,
    ) -> np.ndarray:
        """Compute each token's hidden activations from its word context and prefix, padded with ``_LANES`` zero rows."""
        embeddings, _, prefix_layer, *_ = self._layers(weights)
        hidden = _aligned_empty(
            (len(word_idx) + _LANES, self.hidden_size), weights.dtype
        )
        # Elementwise min/max against full arrays is faster than np.clip. Both bounds of the bias unit are 1.
        max_rows = min(
            len(word_idx),
            max(_TERMS_PER_BLOCK, _SMALL_MATMUL_SIZE // prefix_layer.size),
        )
        low, high = aligned_copy(np.ones((2, max_rows, self.hidden_size), hidden.dtype))
        low[:, 1:] = -1
        for rows, inputs in _iter_layer_inputs(embeddings, prefixes, prefix_layer):
            sums = np.matmul(inputs, prefix_layer, out=hidden[rows])
            sums += context.take(word_idx[rows], axis=0)
            np.minimum(
                np.maximum(sums, low[: len(sums)], out=sums),
                high[: len(sums)],
                out=sums,
            )
        hidden[len(word_idx) :] = 0
        return hidden

    def _predict(
        self,
        weights: np.ndarray,
        hidden: np.ndarray,
        tokens: np.ndarray,
        gradient: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the log-probabilities of the sorted ``tokens`` and, when training, the pre-activation gradients.

        Both softmaxes are computed one class at a time in a small, reused buffer that stays in the CPU cache. The
        buffer has one column per token, plus padding columns to fill the last SIMD register.
        """
        training = gradient is not None
        *_, class_layer, token_layer = self._layers(weights)
        *_, d_class_layer, d_token_layer = self._layers(
            gradient if training else weights
        )
        bounds = np.searchsorted(tokens, self.class_offsets)
        n_classes = len(class_layer)
        sizes = np.diff(bounds)
        heights = n_classes + np.diff(self.class_offsets)
        widths = sizes + -sizes % _LANES
        # Flat indices of each target's class score and token score in the score matrix of its class.
        target_idx = (
            np.stack([np.arange(n_classes), n_classes - self.class_offsets[:-1]])
            * widths
            - bounds[:-1]
        )
        target_idx = target_idx.repeat(sizes, axis=1) + np.arange(len(tokens))
        target_idx[1] += tokens * widths.repeat(sizes)
        # Multiplying by this mask sums the class scores and the token scores separately.
        level_mask = np.eye(2, dtype=hidden.dtype).repeat(
            [n_classes, heights.max()], axis=1
        )
        buffer = _aligned_empty(
            (((self.hidden_size + heights) * widths).max(),), hidden.dtype
        )
        d_class_logits = (
            np.empty((n_classes, len(tokens)), hidden.dtype) if training else None
        )
        d_hidden = _aligned_empty(hidden.shape, hidden.dtype) if training else None

        target_scores, totals = [], []
        classes = zip(
            pairwise(bounds.tolist()),
            pairwise(self.class_offsets.tolist()),
            widths.tolist(),
        )
        for (start, end), (low, high), width in compress(classes, sizes):
            size = end - start
            layer = token_layer[low:high]
            units = hidden[start : start + width]
            block = buffer[
                : (self.hidden_size + n_classes + high - low) * width
            ].reshape(-1, width)
            units_t = block[: self.hidden_size]
            scores = block[self.hidden_size :]
            units_t[:] = units.T
            class_scores = _blocked_matmul(class_layer, units_t, scores[:n_classes])
            token_scores = scores[n_classes:]
            is_small = len(layer) * size <= _SMALL_ODDS_SIZE
            if is_small:
                token_scores[:, :size], token_scores[:, size:] = (
                    layer @ units[:size].T,
                    0,
                )
            else:
                _blocked_matmul(layer, units_t, token_scores)
            # The hidden activations are bounded, which keeps exp() well clear of overflow.
            total = level_mask[:, : len(scores)] @ np.exp(scores, out=scores)
            if is_small or 2 * scores.size > _SMALL_MATMUL_SIZE:
                # In these cases the matmul would round differently from a plain sum.
                total[1, :size] = token_scores[:, :size].sum(axis=0)
            target_scores.append(scores.take(target_idx[:, start:end]))
            totals.append(total[:, :size])
            if training:
                scores.ravel()[target_idx[:, start:end]] = (
                    target_scores[-1] - totals[-1]
                )
                class_scores *= np.reciprocal(total[0])
                token_scores *= np.reciprocal(total[1])
                d_class_logits[:, start:end], units = (
                    class_scores[:, :size],
                    units[:size],
                )
                d_token_logits = (
                    token_scores[:, :size].copy()
                    if is_small
                    else token_scores[:, :size]
                ).T
                d_token_layer[low:high] += _sum_outer_products(d_token_logits, units)
                d_units = _blocked_matmul(
                    class_scores.T, class_layer, d_hidden[start : start + width]
                )[:size]
                scratch = units_t.reshape(width, -1)[:size]
                d_units += _blocked_matmul(d_token_logits, layer, scratch)
                clipped = np.floor(np.abs(units, out=scratch), out=scratch)
                d_units *= np.subtract(1, clipped, out=scratch)

        if training:
            d_class_layer += _sum_outer_products(
                d_class_logits.T, hidden[: len(tokens)]
            )
        probability = np.multiply(
            *np.concatenate(target_scores, axis=1) / np.concatenate(totals, axis=1),
            dtype=float,
        )
        return np.log(np.maximum(probability, 1e-300)), d_hidden

    def _through_prefix(
        self,
        weights: np.ndarray,
        d_hidden: np.ndarray,
        rank: np.ndarray,
        prefixes: np.ndarray,
        d_layer: np.ndarray,
    ) -> np.ndarray:
        """Backpropagate ``d_hidden[rank]`` to the prefix embeddings, adding the layer's gradient to ``d_layer``."""
        embeddings, _, prefix_layer, *_ = self._layers(weights)
        layer_t = aligned_copy(prefix_layer.T)
        d_layer_batch = np.zeros_like(prefix_layer)
        d_prefix = _aligned_empty((len(prefixes), len(prefix_layer)), weights.dtype)
        for rows, inputs in _iter_layer_inputs(embeddings, prefixes, prefix_layer):
            d_sums = d_hidden.take(rank[rows], axis=0)
            d_layer_batch += inputs.T @ d_sums
            np.matmul(d_sums, layer_t, out=d_prefix[rows])
        d_layer += d_layer_batch
        return d_prefix.reshape(prefixes.size, -1)

    def _through_context(
        self, weights: np.ndarray, d_context: np.ndarray, shifts: list[int]
    ) -> np.ndarray:
        """Backpropagate each predicted word's context gradient to the word embeddings of the input sequences."""
        n_sequences, width, _ = d_context.shape
        layer_t = aligned_copy(
            self._layers(weights)[1].reshape(len(shifts), self.embedding_size, -1).mT
        )
        d_word_vectors = np.zeros(
            (n_sequences, width + 2 * self.window, self.embedding_size), weights.dtype
        )
        step = max(_CACHED_ROWS // width, 1)
        for start in range(0, n_sequences, step):
            d_inputs = (
                d_context[start : start + step].reshape(-1, self.hidden_size) @ layer_t
            )
            for shift, d_input in zip(
                shifts, d_inputs.reshape(len(shifts), -1, width, self.embedding_size)
            ):
                d_word_vectors[start : start + step, shift : shift + width] += d_input
        return d_word_vectors


def _aligned_empty(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array, so that SIMD accesses never straddle two lines."""
    buffer = np.empty(prod(shape) + _LANES, dtype)
    start = -buffer.ctypes.data // buffer.itemsize % _LANES
    return buffer[start : start - _LANES].reshape(shape)


def aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy. The network runs fastest with aligned weights."""
    copy = _aligned_empty(values.shape, values.dtype)
    copy[:] = values
    return copy


def _blocked_matmul(
    left: np.ndarray, right: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``left @ right``, where practical in the fewest row blocks that each fit ``_SMALL_MATMUL_SIZE``."""
    max_rows = _SMALL_MATMUL_SIZE // right.size
    if len(left) <= max_rows or max_rows < _LANES or len(right) > _TERMS_PER_BLOCK:
        return np.matmul(left, right, out)
    out = np.empty((len(left), right.shape[1]), left.dtype) if out is None else out
    n_blocks = -(-len(left) // max_rows)
    for block in range(n_blocks):
        rows = slice(len(left) * block // n_blocks, len(left) * (block + 1) // n_blocks)
        np.matmul(left[rows], right, out[rows])
    return out


def _split_rows(n_rows: int, matrix_size: int) -> list[slice]:
    """Split rows into blocks to multiply by a matrix of ``matrix_size`` elements. The last two are similar in size."""
    if n_rows * matrix_size <= _SMALL_MATMUL_SIZE or n_rows <= _TERMS_PER_BLOCK:
        return [slice(n_rows)]
    starts = range(0, n_rows - _TERMS_PER_BLOCK, _TERMS_PER_BLOCK)
    half = (n_rows - starts[-1]) // 2
    return [
        slice(*bounds)
        for bounds in pairwise([*starts, starts[-1] + half + -half % _LANES, n_rows])
    ]


def _iter_layer_inputs(
    vectors: np.ndarray, index: np.ndarray, layer: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield ``(rows, inputs)`` blocks for ``layer``, concatenating the vectors selected by each row of ``index``."""
    for rows in _split_rows(len(index), layer.size):
        yield rows, vectors.take(index[rows], axis=0).reshape(-1, len(layer))


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right`` in row blocks."""
    if left.size * right.shape[1] <= _SMALL_MATMUL_SIZE:
        return left.T @ right
    blocks = _split_rows(len(left), left.shape[1] * right.shape[1])
    return reduce(
        np.add, [_blocked_matmul(left[rows].T, right[rows]) for rows in blocks]
    )


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return rank


def _put_rows(target: np.ndarray, distinct: np.ndarray, rows: np.ndarray) -> None:
    """Assign ``target[distinct] = rows``, copying each row as a single element."""
    row_dtype = np.dtype((np.void, target.itemsize * target.shape[1]))
    target.view(row_dtype).put(distinct, rows.view(row_dtype))


def _add_to_rows(target: np.ndarray, distinct: np.ndarray, rows: np.ndarray) -> None:
    """Apply ``target[distinct] += rows``, overwriting ``rows`` in the process."""
    rows += target.take(distinct, axis=0)
    _put_rows(target, distinct, rows)


def _sum_by_key(rows: np.ndarray, keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Sum rows by key in double precision. Even-width rows are viewed as complex to add two columns at a time."""
    sums = np.zeros((n_keys, rows.shape[1]))
    view_dtype = float if rows.shape[1] % 2 else complex
    flat_idx = np.arange(sums.view(view_dtype).size).reshape(n_keys, -1)
    for start in range(0, len(rows), _CACHED_ROWS):
        block = slice(start, start + _CACHED_ROWS)
        values = rows[block].astype(float).view(view_dtype)
        np.add.at(
            sums.view(view_dtype).ravel(),
            flat_idx.take(keys[block], axis=0).ravel(),
            values.ravel(),
        )
    return sums


def _segment_sums(
    rows: np.ndarray, index: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum each segment of ``rows[index]``. Segments must be non-empty; most are too short to benefit from ``reduceat``."""
    sums, order = _sorted_segment_sums(rows, index, offsets)
    return sums.take(_invert_permutation(order), axis=0)


def _sorted_segment_sums(
    rows: np.ndarray, index: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment sums of ``rows[index]`` with long segments first, and the original index of each segment."""
    sizes, max_short_size = np.diff(offsets), 5
    # Sort long segments first so that those reaching a given position are contiguous.
    order = np.argsort(
        np.maximum(max_short_size + 1 - sizes, 0).astype(np.uint8), kind="stable"
    )
    starts, sizes = offsets[order], sizes[order]
    sums = rows.take(index[starts], axis=0)
    for pos in range(1, max_short_size):
        n_longer = np.count_nonzero(sizes > pos)
        sums[:n_longer] += rows.take(index[starts[:n_longer] + pos], axis=0)
    n_longer = np.count_nonzero(sizes > max_short_size)
    segment, pos = enumerate_groups(sizes[:n_longer] - max_short_size)
    sums[:n_longer] += np.add.reduceat(
        rows.take(index[starts[segment] + max_short_size + pos], axis=0),
        np.flatnonzero(pos == 0),
    )
    return sums, order
