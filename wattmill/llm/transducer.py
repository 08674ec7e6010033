"""A SentencePiece model as a weighted finite-state transducer from characters to token ids.

Three transducers are cascaded. The normaliser is deterministic. The lexicon is a trie that emits a piece and returns to
its root, with a fallback arc that emits the bytes of an out-of-vocabulary character. The third transducer weights each
piece given the previous one. Composing them with an input produces a lattice whose shortest path in the tropical
semiring is the encoding.

In a unigram model, a piece's weight is its negated score. In a BPE model, scores only determine merge order. The
encoding is the unique path on which no adjacent pair would have been merged differently, so all other pairs get
infinite weight (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A user-defined piece gets a score
bonus in a unigram model; in a BPE model it is emitted wherever it matches and is never merged.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattmill.llm.arrays import (
    enumerate_groups,
    make_list_array,
    counts_to_offsets,
    run_offsets,
)
from wattmill.llm.normaliser import Normaliser, longest_match_pattern
from wattmill.llm.piece_model import (
    BPE,
    BYTE,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from wattmill.llm.words import to_byte_buffer

_CHARACTER_BITS = 21
_LATTICE_CHARACTERS = 2**16
_LONG_STRETCH = 2**12
_PAIR_CACHE_SIZE = 1_048_573
# Unigram penalty for an unknown character, added to the highest piece weight.
_UNKNOWN_PENALTY = 10
# Unigram bonus for each byte of a user-defined piece after the first.
_USER_DEFINED_BONUS = 0.1


class Transducer:
    """Compiled transducer cascade. ``fallback`` (the last id + 1) labels the arc for out-of-vocabulary characters."""

    def __init__(self, model: PieceModel) -> None:
        self.normaliser = Normaliser(model)
        self.unknown = model.kinds.index(UNKNOWN)
        self.fallback = len(model.texts)
        pieces = model.pieces(NORMAL, USER_DEFINED)
        normal_pieces = model.pieces(NORMAL)
        self.user_defined = model.pieces(USER_DEFINED)
        id_by_byte = {
            int(text[1:-1], 16): piece_id
            for text, piece_id in model.pieces(BYTE).items()
        }
        self.byte_ids = (
            np.array([id_by_byte[byte] for byte in range(256)]) if id_by_byte else None
        )
        self.trie = _build_trie(pieces)
        bigrams = {pair for text in pieces for pair in pairwise(text)}
        self.joined = pa.array(
            [ord(left) << _CHARACTER_BITS | ord(right) for left, right in bigrams],
            pa.int64(),
        )
        self.splits_at_words = all(
            left == " " for left, right in bigrams if right == " "
        )
        if model.algorithm == BPE:
            self.merges = _BpeConstraint(normal_pieces, model.scores)
            self.weights = np.where(self.merges.reachable, 1, np.inf)
        else:
            max_weight = -min(
                model.scores[piece_id] for piece_id in normal_pieces.values()
            )
            self.weights = np.append(
                np.negative(model.scores), max_weight + _UNKNOWN_PENALTY
            )
            self.merges = None
            for text, piece_id in self.user_defined.items():
                self.weights[piece_id] = -_USER_DEFINED_BONUS * (
                    len(text.replace(" ", SPACE_MARK).encode()) - 1
                )

    def transduce(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids on the shortest path for each normalised text."""
        data, byte_offsets = to_byte_buffer(texts)
        batch_text = data.tobytes().decode()
        code_points = np.frombuffer(batch_text.encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        first_byte = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        text_offsets = np.searchsorted(first_byte, byte_offsets)
        # No arc spans a character bigram that appears in no piece, so splitting there gives independent segments.
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = pc.invert(
            pc.is_in(code_points[:-1] << _CHARACTER_BITS | code_points[1:], self.joined)
        )
        fixed_matches = self._fixed_arcs(batch_text, text_offsets)
        is_boundary[text_offsets] = is_boundary[
            [offset for match in fixed_matches for offset in match.span()]
        ] = True
        boundaries = np.flatnonzero(is_boundary)

        labels = np.full(len(code_points), -1)
        is_long = np.diff(boundaries) > _LONG_STRETCH
        for first, last in pairwise(
            run_offsets(
                boundaries[:-1] // _LATTICE_CHARACTERS, is_long * boundaries[1:]
            )
        ):
            chunk = slice(boundaries[first], boundaries[last])
            if is_long[first]:
                labels[chunk] = self._shortest_long_path(code_points[chunk])
            else:
                labels[chunk] = self._shortest_paths(
                    code_points[chunk], boundaries[first : last + 1] - boundaries[first]
                )
        for match in fixed_matches:
            labels[match.start()], labels[match.start() + 1 : match.end()] = (
                self.user_defined[match[0]],
                -1,
            )

        start = np.flatnonzero(labels >= 0)
        is_byte_fallback = (labels[start] == self.fallback) & (
            self.byte_ids is not None
        )
        token_counts = np.where(
            is_byte_fallback, first_byte[start + 1] - first_byte[start], 1
        )
        arc, byte_index = enumerate_groups(token_counts)
        ids = labels[start][arc].astype(np.int32)
        oov_indices = np.flatnonzero(ids == self.fallback)
        oov_bytes = data[first_byte[start[arc[oov_indices]]] + byte_index[oov_indices]]
        ids[oov_indices] = (
            self.unknown if self.byte_ids is None else self.byte_ids[oov_bytes]
        )
        return make_list_array(
            ids, counts_to_offsets(token_counts)[np.searchsorted(start, text_offsets)]
        )

    def _fixed_arcs(self, batch_text: str, offsets: np.ndarray) -> list[re.Match]:
        """Match user-defined pieces in each text from left to right. Applies only to BPE models."""
        if not (self.merges and self.user_defined):
            return []
        pattern = re.compile(longest_match_pattern(self.user_defined))
        return [
            match
            for start, end in pairwise(offsets.tolist())
            for match in pattern.finditer(batch_text, start, end)
        ]

    def _compose(
        self, code_points: np.ndarray, remaining_chars: np.ndarray
    ) -> list[np.ndarray]:
        """Run the lexicon from every position and return each arc's first position, last position and label."""
        arcs = []
        start = np.arange(len(code_points))
        state = np.zeros(len(code_points), np.int64)
        for depth, (transitions, output_labels) in enumerate(self.trie):
            transition_keys = state << _CHARACTER_BITS | code_points[start + depth]
            state = (
                pc.index_in(transition_keys, transitions)
                .fill_null(-1)
                .to_numpy()
                .astype(np.int64)
            )
            label = output_labels[state]
            if depth == 0:
                label[label < 0] = self.fallback
            matched = np.flatnonzero(label >= 0)
            arcs.append((start[matched], start[matched] + depth, label[matched]))
            active = np.flatnonzero((state >= 0) & (remaining_chars[start] > depth + 1))
            start, state = start[active], state[active]
            if not len(start):
                break
        return [np.concatenate(column) for column in zip(*arcs)]

    def _shortest_paths(
        self, code_points: np.ndarray, boundaries: np.ndarray
    ) -> np.ndarray:
        """Return the label of the shortest-path arc starting at each character, or -1 if there is none.

        All segments advance in lockstep, one character at a time. Keeping a single best arc per position is exact:
        unigram weights do not depend on the previous piece, and in BPE only one finite-weight path reaches a position.
        """
        segment, offset = enumerate_groups(np.diff(boundaries))
        first, last, label = self._compose(
            code_points, np.diff(boundaries)[segment] - offset
        )
        level = offset[first].astype(np.min_scalar_type(offset.max()))
        order = np.argsort(level, kind="stable")
        first = first[order]
        last = last[order]
        label = label[order]
        distance = np.full(len(code_points), np.inf)
        best_arc = np.zeros(len(code_points), np.int64)
        for low, high in pairwise(run_offsets(level[order]).tolist()):
            cost = self.weights[label[low:high]]
            if low:
                prev_position = first[low:high] - 1
                cost += distance[prev_position]
                if self.merges:
                    cost += self.merges.weights(
                        label[best_arc[prev_position]], label[low:high]
                    )
            improved = np.flatnonzero(cost < distance[last[low:high]])
            targets = last[low + improved]
            distance[targets], best_arc[targets] = cost[improved], low + improved

        labels = np.full(len(code_points), -1)
        end = boundaries[1:]
        while len(end):
            arc = best_arc[end - 1]
            end = first[arc]
            labels[end] = label[arc]
            end = end[offset[end] > 0]
        return labels

    def _shortest_long_path(self, code_points: np.ndarray) -> np.ndarray:
        """Return shortest-path labels for one long segment, such as a repeated character, building its lattice in windows."""

        @lru_cache(_LATTICE_CHARACTERS)
        def is_valid_pair(left: int, right: int) -> bool:
            return not (
                self.merges
                and self.merges.weights(np.array([left]), np.array([right]))[0]
            )

        size = len(code_points)
        distance = memoryview(np.append(0, np.full(size, np.inf)))
        best_start, best_label = map(
            memoryview, np.full((2, size + 1), self.fallback, np.int32)
        )
        for base in range(0, size, _LATTICE_CHARACTERS):
            window = code_points[base : base + _LATTICE_CHARACTERS + len(self.trie)]
            first, last, label = self._compose(window, np.arange(len(window), 0, -1))
            order = np.argsort(first, kind="stable")[
                : np.count_nonzero(first < _LATTICE_CHARACTERS)
            ]
            arcs = (
                base + first[order],
                base + last[order] + 1,
                label[order],
                self.weights[label[order]],
            )
            for start, end, piece_id, weight in zip(*map(memoryview, arcs)):
                if (cost := distance[start] + weight) < distance[end] and is_valid_pair(
                    best_label[start], piece_id
                ):
                    distance[end], best_start[end], best_label[end] = (
                        cost,
                        start,
                        piece_id,
                    )

        labels, end = np.full(size, -1), size
        while end:
            labels[best_start[end]], end = best_label[end], best_start[end]
        return labels


def _build_trie(pieces: dict[str, int]) -> list[tuple[pa.Array, np.ndarray]]:
    """Build a trie as per-depth arrays of each state's incoming transition and output piece id (-1 if none).

    A transition packs the parent state index and a character. A trailing -1 output is the sentinel for a missing state.
    """
    levels, states, remaining = [], {"": 0}, list(pieces)
    while remaining := [text for text in remaining if len(text) > len(levels)]:
        prefixes = list(dict.fromkeys(text[: len(levels) + 1] for text in remaining))
        transitions = pa.array(
            [states[text[:-1]] << _CHARACTER_BITS | ord(text[-1]) for text in prefixes],
            pa.int64(),
        )
        levels.append(
            (transitions, np.array([pieces.get(text, -1) for text in prefixes] + [-1]))
        )
        states = {text: index for index, text in enumerate(prefixes)}
    return levels


class _BpeConstraint:
    """Automaton that allows two pieces to be adjacent only if BPE would leave the pair unchanged.

    There is an arc for every pair of pieces, so weights are computed lazily from each piece's merge *history*: its
    first and last part before each merge that builds it, and the score of that merge.
    """

    def __init__(self, pieces: dict[str, int], scores: tuple[float, ...]) -> None:
        if not all(character in pieces for text in pieces for character in text):
            raise ValueError(
                "a BPE model must have a piece for each character of its pieces"
            )
        self.labels = len(scores) + 1
        self.history, self.reachable = np.zeros(self.labels, np.int64), np.ones(
            self.labels, bool
        )
        score_by_text = {text: scores[piece_id] for text, piece_id in pieces.items()}
        merge_steps = [(len(scores), len(scores), -np.inf)]
        score_by_pair = {self.labels**2: -np.inf}
        for text, piece_id in pieces.items():
            self.history[piece_id], parts = len(merge_steps), list(text)
            while True:
                merge_scores = [
                    score_by_text.get(left + right, -np.inf)
                    for left, right in pairwise(parts)
                ]
                merge_steps.append(
                    (
                        pieces[parts[0]],
                        pieces[parts[-1]],
                        best_score := max(merge_scores, default=-np.inf),
                    )
                )
                if best_score == -np.inf:
                    break
                index = merge_scores.index(best_score)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self.reachable[piece_id] = len(parts) == 1
            for split in range(1, len(text)):
                if text[:split] in pieces and text[split:] in pieces:
                    score_by_pair[
                        pieces[text[:split]] * self.labels + pieces[text[split:]]
                    ] = scores[piece_id]
        self.first_part, self.last_part, self.next_score = map(
            np.array, zip(*merge_steps)
        )
        self.pairs, self.pair_scores = map(
            np.array, zip(*sorted(score_by_pair.items()))
        )
        self._known_pairs = self._known_weights = None

    def weights(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return 0 where ``right`` may follow ``left`` and infinity elsewhere. Recent pairs are cached."""
        if self._known_pairs is None:
            self._known_pairs, self._known_weights = np.full(
                _PAIR_CACHE_SIZE, -1
            ), np.zeros(_PAIR_CACHE_SIZE, "f4")
        pair_key = left * self.labels + right
        slot = pair_key % _PAIR_CACHE_SIZE
        weights = self._known_weights[slot]
        if len(misses := np.flatnonzero(self._known_pairs[slot] != pair_key)):
            weights[misses] = np.where(
                self._stay_apart(left[misses], right[misses]), 0, np.inf
            )
            self._known_pairs[slot[misses]], self._known_weights[slot[misses]] = (
                pair_key[misses],
                weights[misses],
            )
        return weights

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs for which no merge crosses the boundary between the two pieces.

        Replays both merge histories, taking the highest score first and the leftmost merge on ties.
        """
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_step = self.history[left]
        right_step = self.history[right]
        while len(pending):
            pair_key = (
                self.last_part[left_step] * self.labels + self.first_part[right_step]
            )
            pair_index = np.searchsorted(self.pairs, pair_key)
            boundary_score = np.where(
                self.pairs[pair_index] == pair_key,
                self.pair_scores[pair_index],
                -np.inf,
            )
            left_score = self.next_score[left_step]
            right_score = self.next_score[right_step]
            merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_valid[pending[merged]] = False
            active = ~merged & (np.maximum(left_score, right_score) > -np.inf)
            left_step = left_step + (left_score >= right_score)
            right_step = right_step + (left_score < right_score)
            pending = pending[active]
            left_step = left_step[active]
            right_step = right_step[active]
        return is_valid
