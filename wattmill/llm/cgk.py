"""Locality-sensitive hashing for the edit distance between short sequences of symbols.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each step emits the
current symbol and advances if a random bit for that symbol and step is set. Walks over similar sequences realign after
an edit, so a small edit distance becomes a small Hamming distance, which is detected by sampling a few positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wattmill.llm.arrays import mix64

_SAMPLES_PER_WALK = 8
_POSITIONS_PER_SAMPLE = 3
_MAX_WALKS = 1024


@dataclass(frozen=True)
class EditHasher:
    """Computes LSH signatures for windows of ``length`` symbols by sampling each of ``walks`` random embeddings."""

    length: int
    walks: int
    seed: int

    @classmethod
    def reaching(
        cls, recall: float, length: int, num_edits: int, seed: int
    ) -> EditHasher:
        """Build a hasher with enough walks to reach ``recall`` on simulated copies with ``num_edits`` random edits."""
        rng = np.random.default_rng([seed, length])
        num_trials = int(np.clip(5 / (1 - recall), 100, 5000))
        originals = rng.integers(1, 2**32, (num_trials, length), np.uint32)
        copies = _apply_random_edits(originals, num_edits, rng)
        hasher = cls(length, 1, seed)
        while (hasher.signatures(originals) == hasher.signatures(copies)).any(
            axis=1
        ).mean() < recall:
            if hasher.walks > _MAX_WALKS:
                raise ValueError(
                    f"a recall of {recall} is out of reach for {num_edits} edits in {length} words"
                )
            hasher = cls(length, hasher.walks * 3 // 2 + 1, seed)
        return hasher

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings with shape (walks, steps, windows), zero-padded past the end of each window.

        A walk averages two steps per symbol and is truncated before most walks would emit only padding.
        """
        num_steps = 3 * self.length // 2 + 1
        multipliers = (
            np.random.default_rng([self.seed, 0]).integers(
                2**32, size=(self.walks, num_steps), dtype=np.uint32
            )
            | 1
        )
        symbols = np.pad(windows, [(0, 0), (0, num_steps - self.length)]).ravel()
        position = np.tile(np.arange(len(windows)) * num_steps, (self.walks, 1))
        embeddings = np.empty((self.walks, num_steps, len(windows)), np.uint32)
        for step in range(num_steps):
            embeddings[:, step] = symbol = symbols[position]
            position += symbol * multipliers[:, step, None] >> 31
        return embeddings

    def signatures(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of signatures per window. Signatures from different samples or lengths are not comparable."""
        embeddings = self.embed(windows)
        rng = np.random.default_rng([self.seed, self.length])
        walk_indices = np.repeat(np.arange(self.walks), _SAMPLES_PER_WALK)
        signatures = rng.integers(2**64, size=(len(walk_indices), 1), dtype=np.uint64)
        for step_indices in rng.integers(
            embeddings.shape[1], size=(_POSITIONS_PER_SAMPLE, len(walk_indices))
        ):
            signatures = mix64(signatures + embeddings[walk_indices, step_indices])
        return signatures.T


def _apply_random_edits(
    originals: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return copies with random substitutions, insertions and deletions, padded or truncated to the original length."""
    num_trials, length = originals.shape
    copies = np.hstack(
        [originals, rng.integers(1, 2**32, (num_trials, num_edits + 1), np.uint32)]
    )
    indices = np.arange(copies.shape[1])
    edit_positions = np.sort(
        rng.permuted(np.tile(np.arange(length), (num_trials, 1)), axis=1)[:, :num_edits]
    )
    for position in edit_positions.T[::-1, :, None]:
        shift = rng.integers(-1, 2, (num_trials, 1))
        copies = np.take_along_axis(
            copies,
            (indices + shift * (indices >= position)).clip(0, indices[-1]),
            axis=1,
        )
        is_new = (indices == position) & (shift < 1)
        copies[is_new] = rng.integers(1, 2**32, is_new.sum(), np.uint32)
    return copies[:, :length]


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, and the first best match's end.

    Uses the exact bit-parallel algorithm of Myers (1999), which encodes each column of the distance matrix as bit
    vectors of positive and negative deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        best = min(best, (distance, end))
    return best
