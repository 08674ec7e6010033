"""Vectorized word tokenization and hashing for batches of texts, operating directly on UTF-8 bytes."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattmill.llm.arrays import (
    GOLDEN_GAMMA,
    is_run_start,
    enumerate_groups,
    group_sums,
    mix64,
    counts_to_offsets,
    window_hashes,
)

WHITE_SPACE = " \t\n\v\f\r"

# Lookup tables marking the bytes that can be part of a word. Non-ASCII characters count as letters.
NOT_SPACE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Unicode character name prefixes for scripts written without spaces.
_UNSPACED_SCRIPTS = (
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
    "YI ",
    "TAI ",
)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Return the bytes of each span as an Arrow binary array."""
    buffer = data.tobytes()
    return pa.array(
        [buffer[low:high] for low, high in zip(start.tolist(), end.tolist())],
        pa.binary(),
    )


def remove_spans(
    texts: pa.Array, text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Array:
    """Remove the given byte spans from each text. Spans must be sorted and disjoint."""
    data, offsets = to_byte_buffer(texts)
    boundaries = np.column_stack(
        [offsets[text_idx] + start, offsets[text_idx] + end]
    ).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    removed_counts = np.bincount(text_idx, end - start, len(texts)).astype(np.int64)
    return from_byte_buffer(
        data[keep_mask], offsets - counts_to_offsets(removed_counts)
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian integer, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(
    data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Different seeds give unrelated hashes."""
    windows = uint64_windows(data)
    salt = mix64(np.array([seed + 1], np.uint64) * GOLDEN_GAMMA) | 1

    def hash_chunk(position: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            (windows[position] << (64 - 8 * np.minimum(remaining, 8)))
            + (remaining + 1) * salt
        )

    length = end - start
    hashes = hash_chunk(start, length)
    long_idx = np.flatnonzero(length > 8)
    extra_chunks = (length[long_idx] - 1) // 8
    span, chunk_idx = enumerate_groups(extra_chunks)
    position = start[long_idx][span] + 8 * (chunk_idx + 1)
    hashes[long_idx] += group_sums(
        hash_chunk(position, end[long_idx][span] - position),
        counts_to_offsets(extra_chunks),
    )
    return hashes


def _classify_non_ascii(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each non-ASCII character's offset, byte length, separator flag and standalone-word flag."""
    start = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[start] >= 0xE0) + (data[start] >= 0xF0)
    codes = pa.array(
        uint64_windows(data)[start].view(np.int64) & (1 << 8 * size) - 1
    ).dictionary_encode()
    chars = [
        code.to_bytes(4, "little").decode()[0] for code in codes.dictionary.to_pylist()
    ]
    categories = [unicodedata.category(char) for char in chars]
    indices = codes.indices.to_numpy()
    is_separator = np.array(
        [category.startswith(("P", "Z", "Cc", "Cf")) for category in categories], bool
    )
    is_symbol = np.array([category.startswith("S") for category in categories], bool)
    is_unspaced = np.array(
        [unicodedata.name(char, "").startswith(_UNSPACED_SCRIPTS) for char in chars],
        bool,
    )
    return (
        start,
        size,
        is_separator[indices],
        ((is_symbol | is_unspaced) & ~is_separator)[indices],
    )


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. Text ``i`` contains words ``offsets[i]`` up to ``offsets[i + 1]``."""

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: bytes = NOT_SPACE) -> Words:
        data, text_start = to_byte_buffer(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        in_word = np.frombuffer(data.tobytes().translate(alphabet), bool)
        start, end = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, text_start, start, end, np.searchsorted(start, text_start))

    @classmethod
    def of_any_script(cls, texts: pa.Array) -> Words:
        """Tokenize valid UTF-8 into alphanumeric runs. Non-ASCII symbols and unspaced scripts are split per character."""
        data, text_start = to_byte_buffer(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        in_word = np.frombuffer(bytearray(data).translate(ALPHANUMERIC), bool)
        char_start, size, is_separator, is_standalone = _classify_non_ascii(data)
        char_idx, byte_idx = enumerate_groups(size[is_separator])
        in_word[char_start[is_separator][char_idx] + byte_idx] = False
        is_boundary = np.diff(in_word, prepend=False)
        is_boundary[char_start[is_standalone]] = is_boundary[
            char_start[is_standalone] + size[is_standalone]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        start = boundaries[in_word[boundaries]]
        end = boundaries[in_word[boundaries - 1]]
        return cls(data, text_start, start, end, np.searchsorted(start, text_start))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return hash_spans(self.data, self.start, self.end, seed)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and starting word position of every sliding window of ``width`` words within a text."""
        return enumerate_groups(np.maximum(self.counts - width + 1, 0))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, deduplicated hashes of each text's ``width``-word shingles, and the per-text offsets.

        A text with fewer than ``width`` words yields one shingle of all its words. A text with no words yields none.
        """
        hashes, counts = self.hashes(), self.counts
        sizes = np.maximum(counts - width + 1, counts > 0)
        text_idx, position = enumerate_groups(sizes)
        padded = np.zeros(len(hashes) + width * len(counts), np.uint64)
        padded[
            np.arange(len(hashes)) + np.repeat(width * np.arange(len(counts)), counts)
        ] = hashes
        shingles = mix64(
            window_hashes(padded, width)[
                self.offsets[text_idx] + width * text_idx + position
            ]
        )
        for start, end in pairwise(counts_to_offsets(sizes).tolist()):
            shingles[start:end].sort()
        keep_mask = is_run_start(text_idx, shingles)
        return shingles[keep_mask], counts_to_offsets(
            np.bincount(text_idx[keep_mask], minlength=len(counts))
        )
