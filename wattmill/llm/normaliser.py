"""Deterministic character and whitespace normalisation, the first stage of the SentencePiece pipeline."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattmill.llm.arrays import (
    enumerate_groups,
    select_leftmost_longest,
    counts_to_offsets,
)
from wattmill.llm.piece_model import SPACE_MARK, USER_DEFINED, PieceModel
from wattmill.llm.words import from_byte_buffer, to_byte_buffer

# Each unit of the character map's double-array trie packs a label, an end-of-rule flag and the offset to the next
# state, scaled by 256 if _IS_FAR is set. A rule's leaf unit stores the start offset of its replacement instead.
_LABEL = 0x800000FF
_ENDS_RULE = 1 << 8
_IS_FAR = 1 << 9
_WAY_SHIFT = 10
_REPLACEMENT = 0x7FFFFFFF
_UNCHANGED = -1


def longest_match_pattern(texts: Iterable[str]) -> str:
    """Build a regex that matches any of the given strings, preferring the longest."""
    return "|".join(map(re.escape, sorted(texts, key=len, reverse=True)))


class Normaliser:
    """Applies a model's character map, such as NFKC, followed by its whitespace rules."""

    def __init__(self, model: PieceModel) -> None:
        self.adds_space = model.adds_space
        self.collapses_spaces = model.collapses_spaces
        self.character_map = _CharacterMap(model) if model.character_map else None

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Normalise texts for piece matching, using plain spaces for space marks. Nulls become empty strings."""
        texts = texts.cast(pa.string()).fill_null("")
        is_empty = pc.equal(texts, "")
        if self.character_map:
            texts = self.character_map.rewrite(texts)
        if self.collapses_spaces:
            texts = pc.utf8_rtrim(
                pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " "),
                " " + SPACE_MARK,
            )
            is_empty = pc.equal(texts, "")
        if SPACE_MARK.encode() in to_byte_buffer(texts)[0].tobytes():
            texts = pc.replace_substring(texts, SPACE_MARK, " ")
        return pc.binary_join_element_wise(
            pc.if_else(is_empty, "", " " * self.adds_space), texts, ""
        )


class _CharacterMap:
    """Byte-string replacement rules, stored as a double-array trie and a buffer of null-terminated replacements.

    Rules are applied by leftmost-longest match. User-defined pieces take precedence and are left unchanged.
    """

    def __init__(self, model: PieceModel) -> None:
        trie_size = int.from_bytes(model.character_map[:4], "little")
        self.units = np.frombuffer(model.character_map[4 : 4 + trie_size], "<u4")
        self.ways = (self.units >> _WAY_SHIFT) * np.where(
            self.units & _IS_FAR, 256, 1
        ).astype(np.uint32)
        self.replacements = np.frombuffer(
            model.character_map[4 + trie_size :], np.uint8
        )
        if model.collapses_spaces and b"  " in self.replacements.tobytes():
            raise ValueError(
                "a character map that writes several spaces in a row is not supported"
            )
        self.replacement_ends = np.flatnonzero(self.replacements == 0)
        pattern = longest_match_pattern(
            text.replace(" ", SPACE_MARK) for text in model.pieces(USER_DEFINED)
        )
        self.protected = re.compile(f"(?=({pattern}))".encode()) if pattern else None

    def rewrite(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(texts)
        length, replacement = self._longest_rules(data, offsets)
        if self.protected:
            for text_start, text_end in pairwise(offsets.tolist()):
                for match in self.protected.finditer(data, text_start, text_end):
                    length[match.start()], replacement[match.start()] = (
                        match.end(1) - match.start(),
                        _UNCHANGED,
                    )
        start = np.flatnonzero(length)
        start = start[select_leftmost_longest(start, start + length[start])]
        start = start[replacement[start] != _UNCHANGED]
        length = length[start]
        replacement = replacement[start]

        # Unmatched bytes are copied. The first byte of a match emits the whole replacement; the rest emit nothing.
        source_offset = np.arange(len(data))
        output_size = np.ones(len(data), np.int64)
        match_idx, position = enumerate_groups(length)
        output_size[start[match_idx] + position] = 0
        output_size[start] = (
            self.replacement_ends[np.searchsorted(self.replacement_ends, replacement)]
            - replacement
        )
        source_offset[start] = len(data) + replacement
        byte_idx, position = enumerate_groups(output_size)
        output = np.concatenate([data, self.replacements])[
            source_offset[byte_idx] + position
        ]
        return from_byte_buffer(output, counts_to_offsets(output_size)[offsets]).cast(
            pa.string()
        )

    def _longest_rules(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length (0 if none) and replacement offset of the longest match starting at each byte."""
        length, replacement = np.zeros((2, len(data)), np.int32)
        text_end = np.repeat(offsets[1:], np.diff(offsets))
        start = np.flatnonzero(data & 0xC0 != 0x80)
        depth = 0
        state = np.full(len(start), self.ways[0])
        while len(start):
            byte, depth = data[start + depth], depth + 1
            has_transition = self.units[state ^ byte] & _LABEL == byte
            start = start[has_transition]
            unit = (state ^ byte)[has_transition]
            state = unit ^ self.ways[unit]
            is_match = self.units[unit] & _ENDS_RULE != 0
            length[start[is_match]], replacement[start[is_match]] = (
                depth,
                self.units[state[is_match]] & _REPLACEMENT,
            )
            in_bounds = start + depth < text_end[start]
            start, state = start[in_bounds], state[in_bounds]
        return length, replacement
