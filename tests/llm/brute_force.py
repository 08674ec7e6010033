"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def find_connected_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in combinations(range(num_nodes), 2):
        if labels[src] != labels[dst] and has_edge(src, dst):
            min_label, max_label = sorted([labels[src], labels[dst]])
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def build_shingle_sets(texts: Sequence[str | None], shingle_size: int) -> list[set]:
    return [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in (split_words(lower_ascii(text)) for text in texts)
    ]


def are_similar(left: set, right: set, threshold: str) -> bool:
    return len(left & right) >= Fraction(threshold) * len(left | right) > 0


def find_jaccard_groups(
    texts: Sequence[str | None], shingle_size: int, threshold: str
) -> list[tuple[int, int]]:
    """Return the shingle count and connected component ID of each text."""
    shingle_sets = build_shingle_sets(texts, shingle_size)
    labels = find_connected_components(
        len(shingle_sets),
        lambda i, j: are_similar(shingle_sets[i], shingle_sets[j], threshold),
    )
    return list(zip(map(len, shingle_sets), labels))


def count_jaccard_neighbors(
    texts: Sequence[str | None], shingle_size: int, threshold: str
) -> list[int]:
    """For each text, count the other texts that meet the Jaccard similarity threshold."""
    shingle_sets = build_shingle_sets(texts, shingle_size)
    return [
        sum(
            are_similar(left, right, threshold)
            for right in shingle_sets
            if right is not left
        )
        for left in shingle_sets
    ]


def remove_repeated_windows(
    sequences: Sequence[Sequence], window_size: int, keep_first: bool
) -> list[list]:
    """Remove tokens covered by a duplicate window. With ``keep_first``, the first occurrence is not a duplicate."""
    window_counts = Counter(
        seq[i : i + window_size]
        for seq in sequences
        for i in range(len(seq) - window_size + 1)
    )
    seen, deduplicated = set(), []
    for seq in sequences:
        removed_until = 0
        deduplicated.append([])
        for i, token in enumerate(seq):
            window = seq[i : i + window_size]
            if window_counts[window] > 1:
                removed_until = (
                    i + window_size
                    if window in seen or not keep_first
                    else removed_until
                )
                seen.add(window)
            if i >= removed_until:
                deduplicated[-1].append(token)
    return deduplicated


def kept_lines(
    texts: Sequence[str | None], min_chars: int, min_docs: int, select_doc: Callable
) -> list[list[str]]:
    keyed_lines = [
        [
            (line, lower_ascii(line).strip(" \t\n\v\f\r"))
            for line in (text or "").split("\n")
        ]
        for text in texts
    ]
    doc_ids_by_key = defaultdict(set)
    for doc_id, lines in enumerate(keyed_lines):
        for _, key in lines:
            doc_ids_by_key[key].add(doc_id)
    canonical_ids = {
        key: select_doc(ids)
        for key, ids in doc_ids_by_key.items()
        if len(key) >= min_chars and len(ids) >= min_docs
    }
    return [
        [line for line, key in lines if canonical_ids.get(key, doc_id) == doc_id]
        for doc_id, lines in enumerate(keyed_lines)
    ]


def min_substring_edit_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)
