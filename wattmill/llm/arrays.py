"""NumPy idioms for hashing, grouping and intervals, used inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPANS_TYPE = "array<struct<start: int, end: int>>"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    values = values.view(np.uint64)
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """From a hash of the ``covered`` symbols at each position, one of the ``width`` symbols there."""
    while covered < width:
        step = min(covered, width - covered)
        wider = hashes[:-step] * GOLDEN_GAMMA
        wider ^= wider >> 29
        wider += hashes[step:]
        hashes, covered = wider, covered + step
    return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several consecutive groups begins, and where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member of consecutive groups of these sizes, its group and its place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - counts_to_offsets(counts)[group]


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before. The first does."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return changed


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins, and where the last ends."""
    return np.append(np.flatnonzero(is_run_start(*keys)), len(keys[0]))


def factorize_keys(*keys: np.ndarray) -> np.ndarray:
    """Number the rows so that equal ones, and only those, get the same number."""
    order = np.argsort(keys[0])
    if (
        len(keys) > 1
        and (
            is_run_start(*(key[order] for key in keys)) != is_run_start(keys[0][order])
        ).any()
    ):
        order = np.lexsort(keys)
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(is_run_start(*(key[order] for key in keys))) - 1
    return numbers


def group_min(values: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """For each row, the smallest value among the rows with its number."""
    smallest = np.full(len(values), np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(smallest, numbers, values)
    return smallest[numbers]


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each consecutive group, which is zero for an empty one."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    filled = offsets[1:] > offsets[:-1]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def merge_spans(
    owner: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite the spans of each owner that touch or overlap. The result is sorted; ends are exclusive."""
    owners, number = np.unique(owner, return_inverse=True)
    starts = np.sort((number << 32) + start)
    ends = np.sort((number << 32) + end)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    starts = starts[opens]
    ends = ends[np.roll(opens, -1)]
    return owners[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def select_leftmost_longest(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which spans are taken by reading from the left, taking the longest that begins first, and going on at its end."""
    order = np.lexsort([-end, start])
    taken = np.zeros(1, np.int64)
    onward = np.append(np.searchsorted(start[order], end[order]), len(order))
    while taken[-1] < len(order):
        taken = np.append(taken, onward[taken])
        onward = onward[onward]
    return order[taken[taken < len(order)]]


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The values of a list column, and how many each row has. A null list is empty."""
    return pc.list_flatten(column), pc.list_value_length(column).fill_null(0).to_numpy()


def make_span_array(
    start: np.ndarray, end: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """A column of type ``SPANS``."""
    return make_list_array(
        pa.StructArray.from_arrays(
            [start.astype(np.int32), end.astype(np.int32)], ["start", "end"]
        ),
        offsets,
    )


def flatten_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, start and end of every span in a column of type ``SPANS``."""
    spans, counts = flatten(column)
    start, end = (field.to_numpy().astype(np.int64) for field in spans.flatten())
    return np.repeat(np.arange(len(counts)), counts), start, end
