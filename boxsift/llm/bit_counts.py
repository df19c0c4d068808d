"""Bit-sliced counters that count all 64 bit positions of a word in parallel.

Counts are stored as bit planes, least significant first. Each plane is a word holding one binary digit of the count
for every position.
"""

from collections.abc import Iterable

import numpy as np

from boxsift.llm.batches import lengths_to_offsets, concat_ranges


def count_bits(words: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Count how many of ``2 ** n - 1`` arrays have each bit set, as ``n`` bit planes. Overwrites the input arrays."""
    addends_by_plane: list[list[np.ndarray]] = []
    for carry in words:
        for addends in addends_by_plane:
            addends.append(carry)
            if len(addends) < 3:
                break
            carry = _full_add_in_place(addends[0], addends.pop(), addends.pop())
        else:
            addends_by_plane.append([carry])
    return [plane for (plane,) in addends_by_plane]


def sums_exceed(
    counts: np.ndarray, lengths: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """For each run of ``lengths`` rows, return a bitmask of the positions whose sum exceeds the run's limit.

    Runs must be non-empty. ``counts`` is indexed by bit plane, row and word. Adjacent rows are summed pairwise
    until each run is reduced to a single row.
    """
    exceeds = np.empty((len(lengths), counts.shape[2]), np.uint64)
    runs = np.arange(len(lengths))
    while len(runs):
        starts = lengths_to_offsets(lengths)[:-1]
        done = lengths <= 1
        exceeds[runs[done]] = _counts_exceed(
            counts.take(starts[done], axis=1), limits[runs[done]]
        )
        runs = runs[~done]
        starts = starts[~done]
        lengths = lengths[~done]

        n_pairs = (lengths + 1) // 2
        left_indices = np.repeat(starts, n_pairs) + 2 * concat_ranges(0, n_pairs)
        sums = np.zeros(
            (len(counts) + 1, len(left_indices), counts.shape[2]), np.uint64
        )
        counts.take(left_indices, axis=1, out=sums[:-1], mode="clip")
        right_counts = counts.take(left_indices + 1, axis=1, mode="clip")
        right_counts[:, lengths_to_offsets(n_pairs)[1:][lengths % 2 == 1] - 1] = 0
        for plane, addend in zip(sums, right_counts):
            _full_add_in_place(plane, addend, sums[-1])
        counts, lengths = sums, n_pairs
    return exceeds


def transpose_bit_matrices(words: np.ndarray) -> np.ndarray:
    """Transpose each word as an 8x8 bit matrix, moving bit ``i`` of byte ``j`` to bit ``j`` of byte ``i``."""
    for shift, mask in (
        (7, 0x00AA00AA00AA00AA),
        (14, 0x0000CCCC0000CCCC),
        (28, 0x00000000F0F0F0F0),
    ):
        delta = (words ^ words >> shift) & mask
        words = words ^ delta ^ delta << shift
    return words


def _full_add_in_place(
    plane: np.ndarray, addend: np.ndarray, carry: np.ndarray
) -> np.ndarray:
    """Apply a full adder in place: store the sum in ``plane``, update and return ``carry``, and clobber ``addend``."""
    addend ^= carry
    carry ^= plane
    plane ^= addend
    carry |= addend
    carry ^= plane
    return carry


def _counts_exceed(counts: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Return a bitmask of ``counts > limits``, computed as the carry-out of adding each limit's complement."""
    carry = np.zeros(counts.shape[1:], np.uint64)
    limits = np.repeat(limits[:, None], counts.shape[2], axis=1)
    for bit_index, plane in enumerate(counts):
        _full_add_in_place(
            plane, ((limits >> bit_index & 1) - 1).view(np.uint64), carry
        )
    return carry
