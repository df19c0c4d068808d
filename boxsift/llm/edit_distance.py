"""Threshold checks on the Levenshtein distance between strings."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import pairwise, product

import numpy as np

_SHORT = 64
# Longer strings and smaller batches gain more from per-pair shortcuts than from vectorized comparison.
_LONGEST_SIDE_BY_SIDE = 4096
_FEWEST_SIDE_BY_SIDE = 16
_CHARACTERS_SIDE_BY_SIDE = 1 << 20
_FEWEST_STEPS = 24
# With at least this many pairs up to this length, filling the DP table is cheaper than word alignment.
_MANY_PAIRS, _LONGEST_CHEAP_TABLE = 1024, 640
# Word counts to skip in each string when realigning after a mismatch, smallest first.
_SKIPS = sorted(
    product(range(6), repeat=2), key=lambda skips: (max(skips), -min(skips))
)[1:]

_pack, _unpack = (
    partial(func, bitorder="little") for func in (np.packbits, np.unpackbits)
)


def within_distance(a: str, b: str, limit: int) -> bool:
    """Return whether ``distance(a, b) <= limit``. The check is exact, and roughly linear for near-duplicates."""
    a, b = _strip_common_affixes(a, b)
    if max(len(a), len(b)) <= limit:
        return True
    if abs(len(a) - len(b)) > limit:
        return False
    if max(len(a), len(b)) > _SHORT and _distance_upper_bound(a, b) <= limit:
        return True
    return _within_banded_distance(a, b, limit)


def within_distances(
    a: Sequence[str], b: Sequence[str], limits: np.ndarray, likely: bool = True
) -> np.ndarray:
    """Evaluate ``within_distance`` for many pairs, vectorizing over pairs of similar length.

    Set ``likely`` if most pairs should be within their limits, to try a cheap upper bound first. The result is the same.
    """
    a, b = np.array(a, object), np.array(b, object)
    lengths = np.array([_string_lengths(a), _string_lengths(b)])
    max_lengths = lengths.max(axis=0)
    within = max_lengths <= limits
    pending = np.flatnonzero(~within & (np.ptp(lengths, axis=0) <= limits))
    if likely:
        is_cheap = max_lengths[pending] <= _LONGEST_CHEAP_TABLE
        to_align = pending[~is_cheap] if is_cheap.sum() >= _MANY_PAIRS else pending
        within[to_align] = list(
            map(
                _within_word_alignment_bound,
                a[to_align],
                b[to_align],
                limits[to_align].tolist(),
            )
        )
        pending = pending[~within[pending]]
    pending = pending[np.argsort(-max_lengths[pending])]
    while len(pending):
        batch = pending[: _CHARACTERS_SIDE_BY_SIDE // max_lengths[pending[0]] + 1]
        batch = batch[3 * max_lengths[batch] >= 2 * max_lengths[batch[0]]]
        pending = pending[len(batch) :]
        if (
            len(batch) < _FEWEST_SIDE_BY_SIDE
            or max_lengths[batch[0]] > _LONGEST_SIDE_BY_SIDE
        ):
            within[batch] = list(
                map(within_distance, a[batch], b[batch], limits[batch].tolist())
            )
        else:
            within[batch] = (
                _banded_distances(a[batch], b[batch], limits[batch]) <= limits[batch]
            )
    return within


def distance(a: str, b: str) -> int:
    """Compute the Levenshtein distance with Myers' bit-parallel algorithm."""
    return len(b) + _column_delta(
        *_column_after(b, _char_bitmasks(a), len(a), (1 << len(a)) - 1, 0), len(a)
    )


def _char_bitmasks(string: str) -> defaultdict[str, int]:
    """Map each character to a bitmask of the positions where it occurs."""
    bitmasks = defaultdict(int)
    for index, char in enumerate(string):
        bitmasks[char] |= 1 << index
    return bitmasks


def _column_after(
    b: str, places: defaultdict[str, int], n_rows: int, rises: int, falls: int
) -> tuple[int, int]:
    row_mask = (1 << n_rows) - 1
    for char in b:
        matches = places[char]
        diag_zero = (((matches & rises) + rises) ^ rises) | matches | falls
        horizontal_pos = (falls | row_mask ^ (diag_zero | rises)) << 1 | 1
        horizontal_neg = (rises & diag_zero) << 1
        rises = (horizontal_neg | row_mask ^ (diag_zero | horizontal_pos)) & row_mask
        falls = horizontal_pos & diag_zero
    return rises, falls & row_mask


def _column_delta(rises: int, falls: int, n_rows: int) -> int:
    """Sum a DP column's first ``n_rows`` vertical deltas, given as bitmasks of +1 (``rises``) and -1 (``falls``)."""
    row_mask = (1 << n_rows) - 1
    return (rises & row_mask).bit_count() - (falls & row_mask).bit_count()


def _within_banded_distance(a: str, b: str, limit: int) -> bool:
    """Return whether ``distance(a, b) <= limit``. The lengths must differ by at most ``limit``.

    Computes only the DP rows reachable within the limit, and exits early once the final cell's diagonal exceeds it.
    """
    length_diff = len(a) - len(b)
    stride = max(limit // 4, _SHORT)
    band_above = (limit - length_diff) // 2
    band_below = (limit + length_diff) // 2
    bitmasks, top, bottom, rises, falls, top_cell = defaultdict(int), 0, 0, 0, 0, 0
    for start in range(0, len(b), stride):
        stop = min(start + stride, len(b))
        new_rows, n_dropped = (
            a[bottom : stop + band_below],
            max(start - band_above, 0) - top,
        )
        for char, bits in _char_bitmasks(new_rows).items():
            bitmasks[char] |= bits << bottom - top
        rises |= (1 << len(new_rows)) - 1 << bottom - top
        top_cell += _column_delta(rises, falls, n_dropped) + stop - start
        top = top + n_dropped
        bottom = bottom + len(new_rows)
        bitmasks = defaultdict(
            int,
            {
                c: shifted
                for c, bits in bitmasks.items()
                if (shifted := bits >> n_dropped)
            },
        )
        rises, falls = _column_after(
            b[start:stop],
            bitmasks,
            bottom - top,
            rises >> n_dropped,
            falls >> n_dropped,
        )
        if (
            top_cell + _column_delta(rises, falls, max(stop + length_diff - top, 0))
            > limit
        ):
            return False
    return True


def _within_word_alignment_bound(a: str, b: str, limit: int) -> bool:
    """Return whether a greedy word alignment costs at most ``limit``. As an upper bound, False is inconclusive."""
    words_a = a.split(" ")
    words_b = b.split(" ")
    i = 0
    j = 0
    n_a, n_b = len(words_a), len(words_b)
    while limit >= 0 and (i < n_a or j < n_b):
        while i < n_a and j < n_b and words_a[i] == words_b[j]:
            i, j = i + 1, j + 1
        for skip_a, skip_b in _SKIPS:
            if (
                i + skip_a < n_a
                and j + skip_b < n_b
                and words_a[i + skip_a] == words_b[j + skip_b]
            ):
                break
        else:
            skip_a, skip_b = n_a - i, n_b - j
        limit -= max(
            len(" ".join(words_a[i : i + skip_a])),
            len(" ".join(words_b[j : j + skip_b])),
        )
        # Inserting or deleting words costs one more edit for the separating space.
        limit -= (skip_a == 0) != (skip_b == 0)
        i, j = i + skip_a, j + skip_b
    return limit >= 0


def _strip_common_affixes(a: str, b: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which does not affect the distance."""
    for _ in range(2):
        low = 0
        high = min(len(a), len(b)) if a[:1] == b[:1] else 0
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (
                (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
            )
        a, b = a[low:][::-1], b[low:][::-1]
    return a, b


def _string_lengths(strings: Sequence[str]) -> np.ndarray:
    return np.fromiter(map(len, strings), int)


def _banded_distances(
    a: Sequence[str], b: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Return each pair's exact distance if it is within the limit, and otherwise some value above the limit.

    The lengths in a pair must differ by at most its limit. Only the band of diagonals reachable within the limit is
    computed. Diagonals are non-decreasing, so a pair is pruned as soon as its final cell's diagonal exceeds the limit.
    """
    half_width = int(limits.max()) // 2 + 1
    n_a = _string_lengths(a)
    n_b = _string_lengths(b)
    start_diag = (limits - n_a + n_b) // 2
    end_diag = start_diag + n_a - n_b
    n_steps = (n_a + n_b + start_diag) // 2 + 1
    size = int(n_steps.max()) + half_width
    stride = max(half_width, _FEWEST_STEPS)
    xs = _padded_code_points(a, start_diag, size)
    ys = _padded_code_points(b, np.full(len(b), half_width - 1), size)

    diagonals = np.abs(
        np.arange(2 * half_width, dtype=np.int32)[:, None] - start_diag.astype(np.int32)
    )
    distances = np.empty(len(a), int)
    active = np.arange(len(a))
    for step in range(0, size, stride):
        window = slice(step, step + stride + half_width)
        # Repeat pairs to pad the lane count to a multiple of 8 for bit packing.
        lanes = np.resize(np.arange(len(active)), -(-len(active) // 8) * 8)
        diagonals = _advanced(
            diagonals.take(lanes, axis=1),
            xs[active[lanes], window].T,
            ys[active[lanes], window].T,
        )
        distances[active] = diagonals[end_diag[active], np.arange(len(active))]
        remaining = np.flatnonzero(
            (distances[active] <= limits[active]) & (n_steps[active] > step + stride)
        )
        active = active[remaining]
        diagonals = diagonals.take(remaining, axis=1)
        if not len(active):
            break
    return distances


def _advanced(diagonals: np.ndarray, xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Advance ``diagonals`` over the next characters of both strings and return their last cells, one column per pair.

    Even and odd diagonals are updated alternately. Adjacent cells differ by at most one, so ``no_rises`` and ``falls``
    encode the delta from the older cell to the newer (<= 0 and < 0) with one bit per pair, and one SIMD instruction
    handles hundreds of pairs. Between the two halves of a step, the same arrays encode >= 0 and > 0 instead.
    """
    half_width = len(diagonals) // 2
    n_lanes = diagonals.shape[1]
    n_steps = len(xs) - half_width
    xs = xs.copy()
    ys = ys[::-1].copy()
    deltas = np.zeros((2 * half_width + 1, n_lanes), np.int8)
    left_rows = slice(half_width)
    right_rows = slice(1, half_width + 1)
    inner_rows = slice(half_width + 1, None)
    deltas[1:half_width], deltas[inner_rows] = (
        diagonals[1:-1:2] - diagonals[2::2],
        diagonals[1::2] - diagonals[::2],
    )
    no_rises = _pack(deltas <= 0, axis=1)
    falls = _pack(deltas < 0, axis=1)
    left, right, inner = (
        (no_rises[rows].ravel(), falls[rows].ravel())
        for rows in (left_rows, right_rows, inner_rows)
    )

    cmp_buffer = np.empty((half_width, n_lanes), bool)
    first_diag_zero = np.empty((n_steps, n_lanes // 8), np.uint8)
    for step in range(n_steps):
        falls[0], no_rises[half_width] = 0, 0xFF
        y_window = ys[n_steps - step : n_steps - step + half_width]
        diag_zero = _pack(np.equal(xs[step : step + half_width], y_window, cmp_buffer))
        diag_zero |= left[1]
        diag_zero |= inner[1]
        first_diag_zero[step], diag_one = diag_zero[: n_lanes // 8], ~diag_zero
        for no_rise, fall in left, inner:
            fall |= diag_one & no_rise
            no_rise |= diag_one

        diag_one = _pack(
            np.not_equal(xs[step + 1 : step + 1 + half_width], y_window, cmp_buffer)
        )
        diag_one &= right[0]
        diag_one &= inner[0]
        diag_zero = ~diag_one
        for no_fall, rise in right, inner:
            no_fall &= diag_zero | rise
            rise &= diag_zero

    deltas = (_unpack(~no_rises, axis=1) - _unpack(falls, axis=1)).view(np.int8)
    diagonals[0] += n_steps - _unpack(first_diag_zero, axis=1).sum(
        axis=0, dtype=np.int32
    )
    diagonals[1::2], diagonals[2::2] = deltas[inner_rows], -deltas[1:half_width]
    for previous, diagonal in pairwise(diagonals):
        diagonal += previous
    return diagonals


def _padded_code_points(
    strings: Sequence[str], offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return one row of code points per string, padded with NULs on both sides, which does not affect the distance."""
    padded = [
        "\0" * offset + string for offset, string in zip(offsets.tolist(), strings)
    ]
    code_points = np.array(padded, f"U{size}").view(np.uint32).reshape(-1, size)
    return code_points.astype(np.min_scalar_type(code_points.max()))


def _distance_upper_bound(a: str, b: str) -> int:
    """Bound the distance from above by aligning on an anchor near the middle of ``a`` and recursing on both sides."""
    if a == b:
        return 0
    if max(len(a), len(b)) <= _SHORT:
        return distance(a, b)
    for split in len(a) // 2, len(a) // 3, 2 * len(a) // 3:
        anchor, expected_pos = a[split : split + 2 * len(a).bit_length()], split * len(
            b
        ) // max(len(a), 1)
        positions = {
            b.find(anchor, expected_pos),
            b.rfind(anchor, 0, expected_pos + len(anchor)),
        } - {-1}
        if anchor and positions:
            match_pos = min(sorted(positions), key=lambda pos: abs(pos - expected_pos))
            suffixes = a[split + len(anchor) :], b[match_pos + len(anchor) :]
            return _distance_upper_bound(
                a[:split], b[:match_pos]
            ) + _distance_upper_bound(*suffixes)
    return max(len(a), len(b))
