"""Blocking keys for finding lines with an edit similarity of at least ``percent``, tuned to that threshold.

The longer line of a pair determines the key family, so each line also gets the keys for its longest possible match.
Very short lines are blocked on common subsequences, with guaranteed recall. Other lines are blocked on LSH bands of
character n-gram MinHashes, with high recall. Longer lines share more short n-grams by chance, so they use longer ones.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np

from boxsift.llm.batches import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    run_start_mask,
    mix64,
)

# Probability that a pair exactly at the threshold shares a band, assuming its edits come in word-length runs.
RECALL_AT_THRESHOLD = 0.95

_WORD_CHARACTERS = 6
_MAX_ENUMERATED_LENGTH = 14
# Each tier is (min length of the longer line, max length, n-gram length, MinHashes per band).
_LENGTH_TIERS = (
    (_MAX_ENUMERATED_LENGTH + 1, 47, 4, 6),
    (48, 191, 5, 5),
    (192, 1023, 8, 4),
    (1024, 65_535, 12, 4),
    (65_536, math.inf, 20, 4),
)
# Each n-gram hash is permuted hundreds of times, so batches are sized to fit in the CPU cache.
_NGRAMS_PER_BATCH = 110_000
_MINHASH_BATCH_SIZE = 16
_MIX_BATCH_SIZE = 16_000
# SIMD instructions are fastest on long, cache-line-aligned rows.
_HASHES_PER_CACHE_LINE = 16
_MIN_ROW_LENGTH = 2048
# Lines at least this long vectorize well on their own. Shorter ones use a columnar layout to vectorize across lines.
_LONG_LINE_THRESHOLD = 640


class KeyFamily(NamedTuple):
    """A blocking scheme that generates about ``n_keys`` keys per line of ``shortest`` to ``longest`` characters.

    ``tables`` takes such lines, a partition index and the partition count. It yields line indices and a matrix with
    one row of keys per line.
    """

    shortest: int
    longest: float
    n_keys: int
    tables: Callable[[list[str], int, int], Iterator[tuple[np.ndarray, np.ndarray]]]


class KeyPartition(NamedTuple):
    """One of the ``n_parts`` partitions of a family's keys."""

    family: KeyFamily
    part: int = 0
    n_parts: int = 1


def compute_blocking_keys(
    lines: list[str], percent: int, part: int = 0, n_parts: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of line indices and blocking keys for partition ``part`` of ``n_parts``."""
    return compute_partition_keys(
        lines,
        [KeyPartition(family, part, n_parts) for family in build_key_families(percent)],
    )


def build_key_families(percent: int) -> list[KeyFamily]:
    """Build a subsequence key family for very short lines and an LSH band family for each length tier."""
    n_subsequences = math.comb(
        _MAX_ENUMERATED_LENGTH, _min_unedited_chars(_MAX_ENUMERATED_LENGTH, percent)
    )
    families = [
        KeyFamily(
            1,
            _MAX_ENUMERATED_LENGTH,
            n_subsequences,
            partial(_subsequence_tables, percent),
        )
    ]
    for min_length, max_length, gram_length, band_width in _LENGTH_TIERS:
        n_keys = min_bands_for_recall(percent, gram_length, band_width)
        tables = partial(_band_tables, gram_length, band_width, n_keys)
        families.append(
            KeyFamily(
                _min_unedited_chars(min_length, percent), max_length, n_keys, tables
            )
        )
    return families


def compute_partition_keys(
    lines: list[str], partitions: Iterable[KeyPartition]
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of line indices and blocking keys for the given ``partitions``."""
    lengths = np.fromiter(map(len, lines), int)
    rows = [np.empty(0, np.intp)]
    keys = [np.empty(0, np.uint64)]
    for family, part, n_parts in partitions:
        if len(
            family_rows := np.flatnonzero(
                (lengths >= family.shortest) & (lengths <= family.longest)
            )
        ):
            for batch_rows, table in family.tables(
                [lines[row] for row in family_rows.tolist()], part, n_parts
            ):
                rows.append(np.repeat(family_rows[batch_rows], table.shape[1]))
                keys.append(table.ravel())
    return np.concatenate(rows), np.concatenate(keys)


def min_bands_for_recall(percent: int, gram_length: int, band_width: int) -> int:
    """Return the minimum number of LSH bands needed to reach ``RECALL_AT_THRESHOLD``."""
    p_unedited = (percent / 100) ** (1 + (gram_length - 1) / _WORD_CHARACTERS)
    p_band_match = (p_unedited / (2 - p_unedited)) ** band_width
    return (
        math.ceil(math.log1p(-RECALL_AT_THRESHOLD) / math.log1p(-p_band_match))
        if p_band_match < 1
        else 1
    )


def _min_unedited_chars(length: int, percent: int) -> int:
    return length - length * (100 - percent) // 100


def _subsequence_tables(
    percent: int, lines: list[str], part: int, n_parts: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = np.fromiter(map(len, lines), int)
    for length in range(1, _MAX_ENUMERATED_LENGTH + 1):
        if len(rows := np.flatnonzero(lengths == length)):
            code_points = _code_points([lines[row] for row in rows]).reshape(-1, length)
            for size in {
                _min_unedited_chars(longer, percent)
                for longer in range(length, _MAX_ENUMERATED_LENGTH + 1)
            }:
                if size <= length and size % n_parts == part:
                    yield rows, _hash_subsequences(code_points, size)


def _band_tables(
    gram_length: int,
    band_width: int,
    n_keys: int,
    lines: list[str],
    part: int,
    n_parts: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if bands := range(part, n_keys, n_parts):
        # Ufuncs have less call overhead with 0-d arrays than with scalars.
        steps = list(np.nditer(_permutation_steps(bands, band_width)))
        for batch in _batch_by_length(np.fromiter(map(len, lines), int)):
            batch_lines = [lines[row] for row in batch.tolist()]
            minhash_fn = (
                _minhashes_concatenated
                if len(batch_lines[0]) >= _LONG_LINE_THRESHOLD
                else _minhashes_columnar
            )
            yield batch, _bands(minhash_fn(batch_lines, gram_length, steps), bands)


def _batch_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of line indices: long lines first, then the rest grouped by similar length."""
    long_rows = np.flatnonzero(lengths >= _LONG_LINE_THRESHOLD)
    yield from np.split(
        long_rows,
        np.flatnonzero(
            run_start_mask(np.cumsum(lengths[long_rows]) // _NGRAMS_PER_BATCH)
        ),
    )[1:]
    rows = np.argsort(-lengths)[len(long_rows) :]
    while len(rows):
        max_length = int(lengths[rows[0]])
        n_lines = np.count_nonzero(
            5 * lengths[rows[: _NGRAMS_PER_BATCH // (max_length + 1) + 1]]
            >= 4 * max_length
        )
        if n_lines < len(rows):
            n_lines = (
                n_lines // _HASHES_PER_CACHE_LINE * _HASHES_PER_CACHE_LINE or n_lines
            )
        yield rows[:n_lines]
        rows = rows[n_lines:]


def _code_points(lines: list[str]) -> np.ndarray:
    return np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")


def _hash_subsequences(code_points: np.ndarray, size: int) -> np.ndarray:
    """Hash every subsequence of ``size`` characters in each row."""
    hashes = GOLDEN_RATIO_64
    for positions in np.transpose(
        list(combinations(range(code_points.shape[1]), size))
    ):
        hashes = mix64(hashes + code_points[:, positions])
    return hashes


def _allocate_aligned(*shape: int) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array for 32-bit hashes."""
    buffer = np.empty(math.prod(shape) + _HASHES_PER_CACHE_LINE, np.uint32)
    return buffer[-buffer.ctypes.data // buffer.itemsize % _HASHES_PER_CACHE_LINE :][
        : math.prod(shape)
    ].reshape(shape)


def _rows_per_block(n_lines: int) -> int:
    """Return how many rows of ``n_lines`` hashes to flatten into one long row for vectorization."""
    step = (
        _HASHES_PER_CACHE_LINE // math.gcd(n_lines, _HASHES_PER_CACHE_LINE)
        if n_lines < _MIN_ROW_LENGTH // 8
        else 1
    )
    return -(-_MIN_ROW_LENGTH // (n_lines * step)) * step


def _circular_code_points(lines: list[str], sizes: Iterable[int]) -> np.ndarray:
    """Return the code points of each line, wrapped around so every character appears in the same number of n-grams.

    Each line is repeated to fill its size, which does not affect its MinHashes.
    """
    return _code_points(
        [
            (f"{line}\n" * (size // (len(line) + 1) + 1))[:size]
            for line, size in zip(lines, sizes)
        ]
    )


def _finalize_hashes(raw_hashes: np.ndarray) -> np.ndarray:
    hashes = _allocate_aligned(len(raw_hashes))
    for start in range(0, len(raw_hashes), _MIX_BATCH_SIZE):
        batch = slice(start, start + _MIX_BATCH_SIZE)
        hashes[batch] = mix64(raw_hashes[batch].astype(np.uint64))
    return hashes


def _rolling_hashes(code_points: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of each window of ``length`` rows by recursively combining half-length windows."""
    if length == 1:
        return code_points
    suffix_length = 1 if length % 2 else length // 2
    prefix_hashes = _rolling_hashes(code_points, length - suffix_length)
    hashes = prefix_hashes[:-suffix_length] * np.uint32(
        pow(int(GOLDEN_RATIO_64 >> 32), suffix_length, 1 << 32)
    )
    hashes += (code_points if length % 2 else prefix_hashes)[length - suffix_length :]
    return hashes


def _minhashes_concatenated(
    lines: list[str], length: int, steps: list[np.ndarray]
) -> np.ndarray:
    """Compute an n-gram MinHash per permutation step and line, with all lines concatenated into one flat array."""
    # The first n-gram initializes the reduction, and the rest are padded to fill whole SIMD vectors.
    n_grams = (
        -(-np.fromiter(map(len, lines), int) // _HASHES_PER_CACHE_LINE)
        * _HASHES_PER_CACHE_LINE
        + 1
    )
    sizes = n_grams + length - 1
    raw_hashes = _rolling_hashes(_circular_code_points(lines, sizes.tolist()), length)
    permuted = _finalize_hashes(
        np.delete(
            raw_hashes, lengths_to_offsets(sizes)[1:-1, None] - np.arange(1, length)
        )
    )
    starts = lengths_to_offsets(n_grams)[:-1]
    minhashes = np.empty((len(steps), len(lines)), np.uint32)
    for step, out_row in zip(steps, minhashes):
        np.minimum.reduceat(
            np.multiply(permuted, step, permuted), starts, 0, None, out_row
        )
    return minhashes


def _minhashes_columnar(
    lines: list[str], length: int, steps: list[np.ndarray]
) -> np.ndarray:
    """Compute the same result as ``_minhashes_concatenated``, using one column of n-grams per line."""
    n_lines = len(lines)
    block_rows = _rows_per_block(len(lines))
    size = (max(map(len, lines)) // block_rows + 1) * block_rows + length - 1
    raw_hashes = _rolling_hashes(
        _circular_code_points(lines, repeat(size)).reshape(-1, size).T.copy(), length
    )
    permuted = _finalize_hashes(raw_hashes.ravel()).reshape(-1, block_rows * n_lines)
    partial_mins = _allocate_aligned(_MINHASH_BATCH_SIZE, block_rows * n_lines)
    minhashes = np.empty((len(steps), n_lines), np.uint32)
    for start in range(0, len(steps), len(partial_mins)):
        out_batch = minhashes[start : start + len(partial_mins)]
        for step, out_row in zip(
            steps[start : start + len(partial_mins)], partial_mins
        ):
            np.minimum.reduce(np.multiply(permuted, step, permuted), 0, None, out_row)
        np.minimum.reduce(
            partial_mins[: len(out_batch)].reshape(len(out_batch), -1, n_lines),
            1,
            None,
            out_batch,
        )
    return minhashes


def _bands(minhashes: np.ndarray, bands: range) -> np.ndarray:
    """Hash each band's MinHashes into one key per line and band."""
    keys = np.repeat(
        np.array(bands, np.uint64)[:, None] * GOLDEN_RATIO_64,
        minhashes.shape[1],
        axis=1,
    )
    for band_row in minhashes.reshape(-1, *keys.shape):
        keys *= GOLDEN_RATIO_64
        keys += band_row
    return mix64(keys).T


def _permutation_steps(bands: range, band_width: int) -> np.ndarray:
    """Return multipliers that turn each MinHash permutation (an odd factor) into the next, for in-place updates."""
    positions = np.arange(1, band_width + 1, dtype=np.uint64)[:, None]
    factors = (
        mix64(np.array(bands, np.uint64) * band_width + positions).astype(np.uint32) | 1
    ).ravel()
    # Modular inverse: an odd number is its own inverse mod 8, and each Newton iteration doubles the correct bits.
    inverses = factors.copy()
    for _ in range(4):
        inverses *= 2 - factors * inverses
    factors[1:] *= inverses[:-1]
    return factors
