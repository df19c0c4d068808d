"""Vectorized text processing with numpy on executors. Memory scales with the slice size or longest text, if larger."""

import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20
SPACE = 0x20
NEWLINE = 0x0A

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Ragged(NamedTuple):
    """A ragged array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        non_empty = self.lengths > 0
        totals = np.zeros(len(non_empty), dtype)
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def to_binary(self) -> pa.Array:
        """Return the rows as an Arrow binary array without copying the values."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each ``(start, length)`` pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def to_ragged_buffer(array: pa.Array, dtype: Any = np.uint8) -> Ragged:
    """View the bytes of a string or binary array as a ragged array of ``dtype``. Nulls become empty rows."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return Ragged(values, (offsets - offsets[0]) // values.itemsize)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode ``texts`` to Python strings. Nulls become empty strings and invalid UTF-8 is replaced with U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def iter_row_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive row slices of roughly ``size`` bytes each."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    starts = np.flatnonzero(run_start_mask(ends // size)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def iter_with_memory_release[T](batches: Iterable[T]) -> Iterator[T]:
    """Yield ``batches``, releasing unused memory to the OS before each batch and after the last.

    Spark reuses Python workers, so their allocators would otherwise retain the peak memory of any earlier operator.
    """
    gc.collect()
    for batch in chain(batches, [None]):
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        if batch is not None:
            yield batch


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in iter_with_memory_release(batches)
        for rows in iter_row_slices(batch[column], size)
    )


def make_text_udf(
    make_processor: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    size: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that calls ``make_processor`` once per task and applies the result to each slice of texts."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_slice = make_processor()
        for texts in iter_with_memory_release(batches):
            yield pa.concat_arrays(
                [process_slice(texts[rows]) for rows in iter_row_slices(texts, size)]
            )

    return arrow_udf(process_batches, result_type)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(0x20)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span in ``data``, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    unaligned_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def hash_blocks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        blocks = unaligned_view[starts] & _BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(blocks + bytes_left.astype(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_hashes = hash_blocks(
        np.repeat(starts[long_spans], n_tail_blocks) + offsets,
        np.repeat(lengths[long_spans], n_tail_blocks) - offsets,
    )
    hashes[long_spans] += Ragged(tail_hashes, lengths_to_offsets(n_tail_blocks)).sums(
        np.uint64
    )
    return hashes


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the starts (grouped by row) and lengths of the runs of true values, splitting runs at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return (
        Ragged(starts, np.searchsorted(starts, offsets)),
        np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts,
    )


def split_into_words(
    texts: Ragged, is_word_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each byte flagged in ``is_word_start``. Return all words and each text's offset into them."""
    is_word_start[texts.offsets[:-1][texts.lengths > 0]] = True
    starts = np.flatnonzero(is_word_start)
    words = Ragged(texts.values, np.append(starts, len(texts.values)))
    return words.to_binary(), np.searchsorted(starts, texts.offsets)


def dictionary_encode_words(
    texts: Ragged, is_word_start: np.ndarray
) -> tuple[list[bytes], Ragged]:
    """Return the distinct words from ``split_into_words`` and each text encoded as indices into that list."""
    words, offsets = split_into_words(texts, is_word_start)
    encoded = words.dictionary_encode()
    return encoded.dictionary.to_numpy(zero_copy_only=False).tolist(), Ragged(
        encoded.indices.to_numpy(), offsets
    )


def memoize_batched(
    compute: Callable[[list], Iterable], max_entries: int = 500_000
) -> Callable[[list], list]:
    """Memoize ``compute``, which takes a list of distinct keys, so that it is only called on cache misses."""
    cache: dict = {}

    def lookup(keys: list) -> list:
        if len(cache) > max_entries:
            cache.clear()
        missing_keys = [key for key in keys if key not in cache]
        cache.update(zip(missing_keys, compute(missing_keys)))
        return list(map(cache.__getitem__, keys))

    return lookup


def fold(text: str, normalize_char: Callable[[str], str]) -> np.ndarray:
    """Apply ``normalize_char`` to each character of ``text``, collapse repeated spaces and return the code points."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    lookup_table = np.zeros(code_points.max(initial=0) + 1, "<u4")
    lookup_table[code_points] = 1
    distinct_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_points] = [
        ord(normalize_char(chr(point))) for point in distinct_points.tolist()
    ]
    normalized = lookup_table[code_points]
    keep_mask = normalized != SPACE
    keep_mask[1:] |= normalized[:-1] != SPACE
    return normalized[keep_mask]
