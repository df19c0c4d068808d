"""Find items that share a key, for workloads with hundreds of keys per item where most keys are unique."""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from boxsift.llm.batches import (
    Ragged,
    to_ragged_buffer,
    split_batches,
    lengths_to_offsets,
    concat_ranges,
    iter_with_memory_release,
    run_start_mask,
    mix64,
)
from boxsift.operators.skew import estimate_size_bytes
from boxsift.session import get_shuffle_partitions

KeyFunction = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

_PARCELS = "route int, ids binary, keys binary, stars binary"
_BUFFERED_KEYS = 1 << 20
_STORED_BYTES_PER_ROUTE = 3 << 20
_MAX_ROUTES_PER_PARTITION = 64

# A key shared by more items than this is a hot key: its items are linked as a star instead of pairwise.
MAX_PAIRED = 32
CROWDED = -1

_ENTRIES = "route int, base bigint, heads binary, middles binary, places binary, sizes binary, stars binary"
# An entry is a key whose low bits are replaced by the low bits of its item's id.
_ID_MASK = (1 << 16) - 1
# The top 16 bits of the sorted entries (the head) are run-length encoded for the shuffle.
_ENTRY = np.dtype([("places", "<u2"), ("middles", "<u4"), ("head", "<u2")])
_RUN = np.dtype([("head", "<u2"), ("length", "<u4")])
_BUFFERED_ENTRIES = 1 << 21
_SIZES_PER_DOUBLING = 16
_SIEVE_BITS = 22


def build_star_edges(
    texts: DataFrame, keys_of: KeyFunction, count_hubs: bool = False
) -> DataFrame:
    """Return (``id``, ``hub``, ``weight``) edges that link the items sharing a key as a star instead of pairwise.

    ``keys_of`` returns item ids and uniformly distributed 64-bit keys for a batch of ``texts``. A key's hub is its
    smallest item id, and ``weight`` is the number of keys behind an edge. With ``count_hubs``, hubs get a self-edge.

    Keys are shuffled in packed arrays, at about nine bytes each. A key that repeats within a task's buffer is combined
    map-side into a star and only its hub is forwarded, so the reducer for a hot key receives one entry per buffer.
    Near duplicates match once per shared key, each time in a different task, so those edges are also shuffled packed
    and summed before they become rows. ``texts`` should be materialised or sorted, so that a retried task fills the
    same buffers.
    """
    n_partitions = _estimate_n_partitions(texts)

    def flush(buffered: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, keys = map(np.concatenate, zip(*buffered))
        buffered.clear()
        return _pack_payloads(*_make_stars(ids, keys, count_hubs), n_partitions)

    def emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in split_batches(batches, "text"):
            buffered.append(keys_of(batch))
            if sum(len(keys) for _, keys in buffered) >= _BUFFERED_KEYS:
                yield flush(buffered)
        if buffered:
            yield flush(buffered)

    def match_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys, map_side_edges = _unpack_payloads(batches)
        yield _pack_payloads(
            ids[:0],
            keys[:0],
            np.concatenate([map_side_edges, _make_stars(ids, keys, count_hubs)[2]]),
            n_partitions,
        )

    packed_edges_df = (
        texts.mapInArrow(emit_keys, _PARCELS)
        .repartitionById(n_partitions, "route")
        .mapInArrow(match_keys, _PARCELS)
    )
    return packed_edges_df.repartitionById(n_partitions, "route").mapInArrow(
        _sum_weights_in_batches, "id bigint, hub bigint, weight bigint"
    )


def pairs_and_stars(items: DataFrame, keys_of: KeyFunction, percent: int) -> DataFrame:
    """Like ``build_star_edges``, but items sharing a key that is not hot are returned as pairs with ``weight`` 0.

    ``items`` is a materialised table with ``text`` and a mostly increasing ``id``. ``keys_of`` returns row indices and
    keys. A pair is pruned if the shorter text is less than ``percent`` percent of the longer one's length. Hot keys
    are reported in extra rows, with ``CROWDED`` as the ``hub`` and the ``key_fingerprint`` as the ``id``.

    Each key is packed with its item id into eight bytes, so a plain sort finds duplicates. If a key is hot within one
    buffer, only enough entries to detect that are forwarded; the rest are combined map-side into a star.
    """
    n_partitions = -(-_estimate_n_partitions(items) // 2)
    max_size_diff = math.floor(_SIZES_PER_DOUBLING * math.log2(100 / percent)) + 1

    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        base = 0
        sizes = np.zeros(_ID_MASK + 1, np.uint8)
        for batch in split_batches(batches, "text"):
            bases = batch["id"].to_numpy() & ~_ID_MASK
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(bases)), len(batch)]
            ):
                if buffered and (
                    bases[start] != base or sum(map(len, buffered)) >= _BUFFERED_ENTRIES
                ):
                    yield _pack_sized_entries(
                        np.concatenate(buffered), base, sizes, n_partitions
                    )
                    buffered.clear()
                run, base = batch[start:stop], bases[start]
                local_ids, (rows, keys) = run["id"].to_numpy() - base, keys_of(run)
                sizes[local_ids] = np.minimum(
                    _SIZES_PER_DOUBLING * np.log2(pc.utf8_length(run["text"])), 255
                )
                buffered.append(keys.view(np.int64) & ~_ID_MASK | local_ids[rows])
        if buffered:
            yield _pack_sized_entries(
                np.concatenate(buffered), base, sizes, n_partitions
            )

    def match_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            edges = _generate_pairs(
                *_find_duplicate_key_entries(batches), max_size_diff
            )
            map_side_edges = [
                to_ragged_buffer(batch["stars"], np.int64).values.reshape(-1, 3)
                for batch in batches
            ]
            yield _pack_payloads(
                np.empty(0, np.int64),
                np.empty(0, np.uint64),
                np.concatenate([edges, *map_side_edges]),
                n_agg_partitions,
            )

    n_agg_partitions = -(-n_partitions // 4)
    packed_edges_df = (
        items.mapInArrow(emit_entries, _ENTRIES)
        .repartitionById(n_partitions, "route")
        .mapInArrow(match_entries, _PARCELS)
    )
    return packed_edges_df.repartitionById(n_agg_partitions, "route").mapInArrow(
        _sum_weights_in_batches, "id bigint, hub bigint, weight bigint"
    )


def key_fingerprint(key: Column) -> Column:
    """Return the high bits of a key, which ``pairs_and_stars`` uses to identify it."""
    return key.bitwiseAND(~_ID_MASK)


def star_member_ids(stars: DataFrame) -> DataFrame:
    """Return the distinct ids at either end of the edges from ``build_star_edges``."""
    return stars.select(explode(array("id", "hub")).alias("id")).distinct()


def _estimate_n_partitions(texts: DataFrame) -> int:
    max_partitions = _MAX_ROUTES_PER_PARTITION * get_shuffle_partitions(
        texts.sparkSession
    )
    return min(
        estimate_size_bytes(texts) // _STORED_BYTES_PER_ROUTE + 2, max_partitions
    )


def _sum_weights_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(
        list(_sum_edge_weights(*_unpack_payloads(batches)[2].T).T.copy()),
        ["id", "hub", "weight"],
    )


def _pack_sized_entries(
    entries: np.ndarray, base: int, sizes: np.ndarray, n_partitions: int
) -> pa.RecordBatch:
    """Pack one row per non-empty target partition. Entries are range-partitioned by key; star edges are split evenly."""
    entries = entries.view(np.uint64)
    entries.sort()
    overflow_rows = (
        np.flatnonzero(
            entries[MAX_PAIRED + 1 :] ^ entries[: -MAX_PAIRED - 1] <= _ID_MASK
        )
        + MAX_PAIRED
        + 1
    )
    hub_rows = np.searchsorted(entries, entries[overflow_rows] & ~np.uint64(_ID_MASK))
    spokes, hubs = (
        base + (entries[rows] & _ID_MASK).view(np.int64)
        for rows in (overflow_rows, hub_rows)
    )
    stars = _sum_edge_weights(spokes, hubs, np.ones(len(overflow_rows), np.int64))

    entries = np.delete(entries, overflow_rows) if len(overflow_rows) else entries
    lower_bounds = (
        np.arange(n_partitions, dtype=np.uint64) << np.uint64(32)
    ) // np.uint64(n_partitions) << np.uint64(32)
    offsets = np.append(np.searchsorted(entries, lower_bounds), len(entries))
    local_ids, middle_bits, high_bits = (
        entries.view(_ENTRY)[name].copy() for name in _ENTRY.names
    )
    is_run_boundary = np.append(run_start_mask(high_bits), True)
    is_run_boundary[offsets] = True
    run_bounds = np.flatnonzero(is_run_boundary)
    runs = np.empty(len(run_bounds) - 1, _RUN)
    runs["head"], runs["length"] = high_bits[run_bounds[:-1]], np.diff(run_bounds)
    star_offsets = np.arange(n_partitions + 1) * len(stars) // n_partitions
    payloads = pa.record_batch(
        {
            "route": np.arange(n_partitions, dtype=np.int32),
            "base": np.full(n_partitions, base),
            "heads": Ragged(
                runs.view(np.uint8),
                _RUN.itemsize * np.searchsorted(run_bounds, offsets),
            ).to_binary(),
            "middles": Ragged(middle_bits, offsets).to_binary(),
            "places": Ragged(local_ids, offsets).to_binary(),
            "sizes": Ragged(sizes[local_ids], offsets).to_binary(),
            "stars": Ragged(stars.ravel(), 3 * star_offsets).to_binary(),
        }
    )
    is_non_empty = np.diff(offsets + star_offsets) > 0
    return payloads if is_non_empty.all() else payloads.filter(is_non_empty)


def _find_duplicate_key_entries(
    payloads: list[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the keys, ids and sizes of entries with a duplicate key, sorted by key. May include false positives."""
    middle_bits_by_batch = [
        to_ragged_buffer(batch["middles"], np.uint32) for batch in payloads
    ]
    sorted_bits = np.concatenate(
        [middle_bits.values for middle_bits in middle_bits_by_batch]
    )
    sorted_bits.sort()
    duplicate_bitmap = np.zeros(1 << _SIEVE_BITS, bool)
    candidates = []
    duplicate_bitmap[
        sorted_bits[1:][sorted_bits[1:] == sorted_bits[:-1]] >> 32 - _SIEVE_BITS
    ] = True
    for batch, middle_bits in zip(payloads, middle_bits_by_batch):
        rows = np.flatnonzero(duplicate_bitmap[middle_bits.values >> 32 - _SIEVE_BITS])
        runs = to_ragged_buffer(batch["heads"], _RUN).values
        entries = np.zeros(len(rows), _ENTRY)
        entries["head"], entries["middles"] = (
            np.repeat(runs["head"], runs["length"])[rows],
            middle_bits.values[rows],
        )
        bases = np.repeat(
            batch["base"].to_numpy(),
            np.diff(np.searchsorted(rows, middle_bits.offsets)),
        )
        ids = bases | to_ragged_buffer(batch["places"], np.uint16).values[rows]
        candidates.append(
            (entries.view(np.int64), ids, to_ragged_buffer(batch["sizes"]).values[rows])
        )
    keys, ids, sizes = map(np.concatenate, zip(*candidates))
    order = np.argsort(keys)
    return keys[order], ids[order], sizes[order].astype(np.int16)


def _generate_pairs(
    keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray, max_size_diff: int
) -> np.ndarray:
    """Build the ``pairs_and_stars`` rows from sorted entries. Sizes within a pair differ by at most ``max_size_diff``."""
    starts = np.flatnonzero(run_start_mask(keys))
    counts = np.diff(starts, append=len(keys))
    is_hot = counts > MAX_PAIRED
    hubs = np.repeat(np.minimum.reduceat(ids, starts)[is_hot], counts[is_hot])
    edges = [
        (ids[concat_ranges(starts[is_hot], counts[is_hot])], hubs, 1),
        (keys[starts[is_hot]], CROWDED, 1),
    ]
    rank_in_group = concat_ranges(0, counts) * np.repeat(~is_hot, counts)
    candidates = np.arange(len(keys))
    for lag in range(1, MAX_PAIRED):
        candidates = candidates[rank_in_group[candidates] >= lag]
        matches = candidates[
            np.abs(sizes[candidates] - sizes[candidates - lag]) <= max_size_diff
        ]
        endpoints = ids[matches], ids[matches - lag]
        edges.append((np.maximum(*endpoints), np.minimum(*endpoints), 0))
    rows = np.concatenate(
        [np.column_stack(np.broadcast_arrays(*columns)) for columns in edges]
    )
    return _sum_edge_weights(*rows[rows[:, 0] != rows[:, 1]].T)


def _pack_payloads(
    ids: np.ndarray, keys: np.ndarray, stars: np.ndarray, n_partitions: int
) -> pa.RecordBatch:
    """Pack one row per non-empty target partition. Entries are partitioned by key, and star edges by ``id``."""

    def partition_by_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        partition_ids = (
            (hashes >> np.uint64(32)) * np.uint64(n_partitions) >> np.uint64(32)
        ).astype(np.min_scalar_type(n_partitions))
        return np.argsort(partition_ids, kind="stable"), lengths_to_offsets(
            np.bincount(partition_ids, minlength=n_partitions)
        )

    (order, offsets), (star_order, star_offsets) = partition_by_hash(
        keys
    ), partition_by_hash(mix64(stars[:, 0].astype(np.uint64)))
    payloads = pa.record_batch(
        {
            "route": np.arange(n_partitions, dtype=np.int32),
            "ids": Ragged(ids[order], offsets).to_binary(),
            "keys": Ragged(keys[order], offsets).to_binary(),
            "stars": Ragged(stars[star_order].ravel(), 3 * star_offsets).to_binary(),
        }
    )
    return payloads.filter(np.diff(offsets + star_offsets) > 0)


def _unpack_payloads(
    payloads: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    dtypes = {"ids": np.int64, "keys": np.uint64, "stars": np.int64}
    parts = [
        [to_ragged_buffer(batch[name], dtype).values for name, dtype in dtypes.items()]
        for batch in iter_with_memory_release(payloads)
    ]
    ids, keys, stars = map(
        np.concatenate, zip((np.empty(0, dtype) for dtype in dtypes.values()), *parts)
    )
    return ids, keys, stars.reshape(-1, 3)


def _make_stars(
    ids: np.ndarray, keys: np.ndarray, count_hubs: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate keys, returning their hub ids, the distinct keys, and (id, hub, weight) edges for shared keys."""
    order = np.argsort(keys)
    is_group_start = run_start_mask(keys[order])
    is_repeated = ~(is_group_start & np.roll(is_group_start, -1))
    repeated_rows = order[is_repeated]
    starts = np.flatnonzero(is_group_start[is_repeated])
    member_ids = ids[repeated_rows]
    hubs = np.minimum.reduceat(member_ids, starts)
    member_hubs = np.repeat(hubs, np.diff(starts, append=len(member_ids)))
    is_spoke = member_ids != member_hubs
    self_edge_ids = hubs[(hubs != np.maximum.reduceat(member_ids, starts)) & count_hubs]
    spokes = np.append(member_ids[is_spoke], self_edge_ids)
    stars = _sum_edge_weights(
        spokes,
        np.append(member_hubs[is_spoke], self_edge_ids),
        np.ones(len(spokes), np.int64),
    )

    keep_mask = np.ones(len(keys), bool)
    keep_mask[repeated_rows] = False
    keep_mask[repeated_rows[starts]] = True
    ids[repeated_rows[starts]] = hubs
    return ids[keep_mask], keys[keep_mask], stars


def _sum_edge_weights(
    ids: np.ndarray, hubs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    edges = pa.table({"id": ids, "hub": hubs, "weight": weights})
    totals = edges.group_by(["id", "hub"], use_threads=False).aggregate(
        [("weight", "sum")]
    )
    return np.column_stack([totals[name] for name in ("id", "hub", "weight_sum")])
