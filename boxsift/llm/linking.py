"""Cluster similar texts by candidate key, without comparing every pair that shares a key.

Two texts are linked if they share a key and pass an exact comparison. A pair that is already connected cannot change
the components, so it can be skipped. Each text is first compared with the few hubs it shares the most keys with,
which connects even a huge cluster of near-duplicates in linear time. Keys that still span multiple components are
then searched exhaustively, in tiles of bounded size. The resulting components are exactly those of the full link graph.
"""

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
)

from boxsift.functions.numbers import integer_divide
from boxsift.llm.batches import (
    Ragged,
    split_batches,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from boxsift.llm.components import connected_components, map_to_components
from boxsift.operators.ordered import OrderedGroups, running_sum
from boxsift.operators.skew import join_summary
from boxsift.sources.scratch import materialize

HUBS_TRIED = 3
BLOCK_BYTES = 1 << 20

_LINKS = "a bigint, b bigint"
_PAIRS_PER_WAVE = 1 << 16


class Similarity(Protocol):
    """A similarity measure. Vectorized measures also provide ``pair_comparer``, for two arrays of row indices."""

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and their candidate keys."""

    def comparer(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that tests which of the candidate rows are similar to a given row."""


def connect(
    stars: DataFrame,
    items: DataFrame,
    similarity: Similarity,
    prune: Callable[[DataFrame], DataFrame] | None = None,
    prune_keys: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest id in the component) for every linked item.

    ``stars`` is the materialized output of ``build_star_edges``; ``items`` has the ``id`` and ``text`` of its items.
    ``prune`` receives items with their current component ``label`` and may drop those that cannot link to another.
    ``prune_keys`` receives rows with a ``key`` and may drop keys whose items the caller compares itself.
    """
    items = materialize(items)
    groups = connected_components(_verify_hub_links(stars, items, similarity))
    unresolved = _find_unresolved_items(stars, items, groups)
    if prune:
        unresolved = materialize(prune(unresolved))
    if unresolved.isEmpty():
        return groups
    links = _links_in_tiles(
        unresolved, similarity, every_link=False, prune_keys=prune_keys
    )
    return connected_components(links.union(groups))


def all_links(
    stars: DataFrame,
    items: DataFrame,
    similarity: Similarity,
    prune: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return all distinct links (``a``, ``b``), smaller id first. Unlike ``connect``, cost scales with link count."""
    empty_groups = stars.select("id", col("hub").alias("component")).limit(0)
    links = _links_in_tiles(
        materialize(prune(_find_unresolved_items(stars, items, empty_groups))),
        similarity,
        every_link=True,
    )
    return links.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _verify_hub_links(
    stars: DataFrame, items: DataFrame, similarity: Similarity
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in split_batches(batches, "text"):
            texts = pa.concat_arrays(
                [pairs["text"], pairs["hub_text"]]
            ).dictionary_encode()
            pair_indices = texts.indices.to_numpy().reshape(2, -1)
            if hasattr(similarity, "pair_comparer"):
                is_similar = similarity.pair_comparer(texts.dictionary)(*pair_indices)
            else:
                compare = similarity.comparer(texts.dictionary)
                is_similar = [
                    bool(pair[0] == pair[1] or compare(pair[0], pair[1:])[0])
                    for pair in pair_indices.T
                ]
            yield pa.record_batch({"a": pairs["id"], "b": pairs["hub"]}).filter(
                is_similar
            )

    hub_rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("weight"), "hub")
    )
    top_edges = (
        stars.withColumn("preference", hub_rank)
        .where(col("preference") <= HUBS_TRIED)
        .select("id", "hub")
    )
    hubs = items.select(col("id").alias("hub"), col("text").alias("hub_text"))
    return (
        top_edges.join(items, "id").join(hubs, "hub").mapInArrow(verify_pairs, _LINKS)
    )


def _find_unresolved_items(
    stars: DataFrame, items: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the items of components that share a key with another. ``home`` is a locality key for nearby components."""
    cross_edges = map_to_components(
        map_to_components(stars, "id", groups), "hub", groups
    ).where(col("id") != col("hub"))
    locality_keys = (
        cross_edges.select(
            explode(array("id", "hub")).alias("label"), least("id", "hub").alias("home")
        )
        .groupBy("label")
        .agg(F.min("home").alias("home"))
    )
    labelled = map_to_components(items.withColumn("label", col("id")), "label", groups)
    return materialize(join_summary(labelled, locality_keys, "label"))


def _links_in_tiles(
    items: DataFrame,
    similarity: Similarity,
    every_link: bool,
    prune_keys: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Split items into blocks and find links per tile: the items of one or two blocks whose keys span components."""

    def build_block_index(block: pa.Table) -> pa.Table:
        keys, buckets, min_labels, is_mixed = _build_buckets(
            block["text"].combine_chunks(), block["label"].to_numpy(), similarity
        )
        ids = pa.ListArray.from_arrays(
            buckets.offsets, block["id"].to_numpy()[buckets.values]
        )
        columns = {
            "block": pa.repeat(block["block"][0], len(keys)),
            "key": keys.view(np.int64),
            "ids": ids,
        }
        return pa.table({**columns, "label": pa.array(min_labels, mask=is_mixed)})

    def find_tile_links(tile: pa.Table) -> pa.Table:
        # Intra-block pairs have their own tile, so a two-block tile only compares pairs across the blocks.
        sides = (
            None
            if tile["block"][0] == tile["other_block"][0]
            else tile["in_other"].to_numpy()
        )
        link_indices = _search_tile(
            tile["text"].combine_chunks(),
            tile["label"].to_numpy(),
            similarity,
            every_link,
            sides,
        )
        return pa.table(dict(zip("ab", tile["id"].to_numpy()[link_indices])))

    # Assign blocks by cumulative byte size, so they are full regardless of the number of partitions.
    sizes = items.groupBy("home", "label", "id").agg(
        F.sum(octet_length("text")).alias("n_bytes")
    )
    cumulative_sizes = (
        OrderedGroups.of(sizes, [], ["home", "label", "id"])
        .running(end=running_sum(col("n_bytes")))
        .to_df()
    )
    blocks = join_summary(
        items,
        cumulative_sizes.select(
            "id", integer_divide(col("end"), BLOCK_BYTES).alias("block")
        ),
        "id",
    )
    # Inverted index with one row per key and block. The label is null if that row's items span multiple components.
    raw_postings = blocks.groupBy("block").applyInArrow(
        build_block_index, "block bigint, key bigint, ids array<bigint>, label bigint"
    )
    postings = materialize(prune_keys(raw_postings) if prune_keys else raw_postings)

    # The blocks of a key's largest component are paired with the key's other blocks, but never with each other.
    key_stats = (
        postings.groupBy("key", "label")
        .count()
        .groupBy("key")
        .agg(
            F.max(struct("count", "label"))["label"].alias("largest"),
            F.sum("count").alias("n_blocks"),
        )
    )
    multi_block_postings = materialize(
        join_summary(postings, key_stats.where(col("n_blocks") > 1), "key")
    )
    minority_postings = multi_block_postings.where(
        col("label").isNull() | ~col("label").eqNullSafe(col("largest"))
    )
    same_component = coalesce(col("x.label") == col("y.label"), lit(False))
    block_pair = sort_array(
        array(struct("x.block", "x.ids"), struct("y.block", "y.ids"))
    )
    inter_block = (
        minority_postings.alias("x")
        .join(multi_block_postings.alias("y"), "key")
        .where((col("x.block") != col("y.block")) & ~same_component)
        .select(
            block_pair[0]["block"],
            block_pair[1]["block"],
            block_pair[0]["ids"],
            block_pair[1]["ids"],
        )
    )
    intra_block = postings.where(col("label").isNull()).select(
        "block",
        col("block").alias("other_block"),
        "ids",
        array().cast("array<bigint>").alias("other_ids"),
    )
    tile_members = (
        intra_block.union(inter_block)
        .groupBy("block", "other_block")
        .agg(
            *(
                array_distinct(flatten(collect_set(side))).alias(side)
                for side in ("ids", "other_ids")
            )
        )
        .select(
            "block",
            "other_block",
            size("ids").alias("n_ids"),
            concat("ids", "other_ids").alias("ids"),
        )
        .select("block", "other_block", "n_ids", posexplode("ids").alias("place", "id"))
        .select(
            "block",
            "other_block",
            "id",
            (col("place") >= col("n_ids")).alias("in_other"),
        )
    )
    return (
        tile_members.join(items, "id")
        .groupBy("block", "other_block")
        .applyInArrow(find_tile_links, _LINKS)
    )


def _build_buckets(
    texts: pa.Array, labels: np.ndarray, similarity: Similarity
) -> tuple[np.ndarray, Ragged, np.ndarray, np.ndarray]:
    """Return the distinct keys and, for each, its row indices, minimum label and whether it has multiple labels."""
    rows, keys = similarity.keys(texts)
    order = np.argsort(keys)
    rows, keys = rows[order], keys[order]
    starts = np.flatnonzero(run_start_mask(keys))
    min_labels = np.minimum.reduceat(labels[rows], starts)
    max_labels = np.maximum.reduceat(labels[rows], starts)
    return (
        keys[starts],
        Ragged(rows, np.append(starts, len(rows))),
        min_labels,
        min_labels != max_labels,
    )


def _search_tile(
    texts: pa.Array,
    labels: np.ndarray,
    similarity: Similarity,
    every_link: bool,
    sides: np.ndarray | None = None,
) -> np.ndarray:
    """Return links as a (2, n) array of row indices: all links between labels, or just enough to connect them.

    If ``sides`` is given, rows on the same side are not compared.
    """
    labels = np.unique(labels, return_inverse=True)[1]
    candidates = _iter_candidates(
        texts, labels, np.arange(len(texts)) if sides is None else sides, similarity
    )
    if hasattr(similarity, "pair_comparer") and not every_link:
        links = _find_links_batched(candidates, labels, similarity.pair_comparer(texts))
    else:
        links = _find_links_by_row(
            candidates, labels, similarity.comparer(texts), every_link
        )
    return np.array(list(links), np.intp).reshape(-1, 2).T


def _iter_candidates(
    texts: pa.Array, labels: np.ndarray, sides: np.ndarray, similarity: Similarity
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row with the unvisited rows that share a key with it but differ in both side and current label."""
    _, buckets, _, is_mixed = _build_buckets(texts, labels, similarity)
    buckets = buckets.take(np.flatnonzero(is_mixed))
    row_order = np.argsort(buckets.values)
    buckets_by_row = Ragged(
        buckets.owners()[row_order],
        lengths_to_offsets(np.bincount(buckets.values, minlength=len(texts))),
    )
    is_pending = buckets_by_row.lengths > 0
    for row in np.argsort(np.bincount(labels)[labels], kind="stable"):
        is_pending[row] = False
        is_candidate = is_pending & (labels != labels[row]) & (sides != sides[row])
        if is_candidate.any():
            bucket_rows = buckets.take(buckets_by_row.row(row)).values
            yield row, np.flatnonzero(
                np.bincount(bucket_rows[is_candidate[bucket_rows]])
            )


def _find_links_by_row(
    candidates: Iterator[tuple[int, np.ndarray]],
    labels: np.ndarray,
    compare: Callable,
    every_link: bool,
) -> Iterator[tuple[int, int]]:
    for row, remaining in candidates:
        batch_size = 4
        while len(remaining):
            # Once a row links to a component, comparisons with that component's other members can be skipped.
            batch = remaining[:batch_size]
            remaining = remaining[batch_size:]
            matches = batch[compare(row, batch)]
            yield from (
                (row, other)
                for other in matches[np.unique(labels[matches], return_index=True)[1]]
            )
            if len(matches) and not every_link:
                labels[np.isin(labels, labels[matches])] = labels[row]
            remaining = remaining[labels[remaining] != labels[row]]
            batch_size = 8 * batch_size


def _find_links_batched(
    candidates: Iterator[tuple[int, np.ndarray]], labels: np.ndarray, compare: Callable
) -> Iterator[tuple[int, int]]:
    """Connect the same components as ``_find_links_by_row``, batching the next few candidates of many rows."""
    for pairs, ranks in _waves(candidates):
        rank_limit = 4
        while len(pairs):
            batch = pairs[ranks < rank_limit]
            for row, other in batch[compare(*batch.T)].tolist():
                if labels[row] != labels[other]:
                    labels[labels == labels[other]] = labels[row]
                    yield row, other
            is_pending = (ranks >= rank_limit) & np.not_equal(*labels[pairs.T])
            pairs = pairs[is_pending]
            ranks = ranks[is_pending]
            rank_limit = 8 * rank_limit


def _waves(
    candidates: Iterator[tuple[int, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of about ``_PAIRS_PER_WAVE`` pairs, with each pair's index among its row's candidates."""
    while True:
        batch, n_pairs = {}, 0
        for row, candidate_rows in candidates:
            batch[row], n_pairs = candidate_rows, n_pairs + len(candidate_rows)
            if n_pairs >= _PAIRS_PER_WAVE:
                break
        if not batch:
            return
        counts = np.fromiter(map(len, batch.values()), int)
        yield np.column_stack(
            [np.repeat(list(batch), counts), np.concatenate(list(batch.values()))]
        ), concat_ranges(0, counts)
