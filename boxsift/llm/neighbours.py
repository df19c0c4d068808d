"""Approximate nearest neighbour search by inner product, using a random projection forest.

Each row is assigned to one leaf per tree. A query selects leaves across all trees with a single priority queue, is
shuffled to those leaves, and is scored exactly against their rows. The number of leaves to probe is calibrated against
brute-force search, so the target recall holds on any dataset, at a cost that depends on how clustered the data is.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    flatten,
    forall,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    xxhash64,
)

from boxsift.llm.batches import concat_ranges, run_start_mask
from boxsift.llm.columns import create_literal_df
from boxsift.llm.forest import RandomProjectionForest, fit_forest
from boxsift.llm.sampling import bounded_sample
from boxsift.sources.scratch import materialize, stored_alone

_MIN_SAMPLED_ROWS_PER_LEAF = 8
_SCORE_BATCH_SIZE = 1 << 20
_QUERY_BATCH_SIZE = 256
_HITS_SCHEMA = "query_id bigint, hits array<struct<loss: double, vec_id: bigint>>"


@dataclass(frozen=True)
class ForestSearchConfig:
    """Index and search parameters.

    The trees are fitted on at most ``sample_rows`` rows, with at least ``leaf_rows`` rows per leaf and at most one
    leaf per eight sampled rows; increase the sample size for larger tables. ``trial_queries`` queries are answered by
    brute force to calibrate the probe count for ``recall``. A task holds about ``tile_rows`` rows and as many queries.
    """

    k: int = 20
    recall: float = 0.95
    n_trees: int = 8
    leaf_rows: int = 64
    sample_rows: int = 16_384
    trial_queries: int = 200
    tile_rows: int = 16_384
    seed: int = 0


@stored_alone
def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    search: ForestSearchConfig = ForestSearchConfig(),
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for the top ``k`` rows found for each query.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. The score is the double-precision inner
    product, ties are broken by the smaller id, and a query never matches its own id. A row is dropped if its id or
    vector is null, or if the vector is zero, has a null or non-finite component or does not have the table's most
    common dimension. Duplicate ids are resolved by keeping the smallest vector. Empty input returns no rows.
    """
    spark, k = embeddings.sparkSession, search.k
    # Only the first k + 1 copies of a vector can appear in any result, and Spark applies this limit before the shuffle.
    duplicate_rank = row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    rows = materialize(
        _clean_vectors(embeddings)
        .withColumn("copy", duplicate_rank)
        .where(col("copy") <= k + 1)
        .drop("copy")
    )
    norm = sqrt(
        aggregate("embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    dim_stats = rows.groupBy(size("embedding").alias("width")).agg(
        count("*").alias("n_rows"), F.max(norm)
    )
    dim, n_rows, max_norm = dim_stats.orderBy(desc("n_rows"), "width").first() or (
        0,
        0,
        0.0,
    )
    rows = rows.where(size("embedding") == dim)
    queries = materialize(_clean_vectors(queries).where(size("embedding") == dim))
    trial_queries = bounded_sample(queries, search.trial_queries).toArrow()
    if not len(trial_queries):
        return create_literal_df(
            spark, [], "query_id: bigint, rank: int, vec_id: bigint, score: double"
        )

    sample = _to_matrix(bounded_sample(rows, search.sample_rows).toArrow()["embedding"])
    n_leaves = max(
        1, min(n_rows // search.leaf_rows, len(sample) // _MIN_SAMPLED_ROWS_PER_LEAF)
    )
    forest = fit_forest(
        sample, max_norm, search.n_trees, n_leaves.bit_length() - 1, search.seed
    )
    n_probes = _estimate_n_probes(
        forest, trial_queries, _brute_force_knn(rows, trial_queries, k), search.recall
    )
    return _merge_top_k(
        _search_leaves(rows, n_rows, queries, forest, n_probes, search), k
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_vectors = vectors.where(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_vectors.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _brute_force_knn(rows: DataFrame, trial_queries: pa.Table, k: int) -> pa.Table:
    """Return the vectors of the exact nearest neighbours, at most ``k`` per trial query."""
    broadcast_queries = rows.sparkSession.sparkContext.broadcast(trial_queries)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_pairs = [
                (np.arange(len(broadcast_queries.value)), np.arange(len(batch)))
            ]
            yield from _rerank(
                broadcast_queries.value, pa.table(batch), all_pairs, k
            ).to_batches()

    hits = rows.mapInArrow(score_batches, _HITS_SCHEMA).select(
        "query_id", inline("hits")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("loss", "vec_id"))
    ground_truth = hits.withColumn("rank", rank).where(col("rank") <= k)
    return (
        rows.join(broadcast(ground_truth), "vec_id")
        .select("query_id", "embedding")
        .toArrow()
    )


def _estimate_n_probes(
    forest: RandomProjectionForest,
    trial_queries: pa.Table,
    ground_truth: pa.Table,
    recall: float,
) -> int:
    """Return the number of leaves each trial query must probe for their combined recall to reach ``recall``."""
    if not len(ground_truth):
        return 1
    trial_queries = trial_queries.sort_by("vec_id")
    query_idx = np.searchsorted(
        trial_queries["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    neighbour_leaves = forest.leaves_of(_to_matrix(ground_truth["embedding"]))
    is_found = np.zeros(len(ground_truth), bool)
    for n_probes, leaves in enumerate(
        zip(*map(forest.visit, _to_matrix(trial_queries["embedding"]))), 1
    ):
        is_found |= (neighbour_leaves == np.array(leaves)[query_idx, None]).any(axis=1)
        if is_found.mean() >= recall:
            break
    return n_probes


def _search_leaves(
    rows: DataFrame,
    n_rows: int,
    queries: DataFrame,
    forest: RandomProjectionForest,
    n_probes: int,
    search: ForestSearchConfig,
) -> DataFrame:
    """Cogroup rows and queries by branch, a subtree of about ``tile_rows`` rows, and search the probed leaves.

    A branch with more rows or queries than that is hash-partitioned by id into tiles (row block x query block).
    """
    broadcast_forest = rows.sparkSession.sparkContext.broadcast(tuple(forest))
    branch_height = max(0, forest.depth - (n_rows // search.tile_rows).bit_length())

    @arrow_udf("array<int>")
    def assign_leaves(vectors: pa.Array) -> pa.Array:
        leaves = RandomProjectionForest(*broadcast_forest.value).leaves_of(
            _to_matrix(vectors)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(leaves) + 1) * search.n_trees, leaves.ravel()
        )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_forest = RandomProjectionForest(*broadcast_forest.value)
        for chunk in (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_QUERY_BATCH_SIZE)
        ):
            probes = [
                sorted(local_forest.probes(query, n_probes, search.k + 1))
                for query in _to_matrix(chunk["embedding"])
            ]
            leaves = np.concatenate(probes).astype(np.int32)
            query_idx = np.repeat(np.arange(len(chunk)), list(map(len, probes)))
            starts = np.flatnonzero(run_start_mask(query_idx, leaves >> branch_height))
            routed_chunk = chunk.take(query_idx[starts]).append_column(
                "branch", pa.array(leaves[starts] >> branch_height)
            )
            yield routed_chunk.append_column(
                "leaves",
                pa.ListArray.from_arrays(np.append(starts, len(leaves)), leaves),
            )

    def search_tile(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return _rerank(
            query_block,
            row_block,
            _group_by_leaf(
                query_block["leaves"].combine_chunks(), row_block["leaf"].to_numpy()
            ),
            search.k,
        )

    indexed_rows = materialize(
        rows.withColumn("leaf", assign_leaves("embedding"))
    ).withColumn("leaf", explode("leaf"))
    indexed_rows = indexed_rows.withColumn("branch", shiftright("leaf", branch_height))
    routed_queries = materialize(
        queries.mapInArrow(
            route_queries, f"{queries.schema.toDDL()}, branch int, leaves array<int>"
        )
    )

    def count_blocks(df: DataFrame, block_col: str) -> DataFrame:
        return df.groupBy("branch").agg(
            ceil(count("*") / search.tile_rows).alias(f"n_{block_col}s")
        )

    # Safe to broadcast: there is at most one row per leaf, and the sample size bounds the number of leaves.
    block_counts = broadcast(
        materialize(
            count_blocks(indexed_rows, "row_block").join(
                count_blocks(routed_queries, "query_block"), "branch"
            )
        )
    )

    def group_by_tile(df: DataFrame, hash_col: str, replica_col: str):
        return (
            df.join(block_counts, "branch")
            .withColumn(hash_col, pmod(xxhash64("vec_id"), col(f"n_{hash_col}s")))
            .withColumn(
                replica_col, explode(sequence(lit(0), col(f"n_{replica_col}s") - 1))
            )
            .select(*df.columns, hash_col, replica_col)
            .groupBy("branch", "row_block", "query_block")
        )

    cogrouped = group_by_tile(routed_queries, "query_block", "row_block").cogroup(
        group_by_tile(indexed_rows, "row_block", "query_block")
    )
    return cogrouped.applyInArrow(search_tile, _HITS_SCHEMA)


def _group_by_leaf(
    probes: pa.ListArray, row_leaves: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (query indices, row indices) for each probed leaf that contains rows."""
    leaves = probes.flatten().to_numpy()
    order = np.argsort(leaves, kind="stable")
    leaves, query_idx = leaves[order], probes.value_parent_indices().to_numpy()[order]
    bounds = pairwise([*np.flatnonzero(run_start_mask(leaves)), len(leaves)])
    leaf_groups = (
        (query_idx[start:stop], np.flatnonzero(row_leaves == leaves[start]))
        for start, stop in bounds
    )
    return [
        (leaf_queries, leaf_rows)
        for leaf_queries, leaf_rows in leaf_groups
        if len(leaf_rows)
    ]


def _rerank(
    queries: pa.Table,
    rows: pa.Table,
    candidate_groups: list[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> pa.Table:
    """Return the top ``k`` candidate rows for each query, with the negated score as ``loss``.

    Floating-point rounding in a matrix product depends on where a pair falls in it, so the products only shortlist
    candidates within rounding error of the k-th best. The shortlist is rescored one dimension at a time, which gives
    a pair the same score in every tile.
    """
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries["embedding"])
    row_matrix = _to_matrix(rows["embedding"])

    def iter_score_batches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for group_queries, group_rows in candidate_groups:
            for query_batch in np.array_split(
                group_queries,
                len(group_queries) * len(group_rows) // _SCORE_BATCH_SIZE + 1,
            ):
                scores = query_matrix[query_batch] @ row_matrix[group_rows].T
                scores[query_ids[query_batch, None] == row_ids[group_rows]] = -np.inf
                yield query_batch, group_rows, scores

    top_scores = np.full((len(query_matrix), k), np.finfo(float).min / 2)
    for query_batch, _, scores in iter_score_batches():
        top_scores[query_batch] = np.partition(
            np.hstack([top_scores[query_batch], scores]), -k, axis=1
        )[:, -k:]
    thresholds = top_scores.min(axis=1) - 1e-12 * np.abs(query_matrix).sum(
        axis=1
    ) * np.abs(row_matrix).max(initial=0)
    shortlist = [np.empty((2, 0), np.intp)]
    for query_batch, group_rows, scores in iter_score_batches():
        i, j = np.nonzero(scores >= thresholds[query_batch, None])
        shortlist.append(np.array([query_batch[i], group_rows[j]]))
    query_idx, row_idx = np.hstack(shortlist)

    loss = np.zeros(len(query_idx))
    for query_coords, row_coords in zip(query_matrix.T.copy(), row_matrix.T.copy()):
        loss -= query_coords[query_idx] * row_coords[row_idx]
    matched_queries, counts = np.unique(query_idx, return_counts=True)
    top_k_idx = np.lexsort((row_ids[row_idx], loss, query_idx))[
        concat_ranges(np.cumsum(counts) - counts, np.minimum(counts, k))
    ]
    hits = pa.StructArray.from_arrays(
        [loss[top_k_idx], row_ids[row_idx[top_k_idx]]], ["loss", "vec_id"]
    )
    offsets = np.append(0, np.cumsum(np.minimum(counts, k)))
    return pa.table(
        {
            "query_id": query_ids[matched_queries],
            "hits": pa.ListArray.from_arrays(offsets, hits),
        }
    )


def _merge_top_k(tile_hits: DataFrame, k: int) -> DataFrame:
    """Merge each query's per-tile hits into its top ``k``, deduplicating rows found through multiple trees."""

    def is_first_occurrence(hit: Column, index: Column) -> Column:
        return ~hit.eqNullSafe(get("hits", index - 1))

    merged = tile_hits.groupBy("query_id").agg(
        sort_array(flatten(collect_list("hits"))).alias("hits")
    )
    top_k = merged.select(
        "query_id",
        posexplode(F.slice(F.filter("hits", is_first_occurrence), 1, k)).alias(
            "place", "hit"
        ),
    )
    return top_k.select(
        "query_id",
        (col("place") + 1).alias("rank"),
        "hit.vec_id",
        (0.0 - col("hit.loss")).alias("score"),
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if not len(vectors):
        return np.empty((0, 0))
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
