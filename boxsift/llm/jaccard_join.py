"""Exact Jaccard self-join on word shingles using PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Similar sets have similar sizes, so they fall in the same or adjacent size bands and differ in at most ``k`` shingles.
For each band, the shingle domain is hash-partitioned into more than ``k / 2`` partitions, so at least one partition
contains at most one difference. Each partition is split into three parts, and every pair of parts yields a signature:
a hash of the set's shingles in those parts. One pair excludes the difference, so both sets share that signature.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2

from boxsift.llm.batches import (
    GOLDEN_RATIO_64,
    SPACE,
    Ragged,
    to_ragged_buffer,
    find_runs,
    hash_spans,
    lower_ascii,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    make_text_udf,
)
from boxsift.llm.columns import text_or_empty
from boxsift.llm.components import map_to_components
from boxsift.llm.linking import all_links, connect
from boxsift.llm.shared_keys import star_member_ids, build_star_edges
from boxsift.operators.skew import broadcast_if_small, join_summary
from boxsift.sources.scratch import materialize, stored_alone

PARTS = 3

# Signatures covering at least this many shingles are selective enough, so they all rank equally.
_FULL_SIGNATURE_MASK = 7


@dataclass(frozen=True)
class ShingleJaccard:
    """Similarity measure that matches texts whose ``width``-word shingles have a Jaccard index of at least ``percent``.

    Texts are tokenized on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``width`` words
    yields a single shingle. Shingles are compared by their 64-bit hashes.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and the threshold is from 1 to 100 percent."
            )

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return the sorted, distinct shingle hashes of each text."""
        data, offsets = to_ragged_buffer(texts)
        starts, lengths = find_runs(
            (data != SPACE) & ((data < 0x09) | (data > 0x0D)), offsets
        )
        word_hashes = hash_spans(lower_ascii(data), starts.values, lengths)
        padding = self.width - 1
        word_hashes = np.insert(word_hashes, np.repeat(starts.offsets[1:], padding), 0)
        rolling_hashes = np.zeros(len(word_hashes), np.uint64)
        for shift in range(self.width):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes[: len(word_hashes) - shift] += word_hashes[shift:]
        counts = np.maximum(starts.lengths - padding, starts.lengths > 0)
        hashes = mix64(
            rolling_hashes[
                concat_ranges(
                    starts.offsets[:-1] + padding * np.arange(len(texts)), counts
                )
            ]
        )
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = run_start_mask(hashes)
        is_first[offsets[:-1][counts > 0]] = True
        return Ragged(
            hashes[is_first], lengths_to_offsets(Ragged(is_first, offsets).sums())
        )

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and signatures for each text's size band, and for the next band if it can match there."""
        sets = self.shingles(texts)
        bounds = [0]
        while len(bounds) < 2 or bounds[-2] < sets.lengths.max(initial=0):
            bounds.append((bounds[-1] + 1) * 100 // self.percent)
        bounds, sizes = np.array(bounds), sets.lengths
        band = np.searchsorted(bounds, sizes)
        rows = np.flatnonzero(sizes)
        next_band_rows = np.flatnonzero(sizes * 100 // self.percent > bounds[band])
        signatures = self._signatures(sets, rows, bounds[band[rows]]), self._signatures(
            sets, next_band_rows, bounds[band[next_band_rows] + 1]
        )
        return tuple(map(np.concatenate, zip(*signatures)))

    def comparer(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        sets = self.shingles(texts)

        def compare(row: int, candidate_rows: np.ndarray) -> np.ndarray:
            query = sets.row(row)
            candidates = sets.take(candidate_rows)
            found = (
                query[
                    np.minimum(
                        np.searchsorted(query, candidates.values), len(query) - 1
                    )
                ]
                == candidates.values
            )
            n_common = Ragged(found, candidates.offsets).sums()
            return 100 * n_common >= self.percent * (
                len(query) + candidates.lengths - n_common
            )

        return compare

    def _signatures(
        self, sets: Ragged, rows: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the signatures of ``rows`` for the size bands with upper bounds ``bounds``.

        Signatures covering few or no shingles collide across unrelated sets. Each set prunes its lowest-coverage
        signatures as long as changing all the remaining ones still takes more than ``k`` differences: one for a
        partition that retains a signature, two if it retains all of them. This guarantees that two similar sets both
        keep their highest-coverage common signature.
        """
        sets = sets.take(rows)
        diff_ratio = Fraction(100 - self.percent, 100 + self.percent)
        k = (
            (sets.lengths + np.minimum(bounds, sets.lengths * 100 // self.percent))
            * diff_ratio.numerator
            // diff_ratio.denominator
        )
        band_k = 2 * bounds * diff_ratio.numerator // diff_ratio.denominator
        n_partitions = band_k // 2 + 1 + (band_k + 23) // 24
        part_offsets = PARTS * lengths_to_offsets(n_partitions)

        part_idx = (sets.values >> np.uint64(32)).view(np.int64) * np.repeat(
            PARTS * n_partitions, sets.lengths
        ) >> 32
        counts = np.bincount(
            part_idx + np.repeat(part_offsets[:-1], sets.lengths),
            minlength=part_offsets[-1],
        )
        sums = np.diff(
            np.append(np.uint64(0), np.cumsum(sets.values))[lengths_to_offsets(counts)]
        )
        counts = counts.reshape(-1, PARTS).T.copy()
        sums = sums.reshape(-1, PARTS).T.copy()
        coverage = counts.sum(axis=0) - counts
        subset_sums = sums.sum(axis=0) - sums

        set_idx = np.repeat(np.arange(len(rows)), n_partitions)
        n_levels = _FULL_SIGNATURE_MASK + 1
        levels = np.minimum(
            [coverage.min(axis=0), coverage.max(axis=0)], _FULL_SIGNATURE_MASK
        )
        histogram = np.bincount(
            (set_idx * n_levels + levels).ravel(), minlength=len(rows) * n_levels
        ).reshape(-1, n_levels)
        min_coverage = (histogram[:, ::-1].cumsum(axis=1) > k[:, None]).sum(axis=1) - 1

        partition, excluded_part = np.nonzero((coverage >= min_coverage[set_idx]).T)
        subset_ids = (
            np.repeat(bounds << 32, n_partitions)
            + PARTS * concat_ranges(0, n_partitions)
        )[partition] + excluded_part
        return rows[set_idx[partition]], mix64(
            subset_sums[excluded_part, partition]
            + subset_ids.view(np.uint64) * GOLDEN_RATIO_64
        )


def near_duplicate_groups(
    docs: DataFrame, measure: ShingleJaccard = ShingleJaccard()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the document's connected component. A text that is null or has no words
    matches nothing. Rows with the same id are treated as one document. Rows with a null id are excluded from matching
    and get a null component. Other columns are ignored, and empty input returns no rows.
    """
    counts_df = docs.select(
        "doc_id",
        _shingle_count(measure).alias("n_shingles"),
        col("doc_id").alias("component_id"),
    )
    return map_to_components(counts_df, "component_id", _link_documents(docs, measure))


def drop_near_duplicates(
    docs: DataFrame, measure: ShingleJaccard = ShingleJaccard()
) -> DataFrame:
    """Keep the documents with the smallest id in each of the ``near_duplicate_groups``, and those with a null id."""
    duplicates_df = _link_documents(docs, measure).where(col("id") != col("component"))
    return docs.join(
        broadcast_if_small(duplicates_df),
        docs["doc_id"] == duplicates_df["id"],
        "left_anti",
    )


def find_similar_pairs(
    docs: DataFrame, measure: ShingleJaccard = ShingleJaccard()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs (``a``, ``b``) of distinct texts, and a mapping from ``doc_id`` to ``text_id``.

    A text's canonical ``text_id`` is the smallest id with that text, so exact duplicates are never expanded into
    pairs. A group of ``n`` distinct near-duplicates still yields up to ``n * n / 2`` pairs; use
    ``near_duplicate_groups`` if only the groups are needed.
    """
    hashed_df = materialize(
        docs.select("doc_id", sha2(text_or_empty(), 256).alias("sha")).dropna()
    )
    text_ids_df = materialize(
        hashed_df.groupBy("sha").agg(F.min("doc_id").alias("text_id"))
    )
    distinct_df = join_summary(
        docs.select("doc_id", "text"),
        text_ids_df.select(col("text_id").alias("doc_id")),
        "doc_id",
    )
    return _link_documents(distinct_df, measure, all_links), join_summary(
        hashed_df, text_ids_df, "sha"
    ).drop("sha")


@stored_alone
def _link_documents(
    docs: DataFrame, measure: ShingleJaccard, link: Callable[..., DataFrame] = connect
) -> DataFrame:
    def compute_signatures(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        rows, keys = measure.keys(batch["text"])
        return batch["id"].to_numpy()[rows], keys

    def explode_shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sets = measure.shingles(batch["text"])
        return np.repeat(batch["label"].to_numpy(), sets.lengths), sets.values

    def prune_candidates(candidates_df: DataFrame) -> DataFrame:
        """Drop texts that share signatures, e.g. by quoting a common passage, but share too few shingles to match."""
        edges_df = build_star_edges(
            candidates_df.select("label", "text"), explode_shingles, count_hubs=True
        )
        max_overlap_df = edges_df.groupBy(col("id").alias("label")).agg(
            F.sum("weight").alias("n_shared")
        )
        can_match = 100 * col("n_shared") >= measure.percent * _shingle_count(measure)
        return (
            join_summary(candidates_df, max_overlap_df, "label")
            .where(can_match)
            .drop("n_shared")
        )

    texts_df = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint").alias("id"), "text"
    )
    edges_df = materialize(build_star_edges(texts_df, compute_signatures))
    return link(
        edges_df,
        join_summary(texts_df, star_member_ids(edges_df), "id", "left_semi"),
        measure,
        prune_candidates,
    )


def _shingle_count(measure: ShingleJaccard) -> Column:
    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(measure.shingles(texts).lengths)

    return make_text_udf(lambda: count_shingles, "bigint")("text")
