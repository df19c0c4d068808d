"""Exact and near-duplicate line removal across a corpus.

Each normalised line gets a SimHash, which is split into blocks. By the pigeonhole principle, two hashes that differ in
fewer bits than there are blocks agree on a whole block. This finds lines with nearly the same words, ignoring digit
values; ``compute_blocking_keys`` extends recall down to the similarity threshold. Lines that share a block or key are
linked if their edit similarity meets the threshold, and only the first occurrence in each connected component is kept.
"""

import math
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    rank,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from boxsift.llm.batches import (
    GOLDEN_RATIO_64,
    NEWLINE,
    SPACE,
    Ragged,
    to_ragged_buffer,
    find_runs,
    hash_spans,
    split_batches,
    lengths_to_offsets,
    concat_ranges,
    iter_with_memory_release,
    run_start_mask,
    mix64,
    iter_row_slices,
    to_python_strings,
)
from boxsift.llm.bit_counts import count_bits, sums_exceed, transpose_bit_matrices
from boxsift.llm.columns import wrap_row, unwrap_row
from boxsift.llm.components import connected_components, map_to_components
from boxsift.llm.edit_distance import within_distances
from boxsift.llm.edit_keys import (
    KeyFamily,
    KeyPartition,
    build_key_families,
    compute_partition_keys,
)
from boxsift.llm.linking import connect
from boxsift.llm.shared_keys import (
    CROWDED,
    key_fingerprint,
    star_member_ids,
    pairs_and_stars,
)
from boxsift.operators.skew import (
    broadcast_if_small,
    estimate_size_bytes,
    join_null_safe,
    join_summary,
)
from boxsift.session import default_settings, get_num_cores
from boxsift.sources.scratch import materialize, stored_alone

_DOC_KEY = ("doc_id", "text_hash")
_PLACE = (*_DOC_KEY, "line_no")
# A normalised line is identified by the two halves of its 128-bit hash.
_LINE_KEY = ("hash", "check")

# A line's keys are larger than its text, so they are matched in passes, and Spark cleans up shuffle files in between.
# Pass capacity is one key per few bytes of materialized lines, raised if that would result in many or tiny passes.
_STORED_BYTES_PER_KEY = 5
_LEAST_SHARE_OF_KEYS = 1 / 3
_LEAST_KEYS_PER_PASS = 1 << 22
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_LEAST_BYTES_PER_TASK = 32 << 20
_CACHED_BYTES = 1 << 18
_COMPARED_AT_ONCE = 1 << 23
_SHORT_WORD_BYTES = 3
_RARE_REPEATS = 3
# Minimum UTF-8 lead byte for scripts that are written without spaces.
_UNSPACED_LEAD = 0xE3
_STRETCH = 15
_STRETCHES_AT_ONCE = 1024
_FEATURE_BITS = np.uint64(36)


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity measure that matches normalised lines if ``1 - edit distance / max length`` is at least ``percent``.

    The SimHash has ``n_blocks`` blocks of ``block_bytes`` each. Wider blocks give fewer false-positive candidates but
    need more blocks for the same recall. Four bytes suit up to a billion distinct lines; add one per factor of 256.
    """

    percent: int = 80
    n_blocks: int = 16
    block_bytes: int = 4

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self.line_keys(normalise_lines(texts)[0])

    def line_keys(
        self, lines: list[bytes], part: int = 0, n_parts: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of line indices and blocking keys for key partition ``part`` of ``n_parts``."""
        partitions = [KeyPartition(family, part, n_parts) for family in self.families()]
        return compute_partition_keys([line.decode() for line in lines], partitions)

    def families(self) -> list[KeyFamily]:
        """Return all blocking key families: the edit-distance keys and the SimHash blocks."""
        return [
            *build_key_families(self.percent),
            KeyFamily(1, math.inf, self.n_blocks, self._block_tables),
        ]

    def similar(
        self, a: Sequence[str], b: Sequence[str], likely: bool = True
    ) -> np.ndarray:
        """Check exactly whether each pair of normalised lines meets the similarity threshold."""
        max_lengths = np.fromiter(map(max, map(len, a), map(len, b)), int)
        return within_distances(a, b, max_lengths * (100 - self.percent) // 100, likely)

    def pair_comparer(
        self, texts: pa.Array
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        lines = _to_object_array(_normalise_lines_arrow(texts)[0])
        return lambda rows, candidate_rows: self.similar(
            lines[rows], lines[candidate_rows], likely=False
        )

    def comparer(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        compare = self.pair_comparer(texts)
        return lambda row, candidate_rows: compare(
            np.full(len(candidate_rows), row), candidate_rows
        )

    def blocks(self, lines: list[bytes]) -> np.ndarray:
        """Return one key per SimHash block for each line. Lines must be non-empty."""
        n_bytes = self.n_blocks * self.block_bytes
        texts = pa.array(lines, pa.large_binary())
        chunks = [
            _extract_features(texts[rows])
            for rows in iter_row_slices(texts, _CACHED_BYTES)
        ] or [_extract_features(texts)]
        values, lengths = map(
            np.concatenate, zip(*((chunk.values, chunk.lengths) for chunk in chunks))
        )
        hashes = simhash(Ragged(values, lengths_to_offsets(lengths)), -(-n_bytes // 8))[
            :, :n_bytes
        ].ravel()
        starts = np.arange(0, len(hashes), self.block_bytes)
        keys = hash_spans(
            hashes, starts, np.full(len(starts), self.block_bytes)
        ).reshape(-1, self.n_blocks)
        return keys + np.arange(self.n_blocks, dtype=np.uint64) * GOLDEN_RATIO_64

    def _block_tables(
        self, lines: list[str], part: int, n_parts: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield np.arange(len(lines)), self.blocks(list(map(str.encode, lines)))[
            :, part::n_parts
        ]


def drop_duplicate_lines(
    docs: DataFrame, measure: LineSimilarity = LineSimilarity(), min_bytes: int = 1
) -> DataFrame:
    """Remove duplicate lines, adding the original line count ``n_lines`` and the 0-based indices ``dropped_lines``.

    Lines are split on line feeds. The first occurrence by ``doc_id`` (nulls first) and then line number is kept.
    Lines shorter than ``min_bytes`` after normalisation, such as blank ones, are never removed. A null text stays null,
    and a document that loses every line is kept with an empty text. Duplicate rows are treated as one document and
    produce identical output. Empty input returns no rows. Each distinct line is materialized once while the job runs.
    """
    return _remove_lines(docs, _find_duplicate_lines(docs, measure, min_bytes))


@stored_alone
def _find_duplicate_lines(
    docs: DataFrame, measure: LineSimilarity, min_bytes: int
) -> DataFrame:
    with default_settings(docs.sparkSession, _FREE_SHUFFLES):
        lines_df = _materialize_lines(docs, min_bytes)
        groups = _cluster_similar_lines(lines_df, measure)

    clustered_df = materialize(
        join_summary(lines_df.select("id", *_PLACE), groups, "id").drop("id")
    )
    canonical_df = clustered_df.groupBy("component").agg(
        F.min(struct(*_PLACE)).alias("keeper")
    )
    near_duplicates_df = join_summary(clustered_df, canonical_df, "component").where(
        struct(*_PLACE) != col("keeper")
    )
    return (
        near_duplicates_df.select(*_PLACE)
        .union(lines_df.where(col("size").isNull()).select(*_PLACE))
        .groupBy(*_DOC_KEY)
        .agg(sort_array(collect_set("line_no")).alias("dropped_lines"))
    )


def normalise_lines(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Return all normalised lines as UTF-8 bytes, and the line count of each text.

    Normalisation keeps only lowercased letters and digits, with words separated by single spaces.
    """
    lines, counts = _normalise_lines_arrow(texts)
    return _to_object_array(lines.view(pa.binary())).tolist(), counts


def simhash(features: Ragged, n_words: int) -> np.ndarray:
    """Compute a SimHash of ``8 * n_words`` bytes per row. Each bit is a majority vote over the row's feature hashes.

    Votes are counted in fixed-size chunks regardless of row length, then summed per row.
    """
    n_chunks = -(-features.lengths // _STRETCH)
    starts = np.repeat(features.offsets[:-1], n_chunks) + _STRETCH * concat_ranges(
        0, n_chunks
    )
    ends = np.repeat(features.offsets[1:], n_chunks)
    seeds = mix64(np.arange(1, n_words + 1, dtype=np.uint64))
    counts = np.empty((_STRETCH.bit_length(), len(ends), n_words), np.uint64)
    for start in range(0, len(ends), _STRETCHES_AT_ONCE):
        batch_slice = slice(start, start + _STRETCHES_AT_ONCE)
        indices = starts[batch_slice] + np.arange(_STRETCH)[:, None]
        values, masks = features.values.take(indices, mode="clip"), -(
            indices < ends[batch_slice]
        ).astype(np.uint64)
        salts = np.repeat(seeds[:, None], indices.shape[1], axis=1)
        hashes = (mix64((salts ^ row) & mask) for row, mask in zip(values, masks))
        for bit_plane, batch_plane in zip(counts, count_bits(hashes)):
            bit_plane[batch_slice] = batch_plane.T
    majority_bits = sums_exceed(
        counts, n_chunks, features.lengths.astype(np.int64) // 2
    )
    return transpose_bit_matrices(majority_bits.byteswap()).view(np.uint8)


def _to_object_array(strings: pa.Array) -> np.ndarray:
    return strings.to_numpy(zero_copy_only=False)


def _normalise_lines_arrow(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like ``normalise_lines``, but return the lines as an Arrow string array."""
    empty, newline = pa.array([b"", b"\n"], pa.large_binary())
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()), empty, newline, null_handling="replace"
    )
    try:
        content, offsets = to_ragged_buffer(terminated.cast(pa.large_string()))
    except pa.ArrowInvalid:
        content, offsets = to_ragged_buffer(
            pa.array(to_python_strings(terminated), pa.large_string())
        )
    counts = np.diff(np.searchsorted(np.flatnonzero(content == NEWLINE), offsets))

    data = _normalise_bytes(content.tobytes())
    keep_mask = data != SPACE
    keep_mask[1:] |= data[:-1] != SPACE
    data = data[keep_mask & (data != 0)]
    lines = Ragged(data, np.append(0, np.flatnonzero(data == NEWLINE) + 1)).to_binary()
    return pc.ascii_trim_whitespace(lines.view(pa.string())), counts


def _normalise_character(character: str) -> str:
    if unicodedata.category(character)[0] in "LMN":
        return character.lower()[0]
    return character if character == "\n" else " "


_ASCII_FORMS = "".join(
    _normalise_character(chr(point)) for point in range(0x80)
).encode() + bytes(range(0x80, 0x100))


def _normalise_bytes(text: bytes) -> np.ndarray:
    """Normalise each UTF-8 character at its byte position, padding shorter replacements with spaces or zero bytes."""
    data = np.frombuffer(bytearray(text).translate(_ASCII_FORMS), np.uint8)
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data.take(non_ascii_idx).tobytes().decode().encode("utf-32-le"), "<u4"
    )
    encoded = pa.array(code_points).dictionary_encode()
    replacements = []
    for character in map(chr, encoded.dictionary.to_numpy().tolist()):
        original = character.encode()
        normalised = _normalise_character(character).encode()
        if len(normalised) > len(original):
            return _normalise_bytes(text.replace(original, normalised))
        # Pad to a fixed width for the lookup using 0xFF, which never occurs in valid UTF-8.
        replacements.append(
            normalised.ljust(
                len(original), b" " if normalised == b" " else b"\0"
            ).ljust(4, b"\xff")
        )
    replaced = np.frombuffer(b"".join(replacements), np.uint32)[
        encoded.indices.to_numpy()
    ]
    data[non_ascii_idx] = np.frombuffer(
        replaced.tobytes().translate(None, b"\xff"), np.uint8
    )
    return data


def _extract_features(lines: pa.Array) -> Ragged:
    """Return the distinct word hashes of each line, treating all digits as equal.

    If a line has an even number of features, the first is duplicated to avoid ties in the SimHash vote.

    Short words occur in most lines and would make unrelated lines collide, so each is hashed with the next word.
    Each character of a script written without spaces counts as a short word. Similarly, very long lines tend to have
    the same vocabulary, so a feature that repeats often within a line is hashed with the next three features.
    """
    data, offsets = to_ragged_buffer(lines)
    starts, lengths = find_runs(
        data != SPACE, np.append(offsets, np.flatnonzero(data >= _UNSPACED_LEAD))
    )
    word_offsets = starts.offsets[: len(offsets)]
    words = hash_spans(np.maximum(data, ord("9")), starts.values, lengths)
    next_words = np.roll(words, -1)
    next_words[word_offsets[1:] - 1] = 0
    words += next_words * GOLDEN_RATIO_64 * (lengths <= _SHORT_WORD_BYTES)

    line_tags = np.arange(len(offsets), dtype=np.uint64) << _FEATURE_BITS
    word_tags = np.repeat(line_tags[:-1], np.diff(word_offsets))
    tagged = word_tags | words >> (64 - _FEATURE_BITS)
    sorted_tagged = np.sort(tagged)
    repeats = np.append(
        sorted_tagged[_RARE_REPEATS:][
            sorted_tagged[_RARE_REPEATS:] == sorted_tagged[:-_RARE_REPEATS]
        ],
        line_tags[-1],
    )
    prefilter = np.zeros(1 << 16, bool)
    prefilter[repeats.astype(np.uint16)] = True
    repeat_idx = np.flatnonzero(prefilter.take(tagged.astype(np.uint16)))
    repeat_idx = repeat_idx[
        repeats[np.searchsorted(repeats, tagged[repeat_idx])] == tagged[repeat_idx]
    ]
    context = words[repeat_idx]
    for shift in 1, 2, 3:
        in_line = (repeat_idx + shift < len(words)) & (
            word_tags.take(repeat_idx + shift, mode="clip") == word_tags[repeat_idx]
        )
        context = (
            context * GOLDEN_RATIO_64
            + words.take(repeat_idx + shift, mode="clip") * in_line
        )
    tagged[repeat_idx] = word_tags[repeat_idx] | context >> (64 - _FEATURE_BITS)

    tagged.sort()
    tagged = tagged[run_start_mask(tagged)]
    offsets = np.searchsorted(tagged, line_tags)
    tiebreak_idx = offsets[:-1][np.diff(offsets) % 2 == 0]
    features = np.insert(tagged, tiebreak_idx, tagged[tiebreak_idx]) << (
        64 - _FEATURE_BITS
    )
    return Ragged(features, lengths_to_offsets(np.diff(offsets) | 1))


def _materialize_lines(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Materialize the position and a unique ``id`` of every line eligible for deduplication.

    The normalised ``text`` and its ``size`` in characters are null for all but the first occurrence of a line.
    """
    texts_df = docs.select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash"), "text"
    )

    def explode_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_release(batches):
            if line_batches := [
                _split_into_lines(batch[rows], min_bytes)
                for rows in iter_row_slices(batch["text"], _CACHED_BYTES)
            ]:
                yield from _nullify_duplicate_texts(line_batches)

    # Salt known duplicates by position so that a very frequent line does not skew a single task.
    schema = "doc_id bigint, text_hash bigint, line_no int, hash bigint, check bigint, text string, size int"
    is_duplicate = col("size").isNull()
    salt = -shiftrightunsigned(xxhash64(*_PLACE), 1)
    # This also sorts by size, which keeps lines with the same key families together.
    # Including part of the hash lets the first sort column resolve nearly every comparison.
    sized_hash = shiftleft(col("size").cast("bigint"), 32) + shiftrightunsigned(
        "hash", 32
    )
    line_window = Window.partitionBy("sized_hash", *_LINE_KEY).orderBy(*_PLACE)
    ranked_df = (
        texts_df.mapInArrow(explode_lines, schema)
        .withColumn("sized_hash", coalesce(sized_hash, salt))
        .withColumns(
            {"turn": row_number().over(line_window), "rank": rank().over(line_window)}
        )
        .where(is_duplicate | (col("turn") == col("rank")))
    )
    first_only_cols = [
        when(col("turn") == 1, col(name)).alias(name) for name in ("size", "text")
    ]
    lines_df = materialize(
        ranked_df.select(
            monotonically_increasing_id().alias("id"), *_PLACE, *first_only_cols
        )
    )
    # Coalesce to reduce per-task overhead, since many stages scan this table.
    return lines_df.coalesce(
        get_num_cores(docs.sparkSession)
        + estimate_size_bytes(lines_df) // _LEAST_BYTES_PER_TASK
    )


def _split_into_lines(docs: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    lines, counts = _normalise_lines_arrow(docs["text"])
    eligible_idx = np.flatnonzero(
        pc.binary_length(lines).to_numpy() >= max(min_bytes, 1)
    )
    texts = lines.take(eligible_idx)
    digests = b"".join(
        map(xxhash.xxh3_128_digest, _to_object_array(texts.view(pa.binary())))
    )
    hash_cols = np.frombuffer(digests, np.int64).reshape(-1, 2).T.copy()
    rows = np.repeat(np.arange(len(docs)), counts)[eligible_idx]
    line_numbers = concat_ranges(0, counts)[eligible_idx]
    position_cols = [
        *docs.select(_DOC_KEY).take(rows).columns,
        pa.array(line_numbers, pa.int32()),
    ]
    return pa.record_batch(
        [*position_cols, *hash_cols, texts], [*_PLACE, *_LINE_KEY, "text"]
    )


def _nullify_duplicate_texts(
    line_batches: list[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add ``size``, setting it and ``text`` to null where the same line occurs at an earlier position."""
    keys = pa.concat_batches(
        [lines.select([*_LINE_KEY, *_PLACE]) for lines in line_batches]
    )
    order = pc.sort_indices(
        keys,
        [(name, "ascending") for name in keys.column_names],
        null_placement="at_start",
    )
    keys = keys.take(order)
    columns = [column.fill_null(0).to_numpy() for column in keys.columns]
    dense_rank = np.cumsum(
        run_start_mask(
            *columns, keys["doc_id"].is_null().to_numpy(zero_copy_only=False)
        )
    )
    is_first = np.empty(len(keys), bool)
    is_first[order.to_numpy()] = dense_rank == np.maximum.accumulate(
        dense_rank * run_start_mask(*columns[: len(_LINE_KEY)])
    )
    for lines, start in zip(
        line_batches, lengths_to_offsets(list(map(len, line_batches)))
    ):
        texts = pc.if_else(
            is_first[start : start + len(lines)],
            lines["text"],
            pa.scalar(None, pa.string()),
        )
        yield lines.drop_columns("text").append_column("text", texts).append_column(
            "size", pc.utf8_length(texts)
        )


def _plan_key_passes(
    lines_df: DataFrame, families: list[KeyFamily]
) -> list[list[KeyPartition]]:
    """Bin-pack all keys of ``lines_df`` into passes. A family that fits is not split, so it is prepared only once."""
    line_counts = lines_df.agg(
        *(count_if(_in_length_range(family)) for family in families)
    ).first()
    key_counts = [count * family.n_keys for count, family in zip(line_counts, families)]
    capacity = max(
        estimate_size_bytes(lines_df) / _STORED_BYTES_PER_KEY,
        sum(key_counts) * _LEAST_SHARE_OF_KEYS,
        _LEAST_KEYS_PER_PASS,
    )
    passes: list[dict[KeyPartition, float]] = []
    for key_count, family in sorted(
        zip(key_counts, families), key=lambda pair: -pair[0]
    ):
        n_parts = max(math.ceil(key_count / capacity), 1)
        for part in range(n_parts):
            target_pass = next(
                (
                    p
                    for p in passes
                    if sum(p.values()) + key_count / n_parts <= capacity
                ),
                None,
            )
            if target_pass is None:
                passes.append(target_pass := {})
            target_pass[KeyPartition(family, part, n_parts)] = key_count / n_parts
    return list(map(list, passes))


def _in_length_range(family: KeyFamily) -> Column:
    long_enough = col("size") >= family.shortest
    return (
        long_enough & (col("size") <= family.longest)
        if math.isfinite(family.longest)
        else long_enough
    )


def _cluster_similar_lines(lines_df: DataFrame, measure: LineSimilarity) -> DataFrame:
    """Return ``id`` and ``component`` for each materialized line that is similar to another.

    Most keys are shared by only a few lines, which are compared pairwise. Only hot keys need star edges and tiling.
    """

    def find_candidates(partitions: list[KeyPartition]) -> DataFrame:
        def compute_line_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            return compute_partition_keys(
                batch["text"].to_numpy(zero_copy_only=False).tolist(), partitions
            )

        eligible_df = lines_df.where(
            reduce(
                or_, (_in_length_range(partition.family) for partition in partitions)
            )
        )
        return materialize(
            pairs_and_stars(
                eligible_df.select("id", "text"), compute_line_keys, measure.percent
            )
        )

    def keep_hot_keys(df: DataFrame) -> DataFrame:
        hot_keys_df = materialize(
            candidates_df.where(col("hub") == CROWDED)
            .select(col("id").alias("name"))
            .distinct()
        )
        return df.join(
            broadcast_if_small(hot_keys_df),
            key_fingerprint(col("key")) == col("name"),
            "left_semi",
        )

    candidates_df = reduce(
        DataFrame.union,
        map(find_candidates, _plan_key_passes(lines_df, measure.families())),
    )
    edges_df = materialize(
        candidates_df.where(col("hub") != CROWDED)
        .repartition("id")
        .groupBy("id", "hub")
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "is_first",
            row_number().over(Window.partitionBy("id").orderBy("weight", "hub")) == 1,
        )
    )
    items = materialize(
        join_summary(
            lines_df.select("id", "text"), star_member_ids(edges_df), "id", "left_semi"
        )
    )
    stars_df = materialize(edges_df.where(col("weight") > 0).drop("is_first"))
    groups = connect(
        stars_df,
        join_summary(items, star_member_ids(stars_df), "id", "left_semi"),
        measure,
        prune_keys=keep_hot_keys,
    )

    # Verify one candidate per line first. That connects most components, so other pairs within them can be skipped.
    for is_first in True, False:
        pairs_df = edges_df.where(
            (col("weight") == 0) & (col("is_first") == is_first)
        ).select("id", "hub")
        groups = connected_components(
            _find_group_links(groups, pairs_df, items, measure).union(groups)
        )
    return groups


def _find_group_links(
    groups: DataFrame, pairs_df: DataFrame, items: DataFrame, measure: LineSimilarity
) -> DataFrame:
    """Verify candidate pairs (``id``, ``hub``) and return the resulting edges (``a``, ``b``) between components.

    A line that is not in ``groups`` is its own component.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _COMPARED_AT_ONCE):
            texts = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("text", "hub_text")
            )
            yield batch.select(["a", "b"]).filter(measure.similar(*texts))

    edges_df = pairs_df.withColumns({"a": col("id"), "b": col("hub")})
    cross_component_df = map_to_components(
        map_to_components(edges_df, "a", groups), "b", groups
    ).where(col("a") != col("b"))
    hubs_df = items.select(col("id").alias("hub"), col("text").alias("hub_text"))
    text_pairs_df = (
        cross_component_df.join(items, "id")
        .join(hubs_df, "hub")
        .select("a", "b", "text", "hub_text")
    )
    return text_pairs_df.sortWithinPartitions(octet_length("text")).mapInArrow(
        verify_pairs, "a bigint, b bigint"
    )


def _remove_lines(docs: DataFrame, dropped_df: DataFrame) -> DataFrame:
    wrapped_df = wrap_row(docs, "doc_id", xxhash64("text").alias("text_hash"))
    lines = col("lines")
    dropped_idx = col("dropped_lines")
    kept_lines = transform(
        array_except(sequence(lit(0), size(lines) - 1), dropped_idx), lambda i: lines[i]
    )
    deduplicated_df = (
        join_null_safe(wrapped_df, broadcast_if_small(dropped_df), _DOC_KEY, "left")
        .withColumn("lines", split("row.text", "\n"))
        .withColumns(
            {
                "text": when(dropped_idx.isNull(), col("row.text")).otherwise(
                    concat_ws("\n", kept_lines)
                ),
                "n_lines": coalesce(array_size(lines), lit(0)),
                "dropped_lines": coalesce(dropped_idx, array().cast("array<int>")),
            }
        )
    )
    return unwrap_row(deduplicated_df, "text", "n_lines", "dropped_lines")
