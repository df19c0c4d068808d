import random
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from boxsift.llm import edit_distance, line_dedup, linking, shared_keys
from boxsift.llm.batches import GOLDEN_RATIO_64, Ragged, fold, mix64
from boxsift.llm.edit_distance import distance, within_distance, within_distances
from boxsift.llm.edit_keys import compute_blocking_keys, min_bands_for_recall
from boxsift.llm.line_dedup import (
    LineSimilarity,
    drop_duplicate_lines,
    normalise_lines,
    simhash,
)
from boxsift.llm.shared_keys import CROWDED, MAX_PAIRED, pairs_and_stars
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    are_conflicting_columns_preserved,
    find_connected_components,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, create_df


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def are_similar(a, b):
    max_distance = max(len(a), len(b)) // 5
    return abs(len(a) - len(b)) <= max_distance and distance(a, b) <= max_distance


def keys_by_line(lines):
    key_sets = {line: set() for line in lines}
    for row, key in zip(*LineSimilarity().keys(pa.array(lines))):
        key_sets[lines[row]].add(key)
    return key_sets


def test_edit_distance_matches_reference_levenshtein():
    rng = random.Random(0)
    for _ in range(200):
        a = generate_text(rng, rng.randint(0, 25))
        b = rng.choice(
            [
                apply_random_edits(rng, a, rng.randint(0, 5)),
                generate_text(rng, rng.randint(0, 25)),
                a[9:] + a[:9],
            ]
        )
        expected = levenshtein(a, b)
        assert (
            distance(a, b) == expected
            and within_distance(a, b, expected)
            and not within_distance(a, b, expected - 1)
        )


def test_vectorised_distance_check_matches_scalar_distance():
    rng = random.Random(0)
    # Synthetic strings with deliberately corrupted copies.
    a = [generate_text(rng, rng.choice([0, 3, 20, 60, 400])) for _ in range(300)]
    b = [
        rng.choice(
            [
                apply_random_edits(rng, x, rng.randint(0, 9)),
                x[9:] + x[:9],
                x[7:],
                "zz" + x,
                x[::-1],
            ]
        )
        for x in a
    ]
    for strings in a, b:
        strings += [
            "".join(rng.choices("a😀", k=rng.randint(0, 20))) for _ in range(1000)
        ]
    expected = np.array(list(map(distance, a, b)))
    assert (
        within_distances(a, b, expected).all()
        and not within_distances(a, b, expected - 1).any()
    )
    for max_distance in 0, 6, 7, 14, 90:
        assert (
            within_distances(a, b, np.full(len(a), max_distance)).tolist()
            == (expected <= max_distance).tolist()
        )


def test_word_level_and_common_affix_fast_paths_match_reference():
    rng = random.Random(0)
    a, b = (
        ["".join(rng.choices("ab  ", k=rng.randint(0, 14))) for _ in range(5000)]
        for _ in range(2)
    )
    expected = np.array(list(map(levenshtein, a, b)))
    assert (
        within_distances(a, b, expected).all()
        and not within_distances(a, b, expected - 1).any()
    )


def test_copies_with_few_word_edits_skip_distance_matrix(monkeypatch):
    rng = random.Random(0)
    # Synthetic lines with deliberately corrupted copies.
    lines = [generate_text(rng, 80) for _ in range(50)]
    banded_distances_spy = Mock(wraps=edit_distance._banded_distances)
    monkeypatch.setattr(edit_distance, "_banded_distances", banded_distances_spy)
    assert (
        LineSimilarity()
        .similar(lines, [apply_random_edits(rng, line, 3) for line in lines])
        .all()
        and not banded_distances_spy.called
    )


def test_distance_computation_exits_early_for_unrelated_lines(monkeypatch):
    rng = random.Random(0)
    a, b = ([generate_text(rng, 150)[:600] for _ in range(40)] for _ in range(2))
    advance_spy = Mock(wraps=edit_distance._advanced)
    monkeypatch.setattr(edit_distance, "_advanced", advance_spy)
    assert LineSimilarity().similar(a, a, likely=False).all()
    full_scan_calls = advance_spy.call_count
    assert (
        not LineSimilarity().similar(a, b, likely=False).any()
        and advance_spy.call_count <= 1.5 * full_scan_calls
    )


def test_banded_distance_is_exact_and_computes_only_a_band_for_long_pairs(monkeypatch):
    rng = random.Random(0)
    # Synthetic lines with deliberately corrupted copies.
    for _ in range(150):
        a = generate_text(rng, rng.randint(1, 300))
        b = rng.choice(
            [
                apply_random_edits(rng, a, rng.randint(0, 40)),
                a[99:] + a[:99],
                a[300:],
                a[:-300],
                a[::-1],
            ]
        )
        expected = distance(a, b)
        for pair in (a, b), (b, a):
            assert edit_distance._within_banded_distance(
                *pair, expected
            ) and not within_distance(*pair, expected - 1)
    column_spy = Mock(wraps=edit_distance._column_after)
    monkeypatch.setattr(edit_distance, "_column_after", column_spy)
    line = generate_text(rng, 5000)[:5000]
    assert not within_distance(line, line[::-1], 1000)
    assert (
        sum(len(call.args[0]) * call.args[2] for call in column_spy.call_args_list)
        < 5000**2 / 10
    )


def test_each_pair_is_compared_once_across_tiles(spark, monkeypatch):
    n_compared = spark.sparkContext.accumulator(0)

    class NeverSimilar:
        def keys(self, texts):
            return np.arange(len(texts)), np.zeros(len(texts), np.uint64)

        def comparer(self, texts):
            def compare(row, candidates):
                n_compared.add(len(candidates))
                return np.zeros(len(candidates), bool)

            return compare

    items_df = create_df(
        spark, [(row, f"line {row:5}") for row in range(20)], "id bigint, text string"
    )
    star_edges_df = create_df(
        spark,
        [(row, 0, 1) for row in range(1, 20)],
        "id bigint, hub bigint, weight bigint",
    )
    monkeypatch.setattr(linking, "BLOCK_BYTES", 50)
    assert (
        linking.all_links(
            star_edges_df, items_df, NeverSimilar(), lambda df: df
        ).collect()
        == []
    )
    assert n_compared.value == 20 * 19 // 2


def test_tile_search_batches_comparisons_and_preserves_components(monkeypatch):
    rng = random.Random(0)
    # Synthetic lines, deliberately corrupted so that many share blocking keys without being similar.
    original = generate_text(rng, 20)
    lines = list(
        dict.fromkeys(
            apply_random_edits(rng, original, rng.randint(1, 7)) for _ in range(200)
        )
    )
    key_sets = list(keys_by_line(lines).values())
    rows = range(len(lines))
    expected_edges = [
        (a, b)
        for a, b in combinations(rows, 2)
        if key_sets[a] & key_sets[b] and are_similar(lines[a], lines[b])
    ]

    def find_tile_components():
        edges = linking._search_tile(
            pa.array(lines), np.array(rows), LineSimilarity(), every_link=False
        )
        return find_connected_components(rows, edges.T.tolist())

    within_distances_spy = Mock(wraps=within_distances)
    monkeypatch.setattr(line_dedup, "within_distances", within_distances_spy)
    assert (
        find_tile_components() == find_connected_components(rows, expected_edges)
        and within_distances_spy.call_count <= 3
    )
    monkeypatch.setattr(linking, "_PAIRS_PER_WAVE", 50)
    assert find_tile_components() == find_connected_components(rows, expected_edges)


@pytest.mark.parametrize(
    "length, gram_length, width",
    [(20, 4, 6), (100, 5, 5), (500, 8, 4), (3000, 12, 4), (66_000, 20, 4)],
)
def test_band_keys_match_reference_minhash(length, gram_length, width):
    line = generate_text(random.Random(0), length)[:length]
    code_points, ngram_hashes = np.array([*map(ord, line + "\n")], np.uint32), np.zeros(
        length + 1, np.uint32
    )
    for offset in range(gram_length):
        ngram_hashes = ngram_hashes * np.uint32(GOLDEN_RATIO_64 >> 32) + np.roll(
            code_points, -offset
        )
    ngram_hashes = mix64(ngram_hashes.astype(np.uint64)).astype(np.uint32)
    bands = np.arange(min_bands_for_recall(80, gram_length, width), dtype=np.uint64)
    expected = bands * GOLDEN_RATIO_64
    for band_row in range(1, width + 1):
        multipliers = mix64(bands * width + band_row).astype(np.uint32) | 1
        expected = expected * GOLDEN_RATIO_64 + np.array(
            [(ngram_hashes * multiplier).min() for multiplier in multipliers]
        )
    for n_lines in 1, 3, 100_000 // length:
        assert (
            compute_blocking_keys([line] * n_lines, 80)[1].reshape(n_lines, -1)
            == mix64(expected)
        ).all()


def test_line_keys_are_independent_of_batching_and_partitioning():
    rng = random.Random(0)
    lines = [
        generate_text(rng, n_words).encode()
        for n_words in (1, 3, 7, 8, 25, 30, 140, 200, 900)
    ]
    partitioned_keys = [LineSimilarity().line_keys(lines, part, 4) for part in range(4)]
    unbatched_keys = [
        (row, key)
        for row, line in enumerate(lines)
        for key in LineSimilarity().line_keys([line])[1]
    ]
    assert sorted(entry for part in partitioned_keys for entry in zip(*part)) == sorted(
        unbatched_keys
    )


def test_simhash_popcount_matches_majority_vote_for_short_and_long_lines():
    features = Ragged(
        np.random.default_rng(0).integers(0, 2**63, 1006).astype(np.uint64),
        np.array([0, 5, 1006]),
    )
    bits = np.unpackbits(
        mix64(features.values ^ mix64(np.ones(1, np.uint64))).view(np.uint8)
    ).reshape(-1, 64)
    expected_popcounts = [
        (2 * rows.sum(axis=0) > len(rows)).sum() for rows in (bits[:5], bits[5:])
    ]
    assert (
        np.unpackbits(simhash(features, 1), axis=1).sum(axis=1).tolist()
        == expected_popcounts
    )


def test_each_simhash_bit_is_majority_vote_with_ties_as_zero():
    offsets = np.cumsum([0, *range(1, 70), 255, 256, 20_001, 1])
    features = Ragged(
        np.random.default_rng(0).integers(0, 2**63, offsets[-1]).astype(np.uint64),
        offsets,
    )
    hashes = mix64(features.values[:, None] ^ mix64(np.arange(1, 3, dtype=np.uint64)))
    bits = (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .reshape(-1, 2, 8, 8)
        .swapaxes(2, 3)
    )
    votes = np.add.reduceat(bits.reshape(-1, 128), offsets[:-1], dtype=int)
    assert (
        np.unpackbits(simhash(features, 2), axis=1)
        == (2 * votes > features.lengths[:, None])
    ).all()


def test_blocks_collide_for_most_near_duplicates_and_no_unrelated_lines():
    rng = random.Random(0)
    lines = [generate_text(rng, 80) for _ in range(300)]
    original_blocks = LineSimilarity().blocks([line.encode() for line in lines])
    edited_blocks = LineSimilarity().blocks(
        [apply_random_edits(rng, line, 1).encode() for line in lines]
    )
    assert (original_blocks == edited_blocks).any(axis=1).mean() > 0.9 and len(
        np.unique(original_blocks)
    ) == original_blocks.size


@pytest.mark.parametrize("n_words", [5, 10, 27, 60])
def test_blocking_keys_have_high_recall_against_brute_force(n_words):
    rng = random.Random(0)
    # Synthetic lines, each with deliberately corrupted copies.
    originals = [generate_text(rng, n_words) for _ in range(30)]
    copies = [
        apply_random_edits(rng, line, rng.randint(1, n_words // 5))
        for line in originals
        for _ in range(3)
    ]
    key_sets = keys_by_line(originals + copies)
    shares_key = [
        bool(key_sets[a] & key_sets[b])
        for a, b in combinations(key_sets, 2)
        if are_similar(a, b)
    ]
    assert len(shares_key) > 20 and np.mean(shares_key) >= 0.95


def test_similar_very_short_lines_always_share_a_key():
    rng = random.Random(0)
    key_sets = keys_by_line(
        ["".join(rng.choices("aж", k=rng.randint(1, 14))) for _ in range(400)]
    )
    shares_key = [
        bool(key_sets[a] & key_sets[b])
        for a, b in combinations(key_sets, 2)
        if are_similar(a, b)
    ]
    assert len(shares_key) > 500 and all(shares_key)


def test_very_long_lines_with_same_vocabulary_are_candidates_only_if_near_duplicates():
    rng = random.Random(0)
    words = generate_text(rng, 50).split()
    original, unrelated = (" ".join(rng.choices(words, k=100_000)) for _ in range(2))
    near_duplicate = apply_random_edits(rng, original, 100)
    blocks = LineSimilarity().blocks(
        [line.encode() for line in (original, unrelated, near_duplicate)]
    )
    assert (blocks[1:] == blocks[0]).any(axis=1).tolist() == [False, True]
    assert within_distance(original, near_duplicate, 5000) and within_distance(
        "x" + "ab " * 100_000, "ab " * 110_000 + "y", 60_000
    )


def test_keeps_first_occurrence_per_connected_component(spark):
    rng = random.Random(0)
    originals = [generate_text(rng, n) for n in (3, 20, 40, 60, 5000)]
    lines = [
        apply_random_edits(rng, line, rng.randint(0, 2))
        for line in originals[:4]
        for _ in range(25)
    ]
    lines += [" ".join(reversed(line.split())) for line in originals[:4]] + [
        generate_text(rng, 30) for _ in range(40)
    ]
    lines = [
        line
        for line in [*lines, originals[4], apply_random_edits(rng, originals[4], 9)]
        if line
    ]
    rng.shuffle(lines)
    edges = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if are_similar(lines[a], lines[b])
    ]
    component_ids = find_connected_components(range(len(lines)), edges)
    doc_ranges = [
        range(start, min(start + 4, len(lines))) for start in range(0, len(lines), 4)
    ]
    docs = documents(
        spark,
        [
            (doc_range[0], "\n".join(lines[i] for i in doc_range))
            for doc_range in doc_ranges
        ],
    )
    assert len(set(component_ids.values())) < len(set(lines)) - 30
    assert_same_rows(
        drop_duplicate_lines(docs).select("doc_id", "text"),
        [
            (
                doc_range[0],
                "\n".join(lines[i] for i in doc_range if component_ids[i] == i),
            )
            for doc_range in doc_ranges
        ],
    )


@pytest.mark.parametrize("n_variants", [8, 150])
def test_deduplicates_lines_near_threshold_and_uses_tiles_only_for_hot_keys(
    spark, monkeypatch, n_variants
):
    rng = random.Random(0)
    # Synthetic lines, deliberately corrupted so that many share blocking keys without being similar.
    originals = [generate_text(rng, 20) for _ in range(300 // n_variants)]
    lines = list(
        dict.fromkeys(
            apply_random_edits(rng, line, rng.randint(1, 7))
            for line in originals * n_variants
        )
    )
    key_sets = list(keys_by_line(lines).values())
    candidates = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if key_sets[a] & key_sets[b]
    ]
    component_ids = find_connected_components(
        range(len(lines)),
        [(a, b) for a, b in candidates if are_similar(lines[a], lines[b])],
    )
    assert any(component_ids[a] != component_ids[b] for a, b in candidates)
    tile_search_spy = Mock(wraps=linking._links_in_tiles)
    monkeypatch.setattr(linking, "_links_in_tiles", tile_search_spy)
    monkeypatch.setattr(linking, "BLOCK_BYTES", 10_000)
    assert_same_rows(
        drop_duplicate_lines(documents(spark, enumerate(lines))).select(
            "doc_id", "dropped_lines"
        ),
        [(row, [] if component_ids[row] == row else [0]) for row in range(len(lines))],
    )
    assert tile_search_spy.called == (n_variants > MAX_PAIRED)


def test_rare_keys_yield_length_filtered_pairs_and_hot_keys_yield_star_edges(spark):
    rare_key_rows = [
        (65_535, "a" * 80),
        (65_536, "a" * 100),
        (1 << 40, "a" * 90),
        (7, "a" * 200),
        (8, "b" * 90),
    ]
    hot_key_ids = range(100, 100 + 3 * MAX_PAIRED)
    items_df = create_df(
        spark,
        rare_key_rows + [(item_id, "c") for item_id in hot_key_ids],
        "id bigint, text string",
    ).coalesce(1)

    def key_by_first_letter(batch):
        letters = [ord(text[0]) for text in batch["text"].to_pylist()]
        return np.arange(len(batch)), mix64(np.array(letters, np.uint64))

    edges = collect_sorted_rows(pairs_and_stars(items_df, key_by_first_letter, 80))
    assert [row[:2] for row in edges if not row[2]] == [
        (65_536, 65_535),
        (1 << 40, 65_535),
        (1 << 40, 65_536),
    ]
    assert [row[:2] for row in edges if row[2] and row[1] != CROWDED] == [
        (item_id, 100) for item_id in hot_key_ids[1:]
    ]
    assert sum(row[1] == CROWDED for row in edges) == 1


def test_packed_keys_use_under_eight_bytes_each_and_all_duplicates_are_found():
    keys = np.random.default_rng(0).integers(-(2**47), 2**47, 1 << 20) << 16
    keys[-1000:] = keys[:1000]
    row_indices = np.arange(len(keys)) % 65_536
    packed_entries = shared_keys._pack_sized_entries(
        keys | row_indices, 0, np.zeros(65_536, np.uint8), 7
    )
    pairs = [
        shared_keys._generate_pairs(
            *shared_keys._find_duplicate_key_entries([packed_entries[row : row + 1]]), 1
        )
        for row in range(7)
    ]
    assert sorted(np.concatenate(pairs).tolist()) == [
        [64_536 + i, i, 0] for i in range(1000)
    ]
    assert packed_entries.nbytes < 8 * len(keys)


def test_uses_single_pass_when_keys_fit_and_multiple_passes_give_same_rows(
    spark, monkeypatch
):
    rng = random.Random(0)
    # Synthetic lines, each with a deliberately corrupted copy.
    originals = [generate_text(rng, n_words) for n_words in [60] * 30 + [15, 20, 300]]
    docs = documents(
        spark,
        [
            (row, f"{line}\n{apply_random_edits(rng, line, 1)}")
            for row, line in enumerate(originals)
        ],
    )
    expected = list(enumerate(originals))
    pairs_and_stars_spy = Mock(wraps=pairs_and_stars)
    monkeypatch.setattr(line_dedup, "pairs_and_stars", pairs_and_stars_spy)
    assert_same_rows(drop_duplicate_lines(docs).select("doc_id", "text"), expected)
    assert pairs_and_stars_spy.call_count == 1
    monkeypatch.setattr(line_dedup, "_LEAST_KEYS_PER_PASS", 1)
    monkeypatch.setattr(line_dedup, "_STORED_BYTES_PER_KEY", 1000)
    assert_same_rows(drop_duplicate_lines(docs).select("doc_id", "text"), expected)
    assert pairs_and_stars_spy.call_count >= 4


@pytest.mark.parametrize("rows_per_batch", [1, 100])
def test_line_text_is_stored_only_for_first_occurrence_regardless_of_batch_size(
    spark, configure, rows_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch})
    docs = documents(
        spark,
        [(3, "b\na"), (0, "a\nA"), (None, "a\nA"), (None, "a\nA"), (-1, "b"), (4, "")],
    )
    lines_df = line_dedup._materialize_lines(docs.coalesce(1), 1).select(
        "doc_id", "line_no", "text"
    )
    assert_same_rows(lines_df.where("text is not null"), [(None, 0, "a"), (-1, 0, "b")])
    duplicates_df = lines_df.where("text is null").drop("text").distinct()
    assert_same_rows(duplicates_df, [(None, 1), (0, 0), (0, 1), (3, 0), (3, 1)])


def test_byte_normalisation_matches_character_normalisation():
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x20000)]))
    # The last text is synthetic and deliberately invalid UTF-8.
    texts = [
        characters.encode(),
        "İ — Ⱥ\u212a … ẞ\0x".encode(),
        b"A\xffb \xe2\x82\nc\xc3",
    ]
    folded = fold(
        b"\n".join(texts).decode(errors="replace"), line_dedup._normalise_character
    )
    expected = [
        line.strip() for line in "".join(map(chr, folded)).encode().split(b"\n")
    ]
    lines, counts = normalise_lines(pa.array(texts))
    assert lines == expected and counts.tolist() == [2, 1, 2]


def test_deduplicates_edge_case_rows(spark):
    footer = "Page 17 of 40. All rights reserved by the publisher."
    rows = [
        (None, "Shared, with no id"),
        (1, f"Own words\n\n{footer}\n---\nown WORDS!\n"),
        *[(2, f"{footer.replace('17', '23')}\r\n\n---\nTwice")] * 2,
        (3, "shared with no id"),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = drop_duplicate_lines(
        with_conflicting_columns(documents(spark, rows))
    )
    assert are_conflicting_columns_preserved(deduplicated_df)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "n_lines", "dropped_lines"),
        [
            (None, "Shared, with no id", 1, []),
            (1, f"Own words\n\n{footer}\n---\n", 6, [4]),
            *[(2, "\n---\nTwice", 4, [0])] * 2,
            (3, "", 1, [0]),
            (4, None, 0, []),
            (5, "", 1, []),
        ],
    )


def test_normalisation_preserves_line_positions():
    lines, counts = normalise_lines(pa.array(EDGE_CASE_TEXTS))
    assert counts.sum() == len(lines) and lines[-3:] == [
        "日本語の文".encode(),
        b"a b",
        b"a b c",
    ]
    assert LineSimilarity().blocks([]).size == 0


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(documents(spark, [])).collect() == []
