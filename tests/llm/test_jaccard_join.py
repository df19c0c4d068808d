import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from boxsift.llm import linking, shared_keys
from boxsift.llm.components import connected_components
from boxsift.llm.jaccard_join import (
    ShingleJaccard,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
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


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def meets_jaccard_threshold(a, b, percent=80):
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def brute_force_clusters(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = find_connected_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if meets_jaccard_threshold(*map(shingle_sets.get, pair))
        ),
    )
    return [(doc_id, len(shingle_sets[doc_id]), groups[doc_id]) for doc_id, _ in rows]


def build_edge_case_corpus():
    """Build (doc_id, text) rows that cover the edge cases of near-duplicate detection.

    Includes clusters near the similarity threshold, a chain of cumulative edits, texts that share a passage, and a
    long text with a near duplicate.
    """
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One two", "one\nTWO", "É a", "é a"]
    shared_passage = generate_text(rng, 70)
    long_text = generate_text(rng, 30_000)
    for n_words, n_copies in (12, 6), (60, 30), (150, 150), (400, 20):
        original = generate_text(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, n_words // 25 + 1))
            for _ in range(n_copies)
        ]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 7))
    texts += [
        f"{generate_text(rng, rng.randint(5, 40))} {shared_passage}" for _ in range(80)
    ] + [long_text, apply_random_edits(rng, long_text, 600)]
    return list(zip(rng.sample(range(-500, 10**12), len(texts)), texts))


def test_groups_match_brute_force(spark):
    rows = build_edge_case_corpus()
    rows += rows[20:23]
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, [*rows, (None, "one two")]))
    )
    assert_same_rows(groups_df, [*brute_force_clusters(rows), (None, 1, None)])


def test_groups_match_brute_force_with_small_buffers_and_tiles(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(linking, "HUBS_TRIED", 1)
    monkeypatch.setattr(linking, "BLOCK_BYTES", 8000)
    monkeypatch.setattr(shared_keys, "_BUFFERED_KEYS", 500)
    rows = build_edge_case_corpus()[:-2:2]
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows)), brute_force_clusters(rows)
    )


def test_returns_each_similar_pair_of_distinct_texts_once(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_BYTES", 50_000)
    rows = build_edge_case_corpus()
    min_id_by_text = {text or "": doc_id for doc_id, text in sorted(rows, reverse=True)}
    shingle_sets = {doc_id: shingles(text) for text, doc_id in min_id_by_text.items()}
    pairs_df, membership_df = find_similar_pairs(
        with_conflicting_columns(documents(spark, rows))
    )
    assert collect_sorted_rows(pairs_df) == [
        (a, b)
        for a, b in combinations(sorted(shingle_sets), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    ]
    assert_same_rows(
        membership_df, [(doc_id, min_id_by_text[text or ""]) for doc_id, text in rows]
    )


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_sets_exactly_at_threshold_share_a_signature(percent):
    rng, texts = random.Random(percent), []
    for union_size in [*range(1, 130)] * 25 + [2000, 2001]:
        words = [str(rng.random()) for _ in range(union_size)]
        n_unshared = union_size * (100 - percent) // 100
        n_left_only = rng.choice((0, n_unshared, rng.randint(0, n_unshared)))
        texts += [
            " ".join(words[: union_size - n_unshared + n_left_only]),
            " ".join(words[n_left_only:]),
        ]
    rows, keys = ShingleJaccard(1, percent).keys(pa.array(texts))
    order = np.argsort(rows)
    signatures = np.split(keys[order], np.cumsum(np.bincount(rows))[:-1])
    assert all(
        np.intersect1d(a, b).size
        for a, b in zip(signatures[::2], signatures[1::2], strict=True)
    )


def test_unrelated_texts_rarely_share_a_signature():
    rng = random.Random(0)
    _, keys = ShingleJaccard().keys(
        pa.array([generate_text(rng, rng.randint(5, 120)) for _ in range(4000)])
    )
    assert len(keys) - len(np.unique(keys)) <= 2


def test_keeps_smallest_id_per_group_and_preserves_columns(spark):
    text = generate_text(random.Random(0), 200)
    docs = documents(
        spark,
        [
            (3, text),
            (2, text + " more"),
            (4, "other"),
            (5, None),
            (6, None),
            (None, text),
        ],
    )
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(docs))
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (2,),
        (4,),
        (5,),
        (6,),
    ] and are_conflicting_columns_preserved(deduplicated_df)


def test_connected_components_handles_paths_stars_and_isolated_pairs(spark):
    rng = random.Random(0)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(400, 600)),
        (-5, 700),
        (700, -5),
        (800, 800),
    ]
    components_df = connected_components(
        create_df(spark, edges, "a bigint, b bigint"), edges_per_task=150
    )
    assert_same_rows(
        components_df,
        find_connected_components(
            {node for edge in edges[:-1] for node in edge}, edges[:-1]
        ).items(),
    )
