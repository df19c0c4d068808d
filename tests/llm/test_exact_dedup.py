import hashlib
import random
from collections import defaultdict

import pytest

from boxsift.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    with_chunks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    are_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

RNG = random.Random(0)
SENTENCES = [generate_text(RNG, 8) + "." for _ in range(3000)]
LONG_TEXT = " ".join(SENTENCES)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    "É",
    "é",
    "A. B.",
    "a. b.",
    " b.a.",
    LONG_TEXT,
    LONG_TEXT.upper(),
    LONG_TEXT + "!",
    "ab" * 9000,
]
ROWS = [
    *enumerate(TEXTS),
    *[(100, "twice")] * 2,
    (99, "Twice"),
    (None, "x"),
    (None, "alone"),
]


def expected(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    for text, ids in ids_by_text.items():
        canonical_id = max(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        yield from (
            (
                doc_id,
                canonical_id,
                len(ids),
                doc_id == canonical_id,
                hashlib.sha256(text).hexdigest(),
            )
            for doc_id in ids
        )


@pytest.mark.parametrize(
    ("sentences_per_chunk", "hash_bits"), [(16, 64), (1, 64), (2, 1)]
)
def test_duplicate_groups_are_exact_despite_chunk_hash_collisions(
    spark, sentences_per_chunk, hash_bits
):
    docs = with_conflicting_columns(documents(spark, ROWS))
    assert_same_rows(
        find_exact_duplicates(docs, sentences_per_chunk, hash_bits),
        list(expected(ROWS)),
    )


def test_chunks_are_lossless_size_bounded_and_stable_under_insertion(spark):
    texts = [
        LONG_TEXT,
        "A new opening." + LONG_TEXT,
        "z" * 200_000,
        "same.\n" * 9000,
        *filter(None, EDGE_CASE_TEXTS),
    ]
    chunks = dict(
        with_chunks(documents(spark, enumerate(texts)))
        .select("text", "chunks")
        .collect()
    )
    assert all(
        "".join(chunks[text]) == text and max(map(len, chunks[text])) <= 256 * 128
        for text in texts
    )
    assert (
        len(chunks[LONG_TEXT]) > 100
        and len(set(chunks[LONG_TEXT]) - set(chunks[texts[1]])) <= 1
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    deduplicated = drop_exact_duplicates(
        with_conflicting_columns(documents(spark, ROWS))
    )
    assert_same_rows(
        deduplicated.select("doc_id"), {(row[0],) for row in expected(ROWS) if row[3]}
    )
    assert are_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(find_exact_duplicates(documents(spark, []))) == []
