import random
import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from boxsift.llm import encoding
from boxsift.llm.encoding import supports_per_word_encoding, make_text_encoder
from boxsift.llm.packing import assemble_sequences, pack_documents
from boxsift.llm.queries import PACKING_TOKENIZER
from boxsift.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows

RNG = random.Random(0)
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_text(RNG, 20_000),
            *(generate_text(RNG, n, "bb") for n in range(40)),
        ]
    ),
    (None, "no id"),
]


@cache
def tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def ids_of(text, name=PACKING_TOKENIZER):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_segments_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, as_if_large, name
):
    rows = [*ROWS, ROWS[20]]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(name),
        64,
    )
    position, reassembled_docs = 0, []
    for segment in packed_df.orderBy("sequence_id", "offset").collect():
        assert (
            divmod(position, 64) == (segment.sequence_id, segment.offset)
            and 0 < segment.length <= 64 - segment.offset
        )
        position += segment.length
        reassembled_docs += [(segment.doc_id, segment.doc_tokens, [])] * (
            segment.start == 0
        )
        assert (segment.doc_id, segment.start, len(segment.ids)) == (
            reassembled_docs[-1][0],
            len(reassembled_docs[-1][2]),
            4 * segment.length,
        )
        reassembled_docs[-1][2].extend(np.frombuffer(segment.ids, "<u4").tolist())
    expected = [
        (doc_id, len(ids_of(text, name)) + 1, [*ids_of(text, name), 0])
        for doc_id, text in rows
    ]
    assert sorted(reassembled_docs, key=repr) == sorted(expected, key=repr)


def test_preserves_file_order_without_shuffle(spark, tmp_path):
    documents(spark, ROWS[:-1]).repartitionByRange(5, "doc_id").sortWithinPartitions(
        "doc_id"
    ).write.parquet(str(tmp_path / "sorted"))
    sorted_df = spark.read.parquet(str(tmp_path / "sorted"))
    packed_df = pack_documents(
        sorted_df, resolve_tokenizer_path(PACKING_TOKENIZER), in_file_order=True
    )
    doc_ids = [
        doc_id
        for _, _, doc_id in collect_sorted_rows(
            packed_df, "sequence_id", "offset", "doc_id"
        )
    ]
    assert doc_ids == sorted(doc_ids) and "ShuffleQueryStage" not in get_executed_plan(
        packed_df
    )


@pytest.mark.parametrize(("n_words", "last_length"), [(10, 8), (11, 4)])
def test_pads_only_last_sequence_unless_its_length_is_a_power_of_two(
    spark, n_words, last_length
):
    packed_df = pack_documents(
        documents(spark, [(7, " a" * n_words)]),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        8,
    )
    first, last = sorted(assemble_sequences(packed_df, 8, pad_id=9).collect())
    ids = np.frombuffer(first.ids + last.ids, "<u4").tolist()
    assert ids == [*ids_of(" a" * n_words), 0, *[9] * 8][: 8 + last_length]
    assert last.boundaries == [(0, n_words - 7, 7, 8)]


def test_per_word_encoding_matches_full_text_encoding():
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        " ",
        " ",
        "\x85",
        "\x1c",
        "a",
        "Z",
        "é",
        "ж",
        "語",
        "1",
        "'",
        "s",
        "ll",
        ".",
    ]
    texts = [
        "".join(RNG.choices([*fragments * 9, "<|endoftext|>"], k=RNG.randrange(20)))
        for _ in range(8000)
    ]
    letters = [
        chr(code_point)
        for code_point in range(0, sys.maxunicode, 7)
        if chr(code_point).isalpha()
    ]
    texts.append(" ".join(f"a{letter}b" for letter in letters))
    ids = make_text_encoder(tokenizer(PACKING_TOKENIZER), True, "H")(pa.array(texts))
    assert supports_per_word_encoding(tokenizer(PACKING_TOKENIZER))
    assert [ids.row(row).tolist() for row in range(len(texts))] == list(
        map(ids_of, texts)
    )


@pytest.mark.parametrize("max_known", [0, 50, 100_000])
def test_word_cache_does_not_change_token_ids(monkeypatch, max_known):
    monkeypatch.setattr(encoding, "_MAX_KNOWN_WORDS", max_known)
    encode = make_text_encoder(tokenizer(PACKING_TOKENIZER), True, "I")
    batches = [
        [None],
        ["ÿ aÿb word\n"],
        EDGE_CASE_TEXTS,
        *([generate_text(RNG, 300, lang), "1, 2"] for lang in ("aa", "cc", "aa")),
    ]
    for texts in batches * 2:
        ids = encode(pa.array(texts, pa.string()))
        assert [ids.row(row).tolist() for row in range(len(texts))] == list(
            map(ids_of, texts)
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
        ).collect()
        == []
    )
