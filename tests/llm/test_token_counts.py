import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from boxsift.llm.queries import COUNTING_VOCABULARY
from boxsift.llm.tables import resolve_tokenizer_path
from boxsift.llm.token_counts import (
    UnigramVocabulary,
    count_tokens,
    read_vocabulary,
    make_word_token_counter,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    are_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def build_reference_tokenizer(vocabulary: UnigramVocabulary) -> Tokenizer:
    special_tokens = [
        "<unk>",
        *(f"<0x{byte:02X}>" for byte in range(256) if vocabulary.byte_fallback),
    ]
    pieces = [*((token, 0.0) for token in special_tokens), *vocabulary.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


def test_token_counts_match_tokenizers_library(spark):
    rng = random.Random(0)
    vocabulary = read_vocabulary(resolve_tokenizer_path(COUNTING_VOCABULARY))
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ",
        "a▁b",
        "𓀀𓀁 x",
        "y" * 30_000,
        generate_text(rng, 50_000),
        generate_text(rng, 99, "cc"),
    ]
    rows = [*enumerate(texts), (None, "no id"), (5, "x")]
    tokenizer = build_reference_tokenizer(vocabulary)
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)), vocabulary
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(i, len(tokenizer.encode(text or ""))) for i, text in rows],
    )
    assert are_conflicting_columns_preserved(counts_df)
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_tie_breaking_and_unknown_characters_match_tokenizers_library(byte_fallback):
    rng = random.Random(1)
    for _ in range(150):
        pieces = ["".join(rng.choices("▁abé", k=rng.randint(1, 3))) for _ in range(14)]
        vocabulary = UnigramVocabulary(
            {piece: -float(len(piece)) for piece in pieces}, byte_fallback
        )
        count_word_tokens = make_word_token_counter(vocabulary)
        tokenizer = build_reference_tokenizer(vocabulary)
        for word in (
            "".join(rng.choices("abé€", [4, 4, 4, 1], k=rng.randint(1, 12)))
            for _ in range(40)
        ):
            assert count_word_tokens("▁" + word) == len(tokenizer.encode(word)), (
                vocabulary,
                word,
            )


def test_read_vocabulary_preserves_unigram_scores(tmp_path):
    tokenizer = build_reference_tokenizer(UnigramVocabulary({"▁a": -1.5, "b": -2.0}))
    tokenizer.add_special_tokens(["<unk>"])
    tokenizer.save(str(tmp_path / "unigram.json"))
    assert read_vocabulary(str(tmp_path / "unigram.json")) == UnigramVocabulary(
        {"▁a": -1.5, "b": -2.0}
    )
