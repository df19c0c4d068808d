import math
import random
from collections import Counter

import pytest

from boxsift.llm import kneser_ney
from boxsift.llm.language_id import drop_rejected, fit_languages, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    are_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def generate_labelled_docs(seed, docs_per_language):
    rng = random.Random(seed)
    return [
        (i, generate_text(rng, rng.randint(5, 150), lang), lang)
        for i, lang in enumerate([*SYLLABLES] * docs_per_language)
    ]


@pytest.fixture(scope="module")
def models(spark):
    invalid_rows = [(None, None, "aa"), (900, "123", "dd"), (901, "no label", None)]
    return fit_languages(
        with_conflicting_columns(
            documents(spark, generate_labelled_docs(0, 60) * 2 + invalid_rows)
        )
    )


def reference_cross_entropy(training_texts, text, order):
    def extract_ngrams(text):
        padded = "\n" * (order - 1) + " " + text + " "
        return [padded[end - order : end] for end in range(order + 1, len(padded) + 1)]

    counts = {
        order: Counter(
            ngram for text in training_texts for ngram in extract_ngrams(text)
        )
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])

    def probability(ngram):
        if not ngram:
            return 1 / kneser_ney.ALPHABET_SIZE
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(counts[len(ngram)].values())
        discount = min(
            max(
                count_of_counts[1]
                / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
                0.1,
            ),
            0.9,
        )
        same_context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not same_context_counts:
            return probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(same_context_counts) * probability(ngram[1:])
        ) / sum(same_context_counts)

    return -sum(math.log2(probability(ngram)) for ngram in extract_ngrams(text)) / len(
        extract_ngrams(text)
    )


@pytest.mark.parametrize("order", [2, 4])
def test_cross_entropy_matches_reference_implementation(order):
    rng = random.Random(0)
    training_texts = [generate_text(rng, 12) for _ in range(6)]
    texts = [generate_text(rng, 9), generate_text(rng, 4, "bb"), "k"]
    entropies, lengths = kneser_ney.cross_entropies(
        [kneser_ney.fit_ngram_model(training_texts, order)], ["", *texts, "1 2"], order
    )
    assert entropies[1:-1, 0] == pytest.approx(
        [reference_cross_entropy(training_texts, text, order) for text in texts],
        rel=1e-5,
    )
    assert lengths.tolist() == [0, *(len(text) + 1 for text in texts), 0]


def test_held_out_texts_are_classified_correctly_and_not_rejected(spark, models):
    rows = identify_languages(
        documents(spark, generate_labelled_docs(1, 100)), models
    ).collect()
    assert models.languages == sorted(SYLLABLES)
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 and not row.rejected
        for row in rows
    )


def test_prediction_uses_full_text_not_just_prefix(spark, models):
    rng = random.Random(2)
    docs = documents(
        spark,
        [
            (
                1,
                generate_text(rng, 20_000, "aa") + generate_text(rng, 200_000, "cc"),
                "aa",
            )
        ],
    )
    assert collect_sorted_rows(identify_languages(docs, models), "lang_pred") == [
        ("cc",)
    ]


def test_rejects_texts_in_unknown_languages(spark, models):
    unknown_texts = [
        "Καλημέρα σας, τι κάνετε σήμερα;",
        "The quick brown fox jumps over the lazy dog",
        None,
        "12 - 34",
    ]
    accepted_df = drop_rejected(
        with_conflicting_columns(
            documents(
                spark, [*enumerate(unknown_texts, 1), generate_labelled_docs(3, 1)[0]]
            )
        ),
        models,
    )
    assert collect_sorted_rows(accepted_df, "doc_id") == [
        (0,)
    ] and are_conflicting_columns_preserved(accepted_df)


def test_only_texts_without_letters_are_undetermined(spark, models):
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, [*enumerate(EDGE_CASE_TEXTS)] * 2)),
        models,
    )
    assert predictions_df.count() == 2 * len(
        EDGE_CASE_TEXTS
    ) and are_conflicting_columns_preserved(predictions_df)
    for row in predictions_df.collect():
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (not any(map(str.isalpha, row.text or "")))
        )


def test_sample_size_limits_model_size(spark):
    small_models = fit_languages(
        documents(spark, generate_labelled_docs(0, 200)), chars_per_language=1
    )
    assert (
        all(len(model[-1]["events"]) < 150 * 13 for model in small_models.models)
        and len(small_models.models) == 3
    )


def test_high_cardinality_label_column_raises(spark):
    with pytest.raises(ValueError, match="501 values"):
        fit_languages(documents(spark, [(n, "text", str(n)) for n in range(501)]))


def test_empty_training_set_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_models = fit_languages(documents(spark, []))
    predictions_df = identify_languages(
        documents(spark, [(1, "words"), (2, None)]), empty_models
    )
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "rejected") == [
        (1, "und", False),
        (2, "und", True),
    ]
