"""All names, addresses, numbers and passwords in this file are synthetic test data."""

import random
import re
import tracemalloc
from itertools import product

import numpy as np
import pytest

from boxsift.llm import pii, skip_chain
from boxsift.llm.pii import detect_pii, fit_tagger_on_corpus, redact_spans, tag_texts
from boxsift.llm.pii_patterns import pattern_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    are_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

RNG = random.Random(0)


def sentences(n):
    return " ".join(
        generate_text(RNG, RNG.randint(3, 12)).capitalize() + "." for _ in range(n)
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger_on_corpus(
        documents(
            spark, enumerate([*EDGE_CASE_TEXTS, *(sentences(10) for _ in range(300))])
        )
    )


def found_in(tagger, text):
    return [
        (kind, text[start:end])
        for kind, start, end, _ in tag_texts(tagger, [text], 0.7)[0]
    ]


def plain_pattern_spans(text):
    def reversed_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)][::-1]

    def passes_luhn_check(digits):
        return (
            sum(digits[::2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(reversed_digits(match)) <= 19
            and passes_luhn_check(reversed_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(reversed_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_pattern_spans_match_reference_regexes():
    fragments = [*"@..a_+ -(7é", "b.c", "+1", ".25", "0001", "256", "4242", "4242 4242"]
    texts = [
        "".join(RNG.choices(fragments, k=RNG.randrange(40))) for _ in range(20_000)
    ]
    spans_per_text = list(map(pattern_spans, texts))
    assert spans_per_text == list(map(plain_pattern_spans, texts))
    assert {span.kind for spans in spans_per_text for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_belief_propagation_is_exact_on_acyclic_graph():
    rng = np.random.default_rng(0)
    weights = skip_chain.Weights(
        *(rng.normal(size=(n, 3)).astype(np.float32) for n in (6, 3, 3))
    )
    graph = skip_chain.Graph(
        np.arange(6)[None], np.array([1, 3]), np.array([0, 3]), np.array([3, 5])
    )
    unnormalised_marginals = np.zeros((3, 6))
    for labels in map(np.array, product(range(3), repeat=6)):
        edge_score = (
            weights.chain[labels[::2], labels[1::2]].sum()
            + weights.skip[labels[graph.earlier], labels[graph.later]].sum()
        )
        unnormalised_marginals[labels, range(6)] += np.exp(
            weights.unary[range(6), labels].sum() + edge_score
        )
    assert skip_chain.compute_marginals(graph, weights) == pytest.approx(
        unnormalised_marginals / unnormalised_marginals.sum(axis=0), abs=1e-5
    )


def test_context_cue_propagates_to_distant_mention_only_within_same_text(tagger):
    uncued_text = (
        f"{sentences(200)} {generate_text(RNG, 4)} Okafor {generate_text(RNG, 4)}."
    )
    cued_text = f"{generate_text(RNG, 5)} Dr. Okafor {generate_text(RNG, 5)}."
    assert (
        found_in(tagger, f"{cued_text} {uncued_text}")
        == found_in(tagger, f"{uncued_text} {cued_text}")
        == [("name", "Okafor")] * 2
    )
    assert [
        len(spans) for spans in tag_texts(tagger, [cued_text, uncued_text], 0.7)
    ] == [1, 0]
    linear_chain_tagger = tagger._replace(
        weights=tagger.weights._replace(skip=0 * tagger.weights.skip)
    )
    assert len(found_in(linear_chain_tagger, f"{cued_text} {uncued_text}")) == 1


@pytest.mark.parametrize("n_repeats", [20, 50, 1000])
@pytest.mark.parametrize(
    "kind, cue, value",
    [
        ("name", "Dr.", "Okafor"),
        ("secret", "password:", "x7Kq92LmPz41"),
        ("phone", "phone:", "555-201-7788"),
    ],
)
def test_tags_all_repeated_mentions_only_when_one_has_a_context_cue(
    tagger, kind, cue, value, n_repeats
):
    rng = random.Random(0)
    uncued_sentences = [
        f"{generate_text(rng, 6)} {value} {generate_text(rng, 6)}."
        for _ in range(n_repeats)
    ]
    cued_sentence = f"{generate_text(rng, 5)} {cue} {value} {generate_text(rng, 5)}."
    for cue_index in 0, n_repeats // 2, n_repeats:
        text = " ".join(
            [
                *uncued_sentences[:cue_index],
                cued_sentence,
                *uncued_sentences[cue_index:],
            ]
        )
        assert found_in(tagger, text) == [(kind, value)] * (n_repeats + 1)
    assert found_in(tagger, " ".join(uncued_sentences)) == []


def test_belief_propagation_carries_evidence_across_long_chain():
    unary = np.array([[0, 9], [0, 0]], np.float32)
    same_label_weights = 9 * np.eye(2, dtype=np.float32)
    empty_indices = np.empty(0, np.intp)
    graph = skip_chain.Graph(
        np.array([[0] + [1] * 40]), empty_indices, empty_indices, empty_indices
    )
    assert (
        skip_chain.compute_marginals(
            graph, skip_chain.Weights(unary, same_label_weights, same_label_weights)
        )[1].min()
        > 0.99
    )


def test_context_detects_pii_missed_by_patterns_without_false_positives(tagger):
    text = "é kalo password: x7Kq92LmPz41 mitu phone: 555-201-7788 saren 555.201.7788 poni order 555-999-1234 veda"
    assert found_in(tagger, text) == [
        ("phone", "555-201-7788"),
        ("phone", "555.201.7788"),
        ("secret", "x7Kq92LmPz41"),
    ]
    assert found_in(tagger, sentences(3000)) == []


def test_token_offsets_are_in_code_points():
    texts = ["", "é", " ü.x 😀, -a- ", "", "...", "a.", ".b", "naïve 漢字_1 é "]
    tokens = pii._tokenize(texts)
    word_pattern = r"[A-Za-z0-9\x80-\U0010ffff]+"
    token_texts = [
        "".join(texts)[start:end] for start, end in zip(tokens.start, tokens.end)
    ]
    assert token_texts == [
        word
        for text in texts
        for word in re.findall(f"{word_pattern}(?:[@._%+-]{word_pattern})*", text)
    ]


def test_features_are_independent_of_other_texts_in_batch(tagger):
    def extract_features(texts):
        tokens = pii._tokenize(texts)
        graph, _ = pii._build_graph(
            tokens, np.zeros_like(tokens.text), tagger.vocabulary
        )
        return graph.features[:, : len(tokens.text)]

    texts = [
        "",
        "one",
        "Two words.",
        " . ",
        "",
        *[f"{sentences(2)} Okafor, é Oka-for"] * 2,
        "é",
    ]
    assert np.array_equal(
        extract_features(texts), np.hstack([extract_features([text]) for text in texts])
    )


def test_tagging_peak_memory_per_token_is_bounded(tagger):
    n_tokens = 50_000
    text = generate_text(random.Random(0), n_tokens)
    tracemalloc.start()
    try:
        tag_texts(tagger, [text], 0.7)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes / n_tokens < 340


def test_tags_and_redacts_edge_case_and_long_rows(spark, tagger):
    long_text = f"{'a' * 200_000} {'1' * 9000} {sentences(5000)} "
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "😀 jo@mail.example, 10.0.0.1")] * 2,
        (50, long_text + "4242 4242 4242 4242"),
    ]
    tagged_df = detect_pii(with_conflicting_columns(documents(spark, rows)), tagger)
    assert are_conflicting_columns_preserved(tagged_df)
    assert_same_rows(
        tagged_df.select("doc_id", redact_spans("text", "spans")),
        [
            *enumerate(EDGE_CASE_TEXTS),
            *[(None, "😀 <email>, <ip>")] * 2,
            (50, long_text + "<card>"),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        detect_pii(empty_df, fit_tagger_on_corpus(empty_df, sample_texts=16)).collect()
        == []
    )
