"""PII detection using regex patterns plus a skip-chain CRF tagger for context-dependent values.

The tagger adds names, secrets, and phone and card numbers that the patterns miss. Its skip edges link all mentions
of a value in a document to one hub node, so "Dr. Okafor" on the first page also labels "Okafor" on the last.
"""

import string
from collections.abc import Callable, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from boxsift.llm import skip_chain
from boxsift.llm.batches import (
    GOLDEN_RATIO_64,
    Ragged,
    to_ragged_buffer,
    find_runs,
    hash_spans,
    lower_ascii,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_python_strings,
    make_text_udf,
)
from boxsift.llm.pii_examples import generate_synthetic_examples
from boxsift.llm.pii_patterns import PATTERN_KINDS, Span, pattern_spans
from boxsift.llm.sampling import bounded_sample

# Label 0 means "not PII"; label i corresponds to KINDS[i - 1].
KINDS = (*PATTERN_KINDS, "name", "secret")
SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)

_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_SLICE_BYTES = 1 << 17
_TEXTS_PER_STEP = 16

# A token is a run of letters and digits, optionally connected by single joiner characters. Its shape is a bitmask
# of the _TOKEN_CLASSES it contains, and the gap after it is a bitmask of _GAP_CLASSES.
_NON_ASCII_CHARS = "".join(map(chr, range(0x80, 0x100)))
_TOKEN_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.ascii_lowercase,
    _NON_ASCII_CHARS,
    "@",
    ".",
    "_%+-",
)
_GAP_CLASSES = ("\n", ".!?", ",;", ":=", "\"'", "+", "()[]", "#$%&*/<>\\^_`{|}~@-")
_UPPER = 0b1
_DIGIT = 0b10
_LETTER_OR_DIGIT = 0b1111
_LENGTH_CLASS = np.searchsorted([1, 2, 3, 4, 6, 8, 12, 16, 24], np.arange(26))
_N_SHAPES = 2 << len(_TOKEN_CLASSES)
_N_GAPS = 1 << len(_GAP_CLASSES)


class Tagger(NamedTuple):
    """A trained tagger: the hashes of the in-vocabulary words and the CRF weights."""

    vocabulary: pd.Index
    weights: skip_chain.Weights


class _Tokens(NamedTuple):
    """Tokens for a batch of texts. Positions are code point offsets into the concatenated texts."""

    text_starts: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word: np.ndarray
    shape: np.ndarray
    gap_after: np.ndarray
    mentions: np.ndarray
    mention_keys: np.ndarray


def fit_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    epochs: int = 6,
    min_word_count: int = 6,
) -> Tagger:
    """Train a tagger on fully annotated ``(text, spans)`` examples."""
    batches = [
        (batch, _tokenize([text for text, _ in batch]))
        for batch in batched(examples, _TEXTS_PER_STEP)
    ]
    words, counts = np.unique(
        np.concatenate([tokens.word for _, tokens in batches]), return_counts=True
    )
    vocabulary = pd.Index(words[counts >= min_word_count])
    graphs = []
    for batch, tokens in batches:
        graph, n_features = _build_graph(
            tokens,
            _label_tokens(tokens, [pattern_spans(text) for text, _ in batch]),
            vocabulary,
        )
        labels = np.zeros(graph.features.shape[1], np.intp)
        labels[: len(tokens.word)] = _label_tokens(
            tokens, [spans for _, spans in batch]
        )
        np.maximum.at(labels, graph.earlier, labels[graph.later])
        graphs.append((graph, labels))
    return Tagger(
        vocabulary, skip_chain.train(graphs, n_features, len(KINDS) + 1, epochs)
    )


def fit_tagger_on_corpus(
    docs: DataFrame, sample_texts: int = 960, max_text_bytes: int = 1500
) -> Tagger:
    """Train on synthetic examples built from up to ``sample_texts`` texts no longer than ``max_text_bytes``."""
    short_docs = docs.select("text").where(octet_length("text") <= max_text_bytes)
    texts = to_python_strings(
        bounded_sample(short_docs, sample_texts).toArrow()["text"]
    )
    return fit_tagger(generate_synthetic_examples(texts, sample_texts))


def detect_pii(docs: DataFrame, tagger: Tagger, confidence: float = 0.7) -> DataFrame:
    """Add a ``spans`` column with each PII span's kind, start, exclusive end and whether a pattern matched it.

    Offsets are in code points. Spans are sorted by kind, in ``KINDS`` order, and then by start. All pattern matches
    are kept, and matches of different kinds may overlap. The tagger adds any other token whose label probability is
    at least ``confidence``. Null and empty texts have no spans. Each text is tagged whole and independently, with no
    shuffle, so duplicate rows are preserved, ids are ignored, and empty input returns no rows.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(
        (tagger.vocabulary, tuple(tagger.weights))
    )

    def make_batch_tagger() -> Callable[[pa.Array], pa.Array]:
        model = Tagger(
            broadcast_tagger.value[0], skip_chain.Weights(*broadcast_tagger.value[1])
        )
        return lambda texts: pa.array(
            tag_texts(model, to_python_strings(texts), confidence),
            pa.list_(_SPAN_ARROW_TYPE),
        )

    return docs.withColumn(
        "spans", make_text_udf(make_batch_tagger, SPANS_SCHEMA, _SLICE_BYTES)("text")
    )


def redact_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with its kind, e.g. ``<email>``. Overlapping spans are merged; null text stays null."""

    def redact(text: str | None, spans: list[dict]) -> str | None:
        pieces, cursor = [], 0
        for span in sorted(spans, key=lambda span: span["start"]):
            if span["start"] >= cursor:
                pieces += [text[cursor : span["start"]], f"<{span['kind']}>"]
            cursor = max(cursor, span["end"])
        return text and "".join([*pieces, text[cursor:]])

    @arrow_udf("string")
    def redact_all(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            list(map(redact, texts.to_pylist(), spans.to_pylist())), pa.string()
        )

    return redact_all(text, spans)


def tag_texts(
    tagger: Tagger, texts: Sequence[str], confidence: float
) -> list[list[tuple[str, int, int, bool]]]:
    """Return the PII spans of each text, in the format described in ``detect_pii``."""
    matches = list(map(pattern_spans, texts))
    tokens = _tokenize(texts)
    pattern_labels = _label_tokens(tokens, matches)
    marginals = skip_chain.compute_marginals(
        _build_graph(tokens, pattern_labels, tagger.vocabulary)[0], tagger.weights
    )[:, : len(pattern_labels)]
    tagged = np.flatnonzero(
        (marginals[1:].max(axis=0) >= confidence) & (pattern_labels == 0)
    )
    kinds = marginals[1:, tagged].argmax(axis=0)
    rows = tokens.text[tagged]
    is_span_start = run_start_mask(tagged - np.arange(len(tagged)), kinds, rows)

    spans_by_text = [[(*span, True) for span in spans] for spans in matches]
    for row, kind, first, last in zip(
        rows[is_span_start],
        kinds[is_span_start],
        tagged[is_span_start],
        tagged[np.roll(is_span_start, -1)],
    ):
        text_start = tokens.text_starts[row]
        spans_by_text[row].append(
            (
                KINDS[kind],
                int(tokens.start[first] - text_start),
                int(tokens.end[last] - text_start),
                False,
            )
        )
    return [
        sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))
        for spans in spans_by_text
    ]


def _class_bits(data: np.ndarray, classes: Sequence[str]) -> np.ndarray:
    """Map each byte to the bit flag of its character class, or 0 if it has none."""
    table = np.zeros(256, np.uint8)
    for bit, characters in enumerate(classes):
        table[list(characters.encode("latin-1"))] = 1 << bit
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def _tokenize(texts: Sequence[str]) -> _Tokens:
    data, offsets = to_ragged_buffer(pa.array(texts, pa.large_string()))
    classes = _class_bits(data, _TOKEN_CLASSES)
    is_alnum = classes & _LETTER_OR_DIGIT > 0
    is_joiner = np.roll(is_alnum, 1) & np.roll(is_alnum, -1) & (classes > 0)
    is_joiner[
        np.concatenate([offsets[offsets < len(data)], offsets[offsets > 0] - 1])
    ] = False
    in_token = is_alnum | is_joiner
    (starts, first_token), lengths = find_runs(in_token, offsets)
    capitalised = classes[starts] == _UPPER
    token_classes = np.bitwise_or.reduceat(classes * in_token, starts)
    gap_after = np.bitwise_or.reduceat(
        _class_bits(data, _GAP_CLASSES) * ~in_token, starts
    )
    gap_after[first_token[first_token > 0] - 1] = 0

    # Mentions are capitalised tokens and tokens containing a digit. Mention keys ignore case and joiners.
    lowered = lower_ascii(data)
    word_hashes = hash_spans(lowered, starts, lengths)
    mentions = np.flatnonzero(
        (capitalised | (token_classes & _DIGIT > 0)) & (lengths >= 3)
    )
    mention_keys = word_hashes[mentions]
    has_joiner = token_classes[mentions] > _LETTER_OR_DIGIT
    joined = mentions[has_joiner]
    positions = Ragged(
        concat_ranges(starts[joined], lengths[joined]),
        lengths_to_offsets(lengths[joined]),
    )
    alnum_offsets = lengths_to_offsets(
        Ragged(is_alnum[positions.values], positions.offsets).sums()
    )
    mention_keys[has_joiner] = hash_spans(
        lowered[positions.values[is_alnum[positions.values]]],
        alnum_offsets[:-1],
        np.diff(alnum_offsets),
    )

    # UTF-8 continuation bytes occur only inside tokens, so their count at a token's end equals that at the next start.
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    n_before = np.append(np.searchsorted(continuations, starts), len(continuations))
    start = starts - n_before[:-1]
    end = starts + lengths - n_before[1:]
    text_starts = offsets - np.searchsorted(continuations, offsets)
    text_ids = Ragged(starts, first_token).owners()
    shape = 2 * token_classes.astype(np.intp) + capitalised
    return _Tokens(
        text_starts,
        text_ids,
        start,
        end,
        word_hashes,
        shape,
        gap_after.astype(np.intp),
        mentions,
        mention_keys,
    )


def _label_tokens(
    tokens: _Tokens, spans_by_text: Sequence[Sequence[Span]]
) -> np.ndarray:
    """Return each token's label: that of the span it overlaps, or 0 if there is none."""
    labels = np.zeros(len(tokens.start), np.intp)
    for text_start, spans in zip(tokens.text_starts, spans_by_text):
        for kind, start, end in spans:
            first = np.searchsorted(tokens.end, text_start + start, side="right")
            labels[first : np.searchsorted(tokens.start, text_start + end)] = (
                KINDS.index(kind) + 1
            )
    return labels


def _build_graph(
    tokens: _Tokens, pattern_labels: np.ndarray, vocabulary: pd.Index
) -> tuple[skip_chain.Graph, int]:
    """Return the CRF graph (token nodes, then one hub per repeated value in a text) and the feature space size."""
    keys = (
        tokens.mention_keys
        + tokens.text[tokens.mentions].astype(np.uint64) * GOLDEN_RATIO_64
    )
    order = np.argsort(keys, kind="stable")
    is_group_start = run_start_mask(keys[order])
    is_repeated = ~(is_group_start & np.roll(is_group_start, -1))
    mentions = tokens.mentions[order][is_repeated]
    is_group_start = is_group_start[is_repeated]
    n_tokens = len(tokens.text)
    n_hubs = is_group_start.sum()

    word_ids = vocabulary.get_indexer(tokens.word)
    word_ids[word_ids < 0] = len(vocabulary)
    length_class = _LENGTH_CLASS.take(tokens.end - tokens.start, mode="clip")
    # Feature templates: (per-token values, cardinality, offsets relative to the current token).
    templates = (
        (word_ids, len(vocabulary) + 1, (-2, -1, 0, 1)),
        (tokens.shape, _N_SHAPES, (-1, 0, 1)),
        (
            tokens.shape + _N_SHAPES * length_class,
            _N_SHAPES * (_LENGTH_CLASS[-1] + 1),
            (0,),
        ),
        (tokens.gap_after, _N_GAPS, (-1, 0)),
        (pattern_labels, len(KINDS) + 1, (0,)),
    )
    feature_specs = [
        (values, n_values, offset)
        for values, n_values, offsets in templates
        for offset in offsets
    ]
    padded_text_ids = np.pad(tokens.text, 2, constant_values=-1)
    out_of_bounds = {
        offset: np.flatnonzero(padded_text_ids[2 + offset :][:n_tokens] != tokens.text)
        for offset in range(-2, 3)
    }
    features = np.empty((len(feature_specs), n_tokens + n_hubs), np.int32)
    n_features = 0
    for row, (values, n_values, offset) in zip(features, feature_specs):
        shifted = values[offset:] if offset >= 0 else values[:offset]
        row[max(-offset, 0) :][: len(shifted)] = shifted
        row[out_of_bounds[offset]] = n_values
        row[:n_tokens] += n_features
        n_features += int(n_values) + 1
    # All hubs share one set of feature ids, disjoint from the token features.
    features[:, n_tokens:] = n_features + np.arange(len(features))[:, None]
    breaks = np.append(out_of_bounds[1][:-1], n_tokens - 1 + np.arange(n_hubs))
    return skip_chain.Graph(
        features, breaks, n_tokens - 1 + np.cumsum(is_group_start), mentions
    ), n_features + len(features)
