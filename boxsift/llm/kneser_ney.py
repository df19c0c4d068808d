"""Interpolated Kneser-Ney character models, stored as sorted arrays of n-gram hashes (Chen and Goodman, 1999)."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from boxsift.llm.batches import (
    GOLDEN_RATIO_64,
    NEWLINE,
    SPACE,
    Ragged,
    fold,
    lengths_to_offsets,
    mix64,
)

# Unigrams back off to a uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16


class NGrams(NamedTuple):
    """The distinct n-grams in a batch of texts, with each text encoded in ``uses`` as indices into them.

    Row ``k`` of ``events`` holds the hash of the last ``k + 1`` characters of each n-gram. Row ``k`` of ``contexts``
    holds the hash of the same suffix without its final character.
    """

    events: np.ndarray
    contexts: np.ndarray
    uses: Ragged


def extract_ngrams(texts: Sequence[str], order: int) -> NGrams:
    """Extract lowercased character n-grams, collapsing non-letters to one space. Texts without letters yield none."""
    padding = "\n" * (order - 1) + " "
    code_points = fold(
        "".join(padding + text.replace("\n", " ") + " " for text in texts),
        _letter_or_space,
    )
    is_padding = code_points == NEWLINE
    starts = np.flatnonzero(is_padding)[order - 2 :: order - 1] + 2
    is_padding[starts - 1] = True
    positions = np.flatnonzero(~is_padding)

    points_u64 = code_points.astype(np.uint64)
    rolling_hashes = np.zeros(len(points_u64), np.uint64)
    for lag in range(order):
        rolling_hashes[order - 1 :] += points_u64[
            order - 1 - lag : len(points_u64) - lag
        ]
        rolling_hashes *= GOLDEN_RATIO_64
    encoded = pa.array(rolling_hashes[positions]).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy().astype(np.intp)
    ngram_ends = np.empty(len(encoded.dictionary), np.intp)
    ngram_ends[ngram_ids] = positions

    def hash_suffixes(end_positions: np.ndarray, max_length: int) -> list[np.ndarray]:
        hashes = [np.zeros(len(end_positions), np.uint64)]
        for lag in range(max_length):
            hashes.append(mix64(hashes[-1] + points_u64[end_positions - lag]))
        return hashes

    lengths = np.diff(starts, append=len(code_points) + order) - order
    events = hash_suffixes(ngram_ends, order)[1:]
    contexts = hash_suffixes(ngram_ends - 1, order - 1)
    return NGrams(
        np.array(events),
        np.array(contexts),
        Ragged(ngram_ids, lengths_to_offsets(lengths)),
    )


def fit_ngram_model(texts: Sequence[str], order: int) -> list[dict[str, np.ndarray]]:
    """Fit a model with one table per order from 1: sorted ``events`` and ``contexts`` hashes and their costs in bits.

    An event's cost is the negative log2 of its fully interpolated probability, and a context's is that of its backoff
    weight. Lower orders use continuation counts (the number of distinct preceding characters) instead of raw counts.
    """
    events, contexts, occurrences = extract_ngrams(texts, order)
    unique_events = [
        np.unique(hashes, return_index=True, return_inverse=True) for hashes in events
    ]
    lower_order_probs = np.full(events.shape[1], 1 / ALPHABET_SIZE)
    model = []
    for level, (hashes, first_idx, event_ids) in enumerate(unique_events):
        ngram_ids = (
            unique_events[level + 1][1] if level + 1 < order else occurrences.values
        )
        counts = np.bincount(event_ids[ngram_ids], minlength=len(hashes))
        n_singletons = np.count_nonzero(counts == 1)
        n_doubletons = np.count_nonzero(counts == 2)
        discount = np.clip(
            n_singletons / max(n_singletons + 2 * n_doubletons, 1), 0.1, 0.9
        )
        context_hashes, context_ids = np.unique(
            contexts[level][first_idx], return_inverse=True
        )
        totals = np.bincount(context_ids, counts)
        backoff_weights = discount * np.bincount(context_ids) / totals
        probs = (counts - discount) / totals[context_ids] + backoff_weights[
            context_ids
        ] * lower_order_probs[first_idx]
        lower_order_probs = probs[event_ids]
        model.append(
            {
                "events": hashes,
                "event_bits": -np.log2(probs).astype(np.float32),
                "contexts": context_hashes,
                "context_bits": -np.log2(backoff_weights).astype(np.float32),
            }
        )
    return model


def cross_entropies(
    models: Sequence[list], texts: Sequence[str], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits per character of each text under each model, and the number of characters scored per text."""
    ngrams = extract_ngrams(texts, order)
    lengths = ngrams.uses.lengths
    entropies = np.empty((len(texts), len(models)))
    for model_idx, model in enumerate(models):
        bits = Ragged(
            ngram_cost_bits(model, ngrams)[ngrams.uses.values], ngrams.uses.offsets
        ).sums(np.float64)
        entropies[:, model_idx] = bits / np.maximum(lengths, 1)
    return entropies, lengths


def ngram_cost_bits(model: list[dict[str, np.ndarray]], ngrams: NGrams) -> np.ndarray:
    """Return each distinct n-gram's cost: its longest known suffix's cost plus the backoff costs of longer contexts."""
    bits = np.zeros(ngrams.events.shape[1])
    unmatched = np.arange(len(bits))
    for level, table in reversed(list(enumerate(model))):
        found, indices = _lookup_hashes(
            table["events"], ngrams.events[level][unmatched]
        )
        bits[unmatched[found]] += table["event_bits"][indices]
        unmatched = unmatched[~found]
        found, indices = _lookup_hashes(
            table["contexts"], ngrams.contexts[level][unmatched]
        )
        bits[unmatched[found]] += table["context_bits"][indices]
    bits[unmatched] += np.log2(ALPHABET_SIZE)
    return bits


def _lookup_hashes(
    sorted_hashes: np.ndarray, query_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_hashes, query_hashes), len(sorted_hashes) - 1
    )
    found = sorted_hashes[indices] == query_hashes
    return found, indices[found]


def _letter_or_space(character: str) -> str:
    if unicodedata.category(character)[0] in "LM":
        return character.lower()[0]
    return character if ord(character) == NEWLINE else chr(SPACE)
