"""Count the tokens a unigram tokenizer would produce, without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word, and a Viterbi pass tracks only the best score and
the piece count at each position, with no backpointers or token IDs. The rules match the ``Unigram`` model with the
``Metaspace`` pre-tokenizer in the ``tokenizers`` library:

- each space starts a word and is encoded as U+2581, and a leading space is added if the text has none;
- scores are summed in double precision, and ties go to the path whose last piece starts first;
- an out-of-vocabulary character scores ten below the lowest-scoring piece;
- with byte fallback it counts as one token per UTF-8 byte; otherwise a run of such characters is one token.
"""

import json
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from boxsift.llm.batches import (
    SPACE,
    Ragged,
    to_ragged_buffer,
    dictionary_encode_words,
    memoize_batched,
    make_text_udf,
)

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0

_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their log probabilities. Control tokens are excluded, so they tokenize as plain text."""

    scores: Mapping[str, float]
    byte_fallback: bool = False


def read_vocabulary(path: str) -> UnigramVocabulary:
    """Read the vocabulary from a SentencePiece ``.model`` file or a ``tokenizers`` unigram ``.json`` file.

    A SentencePiece BPE model stores ranks instead of probabilities. These are converted to probabilities using
    Zipf's law, so the resulting counts are those of a unigram tokenizer with the same pieces.
    """
    if path.endswith(".json"):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model, special_tokens = config["model"], {
            token["content"] for token in config["added_tokens"]
        }
        if model.get("type") != "Unigram":
            raise ValueError(f"{path} does not hold a unigram model.")
        scores = {
            piece: score
            for piece, score in model["vocab"]
            if piece not in special_tokens
        }
        return UnigramVocabulary(scores, model.get("byte_fallback", False))

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    non_text_checks = model.is_control, model.is_unknown, model.is_unused, model.is_byte
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in non_text_checks)
    ]
    scores = [model.get_score(i) for i in ids]
    if all(score.is_integer() for score in scores):
        harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
        scores = [-math.log(rank * harmonic_sum) for rank in range(1, len(ids) + 1)]
    pieces = dict(zip(map(model.id_to_piece, ids), scores))
    return UnigramVocabulary(pieces, any(map(model.is_byte, range(len(model)))))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of each document's full text, or 0 if the text is null or empty.

    Requires no shuffle. Rows are counted independently of their ID, so duplicates are preserved and empty input
    returns no rows. Texts are not normalised first. Each task segments each distinct word only once.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (dict(vocabulary.scores), vocabulary.byte_fallback)
    )

    def make_batch_counter() -> Callable[[pa.Array], pa.Array]:
        count_word = make_word_token_counter(UnigramVocabulary(*broadcast_vocab.value))
        count_words = memoize_batched(
            lambda words: [
                count_word(WORD_START + word.decode(errors="replace").removeprefix(" "))
                for word in words
            ]
        )

        def count_texts(texts: pa.Array) -> pa.Array:
            text_buffer = to_ragged_buffer(pc.replace_substring(texts, WORD_START, " "))
            words, word_ids = dictionary_encode_words(
                text_buffer, text_buffer.values == SPACE
            )
            return pa.array(
                Ragged(
                    np.array(count_words(words), np.int64)[word_ids.values],
                    word_ids.offsets,
                ).sums()
            )

        return count_texts

    return docs.withColumn(
        "n_tokens", make_text_udf(make_batch_counter, "bigint", _SLICE_BYTES)("text")
    )


def make_word_token_counter(vocabulary: UnigramVocabulary) -> Callable[[str], int]:
    """Return a function that counts the tokens in a word's highest-scoring segmentation."""
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary.scores.items():
        automaton.add_word(piece, (len(piece), score, 1))
    automaton.make_automaton()
    alphabet = frozenset(piece for piece in vocabulary.scores if len(piece) == 1)
    unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY

    def match_unknown_characters(word: str) -> list[tuple]:
        """Return matches for unknown characters. A count of 0 marks a token that merges with a preceding unknown."""
        return [
            (
                end,
                (
                    1,
                    unknown_score,
                    len(character.encode()) if vocabulary.byte_fallback else 0,
                ),
            )
            for end, character in enumerate(word)
            if character not in alphabet
        ]

    def count_word(word: str) -> int:
        # Matches are ordered by end position, longest first. Tie-breaking depends on this order.
        matches = automaton.iter(word)
        if not alphabet.issuperset(word):
            matches = sorted(
                [*matches, *match_unknown_characters(word)], key=lambda match: match[0]
            )
        # Entry i holds the best path up to and including character i. The sentinel at index -1 is the empty path.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * len(best_scores)
        last_count = [1] * len(best_scores)
        for end, (length, score, n_tokens) in matches:
            prev_end = end - length
            score += best_scores[prev_end]
            if score > best_scores[end]:
                best_scores[end] = score
                counts[end] = counts[prev_end] + (n_tokens or last_count[prev_end])
                last_count[end] = n_tokens
        return counts[len(word) - 1]

    return count_word
