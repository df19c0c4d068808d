"""Batch encoding of texts to token ids with the ``tokenizers`` library."""

import json
from array import array
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from boxsift.llm.batches import (
    NEWLINE,
    SPACE,
    Ragged,
    to_ragged_buffer,
    split_into_words,
    lengths_to_offsets,
    to_python_strings,
)

# Byte-level tokenizers map these bytes to themselves, and the rest to consecutive code points from U+0100.
_VISIBLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_HIDDEN_BYTES = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
_BYTE_ALPHABET = [
    byte if byte in _VISIBLE_BYTES else 0x100 + _HIDDEN_BYTES.index(byte)
    for byte in range(256)
]

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]

# This byte never occurs in UTF-8, so a vocabulary trained on text has no merges that include it.
_SEPARATOR = 0xFF

_WORDS_PER_CALL = 128
_MAX_KNOWN_WORDS = 250_000


def supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, which encodes each word independently of its context."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            f"{token['content']}a".removeprefix(" ").isalpha()
            for token in config["added_tokens"]
        )
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and [token for token in model["vocab"] if chr(_SEPARATOR) in token]
        == [chr(_SEPARATOR)]
    )


def make_text_encoder(
    tokenizer: Tokenizer, per_word: bool, id_type: str
) -> Callable[[pa.Array], Ragged]:
    """Build a function that returns ``encode(text, add_special_tokens=False).ids`` per text, treating null as empty.

    With ``per_word``, each distinct word in a batch is encoded once. The first words seen, which tend to include the
    frequent ones, are cached for later batches. ``id_type`` is "H" for 16-bit ids or "I" for 32-bit ids.
    """
    tokenizer.no_truncation()
    tokenizer.no_padding()
    bare_tokenizer = Tokenizer(tokenizer.model)
    added_tokens = [
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    cached_words = cached_ids = pa.array([], pa.binary())

    def encode(texts: pa.Array) -> Ragged:
        rows = [
            array(id_type, tokenizer.encode(text, add_special_tokens=False).ids)
            for text in to_python_strings(texts)
        ]
        return Ragged(
            np.frombuffer(b"".join(rows), id_type),
            lengths_to_offsets(np.fromiter(map(len, rows), int)),
        )

    def encode_per_word(texts: pa.Array) -> Ragged:
        nonlocal cached_words, cached_ids
        text_bytes, n_cached = to_ragged_buffer(texts), len(cached_words)
        words, word_offsets = split_into_words(
            text_bytes, _guaranteed_token_starts(text_bytes, added_tokens)
        )
        # Dictionary indices are assigned in order of first appearance, so cached words keep theirs.
        dict_encoded = pa.concat_arrays([cached_words, words]).dictionary_encode()
        new_words = dict_encoded.dictionary[n_cached:]
        # The pre-tokenizer never splits an alphabetic word, so these can go straight to the model.
        is_alpha = pc.match_substring_regex(
            new_words.view(pa.string()), r"^ ?\pL+$"
        ).to_numpy(zero_copy_only=False)
        alpha_ids = _encode_words(
            bare_tokenizer, to_ragged_buffer(new_words.filter(is_alpha)), id_type
        ).to_binary()
        ids = pa.concat_arrays(
            [cached_ids, alpha_ids, encode(new_words.filter(~is_alpha)).to_binary()]
        )
        new_rows = (
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_ids) + np.cumsum(~is_alpha)
            )
            + n_cached
            - 1
        )
        rows = np.append(np.arange(n_cached), new_rows)[
            dict_encoded.indices.to_numpy()[n_cached:]
        ]
        cached_words = pa.concat_arrays([cached_words, new_words.filter(is_alpha)])[
            :_MAX_KNOWN_WORDS
        ]
        cached_ids = ids[: len(cached_words)]
        ids_per_word = to_ragged_buffer(ids, id_type).take(rows)
        return Ragged(ids_per_word.values, ids_per_word.offsets[word_offsets])

    return encode_per_word if per_word else encode


def _encode_words(bare_tokenizer: Tokenizer, words: Ragged, id_type: str) -> Ragged:
    """Return the token ids of each word. Words are joined into batches, which is far cheaper than one call per word."""
    delimited = np.insert(words.values, words.offsets[1:], _SEPARATOR)
    text = np.array(_BYTE_ALPHABET, "<u2")[delimited].tobytes().decode("utf-16-le")
    starts = (words.offsets + np.arange(len(words.offsets)))[::_WORDS_PER_CALL].tolist()
    id_buffer = array(id_type)
    for start, stop in pairwise([*starts, len(text)]):
        id_buffer.fromlist(bare_tokenizer.encode_batch_fast([text[start:stop]])[0].ids)
    ids = np.frombuffer(id_buffer, id_type)
    ends = np.flatnonzero(ids == bare_tokenizer.token_to_id(chr(_SEPARATOR)))
    return Ragged(np.delete(ids, ends), np.append(0, ends - np.arange(len(ends))))


def _guaranteed_token_starts(texts: Ragged, added_tokens: list[bytes]) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level pre-tokenizer always splits.

    These are a space followed by non-whitespace, non-whitespace after a single line feed, and an ASCII non-letter
    after an ASCII letter. Nothing is marked in texts that contain an added token.
    """
    data = texts.values
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_non_space = np.logical_and.reduce(
        [data > SPACE, *(data != lead for lead in _WIDE_SPACE_LEADS)]
    )
    starts = np.zeros(len(data), bool)
    starts[:-1] = (data[:-1] == SPACE) & is_non_space[1:]
    starts[1:] |= (
        (data[:-1] == NEWLINE)
        & is_non_space[1:]
        & np.roll(is_non_space & (data < 0x80), 2)[1:]
    )
    starts[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    for row in range(len(texts.offsets) - 1):
        if any(map(texts.row(row).tobytes().__contains__, added_tokens)):
            starts[texts.offsets[row] : texts.offsets[row + 1]] = False
    return starts
