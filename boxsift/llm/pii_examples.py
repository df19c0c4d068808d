"""Synthetic training examples for the PII tagger, for corpora without annotated spans.

Fake values are injected into sampled texts: once after a cue phrase, and optionally again without one. Hard
negatives in the same formats are injected the same way in neutral contexts and left unlabelled. This forces the
tagger to rely on context and to propagate labels between mentions.
"""

import random
import re
import string
from collections.abc import Sequence

from boxsift.llm.pii_patterns import Span, luhn_sum, pattern_spans

# Contexts that mark a value as PII, in English, German, French and Spanish.
CUE_TEMPLATES = {
    "name": (
        "Mr. {}",
        "Mrs. {}",
        "Ms. {}",
        "Dr. {}",
        "Prof. {}",
        "Dear {},",
        "my name is {}",
        "Name: {}",
        "Regards, {}",
        "Herr {}",
        "Frau {}",
        "Monsieur {}",
        "Madame {}",
        "Señor {}",
        "Señora {}",
    ),
    "secret": (
        "password: {}",
        "password is {}",
        'token = "{}"',
        "api_key={}",
        'secret: "{}"',
        "Bearer {}",
        "Passwort: {}",
        "contraseña: {}",
    ),
    "phone": (
        "phone: {}",
        "Tel. {}",
        "call {}",
        "mobile {}",
        "fax {}",
        "Telefon {}",
        "téléphone {}",
        "teléfono {}",
    ),
    "card": (
        "card {}",
        "card number {}",
        "Visa {}",
        "Amex {}",
        "Kreditkarte {}",
        "tarjeta {}",
    ),
}
NEUTRAL_TEMPLATES = (
    "{}",
    "{}",
    "{}",
    "{},",
    "{}.",
    '"{}"',
    "in {}",
    "is {}",
    "order {}",
    "commit {}",
    "id: {}",
    'x = "{}"',
)

_MIN_WORDS = 40
_INJECTIONS_PER_TEXT = 5
_HIGH_REPEAT_COUNT = 50
_HIGH_REPEAT_FRACTION = 0.01


def generate_synthetic_examples(
    texts: Sequence[str], n_examples: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``(text, spans)`` examples whose spans cover the injected PII and all pattern matches.

    Texts that already contain a cue are skipped, because the value after the cue would be unlabelled.
    """
    rng = random.Random(seed)
    cue_prefixes = "|".join(
        re.escape(cue.split("{}")[0]) for cues in CUE_TEMPLATES.values() for cue in cues
    )
    texts = [
        text
        for text in texts
        if not re.search(rf"\b(?:{cue_prefixes})", text, re.IGNORECASE)
    ]
    return [
        _inject_pii(texts[i % len(texts)] if texts else "", rng)
        for i in range(n_examples)
    ]


def _inject_pii(text: str, rng: random.Random) -> tuple[str, list[Span]]:
    words = text.split(" ")
    words += [_random_word(rng) for _ in range(_MIN_WORDS - len(words))]
    for extra in _random_pattern_value(rng), _random_heading(rng):
        words.insert(rng.randrange(len(words)), extra)
    segments = [(word, "", "", None) for word in words]
    for kind in rng.choices(
        list(CUE_TEMPLATES),
        list(map(len, CUE_TEMPLATES.values())),
        k=_INJECTIONS_PER_TEXT,
    ):
        value = _value(kind, rng)
        label = kind if rng.random() < 0.5 else None
        prefix, suffix = rng.choice(
            CUE_TEMPLATES[kind] if label else NEUTRAL_TEMPLATES
        ).split("{}")
        segments.insert(rng.randrange(len(segments)), (prefix, value, suffix, label))
        n_repeats = rng.choice((0, 0, 1, 1, 2, 3 if label else 9))
        for _ in range(
            _HIGH_REPEAT_COUNT if rng.random() < _HIGH_REPEAT_FRACTION else n_repeats
        ):
            mention = (
                "",
                _random_mention_variant(kind, value, rng),
                rng.choice(("", "", ",", ".")),
                label,
            )
            segments.insert(rng.randrange(len(segments)), mention)

    result, spans = "", []
    for prefix, value, suffix, label in segments:
        if label:
            spans.append(
                Span(
                    label,
                    len(result) + len(prefix),
                    len(result) + len(prefix) + len(value),
                )
            )
        result += f"{prefix}{value}{suffix} "
    return result, spans + pattern_spans(result)


def _value(kind: str, rng: random.Random) -> str:
    if kind == "name":
        return " ".join(
            _random_word(rng).capitalize() for _ in range(rng.choice((1, 2)))
        )
    if kind == "secret":
        alphabet = rng.choice(
            ("0123456789abcdef", string.ascii_letters + string.digits)
        )
        return "".join(
            rng.choices(alphabet, k=rng.choice((8, 12, 20, 32, 40)))
        ) + rng.choice(string.digits)
    if kind == "phone":
        return _fill_random_digits(
            rng.choice(
                (
                    "###-###-####",
                    "###.###.####",
                    "(###) ###-####",
                    "0## #######",
                    "###-####",
                )
            ),
            rng,
        )
    return _fill_random_digits(
        rng.choice(
            ("###############", "#### ###### #####", "####-####-####-####", "#" * 16)
        ),
        rng,
    )


def _random_mention_variant(kind: str, value: str, rng: random.Random) -> str:
    """Return the value unchanged, one part of a name, or a number with different separators."""
    variants = (
        value.split(" ")
        if kind == "name"
        else [value.replace("-", "."), value.replace("-", "")]
    )
    return rng.choice([value, *variants])


def _random_pattern_value(rng: random.Random) -> str:
    """Generate a value that matches one of the PII patterns."""
    card = _fill_random_digits("4" + "#" * 14, rng)
    return rng.choice(
        (
            f"{_random_word(rng)}.{_random_word(rng)}@{_random_word(rng)}.example",
            ".".join(str(rng.randrange(256)) for _ in range(4)),
            card + str(-luhn_sum(card + "0") % 10),
            _fill_random_digits(
                rng.choice(("+# (###) ###-####", "+## ### #######")), rng
            ),
        )
    )


def _random_heading(rng: random.Random) -> str:
    """Generate capitalised words that are not names, as negative examples."""
    words = [_random_word(rng).capitalize() for _ in range(rng.randint(1, 6))]
    return rng.choice((" ", " ", ", ")).join(rng.choices(words, k=rng.randint(3, 12)))


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase + "é", k=rng.randint(3, 11)))


def _fill_random_digits(template: str, rng: random.Random) -> str:
    return "".join(
        rng.choice(string.digits) if character == "#" else character
        for character in template
    )
