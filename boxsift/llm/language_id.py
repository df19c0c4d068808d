"""Language identification with one Kneser-Ney character model per language.

Each text is assigned the language whose model gives the lowest cross-entropy (bits per character). The text is
rejected if that value is still well above the language's baseline, which is measured on held-out labelled texts.
"""

import pickle
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, length, row_number

from boxsift.llm import kneser_ney
from boxsift.llm.batches import to_python_strings, make_text_udf
from boxsift.llm.columns import expand_struct
from boxsift.llm.sampling import hash_to_unit_interval
from boxsift.operators.skew import join_summary
from boxsift.sources.scratch import materialize, temporary_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 500
PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, bits_per_char: double, rejected: boolean>"
)

# Lower bound on the rejection margin in bits per character, however uniform the calibration texts are.
MIN_MARGIN_BITS = 1.0
# At this length, sampling noise adds as much variance to a text's bits per character as topic and style do.
_SHORT_TEXT_LENGTH = 200
_CALIBRATION_MODULUS = 3
_SHARPNESS_GRID = 2.0 ** np.arange(-6, 2.5, 0.5)


class LanguageModels(NamedTuple):
    """Per-language models with their baseline bits per character and rejection margins."""

    order: int
    languages: Sequence[str]
    models: Sequence[list]
    usual_bits: np.ndarray
    margins: np.ndarray
    sharpness: float


@temporary_tables()
def fit_languages(
    labelled: DataFrame,
    order: int = 4,
    chars_per_language: int = 3_000_000,
    false_rejections: float = 0.001,
) -> LanguageModels:
    """Fit one model per language from ``text`` and ``lang``, skipping rows with a null language or no letters.

    Each language is fitted in its own task on a sample of whole, distinct texts, up to and including the text that
    reaches ``chars_per_language``. That limit and ``MAX_LANGUAGES`` bound the size of the models, which are collected
    and broadcast. A third of the sample is held out to calibrate the scores and to set the margins so that at most a
    ``false_rejections`` fraction of the held-out texts is rejected.
    """
    if order < 2:
        raise ValueError("The order of a character model must be at least 2.")
    sample_df = materialize(_sample_training_texts(labelled, chars_per_language))
    if (n_languages := sample_df.select("lang").distinct().count()) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has {n_languages} values, too many to be languages."
        )

    def fit_group(group: pa.Table) -> pa.Table:
        model = kneser_ney.fit_ngram_model(to_python_strings(group["text"]), order)
        return pa.table({"lang": group["lang"][:1], "model": [pickle.dumps(model)]})

    models_df = (
        sample_df.where(~col("set_aside"))
        .groupBy("lang")
        .applyInArrow(fit_group, "lang string, model binary")
    )
    models_by_lang = {
        lang: pickle.loads(model) for lang, model in sorted(models_df.collect())
    }
    return _calibrate(
        sample_df,
        order,
        list(models_by_lang),
        list(models_by_lang.values()),
        false_rejections,
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, ``bits_per_char`` and ``rejected`` to the documents.

    Prediction uses only the text, without truncation, and needs no shuffle. Texts that are null or have no letters are
    labelled ``und`` with score 0 and rejected. If no language was fitted, every text is ``und`` but only null or
    letterless texts are rejected. Ties go to the language that sorts first. Duplicate rows are preserved, and empty
    input returns no rows.
    """
    return expand_struct(docs, _prediction_column(docs, models))


def drop_rejected(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Filter out the documents that ``identify_languages`` rejects, leaving the rest unchanged."""
    return docs.where(~_prediction_column(docs, models)["rejected"])


def predict(models: LanguageModels, texts: Sequence[str]) -> pa.StructArray:
    has_letter = np.array([any(map(str.isalpha, text)) for text in texts], bool)
    is_scored = has_letter & bool(models.languages)
    best_idx, (score, bits), rejected = (
        np.zeros(len(texts), int),
        np.zeros((2, len(texts))),
        ~has_letter,
    )
    if models.languages:
        entropies, lengths = kneser_ney.cross_entropies(
            models.models, texts, models.order
        )
        best_idx = entropies.argmin(axis=1)
        bits = entropies.min(axis=1)
        score = _probabilities(entropies, lengths, models.sharpness).max(axis=1)
        rejected |= (
            _excess_bits(bits, models.usual_bits[best_idx], lengths)
            > models.margins[best_idx]
        )
    labels = pa.array([*models.languages, UNDETERMINED]).take(
        np.where(is_scored, best_idx, len(models.languages))
    )
    return pa.StructArray.from_arrays(
        [
            labels,
            np.where(is_scored, score, 0.0),
            pa.array(bits, mask=~is_scored),
            rejected,
        ],
        ["lang_pred", "score", "bits_per_char", "rejected"],
    )


def _prediction_column(docs: DataFrame, models: LanguageModels) -> Column:
    broadcast_models = docs.sparkSession.sparkContext.broadcast(tuple(models))

    def make_predictor() -> Callable[[pa.Array], pa.Array]:
        return lambda texts: predict(
            LanguageModels(*broadcast_models.value), to_python_strings(texts)
        )

    return make_text_udf(make_predictor, PREDICTION_SCHEMA)("text")


def _sample_training_texts(labelled: DataFrame, chars_per_language: int) -> DataFrame:
    """Sample texts per language in hash order. A pre-filter at the scan keeps about twice the required amount."""
    texts_df = labelled.select("lang", "text").where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    sizes_df = texts_df.groupBy("lang").agg(
        F.sum(length("text")).alias("all_chars"), count("*").alias("n_texts")
    )
    sample_key = hash_to_unit_interval("text")
    sample_fraction = greatest(
        2 * chars_per_language / col("all_chars"), 64 / col("n_texts")
    )
    lang_window = Window.partitionBy("lang").orderBy(sample_key, "text")
    chars_before = F.sum(length("text")).over(lang_window) - length("text")
    return (
        join_summary(texts_df, sizes_df, "lang")
        .where(sample_key <= sample_fraction)
        .select("lang", "text")
        .distinct()
        .withColumns(
            {"chars_before": chars_before, "place": row_number().over(lang_window)}
        )
        .where(col("chars_before") < chars_per_language)
        .select(
            "lang",
            "text",
            (col("place") % _CALIBRATION_MODULUS == 0).alias("set_aside"),
        )
    )


def _calibrate(
    sample_df: DataFrame,
    order: int,
    languages: list[str],
    models: list[list],
    false_rejections: float,
) -> LanguageModels:
    """Calibrate baselines, margins and sharpness on held-out texts. A language with none gets an infinite margin."""
    baseline_bits = np.zeros(len(languages))
    margins = np.full(len(languages), np.inf)
    broadcast_models = sample_df.sparkSession.sparkContext.broadcast(models)

    def score_texts(texts: pa.Array) -> pa.Array:
        entropies, lengths = kneser_ney.cross_entropies(
            broadcast_models.value, to_python_strings(texts), order
        )
        return pa.array(np.column_stack([lengths, entropies]).tolist())

    metrics_col = make_text_udf(lambda: score_texts, "array<double>")("text")
    rows = sorted(sample_df.where("set_aside").select("lang", metrics_col).collect())
    if not rows:
        return LanguageModels(order, languages, models, baseline_bits, margins, 1.0)
    labels = np.searchsorted(languages, [lang for lang, _ in rows])
    metrics = np.array([row for _, row in rows])
    lengths, entropies = metrics[:, 0], metrics[:, 1:]
    for lang_idx in np.unique(labels):
        bits = entropies[labels == lang_idx, lang_idx]
        baseline_bits[lang_idx] = np.median(bits)
        excess = _excess_bits(
            bits, baseline_bits[lang_idx], lengths[labels == lang_idx]
        )
        margins[lang_idx] = max(
            np.quantile(excess, 1 - false_rejections, method="higher"), MIN_MARGIN_BITS
        )

    def squared_error(sharpness: float) -> float:
        return np.square(
            _probabilities(entropies, lengths, sharpness)
            - np.eye(len(languages))[labels]
        ).sum()

    return LanguageModels(
        order,
        languages,
        models,
        baseline_bits,
        margins,
        min(_SHARPNESS_GRID, key=squared_error),
    )


def _excess_bits(
    bits: np.ndarray, baseline_bits: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the bits per character above the baseline, scaled down for short texts, which have higher variance."""
    return (bits - baseline_bits) * np.sqrt(lengths / (lengths + _SHORT_TEXT_LENGTH))


def _probabilities(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    weights = np.exp(
        (entropies.min(axis=1, keepdims=True) - entropies)
        * sharpness
        * np.sqrt(lengths)[:, None]
    )
    return weights / weights.sum(axis=1, keepdims=True)
