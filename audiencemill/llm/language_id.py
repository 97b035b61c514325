"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed byte n-grams. A document is split into short
spans, each assumed to be drawn from one language in a mixture. Expectation maximisation (EM)
estimates the mixture proportions, and a language is added only if it improves the likelihood by
more than a penalty (following Lui, Lau and Baldwin, 2014). Training shuffles only aggregated
counts, and prediction requires no shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencemill.llm.frames import unique_column_name, sanitize_text, expand_struct
from audiencemill.llm.text_arrays import (
    TextBuffer,
    sizes_to_bounds,
    byte_lookup_table,
    bounds_to_segment_ids,
    apply_text_udf,
    segment_sums,
    slice_batches,
)
from audiencemill.operators.columns import column

log = logging.getLogger(__name__)

UNDETERMINED = "und"
# The model stores NUM_FEATURES weights per language, so these limits cap its size at 256 MB.
NUM_FEATURES = 1 << 17
MAX_LANGUAGES = 500

_NGRAM_ORDERS = (1, 2, 3, 4)
_SPAN_BYTES = 32
_SPANS_PER_BATCH = 2048
_SMOOTHING = 0.01
_EM_STEPS = 12
# Each extra language must improve the log likelihood by this many nats plus 0.5 * log(span count).
_PENALTY = 12.0

_SPACE = 0x20
_IS_LETTER_BYTE = byte_lookup_table(
    [*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]
)
_LETTER_OR_SPACE_TABLE = np.where(_IS_LETTER_BYTE, np.arange(256), _SPACE).astype(
    np.uint8
)
_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, languages ARRAY<STRUCT<lang: STRING, proportion: DOUBLE>>"


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in code point order and their ``log_probs[feature, language]`` matrix."""

    languages: tuple[str, ...]
    log_probs: np.ndarray


def fit_language_model(
    docs: DataFrame, text_column: str = "text", label_column: str = "lang"
) -> LanguageModel:
    """Fit a language model from n-gram counts over the full text of each labelled document.

    Rows with no label or no letters are ignored, and duplicate rows are counted each time. Empty
    input produces a model with no languages.
    """
    labelled_df = docs.select(
        sanitize_text(text_column).alias("text"),
        column(label_column).cast("string").alias("lang"),
    ).dropna(subset="lang")
    labels = labelled_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"Cannot learn more than {MAX_LANGUAGES} languages")
    languages = sorted(row.lang for row in labels)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in slice_batches(batches):
            lang_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for lang_id in np.unique(lang_ids).tolist():
                lang_counts = counts.setdefault(
                    lang_id, np.zeros(NUM_FEATURES, np.int64)
                )
                for features in _iter_ngram_features(
                    _split_into_spans(batch["text"].filter(lang_ids == lang_id))[0]
                ):
                    lang_counts += np.bincount(features.ravel(), minlength=NUM_FEATURES)
        for lang_id, lang_counts in counts.items():
            seen = np.flatnonzero(lang_counts[1:]) + 1
            yield pa.record_batch(
                {"cell": seen * len(languages) + lang_id, "times": lang_counts[seen]}
            )

    cell_counts = labelled_df.mapInArrow(
        count_ngrams, "cell BIGINT, times BIGINT"
    ).groupBy("cell")
    cell_counts = cell_counts.agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros((NUM_FEATURES, len(languages)))
    counts.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["times"].to_numpy()
    has_ngrams = counts.any(axis=0)
    trained_languages = tuple(
        lang for lang, is_trained in zip(languages, has_ngrams) if is_trained
    )
    return LanguageModel(trained_languages, _smoothed_log_probs(counts[:, has_ngrams]))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its ``score``, and the detected ``languages`` with their proportions.

    ``lang_pred`` is the language with the largest proportion, with ties broken by code point order.
    ``score`` is that proportion for multilingual text, and the language's probability otherwise.
    Text that is null or has no letters is labelled ``und`` with a score of 0, as is all text if the
    model has no languages. Rows are scored independently, without truncation. Existing columns with
    the output names are overwritten, and empty input produces empty output.
    """

    def predict(texts: pa.Array) -> pa.Array:
        is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_scorable = is_scorable & bool(model.languages)
        proportions = np.zeros((len(texts), len(model.languages) + 1))
        scores = np.zeros(len(texts))
        if is_scorable.any():
            log_likelihoods, bounds = _span_log_likelihoods(
                texts.filter(is_scorable), model.log_probs
            )
            proportions[is_scorable, 1:], scores[is_scorable] = infer_mixtures(
                log_likelihoods, bounds
            )
        labels = pa.array([UNDETERMINED, *model.languages])
        text_ids, lang_ids = np.nonzero(proportions)
        order = np.lexsort((-proportions[text_ids, lang_ids], text_ids))
        components = pa.StructArray.from_arrays(
            [labels.take(lang_ids[order]), proportions[text_ids, lang_ids][order]],
            ["lang", "proportion"],
        )
        mixtures = pa.ListArray.from_arrays(
            sizes_to_bounds((proportions > 0).sum(axis=1)), components
        )
        return pa.StructArray.from_arrays(
            [labels.take(proportions.argmax(axis=1)), scores, mixtures],
            ["lang_pred", "score", "languages"],
        )

    return expand_struct(
        docs, apply_text_udf(predict, _PREDICTION_SCHEMA, sanitize_text(text_column))
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.6,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose dominant language scores at least ``min_score``.

    A model with no languages cannot score any text. In that case only rows whose text is null or
    has no letters are dropped, so that an unlabelled corpus is not filtered out entirely.
    """
    if not model.languages:
        log.warning("No language was learned; only texts without a letter are dropped")
        return docs.filter(sanitize_text(text_column).rlike(r"\p{L}"))
    row_column = unique_column_name(docs, "_row")
    row_struct = F.struct(*map(column, docs.columns)).alias(row_column)
    scored_df = identify_languages(
        docs.select(row_struct, sanitize_text(text_column).alias("text")), model
    )
    is_confident = (F.col("score") >= min_score) & (F.size("languages") > 0)
    return scored_df.filter(is_confident).select(f"{row_column}.*")


def infer_mixtures(
    log_likelihoods: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each text's language proportions and score from ``log_likelihoods[span, language]``.

    Candidate language sets are nested: languages are added in descending order of their proportion
    in a mixture of all languages. The set with the highest penalised likelihood is selected, with
    no limit on its size. The search stops early for a text only when no mixture could offset the
    penalty for another language.
    """
    log_likelihoods = log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    monolingual_ll = segment_sums(log_likelihoods, bounds)
    best_ll = monolingual_ll.max(axis=1)
    best_proportions = np.eye(monolingual_ll.shape[1])[monolingual_ll.argmax(axis=1)]
    scores = 1 / np.exp(monolingual_ll - best_ll[:, None]).sum(axis=1)

    # Assigning each span its most likely language scores 0 here, an upper bound for any mixture.
    penalty = _PENALTY + 0.5 * np.log(np.diff(bounds))
    may_be_mixed = best_ll + penalty < 0
    if not may_be_mixed.any():
        return best_proportions, scores
    active_ids = np.flatnonzero(may_be_mixed)
    likelihoods = (
        np.exp(
            log_likelihoods[may_be_mixed[bounds_to_segment_ids(bounds)]].astype(float)
        )
        + 1e-30
    )
    bounds = sizes_to_bounds(np.diff(bounds)[active_ids])
    full_mixture, _ = _run_em(
        likelihoods, bounds, np.ones((len(active_ids), monolingual_ll.shape[1]))
    )
    ranks = np.argsort(np.argsort(-full_mixture, axis=1, kind="stable"), axis=1)
    upper_bound = _ceiling(likelihoods, bounds, full_mixture)
    for num_languages in range(2, monolingual_ll.shape[1] + 1):
        can_improve = (
            best_ll[active_ids] + (num_languages - 1) * penalty[active_ids]
            < upper_bound
        )
        if not can_improve.any():
            break
        likelihoods = likelihoods[can_improve[bounds_to_segment_ids(bounds)]]
        bounds = sizes_to_bounds(np.diff(bounds)[can_improve])
        active_ids, full_mixture, ranks, upper_bound = (
            arr[can_improve] for arr in (active_ids, full_mixture, ranks, upper_bound)
        )
        proportions, mixture_ll = _run_em(
            likelihoods, bounds, full_mixture * (ranks < num_languages)
        )
        mixture_ll -= (num_languages - 1) * penalty[active_ids]
        improved = mixture_ll > best_ll[active_ids]
        best_ll[active_ids[improved]], best_proportions[active_ids[improved]] = (
            mixture_ll[improved],
            proportions[improved],
        )
        scores[active_ids[improved]] = proportions[improved].max(axis=1)
    return best_proportions, scores


def _ceiling(
    likelihoods: np.ndarray, bounds: np.ndarray, proportions: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each text's log likelihood under any mixture.

    By Jensen's inequality, the per-span gain over ``proportions`` is at most the log of the largest
    factor by which one EM step would scale any of the proportions.
    """
    span_counts = np.diff(bounds)
    evidence = np.einsum(
        "ij,ij->i", likelihoods, np.repeat(proportions, span_counts, axis=0)
    )
    max_factor = (
        segment_sums(likelihoods / evidence[:, None], bounds).max(axis=1) / span_counts
    )
    return np.minimum(
        segment_sums(np.log(evidence), bounds) + span_counts * np.log(max_factor), 0
    )


def _run_em(
    likelihoods: np.ndarray, bounds: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from the weights in ``start``; return each text's proportions and log likelihood."""
    span_counts = np.diff(bounds)
    proportions = start / start.sum(axis=1, keepdims=True)
    for _ in range(_EM_STEPS):
        joint = likelihoods * np.repeat(proportions, span_counts, axis=0)
        evidence = np.einsum("ij->i", joint)
        proportions = (
            segment_sums(joint / evidence[:, None], bounds) / span_counts[:, None]
        )
    return proportions, segment_sums(np.log(evidence), bounds)


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Return log probabilities smoothed towards the mean, so unseen n-grams favour no language."""
    frequencies = counts / counts.sum(axis=0)
    background = (
        frequencies.sum(axis=1, keepdims=True) / max(frequencies.shape[1], 1)
        + 1 / NUM_FEATURES
    )
    # Each byte appears in an n-gram of every order, so average over orders to avoid overcounting.
    log_probs = np.log(frequencies + _SMOOTHING * background) / len(_NGRAM_ORDERS)
    log_probs[0] = 0
    return log_probs.astype(np.float32)


def _split_into_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter bytes, padded to whole spans per text, and per-text span bounds."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary())
    lengths = pc.binary_length(lowercased).to_numpy()
    span_counts = (lengths + max(_NGRAM_ORDERS) - 1) // _SPAN_BYTES + 1
    space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
    padding = pc.binary_repeat(space, span_counts * _SPAN_BYTES - lengths - 1)
    padded = pc.binary_join_element_wise(space, lowercased, padding, empty)
    return _LETTER_OR_SPACE_TABLE.take(
        TextBuffer.of(padded, end=b"").data
    ), sizes_to_bounds(span_counts)


def _iter_ngram_features(letters: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of hashed n-grams as ``features[order, byte]``, with 0 between words."""
    padded = np.concatenate([letters, np.full(4, _SPACE, np.uint8)])
    uint32_view = np.ndarray(len(letters), "<u4", padded, strides=(1,))
    for start in range(0, len(letters), _SPANS_PER_BATCH * _SPAN_BYTES):
        window = uint32_view[start : start + _SPANS_PER_BATCH * _SPAN_BYTES].copy()
        in_word = (window & 0xFFFF) != (_SPACE << 8 | _SPACE)
        ngrams = np.stack(
            [window & np.uint32((1 << 8 * order) - 1) for order in _NGRAM_ORDERS]
        )
        ngrams *= np.uint32(0x9E3779B1)
        ngrams >>= np.uint32(33 - NUM_FEATURES.bit_length())
        ngrams *= in_word
        yield ngrams


def _span_log_likelihoods(
    texts: pa.Array, log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    letters, bounds = _split_into_spans(texts)
    batches = []
    for features in _iter_ngram_features(letters):
        features_by_order = features.reshape(
            len(_NGRAM_ORDERS), -1, _SPAN_BYTES
        ).transpose(0, 2, 1)
        batches.append(
            sum(
                log_probs.take(feature_ids, axis=0).sum(axis=0)
                for feature_ids in features_by_order
            )
        )
    return np.concatenate(batches), bounds
