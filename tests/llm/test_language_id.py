"""Tests for language identification, evaluated on held-out texts."""

import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from audiencemill.llm import language_id, queries
from audiencemill.llm.language_id import (
    fit_language_model,
    identify_languages,
    infer_mixtures,
    filter_by_language_score,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import as_multiset, make_df


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 200, lang), lang)
        for doc_id, lang in enumerate(["en", "de", "es"] * 20)
    ]
    rows += [(None, None, "xx"), (99, "123", "yy"), (99, "unlabelled", None)]
    return fit_language_model(make_df(spark, DOCUMENTS_SCHEMA, rows))


def predict_languages(spark, model, texts):
    return (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    predictions = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert (
        predictions.agg(
            F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))
        ).first()[0]
        > 0.98
    )


def test_detects_languages_and_their_proportions(spark, model):
    rng = random.Random(2)
    mixtures = [
        {"de": 500},
        {"en": 3},
        {"en": 350, "es": 150},
        {"es": 250, "de": 150, "en": 50},
    ]
    doc_segments = [
        {lang: generate_text(rng, size, lang) for lang, size in mix.items()}
        for mix in mixtures
    ]
    for segments, row in zip(
        doc_segments,
        predict_languages(spark, model, [" ".join(s.values()) for s in doc_segments]),
    ):
        proportions = {
            lang: len(text.encode()) / len(row.text.encode())
            for lang, text in segments.items()
        }
        assert dict(row.languages) == pytest.approx(proportions, abs=0.02)
        assert (
            row.lang_pred
            == row.languages[0].lang
            == max(proportions, key=proportions.get)
        )
        assert row.score == pytest.approx(max(proportions.values()), abs=0.02)


def test_detects_all_languages_in_multilingual_text(spark):
    rng = random.Random(4)
    # Six synthetic languages, each with its own four-letter alphabet.
    alphabets = ["abcd", "efgh", "ijkl", "mnop", "qrst", "uvwx"]

    def make_text(**sizes):
        langs = [lang for lang, size in sizes.items() for _ in range(size)]
        return " ".join("".join(rng.choices(lang, k=7)) for lang in langs)

    rows = [
        (doc_id, make_text(**{lang: 2000}), lang)
        for doc_id, lang in enumerate(alphabets)
    ]
    model = fit_language_model(make_df(spark, DOCUMENTS_SCHEMA, rows))
    word_counts = [
        [580, 120, 110, 100, 90],
        [300, 200, 150, 130, 120, 100],
        [700, 300],
        [1000],
    ]
    mixtures = [dict(zip(alphabets, counts)) for counts in word_counts]
    texts = [make_text(**mix) for mix in mixtures]
    for mix, row in zip(mixtures, predict_languages(spark, model, texts)):
        proportions = {lang: size / 1000 for lang, size in mix.items()}
        assert dict(row.languages) == pytest.approx(proportions, abs=0.01)
        assert row.score == pytest.approx(proportions["abcd"], abs=0.01)
    filtered_df = filter_by_language_score(documents(spark, texts), model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [2, 3]


def test_early_stopping_matches_search_over_all_mixture_sizes(monkeypatch):
    rng = np.random.default_rng(5)
    span_counts = rng.integers(1, 200, 200)
    span_langs = np.concatenate(
        [rng.integers(0, rng.integers(1, 13), size) for size in span_counts]
    )
    evidence = np.repeat(rng.uniform(1, 30, len(span_counts)), span_counts)[:, None]
    log_likelihoods = (
        rng.normal(0, 3, (len(span_langs), 12)) + evidence * np.eye(12)[span_langs]
    )
    offsets = np.concatenate([[0], np.cumsum(span_counts)])
    proportions, scores = infer_mixtures(log_likelihoods, offsets)
    assert set((proportions > 0).sum(axis=1)) == set(range(1, 13))

    monkeypatch.setattr(
        language_id, "_ceiling", lambda _, __, mix: np.full(len(mix), np.inf)
    )
    expected_proportions, expected_scores = infer_mixtures(log_likelihoods, offsets)
    assert proportions == pytest.approx(expected_proportions)
    assert scores == pytest.approx(expected_scores)


def best_of_all_subsets(log_likelihoods):
    """Run expectation-maximization on every language subset; return the best fit's proportions."""
    num_spans, num_languages = log_likelihoods.shape
    likelihoods, fits = np.exp(log_likelihoods), []
    for size in range(1, num_languages + 1):
        for subset in combinations(range(num_languages), size):
            proportions = np.isin(range(num_languages), subset) / size
            for _ in range(100):
                proportions = (
                    likelihoods * proportions / (likelihoods @ proportions)[:, None]
                ).mean(axis=0)
            penalty = (size - 1) * (12 + np.log(num_spans) / 2)
            fits.append(
                (
                    np.log(likelihoods @ proportions).sum() - penalty,
                    proportions.tolist(),
                )
            )
    return max(fits)[1]


def test_selected_languages_match_exhaustive_subset_search():
    rng = np.random.default_rng(6)
    span_langs = [
        rng.choice(5, rng.integers(1, 60), p=rng.dirichlet([0.5] * 5))
        for _ in range(40)
    ]
    doc_log_likelihoods = [
        rng.normal(0, 2, (len(langs), 5)) + 12 * np.eye(5)[langs]
        for langs in span_langs
    ]
    proportions, _ = infer_mixtures(
        np.concatenate(doc_log_likelihoods),
        np.cumsum([0, *map(len, doc_log_likelihoods)]),
    )
    assert len(set((proportions > 0).sum(axis=1))) >= 4
    assert proportions == pytest.approx(
        np.array(list(map(best_of_all_subsets, doc_log_likelihoods))), abs=0.01
    )


def reference_ngram_hashes(text):
    """Yield the hashes of all 1- to 4-byte n-grams in each span, without vectorization."""
    normalized = re.sub(rb"[^a-z\x80-\xff]", b" ", b" " + text.lower().encode())
    padded = normalized + b" " * 40
    for start in range(0, len(normalized) + 3, 32):
        offsets = [
            offset
            for offset in range(start, start + 32)
            if padded[offset : offset + 2] != b"  "
        ]
        ngrams = [
            padded[offset : offset + size] for offset in offsets for size in range(1, 5)
        ]
        codes = [int.from_bytes(ngram, "little") for ngram in ngrams]
        yield [
            feature for code in codes if (feature := code * 0x9E3779B1 % 2**32 >> 15)
        ]


def test_query_matches_reference_training_and_prediction(spark, tmp_path):
    rng, langs = random.Random(7), ["de", "en", "es"]
    texts = [
        (generate_text(rng, rng.randint(1, 120), lang), lang) for lang in langs * 15
    ]
    for primary, secondary in combinations(langs, 2):
        texts.append(
            (
                f"{generate_text(rng, 140, primary)} {generate_text(rng, 60, secondary)}",
                None,
            )
        )
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([*texts, texts[0], (None, "en"), ("12 !", "de")])
    ]
    make_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = (
        queries.document_languages(spark, str(tmp_path)).orderBy("doc_id").collect()
    )

    held_out = [zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id, _, _ in rows]
    counts = np.zeros((2**17, 3))
    for doc_id, text, lang in rows:
        for features in (
            reference_ngram_hashes(text)
            if text and lang and not held_out[doc_id]
            else ()
        ):
            np.add.at(counts[:, langs.index(lang)], features, 1)
    frequencies = counts / counts.sum(axis=0)
    log_probs = (
        np.log(frequencies + 0.01 * (frequencies.mean(axis=1, keepdims=True) + 2**-17))
        / 4
    )

    for (doc_id, text, _), row in zip(rows, predictions, strict=True):
        lang, score = "und", 0
        if any(map(str.isalpha, text or "")):
            log_likelihoods = np.array(
                [
                    log_probs[features].sum(axis=0)
                    for features in reference_ngram_hashes(text)
                ]
            )
            proportions = np.array(
                best_of_all_subsets(
                    log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
                )
            )
            odds = np.exp(
                log_likelihoods.sum(axis=0) - log_likelihoods.sum(axis=0).max()
            )
            lang = langs[proportions.argmax()]
            score = (
                proportions.max()
                if np.count_nonzero(proportions) > 1
                else 1 / odds.sum()
            )
        assert (row.doc_id, row.held_out, row.lang_pred) == (
            doc_id,
            held_out[doc_id],
            lang,
        )
        assert row.score == pytest.approx(score, abs=0.001)


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        make_df(spark, DOCUMENTS_SCHEMA, [(1, "same", "b"), (2, "same", "a")])
    )
    (row,) = predict_languages(spark, tied_model, ["same"])
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_held_out_labels_do_not_affect_predictions(spark, sample_dir, tmp_path):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    relabelled = docs.withColumn(
        "lang", F.when(queries.held_out(), "xx").otherwise(docs.lang)
    )
    relabelled.write.parquet(str(tmp_path / "documents.parquet"))
    before, after = (
        queries.document_languages(spark, data_dir)
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert as_multiset(before) == as_multiset(after)


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(3)
    (row,) = predict_languages(
        spark,
        model,
        [generate_text(rng, 20_000, "de") + generate_text(rng, 150_000, "es")],
    )
    assert [component.lang for component in row.languages] == ["es", "de"]


def test_adds_language_only_if_likelihood_gain_exceeds_penalty():
    def infer_proportions(evidence):
        log_likelihoods = np.array([[0.0, -20.0]] * 9 + [[-evidence, 0.0]])
        return infer_mixtures(log_likelihoods, np.array([0, 10]))[0][0]

    assert infer_proportions(10).tolist() == [1, 0]
    assert infer_proportions(30) == pytest.approx([0.9, 0.1], abs=1e-3)


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, model):
    assert model.languages == ("de", "en", "es")
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), ["score", "lang_pred", "_row"]
    )
    rows = identify_languages(docs, model).orderBy("doc_id").collect()
    assert [row.lang_pred == "und" for row in rows] == ([True] * 5 + [False] * 3) * 2
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.languages) for row in rows
    )
    filtered_df = filter_by_language_score(docs, model, min_score=0)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [5, 6, 7, 13, 14, 15]
    assert {row.score for row in filtered_df.collect()} == {"the caller's own"}


def test_empty_training_or_prediction_input(spark, model):
    empty_model = fit_language_model(documents(spark, []))
    assert [
        row.lang_pred for row in predict_languages(spark, empty_model, ["words"])
    ] == ["und"]
    assert predict_languages(spark, model, []) == []
