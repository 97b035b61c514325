"""Tests for the factorization machine quality classifier, evaluated on held-out documents."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from audiencemill.llm import quality, queries
from audiencemill.llm.quality import (
    SparseFeatures,
    QualityModel,
    fit_factorization_machine,
    fit_quality_model,
    score_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import as_multiset, make_df

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    parameters = rng.normal(size=(9, 4))
    values = rng.normal(size=6)
    indices = np.array([0, 2, 3, 5, 7, 8])
    pairwise_sum = sum(
        parameters[indices[a], 1:] @ parameters[indices[b], 1:] * values[a] * values[b]
        for a, b in combinations(range(6), 2)
    )
    logits = QualityModel(0.5, parameters).logits(
        SparseFeatures(indices, values, np.array([0, 6, 6]))
    )
    assert logits == pytest.approx(
        [0.5 + parameters[indices, 0] @ values + pairwise_sum, 0.5]
    )


def test_learns_xor_interaction():
    inputs = np.random.default_rng(2).integers(0, 2, (400, 2))
    rows = SparseFeatures((inputs + [0, 2]).ravel(), np.ones(800), np.arange(0, 801, 2))
    labels = inputs[:, 0] ^ inputs[:, 1]
    model = QualityModel(
        *fit_factorization_machine(rows, labels, features=4, rank=2, epochs=5)
    )
    assert ((model.logits(rows) > 0) == labels).all()


def test_recall_on_held_out_sample_documents(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    predictions = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    recall_by_class = predictions.groupBy("quality").agg(F.avg(is_correct))
    assert len(recall_by_class.collect()) == 2 and all(
        recall > 0.95 for _, recall in recall_by_class.collect()
    )


def test_query_matches_pairwise_reference_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    model = fit_quality_model(docs, labels.filter(~queries.held_out()), ["n_chars"])
    expected = {}
    for row in docs.select(
        "doc_id", *quality._build_input_columns(docs, "text", ["n_chars"])
    ).collect():
        features = quality.extract_features(pa.array([row.text]), pa.array([row.meta]))
        terms = (
            model.parameters[features.indices].astype(float) * features.values[:, None]
        )
        pairwise_sum = np.triu(terms[:, 1:] @ terms[:, 1:].T, 1).sum()
        expected[row.doc_id] = 1 / (
            1 + np.exp(-model.bias - terms[:, 0].sum() - pairwise_sum)
        )

    flipped = F.when(queries.held_out(), 1 - labels.quality).otherwise(labels.quality)
    labels.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    scores = queries.quality_scores(spark, str(tmp_path)).select("doc_id", "score")
    assert dict(scores.collect()) == pytest.approx(expected, abs=1e-4)


def test_learns_word_and_metadata_features_from_bounded_sample(spark):
    rng, rows, labels = random.Random(3), [], []
    for n in range(1200):
        is_spam = rng.random() < 0.3
        is_forum = rng.random() < 0.3
        text = generate_text(rng, 12) + (" casino" if is_spam else " garden")
        rows.append((n, text, "forum" if is_forum else None))
        labels.append((n, int(not is_spam and not is_forum)))
    docs = make_df(spark, "doc_id BIGINT, text STRING, site STRING", rows)
    labels = make_df(spark, LABELS_SCHEMA, labels)
    train_labels = labels.filter("doc_id < 900")
    models = [
        fit_quality_model(
            docs.repartition(n), train_labels, ["site"], training_documents=600
        )
        for n in (1, 4)
    ]
    assert (models[0].parameters == models[1].parameters).all()
    predictions = (
        score_quality(docs.filter("doc_id >= 900"), models[0])
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([(row.score > 0.5) == row.quality for row in predictions]) > 0.95


def test_handles_edge_case_rows_labels_and_conflicting_columns(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None)))
    docs = with_conflicting_columns(docs, ["score", "label", "meta", "id"])
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(0, 0), (1, 0), (1, 1), (2, None), (None, 1), (7, 1), (99, 0)],
    )
    scored = score_quality(docs, fit_quality_model(docs, labels, ["n_chars", "source"]))
    assert scored.columns == docs.columns
    scores = as_multiset(scored.select(F.coalesce("text", F.lit("")), "score"))
    assert len(scores) == len(EDGE_CASE_TEXTS) - 1 and all(
        0 <= score <= 1 for _, score in scores
    )


def test_empty_training_or_scoring_input(spark):
    model = fit_quality_model(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert [
        row.score for row in score_quality(documents(spark, ["a"]), model).collect()
    ] == [0.5]
    assert score_quality(documents(spark, []), model).collect() == []
