"""Tests for mixing data sources with hash-threshold sampling."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from audiencemill.llm import mixing, queries
from audiencemill.llm.mixing import DataMixture, compute_source_targets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import as_multiset, make_df, physical_plan

TOKEN_COUNTS_SCHEMA = "doc_id BIGINT, source STRING, tokens BIGINT"


def make_token_counts_df(spark):
    rng = random.Random(1)
    sources = ["hot"] * 4 + ["b", "B", "é", None]
    rows = [
        (n, rng.choice(sources), int(rng.paretovariate(1.5) * 20))
        for n in range(20_000)
    ]
    return make_df(spark, TOKEN_COUNTS_SCHEMA, rows).repartition(4)


def test_redistributes_source_shortfall_by_weight():
    sizes = {"a": 10, "b": 40, "c": 100, "d": 0, "e": 50}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert compute_source_targets(sizes, weights, 200, 2) == {
        "a": 20,
        "b": 80,
        "c": 100,
        "d": 0,
        "e": 0,
    }
    assert compute_source_targets(sizes, weights, 50, 2) == {
        "a": 20,
        "b": 20,
        "c": 10,
        "d": 0,
        "e": 0,
    }
    assert compute_source_targets(sizes, weights, 999, 2) == {
        "a": 20,
        "b": 80,
        "c": 200,
        "d": 0,
        "e": 0,
    }


def test_threshold_matches_sort_based_reference(spark):
    docs = make_token_counts_df(spark)
    weights = {"hot": 1, "b": 1, "B": 0.1, "é": 9, None: 0.4}
    report = DataMixture(docs, weights, 0.8, 3, size=F.col("tokens")).report()
    rank = F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 4)
    by_source = defaultdict(list)
    for row in report.orderBy(rank).collect():
        by_source[row.source].append(row)
    for rows in by_source.values():
        full_epochs, remainder = divmod(rows[0].target, rows[0].source_size)
        cumulative_sizes = [0, *accumulate(row.size for row in rows)]
        cutoff = min(
            range(len(cumulative_sizes)),
            key=lambda n: (abs(cumulative_sizes[n] - remainder), -n),
        )
        assert [row.copies for row in rows] == [
            full_epochs + (n < cutoff) for n in range(len(rows))
        ]


def test_larger_mix_is_superset_of_smaller_mix(spark):
    docs = make_token_counts_df(spark)
    weights = {"hot": 1, "b": 2, None: 1}
    small, large = (
        as_multiset(
            DataMixture(docs, weights, fraction, 2, size=F.col("tokens")).documents()
        )
        for fraction in (0.2, 0.7)
    )
    assert (
        small and small < large and {source for _, source, _ in large} == set(weights)
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    rows = [
        (n, "w " * 10, source) for n, source in enumerate([None, "é", "b", "B"] * 50)
    ]
    docs = make_df(spark, "doc_id BIGINT, text STRING, source STRING", rows)
    targets = {
        row.source: row.target
        for row in queries.build_training_mix(docs).report().collect()
    }
    assert targets == pytest.approx(
        {"B": 1000, "b": 2000 / 3, "é": 1000 / 3, None: 1000}
    )


def test_sample_meets_source_targets(spark, sample_dir):
    report = queries.source_mix(spark, sample_dir).toPandas()
    sources = report.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "first"), longest=("size", "max")
    )
    assert sources.target.sum() == pytest.approx(1.5 * report["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources.longest / 2).all()
    assert (report.taken <= 2 * report["size"]).all()


def test_edge_case_rows_are_counted_and_output_matches_report(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None)))
    docs = with_conflicting_columns(
        docs, ["size", "rank", "_quota", "_copy", "threshold"]
    )
    mix = queries.build_training_mix(docs)
    report = mix.report().collect()
    mixed = mix.documents()
    assert Counter(row.size for row in report) == Counter(
        len(split_words(t)) for t in EDGE_CASE_TEXTS * 3
    )
    assert mixed.columns == docs.columns
    expected = Counter(row.doc_id for row in report for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed.collect()) == expected


def test_plan_has_no_sort_or_shuffle(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = physical_plan(queries.build_training_mix(docs).documents())
    assert "Sort" not in plan and "partitioning" not in plan


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_yields_empty_mix(spark, texts):
    mix = queries.build_training_mix(documents(spark, texts))
    assert [row.taken for row in mix.report().collect()] == [0] * len(texts)
    assert mix.documents().collect() == []


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_SOURCES", 2)
    with pytest.raises(ValueError, match="sources"):
        DataMixture(make_token_counts_df(spark), {}, size=F.col("tokens"))
