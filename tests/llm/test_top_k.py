"""Tests for exact top-k search against a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from audiencemill.llm import queries, top_k
from audiencemill.llm.top_k import SortedLists, quantize, top_k_search
from tests.llm.support import assert_matches_sql, with_conflicting_columns
from tests.support import as_multiset, make_df

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<BIGINT>"


def brute_force_top_k(query_rows, corpus_rows, k):
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in corpus_rows
            if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -score


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(spark, queries.nearest_vectors, sample_dir)


@pytest.mark.parametrize("largest", [2, 10**9])
def test_handles_ties_zeros_and_large_scores_across_shards(spark, largest):
    rng = random.Random(1)
    corpus_rows = [
        (n, [rng.randint(-largest, largest) for _ in range(n % 5)])
        for n in range(-20, 400)
    ]
    corpus_rows += [(1000 + n, [1, 1, 1, 1]) for n in range(200)]
    query_rows = corpus_rows[::7]
    actual = top_k_search(
        make_df(spark, VECTORS_SCHEMA, query_rows),
        make_df(spark, VECTORS_SCHEMA, corpus_rows),
        5,
        components_per_shard=200,
    )
    assert as_multiset(actual) == as_multiset(
        brute_force_top_k(query_rows, corpus_rows, 5)
    )


def test_search_terminates_early_on_score_bound():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-1000, 1000, (20_000, 3))
    query_vectors = rng.integers(-9, 9, (4, 3))
    index = SortedLists(np.arange(20_000), vectors)
    for query in query_vectors:
        negated_scores = [
            negated_score for negated_score, _ in index.search(-1, query, 5)
        ]
        assert negated_scores == sorted(-vectors @ query)[:5]
    assert index.computed < 0.25 * 4 * 20_000


def test_shard_is_sorted_once_and_batching_does_not_affect_pruning(monkeypatch):
    rng, built_indexes = np.random.default_rng(2), []
    vectors = rng.integers(1, 256, (4000, 64)) * (rng.random((4000, 64)) < 0.06)
    ids = np.arange(4000)
    query_ids = np.arange(0, 4000, 50)
    table = pa.table(
        {
            "id": [*ids, *query_ids],
            "vector": [*vectors, *vectors[query_ids]],
            "shard": [0] * 4080,
            "is_query": [False] * 4000 + [True] * 80,
        }
    )

    def sorted_lists_spy(*arrays):
        built_indexes.append(SortedLists(*arrays))
        return built_indexes[-1]

    monkeypatch.setattr(top_k, "SortedLists", sorted_lists_spy)
    assert sum(map(len, top_k._search_shards(table.to_batches(33), 64, 5))) == 80 * 5
    reference_index = SortedLists(ids, vectors)
    for query_id in query_ids:
        reference_index.search(query_id, vectors[query_id], 5)
    assert [index.computed for index in built_indexes] == [reference_index.computed]
    assert reference_index.computed < 0.25 * 80 * 4000


def test_includes_vectors_of_any_finite_magnitude(spark):
    rows = [
        (0, [1, 1, 0]),
        (1, [2e7, 0, 0]),
        (2, [1e7, 0, 1e30]),
        (3, [1e30, -1e30, 0]),
    ]
    rows += [(4, [1e9, 1, 0]), (5, [-1e30, 0, 0]), (6, [-0.5, 0, 0])]
    vectors = make_df(spark, "vec_id BIGINT, embedding ARRAY<DOUBLE>", rows)
    vectors = vectors.withColumn("embedding", quantize(F.col("embedding"), 256))
    corpus_rows = [(vec_id, [int(256 * x) for x in vector]) for vec_id, vector in rows]

    actual = top_k_search(
        vectors.filter("vec_id = 0"), vectors, 5, components_per_shard=6
    )
    assert as_multiset(actual) == as_multiset(
        brute_force_top_k(corpus_rows[:1], corpus_rows, 5)
    )
    with pytest.raises(Exception, match="0 and 5 exceeds 64 bits"):
        top_k_search(vectors.filter("vec_id = 0"), vectors, 6).collect()


def test_excludes_invalid_vectors(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (None, [9.0, 9.0]),
        (3, None),
        (4, [1.0, None]),
        (5, [float("nan"), 1.0]),
        (6, [float("inf"), 1.0]),
    ]
    vectors = make_df(spark, "vec_id BIGINT, embedding ARRAY<FLOAT>", rows)
    vectors = vectors.withColumn("embedding", quantize(F.col("embedding"), 256))
    vectors = with_conflicting_columns(vectors, ["id", "vector", "shard", "score"])
    assert as_multiset(top_k_search(vectors, vectors, 5)) == as_multiset(
        [(1, 1, 2, 32512), (2, 1, 1, 32512)]
    )


def test_empty_queries_or_corpus(spark):
    non_empty_df = make_df(spark, VECTORS_SCHEMA, [(1, [1]), (2, [2])])
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    for query_df, corpus_df in (
        (non_empty_df, empty_df),
        (empty_df, non_empty_df),
        (empty_df, empty_df),
    ):
        assert top_k_search(query_df, corpus_df, 5).collect() == []
