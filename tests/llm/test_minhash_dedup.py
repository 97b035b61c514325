"""Tests for SetSketch and MinHash deduplication against exact sets and brute-force comparison."""

import random

import numpy as np
import pytest

from audiencemill.llm import minhash_dedup, queries
from audiencemill.llm.minhash_dedup import (
    SimilarityRule,
    drop_minhash_duplicates,
    find_minhash_duplicates,
)
from audiencemill.llm.set_sketch import BASE, RATE, JointLikelihood, sketch_sets
from audiencemill.llm.text_arrays import sizes_to_bounds
from tests.llm.support import (
    assert_matches_sql,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_jaccard_join import (
    brute_force_clusters,
    make_corpus,
    apply_random_edits,
)
from tests.support import as_multiset, make_df

BIGRAM_LINK_RULE = queries.BIGRAM_SIMILARITY_RULE


def build_sketches(sets, registers=276):
    return sketch_sets(
        np.concatenate(sets),
        sizes_to_bounds([len(values) for values in sets]),
        registers,
    )


def elements(count, seed):
    return np.random.default_rng(seed).integers(-(2**63), 2**63 - 1, count)


def expected_dedup_rows(texts, rule):
    return as_multiset(
        (*row, row[0] == row[2])
        for row in brute_force_clusters(texts, rule.width, rule.percent)
    )


def test_union_sketch_is_register_wise_max_regardless_of_batch():
    parts = [elements(size, size) for size in (0, 1, 40, 30_000)]
    sketches = build_sketches(parts)
    assert not sketches[0].any() and sketches[1:].all()
    assert (build_sketches([np.concatenate(parts)]) == sketches.max(axis=0)).all()
    assert (
        build_sketches([np.concatenate(parts[:3])]) == sketches[:3].max(axis=0)
    ).all()


@pytest.mark.parametrize("size", [1, 50, 20_000])
def test_registers_are_logarithms_of_exponential_minima(size):
    minima = BASE ** (0.5 - build_sketches([elements(size, 1)], 4096)[0])
    assert minima.mean() * RATE * size == pytest.approx(1, abs=0.06)


@pytest.mark.parametrize(
    "shared, own, other", [(80, 10, 10), (8, 0, 2), (300, 500, 200)]
)
def test_jaccard_estimate_is_accurate_and_true_value_is_not_rejected(
    shared, own, other
):
    jaccard = shared / (shared + own + other)
    estimates = []
    for seed in range(100):
        union = elements(shared + own + other, seed)
        a, b = union[: own + shared], union[own:]
        registers = build_sketches([a, b])
        likelihood = JointLikelihood(
            registers[0], len(a), registers[1:], np.array([len(b)])
        )
        estimates.append(likelihood.estimate()[0])
        assert likelihood.may_reach(jaccard, 1e-6) and not likelihood.may_reach(
            0.99, 1e-6
        )
    assert np.mean(estimates) == pytest.approx(jaccard, abs=0.01)
    assert np.std(estimates) < 1.15 * np.sqrt(jaccard * (1 - jaccard) / 276)


@pytest.mark.parametrize("percent", [5, 50, 75, 80, 99, 100])
def test_banding_bounds_false_negative_rate_at_threshold(percent):
    bands, rows_per_band = SimilarityRule(percent=percent).banding()
    assert (1 - (percent / 100) ** rows_per_band) ** bands <= 1e-6


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(spark, queries.minhash_groups, sample_dir)


def test_groups_match_brute_force(spark):
    assert as_multiset(
        find_minhash_duplicates(documents(spark, make_corpus()))
    ) == expected_dedup_rows(make_corpus(), SimilarityRule())


def test_tiling_large_buckets_preserves_all_links(spark, as_if_large, monkeypatch):
    rng = random.Random(2)
    base_text = generate_text(rng, 80)
    texts = make_corpus() + [
        apply_random_edits(rng, base_text, rng.randint(2, 7)) for _ in range(60)
    ]
    # Restrict the anchor links so that the bucket search has to find all larger groups itself.
    anchor_links = minhash_dedup._CandidateSearch.anchor_links

    def anchor_links_for_size_two_buckets(search):
        pairs = (
            search._members.filter("holders = 2")
            .groupBy("bucket")
            .agg({"doc_id": "min"})
        )
        min_ids = [min_id for _, min_id in pairs.collect()]
        return anchor_links(search).filter(
            f"least(a, b) IN ({', '.join(map(str, set(min_ids)))})"
        )

    monkeypatch.setattr(
        minhash_dedup._CandidateSearch,
        "anchor_links",
        anchor_links_for_size_two_buckets,
    )
    groups = find_minhash_duplicates(
        documents(spark, texts), BIGRAM_LINK_RULE, values_per_tile=2000
    )
    assert as_multiset(groups) == expected_dedup_rows(texts, BIGRAM_LINK_RULE)


def test_large_cluster_needs_few_candidate_rows_per_document(spark, monkeypatch):
    rng = random.Random(3)
    base_text = generate_text(rng, 200)
    row_counts = []
    original_links = minhash_dedup._CandidateSearch._links

    def links_spy(search, candidates):
        row_counts.append(candidates.count())
        return original_links(search, candidates)

    monkeypatch.setattr(minhash_dedup._CandidateSearch, "_links", links_spy)
    texts = [base_text] * 500 + [
        apply_random_edits(rng, base_text, 1) for _ in range(1000)
    ]
    groups = find_minhash_duplicates(documents(spark, texts), BIGRAM_LINK_RULE)
    assert as_multiset(groups.select("component_id")) == {(0,): 1500}
    assert sum(row_counts) < 3000


def test_handles_threshold_boundary_null_and_duplicate_ids_and_conflicting_columns(
    spark,
):
    rows = [
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "B"),
        (4, None),
        (5, ""),
    ]
    rows += [(6, "c d e f g"), (7, "c d e f g h"), (8, "p q r s"), (9, "p q r s t")]
    docs = make_df(spark, "doc_id BIGINT, text STRING", rows)
    docs = with_conflicting_columns(docs, ["kept", "size", "block", "_dropped"])
    deduplicated = drop_minhash_duplicates(docs, BIGRAM_LINK_RULE)
    assert deduplicated.columns == docs.columns
    assert as_multiset(deduplicated.select("doc_id")) == as_multiset(
        zip([1, 2, 4, 5, 6, 8, 9])
    )


def test_empty_input(spark):
    assert find_minhash_duplicates(documents(spark, [])).collect() == []


def test_rejects_out_of_range_percent():
    with pytest.raises(ValueError, match="percent"):
        SimilarityRule(percent=101)
