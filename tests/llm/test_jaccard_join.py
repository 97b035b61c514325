"""Tests for the Jaccard self-join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import chain, combinations

import pytest

from audiencemill.llm import jaccard_join, queries
from audiencemill.llm.jaccard_join import (
    drop_near_duplicates,
    with_link_counts,
    find_near_duplicates,
    find_similar_pairs,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import as_multiset, make_df


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    offsets = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[offset : offset + width]) for offset in offsets}


def all_links(sets, percent):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]


def brute_force_clusters(texts, width, percent):
    sets = [shingles(text, width) for text in texts]
    labels = list(range(len(texts)))
    for a, b in all_links(sets, percent):
        merged = {labels[a], labels[b]}
        labels = [min(merged) if label in merged else label for label in labels]
    return [(doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in range(len(texts))]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_corpus():
    """Build a corpus with text variants above and below the similarity threshold.

    Also includes a chain of successive edits, texts sharing a passage, and edge cases.
    """
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    texts = [generate_text(rng, 120)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    for _ in range(8):
        base = generate_text(rng, rng.randint(20, 150))
        texts += [apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(12)]
    texts += [f"{generate_text(rng, size)} {passage}" for size in range(0, 40, 2)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO",
        "two one",
        "É a",
        "é a",
    ]
    rng.shuffle(texts)
    return texts


def test_clusters_match_brute_force(spark, either_size):
    assert as_multiset(
        find_near_duplicates(documents(spark, make_corpus()))
    ) == as_multiset(brute_force_clusters(make_corpus(), 5, 75))


def test_custom_settings_match_brute_force(spark):
    clusters = find_near_duplicates(
        documents(spark, make_corpus()), width=2, percent=90, orders=1
    )
    assert as_multiset(clusters) == as_multiset(
        brute_force_clusters(make_corpus(), 2, 90)
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    sets = [shingles(text, 5) for text in make_corpus()]
    pairs, classes = find_similar_pairs(documents(spark, make_corpus()))
    class_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    assert {row.doc_id: row.class_id for row in classes.collect()} == dict(
        enumerate(class_ids)
    )
    assert as_multiset(pairs) == as_multiset(
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in all_links(sets, 75)
        if class_ids[a] == a and class_ids[b] == b
    )
    link_counts = with_link_counts(pairs, classes).collect()
    expected = Counter(chain(*all_links(sets, 75)))
    assert Counter({row.doc_id: row.n_links for row in link_counts}) == expected


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    clusters = find_near_duplicates(documents(spark, texts))
    assert as_multiset(clusters) == as_multiset(
        [(0, 3, 0), (1, 4, 0), (2, 2, 2), (3, 3, 3)]
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(2)
    base = generate_text(rng, 200)
    candidate_counts = []
    original_verified = jaccard_join._SelfJoin.verified

    def spy_verified(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verified(join, candidates)

    monkeypatch.setattr(jaccard_join._SelfJoin, "verified", spy_verified)
    clusters = find_near_duplicates(
        documents(spark, [apply_random_edits(rng, base, 1) for _ in range(1000)])
    )
    assert {row.component_id for row in clusters.collect()} == {0}
    assert sum(candidate_counts) < 10_000


def test_each_ordering_prunes_boilerplate_candidates_before_fetching_shingles(
    spark, monkeypatch
):
    rng = random.Random(4)
    paragraphs = [generate_text(rng, 40) for _ in range(20)]
    texts = [" ".join(rng.sample(paragraphs, 6)) for _ in range(600)]
    join = jaccard_join._SelfJoin(documents(spark, texts), "doc_id", "text", 5, 75, 3)
    candidate_counts = [
        join.filtered(join.all_candidates(), num_orders).count()
        for num_orders in (1, 2, 3)
    ]
    assert (
        candidate_counts[0]
        > 1.5 * candidate_counts[1]
        > 1.5 * 1.5 * candidate_counts[2]
    )

    fetch_counts = {}
    original_with_sets = join._with_sets

    def spy_with_sets(pairs, *fields):
        fetch_counts["shingles" in fields] = pairs.count()
        return original_with_sets(pairs, *fields)

    monkeypatch.setattr(join, "_with_sets", spy_with_sets)
    links = join.verified(join.all_candidates()).select("a", "b")
    assert fetch_counts == {False: candidate_counts[0], True: candidate_counts[2]}
    assert (
        as_multiset(links)
        == as_multiset(all_links([shingles(text, 5) for text in texts], 75))
        != {}
    )


def test_join_excludes_sets_with_only_exact_duplicates(spark, either_size):
    rng = random.Random(3)
    base = generate_text(rng, 100)
    duplicated_texts = [generate_text(rng, 100) for _ in range(20)]
    texts = [base, base, apply_random_edits(rng, base, 1), *duplicated_texts * 3]
    docs = documents(spark, texts)
    join = jaccard_join._SelfJoin(docs, "doc_id", "text", 5, 75, 3)
    assert as_multiset(join._sets.select("doc_id")) == as_multiset([(0,), (2,)])
    assert as_multiset(find_near_duplicates(docs)) == as_multiset(
        brute_force_clusters(texts, 5, 75)
    )


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "B"),
        (4, None),
        (5, None),
    ]
    docs = make_df(spark, "doc_id BIGINT, text STRING", rows)
    docs = with_conflicting_columns(docs, ["component_id", "size", "_dropped"])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert as_multiset(deduped_df.select("doc_id", "text")) == as_multiset(
        [(1, "a"), (2, "b"), (4, None), (5, None)]
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_invalid_percent(spark):
    with pytest.raises(ValueError, match="percent"):
        find_near_duplicates(documents(spark, []), percent=0)
