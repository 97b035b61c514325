"""Tests for phrase mining, checked against brute-force in-memory n-gram counts."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from audiencemill.llm import collocations, queries
from audiencemill.llm.collocations import frequent_phrases, mine_collocations
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    generate_text,
    with_conflicting_columns,
)
from tests.support import as_multiset, counting_actions, make_df

TEXTS_SCHEMA = "lang STRING, text STRING"


def count_ngrams(rows, longest):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words, lang_counts = (
                re.findall(r"[^\x20\x09]+", segment),
                counts["und" if lang is None else lang],
            )
            for size in range(1, longest + 1):
                lang_counts.update(zip(*(words[start:] for start in range(size))))
    return counts


def brute_force_collocations(
    rows, min_count, longest=5, top=None, absorbed_percent=100
):
    for lang, counts in count_ngrams(rows, longest).items():
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        frequent = {
            " ".join(ngram): count
            for ngram, count in counts.items()
            if len(ngram) > 1 and count >= min_count
        }
        results = []
        for phrase, count in frequent.items():
            superphrases = [
                other
                for other in frequent
                if other != phrase and f" {phrase} " in f" {other} "
            ]
            if (
                100 * max(map(frequent.get, superphrases), default=0)
                < absorbed_percent * count
            ):
                words = tuple(phrase.split(" "))
                split_counts = [
                    (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
                ]
                scores = [
                    1000 * count * total_words // (left * right)
                    for left, right in split_counts
                ]
                results.append(
                    (
                        phrase,
                        count,
                        *split_counts[scores.index(min(scores))],
                        total_words,
                        min(scores),
                    )
                )
        results.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(results[:top], 1))


def make_corpus():
    """Build a corpus with a boilerplate line and a high-frequency bigram.

    The vocabulary is small so that phrases repeat and scores tie.
    """
    rng = random.Random(1)
    words = [
        "of the",
        "of the",
        "of THE",
        "new york",
        "a",
        "b",
        "c",
        "É",
        "é",
        "😀",
        "ｚ",
        "x\x00",
    ]
    separators = [" "] * 12 + ["\t", "  ", ", ", ".", "\n", "\x0b", "?!"]

    def make_text():
        tokens = [
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randint(0, 40))
        ]
        return "".join(tokens) + rng.choice(
            ["", "; all rights are hereby fully reserved"]
        )

    rows = [
        (rng.choice(["en", "en", "de", "", "und", None]), make_text())
        for _ in range(400)
    ]
    return rows + rows[:30] + [("odd", text) for text in EDGE_CASE_TEXTS]


def test_sample_data_matches_sql(spark, sample_dir):
    assert_matches_sql(spark, queries.phrase_collocations, sample_dir)


def test_handles_edge_cases_ties_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_df(spark, TEXTS_SCHEMA, make_corpus()), ["phrase", "bucket", "rank"]
    )
    assert as_multiset(mine_collocations(docs.repartition(9), 12)) == as_multiset(
        brute_force_collocations(make_corpus(), 12)
    )


def test_small_shards_and_custom_settings_match_brute_force(spark, as_if_large):
    docs = make_df(
        spark, TEXTS_SCHEMA, make_corpus()[: -len(EDGE_CASE_TEXTS)]
    ).repartition(9)
    settings = {"longest": 4, "top": 25, "absorbed_percent": 40}
    result = mine_collocations(docs, 9, shard_bytes=1000, **settings)
    assert as_multiset(result) == as_multiset(
        brute_force_collocations(make_corpus()[: -len(EDGE_CASE_TEXTS)], 9, **settings)
    )


def test_skewed_prefix_is_split_across_buckets(spark):
    rng = random.Random(2)
    rows = [
        ("en", f"one of the {generate_text(rng, 1)} {rng.choice('ab')}")
        for _ in range(3000)
    ]
    docs = make_df(spark, TEXTS_SCHEMA, rows).repartition(3)
    blocks, _ = collocations._bucket_windows(
        docs, sum(len(text) for _, text in rows), 5, 20_000
    )
    assert blocks.agg(F.max("shortest")).first()[0] >= 4
    assert (
        blocks.groupBy("bucket").sum("size").agg(F.max("sum(size)")).first()[0]
        <= 40_000
    )

    counts, totals = frequent_phrases(docs, 5, shard_bytes=5000)
    expected = count_ngrams(rows, 5)["en"].items()
    assert as_multiset(counts) == as_multiset(
        ("en", " ".join(words), n) for words, n in expected if n >= 5
    )
    assert as_multiset(totals) == as_multiset([("en", 15_000)])


def test_both_passes_reuse_window_shuffle(spark):
    with counting_actions(spark) as plans:
        frequent_phrases(make_df(spark, TEXTS_SCHEMA, make_corpus()[:50]), 2)
    (mining_plan,) = [plan for plan in plans if "FlatMapCoGroupsInArrow" in plan]
    assert re.search(r"ReusedExchange .*\n.*lines#", mining_plan)
    assert [plan for plan in plans if "lines#" in plan] == [mining_plan]


def test_sharding_is_independent_of_row_order_and_partitioning(spark):
    docs = make_df(
        spark, TEXTS_SCHEMA, [("en", text) for _, text in make_corpus()[:400]]
    )
    levels = [
        collocations._BucketLevel(range(3)),
        collocations._BucketLevel(range(3, 7), [1]),
    ]

    def count_occurrences_by_shard(df):
        return as_multiset(
            collocations._partition_windows(df, 5, levels)
            .groupBy("shard")
            .sum("occurrences")
        )

    assert count_occurrences_by_shard(
        docs.repartition(7)
    ) == count_occurrences_by_shard(docs.orderBy(F.desc("text")))


def test_finds_phrases_at_min_support_regardless_of_distribution(spark):
    counts = {f"first{i} second{i}": 20 - i % 2 for i in range(60)}
    rows = [
        ("en", f"{phrase}. {n}")
        for phrase, count in counts.items()
        for n in range(count)
    ]
    # One long text gives its partition most of the support threshold, leaving little for the rest.
    for filler in ([], [("de", "x." * 30_000)]):
        result, _ = frequent_phrases(make_df(spark, TEXTS_SCHEMA, rows + filler), 20)
        expected = [
            ("en", phrase, 20) for phrase, count in counts.items() if count == 20
        ]
        assert as_multiset(result.filter("phrase LIKE '% %'")) == as_multiset(expected)


def test_batching_preserves_all_texts_with_bounded_buffer(monkeypatch):
    monkeypatch.setattr(collocations, "_DEALING_BYTES", 1000)
    monkeypatch.setattr(collocations, "_GATHERED_BYTES", 4000)
    rows = [(f"l{n % 11}" if n % 3 else "en", n % 4, f"{n:050}") for n in range(2000)]
    table, output_rows = pa.table(list(zip(*rows)), ["lang", "part", "text"]), []

    def iter_batches():
        for batch_index, batch in enumerate(table.to_batches(10)):
            assert (10 * batch_index - len(output_rows)) * 50 < 4000
            yield batch

    for key, texts in collocations._batch_texts(iter_batches()):
        output_rows += [(*key, text) for text in texts.to_pylist()]
    assert as_multiset(output_rows) == as_multiset(rows)


def test_empty_sample_does_not_affect_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_SAMPLED_BYTES_PER_BUCKET", 1e-9)
    rows = make_corpus()[:100]
    result = mine_collocations(make_df(spark, TEXTS_SCHEMA, rows), 6, shard_bytes=2000)
    assert as_multiset(result) == as_multiset(brute_force_collocations(rows, 6))


def test_scores_are_exact_when_products_overflow_int64(spark):
    phrase_count = 10**12 + 1
    left_count = 3 * 10**12 + 7
    right_count = 7 * 10**12 + 3
    total_words = 9 * 10**17 + 11
    rows = [
        ("en", "a b", phrase_count),
        ("en", "a", left_count),
        ("en", "b", right_count),
    ]
    counts = make_df(spark, "lang STRING, phrase STRING, count BIGINT", rows)
    totals = make_df(spark, "lang STRING, n BIGINT", [("en", total_words)])
    scored = collocations._score_phrases(
        collocations._drop_subsumed_phrases(counts, 100), counts, totals
    )
    assert scored.first().score == 1000 * phrase_count * total_words // (
        left_count * right_count
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " ...")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert mine_collocations(make_df(spark, TEXTS_SCHEMA, rows), 1).collect() == []


def test_rejects_invalid_min_count(spark):
    with pytest.raises(ValueError, match="min_count"):
        mine_collocations(make_df(spark, TEXTS_SCHEMA, []), 0)
