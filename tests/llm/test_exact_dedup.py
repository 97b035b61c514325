"""Tests for exact deduplication based on content-defined chunking."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from audiencemill.llm import queries
from audiencemill.llm.exact_dedup import (
    split_into_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import as_multiset, make_df


def make_corpus():
    rng = random.Random(1)
    base = generate_text(rng, 3000)
    other = generate_text(rng, 3000)
    variants = [
        base,
        base.replace(" ", "\t\r\n"),
        base + " ",
        " " + base,
        base.upper(),
        base[:-1],
    ]
    near_misses = [base + other, other + base, "a\u00a0b", "a b"]
    return [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *variants, *near_misses, *["hot"] * 20]


def brute_force_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


def test_sample_data_matches_sql(spark, sample_dir):
    assert_matches_sql(spark, queries.exact_duplicate_groups, sample_dir)


def test_groups_only_texts_equal_after_whitespace_normalization(spark, either_size):
    assert as_multiset(
        find_exact_duplicates(documents(spark, make_corpus()))
    ) == as_multiset(brute_force_exact_dedup(make_corpus()))


@pytest.mark.parametrize("values", [1, 3])
def test_handles_chunk_hash_collisions(spark, values):
    groups = find_exact_duplicates(
        documents(spark, make_corpus()), digest=lambda c: F.crc32(c) % values
    )
    assert as_multiset(groups) == as_multiset(brute_force_exact_dedup(make_corpus()))


def test_insertion_does_not_change_later_chunks(spark):
    text = generate_text(random.Random(2), 5000)
    docs = documents(spark, [text, "A new start. " + text])
    chunked_df = docs.select("doc_id", split_into_chunks(F.col("text")))
    before, after = (chunks for _, chunks in sorted(chunked_df.collect()))
    assert "".join(before) == text and len(before) > 10
    assert before[1:] == after[-(len(before) - 1) :]


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [(None, "a"), (1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, None)]
    docs = make_df(spark, "doc_id BIGINT, text STRING", rows)
    docs = with_conflicting_columns(docs, ["kept", "chunks", "_dropped", "id", "row"])
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert as_multiset(deduped_df.select("doc_id", "text")) == as_multiset(
        [(1, "a"), (2, "b"), (4, None)]
    )


def test_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
