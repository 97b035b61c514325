"""Tests for best-fit bin packing into sequences of multiple lengths."""

import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from audiencemill.llm import queries
from audiencemill.llm.packing import (
    CAPACITIES,
    pack_best_fit,
    pack_sequences,
    training_cost,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import as_multiset, make_df

COSTS = {4: 6.0, 8: 9.0, 16: 20.0}


def assert_valid_packing(pieces, lengths):
    """Assert that every token of every row fills exactly one slot, and return slot utilization."""
    by_sequence = defaultdict(list)
    by_copy = defaultdict(list)
    for piece in pieces:
        by_copy[piece.doc_id, piece.doc_length, piece.copy].append(
            (piece.start, piece.length)
        )
        assert (piece.sequence_id is None) == (piece.length == 0)
        if piece.length:
            by_sequence[piece.sequence_id, piece.capacity].append(
                (piece.offset, piece.length)
            )

    def get_contiguous_length(spans):
        end = 0
        for start, length in sorted(spans):
            assert start == end
            end += length
        return end

    assert Counter(
        (key[0], get_contiguous_length(spans)) for key, spans in by_copy.items()
    ) == Counter(lengths)
    assert len({sequence_id for sequence_id, _ in by_sequence}) == len(by_sequence)
    for (_, capacity), spans in by_sequence.items():
        assert capacity == min(
            size for size in CAPACITIES if size >= get_contiguous_length(spans)
        )
    return sum(length for _, length in lengths) / sum(
        capacity for _, capacity in by_sequence
    )


def test_opens_cheapest_bin_size_then_shrinks_bins_to_fit():
    bins, offsets, sizes = pack_best_fit([11, 7, 5, 3, 1], COSTS)
    assert (bins, offsets, sizes) == ([0, 1, 0, 2, 1], [0, 0, 11, 0, 7], [16, 8, 4])


@given(st.lists(st.integers(1, 16), max_size=40))
def test_assigns_each_item_to_best_fit_bin(lengths):
    free_by_bin = []
    for length, bin_index in zip(lengths, pack_best_fit(lengths, COSTS)[0]):
        candidates = [free for free in free_by_bin if free >= length]
        if candidates:
            assert free_by_bin[bin_index] == min(candidates)
        else:
            assert bin_index == len(free_by_bin)
            free_by_bin.append(8 if length <= 8 else 16)
        free_by_bin[bin_index] -= length


def test_sharded_packing_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    lengths = [(n, int(rng.lognormvariate(5.5, 1.2))) for n in range(6000)] + [
        (7, 300)
    ] * 3000
    docs = make_df(spark, "doc_id BIGINT, tokens BIGINT", lengths)
    first, second = (
        pack_sequences(
            docs.repartition(n), length=F.col("tokens"), pieces_per_shard=2000
        ).collect()
        for n in (1, 5)
    )
    assert assert_valid_packing(first, lengths) > 0.95
    assert as_multiset(first) == as_multiset(second)


def test_sample_has_minimal_padding(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    lengths = [(doc.doc_id, len(split_words(doc.text))) for doc in docs]
    assert (
        assert_valid_packing(
            queries.packed_sequences(spark, sample_dir).collect(), lengths
        )
        > 0.99
    )


def test_query_matches_brute_force_best_fit(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    max_capacity, bins = max(CAPACITIES), []
    sizes = [len(split_words(doc.text)) for doc in docs]
    lengths = [
        min(size - start, max_capacity)
        for size in sizes
        for start in range(0, size, max_capacity)
    ]
    for length in sorted(lengths, reverse=True):
        if not any(free >= length for free, _ in bins):
            eligible_sizes = [size for size in CAPACITIES if size >= length]
            bins.append(
                (min(eligible_sizes, key=lambda size: training_cost(size) / size), 0)
            )
        # Break ties in favor of the most recently filled bin.
        best_bin = max(
            (-free, n) for n, (free, _) in enumerate(bins) if free >= length
        )[1]
        free, used = bins.pop(best_bin)
        bins.append((free - length, used + length))

    packed = queries.packed_sequences(spark, sample_dir).dropna(subset="sequence_id")
    actual = packed.groupBy("sequence_id", "capacity").sum("length").drop("sequence_id")
    assert as_multiset(actual) == as_multiset(
        (min(c for c in CAPACITIES if c >= used), used) for _, used in bins
    )


def test_preserves_all_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None)))
    lengths = [(doc.doc_id, len(split_words(doc.text))) for doc in docs.collect()]
    docs = with_conflicting_columns(
        docs, ["length", "copy", "copies", "shard", "doc_length"]
    )
    assert_valid_packing(pack_sequences(docs).collect(), lengths)


def test_empty_input(spark):
    assert pack_sequences(documents(spark, [])).collect() == []
