"""Build word shingle sets and find the shingles shared between documents.

A shingle is a 64-bit hash of consecutive words. Nearly all shingles occur in a single document
and cannot produce a match. Filtering them out takes one shuffle of all shingles, packed into
binary blocks at about ten bytes per shingle. Only documents with enough shared shingles to reach
the threshold are passed to the join.

A passage is a group of shingles that occur in the same set of documents. Its key is the document
frequency followed by a 40-bit fingerprint of those documents, so rarer passages have smaller keys.
Every global ordering keeps a passage contiguous, so a prefix consists of a few passages regardless
of how many shingles they contain.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from audiencemill.llm.frames import repartition_by_group_index, get_shuffle_partitions
from audiencemill.llm.text_arrays import (
    TextBuffer,
    WordSpans,
    sizes_to_bounds,
    mix64,
    bounds_to_segment_ids,
    packed,
    concat_ranges,
    find_run_bounds,
    segment_sums,
    slice_batches,
    unpacked,
)
from audiencemill.operators.skew import is_broadcastable
from audiencemill.sources.workspace import materialize_measured

# Target average bucket size. Each shingle needs about 100 bytes of working memory.
SHINGLES_PER_BUCKET = 500_000
# Caps the common-shingle lookup table sent to every task at 4 MB.
MAX_COMMON_SHINGLES = 1 << 18
_COMMON_SHINGLE_MIN_DOCS = 4
_PACKING_SLICE_BYTES = 4 << 20
# Once duplicates hold this fraction of all shingles, shuffling those costs more than the texts.
_DEDUP_MIN_DUPLICATE_RATIO = 0.25
_FINGERPRINT_BITS = 40

_BLOCK_SCHEMA = "bucket INT, owners BINARY, shingles BINARY"
_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "centrality": pa.float64(),
        "shingles": pa.list_(pa.int64()),
        "prefixes": pa.list_(pa.list_(pa.int64())),
        "rests": pa.list_(pa.list_(pa.int64())),
    }
)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles in one flat array, and the bounds of each set.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words = WordSpans.of(TextBuffer.of(texts))
    word_counts = np.diff(words.bounds)
    text_starts = words.bounds[:-1] + np.arange(len(word_counts)) * (width - 1)
    padded_hashes = np.zeros(
        len(words.hashes) + len(word_counts) * (width - 1), np.uint64
    )
    padded_hashes[concat_ranges(text_starts, word_counts)] = words.hashes

    num_windows = max(len(padded_hashes) - width + 1, 0)
    multipliers = mix64(np.arange(1, width + 1)) | np.uint64(1)
    window_sums = sum(
        padded_hashes[i : i + num_windows] * multipliers[i] for i in range(width)
    )
    sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    shingles = mix64(window_sums[concat_ranges(text_starts, sizes)]).view(np.int64)

    bounds = sizes_to_bounds(sizes)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[bounds[:-1][sizes > 0]] = True
    return shingles[is_first], sizes_to_bounds(segment_sums(is_first, bounds, np.int64))


def set_keys(shingles: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Return a 128-bit hash key for each set produced by ``build_shingle_sets``."""
    return [
        hashlib.sha256(shingle_set).digest()[:16]
        for shingle_set in np.split(shingles, bounds[1:-1])
    ]


def profile_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each document's ``doc_id``, shingle set ``size`` and 128-bit ``set_key``.

    The first row of each slice also lists the slice's frequent shingles (``repeated``), with their
    document frequencies (``holders``) and ``fingerprints``. This avoids another pass over the
    texts to find the common shingles.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, bounds = build_shingle_sets(batch["text"], width)
            doc_ids = batch["doc_id"].to_numpy()
            distinct_shingles, doc_freqs = np.unique(shingles, return_counts=True)
            frequent_table = _ShingleTable(
                distinct_shingles[doc_freqs >= _COMMON_SHINGLE_MIN_DOCS]
            )
            is_frequent = frequent_table.places_of(shingles) >= 0
            _, *stats = _count_shingles(
                shingles[is_frequent],
                doc_ids[bounds_to_segment_ids(bounds)[is_frequent]],
            )
            list_offsets = np.append(0, np.full(len(doc_ids), len(stats[0])))
            stat_columns = [
                pa.ListArray.from_arrays(list_offsets, values) for values in stats
            ]
            yield pa.record_batch(
                [doc_ids, np.diff(bounds), set_keys(shingles, bounds), *stat_columns],
                ["doc_id", "size", "set_key", "repeated", "holders", "fingerprints"],
            )

    return docs.mapInArrow(
        profile_batches,
        "doc_id BIGINT, size BIGINT, set_key BINARY, "
        "repeated ARRAY<BIGINT>, holders ARRAY<BIGINT>, fingerprints ARRAY<BIGINT>",
    )


def find_candidate_sets(
    docs: DataFrame,
    profiles: DataFrame,
    classes: DataFrame,
    width: int,
    threshold_pct: int,
    num_orderings: int,
) -> DataFrame:
    """Return class representatives that share at least ``threshold_pct`` percent of their shingles.

    The representative is the first document of an equivalence class. Each row has ``doc_id``,
    ``size``, the shared ``shingles``, and a ``centrality`` that is highest for the most typical
    member of a near-duplicate cluster. For each of the ``num_orderings`` global orderings,
    ``prefixes`` holds the passages in the document's prefix, and ``rests`` holds the number of
    shingles remaining from each of those passages onward.
    """
    docs_to_count, num_shingles = _select_docs_to_count(docs, classes)
    num_buckets = max(
        math.ceil(num_shingles / SHINGLES_PER_BUCKET),
        get_shuffle_partitions(docs.sparkSession),
    )
    common_table, common_passages = _find_common_shingles(profiles)

    def group_by_bucket(blocks: DataFrame) -> GroupedData:
        return repartition_by_group_index(blocks, "bucket", num_buckets).groupBy(
            "bucket"
        )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _PACKING_SLICE_BYTES):
            shingles, bounds = build_shingle_sets(batch["text"], width)
            doc_ids = batch["doc_id"].to_numpy()[bounds_to_segment_ids(bounds)]
            bucket_ids = shingles % num_buckets
            # Salt common shingles to avoid skew. Their passages are known, so any bucket works.
            is_common = common_table.places_of(shingles) >= 0
            bucket_ids[is_common] = _hash_ids(doc_ids[is_common]) % num_buckets
            yield _blocks(bucket_ids, owners=doc_ids, shingles=shingles)

    def find_shared_shingles(blocks: pa.Table) -> pa.Table:
        doc_ids = unpacked(blocks["owners"])
        shingles = unpacked(blocks["shingles"])
        sort_order, _, doc_freqs, fingerprints = _count_shingles(shingles, doc_ids)
        doc_ids = doc_ids[sort_order]
        shingles = shingles[sort_order]
        passages = np.repeat(_passage_key(doc_freqs, fingerprints), doc_freqs)
        common_idx = common_table.places_of(shingles)
        passages[common_idx >= 0] = common_passages[common_idx[common_idx >= 0]]
        is_shared = passages >> _FINGERPRINT_BITS > 1
        doc_ids = doc_ids[is_shared]
        shingles = shingles[is_shared]
        passages = passages[is_shared]
        bucket_ids = _hash_ids(doc_ids) % num_buckets
        return pa.table(
            _blocks(bucket_ids, owners=doc_ids, shingles=shingles, passages=passages)
        )

    def partition_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, sizes = (values.to_numpy() for values in batch.columns)
            yield _blocks(_hash_ids(doc_ids) % num_buckets, owners=doc_ids, sizes=sizes)

    def build_sets(shingle_blocks: pa.Table, size_blocks: pa.Table) -> pa.Table:
        return _build_ordered_sets(
            shingle_blocks, size_blocks, threshold_pct, num_orderings
        )

    shared_blocks = group_by_bucket(
        docs_to_count.mapInArrow(partition_shingles, _BLOCK_SCHEMA)
    )
    shared_blocks = shared_blocks.applyInArrow(
        find_shared_shingles, f"{_BLOCK_SCHEMA}, passages BINARY"
    )
    set_sizes = classes.filter("doc_id = class_id AND n_shingles > 0").select(
        "doc_id", "n_shingles"
    )
    set_sizes = set_sizes.mapInArrow(
        partition_sizes, "bucket INT, owners BINARY, sizes BINARY"
    )
    return (
        group_by_bucket(shared_blocks)
        .cogroup(group_by_bucket(set_sizes))
        .applyInArrow(
            build_sets,
            "doc_id BIGINT, size BIGINT, centrality DOUBLE, shingles ARRAY<BIGINT>, "
            "prefixes ARRAY<ARRAY<BIGINT>>, rests ARRAY<ARRAY<BIGINT>>",
        )
    )


def _select_docs_to_count(docs: DataFrame, classes: DataFrame) -> tuple[DataFrame, int]:
    """Return the documents whose shingles should be counted, and their total shingle count.

    A duplicate set adds no new matches and only makes its shingles appear shared. Duplicates are
    excluded if their IDs can be broadcast, or if the savings justify shuffling the texts.
    """
    total_shingles = classes.agg(F.sum("n_shingles")).first()[0] or 0
    duplicates = classes.filter("doc_id != class_id").select("doc_id", "n_shingles")
    duplicates, metrics = materialize_measured(
        duplicates, "copies", shingles=F.sum("n_shingles")
    )
    dup_ids = duplicates.select("doc_id")
    dup_shingles = metrics["shingles"] or 0
    if dup_shingles and (
        is_broadcastable(dup_ids)
        or dup_shingles >= _DEDUP_MIN_DUPLICATE_RATIO * total_shingles
    ):
        return docs.join(dup_ids, "doc_id", "anti"), total_shingles - dup_shingles
    return docs, total_shingles


class _ShingleTable:
    """Sorted shingle lookup table with a Bloom-style prefilter that rejects most misses early."""

    def __init__(self, shingles: np.ndarray) -> None:
        self._shingles = shingles
        self._may_hold = np.zeros(1 << (8 * len(shingles)).bit_length(), bool)
        self._may_hold[shingles & len(self._may_hold) - 1] = True

    def places_of(self, shingles: np.ndarray) -> np.ndarray:
        """Return each shingle's index in the table, or -1 if it is absent."""
        indices = np.full(len(shingles), -1)
        candidates = np.flatnonzero(
            self._may_hold.take(shingles & len(self._may_hold) - 1)
        )
        slots = np.searchsorted(self._shingles, shingles[candidates]) % max(
            len(self._shingles), 1
        )
        indices[candidates] = np.where(
            self._shingles[slots] == shingles[candidates], slots, -1
        )
        return indices


def _find_common_shingles(profiles: DataFrame) -> tuple[_ShingleTable, np.ndarray]:
    """Return the most frequent shingles and their passage keys, estimated from per-slice counts.

    These estimates affect only performance, not which documents match.
    """
    slice_stats = profiles.select(
        F.inline(F.arrays_zip("repeated", "holders", "fingerprints"))
    )
    totals = slice_stats.groupBy("repeated")
    totals = totals.agg(F.sum("holders").alias("holders"), F.bit_xor("fingerprints"))
    most_common = (
        totals.orderBy(F.desc("holders"), "repeated")
        .limit(MAX_COMMON_SHINGLES)
        .toArrow()
    )
    shingles, doc_freqs, fingerprints = (
        column.to_numpy() for column in most_common.sort_by("repeated").columns
    )
    return _ShingleTable(shingles), _passage_key(doc_freqs, fingerprints)


def _count_shingles(
    shingles: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sort order, distinct shingles, and their document frequencies and fingerprints."""
    sort_order = np.argsort(shingles)
    bounds = find_run_bounds(shingles[sort_order])
    fingerprints = np.bitwise_xor.reduceat(_hash_ids(doc_ids[sort_order]), bounds[:-1])
    return sort_order, shingles[sort_order[bounds[:-1]]], np.diff(bounds), fingerprints


def _passage_key(doc_freqs: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    capped_freqs = np.minimum(doc_freqs, (1 << 63 - _FINGERPRINT_BITS) - 1)
    return capped_freqs << _FINGERPRINT_BITS | fingerprints % (1 << _FINGERPRINT_BITS)


def _build_ordered_sets(
    shingle_blocks: pa.Table,
    size_blocks: pa.Table,
    threshold_pct: int,
    num_orderings: int,
) -> pa.Table:
    doc_ids, shingles, passages = map(
        unpacked, shingle_blocks.drop_columns("bucket").columns
    )
    sort_order = np.argsort(doc_ids)
    ids = unpacked(size_blocks["owners"])
    sizes = unpacked(size_blocks["sizes"])
    starts, ends = (
        np.searchsorted(doc_ids[sort_order], ids, side) for side in ("left", "right")
    )
    # Unshared shingles sort first in every ordering. A prefix ends once too few remain to match.
    min_overlap = (sizes * threshold_pct + 99) // 100

    columns = {name: [] for name in _SET_SCHEMA.names}
    for i in np.flatnonzero(ends - starts >= min_overlap):
        shingle_idx = sort_order[starts[i] : ends[i]]
        doc_passages, lengths = np.unique(passages[shingle_idx], return_counts=True)
        prefixes, suffix_sizes = zip(
            *[
                _select_prefix(doc_passages, lengths, min_overlap[i], n)
                for n in range(num_orderings)
            ]
        )
        centrality = (
            np.log(doc_passages >> _FINGERPRINT_BITS) * lengths
        ).sum() / sizes[i]
        row = (
            ids[i],
            sizes[i],
            centrality,
            shingles[shingle_idx],
            prefixes,
            suffix_sizes,
        )
        for column, value in zip(columns.values(), row):
            column.append(value)
    return pa.table(columns, _SET_SCHEMA)


def _select_prefix(
    passages: np.ndarray, lengths: np.ndarray, min_overlap: int, ordering: int
) -> tuple:
    """Return the prefix passages and their suffix sizes under the given global ordering.

    Ordering 0 puts the rarest passages first. Later orderings bin document frequency more and more
    coarsely and break ties by hash.
    """
    if ordering:
        freq_bins = np.frexp(passages >> _FINGERPRINT_BITS)[1] >> ordering
        sort_order = np.lexsort((mix64(passages + ordering), freq_bins))
        passages = passages[sort_order]
        lengths = lengths[sort_order]
    suffix_sizes = np.cumsum(lengths[::-1])[::-1]
    return (
        passages[suffix_sizes >= min_overlap],
        suffix_sizes[suffix_sizes >= min_overlap],
    )


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return (mix64(ids) >> np.uint64(1)).view(np.int64)


def _blocks(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with each column's values packed into a single binary value."""
    sort_order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bounds = find_run_bounds(bucket_ids[sort_order])
    packed_columns = {
        name: packed(values[sort_order], bounds) for name, values in columns.items()
    }
    return pa.record_batch(
        {
            "bucket": bucket_ids[sort_order[bounds[:-1]]].astype(np.int32),
            **packed_columns,
        }
    )
