"""Map-side combiners that reduce rows before a shuffle, where Spark has no built-in equivalent.

They run in Python workers on Arrow batches. This module is pickled by value, so the
package does not need to be installed on executors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch. Duplicates across batches may remain."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def find_local_roots(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    """Return ``node``, ``root`` and the root's ``rank`` for each task-local chunk of edges ``(a, b)``.

    The root is the lowest-ranked node in the node's connected component within the chunk. Ranks
    are a permutation of the ids that depends only on ``seed``, so they are consistent across tasks.
    """

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += batch.num_rows
            if num_rows >= edges_per_chunk:
                yield _compute_roots(pa.Table.from_batches(buffer), seed)
                buffer, num_rows = [], 0
        if num_rows:
            yield _compute_roots(pa.Table.from_batches(buffer), seed)

    return edges.select("a", "b").mapInArrow(
        find_roots, "node BIGINT, root BIGINT, rank BIGINT"
    )


def _compute_roots(edges: pa.Table, seed: int) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    ranks, first_index, inverse = np.unique(
        _ranks(endpoints, seed), return_index=True, return_inverse=True
    )
    a, b = np.split(inverse, 2)

    parent = np.arange(len(ranks))
    while (roots_differ := parent[a] != parent[b]).any():
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent

    nodes = endpoints[first_index]
    return pa.record_batch(
        [nodes, nodes[parent], ranks[parent]], ["node", "root", "rank"]
    )


def _ranks(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash 64-bit ids to ranks with a bijective mixer (the SplitMix64 finalizer)."""
    mixed = ids.view(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(31))).view(np.int64)
