"""Exact top-k search by inner product with the threshold algorithm (Fagin, Lotem and Naor).

The vectors are shuffled once into shards sized to fit in a task's memory. Each task builds one
sorted list per dimension of its shard, then processes the queries in batches. A query scans only
the lists of its non-zero dimensions, highest contribution first, and stops once its k-th score
exceeds the upper bound for any unseen vector. The per-shard results are then merged.

Early termination depends on the data: it is effective when a few dimensions dominate the score,
but approaches a full scan on dense vectors with many equally weighted dimensions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from audiencemill.llm.frames import (
    deduplicate_by_id,
    repartition_by_group_index,
    get_shuffle_partitions,
)
from audiencemill.llm.text_arrays import concat_ranges, find_run_bounds
from audiencemill.operators.columns import column
from audiencemill.sources.workspace import materialize_measured

# Vector components per shard. Each needs about 40 bytes of working memory.
COMPONENTS_PER_SHARD = 1 << 23
# Smaller tables are still sharded for parallelism, as long as each shard gets this many vectors.
_MIN_VECTORS_PER_SHARD = 8192
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component as a double, or null if it is not finite."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        floored = F.when(F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double"))
        return floored.when(F.abs(scaled) < math.inf, scaled)

    return F.transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    components_per_shard: int = COMPONENTS_PER_SHARD,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an id and an array of whole numbers, as integers or doubles of any magnitude.
    Scores are exact, and overflow raises an error only if a returned score exceeds 64 bits.
    Ranks start at 1, ties go to the smaller id, and a query never matches the vector with its own
    id. Shorter vectors are zero-padded. Rows with a null id, a null vector, or a null or
    non-finite component are dropped. Rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, _, query_width = _materialize_valid_vectors(
        queries, id_column, vector_column
    )
    vectors, num_vectors, vector_width = _materialize_valid_vectors(
        vectors, id_column, vector_column
    )
    width = max(query_width, vector_width, 1)
    parallelism = min(
        get_shuffle_partitions(vectors.sparkSession),
        num_vectors // _MIN_VECTORS_PER_SHARD,
    )
    num_shards = max(
        1, parallelism, math.ceil(num_vectors * width / components_per_shard)
    )

    shard_id = F.pmod(F.xxhash64("id"), F.lit(num_shards)).cast("int")
    all_shard_ids = F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    sharded_vectors = vectors.select(
        "*", shard_id.alias("shard"), F.lit(False).alias("is_query")
    )
    rows = sharded_vectors.union(queries.select("*", all_shard_ids, F.lit(True)))
    rows = repartition_by_group_index(rows, "shard", num_shards).sortWithinPartitions(
        "shard", "is_query"
    )
    candidates = rows.mapInArrow(
        partial(_search_shards, width=width, k=k),
        "query_id BIGINT, vec_id BIGINT, overflow BIGINT, score BIGINT",
    )

    order = F.desc("overflow"), F.desc("score"), "vec_id"
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    error_message = F.format_string(
        "The score of %d and %d exceeds 64 bits", "query_id", "vec_id"
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(
        F.raise_error(error_message)
    )
    top_k = candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_k.select("query_id", "rank", "vec_id", score.alias("score"))


class SortedLists:
    """Per-dimension sorted index of one shard. ``computed`` counts the scores evaluated."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        self._floats = vectors.astype(float, copy=False)
        self._largest = np.maximum(self._floats.max(axis=1), -self._floats.min(axis=1))
        self._lists = np.stack(
            [np.argsort(values).astype(np.int32) for values in vectors.T]
        )
        self.computed = 0

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """Return the top ``k`` matches as ``(negated score, id)`` pairs."""
        pos_dims = np.flatnonzero(query > 0)
        neg_dims = np.flatnonzero(query < 0)
        dimensions = np.concatenate([pos_dims, neg_dims])
        seen = self._ids == query_id
        if not len(dimensions):
            return [(0, vec_id) for vec_id in np.sort(self._ids[~seen])[:k].tolist()]

        top_k, depth = [], 0
        while not seen.all():
            window = slice(depth, depth := 2 * depth + k)
            scanned = np.concatenate(
                [self._lists[:, ::-1][pos_dims, window], self._lists[neg_dims, window]]
            )
            unseen = ~seen
            seen[scanned] = True
            top_k = sorted(
                top_k + self._best_of(np.flatnonzero(seen & unseen), query, k)
            )[:k]

            terms = query[dimensions] * self._floats[scanned[:, -1], dimensions]
            upper_bound = float(terms.sum() + 1e-12 * np.abs(terms).sum())
            # Compare strictly: an unseen vector that ties the k-th score could have a smaller id.
            if len(top_k) == k and -top_k[-1][0] > upper_bound:
                break
        return top_k

    def _best_of(
        self, rows: np.ndarray, query: np.ndarray, k: int
    ) -> list[tuple[int, int]]:
        """Return top-k candidates from ``rows``, scored as floats where exact and otherwise as ints."""
        self.computed += len(rows)
        weights = query.astype(float)
        exceeds_precision = self._largest[rows] * np.abs(weights).sum() >= 2**52
        safe_rows = rows[~exceeds_precision]
        neg_scores = -(self._floats.take(safe_rows, axis=0) @ weights).astype(np.int64)
        if len(safe_rows) > k:
            is_candidate = neg_scores <= np.partition(neg_scores, k - 1)[k - 1]
            safe_rows = safe_rows[is_candidate]
            neg_scores = neg_scores[is_candidate]
        top_indices = np.lexsort((self._ids[safe_rows], neg_scores))[:k]
        return list(
            zip(
                neg_scores[top_indices].tolist(),
                self._ids[safe_rows[top_indices]].tolist(),
            )
        ) + [
            (
                -sum(map(mul, map(int, query), map(int, self._vectors[row]))),
                int(self._ids[row]),
            )
            for row in rows[exceeds_precision]
        ]


def _search_shards(
    batches: Iterator[pa.RecordBatch], width: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's top-k results. A shard's vectors must precede its queries in the input."""

    def group_keys(batch: pa.RecordBatch) -> np.ndarray:
        return 2 * batch["shard"].to_numpy() + batch["is_query"].to_numpy(
            zero_copy_only=False
        )

    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(find_run_bounds(group_keys(batch)))
    )
    index = indexed_shard = None
    for (shard, is_query), group in groupby(
        runs, lambda run: divmod(int(group_keys(run)[0]), 2)
    ):
        if not is_query:
            index, indexed_shard = (
                SortedLists(*_to_numpy_arrays(pa.Table.from_batches(group), width)),
                shard,
            )
        elif shard == indexed_shard:
            yield from (
                _select_top_k(index, *_to_numpy_arrays(batch, width), k)
                for batch in group
            )


def _select_top_k(
    index: SortedLists, ids: np.ndarray, queries: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` matches in one shard for each query.

    A score that overflows 64 bits is only flagged with its sign, because results from other
    shards may still outrank it.
    """
    rows = []
    for query_id, query in zip(ids.tolist(), queries):
        for neg_score, vec_id in index.search(query_id, query, k):
            overflow = (-neg_score > _INT64_INFO.max) - (-neg_score < _INT64_INFO.min)
            rows.append((query_id, vec_id, overflow, 0 if overflow else -neg_score))
    columns = np.array(rows, np.int64).reshape(-1, 4).T
    return pa.record_batch(list(columns), ["query_id", "vec_id", "overflow", "score"])


def _materialize_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> tuple[DataFrame, int, int]:
    """Materialize the valid, deduplicated rows and return them with their count and maximum width."""
    vector = column(vector_column)
    is_integer = isinstance(
        rows.select(vector).schema[0].dataType.elementType, IntegralType
    )
    vector = vector.cast("array<bigint>" if is_integer else "array<double>")
    rows = rows.select(
        column(id_column).cast("bigint").alias("id"), vector.alias("vector")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    rows = deduplicate_by_id(rows, "id", "vector").filter(is_finite)
    materialized, metrics = materialize_measured(
        rows, "vectors", rows=F.count("*"), width=F.max(F.size("vector"))
    )
    return materialized, metrics["rows"], metrics["width"] or 0


def _to_numpy_arrays(
    rows: pa.Table | pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    components = pc.list_flatten(rows["vector"]).to_numpy()
    if (components % 1).any():
        raise ValueError("The components must be whole numbers; see quantized")
    matrix = np.zeros(len(rows) * width, components.dtype)
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix[concat_ranges(np.arange(len(rows)) * width, lengths)] = components
    return rows["id"].to_numpy(), matrix.reshape(-1, width)
