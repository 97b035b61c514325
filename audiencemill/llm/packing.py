"""Best-fit bin packing of documents into training sequences of several allowed lengths.

Document pieces are hash-partitioned into shards of bounded size, and each shard is packed with
best-fit decreasing across all capacities at once. Only ids and lengths are shuffled. A shard with
thousands of pieces leaves only its last few sequences partly filled, so sharding adds negligible
padding.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencemill.llm.frames import word_count
from audiencemill.operators.columns import column
from audiencemill.sources.workspace import materialize_measured

CAPACITIES = (512, 1024, 2048, 4096)
PIECES_PER_SHARD = 20_000

_PIECE_SORT_KEYS = [("length", "descending")] + [
    (name, "ascending") for name in ("doc_id", "doc_length", "copy", "start")
]


def training_cost(capacity: int) -> float:
    """Return a sequence's cost in tokens: fixed overhead, capacity and quadratic attention."""
    return 128 + capacity + capacity**2 / 24_576


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack positive lengths in order; return each item's bin and offset, and each bin's capacity.

    Each item goes into the open bin, of any capacity, with the least free space that fits it. If
    none fits, a new bin is opened using the capacity with the lowest cost per token that holds the
    item. Finally, every bin is resized to the cheapest capacity that holds its contents.
    """
    by_unit_cost = sorted(costs, key=lambda size: (costs[size] / size, size))
    by_cost = sorted(costs, key=lambda size: (costs[size], size))
    bin_ids, offsets, bin_loads = [], [], []
    free_spaces: list[int] = []
    bins_by_free_space = defaultdict(list)
    for length in lengths:
        best_fit_idx = bisect_left(free_spaces, length)
        if best_fit_idx < len(free_spaces):
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
        else:
            free_space = next(size for size in by_unit_cost if size >= length)
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        if free_space > length:
            if not bins_by_free_space[free_space - length]:
                insort(free_spaces, free_space - length)
            bins_by_free_space[free_space - length].append(bin_id)
    return (
        bin_ids,
        offsets,
        [next(size for size in by_cost if size >= load) for load in bin_loads],
    )


def pack_sequences(
    docs: DataFrame,
    capacities: Sequence[int] = CAPACITIES,
    cost_fn: Callable[[int], float] = training_cost,
    length: Column | None = None,
    id_column: str = "doc_id",
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each document piece to a token span in a training sequence.

    Each output row places ``length`` tokens, beginning at ``start`` in a document (``doc_id``,
    ``copy``, ``doc_length``), at ``offset`` in sequence ``sequence_id``, which holds ``capacity``
    tokens. The ``length`` argument is a document's token count and defaults to the word count of
    ``text``.

    Only documents longer than the largest capacity are split, into full sequences plus a
    remainder. A null or empty text yields a row with length 0 and no sequence. All rows are packed,
    including those with a null id, and duplicates are numbered from 0 in ``copy``. Ties are broken
    by id, so the result is deterministic. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    if not capacities or min(capacities) < 1:
        raise ValueError("Give at least one capacity, and only positive ones")
    costs = {size: cost_fn(size) for size in capacities}
    max_capacity = max(capacities)
    length = (
        word_count("text")
        if length is None
        else F.greatest(length.cast("bigint"), F.lit(0))
    )
    doc_lengths = docs.groupBy(
        column(id_column).alias("doc_id"), length.alias("doc_length")
    )
    pieces_per_copy = F.greatest(F.ceil(F.col("doc_length") / max_capacity), F.lit(1))
    doc_lengths, metrics = materialize_measured(
        doc_lengths.agg(F.count("*").alias("copies")),
        "lengths",
        pieces=F.sum(F.col("copies") * pieces_per_copy),
    )
    num_shards = max(1, math.ceil((metrics["pieces"] or 0) / pieces_per_shard))

    last_start = F.greatest(F.col("doc_length") - 1, F.lit(0))
    pieces = (
        _explode_copies(doc_lengths)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(max_capacity)))
        )
        .withColumn(
            "length", F.least(F.col("doc_length") - F.col("start"), F.lit(max_capacity))
        )
        .select("doc_id", "copy", "doc_length", "start", "length")
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(_PIECE_SORT_KEYS)
        lengths = shard["length"].to_numpy()
        bin_ids, offsets, bin_capacities = pack_best_fit(
            lengths[lengths > 0].tolist(), costs
        )
        bin_ids = np.array(bin_ids, np.int64)
        null_padding = pa.nulls(int((lengths == 0).sum()), pa.int64())
        placement_columns = {
            "sequence_id": bin_ids * num_shards + shard["shard"][0].as_py(),
            "capacity": np.array(bin_capacities, np.int64)[bin_ids],
            "offset": offsets,
        }
        for name, values in placement_columns.items():
            shard = shard.append_column(
                name, [pa.array(values, pa.int64()), null_padding]
            )
        return shard.drop_columns("shard")

    output_schema = f"{pieces.schema.toDDL().replace(' NOT NULL', '')}, "
    output_schema += "sequence_id BIGINT, capacity BIGINT, offset BIGINT"
    shard_id = F.pmod(
        F.xxhash64("doc_id", "doc_length", "copy", "start"), F.lit(num_shards)
    )
    return (
        pieces.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(pack_shard, output_schema)
    )


def _explode_copies(doc_lengths: DataFrame, batch_size: int = 10_000) -> DataFrame:
    """Explode to one row per copy, spreading heavily repeated rows across tasks to avoid skew."""
    last_copy = F.col("copies") - 1
    batches = doc_lengths.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_copy, F.lit(batch_size)))
    )
    copy_indices = F.sequence(
        "first", F.least(F.col("first") + batch_size - 1, last_copy)
    )
    return batches.repartition("doc_id", "doc_length", "first").withColumn(
        "copy", F.explode(copy_indices)
    )
