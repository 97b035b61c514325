"""Skew-aware ordered window operations that avoid sending a hot key's rows to a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from audiencemill.operators.skew import detect_hot_keys, key_hash
from audiencemill.sources.workspace import materialize

_SLICE_COLUMN = "_slice"
_SOURCE_PARTITION_COLUMN = "_source_partition"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results over two ranges of rows can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, lambda a, b: F.coalesce(a + b, a, b))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int = 1,
    rank_column: str = "",
) -> DataFrame:
    """Return the first ``n`` rows per key, with the row number in ``rank_column`` if given.

    Spark applies this limit in every partition before the shuffle, so a hot key contributes
    at most ``n`` rows per partition.
    """
    rank_name = rank_column or "_place"
    ranked = df.withColumn(
        rank_name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_name) <= n).drop("_place")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, sorted by ``order``.

    The aggregates are null for a key's first row, and ties are ordered arbitrarily. To get the
    previous row, take the running maximum of a struct that starts with the order columns.

    Regular keys use a single window. Hot keys, or all rows if ``keys`` is empty, are range
    partitioned into slices. ``like`` is a proxy table that is cheaper to scan and has the same
    hot keys.
    """
    if not keys:
        return _aggregate_range_partitioned(df, keys, order, aggregates)
    hot_keys = detect_hot_keys(df if like is None else like, keys)
    if not hot_keys:
        return _aggregate_single_window(df, keys, order, aggregates)
    is_hot = key_hash(keys).isin(list(hot_keys))
    return _aggregate_single_window(
        df.filter(~is_hot), keys, order, aggregates
    ).unionByName(
        _aggregate_range_partitioned(df.filter(is_hot), keys, order, aggregates)
    )


def with_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    within: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 1, either globally or per ``within`` key."""
    with_counts = with_running_aggregates(
        df, within, order, {name: running_sum(F.lit(1))}, like
    )
    return with_counts.withColumn(name, F.coalesce(F.col(name), F.lit(0)) + 1)


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_single_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = _preceding_rows_window(keys, order)
    return df.withColumns(
        {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }
    )


def _aggregate_range_partitioned(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Aggregate within range partitions (slices), then merge in the totals of preceding slices."""
    # Materialize the slices because a second range shuffle would sample different boundaries.
    # The source partition id breaks ties, so even identical rows can be split across slices.
    sliced = materialize(
        df.withColumn(_SOURCE_PARTITION_COLUMN, F.spark_partition_id())
        .repartitionByRange(*keys, *order, _SOURCE_PARTITION_COLUMN)
        .select(*df.columns, F.spark_partition_id().alias(_SLICE_COLUMN)),
        "slices",
    )

    # One row per slice and hot key. A key only spans adjacent slices, so each slice has
    # at most one carry-over row, and only those rows are broadcast.
    slice_totals = sliced.groupBy(*keys, _SLICE_COLUMN).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    preceding_slices = _preceding_rows_window(keys, [_SLICE_COLUMN])
    carry_df = slice_totals.select(
        F.struct(
            *keys,
            _SLICE_COLUMN,
            *[
                agg.aggregate(F.col(name)).over(preceding_slices).alias(name)
                for name, agg in aggregates.items()
            ],
        ).alias("_carried"),
        F.count("*").over(preceding_slices).alias("_slices_before"),
    )
    carry_df = carry_df.filter(F.col("_slices_before") > 0).select("_carried")

    carry = F.col("_carried")
    join_condition = reduce(
        and_, [F.col(name).eqNullSafe(carry[name]) for name in (_SLICE_COLUMN, *keys)]
    )
    return (
        _aggregate_single_window(sliced, [_SLICE_COLUMN, *keys], order, aggregates)
        .join(F.broadcast(carry_df), join_condition, "left")
        .withColumns(
            {
                name: agg.combine(carry[name], F.col(name))
                for name, agg in aggregates.items()
            }
        )
        .drop(_SLICE_COLUMN, "_carried")
    )
