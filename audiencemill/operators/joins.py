"""Skew-aware inner join of two datasets on a key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from audiencemill.operators.columns import (
    column,
    require_columns,
    require_distinct_names,
)
from audiencemill.operators.skew import skew_join


def join_on(
    left: DataFrame,
    right: DataFrame,
    key: str = "id",
    right_key: str | None = None,
    like: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Inner join on ``key``. Null keys never match, and duplicate keys yield one row per pair.

    The result has the left columns in their original order, then the right columns without the
    join key. ``right_key`` names the right side's join key if it differs. ``like`` gives a cheaper
    proxy table for each side to use for hot key detection; both must name the join key ``key``.
    """
    right_key = right_key or key
    require_columns(left, [key], "the left side")
    require_columns(right, [right_key], "the right side")
    right_columns = [
        name for name in right.columns if name.lower() != right_key.lower()
    ]
    require_distinct_names([*left.columns, *right_columns], "The join")

    key = next(name for name in left.columns if name.lower() == key.lower())
    right = right.select(column(right_key).alias(key), *map(column, right_columns))
    joined = skew_join(left, right, [key], *(like or ()))
    return joined.select(*map(column, [*left.columns, *right_columns]))
