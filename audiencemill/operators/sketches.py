"""Find a column's frequent values (heavy hitters) in a single pass with bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Merge sketches in two stages so that no task receives a sketch from every input partition.
_MERGE_GROUPS = 64
# A frequent-items sketch of m items overcounts by less than 3.5 / m of the total row count.
_SKETCH_ERROR = 3.5


def find_frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return the values that occur in at least ``min_share`` of the rows.

    The output columns are ``value``, ``rows`` and ``total_rows``. There are no false negatives,
    and null counts as a value. ``rows`` is an upper bound that overestimates by less than
    ``min_share / 3`` of the total row count. At most ``2 / min_share`` values are returned, so
    the result is safe to collect.
    """
    max_items_tracked = F.lit(math.ceil(3 * _SKETCH_ERROR / min_share * 0.75))
    partial_sketches = df.groupBy(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("group")
    ).agg(
        F.call_function("approx_top_k_accumulate", value, max_items_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("rows"),
    )
    # Group by a constant so that empty input yields no rows instead of an unusable empty sketch.
    merged_sketch = partial_sketches.groupBy(F.lit(True).alias("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(math.ceil(2 / min_share))
    )
    return merged_sketch.select(
        F.inline(top_k).alias("value", "rows"), "total_rows"
    ).filter(F.col("rows") >= F.floor(F.col("total_rows") * min_share))
