"""Skew-resistant joins that salt hot keys.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
from a shuffle. That does not hold for a side aggregated by the join key, which is the common
case here. These joins therefore detect hot keys up front and salt only those. Which keys are
classified as hot affects only how the work is distributed, never the result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from audiencemill.operators.columns import column
from audiencemill.operators.sketches import find_frequent_values
from audiencemill.sources.workspace import materialize

# Minimum row count for a hot key. A single task can handle fewer rows, whatever their share.
HOT_KEY_ROWS_SETTING = "spark.audiencemill.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
# Smallest share detectable at Spark's maximum sketch size: half a partition at 50,000 partitions.
_MIN_HOT_KEY_SHARE = 1 / 100_000
_HOT_KEY_CACHE_SIZE = 64
_ESTIMATED_BYTES_PER_HASH = 16
# Detection runs on a sample sized so that the smallest hot key still has this many rows.
_SAMPLED_ROWS_PER_HOT_KEY = 1000
# Salt buckets smaller than a partition keep the load balanced when several hash to the same task.
_SALTS_PER_PARTITION = 4
# Size estimates come from compressed files. If the actual size exceeds the broadcast threshold,
# Spark may fall back to a shuffle join, so skip salting only well below the threshold.
_BROADCAST_MARGIN = 8

# Maps the hash of each hot key to its number of salt buckets.
HotKeys = dict[int, int]
Keys = Sequence[str | Column]

_hot_key_cache: dict[tuple, HotKeys] = {}

_LEFT_SALT = "_left_salt"
_RIGHT_SALT = "_right_salt"


def is_broadcastable(df: DataFrame, margin: int = 1) -> bool:
    """Return whether Spark's size estimate times ``margin`` is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return not df.isStreaming and _estimated_bytes(df) * margin <= threshold


def materialize_for_broadcast(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame that is likely much smaller than Spark estimates.

    Spark can then see its actual size and broadcast it without first shuffling the other side
    of the join. This also saves a streaming query from recomputing it for every micro-batch.
    """
    return df if is_broadcastable(df) else materialize(df, label)


def key_hash(keys: Keys) -> Column:
    return F.xxhash64(*[column(key) if isinstance(key, str) else key for key in keys])


def detect_hot_keys(df: DataFrame, keys: Keys) -> HotKeys:
    """Return the hash and salt bucket count of each key that would overload a task.

    Scans the key columns once and shuffles only sketches. Streaming inputs and inputs too small
    to have a hot key are not scanned. Returns at most four keys per shuffle partition. Results
    are cached, so a table is not rescanned while its size is unchanged.
    """
    conf = df.sparkSession.conf
    min_rows = max(1, int(conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))))
    hashes = df.select(key_hash(keys).alias("hash"))
    if (
        df.isStreaming
        or _estimated_bytes(hashes) < min_rows * _ESTIMATED_BYTES_PER_HASH
    ):
        return {}

    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    cache_key = (
        hashes.semanticHash(),
        _estimated_bytes(hashes),
        num_partitions,
        min_rows,
    )
    if (hot_keys := _hot_key_cache.get(cache_key)) is None:
        if len(_hot_key_cache) >= _HOT_KEY_CACHE_SIZE:
            _hot_key_cache.clear()
        hot_keys = _hot_key_cache[cache_key] = _scan_for_hot_keys(
            hashes, num_partitions, min_rows
        )
    return hot_keys


def _scan_for_hot_keys(
    hashes: DataFrame, num_partitions: int, min_rows: int
) -> HotKeys:
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    min_share = max(0.5 / num_partitions, _MIN_HOT_KEY_SHARE)
    frequent_hashes = find_frequent_values(
        hashes.sample(sample_fraction, seed=0), F.col("hash"), min_share
    )
    return {
        hash_value: 2
        ** math.ceil(
            math.log2(
                max(2, row_count / total_rows * num_partitions * _SALTS_PER_PARTITION)
            )
        )
        for hash_value, row_count, total_rows in frequent_hashes.collect()
        if row_count >= min_rows * sample_fraction
    }


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_like: DataFrame | None = None,
    right_like: DataFrame | None = None,
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys on either side to spread them across tasks.

    If a side is streaming or expensive to recompute, pass a DataFrame with the same hot keys
    as ``left_like`` or ``right_like`` to run detection on instead.
    """
    # Spark broadcasts a small side automatically, in which case there is no shuffle by key.
    has_small_side = any(
        is_broadcastable(side, _BROADCAST_MARGIN) for side in (left, right)
    )
    if has_small_side or not (hash_keys := _hash_compatible_keys(left, right, keys)):
        return left.join(right, list(keys))
    left_hot_keys = detect_hot_keys(left if left_like is None else left_like, hash_keys)
    right_hot_keys = detect_hot_keys(
        right if right_like is None else right_like, hash_keys
    )
    return _salted_join(left, right, keys, "inner", left_hot_keys, right_hot_keys)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    least: int = 1,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``; for the last two the lookup is
    reduced to its distinct keys. If ``df`` is streaming or expensive to recompute, pass a
    DataFrame with the same hot keys as ``like`` to run detection on instead. ``least`` is the
    minimum number of salt buckets per key, for inputs whose hot keys cannot be known in advance.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"Cannot spread a join of type {how!r}")
    if how in ("semi", "anti"):
        lookup = lookup.select(*map(column, keys)).distinct()
    if is_broadcastable(lookup, _BROADCAST_MARGIN) or not (
        hash_keys := _hash_compatible_keys(df, lookup, keys)
    ):
        return df.join(lookup, list(keys), how)
    hot_keys = detect_hot_keys(df if like is None else like, hash_keys)
    return _salted_join(df, lookup, keys, how, hot_keys, {}, least)


def salt_hot_rows(
    df: DataFrame, keys: Keys, hot_keys: HotKeys, salt_col: str, least: int = 1
) -> DataFrame:
    """Add ``salt_col``, spreading hot keys over their salt buckets and other keys over ``least``.

    The salt hashes the row and its partition ID, so even duplicate rows are spread out. It does
    not depend on row order or random state, so a task retried after executor loss assigns every
    row to the same bucket.
    """
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_hash = F.xxhash64(F.spark_partition_id(), *map(column, hashable_cols))
    num_salts = _num_salts(keys, hot_keys, least)
    return df.withColumn(
        salt_col,
        F.when(num_salts > 1, F.pmod(row_hash, num_salts).cast("int")).otherwise(0),
    )


def replicate_hot_rows(
    df: DataFrame, keys: Keys, hot_keys: HotKeys, salt_col: str, least: int = 1
) -> DataFrame:
    """Replicate each row once per salt value that ``salt_hot_rows`` can assign to its key."""
    return df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), _num_salts(keys, hot_keys, least) - 1))
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys,
    left_min_salts: int = 1,
) -> DataFrame:
    """Join after salting each side's hot keys and replicating the other side's matching rows."""
    # Filter null keys explicitly: salting stops the optimizer from dropping them at the scan.
    for key in keys:
        right = right.filter(column(key).isNotNull())
        if how in ("inner", "semi"):
            left = left.filter(column(key).isNotNull())

    salt_cols = []
    hash_keys = _hash_compatible_keys(left, right, keys)
    if left_hot_keys or left_min_salts > 1:
        left = salt_hot_rows(left, hash_keys, left_hot_keys, _LEFT_SALT, left_min_salts)
        right = replicate_hot_rows(
            right, hash_keys, left_hot_keys, _LEFT_SALT, left_min_salts
        )
        salt_cols.append(_LEFT_SALT)
    if right_hot_keys:
        right = salt_hot_rows(right, hash_keys, right_hot_keys, _RIGHT_SALT)
        left = replicate_hot_rows(left, hash_keys, right_hot_keys, _RIGHT_SALT)
        salt_cols.append(_RIGHT_SALT)
    return left.join(right, [*keys, *salt_cols], how).drop(*salt_cols)


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _hash_compatible_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> Keys | None:
    """Return join key expressions for which equal values hash identically on both sides.

    Mismatched integer and decimal types are widened to a common type. Any other mismatch returns
    None and leaves the join to Spark, because equality then depends on the session configuration.
    """
    fields = [*left.schema, *right.schema]
    hash_keys = []
    for key in keys:
        dtypes = {
            field.dataType for field in fields if field.name.lower() == key.lower()
        }
        if len({dtype.simpleString() for dtype in dtypes}) <= 1:
            hash_keys.append(key)
        elif all(isinstance(dtype, (IntegralType, DecimalType)) for dtype in dtypes):
            hash_keys.append(column(key).try_cast("decimal(38,0)"))
        else:
            return None
    return hash_keys


def _num_salts(keys: Keys, hot_keys: HotKeys, least: int) -> Column:
    """Return the number of salt buckets for a row's key, which is ``least`` unless it is hot."""
    hashes_by_num_salts = defaultdict(list)
    for hash_value, num_salts in hot_keys.items():
        hashes_by_num_salts[max(num_salts, least)].append(hash_value)
    cases = [
        F.when(key_hash(keys).isin(hashes), num_salts)
        for num_salts, hashes in hashes_by_num_salts.items()
    ]
    return F.coalesce(*cases, F.lit(least))
