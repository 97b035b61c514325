"""A blocked Bloom filter of bounded size, built and probed using only DataFrame operations.

It drops nearly all non-matching rows on the map side, so that only possible matches are
shuffled for the join against a key set that is too large to broadcast.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencemill.llm.frames import unique_column_name

# A block is four 64-bit words, and a key sets two bits in each. At 16 keys per block, the false
# positive rate is about 1 in 500. MAX_BLOCKS caps the size at 32 MB; larger key sets raise the rate.
_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 16
MAX_BLOCKS = 1 << 20


def compute_num_blocks(keys: int, max_blocks: int = MAX_BLOCKS) -> int:
    return min(max_blocks, math.ceil(keys / _KEYS_PER_BLOCK) or 1)


def build_bloom_filter(
    keys_df: DataFrame, num_blocks: int, key: str = "key"
) -> DataFrame:
    """Build a Bloom filter on the ``key`` column, with one row of words per non-empty ``block``."""
    words = [
        F.bit_or(mask).alias(f"word_{n}")
        for n, mask in enumerate(_bit_masks(F.col(key)))
    ]
    return keys_df.groupBy(_block_index(F.col(key), num_blocks).alias("block")).agg(
        *words
    )


def probe_bloom_filter(
    df: DataFrame,
    bloom_filter: DataFrame,
    num_blocks: int,
    key: str = "key",
    how: str = "semi",
) -> DataFrame:
    """Return the rows whose ``key`` passes the filter: all true matches and some false positives.

    With ``how="anti"``, return the remaining rows, whose keys are definitely not in the set.
    """
    block_col, *word_cols = (
        unique_column_name(df, name) for name in bloom_filter.columns
    )
    bit_checks = [
        F.col(word_col).bitwiseAND(mask) == mask
        for word_col, mask in zip(word_cols, _bit_masks(F.col(key)))
    ]
    join_condition = reduce(
        Column.__and__,
        bit_checks,
        _block_index(F.col(key), num_blocks) == F.col(block_col),
    )
    return df.join(
        F.broadcast(bloom_filter.toDF(block_col, *word_cols)), join_condition, how
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, keys: int
) -> DataFrame:
    """Prefilter ``df`` with a Bloom filter built from ``keys_df``, sized for ``keys`` entries."""
    num_blocks = compute_num_blocks(keys)
    return probe_bloom_filter(
        df, build_bloom_filter(keys_df, num_blocks, key), num_blocks, key
    )


def _block_index(key: Column, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), key), F.lit(num_blocks))


def _bit_masks(key: Column) -> list[Column]:
    def single_bit_mask(hash_index: int) -> Column:
        bit_position = (
            F.shiftright(F.xxhash64(key), 6 * hash_index).bitwiseAND(63).cast("int")
        )
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)

    return [
        single_bit_mask(2 * i).bitwiseOR(single_bit_mask(2 * i + 1))
        for i in range(_WORDS_PER_BLOCK)
    ]
