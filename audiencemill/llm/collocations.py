"""Frequent phrase mining with SON (Savasere, Omiecinski and Navathe), and collocation scoring.

The first pass mines each shard with a minimum support scaled to its share of the data. A globally
frequent phrase is frequent in at least one shard, so the union of the local results has no false
negatives. The second pass counts these candidates in every shard to get exact totals.

If shards held whole documents, each shard's share would shrink as the corpus grows, until the local
support reached one and every phrase became a candidate. Instead, texts are hashed into a few
partitions, and each partition is bucketed by leading words. This keeps the share, and so the local
support, independent of corpus size. A bucket skewed by a very common prefix is re-bucketed using
one more word.

Word windows are shuffled once and never materialized. A window's shard depends only on its source
text, so a task retried after executor loss routes it to the same shard.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from audiencemill.llm.frames import (
    repartition_by_group_index,
    materialize_and_cleanup,
    get_shuffle_partitions,
    sanitize_text,
)
from audiencemill.llm.phrase_windows import (
    BLOCK_SCHEMA,
    PhraseSelector,
    Windows,
    candidate_selector,
    min_support_selector,
    count_phrases,
)
from audiencemill.llm.text_arrays import slice_batches
from audiencemill.operators.columns import column
from audiencemill.operators.ordered import with_row_numbers
from audiencemill.operators.skew import lookup_join
from audiencemill.sources.workspace import materialize

# Bytes of windows that a task mines at once. Working memory is about ten times this size.
SHARD_BYTES = 8 << 20
SHARDS_PER_BUCKET = 4
UNKNOWN_LANGUAGE = "und"

_SKEW_THRESHOLD_BUCKETS = 2
# Skewed buckets are detected by sampling and the largest sent to tasks. Only affects load balance.
_SAMPLED_BYTES_PER_BUCKET = 1 << 20
_MAX_SKEWED_BUCKETS = 1 << 19
_DEALING_BYTES = 2 << 20
_GATHERED_BYTES = 32 << 20
# Sentinel key for the total word count. Safe because no real phrase is empty.
_TOTAL_WORDS_KEY = ""
_PHRASE_COUNT_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "lang": pa.string(),
        "phrase": pa.string(),
        "count": pa.int64(),
    }
)
_PHRASE_COUNT_DDL = "bucket INT, lang STRING, phrase STRING, count BIGINT"


class _BucketLevel(NamedTuple):
    """A range of ``buckets`` for the windows of the previous level's skewed (``crowded``) ones."""

    buckets: range
    crowded: Sequence[int] = ()


def mine_collocations(
    docs: DataFrame,
    min_count: int,
    longest: int = 5,
    top: int | None = None,
    absorbed_percent: int = 100,
    text_column: str = "text",
    lang_column: str = "lang",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Rank the phrases of 2 to ``longest`` words per ``lang``, optionally keeping only the ``top``.

    A ``phrase`` must occur ``a`` >= ``min_count`` times among the language's ``n`` words. A split
    into two parts that occur ``l`` and ``r`` times scores ``floor(1000 * a * n / (l * r))``. The
    lowest-scoring split is used, or the first on a tie. A phrase is dropped if a longer frequent
    phrase contains it and has at least ``absorbed_percent`` of its count. Ties in ``score`` are
    ranked by descending frequency, then by byte order.

    Text is tokenized on spaces and tabs, with A to Z lowercased. Phrases never cross a line break
    or any of ``.,;:!?``, and overlapping occurrences are all counted. Texts are never truncated.
    Null text is treated as empty, a null language as ``und``, and duplicate rows are all counted.
    Other columns are ignored, and empty input returns an empty result.
    """

    def build() -> DataFrame:
        counts, totals = frequent_phrases(
            docs, min_count, longest, text_column, lang_column, shard_bytes
        )
        phrases = _drop_subsumed_phrases(counts, absorbed_percent)
        scored = materialize(_score_phrases(phrases, counts, totals), "scores")
        ranked = with_row_numbers(
            scored, [-F.col("score"), -F.col("a"), "phrase"], "rank", ["lang"]
        )
        ranked = ranked if top is None else ranked.filter(F.col("rank") <= top)
        return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

    return materialize_and_cleanup(docs.sparkSession, "collocations", build)


def frequent_phrases(
    docs: DataFrame,
    min_count: int,
    longest: int = 5,
    text_column: str = "text",
    lang_column: str = "lang",
    shard_bytes: int = SHARD_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return frequent word and phrase counts, and the total word count ``n``, per ``lang``."""
    if min_count < 1 or longest < 2:
        raise ValueError("min_count must be positive, and longest at least 2")
    lang = F.when(column(lang_column).isNull(), UNKNOWN_LANGUAGE).otherwise(
        sanitize_text(lang_column)
    )
    docs = docs.select(lang.alias("lang"), sanitize_text(text_column).alias("text"))
    partition_bytes = dict(
        docs.groupBy(_text_partition_id()).agg(F.sum(F.octet_length("text"))).collect()
    )
    text_bytes = sum(partition_bytes.values())
    blocks, num_buckets = _bucket_windows(
        docs, text_bytes, longest, shard_bytes * SHARDS_PER_BUCKET
    )

    def group_by_shard(df: DataFrame) -> GroupedData:
        return repartition_by_group_index(
            df, "shard", num_buckets * SHARDS_PER_BUCKET
        ).groupBy("shard")

    def replicate_to_shards(df: DataFrame) -> GroupedData:
        first_shard = F.col("bucket") * SHARDS_PER_BUCKET
        shard_ids = F.explode(
            F.sequence(first_shard, first_shard + SHARDS_PER_BUCKET - 1)
        )
        return group_by_shard(df.withColumn("shard", shard_ids).drop("bucket"))

    def mine_candidates(shard: pa.Table) -> pa.Table:
        local_bytes = partition_bytes[shard["shard"][0].as_py() % SHARDS_PER_BUCKET]
        min_support = -(-min_count * local_bytes // text_bytes)
        return _count_phrases(shard, lambda _: min_support_selector(min_support))

    def count_candidates(shard: pa.Table, shard_candidates: pa.Table) -> pa.Table:
        phrases = shard_candidates["phrase"]
        langs = shard_candidates["lang"]
        phrase_counts = _count_phrases(
            shard,
            lambda language: candidate_selector(
                phrases.filter(pc.equal(langs, language))
            ),
        )
        return pa.concat_tables([phrase_counts, _count_words(shard)])

    # Run both passes in one query so that they reuse the same shuffle of the blocks.
    shards = group_by_shard(blocks)
    candidates = (
        shards.applyInArrow(mine_candidates, _PHRASE_COUNT_DDL).drop("count").distinct()
    )
    counts = shards.cogroup(replicate_to_shards(candidates)).applyInArrow(
        count_candidates, _PHRASE_COUNT_DDL
    )
    counts = counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    is_total = F.col("phrase") == _TOTAL_WORDS_KEY
    counts = materialize(
        counts.filter(is_total | (F.col("count") >= min_count)), "frequent_phrases"
    )
    totals = counts.filter(is_total).select("lang", F.col("count").alias("n"))
    return counts.filter(~is_total), materialize(totals, "word_totals")


def _text_partition_id() -> Column:
    return (
        F.pmod(F.xxhash64("text"), F.lit(SHARDS_PER_BUCKET)).cast("int").alias("part")
    )


def _bucket_windows(
    docs: DataFrame, text_bytes: int, longest: int, bucket_bytes: int
) -> tuple[DataFrame, int]:
    """Return the window blocks, each with its ``shard``, and the number of buckets."""
    min_buckets = math.ceil(
        get_shuffle_partitions(docs.sparkSession) / SHARDS_PER_BUCKET
    )
    required_buckets = math.ceil(text_bytes * (longest - 1) / bucket_bytes)
    levels = [_BucketLevel(range(max(min_buckets, required_buckets)))]
    if required_buckets > 1:
        levels = _plan_bucket_levels(docs, longest, bucket_bytes, levels)
    return _partition_windows(docs, longest, levels), levels[-1].buckets.stop


def _plan_bucket_levels(
    docs: DataFrame, longest: int, bucket_bytes: int, levels: list[_BucketLevel]
) -> list[_BucketLevel]:
    """Estimate bucket sizes from a sample, and add levels while skewed buckets remain."""
    fraction = min(1.0, _SAMPLED_BYTES_PER_BUCKET / bucket_bytes)
    sample = materialize(docs.sample(fraction, seed=0), "rehearsal")
    for _ in range(longest - 1):
        sizes = _partition_windows(sample, longest, levels).groupBy("bucket")
        sizes = sizes.agg((F.sum("size") / fraction).alias("size"))
        skewed = sizes.filter(F.col("size") > _SKEW_THRESHOLD_BUCKETS * bucket_bytes)
        skewed = (
            skewed.orderBy(F.desc("size"), "bucket")
            .limit(_MAX_SKEWED_BUCKETS)
            .collect()
        )
        if not skewed:
            break
        skewed_ids, skewed_sizes = zip(*skewed)
        start = levels[-1].buckets.stop
        num_new_buckets = math.ceil(sum(skewed_sizes) / bucket_bytes)
        levels = [
            *levels,
            _BucketLevel(
                range(start, start + num_new_buckets), np.array(skewed_ids, np.int32)
            ),
        ]
    return levels


def _partition_windows(
    docs: DataFrame, longest: int, levels: Sequence[_BucketLevel]
) -> DataFrame:
    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lang, partition_id), texts in _batch_texts(batches):
            for blocks in _blocks(Windows.of_texts(texts, longest), lang, 1, levels):
                shard_ids = (
                    blocks["bucket"].to_numpy() * SHARDS_PER_BUCKET + partition_id
                )
                yield blocks.append_column("shard", pa.array(shard_ids, pa.int32()))

    return docs.select("lang", "text", _text_partition_id()).mapInArrow(
        assign_shards, f"{BLOCK_SCHEMA}, shard INT"
    )


def _batch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.Array]]:
    """Yield texts by language and partition in batches of a few megabytes, with bounded memory.

    Each batch produces one block per bucket. Larger batches pre-aggregate more duplicates before
    the shuffle, and their blocks compress better.
    """
    buffers = defaultdict(list)
    buffer_sizes = Counter()
    for batch in slice_batches(batches, _DEALING_BYTES):
        for key, group in _groups(pa.table(batch), "lang", "part"):
            buffers[key] += group["text"].chunks
            buffer_sizes[key] += group["text"].nbytes
        for key, size in buffer_sizes.most_common():
            if size < _DEALING_BYTES and buffer_sizes.total() < _GATHERED_BYTES:
                break
            del buffer_sizes[key]
            yield key, pa.concat_arrays(buffers.pop(key))
    for key, texts in buffers.items():
        yield key, pa.concat_arrays(texts)


def _blocks(
    windows: Windows, lang: str, shortest: int, levels: Sequence[_BucketLevel]
) -> Iterator[pa.RecordBatch]:
    """Yield the first level's blocks, recursively re-bucketing those in skewed buckets."""
    level, *next_levels = levels
    for blocks in windows.dealt(lang, shortest, level.buckets):
        if (
            next_levels
            and (
                is_skewed := np.isin(
                    blocks["bucket"].to_numpy(), next_levels[0].crowded
                )
            ).any()
        ):
            for (min_words,), skewed_blocks in _groups(
                pa.table(blocks.filter(is_skewed)), "shortest"
            ):
                yield from _blocks(
                    Windows.of_blocks(skewed_blocks), lang, min_words, next_levels
                )
            blocks = blocks.filter(~is_skewed)
        yield blocks


def _count_words(shard: pa.Table) -> pa.Table:
    words = shard.drop_columns(["lines", "counts"]).filter(
        pc.equal(shard["shortest"], 1)
    )
    totals = words.group_by(["bucket", "lang"], use_threads=False)
    totals = totals.aggregate([("occurrences", "sum")])
    sentinel_keys = pa.repeat(_TOTAL_WORDS_KEY, len(totals))
    return pa.table(
        [totals["bucket"], totals["lang"], sentinel_keys, totals["occurrences_sum"]],
        _PHRASE_COUNT_SCHEMA,
    )


def _count_phrases(
    shard: pa.Table, get_selector: Callable[[str], PhraseSelector]
) -> pa.Table:
    """Count the phrases in one shard that each language's selector accepts."""
    batches = []
    for (bucket, lang, shortest), blocks in _groups(
        shard, "bucket", "lang", "shortest"
    ):
        for phrases, counts in count_phrases(blocks, shortest, get_selector(lang)):
            keys = [
                pa.repeat(key, len(counts))
                for key in (pa.scalar(bucket, pa.int32()), lang)
            ]
            batches.append(
                pa.record_batch([*keys, phrases, counts], schema=_PHRASE_COUNT_SCHEMA)
            )
    pa.default_memory_pool().release_unused()
    return pa.Table.from_batches(batches, _PHRASE_COUNT_SCHEMA)


def _groups(table: pa.Table, *keys: str) -> Iterator[tuple[tuple, pa.Table]]:
    indexed = table.select(keys).append_column(
        "row", pa.array(range(len(table)), pa.int64())
    )
    groups = indexed.group_by(keys, use_threads=False).aggregate([("row", "list")])
    for group in groups.to_pylist():
        yield tuple(group[key] for key in keys), table.take(group["row_list"])


def _drop_subsumed_phrases(counts: DataFrame, percent: int) -> DataFrame:
    """Return the multi-word phrases not subsumed by a longer one, with their count as ``a``.

    A phrase is never more frequent than its subphrases, so only one-word extensions are checked.
    """
    phrases = counts.withColumn("words", F.split("phrase", " ")).filter(
        "size(words) > 1"
    )
    subphrase_cols = [
        F.array_join(F.slice("words", start, F.size("words") - 1), " ")
        for start in (1, 2)
    ]
    subphrases = phrases.filter("size(words) > 2").withColumn(
        "phrase", F.explode(F.array(*subphrase_cols))
    )
    extension_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("count").alias("longer")
    )
    is_subsumed = F.coalesce(
        100 * F.col("longer") >= percent * F.col("count"), F.lit(False)
    )
    retained = phrases.join(extension_counts, ["lang", "phrase"], "left").filter(
        ~is_subsumed
    )
    return retained.select("lang", "phrase", "words", F.col("count").alias("a"))


def _score_phrases(
    phrases: DataFrame, counts: DataFrame, totals: DataFrame
) -> DataFrame:
    """Score each phrase by its lowest-scoring split, using 38-digit decimals for exact products."""
    splits = phrases.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    ).select(
        *["lang", "phrase", "a", "cut"],
        F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias(
            "right"
        ),
    )
    splits = joined = materialize(splits, "cuts")
    for side, count_column in (("left", "l"), ("right", "r")):
        joined = lookup_join(
            joined, counts.toDF("lang", side, count_column), ["lang", side], like=splits
        )
    joined = lookup_join(joined, totals, ["lang"], like=splits)

    a, n, left, right = (F.col(name).cast("decimal(19,0)") for name in "anlr")
    score = F.call_function("div", a * n * 1000, left * right).alias("score")
    min_split = F.min(F.struct(score, "cut", "l", "r")).alias("lowest")
    scored = joined.groupBy("lang", "phrase", "a", "n").agg(min_split)
    return scored.select(
        "lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score"
    )
