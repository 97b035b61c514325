"""Find string pairs at edit distance 1 without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencemill.operators.skew import lookup_join, materialize_for_broadcast
from audiencemill.sources.workspace import materialize

_NUM_SEGMENTS = 3


def find_one_edit_pairs(df: DataFrame, text_col: str, within: str) -> DataFrame:
    """Return ``within``, ``text_a`` and ``text_b`` for distinct strings at Levenshtein distance 1.

    ``within`` is the blocking column: only strings with the same value in it are paired. Each
    pair appears once, in no particular order. Two strings are one edit apart if deleting the
    same position from both, or one position from the longer, makes them equal. Each string is
    therefore keyed by itself and its single-character deletions. Only strings within one
    character of a key can share it, regardless of the input size. The self-join runs on hashes
    only; the strings are joined back afterwards to verify the candidates.
    """
    texts = df.select(within, F.col(text_col).alias("text")).dropna().distinct()
    texts = materialize(
        texts.withColumn("text_id", F.xxhash64(within, "text")), "texts"
    )

    position = F.col("place")
    variant = F.when(position == 0, F.col("part")).otherwise(
        F.overlay("part", F.lit(""), position, 1)
    )
    deletion_keys = (
        _find_candidate_segments(texts, within)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.length("part"))))
        .select(F.xxhash64("rest", variant).alias("key"), "place", "text_id")
    )

    # Deleting any character in a run of repeats gives the same key, so deduplicate the candidates.
    a = deletion_keys.alias("a")
    b = deletion_keys.alias("b")
    is_substitution = (F.col("a.place") == F.col("b.place")) & (
        F.col("a.text_id") < F.col("b.text_id")
    )
    is_insertion = (F.col("a.place") == 0) & (F.col("b.place") > 0)
    candidates = (
        a.join(b, (F.col("a.key") == F.col("b.key")) & (is_substitution | is_insertion))
        .select(F.col("a.text_id").alias("id_a"), F.col("b.text_id").alias("id_b"))
        .distinct()
    )
    return (
        candidates.join(texts.toDF(within, "text_a", "id_a"), "id_a")
        .join(texts.toDF(within, "text_b", "id_b"), ["id_b", within])
        .filter(F.levenshtein("text_a", "text_b", 1) == 1)
        .select(within, "text_a", "text_b")
    )


def _find_candidate_segments(texts: DataFrame, within: str) -> DataFrame:
    """Split strings into three segments and keep those whose context another string shares.

    ``part`` is the segment and ``rest`` is a hash of its context (the prefix and suffix). A
    single edit changes one segment and leaves its context intact. Few contexts are shared, so
    this prunes most deletion variants. Each string is segmented twice: by its own length, and
    by the length of a string one character shorter.
    """
    splits = texts.withColumn("extra", F.explode(F.lit([0, 1]))).withColumn(
        "part_no", F.explode(F.lit(list(range(_NUM_SEGMENTS))))
    )
    length = F.length("text") - F.col("extra")
    prefix_len = F.floor(length * F.col("part_no") / _NUM_SEGMENTS).cast("int")
    suffix_len = length - F.floor(length * (F.col("part_no") + 1) / _NUM_SEGMENTS).cast(
        "int"
    )
    context_hash = F.xxhash64(
        within,
        length,
        "part_no",
        F.left("text", prefix_len),
        F.right("text", suffix_len),
    )
    segment = F.substring(
        "text", prefix_len + 1, F.length("text") - prefix_len - suffix_len
    )
    segments = splits.select(
        "text_id", "extra", context_hash.alias("rest"), segment.alias("part")
    )

    is_shared = (F.count("*") > 1) & (F.min("extra") == 0)
    shared_contexts = (
        segments.groupBy("rest").agg(is_shared.alias("is_shared")).filter("is_shared")
    )
    return lookup_join(
        segments,
        materialize_for_broadcast(shared_contexts.select("rest"), "shared_rests"),
        ["rest"],
    )
