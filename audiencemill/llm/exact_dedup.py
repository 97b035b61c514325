"""Exact deduplication by content-defined chunking, using only DataFrame operations.

Each text is split into chunks at content-defined boundaries. Every distinct chunk gets an
identifier that is checked for hash collisions, and a text's signature is the ordered list of its
chunk identifiers. Two texts are equal if and only if their signatures are. Chunks are shuffled
once, after map-side deduplication; all later steps shuffle only signatures, about 1% of the text
size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencemill.llm.frames import (
    WHITE_SPACE,
    materialize_and_count,
    deduplicate_by_id,
    materialize_and_cleanup,
    exclude_ids,
    sanitize_text,
)
from audiencemill.operators.columns import column
from audiencemill.operators.skew import lookup_join
from audiencemill.sources.workspace import materialize

# A chunk may end after a sentence, or after 256 characters without a sentence terminator.
_PIECE_PATTERN = r"[^.!?]{1,256}+[.!?]?|[.!?]"
_MEAN_PIECES_PER_CHUNK = 16
_MAX_PIECES_PER_CHUNK = 1024


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, without trimming."""
    return F.regexp_replace(text, f"[{WHITE_SPACE}]+", " ")


def split_into_chunks(normalized_text: Column) -> Column:
    """Split normalized text at hash-selected boundaries, so that an edit shifts few of them."""

    def mark_boundary(piece: Column, index: Column) -> Column:
        is_hash_boundary = F.xxhash64(piece) % _MEAN_PIECES_PER_CHUNK == 0
        is_length_boundary = (index + 1) % _MAX_PIECES_PER_CHUNK == 0
        return F.when(
            is_hash_boundary | is_length_boundary, F.concat(piece, F.lit("\n"))
        ).otherwise(piece)

    # Normalized text contains no newlines, so a newline is safe to use as the chunk delimiter.
    pieces = F.regexp_extract_all(normalized_text, F.lit(_PIECE_PATTERN), 0)
    return F.split(F.array_join(F.transform(pieces, mark_boundary), ""), "\n")


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Texts are duplicates if they are identical after whitespace normalization, and the smallest id
    in each group is kept. Null text is treated as empty. Rows with a null id are dropped, and for
    duplicate ids only the row with the greatest text is used. Other columns are ignored, and empty
    input returns an empty result. Texts are compared in full, and the result is exact for any
    chunk hash function ``digest``, however often it collides.
    """
    docs = docs.select(
        column(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    return materialize_and_cleanup(
        docs.sparkSession,
        "exact_duplicates",
        lambda: _group_by_signature(
            _build_chunk_signatures(deduplicate_by_id(docs, "doc_id", "text"), digest)
        ),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    docs = deduplicate_by_id(docs, id_column, text_column)
    duplicates = find_exact_duplicates(docs, id_column, text_column).filter(
        ~F.col("kept")
    )
    return exclude_ids(docs, id_column, duplicates.select("doc_id"))


def _build_chunk_signatures(
    docs: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    """Return ``doc_id``, ``text_sha256`` and the signature columns ``digests`` and ``variants``."""
    normalized = docs.select(
        "doc_id", normalize_whitespace(F.col("text")).alias("text")
    )
    chunked = normalized.select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        split_into_chunks(F.col("text")).alias("chunks"),
    )
    chunked = materialize(
        chunked.withColumn(
            "digests", F.transform("chunks", lambda chunk: digest(chunk))
        ),
        "chunks",
    )
    chunks = chunked.select("doc_id", F.posexplode("chunks").alias("place", "chunk"))
    chunks = chunks.withColumn("digest", digest(F.col("chunk")))

    digest_counts = (
        chunks.select("digest", "chunk").distinct().groupBy("digest").count()
    )
    colliding_digests, num_collisions = materialize_and_count(
        digest_counts.filter("count > 1").select("digest"), "clashes"
    )
    signatures = chunked.drop("chunks")
    if not num_collisions:
        return signatures.withColumn("variants", F.lit(""))
    variants = _resolve_hash_collisions(
        lookup_join(chunks, colliding_digests, ["digest"], "semi")
    )
    return signatures.join(variants, "doc_id", "left").fillna({"variants": ""})


def _resolve_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Number the distinct chunks of each digest, and list (position, variant) pairs per document."""
    chunks = materialize(chunks, "clashing_places")
    digest_window = Window.partitionBy("digest").orderBy("chunk")
    distinct_chunks = chunks.select("digest", "chunk").distinct()
    chunk_variants = distinct_chunks.withColumn(
        "variant", F.row_number().over(digest_window)
    )
    grouped = lookup_join(chunks, chunk_variants, ["digest", "chunk"]).groupBy("doc_id")
    sorted_variants = F.sort_array(F.collect_list(F.struct("place", "variant")))
    return grouped.agg(sorted_variants.cast("string").alias("variants"))


def _group_by_signature(signatures: DataFrame) -> DataFrame:
    signature_columns = ["digests", "variants"]
    groups = signatures.groupBy(*signature_columns).agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicate_groups = materialize(groups.filter("group_size > 1"), "repeated_recipes")
    keep_id = F.coalesce("keep_id", "doc_id")
    return lookup_join(signatures, duplicate_groups, signature_columns, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
