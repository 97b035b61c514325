"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is materialized as Parquet in the shared folder before the next one reads it, so losing
an executor only reruns its tasks in the current stage.

The first stage drops documents whose text is null or contains no letters; if no document has a
language label, it drops nothing else. The second stage drops rows with a null id and keeps one row
per id. Other columns are nullable, and extra columns pass through every stage except the last.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiencemill.llm.exact_dedup import drop_exact_duplicates
from audiencemill.llm.frames import corpus_settings, materialize_and_cleanup
from audiencemill.llm.jaccard_join import drop_near_duplicates
from audiencemill.llm.language_id import fit_language_model, filter_by_language_score
from audiencemill.llm.packing import pack_sequences
from audiencemill.llm.queries import build_training_mix
from audiencemill.sources.tables import read_table
from audiencemill.sources.workspace import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages.

    Long texts are scored without truncation. Documents tied between two languages are dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace differences.

    Long texts are compared without truncation. The lowest id in each duplicate group is kept.
    """
    with corpus_settings(spark):
        return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by shingle Jaccard similarity >= 0.75.

    Long texts are compared without truncation. The lowest id in each cluster is kept.
    """
    with corpus_settings(spark):
        return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source matches its target weight.

    Long texts are not truncated. Each source is sampled by id hash, regardless of document size.
    """
    return build_training_mix(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the words of every row, including upsampled copies, into training sequences.

    Texts over the maximum sequence length are split, and equal-length chunks are ordered by id.
    """
    return pack_sequences(docs)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir`` and return the packed training sequences."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return STAGES[-1][1](spark, docs, sf_dir)

    with corpus_settings(spark):
        return materialize_and_cleanup(spark, "sequences", run_stages)
