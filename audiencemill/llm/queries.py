"""Corpus operators configured with production settings, run on the tables in a data directory."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.llm.collocations import mine_collocations
from audiencemill.llm.exact_dedup import find_exact_duplicates
from audiencemill.llm.frames import corpus_settings
from audiencemill.llm.jaccard_join import find_near_duplicates
from audiencemill.llm.language_id import fit_language_model, identify_languages
from audiencemill.llm.license_scan import scan_licenses
from audiencemill.llm.minhash_dedup import SimilarityRule, find_minhash_duplicates
from audiencemill.llm.mixing import DataMixture, Source
from audiencemill.llm.packing import pack_sequences
from audiencemill.llm.quality import fit_quality_model, score_quality
from audiencemill.llm.token_counts import count_tokens
from audiencemill.llm.top_k import quantize, top_k_search
from audiencemill.llm.url_filter import apply_url_rules, build_rule_table
from audiencemill.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SIZE_RATIO = 1.5
MIX_MAX_REPEATS = 2
QUALITY_THRESHOLD = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
VECTOR_SCALE = 256
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5
BIGRAM_SIMILARITY_RULE = SimilarityRule(width=2, percent=80)
PHRASE_COUNT = 100
PHRASES_PER_LANGUAGE = 2000
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def build_training_mix(docs: DataFrame) -> DataMixture:
    """Build a mixture of 1.5x the corpus word count, sampling each document at most twice."""

    def assign_weights(sources: Sequence[Source]) -> dict[Source, float]:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return DataMixture(docs, assign_weights, MIX_SIZE_RATIO, MIX_MAX_REPEATS)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many times to sample each document to match the target source weights."""
    return build_training_mix(read_table(spark, sf_dir, "documents")).report()


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labelled documents."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out()), ["n_chars"]
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's primary language and its language distribution."""
    docs = read_table(spark, sf_dir, "documents")
    return identify_languages(
        docs, fit_language_model(docs.filter(~held_out()))
    ).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the words of all documents into training sequences with little padding."""
    return pack_sequences(read_table(spark, sf_dir, "documents"))


def document_tokens(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the model's context window."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(read_table(spark, sf_dir, "documents"), path).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product, using every 50th embedding as a query."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), VECTOR_SCALE).alias("embedding")
    )
    return top_k_search(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        NUM_NEIGHBOURS,
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at 75% Jaccard similarity over five-word shingles."""
    with corpus_settings(spark):
        return find_near_duplicates(read_table(spark, sf_dir, "documents"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licences declared in each document and the location of each match."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "license", "category", "dice", "matches"
    )


def url_verdicts(
    spark: SparkSession, sf_dir: str, blocklist: DataFrame | None = None
) -> DataFrame:
    """Allow or block each crawled page by longest matching rule, falling back to the blocklist."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, build_rule_table(spark, URL_RULES), blocklist).drop(
        "url"
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and pick one document per group."""
    with corpus_settings(spark):
        return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def minhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicates at 80% word bigram similarity and pick one document per group."""
    with corpus_settings(spark):
        return find_minhash_duplicates(
            read_table(spark, sf_dir, "documents"), BIGRAM_SIMILARITY_RULE
        )


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each language's frequent phrases by collocation strength."""
    docs = read_table(spark, sf_dir, "documents")
    with corpus_settings(spark):
        return mine_collocations(docs, PHRASE_COUNT, top=PHRASES_PER_LANGUAGE)
