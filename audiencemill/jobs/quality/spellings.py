"""Report country spelling variants to show which clients the exact-match filter misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.text import normalize_lookup_key
from audiencemill.operators.skew import lookup_join
from audiencemill.sources.tables import read_table

MAX_EDIT_DISTANCE = 2
# Any shorter string is within two edits of some country code.
MIN_FUZZY_MATCH_LENGTH = 4


def build_spellings_report(clients: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each spelling's row count and its standard ``country`` or a fuzzy ``suggestion``."""
    spellings = (
        clients.filter(F.col("country").isNotNull())
        .groupBy(F.col("country").alias("raw_country"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("form", normalize_lookup_key("raw_country"))
    )
    # Only aliases of similar length can match, so join each spelling to one array of candidates
    # for its length. The array is bounded by the size of the manually maintained lookup table.
    length = F.length("spelling")
    aliases_by_length = (
        aliases.withColumn(
            "length",
            F.explode(
                F.sequence(length - MAX_EDIT_DISTANCE, length + MAX_EDIT_DISTANCE)
            ),
        )
        .groupBy("length")
        .agg(F.collect_list(F.struct("spelling", "country")).alias("known"))
    )
    scored_candidates = F.transform(
        "known",
        lambda candidate: F.struct(
            F.levenshtein("form", candidate["spelling"], MAX_EDIT_DISTANCE).alias(
                "typos"
            ),
            candidate.alias("alias"),
        ),
    )
    best_match = F.array_min(
        F.filter(scored_candidates, lambda candidate: candidate["typos"] >= 0)
    )

    edit_distance = F.col("nearest.typos")
    country = F.col("nearest.alias.country")
    return (
        lookup_join(
            spellings.withColumn("length", F.length("form")),
            aliases_by_length,
            ["length"],
            "left",
        )
        .withColumn("nearest", best_match)
        .select(
            "raw_country",
            "row_count",
            F.when(edit_distance == 0, country).alias("country"),
            F.when(
                (edit_distance > 0) & (F.col("length") >= MIN_FUZZY_MATCH_LENGTH),
                country,
            ).alias("suggestion"),
        )
    )


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every country spelling with its standard name or a suggestion."""
    return build_spellings_report(
        read_table(spark, data_dir, "client_records"),
        read_table(spark, data_dir, "country_aliases"),
    )
