"""Report why clients are missing from the extract and how many rows fixing them would recover."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.text import normalize_lookup_key, null_if_empty
from audiencemill.operators.filters import is_in
from audiencemill.operators.skew import lookup_join
from audiencemill.plans.spec import CAMPAIGN_COUNTRIES
from audiencemill.sources.tables import read_datasets, read_table


def reconcile_client_rows(
    clients: DataFrame,
    financials: DataFrame,
    aliases: DataFrame,
    countries: Sequence[str],
) -> DataFrame:
    """Count client rows per country filter outcome (``verdict``), and those the join would drop.

    Only ``chosen`` rows pass the filter. ``extract_rows`` is the number of rows each outcome
    contributes to the extract, or would contribute if it passed.
    """
    normalized = clients.select(
        "id", "country", normalize_lookup_key("country").alias("spelling")
    )
    country_lookup = aliases.select("spelling", F.col("country").alias("standard"))
    filter_outcome = (
        F.when(is_in("country", countries), "chosen")
        .when(null_if_empty("spelling").isNull(), "no_country")
        .when(F.col("standard").isNull(), "unknown_spelling")
        .when(is_in("standard", countries), "other_spelling")
        .otherwise("other_country")
    )
    client_counts = (
        lookup_join(normalized, country_lookup, ["spelling"], "left")
        .groupBy("id", filter_outcome.alias("verdict"))
        .agg(F.count("*").alias("rows"))
    )
    record_counts = financials.groupBy("id").agg(F.count("*").alias("records"))

    has_id = F.col("id").isNotNull()
    row_count = F.col("rows")
    is_unmatched = has_id & F.col("records").isNull()
    return (
        client_counts.join(record_counts, "id", "left")
        .groupBy("verdict")
        .agg(
            F.sum(row_count).alias("client_rows"),
            F.sum(F.when(has_id, 0).otherwise(row_count)).alias("without_id"),
            F.sum(F.when(is_unmatched, row_count).otherwise(0)).alias("without_record"),
            F.sum(row_count * F.coalesce("records", F.lit(0))).alias("extract_rows"),
        )
    )


def extract_losses(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = CAMPAIGN_COUNTRIES
) -> DataFrame:
    """Reconcile client rows: extracted, filtered out by country, or missing an id or records."""
    aliases = read_table(spark, data_dir, "country_aliases")
    return reconcile_client_rows(*read_datasets(spark, data_dir), aliases, countries)
