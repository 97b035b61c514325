"""Approximate distinct mailbox counts for country lists, from per-country HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.text import normalize_email
from audiencemill.plans.audience import filter_funded_clients
from audiencemill.sources.tables import publish_table, read_datasets, read_table
from audiencemill.sources.workspace import resolve_output_folder

# 2^15 registers take 16 KB and have a standard error of 0.6%. Small counts are exact.
SKETCH_BITS = 15


def build_country_sketches(clients: DataFrame, financials: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of funded clients' mailboxes for each country."""
    mailboxes = clients.select(
        "id", "country", normalize_email("email").alias("mailbox")
    ).dropna()
    return (
        filter_funded_clients(mailboxes, financials)
        .groupBy("country")
        .agg(F.hll_sketch_agg("mailbox", SKETCH_BITS).alias("sketch"))
    )


def estimate_reach(sketches: DataFrame, requests: DataFrame) -> DataFrame:
    """Estimate each request's ``reach``, deduplicating mailboxes across its countries."""
    request_countries = requests.select(
        "request_id", F.explode_outer("countries").alias("country")
    )
    return (
        request_countries.join(sketches, "country", "left")
        .groupBy("request_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reach"))
    )


def approx_request_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish per-country sketches and use them to estimate each request's distinct mailboxes."""
    sketches = publish_table(
        build_country_sketches(*read_datasets(spark, data_dir)),
        resolve_output_folder(spark, "approx_request_reach", output),
    )
    return estimate_reach(sketches, read_table(spark, data_dir, "extract_requests"))
