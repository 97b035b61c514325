"""Lossless CSV exports that downstream consumers can safely read at any time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from audiencemill.jobs.audience.per_client import summarize_payments
from audiencemill.plans.spec import CAMPAIGN_COUNTRIES
from audiencemill.sources.csv_editions import publish_edition
from audiencemill.sources.tables import read_datasets, read_table
from audiencemill.sources.workspace import resolve_output_folder


def client_table_edition(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Publish the client table as validated CSV that distinguishes nulls from empty strings."""
    output = resolve_output_folder(spark, "client_table_edition", output)
    return publish_edition(
        read_table(spark, data_dir, "client_records"), output, label
    ).rows()


def payment_summary_edition(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    countries: Sequence[str] = CAMPAIGN_COUNTRIES,
    label: str | None = None,
) -> DataFrame:
    """Publish a validated CSV with one row per client, and emails and card types as JSON arrays."""
    summary = summarize_payments(*read_datasets(spark, data_dir), countries)
    output = resolve_output_folder(spark, "payment_summary_edition", output)
    return publish_edition(summary, output, label).rows()
