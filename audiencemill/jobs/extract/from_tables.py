"""Build the extract from datasets that are already loaded as tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from audiencemill.plans.extract import (
    build_extract,
    count_rows_by_stage,
    preview_extract,
)
from audiencemill.plans.spec import CAMPAIGN_COUNTRIES, ExtractSpec, standard_spec
from audiencemill.sources.files import check_no_path_overlap
from audiencemill.sources.tables import (
    publish_table,
    read_datasets,
    read_table,
    table_path,
)
from audiencemill.sources.workspace import resolve_output_folder

EXAMPLE_COUNTRIES = ("France", "Korea, Republic of")


def extract_from_tables(
    spark: SparkSession, data_dir: str, spec: ExtractSpec
) -> DataFrame:
    """Build the extract from the two tables named in ``spec``."""
    return build_extract(
        read_table(spark, data_dir, spec.clients_table),
        read_table(spark, data_dir, spec.financials_table),
        spec,
    )


def publish_extract(
    spark: SparkSession, data_dir: str, spec: ExtractSpec, output: str
) -> DataFrame:
    """Overwrite the output table with the extract and return it as read back."""
    tables = (spec.clients_table, spec.financials_table)
    check_no_path_overlap(
        spark, output, [table_path(data_dir, name) for name in tables]
    )
    return publish_table(extract_from_tables(spark, data_dir, spec), output)


def client_extract_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    countries: Sequence[str] = CAMPAIGN_COUNTRIES,
) -> DataFrame:
    """Publish the campaign's extract as a table."""
    output = resolve_output_folder(spark, "client_extract_tables", output)
    return publish_extract(spark, data_dir, standard_spec(countries), output)


def client_extract_custom_spec(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = EXAMPLE_COUNTRIES
) -> DataFrame:
    """Build an extract using the example configuration's columns, renames and countries."""
    spec = ExtractSpec.shipped("example_columns.yaml", "example_renames.yaml")
    return extract_from_tables(spark, data_dir, spec.selecting(countries))


def extract_other_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an extract from the customer and order tables, changing only the configuration."""
    return extract_from_tables(
        spark, data_dir, ExtractSpec.shipped("customer_orders.yaml")
    )


def stage_row_counts(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = CAMPAIGN_COUNTRIES
) -> DataFrame:
    """Count the extract's rows after each read, after the country filter and after the join."""
    return count_rows_by_stage(
        *read_datasets(spark, data_dir), standard_spec(countries)
    )


def preview_rows(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = CAMPAIGN_COUNTRIES
) -> DataFrame:
    """Return the extract's first 20 rows in a deterministic order, without writing it."""
    return preview_extract(
        *read_datasets(spark, data_dir), standard_spec(countries), 20
    )
