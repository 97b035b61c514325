"""Conversion between CSV files and typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiencemill.plans.spec import standard_spec
from audiencemill.sources.csv_files import (
    naming_odd_headers,
    publish_csv,
    read_csv,
    read_csv_with_expected_types,
    profile_column_types,
)
from audiencemill.sources.deliveries import FINANCIAL_HEADER, restored_folder
from audiencemill.sources.tables import read_table
from audiencemill.sources.workspace import resolve_output_folder
from audiencemill.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_to_table,
    read_csv_stream,
)

# Column types that downstream consumers of the financial files rely on.
EXPECTED_TYPES = {
    "id": "bigint",
    "btc_a": "string",
    "cc_t": "string",
    "cc_n": "string",
    "amount": "double",
    "added_on": "date",
}
LOADED_COLUMNS = ("id", "btc_a", "cc_t", "amount", "added_on")
LOADED_TYPES = {"id": "bigint", "amount": "decimal(14,2)", "added_on": "date"}


def load_financial_files(
    spark: SparkSession,
    folder: str,
    output: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append new files in ``folder`` to the output table, excluding card numbers.

    The stream's checkpoint tracks processed files, so a rerun never loads a file twice.
    """
    stream = read_csv_stream(
        spark, folder, FINANCIAL_HEADER, LOADED_COLUMNS, LOADED_TYPES, trigger
    )
    with naming_odd_headers():
        return append_to_table(stream, output, trigger)


def csv_load_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each delivered financial file exactly once into a typed table without card numbers."""
    output = resolve_output_folder(spark, "csv_load_table", output)
    folder = restored_folder(spark, data_dir, "financial_csv_lines", watched_for=output)
    return load_financial_files(spark, folder, output)


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the financial files, inferring the schema from their headers and values."""
    folder = restored_folder(spark, data_dir, "financial_csv_lines")
    return read_csv_with_expected_types(spark, folder, EXPECTED_TYPES)


def csv_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the financial files' values by type, to show which ones force a column to string."""
    folder = restored_folder(spark, data_dir, "financial_csv_lines")
    return profile_column_types(read_csv(spark, folder, types={}))


def csv_scan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the configured columns of the client files, in the configured order."""
    spec = standard_spec()
    folder = restored_folder(spark, data_dir, "client_csv_lines")
    return read_csv(spark, folder, spec.clients_columns, spec.csv_types())


def csv_sink_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the client table as CSV that other tools can read, and read it back losslessly."""
    output = resolve_output_folder(spark, "csv_sink_roundtrip", output)
    return publish_csv(
        read_table(spark, data_dir, "client_records"), output, single_file
    )
