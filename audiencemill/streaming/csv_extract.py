"""Streaming version of the extract, run on financial CSV files as they arrive in a folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from audiencemill.plans.extract import filter_clients, join_clients_and_financials
from audiencemill.plans.spec import CAMPAIGN_COUNTRIES, ExtractSpec, standard_spec
from audiencemill.session import run_concurrently
from audiencemill.sources.csv_files import naming_odd_headers, read_csv
from audiencemill.sources.deliveries import FINANCIAL_HEADER, restored_folder
from audiencemill.sources.files import check_no_path_overlap
from audiencemill.sources.workspace import materialize, resolve_output_folder
from audiencemill.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_to_table,
    read_csv_stream,
)


def run_csv_stream(
    spark: SparkSession,
    clients_path: str,
    financials_folder: str,
    spec: ExtractSpec,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join each new financial file to the clients and append the rows with their ``source_file``.

    The query is stateless, so adaptive query execution replans each micro-batch and splits
    any join partition that is skewed by a hot id.
    """
    check_no_path_overlap(spark, output, [clients_path, financials_folder])
    clients = read_csv(spark, clients_path, spec.clients_columns, spec.csv_types())
    financials = read_csv_stream(
        spark,
        financials_folder,
        FINANCIAL_HEADER,
        spec.financials_columns,
        spec.csv_types(),
        pace,
    )
    with naming_odd_headers():
        # Materialize to avoid reparsing the client CSV for every micro-batch.
        filtered_clients = materialize(filter_clients(clients, spec), "chosen_clients")
        return append_to_table(
            join_clients_and_financials(filtered_clients, financials, spec),
            output,
            pace,
        )


def stream_csv_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    countries: Sequence[str] = CAMPAIGN_COUNTRIES,
) -> DataFrame:
    """Run the extract as a stream over the archived financial deliveries."""
    output = resolve_output_folder(spark, "stream_csv_extract", output)
    clients_folder, financials_folder = run_concurrently(
        spark,
        partial(restored_folder, spark, data_dir, "client_csv_lines"),
        partial(
            restored_folder, spark, data_dir, "financial_csv_lines", watched_for=output
        ),
    )
    spec = standard_spec(countries)
    return run_csv_stream(spark, clients_folder, financials_folder, spec, output)
