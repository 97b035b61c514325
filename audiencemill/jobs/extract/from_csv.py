"""Main job: build the campaign CSV extract from client and financial CSV files."""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable, Sequence
from contextlib import redirect_stdout
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from audiencemill.operators.columns import column
from audiencemill.operators.filters import is_in, preview
from audiencemill.plans.extract import (
    STAGES,
    build_extract,
    validate_spec,
    filter_clients,
    join_clients_and_financials,
)
from audiencemill.plans.spec import CAMPAIGN_COUNTRIES, ExtractSpec, standard_spec
from audiencemill.session import run_concurrently
from audiencemill.sources.csv_editions import publish_edition
from audiencemill.sources.csv_files import naming_odd_headers, publish_csv, read_csv
from audiencemill.sources.deliveries import restored_folder
from audiencemill.sources.files import check_no_path_overlap
from audiencemill.sources.workspace import (
    materialize_measured,
    resolve_output_folder,
    scratch_scope,
)

log = logging.getLogger(__name__)

_ExtractWithCounts = tuple[DataFrame, Callable[[], dict[str, int]]]


@dataclass(frozen=True)
class ExtractRun:
    """Result of a completed run: the output as read back, and the row count per stage."""

    rows: DataFrame
    counts: dict[str, int]


def run_extract(
    spark: SparkSession,
    clients_path: str,
    financials_path: str,
    countries: Sequence[str],
    output: str,
    spec: ExtractSpec | None = None,
    single_file: bool = False,
    preview_rows: int = 20,
    staged: bool = False,
    as_edition: bool = False,
) -> ExtractRun:
    """Write the clients in ``countries`` and their payment details as CSV, overwriting ``output``.

    A single action parses, joins and writes, collecting row counts as observed metrics. Adaptive
    query execution splits skewed partitions. If an executor is lost, the input counts may
    include rows that were read twice. ``staged`` materializes the parsed inputs first, which keeps
    those counts exact and allows salting of ids that are skewed on both sides.

    The preview reads the written files. It goes to standard error because the log must not
    contain personal data. An interrupted run leaves the previous output intact. ``as_edition``
    keeps that output and publishes the extract alongside it as the next validated edition.
    """
    spec = (spec or standard_spec()).selecting(countries)
    check_no_path_overlap(spark, output, [clients_path, financials_path])
    clients, financials = run_concurrently(
        spark,
        partial(read_csv, spark, clients_path, spec.clients_columns, spec.csv_types()),
        partial(
            read_csv, spark, financials_path, spec.financials_columns, spec.csv_types()
        ),
    )
    validate_spec(clients, financials, spec)

    output_observation = Observation()
    with scratch_scope(spark), naming_odd_headers():
        extract, get_input_counts = (
            _build_staged_extract if staged else _build_direct_extract
        )(clients, financials, spec)
        # Observe after the last shuffle: Spark prunes an empty shuffle and everything upstream.
        extract = extract.repartition(1) if single_file else extract
        extract = extract.observe(output_observation, F.count("*").alias("joined"))
        if as_edition:
            output_df = publish_edition(extract, output).rows()
        else:
            output_df = publish_csv(extract, output)
        counts = {**get_input_counts(), **output_observation.get}

    for stage in STAGES:
        log.info("Rows in stage %s: %d", stage, counts[stage])
    log.info("Extract written to %s", output)
    if preview_rows:
        with redirect_stdout(sys.stderr):
            preview(output_df, preview_rows).show(preview_rows)
    return ExtractRun(output_df, counts)


def _build_direct_extract(
    clients: DataFrame, financials: DataFrame, spec: ExtractSpec
) -> _ExtractWithCounts:
    """Build the extract without staging, plus a callable that gets input counts after the write."""
    row_count = F.count("*")
    filtered_count = F.count_if(is_in(spec.filter_column, spec.filter_values))
    inputs = [
        (
            clients,
            Observation(),
            [row_count.alias("clients"), filtered_count.alias("filtered")],
        ),
        (financials, Observation(), [row_count.alias("financials")]),
    ]
    observed = [
        df.observe(observation, *metrics) for df, observation, metrics in inputs
    ]
    # Skew detection would parse the files again, so run it on an empty DataFrame instead.
    empty_keys = clients.select(column(spec.clients_key)).limit(0)
    extract = join_clients_and_financials(
        filter_clients(observed[0], spec), observed[1], spec, (empty_keys, empty_keys)
    )

    def get_input_counts() -> dict[str, int]:
        counts = {}
        for df, observation, metrics in inputs:
            try:
                counts.update(observation.get)
            except Py4JJavaError:
                # If one join side is empty, Spark prunes the inputs and their observed metrics.
                counts.update(df.agg(*metrics).first().asDict())
        return counts

    return extract, get_input_counts


def _build_staged_extract(
    clients: DataFrame, financials: DataFrame, spec: ExtractSpec
) -> _ExtractWithCounts:
    """Build the extract from materialized inputs, plus a callable that gets pre-join row counts.

    The scratch tables give Spark accurate size statistics and allow skew detection without
    parsing the files again. Counts collected during a write stay exact if an executor is lost.
    """
    matches_filter = is_in(spec.filter_column, spec.filter_values)
    # Filtered-out clients must still be counted, so keep them as all-null rows that take no space.
    masked_clients = clients.select(
        *[F.when(matches_filter, column(name)).alias(name) for name in clients.columns]
    )
    row_count = F.count("*")
    (clients, client_counts), (financials, financial_counts) = run_concurrently(
        clients.sparkSession,
        partial(
            materialize_measured,
            masked_clients,
            "clients",
            clients=row_count,
            filtered=F.count_if(matches_filter),
        ),
        partial(materialize_measured, financials, "financials", financials=row_count),
    )
    return build_extract(clients, financials, spec), lambda: {
        **client_counts,
        **financial_counts,
    }


def client_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    countries: Sequence[str] = CAMPAIGN_COUNTRIES,
) -> DataFrame:
    """Run the CSV extract for the campaign's countries on the archived deliveries."""
    output = resolve_output_folder(spark, "client_extract", output)
    with scratch_scope(spark):
        clients_folder, financials_folder = run_concurrently(
            spark,
            partial(restored_folder, spark, data_dir, "client_csv_lines"),
            partial(restored_folder, spark, data_dir, "financial_csv_lines"),
        )
        return run_extract(
            spark, clients_folder, financials_folder, countries, output
        ).rows
