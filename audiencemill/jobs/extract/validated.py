"""Build the extract from valid CSV lines only, quarantining invalid lines."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.cards import mask_card_numbers
from audiencemill.functions.csv_lines import split_fields
from audiencemill.functions.text import is_well_formed_email, null_if_empty
from audiencemill.functions.text_types import parse_as
from audiencemill.plans.extract import (
    filter_clients,
    select_financial_columns,
    join_clients_and_financials,
)
from audiencemill.plans.spec import CAMPAIGN_COUNTRIES, ExtractSpec, standard_spec
from audiencemill.session import run_concurrently
from audiencemill.sources.csv_files import publish_csv
from audiencemill.sources.deliveries import (
    CLIENT_HEADER,
    FINANCIAL_HEADER,
    filter_data_lines,
)
from audiencemill.sources.tables import publish_table, read_table
from audiencemill.sources.workspace import materialize_measured, resolve_output_folder

log = logging.getLogger(__name__)

_LINE_COLUMNS = ("file_name", "line_no", "reason", "line_text")


@dataclass(frozen=True)
class ValidatedRun:
    """The written extract and quarantine, with accepted and rejected line counts per input."""

    rows: DataFrame
    quarantine: DataFrame
    counts: dict[str, dict[str, int]]


@dataclass(frozen=True)
class _ValidatedLines:
    accepted: DataFrame
    rejected: DataFrame
    counts: dict[str, int]


def validate_lines(
    lines: DataFrame, header: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Parse ``columns`` from each data line, with its first error as ``reason`` (null if valid).

    Rejected lines keep their raw text, with anything resembling a card number masked.
    """
    parsed = filter_data_lines(lines).withColumn("fields", split_fields("line_text"))
    values = {
        name: null_if_empty(F.get("fields", index)) for index, name in enumerate(header)
    }
    values["id"] = parse_as(F.get("fields", header.index("id")), "bigint")

    reason = (
        F.when(F.col("fields").isNull(), "quoting")
        .when(F.size("fields") != len(header), "field_count")
        .when(values["id"].isNull(), "id")
    )
    if "email" in header:
        email = F.get("fields", header.index("email"))
        reason = reason.when(~is_well_formed_email(email), "email")
    return parsed.withColumn("reason", reason).select(
        "file_name",
        "line_no",
        "reason",
        F.when(F.col("reason").isNotNull(), mask_card_numbers("line_text")).alias(
            "line_text"
        ),
        *[values[name].alias(name) for name in columns or header],
    )


def run_validated_extract(
    client_lines: DataFrame, financial_lines: DataFrame, spec: ExtractSpec, output: str
) -> ValidatedRun:
    """Write the deduplicated join of valid lines to ``extract``, invalid lines to ``quarantine``."""
    spark = client_lines.sparkSession
    clients, financials = run_concurrently(
        spark,
        lambda: _split_valid_and_rejected(
            "clients", client_lines, CLIENT_HEADER, spec.clients_columns
        ),
        lambda: _split_valid_and_rejected(
            "financials", financial_lines, FINANCIAL_HEADER, spec.financials_columns
        ),
    )
    # Deduplicate both sides first, so the result is distinct and duplicates cause no join fan-out.
    joined = join_clients_and_financials(
        filter_clients(clients.accepted, spec).distinct(),
        select_financial_columns(financials.accepted, spec).distinct(),
        spec,
    )
    rejected = clients.rejected.unionByName(financials.rejected)
    extract, quarantine = run_concurrently(
        spark,
        partial(publish_csv, joined, f"{output}/extract"),
        partial(publish_table, rejected, f"{output}/quarantine"),
    )
    counts = {"clients": clients.counts, "financials": financials.counts}
    return ValidatedRun(extract, quarantine, counts)


def _split_valid_and_rejected(
    dataset: str, lines: DataFrame, header: Sequence[str], columns: Sequence[str]
) -> _ValidatedLines:
    """Split the lines into accepted and rejected, materializing them to parse only once."""
    is_valid = F.col("reason").isNull()
    validated, counts = materialize_measured(
        validate_lines(lines, header, columns),
        dataset,
        accepted=F.count_if(is_valid),
        rejected=F.count_if(~is_valid),
    )
    log.info("Lines of %s: %s", dataset, counts)
    return _ValidatedLines(
        validated.filter(is_valid).drop(*_LINE_COLUMNS),
        validated.filter(~is_valid).select(
            F.lit(dataset).alias("dataset"), *_LINE_COLUMNS
        ),
        counts,
    )


def client_extract_validated(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    countries: Sequence[str] = CAMPAIGN_COUNTRIES,
) -> DataFrame:
    """Build the extract from valid CSV lines, and quarantine each invalid line with its reason."""
    return run_validated_extract(
        read_table(spark, data_dir, "client_csv_lines"),
        read_table(spark, data_dir, "financial_csv_lines"),
        standard_spec(countries),
        resolve_output_folder(spark, "client_extract_validated", output),
    ).rows
