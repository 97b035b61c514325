"""Ingestion and profiling of branch office client files, whose layout varies by file."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.csv_lines import split_fields
from audiencemill.functions.text import null_if_empty
from audiencemill.functions.text_types import (
    compatible_type_mask,
    narrowest_type,
    parse_as,
)
from audiencemill.operators.ordered import with_running_aggregates, running_max
from audiencemill.operators.skew import lookup_join, materialize_for_broadcast
from audiencemill.sources.deliveries import filter_data_lines, extract_headers
from audiencemill.sources.tables import publish_table, read_table
from audiencemill.sources.workspace import resolve_output_folder

REQUIRED_COLUMNS = ("country", "email", "id")
REPORTED_TYPES = ("int", "bigint", "double", "boolean", "date")


@dataclass(frozen=True)
class IngestResult:
    """The persisted clients and quarantine tables, which together cover every data line."""

    clients: DataFrame
    quarantine: DataFrame

    def account(self) -> DataFrame:
        """Return one row per data line with its status and, for valid lines, its parsed values."""
        accepted = self.clients.withColumn("status", F.lit("ok"))
        lines = accepted.unionByName(
            self.quarantine.drop("line_text"), allowMissingColumns=True
        )
        return lines.select("file_name", "line_no", "status", "id", "email", "country")


def _count_occurrences(names: Column, name: Column | str) -> Column:
    return F.size(names) - F.size(F.array_remove(names, name))


def _parse_with_layout(data_lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join each line to its file's row in ``layouts`` and split it into ``fields``."""
    joined = lookup_join(
        data_lines, materialize_for_broadcast(layouts, "layouts"), ["file_name"], "left"
    )
    return joined.withColumn("fields", split_fields("line_text"))


def validate_branch_lines(lines: DataFrame) -> DataFrame:
    """Return each data line with its validation ``status`` and parsed id, email and country."""
    names = F.col("names")
    layouts = extract_headers(lines).select(
        "file_name",
        F.size(names).alias("width"),
        *[
            F.when(_count_occurrences(names, name) == 1, F.array_position(names, name))
            .cast("int")
            .alias(f"{name}_at")
            for name in REQUIRED_COLUMNS
        ],
    )
    values = {
        name: F.try_element_at("fields", f"{name}_at") for name in REQUIRED_COLUMNS
    }
    client_id = parse_as(values["id"], "bigint")
    status = (
        F.when(
            (F.col("id_at") + F.col("email_at") + F.col("country_at")).isNull(),
            "bad_header",
        )
        .when(F.col("fields").isNull(), "bad_quoting")
        .when(F.size("fields") != F.col("width"), "bad_field_count")
        .when(client_id.isNull(), "bad_id")
        .otherwise("ok")
    )
    return _parse_with_layout(filter_data_lines(lines), layouts).select(
        "file_name",
        "line_no",
        status.alias("status"),
        "line_text",
        client_id.alias("id"),
        null_if_empty(values["email"]).alias("email"),
        null_if_empty(values["country"]).alias("country"),
    )


def ingest_branch_lines(lines: DataFrame, output: str) -> IngestResult:
    """Write valid lines to ``clients`` and invalid ones, with their raw text, to ``quarantine``."""
    is_valid = F.col("status") == "ok"
    validated = validate_branch_lines(lines).withColumn(
        "line_text", F.when(~is_valid, F.col("line_text"))
    )
    validated.persist()
    try:
        clients = validated.filter(is_valid).select(
            "file_name", "line_no", "id", "email", "country"
        )
        rejected = validated.filter(~is_valid).select(
            "file_name", "line_no", "status", "line_text"
        )
        return IngestResult(
            publish_table(clients, f"{output}/clients"),
            publish_table(rejected, f"{output}/quarantine"),
        )
    finally:
        validated.unpersist()


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Report each file's missing, extra and duplicate columns, and whether its header changed."""
    order_by = ["delivered_at", "file_name"]
    previous_header = {"before": running_max(F.struct(*order_by, "names"))}
    names = F.col("names")
    required = F.lit(list(REQUIRED_COLUMNS))
    duplicates = F.filter(
        F.array_distinct(names), lambda name: _count_occurrences(names, name) > 1
    )
    return with_running_aggregates(
        extract_headers(lines), [], order_by, previous_header
    ).select(
        "file_name",
        F.size(names).alias("column_count"),
        F.sort_array(F.array_except(required, names)).alias("missing"),
        F.sort_array(F.array_except(names, required)).alias("extra"),
        F.sort_array(duplicates).alias("repeated"),
        F.coalesce(names != F.col("before.names"), F.lit(False)).alias("changed"),
    )


def column_types(lines: DataFrame) -> DataFrame:
    """Infer, per file and column, the narrowest type compatible with all of its values."""
    layouts = extract_headers(lines).select("file_name", F.size("names").alias("width"))
    data_lines = lines.filter(F.col("line_no") > 1).select("file_name", "line_text")
    # Drop malformed lines inside the explode to avoid splitting each line twice.
    valid_fields = F.when(F.size("fields") == F.col("width"), F.col("fields"))
    type_mask = F.bit_and(compatible_type_mask(F.col("field"), plain_numbers=True))
    column_stats = (
        _parse_with_layout(data_lines, layouts)
        .select("file_name", F.posexplode(valid_fields).alias("position", "field"))
        .filter(F.col("field") != "")
        .groupBy("file_name", "position")
        .agg(F.count("*").alias("values"), type_mask.alias("fits"))
    )
    header_columns = extract_headers(lines).select(
        "file_name", F.posexplode("names").alias("position", "column_name")
    )
    return header_columns.join(column_stats, ["file_name", "position"], "left").select(
        "file_name",
        (F.col("position") + 1).alias("column_no"),
        "column_name",
        F.coalesce("values", F.lit(0)).alias("value_count"),
        narrowest_type(F.col("fits"), REPORTED_TYPES).alias("inferred_type"),
    )


def branch_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest branch files of varying layouts by column name, and report every line's status."""
    lines = read_table(spark, data_dir, "branch_csv_lines")
    return ingest_branch_lines(
        lines, resolve_output_folder(spark, "branch_intake", output)
    ).account()


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branch files whose header has missing, extra, duplicate or reordered columns."""
    return detect_header_drift(read_table(spark, data_dir, "branch_csv_lines"))


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each branch file's column types, to show where ids would be parsed inconsistently."""
    return column_types(read_table(spark, data_dir, "branch_csv_lines"))
