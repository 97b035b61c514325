"""Line counts and duplicate detection for delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.csv_lines import is_blank
from audiencemill.operators.ordered import (
    with_row_numbers,
    with_running_aggregates,
    running_min,
)
from audiencemill.operators.skew import lookup_join
from audiencemill.sources.tables import read_table
from audiencemill.sources.workspace import materialize, materialize_measured

_FILE_KEY = ["dataset", "file_name"]


def audit_deliveries(lines: DataFrame) -> DataFrame:
    """Count data and blank lines per ``dataset`` and file, and link duplicates to their original.

    Files are compared by a 128-bit fingerprint of their lines and line positions. The aggregation
    is order-independent, so it takes a single pass and never collects or sorts a file's lines.
    """
    initial_stats = _aggregate_by_file(lines.withColumn("place", F.col("line_no")))
    file_stats, metrics = materialize_measured(
        initial_stats, "files", gapped=F.count_if("has_gaps")
    )
    if metrics["gapped"]:
        # Line numbers equal positions only if they have no gaps; rescan and renumber files with gaps.
        gapped_lines = lookup_join(
            lines, file_stats.filter("has_gaps"), _FILE_KEY, "semi"
        )
        renumbered = _aggregate_by_file(
            with_row_numbers(
                gapped_lines, ["line_no"], "place", within=_FILE_KEY, like=lines
            )
        )
        file_stats = materialize(
            file_stats.filter("NOT has_gaps").unionByName(renumbered), "files"
        )
    order_by = ["delivered_at", "file_name"]
    first_delivery = {"original": running_min(F.struct(*order_by))}
    return with_running_aggregates(
        file_stats, ["dataset", "content"], order_by, first_delivery
    ).select(
        *_FILE_KEY,
        "delivered_at",
        "data_lines",
        "blank_lines",
        F.col("original.file_name").alias("copy_of"),
    )


def _aggregate_by_file(lines: DataFrame) -> DataFrame:
    is_after_header = F.col("line_no") > 1
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(seed), "place", "line_text")) for seed in (1, 2)
    ]
    return lines.groupBy(*_FILE_KEY).agg(
        F.min("delivered_at").alias("delivered_at"),
        F.count_if(is_after_header & ~is_blank("line_text")).alias("data_lines"),
        F.count_if(is_after_header & is_blank("line_text")).alias("blank_lines"),
        F.struct(F.count("*"), *fingerprint).alias("content"),
        (F.max("line_no") != F.count("*")).alias("has_gaps"),
    )


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's lines and detect redelivered files, which would duplicate rows."""
    clients = read_table(spark, data_dir, "client_csv_lines")
    financials = read_table(spark, data_dir, "financial_csv_lines")
    return audit_deliveries(
        clients.withColumn("dataset", F.lit("clients")).unionByName(
            financials.withColumn("dataset", F.lit("financials"))
        )
    )
