"""Merge branch files of differing layouts into one table with the union of their columns."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from audiencemill.sources.csv_editions import Edition, publish_edition
from audiencemill.sources.files import check_no_path_overlap
from audiencemill.sources.mixed_csv import MixedCsvParser, read_numbered_lines
from audiencemill.sources.tables import read_table
from audiencemill.sources.workspace import scratch_scope

log = logging.getLogger(__name__)

# Maps column aliases used by branch offices to their canonical names.
BRANCH_ALIASES = {"email_address": "email"}


def combine_files(
    spark: SparkSession,
    source: str,
    output: str,
    aliases: Mapping[str, str] | None = None,
    label: str | None = None,
) -> Edition:
    """Merge CSV files into a unified schema and publish them as an edition in ``<output>/rows``.

    Lines that do not match their header are published first, to ``<output>/rejected``. A rerun
    with the same ``label`` writes only missing output, so the source must not change between runs.
    """
    check_no_path_overlap(spark, output, [source])
    with scratch_scope(spark):
        parser = MixedCsvParser(read_numbered_lines(spark, source), aliases)
        rejected = publish_edition(parser.rejected(), f"{output}/rejected", label)
        if rejected_count := rejected.manifest["totals"]["row_count"]:
            log.warning(
                "%d lines do not fit their file's header; see %s",
                rejected_count,
                rejected.folder,
            )
        return publish_edition(parser.rows(), f"{output}/rows", label)


def _read_branch_files(spark: SparkSession, data_dir: str) -> MixedCsvParser:
    return MixedCsvParser(
        read_table(spark, data_dir, "branch_csv_lines"), BRANCH_ALIASES
    )


def csv_scan_mixed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all branch file columns into one table, matching them by name and inferring types."""
    return _read_branch_files(spark, data_dir).rows()


def csv_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each branch file's delimiter, column names and number of conforming lines."""
    return _read_branch_files(spark, data_dir).report()
