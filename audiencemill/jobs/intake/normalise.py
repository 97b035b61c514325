"""Normalise an external CSV export to this library's dialect, with all timestamps in UTC."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from audiencemill.functions.text_types import type_name
from audiencemill.sources.csv_files import (
    ALL_TYPES,
    MULTILINE_READ_OPTIONS,
    read_csv,
    write_csv,
)
from audiencemill.sources.files import check_no_path_overlap

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NormaliseResult:
    """The rows read back from the output, and the inferred column types of source and output."""

    rows: DataFrame
    source_types: dict[str, str]
    written_types: dict[str, str]


def normalise_csv(
    spark: SparkSession,
    source: str,
    output: str,
    candidate_types: Sequence[str] = ALL_TYPES,
    single_file: bool = False,
    **source_options: object,
) -> NormaliseResult:
    """Read CSV files with schema inference and rewrite them in one canonical format per type.

    This standardises exponents, leading decimal points and time zones, which vary between systems.
    Existing output is overwritten. The output is then read back with schema inference, as a
    consumer would read it, and any type change is logged. ``source_options`` are passed to
    Spark's reader, e.g. to set a different delimiter or encoding.
    """
    check_no_path_overlap(spark, output, [source])
    source_df = read_csv(spark, source, inferred=candidate_types, **source_options)
    write_csv(source_df, output, overwrite=True, single_file=single_file)
    written_df = read_csv(
        spark, output, inferred=candidate_types, **MULTILINE_READ_OPTIONS
    )

    source_types, written_types = (
        {name: type_name(dtype) for name, dtype in df.dtypes}
        for df in (source_df, written_df)
    )
    log.info("Types of %s: %s", source, source_types)
    if written_types != source_types:
        log.warning(
            "The files in %s read back with other types: %s", output, written_types
        )
    return NormaliseResult(written_df, source_types, written_types)
