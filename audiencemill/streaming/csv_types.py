"""Incremental schema inference for a growing folder of CSV files, reading each file only once.

Inferring from all values requires a full scan on every run. However, a column's candidate types
are the intersection of its values' candidate types, so a new file can only eliminate candidates.
A stream stores the remaining ones as one state row per column and tracks the processed files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.text_types import (
    narrowest_parse_type,
    narrowest_type,
    parse_as,
)
from audiencemill.operators.columns import column
from audiencemill.sources.csv_files import (
    ALL_TYPES,
    INFERRED_TYPES,
    classify_field_types,
    naming_odd_headers,
    read_csv,
)
from audiencemill.sources.deliveries import FINANCIAL_HEADER, restored_folder
from audiencemill.sources.files import check_no_path_overlap
from audiencemill.sources.workspace import resolve_output_folder
from audiencemill.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    merge_into_table,
    read_csv_stream,
)


def track_types(
    spark: SparkSession,
    folder: str,
    header: Sequence[str],
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Process the folder's new files and return cumulative type statistics for each column.

    Each row has ``column_no``, ``column_name``, ``fits`` (a bitmask of compatible types),
    ``value_count`` and ``null_count``. Field values are never stored. A header mismatch raises
    an error naming the file. The result is empty until the first data row arrives.
    """
    check_no_path_overlap(spark, output, [folder])
    raw_df = read_csv_stream(spark, folder, header, header, {}, pace)
    field_types = classify_field_types(raw_df.select(*map(column, header)))
    column_stats = field_types.groupBy((F.col("place") + 1).alias("column_no")).agg(
        F.bit_and("fits").alias("fits"),
        F.count("fits").alias("value_count"),
        F.count_if(F.col("fits").isNull()).alias("null_count"),
    )
    with naming_odd_headers():
        type_stats = merge_into_table(column_stats, ["column_no"], output, pace)
    return type_stats.withColumn(
        "column_name", F.lit(list(header))[F.col("column_no") - 1]
    )


def read_tracked_csv(
    spark: SparkSession,
    folder: str,
    output: str,
    candidate_types: Sequence[str] = INFERRED_TYPES,
) -> DataFrame:
    """Read the folder like ``read_csv``, running inference only on files not tracked in ``output``.

    Files must be immutable and located directly in the folder. Otherwise a value may not match
    its column's type, and reading it raises an error.
    """
    # List the files first, so a file that arrives mid-run is never read before its types are tracked.
    raw_df = read_csv(spark, folder, types={})
    type_stats = track_types(spark, folder, raw_df.columns, output)
    parse_types = dict(
        type_stats.select(
            "column_name", narrowest_parse_type(F.col("fits"), candidate_types)
        ).collect()
    )
    return raw_df.select(
        *[
            _parse_or_raise(name, parse_types.get(name, "string"))
            for name in raw_df.columns
        ]
    )


def _parse_or_raise(name: str, parse_type: str) -> Column:
    message = f"A value of {name} is no {parse_type}: a file has changed since its types were tracked"
    parse_error = F.when(column(name).isNotNull(), F.raise_error(message))
    return F.coalesce(parse_as(column(name), parse_type), parse_error).alias(name)


def stream_csv_types(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally infer the column types of the financial files, reading each delivery only once.

    The card number column is excluded because the watched copy of the files must not contain it.
    """
    output = resolve_output_folder(spark, "stream_csv_types", output)
    folder = restored_folder(spark, data_dir, "financial_csv_lines", watched_for=output)
    type_stats = track_types(spark, folder, FINANCIAL_HEADER, output, pace)
    inferred_type = narrowest_type(F.col("fits"), ALL_TYPES).alias("inferred_type")
    return type_stats.filter(F.col("column_name") != "cc_n").select(
        "column_no", "column_name", inferred_type, "value_count", "null_count"
    )
