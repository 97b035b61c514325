"""Read and write CSV files with headers in a single dialect (RFC 4180)."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from audiencemill.functions.text_types import (
    compatible_type_mask,
    narrowest_parse_type,
    narrowest_type,
    parse_as,
)
from audiencemill.operators.columns import column, select_columns
from audiencemill.sources.files import exists, glob_exists
from audiencemill.sources.outputs import (
    claim_output,
    resolve_readable_folder,
    finish_pending_commit,
    replace_output,
)

log = logging.getLogger(__name__)

# Escape quotes by doubling them, preserve whitespace and keep microsecond precision.
DIALECT = {
    "header": True,
    "escape": '"',
    # With the default value, the parser drops NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# With enforceSchema enabled, Spark misaligns the columns of files whose headers differ in order.
READ_OPTIONS = {**DIALECT, "enforceSchema": False}
WRITE_OPTIONS = {**DIALECT, "emptyValue": "", "lineSep": "\n", "timeZone": "UTC"}
# Required to read back written files, whose fields may contain any kind of line break.
MULTILINE_READ_OPTIONS = {"multiLine": True, "lineSep": "\n"}

INFERRED_TYPES = ("int", "bigint", "double", "date")
ALL_TYPES = ("int", "bigint", "decimal", "double", "date", "timestamp", "boolean")


def text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the string columns listed in ``types``. Unparseable values become null."""
    target_types = {name.lower(): data_type for name, data_type in types.items()}
    return df.select(
        *[
            parse_as(column(name), target_types.get(name.lower(), "string")).alias(name)
            for name in df.columns
        ]
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    types: Mapping[str, str] | None = None,
    header: Sequence[str] | None = None,
    inferred: Sequence[str] = INFERRED_TYPES,
    **options: object,
) -> DataFrame:
    """Read a CSV file, directory or glob, selecting ``columns`` in the given order (all if empty).

    If ``types`` is given, the listed columns are cast and the others remain strings. Otherwise,
    each column gets the first type in ``inferred`` that fits all its values, which requires an
    extra scan. Doubles may have an exponent or a leading decimal point, or be NaN or infinite.
    ``ALL_TYPES`` adds booleans, integers of up to 38 digits and timestamps. A timestamp column is
    timezone-aware if any value has ``Z`` or an offset, and timezone-naive otherwise.

    ``header`` declares the column names up front, so building the plan reads no data.
    Whitespace-only lines are skipped, missing fields become null and extra fields are ignored.
    ``options`` are passed to Spark's reader; ``multiLine=True`` allows line breaks in fields but
    makes files non-splittable.
    """
    raw_df = _read_text_columns(spark, path, columns, header, options)
    return cast_columns(
        raw_df, infer_types(raw_df, inferred) if types is None else types
    )


def read_csv_with_expected_types(
    spark: SparkSession, path: str, expected_types: Mapping[str, str]
) -> DataFrame:
    """Read a CSV input with schema inference, enforcing the types in ``expected_types``.

    With inference alone, one malformed value would turn an id column into a string, and a batch of
    digit-only card numbers would lose its leading zeros. Such schema drift is logged instead.
    """
    raw_df = _read_text_columns(spark, path, None, None, {})
    types = infer_types(raw_df)
    for name, inferred in types.items():
        if expected_types.get(name, inferred) != inferred:
            log.warning(
                "%s: %s looks like %s, read as %s",
                path,
                name,
                inferred,
                expected_types[name],
            )
    return cast_columns(raw_df, {**types, **expected_types})


def infer_types(
    raw_df: DataFrame, candidate_types: Sequence[str] = INFERRED_TYPES
) -> dict[str, str]:
    """Map each string column to the first of ``candidate_types`` that fits all its values."""
    column_masks = (
        classify_field_types(raw_df)
        .groupBy("place")
        .agg(F.bit_and("fits").alias("fits"))
    )
    with naming_odd_headers():
        types_by_index = dict(
            column_masks.select(
                "place", narrowest_parse_type(F.col("fits"), candidate_types)
            ).collect()
        )
    return {
        name: types_by_index.get(index, "string")
        for index, name in enumerate(raw_df.columns)
    }


def profile_column_types(
    raw_df: DataFrame, candidate_types: Sequence[str] = ALL_TYPES
) -> DataFrame:
    """Report each string column's ``inferred_type`` and its value count per ``value_type``.

    A few malformed values force a whole column to string, and this shows how many there are. Nulls
    fit every type and have a null ``value_type``. Scans the data once and shuffles only a few
    counts per column and task.
    """
    mask_counts = classify_field_types(raw_df).groupBy("place", "fits").count()
    type_mask = F.col("fits")
    column_mask = F.bit_and(type_mask).over(Window.partitionBy("place"))
    type_counts = mask_counts.select(
        (F.col("place") + 1).alias("column_no"),
        F.lit(raw_df.columns)[F.col("place")].alias("column_name"),
        narrowest_type(column_mask, candidate_types).alias("inferred_type"),
        F.when(type_mask.isNotNull(), narrowest_type(type_mask, candidate_types)).alias(
            "value_type"
        ),
        "count",
    )
    return type_counts.groupBy(*type_counts.columns[:-1]).agg(
        F.sum("count").alias("value_count")
    )


@contextmanager
def naming_odd_headers() -> Iterator[None]:
    """Re-raise Spark's CSV header mismatch error as a ``ValueError`` that names the file."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        # Streaming query errors omit their causes from the message, so search the stack trace too.
        error_text = f"{error} {getattr(error, '_stackTrace', '')}"
        file_match = re.search(r"CSV header.*?CSV file: (\S+)", error_text, re.DOTALL)
        if not file_match:
            raise
        message = f"The CSV files do not all have the same header; see {file_match[1]}"
        raise ValueError(message) from error


def write_csv(
    df: DataFrame,
    path: str,
    overwrite: bool = False,
    single_file: bool = False,
    partition_by: Sequence[str] = (),
    **options: object,
) -> None:
    """Write ``df`` as a directory of CSV files, each with a header.

    Nulls and empty strings are both written as empty fields, and timezone-aware timestamps in UTC.
    ``overwrite`` replaces previous output, and nothing else, once the new output is complete.
    ``single_file`` sends all rows through one task, so use it only for results opened manually.
    """
    spark = df.sparkSession
    if not overwrite and exists(spark, resolve_readable_folder(spark, path)):
        raise FileExistsError(f"The output {path} already exists")
    # Use repartition(1) because coalesce(1) would also run the scan and the join in a single task.
    writer = (df.repartition(1) if single_file else df).write.format("csv")
    writer = writer.partitionBy(*partition_by) if partition_by else writer
    replace_output(spark, path, writer.options(**{**WRITE_OPTIONS, **options}))


def replace_csv_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the partitions present in ``df``, rebalancing for evenly sized files."""
    claim_output(df.sparkSession, path)
    writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.options(**WRITE_OPTIONS, partitionOverwriteMode="dynamic").csv(
        path, mode="overwrite"
    )


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str, **options: object
) -> DataFrame:
    """Read the latest output of ``write_csv``, even if its directory swap was interrupted."""
    read_options = {**DIALECT, **MULTILINE_READ_OPTIONS, **options}
    return (
        spark.read.schema(schema)
        .options(**read_options)
        .csv(resolve_readable_folder(spark, path))
    )


def publish_csv(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Overwrite the CSV output at ``path`` with ``df`` and return the data read back from it."""
    write_csv(df, path, overwrite=True, single_file=single_file)
    return read_written_csv(df.sparkSession, path, df.schema)


def rewrite_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Rewrite existing CSV output with ``transform`` applied. An interruption never loses data."""
    finish_pending_commit(spark, path)
    return publish_csv(transform(read_written_csv(spark, path, schema)), path)


def classify_field_types(raw_df: DataFrame) -> DataFrame:
    """Return each field's column index (``place``) and bitmask of compatible types (``fits``).

    Exploding to one row per field keeps the generated code small, however wide the files are.
    """
    fields = raw_df.select(
        F.posexplode(F.array(*map(column, raw_df.columns))).alias("place", "field")
    )
    return fields.select("place", compatible_type_mask(F.col("field")).alias("fits"))


def _read_text_columns(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None,
    header: Sequence[str] | None,
    options: Mapping[str, object],
) -> DataFrame:
    if not glob_exists(spark, path):
        raise FileNotFoundError(f"No CSV input at {path}")
    reader = spark.read.options(
        **{**READ_OPTIONS, "recursiveFileLookup": True, **options}
    )
    if header:
        reader = reader.schema(text_schema(header))
    try:
        raw_df = reader.csv(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise FileNotFoundError(f"No CSV files in {path}") from error
        raise
    return select_columns(raw_df, columns, dataset=path)
