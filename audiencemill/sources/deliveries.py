"""The archive of delivered CSV files, stored as a table with one row per line.

It has the columns ``file_name``, ``line_no`` (1 is the header), ``line_text`` and
``delivered_at``. Line-level reconciliation jobs read it directly. For jobs that read CSV
files, the files are restored from it. Card numbers are redacted in persistent copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.csv_lines import parse_header, is_blank, clear_field
from audiencemill.functions.text import fully_matches
from audiencemill.sources.files import glob_exists, write_text
from audiencemill.sources.tables import read_table
from audiencemill.sources.workspace import (
    get_persistent_work_folder,
    create_scratch_folder,
)

CLIENT_HEADER = (
    "id",
    "first_name",
    "last_name",
    "email",
    "country",
    "signed_up_on",
    "notes",
)
FINANCIAL_HEADER = ("id", "btc_a", "cc_t", "cc_n", "amount", "added_on")
CHUNK_COLUMNS = ("source_file", "piece")

_ARCHIVED_HEADERS = {
    "client_csv_lines": CLIENT_HEADER,
    "financial_csv_lines": FINANCIAL_HEADER,
}
# Schema of the binaryFile source, which only opens files if ``content`` is selected.
_LISTING_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY, "
    "source_file STRING, piece BIGINT"
)


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return ``file_name``, ``delivered_at`` and the column ``names`` of each archived file."""
    return lines.filter(F.col("line_no") == 1).select(
        "file_name", "delivered_at", parse_header("line_text").alias("names")
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Return the archived lines, excluding headers and blank lines."""
    return lines.filter((F.col("line_no") > 1) & ~is_blank("line_text")).select(
        "file_name", "line_no", "line_text"
    )


def restore_files(
    lines: DataFrame, folder: str, lines_per_piece: int = 500_000
) -> None:
    """Restore the archived files that are missing from ``folder``.

    Each file is written to the partition ``source_file=<its name>`` in chunks that each
    start with its header, so that no single task has to write a huge file.
    """
    spark = lines.sparkSession
    # Spark's reader would skip a line of tabs as blank; quoting preserves it as a single field.
    needs_quoting = fully_matches("line_text", r"[\x00-\x20]++") & ~is_blank(
        "line_text"
    )
    quoted = F.concat(F.lit('"'), "line_text", F.lit('"'))
    chunked_lines = lines.select(
        F.col("file_name").alias("source_file"),
        F.floor(F.col("line_no") / lines_per_piece).alias("piece"),
        "line_no",
        F.when(needs_quoting, quoted).otherwise(F.col("line_text")).alias("line_text"),
    )
    is_header = F.col("line_no") == 1
    chunk_headers = (
        chunked_lines.groupBy("source_file")
        .agg(F.max("piece").alias("last_piece"))
        .join(chunked_lines.filter(is_header), "source_file")
        .withColumn("piece", F.explode(F.sequence("piece", "last_piece")))
        .drop("last_piece")
    )
    chunks = chunked_lines.filter(~is_header).unionByName(chunk_headers)
    if has_restored_chunks(spark, folder):
        existing_chunks = (
            spark.read.format("binaryFile").schema(_LISTING_SCHEMA).load(folder)
        )
        chunks = chunks.join(existing_chunks, list(CHUNK_COLUMNS), "anti")
    (
        chunks.repartition(*CHUNK_COLUMNS)
        .sortWithinPartitions(*CHUNK_COLUMNS, "line_no")
        .drop("line_no")
        # Append mode would also commit files left behind by an interrupted write.
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*CHUNK_COLUMNS)
        .text(folder)
    )


def has_restored_chunks(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains restored chunks rather than raw deliveries."""
    return glob_exists(spark, f"{folder}/source_file=*")


def restored_folder(
    spark: SparkSession, data_dir: str, table: str, watched_for: str | None = None
) -> str:
    """Restore the client or financial archive table to a work folder and return its path.

    Streams track files by path, so pass the stream's output as ``watched_for`` to get the
    same folder on every run. That folder is persistent, so its ``cc_n`` fields are redacted.
    """
    lines = read_table(spark, data_dir, table)
    if watched_for:
        folder = get_persistent_work_folder(spark, table, watched_for)
        lines = _redact_card_numbers(lines, _ARCHIVED_HEADERS[table])
    else:
        folder = create_scratch_folder(spark, table)
    restore_files(lines, folder)
    if not watched_for and not has_restored_chunks(spark, folder):
        write_text(
            spark,
            f"{folder}/no_deliveries.csv",
            ",".join(_ARCHIVED_HEADERS[table]) + "\n",
        )
    return folder


def _redact_card_numbers(lines: DataFrame, header: tuple[str, ...]) -> DataFrame:
    if "cc_n" not in header:
        return lines
    redacted = F.when(
        F.col("line_no") > 1, clear_field("line_text", header.index("cc_n"))
    )
    return lines.withColumn("line_text", F.coalesce(redacted, "line_text"))
