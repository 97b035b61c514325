"""Versioned CSV exports (editions) that are verified before they are released to consumers.

Replacing a directory deletes files that readers may be using, and requires a rename that object
stores do not support. Instead, each edition is written to a new ``edition-<number>`` directory:

1. The rows are written, and their control totals are computed during the write.
2. ``_manifest.json`` records the schema and the control totals.
3. The files are read back and must produce the same totals.
4. An empty ``_RELEASED`` marker file makes this the current edition.

Nothing is renamed, overwritten or deleted, so the last released edition stays complete wherever a
job fails, and no step needs a call per file. Retention of old editions is left to the store's
lifecycle rules. Concurrent writers are not supported.

Consumers can verify the totals without Spark. A column's ``checksum`` is the sum of the CRC-32 of
its non-null fields in UTF-8. The ``row_checksum`` also detects values that moved between rows: it
sums the CRC-32 of each row's comma-joined decimal field CRCs, using an empty string for a null.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from audiencemill.functions.field_codecs import encode_field, decode_field
from audiencemill.operators.columns import column, require_distinct_names
from audiencemill.sources.csv_files import (
    READ_OPTIONS,
    WRITE_OPTIONS,
    MULTILINE_READ_OPTIONS,
    naming_odd_headers,
    text_schema,
)
from audiencemill.sources.files import (
    glob_entries,
    exists,
    is_folder,
    read_json_or_none,
    write_text,
)

log = logging.getLogger(__name__)

MANIFEST_FILE = "_manifest.json"
RELEASED = "_RELEASED"
# In a single-column table, an empty field would be a blank line, which readers skip.
SINGLE_COLUMN_NULL_MARKER = r"\N"

_EDITION_FOLDER_PATTERN = re.compile(r"edition-([0-9]{6,})")


class CorruptEditionError(ValueError):
    """Raised when an edition's files do not match its manifest."""


@dataclass(frozen=True)
class Edition:
    """A single version of an export, described by its ``folder`` and ``manifest``."""

    spark: SparkSession
    folder: str
    manifest: dict

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.manifest["schema"])

    def is_released(self) -> bool:
        return exists(self.spark, f"{self.folder}/{RELEASED}")

    def rows(self) -> DataFrame:
        """Return the data with its original schema. Building the plan reads no data."""
        decoded_cols = [
            decode_field(column(f.name), f.dataType).alias(f.name) for f in self.schema
        ]
        return self._fields().select(*decoded_cols)

    def verify(self) -> None:
        """Scan all files once and raise an error describing any mismatch with the manifest."""
        encoded_df = self._fields()
        with naming_odd_headers():
            actual = json.loads(encoded_df.agg(_control_totals(encoded_df)).first()[0])
        expected = self.manifest["totals"]
        if actual != expected:
            raise CorruptEditionError(
                f"{self.folder} {_describe_mismatch(actual, expected)}"
            )

    def _fields(self) -> DataFrame:
        # The parser replaces an unquoted empty field with nullValue and leaves a quoted one empty,
        # so a sentinel that never occurs in the data distinguishes nulls from empty strings.
        null_text = self.manifest["null_text"] or uuid4().hex
        reader = self.spark.read.options(
            **READ_OPTIONS, **MULTILINE_READ_OPTIONS, nullValue=null_text
        )
        return reader.schema(text_schema(self.schema.names)).csv(self.folder)


def publish_edition(
    df: DataFrame,
    output: str,
    label: str | None = None,
    rows_per_file: int | None = None,
    compression: str = "none",
    null_text: str | None = None,
) -> Edition:
    """Write ``df`` as the next edition in ``output``, verify its files and release it.

    All values round-trip, including arrays, structs, maps and binary. Null is written as an
    unquoted empty field unless ``null_text`` overrides it, and the empty string as ``""``. Values
    that CSV cannot represent, such as invalid UTF-8 or a string equal to ``null_text``, fail
    verification and block the release. ``df`` is computed once.

    A ``label``, such as the business date, makes reruns idempotent: an existing edition with that
    label is returned instead, and one interrupted after its write is released without rewriting.
    """
    spark = df.sparkSession
    if label is not None and (
        existing_edition := _resume_edition(spark, output, label)
    ):
        return existing_edition
    require_distinct_names(df.columns, "The export")
    if null_text is None:
        null_text = SINGLE_COLUMN_NULL_MARKER if len(df.columns) == 1 else ""
    number = max(_list_edition_numbers(spark, output), default=0) + 1
    folder = _folder(output, number)

    encoded_df = df.select(
        *[encode_field(column(f.name), f.dataType).alias(f.name) for f in df.schema]
    )
    observation = Observation()
    writer = encoded_df.observe(
        observation, _control_totals(encoded_df).alias("totals")
    ).write
    writer = writer.options(
        **{**WRITE_OPTIONS, "emptyValue": '""', "nullValue": null_text}
    )
    writer.option("maxRecordsPerFile", rows_per_file or 0).csv(
        folder, compression=compression
    )

    manifest = {
        "number": number,
        "label": label,
        "null_text": null_text,
        "schema": df.schema.jsonValue(),
        "totals": json.loads(observation.get["totals"]),
    }
    write_text(spark, f"{folder}/{MANIFEST_FILE}", json.dumps(manifest, indent=2))
    return _release(Edition(spark, folder, manifest))


def get_current_edition(spark: SparkSession, output: str) -> Edition:
    """Return the latest released edition.

    If its manifest is unreadable, this raises instead of falling back to an older edition.
    """
    for number in _list_edition_numbers(spark, output):
        folder = _folder(output, number)
        if exists(spark, f"{folder}/{RELEASED}"):
            if manifest := read_json_or_none(spark, f"{folder}/{MANIFEST_FILE}"):
                return Edition(spark, folder, manifest)
            raise CorruptEditionError(f"{folder} has no readable manifest")
    raise FileNotFoundError(f"No released edition in {output}")


def _resume_edition(spark: SparkSession, output: str, label: str) -> Edition | None:
    """Return the latest edition with ``label``, releasing it if necessary.

    Returns None if a new edition has to be written.
    """
    matching_editions = (
        e for e in _iter_written_editions(spark, output) if e.manifest["label"] == label
    )
    edition = next(matching_editions, None)
    if edition is None or edition.is_released():
        return edition
    try:
        return _release(edition)
    except CorruptEditionError as error:
        log.warning("Writing a new edition, because %s", error)
        return None


def _release(edition: Edition) -> Edition:
    edition.verify()
    write_text(edition.spark, f"{edition.folder}/{RELEASED}", "")
    log.info(
        "Released %s with %d rows",
        edition.folder,
        edition.manifest["totals"]["row_count"],
    )
    return edition


def _iter_written_editions(spark: SparkSession, output: str) -> Iterator[Edition]:
    """Yield the fully written editions, newest first."""
    for folder in (
        _folder(output, number) for number in _list_edition_numbers(spark, output)
    ):
        if manifest := read_json_or_none(spark, f"{folder}/{MANIFEST_FILE}"):
            yield Edition(spark, folder, manifest)


def _list_edition_numbers(spark: SparkSession, output: str) -> list[int]:
    """Return the numbers of all editions, including incomplete ones, newest first."""
    names = glob_entries(spark, output, "edition-*") if is_folder(spark, output) else []
    matches = filter(None, map(_EDITION_FOLDER_PATTERN.fullmatch, names))
    return sorted((int(match[1]) for match in matches), reverse=True)


def _folder(output: str, number: int) -> str:
    return f"{output.rstrip('/')}/edition-{number:06}"


def _control_totals(encoded_df: DataFrame) -> Column:
    """Aggregate counts and checksums as JSON. Sums are independent of row order and file layout."""

    def sum_crcs(crc: Column) -> Column:
        # Use a decimal because a 64-bit sum would overflow at four billion rows.
        return F.coalesce(F.sum(crc.cast("decimal(28,0)")), F.lit(0))

    crcs = {name: F.crc32(column(name).cast("binary")) for name in encoded_df.columns}
    row_crcs = F.array_join(
        F.array(*[crc.cast("string") for crc in crcs.values()]), ",", ""
    )
    column_totals = [
        F.struct(
            F.lit(name).alias("name"),
            F.count(column(name)).alias("value_count"),
            sum_crcs(crc).alias("checksum"),
        )
        for name, crc in crcs.items()
    ]
    return F.to_json(
        F.struct(
            F.count("*").alias("row_count"),
            sum_crcs(F.crc32(row_crcs.cast("binary"))).alias("row_checksum"),
            F.array(*column_totals).alias("columns"),
        )
    )


def _describe_mismatch(actual: dict, expected: dict) -> str:
    if actual["row_count"] != expected["row_count"]:
        return f"has {actual['row_count']} rows instead of {expected['row_count']}"
    mismatched_cols = [
        a["name"] for a, e in zip(actual["columns"], expected["columns"]) if a != e
    ]
    return (
        f"has other values in {mismatched_cols}"
        if mismatched_cols
        else "has values in the wrong rows"
    )
