"""Safely replace a job's previous output without touching any other data.

Spark's overwrite mode clears a folder before computing any rows, whatever it contains. Here a
folder is only replaced if it has this library's ownership marker and contains only Spark files:

1. The new output is written to the hidden sibling staging folder ``.incoming-<name>``.
2. The marker is written to the staging folder to flag it as complete.
3. Spark's overwrite mode clears the target folder.
4. A single rename moves the staging folder into place.

Wherever the job fails, a complete output exists: the previous one before step 2, and the new one
after it. A rerun overwrites an unmarked staging folder and finishes committing a marked one. No
step makes a Py4J call per file. Only one writer at a time is supported.

Object stores rename folders file by file, so a failure in step 4 can leave new files in both
folders. Spark puts the same write ID in all file names of a write, and the marker records it, which
distinguishes them from previous output. Readers reject such a partial commit, and a rerun moves the
remaining files without clearing anything.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from audiencemill.sources.files import (
    iter_entries,
    glob_entries,
    exists,
    find_first_entry,
    is_folder,
    move_entries,
    qualify_path,
    read_text,
    rename_folder,
    write_text,
)

OWNERSHIP_MARKER = "_audiencemill"

_PARTITION_DIR_PATTERN = re.compile(r"[^=]+=.*")
_METADATA_ENTRY_PATTERN = re.compile(
    rf"\.?(_SUCCESS|{OWNERSHIP_MARKER})(\.crc)?|_temporary|\.(spark-staging|incoming)-.*"
)
_PART_FILE_PATTERN = re.compile(r"part-[0-9]+-([0-9a-f-]{36}).*")
# Matches all names that start with neither "part-" nor ".part-".
_NON_PART_FILE_GLOB = (
    "{[^.p]*,.[^p]*,{,.}{p,pa,par,part,p[^a]*,pa[^r]*,par[^t]*,part[^-]*}}"
)


class PartialCommitError(FileNotFoundError):
    """An interrupted rename split the output across two folders. Rerun the writer to recover."""


def replace_output(spark: SparkSession, path: str, writer: DataFrameWriter) -> None:
    """Replace ``path`` with the output of ``writer``, which may read the previous output."""
    finish_pending_commit(spark, path)
    if not claim_output(spark, path):
        writer.save(path, mode="append")
        return
    incoming = _staging_path(spark, path)
    _check_entries(spark, incoming)
    writer.save(incoming, mode="overwrite", partitionOverwriteMode="static")
    _mark(spark, incoming, _get_write_id(spark, incoming))
    _commit_staged_output(spark, incoming, path)


def finish_pending_commit(spark: SparkSession, path: str) -> bool:
    """Finish a pending commit and return whether there was one. Only the writer may call this."""
    incoming = _staging_path(spark, path)
    if _is_partially_committed(spark, incoming, path):
        move_entries(spark, incoming, path, last=OWNERSHIP_MARKER)
    elif _has_ownership_marker(spark, incoming):
        _commit_staged_output(spark, incoming, path)
    else:
        return False
    return True


def resolve_readable_folder(spark: SparkSession, path: str) -> str:
    """Return the folder to read: ``path``, or its staging folder while a commit is pending."""
    incoming = _staging_path(spark, path)
    if _is_partially_committed(spark, incoming, path):
        raise PartialCommitError(
            f"Some files of {path} are still in {incoming}; run its job again"
        )
    return incoming if _has_ownership_marker(spark, incoming) else path


def claim_output(spark: SparkSession, path: str) -> bool:
    """Mark a new or empty folder as output, or return True if it contains previous output.

    Raises ``FileExistsError`` for anything else, including a table written by another Spark job.
    """
    _check_entries(spark, path)
    if not exists(spark, path) or next(iter_entries(spark, path), None) is None:
        _mark(spark, path)
        return False
    parent, _, name = path.rstrip("/").rpartition("/")
    marker_folders = (
        [path, parent] if _PARTITION_DIR_PATTERN.fullmatch(name) else [path]
    )
    if not any(_has_ownership_marker(spark, folder) for folder in marker_folders):
        raise FileExistsError(
            f"Refusing to replace {path}: it is not this library's output"
        )
    return True


def clear_with_spark(spark: SparkSession, path: str) -> None:
    """Clear a folder by overwriting it with an empty partitioned table, which writes no files."""
    empty_df = spark.range(1).select("id", F.lit(0).alias("part")).limit(0)
    writer = empty_df.write.partitionBy("part").option(
        "partitionOverwriteMode", "static"
    )
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(path, mode="overwrite")


def _staging_path(spark: SparkSession, path: str) -> str:
    parent, _, name = qualify_path(spark, path).rpartition("/")
    return f"{parent}/.incoming-{name}"


def _commit_staged_output(spark: SparkSession, incoming: str, path: str) -> None:
    _check_entries(spark, path)
    clear_with_spark(spark, path)
    rename_folder(spark, incoming, path)


def _mark(spark: SparkSession, path: str, write_id: str = "") -> None:
    write_text(spark, f"{path}/{OWNERSHIP_MARKER}", write_id)


def _has_ownership_marker(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{OWNERSHIP_MARKER}")


def _get_write_id(spark: SparkSession, folder: str) -> str:
    """Return the write ID from a folder's part file names, or an empty string if it has none."""
    if part_match := _PART_FILE_PATTERN.fullmatch(
        find_first_entry(spark, folder, "part-[0-9]*") or ""
    ):
        return part_match[1]
    partitions = (
        name
        for name in iter_entries(spark, folder)
        if _PARTITION_DIR_PATTERN.fullmatch(name)
    )
    partition_paths = (
        f"{folder}/{name}"
        for name in partitions
        if not _METADATA_ENTRY_PATTERN.fullmatch(name)
    )
    write_ids = (
        _get_write_id(spark, path) for path in partition_paths if is_folder(spark, path)
    )
    return next(filter(None, write_ids), "")


def _is_partially_committed(spark: SparkSession, incoming: str, path: str) -> bool:
    """Return whether an unfinished rename has moved part of the staged output to ``path``."""
    if not (is_folder(spark, incoming) and is_folder(spark, path)):
        return False
    target_id = _get_write_id(spark, path)
    staged_id = _get_write_id(spark, incoming)
    if _has_ownership_marker(spark, incoming):
        return bool(target_id) and target_id in (
            staged_id,
            read_text(spark, f"{incoming}/{OWNERSHIP_MARKER}"),
        )
    if not _has_ownership_marker(spark, path) or not (
        marker_id := read_text(spark, f"{path}/{OWNERSHIP_MARKER}")
    ):
        return False
    if staged_id:
        return staged_id == marker_id
    return exists(spark, f"{incoming}/_SUCCESS") and not exists(
        spark, f"{path}/_SUCCESS"
    )


def _check_entries(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` unless the folder is missing or contains only Spark files."""
    if not exists(spark, folder):
        return
    if not is_folder(spark, folder):
        raise FileExistsError(
            f"Refusing to replace {folder}: it is a file, not an output folder"
        )
    for name in glob_entries(spark, folder, _NON_PART_FILE_GLOB):
        if _METADATA_ENTRY_PATTERN.fullmatch(name):
            continue
        if not _PARTITION_DIR_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"Refusing to replace {folder}: Spark did not write {name!r}"
            )
        _check_entries(spark, f"{folder}/{name}")
