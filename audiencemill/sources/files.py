"""File utilities for any Hadoop-compatible file system (local, HDFS, S3)."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _hadoop_fs_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches at least one file or folder."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, fetched from the JVM in bulk."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    matches = _hadoop_fs_class(spark, "FileUtil").stat2Paths(fs.globStatus(hadoop_path))
    if not matches:
        return []
    return spark._jvm.scala.Predef.genericWrapArray(matches).mkString("\0").split("\0")


def iter_entries(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the names of a folder's direct children."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        yield statuses.next().getPath().getName()


def glob_entries(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """Return the names of a folder's direct children that match ``glob``.

    Filtering happens in the JVM, which avoids a Py4J call per non-matching entry.
    """
    fs, hadoop_path = get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path, _hadoop_fs_class(spark, "GlobFilter")(glob))
    return [status.getPath().getName() for status in statuses]


def find_first_entry(spark: SparkSession, folder: str, glob: str) -> str | None:
    """Return the name of one direct child of a folder that matches ``glob``, or None.

    Filtering happens in the JVM, which avoids a Py4J call per entry.
    """
    fs, hadoop_path = get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path, _hadoop_fs_class(spark, "GlobFilter")(glob))
    return statuses[0].getPath().getName() if statuses else None


def rename_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder or file to ``target``. Fails if ``target`` is a non-empty folder."""
    source, target = (
        get_fs_and_path(spark, qualify_path(spark, path))[1]
        for path in (source, target)
    )
    rename_enum = _hadoop_fs_class(spark, "Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    hadoop_conf = spark._jsc.hadoopConfiguration()
    context = _hadoop_fs_class(spark, "FileContext").getFileContext(
        target.toUri(), hadoop_conf
    )
    context.rename(source, target, rename_options)


def move_entries(spark: SparkSession, source: str, target: str, last: str = "") -> None:
    """Recursively move the contents of ``source`` into ``target``, ending with the file ``last``.

    Folders missing from the target are moved whole. Existing files are overwritten.
    """
    for name in sorted(iter_entries(spark, source), key=lambda name: name == last):
        source_path = f"{source}/{name}"
        target_path = f"{target}/{name}"
        move = move_entries if is_folder(spark, target_path) else rename_folder
        move(spark, source_path, target_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def read_json_or_none(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON file, returning None if it is missing or partially written.

    Other errors propagate, since treating them as a missing file would roll back progress.
    """
    if not exists(spark, path):
        return None
    try:
        return json.loads(read_text(spark, path))
    except ValueError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            return None
        raise


def check_no_path_overlap(
    spark: SparkSession, output: str, inputs: Iterable[str]
) -> None:
    """Raise ``ValueError`` if the output folder equals, contains or is inside an input path."""

    def as_prefix(path: str) -> str:
        return qualify_path(spark, path).rstrip("/") + "/"

    output_prefix = as_prefix(output)
    for path in inputs:
        input_prefix = as_prefix(path)
        if input_prefix.startswith(output_prefix) or output_prefix.startswith(
            input_prefix
        ):
            raise ValueError(f"The output {output} overlaps the input {path}")


class ProgressCheckpoint:
    """A small, crash-safe JSON checkpoint of a job's progress.

    Saves alternate between two files, so an interrupted save can only corrupt the older
    one. No rename is needed, which makes this safe on object stores too.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._files = [f"{folder}/_bookmark-{index}.json" for index in (0, 1)]

    def load(self) -> dict | None:
        """Return the most recently saved state, or None before the first save."""
        return self._newest()[1]

    def save(self, note: dict) -> None:
        version = self._newest()[0] + 1
        text = json.dumps({"serial": version, "note": note})
        write_text(self._spark, self._files[version % 2], text)

    def _newest(self) -> tuple[int, dict | None]:
        latest = (-1, None)
        for path in self._files:
            checkpoint = read_json_or_none(self._spark, path)
            if checkpoint and checkpoint["serial"] > latest[0]:
                latest = (checkpoint["serial"], checkpoint["note"])
        return latest
