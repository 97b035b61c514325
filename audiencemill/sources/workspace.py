"""Work folders under ``spark.checkpoint.dir``, which every executor can reach."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from audiencemill.sources.files import ProgressCheckpoint, exists, get_fs_and_path

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temp folder only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="audiencemill-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, job: str, output: str | None = None
) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    if output:
        return output.rstrip("/")
    return f"{shared_folder(spark)}/audiencemill/{job}-{uuid4().hex}"


def get_persistent_work_folder(spark: SparkSession, label: str, output: str) -> str:
    """Return a persistent work folder that is reused by every run writing to ``output``."""
    checkpoint = ProgressCheckpoint(spark, output)
    if checkpoint.load() is None:
        checkpoint.save(
            {"companion": _create_folder(spark, resolve_output_folder(spark, label))}
        )
    folder = checkpoint.load()["companion"]
    if not exists(spark, folder):
        raise FileNotFoundError(
            f"{output} depends on {folder}, which is gone; use a new output"
        )
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder for intermediate data that is deleted when the application exits."""
    path = _create_folder(
        spark, f"{shared_folder(spark)}/audiencemill/scratch/{label}-{uuid4().hex}"
    )
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    if (scoped_folders := _scoped_scratch_folders.get()) is not None:
        scoped_folders.append(path)
    return path


def _create_folder(spark: SparkSession, folder: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in the block, so streams don't accumulate them."""
    scoped_folders: list[str] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for path in scoped_folders:
            fs, hadoop_path = get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to a scratch table and reading it back.

    Unlike a cache, the table survives executor loss, and it gives the planner accurate
    size statistics.
    """
    path = create_scratch_folder(df.sparkSession, label)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_measured(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return materialize(observed_df, label), observation.get
