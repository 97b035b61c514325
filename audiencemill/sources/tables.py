"""Read and write Parquet tables: the input datasets and the tables that jobs publish."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from audiencemill.sources.outputs import (
    resolve_readable_folder,
    finish_pending_commit,
    replace_output,
)


def table_path(data_dir: str, name: str) -> str:
    """Return a dataset's path, ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_datasets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the client and financial datasets, the inputs to nearly every job."""
    return (
        read_table(spark, data_dir, "client_records"),
        read_table(spark, data_dir, "financial_records"),
    )


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it as read back from storage.

    If the job fails, ``read_published_table`` sees either the complete old or complete new table.
    """
    replace_output(df.sparkSession, path, df.write.format("parquet"))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_published_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest output of ``publish_table``, even if its commit is still pending."""
    return spark.read.parquet(resolve_readable_folder(spark, path))


def rewrite_table(
    spark: SparkSession, path: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to a published table and republish it. A crash never loses the table."""
    finish_pending_commit(spark, path)
    return publish_table(transform(read_published_table(spark, path)), path)
