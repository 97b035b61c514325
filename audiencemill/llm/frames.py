"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.operators.columns import column
from audiencemill.sources.workspace import (
    materialize_measured,
    create_scratch_folder,
    scratch_scope,
)

WHITE_SPACE = r"\x20\x09-\x0D"

# Above this limit, each task processes several groups sequentially.
MAX_TASKS = 200_000

CORPUS_SETTINGS = {
    # Shuffle files are not needed once a step is materialized, but Spark would keep them until a GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Workers process a few megabytes of text at a time, so larger batches only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def sanitize_text(name: str) -> Column:
    """Replace nulls with empty strings, and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def word_count(name: str) -> Column:
    """Count the tokens separated by ASCII whitespace in a text column, returning 0 for null."""
    return F.regexp_count(sanitize_text(name), F.lit(f"[^{WHITE_SPACE}]+")).cast(
        "bigint"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_group_index(
    df: DataFrame, index_column: str, num_groups: int
) -> DataFrame:
    """Repartition by the 0-based integer ``index_column``, with one partition per group.

    Hash partitioning would put several groups in some tasks, and the task count would not scale
    with the data.
    """
    return df.repartitionById(min(num_groups, MAX_TASKS), F.col(index_column))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {existing.lower() for existing in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any columns with the same names."""
    temp_column = unique_column_name(df, "_fields")
    df = df.withColumn(temp_column, struct)
    field_names = df.schema[temp_column].dataType.names
    return df.withColumns(
        {name: F.col(temp_column)[name] for name in field_names}
    ).drop(temp_column)


def deduplicate_by_id(df: DataFrame, id_column: str, value_column: str) -> DataFrame:
    """Return one row per id, for operators that use the id as a primary key.

    Rows with a null id are dropped. For duplicate ids, the row with the greatest value is kept.
    Ids are usually unique already, in which case only the id column is scanned to confirm it.
    """
    key = column(id_column)
    df = df.filter(key.isNotNull())
    counts = df.groupBy(key.alias("id")).agg(F.count("*").alias("rows"))
    if counts.filter("rows > 1").isEmpty():
        return df
    row = F.struct(*map(column, df.columns))
    hashable_columns = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    sort_key = F.struct(
        column(value_column).alias("value"), F.xxhash64(*map(column, hashable_columns))
    )
    return (
        df.groupBy(key.alias("id"))
        .agg(F.max_by(row, sort_key).alias("row"))
        .select("row.*")
    )


def exclude_ids(docs: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """Anti-join the documents against the single-column DataFrame ``ids``.

    The ids are materialized first so that Spark knows their size, and shuffles the texts only if
    there are too many ids to broadcast.
    """
    join_key = unique_column_name(docs, "_dropped")
    excluded_ids, num_excluded = materialize_and_count(ids.toDF(join_key), "dropped")
    return (
        docs.join(excluded_ids, column(id_column) == F.col(join_key), "anti")
        if num_excluded
        else docs
    )


def materialize_and_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    materialized, metrics = materialize_measured(df, label, rows=F.count("*"))
    return materialized, metrics["rows"]


def materialize_and_cleanup(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    path = create_scratch_folder(spark, label)
    with scratch_scope(spark):
        result = build()
        result.write.mode("append").parquet(path)
    return spark.read.schema(result.schema).parquet(path)


@contextmanager
def corpus_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply settings that reduce peak disk and memory use without changing results.

    The settings are session-wide, so operators never apply them. Use this in jobs that do not
    share their session.
    """
    original_settings = {key: spark.conf.get(key) for key in CORPUS_SETTINGS}
    for key, value in CORPUS_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
