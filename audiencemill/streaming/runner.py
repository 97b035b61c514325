"""Helpers for reading file streams and writing streaming queries to tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from audiencemill.operators.columns import column, require_columns
from audiencemill.sources.csv_files import READ_OPTIONS, text_schema, cast_columns
from audiencemill.sources.deliveries import CHUNK_COLUMNS, has_restored_chunks
from audiencemill.sources.files import is_folder, glob_exists
from audiencemill.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from audiencemill.sources.workspace import scratch_scope

# Without a watermark, state outgrows the heap, so use RocksDB with changelog checkpointing
# and one join state store per partition instead of four. These defaults are skipped if the
# session already configures a state store provider.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE_CONFIG = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs until it is stopped. Without
    one, it processes the available files and terminates, which suits scheduled jobs.
    """

    interval: str | None = None
    max_files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def read_table_stream(
    spark: SparkSession, path: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Read a Parquet table as a stream, in file arrival order."""
    reader = _create_stream_reader(spark, pace).schema(spark.read.parquet(path).schema)
    if is_folder(spark, path):
        return reader.parquet(path)
    # The file source requires a directory or a glob, so express a single file as a glob.
    folder, separator, file_name = path.rpartition("/")
    return reader.parquet(f"{folder}{separator}{{{file_name}}}")


def read_csv_stream(
    spark: SparkSession,
    folder: str,
    header: Sequence[str],
    columns: Sequence[str],
    types: Mapping[str, str],
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Read incoming CSV files as a stream, selecting ``columns`` and adding ``source_file``."""
    if not glob_exists(spark, folder):
        raise FileNotFoundError(f"No CSV input at {folder}")
    reader = _create_stream_reader(spark, pace).options(**READ_OPTIONS)
    if has_restored_chunks(spark, folder):
        raw_df = reader.schema(text_schema([*header, *CHUNK_COLUMNS])).csv(folder)
        source_file = F.col("source_file")
    else:
        raw_df = reader.schema(text_schema(header)).csv(folder)
        # The file name is URI-encoded, not form-encoded, so escape "+" or it decodes to a space.
        source_file = F.url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        )
    require_columns(raw_df, columns, folder)
    selected_columns = map(column, columns or header)
    return cast_columns(
        raw_df.select(*selected_columns, source_file.alias("source_file")), types
    )


def append_to_table(
    rows: DataFrame, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Append a stream to ``<output>/table`` with exactly-once semantics and return the table."""
    sink_path = f"{output}/table"
    _run(
        rows.sparkSession,
        rows.writeStream.format("parquet").option("path", sink_path),
        output,
        pace,
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(sink_path)


def merge_into_table(
    rows: DataFrame,
    keys: Sequence[str],
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert a streaming aggregate into ``<output>/table`` and return the table.

    Each micro-batch merges only the keys it updated. Rows carry full values rather than
    deltas, so replaying a batch after a restart is idempotent.
    """
    table = KeyedTable(rows.sparkSession, f"{output}/table", keys)
    # Spark does not rebalance the micro-batches of a stateful query. If the table were partitioned
    # differently from the state, every task would write a file to every partition.
    table.create_if_absent(rows.drop(TOMBSTONE_COLUMN).schema, like_shuffle=True)
    for_each_batch(rows, lambda batch, _: table.merge(batch), output, pace, "update")
    return table.read()


def for_each_batch(
    rows: DataFrame,
    handler: Callable[[DataFrame, int], object],
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    mode: str = "append",
) -> None:
    """Call ``handler(batch, batch_id)`` for each micro-batch. A restart may replay the last one."""

    def process_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            handler(batch, batch_id)

    writer = rows.writeStream.outputMode(mode).foreachBatch(process_batch_with_cleanup)
    _run(rows.sparkSession, writer, output, pace)


def _create_stream_reader(spark: SparkSession, pace: TriggerConfig) -> DataStreamReader:
    # By default, Spark skips files more than a week older than the newest one seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if pace.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.max_files_per_batch)
    return reader


def _run(
    spark: SparkSession, writer: DataStreamWriter, output: str, pace: TriggerConfig
) -> None:
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{output}/checkpoint").trigger(
        **trigger
    )
    with _use_state_store_config(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_state_store_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults; a query copies the config when it starts."""
    keys_to_set = [
        key for key in STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    if _STATE_STORE_PROVIDER_KEY not in keys_to_set:
        keys_to_set = []
    for key in keys_to_set:
        spark.conf.set(key, STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in keys_to_set:
            spark.conf.unset(key)
