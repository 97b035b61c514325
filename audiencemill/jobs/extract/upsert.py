"""Keep a stored extract up to date by upserting from the client change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.times import timestamp_literal
from audiencemill.plans.changes import changes_to_client_rows, get_latest_changes
from audiencemill.plans.extract import build_extract, select_financial_columns
from audiencemill.plans.spec import CAMPAIGN_COUNTRIES, standard_spec
from audiencemill.session import run_concurrently
from audiencemill.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from audiencemill.sources.tables import read_datasets, read_table
from audiencemill.sources.workspace import resolve_output_folder

# The change feed is merged in batches, split on received_at at these timestamps.
BATCH_BOUNDARIES = (datetime(2024, 1, 1),)

_CHANGE_COLUMNS = ("id", "changed_at", "change_id", "change_type", "email", "country")


class CurrentExtract:
    """A stored extract, its source financial rows, and the latest merged change per id.

    All three tables are partitioned by id, and a batch reads only the pages that contain its ids.
    The stored changes include deletes, so a late-arriving change can neither overwrite a newer
    one nor restore a deleted client.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        countries: Sequence[str] = CAMPAIGN_COUNTRIES,
    ) -> None:
        self.spark = spark
        self.spec = standard_spec(countries)
        self.extract = KeyedTable(spark, f"{output}/extract", ["client_identifier"])
        self.financials = KeyedTable(spark, f"{output}/financials", ["id"])
        self.changes = KeyedTable(spark, f"{output}/changes", ["id"])

    def start(self, clients: DataFrame, financials: DataFrame) -> None:
        """Write the initial extract and the financial columns it needs, skipping existing tables."""
        initial_data = {
            self.extract: build_extract(clients, financials, self.spec),
            self.financials: select_financial_columns(financials, self.spec).dropna(
                subset="id"
            ),
        }
        write_tasks = [
            partial(table.replace, initial_data[table])
            for table in initial_data
            if not table.exists()
        ]
        run_concurrently(self.spark, *write_tasks)

    def merge(self, updates: DataFrame) -> None:
        """Rewrite the rows for the ids changed in this batch. Replaying a batch is idempotent."""
        latest_changes = get_latest_changes(updates.select(*_CHANGE_COLUMNS))
        if self.changes.exists():
            version = F.struct("changed_at", "change_id")
            # For a small batch, the semi join filters the scan to its ids without a shuffle.
            stored_changes = self.changes.rows_for(updates)
            stored_changes = stored_changes.join(
                updates.select("id").distinct(), "id", "semi"
            )
            stored_versions = stored_changes.select("id", version.alias("merged"))
            # Reapply changes with an equal version so that a retry completes an interrupted merge.
            latest_changes = (
                latest_changes.join(stored_versions, "id", "left")
                .filter(F.col("merged").isNull() | (version >= F.col("merged")))
                .drop("merged")
            )
        latest_changes = self.changes.merge(latest_changes)

        financials = self.financials.rows_for(latest_changes)
        upserts = build_extract(
            changes_to_client_rows(latest_changes), financials, self.spec
        )
        tombstones = latest_changes.select(
            F.col("id").alias("client_identifier"), F.lit(True).alias(TOMBSTONE_COLUMN)
        )
        self.extract.merge(
            upserts.withColumn(TOMBSTONE_COLUMN, F.lit(False)).unionByName(
                tombstones, allowMissingColumns=True
            )
        )

    def read(self) -> DataFrame:
        return self.extract.read()


def client_extract_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_borders: Sequence[datetime] = BATCH_BOUNDARIES,
    countries: Sequence[str] = CAMPAIGN_COUNTRIES,
) -> DataFrame:
    """Store the extract and merge the change feed into it, batch by batch."""
    clients, financials = read_datasets(spark, data_dir)
    pending_updates = read_table(spark, data_dir, "client_updates")
    output = resolve_output_folder(spark, "client_extract_upsert", output)
    current_extract = CurrentExtract(spark, output, countries)
    current_extract.start(clients, financials)
    for boundary in batch_borders:
        is_in_batch = F.col("received_at") < timestamp_literal(boundary)
        current_extract.merge(pending_updates.filter(is_in_batch))
        pending_updates = pending_updates.filter(~is_in_batch)
    current_extract.merge(pending_updates)
    return current_extract.read()
