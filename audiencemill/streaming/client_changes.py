"""Streaming jobs over client changes: current client state, and audience entries and exits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.operators.filters import is_in
from audiencemill.operators.ordered import with_running_aggregates, running_max
from audiencemill.plans.audience import get_client_ids_in_countries
from audiencemill.plans.changes import (
    CHANGE_ORDER_COLUMNS,
    is_delete,
    get_latest_changes,
)
from audiencemill.plans.spec import CAMPAIGN_COUNTRIES
from audiencemill.sources.files import exists
from audiencemill.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from audiencemill.sources.tables import publish_table, read_table, table_path
from audiencemill.sources.workspace import materialize, resolve_output_folder
from audiencemill.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    merge_into_table,
    read_table_stream,
)

_MOVEMENT_SCHEMA = (
    "change_id BIGINT, id BIGINT, changed_at TIMESTAMP_NTZ, movement STRING"
)


def current_details(updates: DataFrame) -> DataFrame:
    """Return the latest change per id, keeping tombstones so late changes can't undo a delete."""
    change = F.struct(
        *CHANGE_ORDER_COLUMNS, is_delete().alias(TOMBSTONE_COLUMN), "email", "country"
    )
    latest = updates.groupBy("id").agg(F.max(change).alias("latest"))
    return latest.select("id", "latest.*").select(
        "id", "email", "country", "changed_at", "change_id", TOMBSTONE_COLUMN
    )


class AudienceMovementTracker:
    """Derives audience enter/leave events from micro-batches of changes, using a state table.

    A per-key stateful function would send all changes for a hot id to a single task. Instead,
    each change is compared with the running maximum of earlier arrivals, which gives both
    the previous state and whether the change is stale. The table is seeded with the clients
    already in the audience, and a batch reads only the pages that contain its ids.
    """

    def __init__(
        self, clients: DataFrame, countries: Sequence[str], output: str
    ) -> None:
        self.spark = clients.sparkSession
        self.countries = countries
        self.states = KeyedTable(self.spark, f"{output}/states", ["id"])
        if not self.states.exists():
            self.states.replace(
                get_client_ids_in_countries(clients, countries).select(
                    "id",
                    F.lit(None).cast("timestamp_ntz").alias("changed_at"),
                    F.lit(None).cast("bigint").alias("change_id"),
                    F.lit(True).alias("inside"),
                )
            )
        self.folder = f"{output}/table"

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's movements, then upsert the state table. Replays are idempotent."""
        if self.states.has_batch(batch_id):
            return
        new_changes = materialize(self._fresh_changes(batch), "fresh_changes")
        movements = new_changes.filter(F.col("inside") != F.col("was_inside")).select(
            "change_id",
            "id",
            "changed_at",
            F.when(F.col("inside"), "enter").otherwise("leave").alias("movement"),
        )
        publish_table(movements, f"{self.folder}/batch={batch_id}")
        self.states.merge(get_latest_changes(new_changes.drop("was_inside")), batch_id)

    def read(self) -> DataFrame:
        if not exists(self.spark, self.folder):
            return self.spark.createDataFrame([], _MOVEMENT_SCHEMA)
        return (
            self.spark.read.schema(_MOVEMENT_SCHEMA).parquet(self.folder).drop("batch")
        )

    def _fresh_changes(self, batch: DataFrame) -> DataFrame:
        """Return changes newer than all earlier arrivals for their id, excluding redeliveries."""
        in_audience = F.coalesce(
            ~is_delete() & is_in("country", self.countries), F.lit(False)
        )
        changes = batch.select(
            "id", "received_at", *CHANGE_ORDER_COLUMNS, in_audience.alias("inside")
        )

        # Stored states have a null received_at, so they sort before the batch's changes.
        stored_states = self.states.rows_for(changes)
        affected_states = stored_states.join(
            changes.select("id").distinct(), "id", "semi"
        )
        timeline = changes.unionByName(affected_states, allowMissingColumns=True)
        aggregates = {"newest": running_max(F.struct(*CHANGE_ORDER_COLUMNS, "inside"))}
        with_previous = with_running_aggregates(
            timeline, ["id"], ["received_at", "change_id"], aggregates, batch
        )

        is_newer = F.struct(*CHANGE_ORDER_COLUMNS) > F.struct(
            "newest.changed_at", "newest.change_id"
        )
        was_in_audience = F.coalesce("newest.inside", F.lit(False))
        return with_previous.filter(F.col("received_at").isNotNull() & is_newer).select(
            "id", *CHANGE_ORDER_COLUMNS, "inside", was_in_audience.alias("was_inside")
        )


def stream_client_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table with the current email and country of each changed client."""
    updates = read_table_stream(spark, table_path(data_dir, "client_updates"), pace)
    output = resolve_output_folder(spark, "stream_client_state", output)
    return merge_into_table(current_details(updates), ["id"], output, pace)


def stream_audience_moves(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    countries: Sequence[str] = CAMPAIGN_COUNTRIES,
) -> DataFrame:
    """Emit an event whenever a change moves a client into or out of the campaign countries."""
    output = resolve_output_folder(spark, "stream_audience_moves", output)
    tracker = AudienceMovementTracker(
        read_table(spark, data_dir, "client_records"), countries, output
    )
    updates = read_table_stream(spark, table_path(data_dir, "client_updates"), pace)
    for_each_batch(updates, tracker.take_batch, output, pace)
    return tracker.read()
