"""SCD Type 2 history and point-in-time lookups of client attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.operators.asof import asof_join
from audiencemill.operators.ordered import (
    with_running_aggregates,
    running_max,
    running_min,
)
from audiencemill.plans.changes import CHANGE_ORDER_COLUMNS, is_delete
from audiencemill.sources.tables import publish_table, read_datasets, read_table
from audiencemill.sources.workspace import resolve_output_folder


def build_scd2_history(updates: DataFrame) -> DataFrame:
    """Return one row per validity interval in which an id's email and country were unchanged.

    ``valid_to`` is null for the current version. No-op changes do not create a version,
    which also deduplicates redelivered events.
    """
    details = F.when(~is_delete(), F.struct("email", "country"))
    changes = updates.select("id", *CHANGE_ORDER_COLUMNS, details.alias("details"))

    previous_agg = {"before": running_max(F.struct(*CHANGE_ORDER_COLUMNS, "details"))}
    transitions = with_running_aggregates(
        changes, ["id"], CHANGE_ORDER_COLUMNS, previous_agg, like=updates
    ).filter(~F.col("details").eqNullSafe(F.col("before.details")))
    desc_order = [F.desc(name) for name in CHANGE_ORDER_COLUMNS]
    valid_to_agg = {"valid_to": running_min(F.col("changed_at"))}
    versions = with_running_aggregates(
        transitions.drop("before"), ["id"], desc_order, valid_to_agg, like=updates
    )
    return versions.filter(F.col("details").isNotNull()).select(
        "change_id",
        "id",
        "details.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def join_country_as_of_funding(
    financials: DataFrame, clients: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add the client's point-in-time ``country`` and its ``origin`` to each financial record.

    ``origin`` is ``feed`` if the latest prior change is an upsert and ``closed`` if it is a
    delete. With no prior change, it is ``snapshot`` if the id has a client row, else ``unknown``.
    """
    changes = updates.select(
        "id",
        *CHANGE_ORDER_COLUMNS,
        F.when(is_delete(), "closed").otherwise("feed").alias("origin"),
        F.when(~is_delete(), F.col("country")).alias("country"),
    )
    # Snapshot rows have no timestamp, so they act as the initial state that any change overrides.
    snapshot = (
        clients.groupBy("id")
        .agg(F.min("country").alias("country"))
        .withColumn("origin", F.lit("snapshot"))
    )
    records = financials.select("id", "btc_a", "added_at")
    return asof_join(
        records,
        changes.unionByName(snapshot, allowMissingColumns=True),
        key="id",
        row_time="added_at",
        event_time="changed_at",
        tie_break="change_id",
        name="then",
        like=financials.select("id").union(updates.select("id")),
    ).select(
        *records.columns,
        "then.country",
        F.coalesce("then.origin", F.lit("unknown")).alias("origin"),
    )


def client_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 table of each client's email and country from the change feed."""
    history = build_scd2_history(read_table(spark, data_dir, "client_updates"))
    return publish_table(
        history, resolve_output_folder(spark, "client_history", output)
    )


def country_at_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each financial record with the client's country as of the record's timestamp."""
    clients, financials = read_datasets(spark, data_dir)
    updates = read_table(spark, data_dir, "client_updates")
    return join_country_as_of_funding(financials, clients, updates)
