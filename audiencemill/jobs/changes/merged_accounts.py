"""Extract that resolves account merges, which leave financial records under closed ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.jobs.identity.links import resolve_survivor_ids
from audiencemill.operators.skew import lookup_join, materialize_for_broadcast
from audiencemill.plans.changes import changes_to_client_rows, get_latest_changes
from audiencemill.plans.extract import (
    filter_clients,
    select_financial_columns,
    join_clients_and_financials,
)
from audiencemill.plans.spec import CAMPAIGN_COUNTRIES, standard_spec
from audiencemill.sources.tables import read_datasets, read_table


def build_merged_account_extract(
    clients: DataFrame,
    financials: DataFrame,
    updates: DataFrame,
    countries: Sequence[str],
) -> DataFrame:
    """Build the extract for current clients, including records of accounts merged into them.

    ``paid_under`` is the record's original client id. Records are dropped if their merge chain
    forms a cycle or ends in a deleted client.
    """
    spec = standard_spec(countries)
    filtered_clients = filter_clients(clients, spec)
    current_clients = lookup_join(
        filtered_clients, updates, ["id"], "anti"
    ).unionByName(
        filter_clients(changes_to_client_rows(get_latest_changes(updates)), spec)
    )
    records = (
        lookup_join(
            select_financial_columns(financials, spec),
            resolve_survivor_ids(updates),
            ["id"],
            "left",
        )
        .withColumns({"paid_under": F.col("id"), "id": F.coalesce("survivor_id", "id")})
        .drop("survivor_id", "hops")
    )
    # Merges change which ids are hot. Materialize so that hot-key detection doesn't rerun the join.
    records = materialize_for_broadcast(records, "merged_records")
    return join_clients_and_financials(
        current_clients, records, spec, like=(filtered_clients, records)
    )


def client_extract_merged(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = CAMPAIGN_COUNTRIES
) -> DataFrame:
    """Build the current extract, reassigning merged accounts' records to the surviving client."""
    updates = read_table(spark, data_dir, "client_updates")
    return build_merged_account_extract(
        *read_datasets(spark, data_dir), updates, countries
    )
