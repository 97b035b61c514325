"""Diff of the extract before and after applying the client change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.operators.skew import (
    lookup_join,
    skew_join,
    materialize_for_broadcast,
)
from audiencemill.plans.changes import changes_to_client_rows, get_latest_changes
from audiencemill.plans.extract import (
    filter_clients,
    select_financial_columns,
    apply_output_columns,
)
from audiencemill.plans.spec import CAMPAIGN_COUNTRIES, standard_spec
from audiencemill.sources.tables import read_datasets, read_table


def compute_extract_diff(
    clients: DataFrame,
    financials: DataFrame,
    updates: DataFrame,
    countries: Sequence[str],
) -> DataFrame:
    """Return the extract rows whose occurrence count differs before and after the changes.

    Neither extract is built in full. Client rows are diffed first, and only changed rows are
    joined to the financial records. Duplicates are counted on each side and the counts multiplied.
    """
    spec = standard_spec(countries)
    old_clients = filter_clients(clients, spec).groupBy(*spec.clients_columns).count()
    old_clients = lookup_join(old_clients, updates, ["id"], "semi", like=clients)
    new_clients = filter_clients(
        changes_to_client_rows(get_latest_changes(updates)), spec
    )
    changed_clients = (
        old_clients.withColumnRenamed("count", "old_rows")
        .unionByName(
            new_clients.withColumn("new_rows", F.lit(1)), allowMissingColumns=True
        )
        .groupBy(*spec.clients_columns)
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("old_rows", "new_rows")
            ]
        )
        .filter(F.col("old_rows") != F.col("new_rows"))
    )
    changed_clients = materialize_for_broadcast(changed_clients, "differing_clients")
    records = (
        lookup_join(
            select_financial_columns(financials, spec), changed_clients, ["id"], "semi"
        )
        .groupBy(*spec.financials_columns)
        .count()
    )
    record_count = F.col("count")
    diff = skew_join(
        changed_clients, records, ["id"], right_like=financials
    ).withColumns(
        {
            "old_count": F.col("old_rows") * record_count,
            "new_count": F.col("new_rows") * record_count,
        }
    )
    return apply_output_columns(diff.drop("old_rows", "new_rows", "count"), spec)


def extract_delta(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = CAMPAIGN_COUNTRIES
) -> DataFrame:
    """Diff the extract before and after the client changes, for incremental delivery."""
    updates = read_table(spark, data_dir, "client_updates")
    return compute_extract_diff(*read_datasets(spark, data_dir), updates, countries)
