"""Build the campaign audience: clients in the selected countries who have financial records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencemill.operators.filters import filter_in
from audiencemill.operators.skew import lookup_join


def filter_funded_clients(clients: DataFrame, financials: DataFrame) -> DataFrame:
    """Return client rows with at least one financial record, using a semi join to avoid fan-out."""
    return lookup_join(clients, financials, ["id"], "semi")


def build_audience(
    clients: DataFrame, financials: DataFrame, countries: Iterable[str]
) -> DataFrame:
    """Return ``id``, ``email`` and ``country`` of the funded client rows in ``countries``."""
    filtered_clients = filter_in(
        clients.select("id", "email", "country"), "country", countries
    )
    return filter_funded_clients(filtered_clients, financials)


def get_client_ids_in_countries(
    clients: DataFrame, countries: Iterable[str]
) -> DataFrame:
    """Return the distinct non-null ids of clients in ``countries``."""
    filtered_clients = filter_in(clients, "country", countries)
    return filtered_clients.select("id").filter(F.col("id").isNotNull()).distinct()


def filter_financials_by_country(
    financials: DataFrame, clients: DataFrame, countries: Iterable[str]
) -> DataFrame:
    """Return the financial rows of clients in ``countries``. Duplicate clients cause no fan-out."""
    return lookup_join(
        financials, get_client_ids_in_countries(clients, countries), ["id"], "semi"
    )


def get_country_per_id(clients: DataFrame) -> DataFrame:
    """Return one ``country`` per ``id``, taking the minimum if an id has conflicting values."""
    clients_with_id = clients.filter(F.col("id").isNotNull())
    return clients_with_id.groupBy("id").agg(F.min("country").alias("country"))
