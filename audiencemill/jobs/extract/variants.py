"""Extract variants: country alias resolution and pseudonymisation of personal data."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.text import (
    hash_with_secret,
    normalize_lookup_key,
    normalize_email,
    null_if_empty,
)
from audiencemill.operators.skew import lookup_join
from audiencemill.plans.extract import (
    build_extract,
    select_client_columns,
    select_financial_columns,
    join_clients_and_financials,
)
from audiencemill.plans.spec import CAMPAIGN_COUNTRIES, standard_spec
from audiencemill.sources.tables import publish_table, read_datasets, read_table
from audiencemill.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

# For demos only. A real secret should come from the caller's secret store.
DEMO_SECRET = "demo-secret"


def resolve_country_names(
    names: Sequence[str | None], aliases: DataFrame
) -> dict[str | None, str | None]:
    """Map each requested name to its canonical country name, or None if no alias matches."""
    names_array = F.lit(list(names)).cast("array<string>")
    requested = aliases.sparkSession.range(1, numPartitions=1).select(
        F.explode(names_array).alias("name")
    )
    resolved = requested.join(
        aliases, normalize_lookup_key("name") == aliases["spelling"], "left"
    )
    return dict(resolved.select("name", "country").collect())


def extract_by_alias(
    clients: DataFrame,
    financials: DataFrame,
    aliases: DataFrame,
    names: Sequence[str | None],
) -> DataFrame:
    """Build the extract for the named countries, resolving known aliases to canonical names."""
    resolved = resolve_country_names(names, aliases)
    unknown_names = [name for name, country in resolved.items() if country is None]
    if unknown_names:
        log.warning("These requested names match no known country: %s", unknown_names)

    spec = standard_spec()
    requested_aliases = aliases.filter(
        F.col("country").isin([c for c in resolved.values() if c])
    )
    clients_with_key = select_client_columns(clients, spec).withColumn(
        "spelling", normalize_lookup_key("country")
    )
    matched_clients = lookup_join(
        clients_with_key.drop("country"), requested_aliases, ["spelling"]
    )
    return join_clients_and_financials(
        select_client_columns(matched_clients, spec),
        select_financial_columns(financials, spec),
        spec,
    )


def pseudonymise(extract: DataFrame, secret: str) -> DataFrame:
    """Replace ids, emails and wallet addresses with deterministic keyed-hash tokens."""
    if not secret:
        raise ValueError("Without a secret, anyone could recompute the tokens")
    return extract.select(
        hash_with_secret("client_identifier", secret).alias("client_token"),
        hash_with_secret(normalize_email("email"), secret).alias("email_token"),
        hash_with_secret(null_if_empty("bitcoin_address"), secret).alias(
            "wallet_token"
        ),
        "country",
        "credit_card_type",
    )


def client_extract_aliases(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = ("UK", "Netherlands")
) -> DataFrame:
    """Build the extract so that asking for UK finds the United Kingdom in any known spelling."""
    aliases = read_table(spark, data_dir, "country_aliases")
    return extract_by_alias(*read_datasets(spark, data_dir), aliases, countries)


def pseudonymised_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    secret: str = DEMO_SECRET,
    countries: Sequence[str] = CAMPAIGN_COUNTRIES,
) -> DataFrame:
    """Publish a copy of the extract for analysts, with keyed tokens for ids, emails and wallets."""
    if secret == DEMO_SECRET:
        log.warning(
            "These tokens are made with the public demo secret and protect nobody"
        )
    extract = build_extract(*read_datasets(spark, data_dir), standard_spec(countries))
    output = resolve_output_folder(spark, "pseudonymised_extract", output)
    return publish_table(pseudonymise(extract, secret), output)
