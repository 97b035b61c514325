"""Client-level views of the extract, which otherwise has one row per joined record pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.operators.filters import filter_in
from audiencemill.operators.ordered import top_n_per_key
from audiencemill.plans.extract import apply_output_columns
from audiencemill.plans.spec import CAMPAIGN_COUNTRIES, standard_spec
from audiencemill.sources.tables import read_datasets


def get_latest_client_details(
    clients: DataFrame, financials: DataFrame, countries: Sequence[str]
) -> DataFrame:
    """Join each id's latest client record to its latest financial record.

    The country filter is applied after deduplication, so clients who have moved out of
    ``countries`` are excluded.
    """
    latest_contacts = _newest(clients, "signed_up_at", ["email", "country"]).drop(
        "signed_up_at"
    )
    latest_payments = _newest(financials, "added_at", ["btc_a", "cc_t"])
    joined_df = filter_in(latest_contacts, "country", countries).join(
        latest_payments, "id"
    )
    return apply_output_columns(joined_df, standard_spec())


def _newest(df: DataFrame, timestamp_col: str, value_cols: list[str]) -> DataFrame:
    order_by = [F.desc_nulls_last(timestamp_col), *map(F.asc_nulls_last, value_cols)]
    return top_n_per_key(
        df.select("id", *value_cols, timestamp_col).dropna(subset="id"),
        ["id"],
        order_by,
    )


def summarize_payments(
    clients: DataFrame, financials: DataFrame, countries: Sequence[str]
) -> DataFrame:
    """Aggregate emails, card types, wallet and record counts, and total amount per audience id.

    Values are deduplicated before being collected, and wallets are only counted, so the
    records of a skewed key such as a pooled account never end up in a single task.
    """
    emails = _collect_sorted_values(
        filter_in(clients, "country", countries), "email", "emails"
    )
    card_types = _collect_sorted_values(financials, "cc_t", "card_types")
    totals = financials.groupBy("id").agg(
        F.count_distinct("btc_a").alias("wallet_count"),
        F.count("*").alias("record_count"),
        F.sum("amount").alias("total_amount"),
    )
    summary = emails.join(card_types, "id").join(totals, "id")
    return summary.withColumnRenamed("id", "client_identifier")


def _collect_sorted_values(df: DataFrame, col_name: str, alias: str) -> DataFrame:
    distinct_values = df.select("id", col_name).distinct()
    return distinct_values.groupBy("id").agg(
        F.sort_array(F.collect_list(col_name)).alias(alias)
    )


def latest_payment_details(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = CAMPAIGN_COUNTRIES
) -> DataFrame:
    """Return the latest contact and payment details for each client in the campaign."""
    return get_latest_client_details(*read_datasets(spark, data_dir), countries)


def client_payment_summary(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = CAMPAIGN_COUNTRIES
) -> DataFrame:
    """Aggregate the extract into one nested row per client."""
    return summarize_payments(*read_datasets(spark, data_dir), countries)
