"""Individual extract steps, each run on a full dataset, to inspect or benchmark in isolation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from audiencemill.operators.columns import drop_columns, rename_columns
from audiencemill.operators.filters import filter_in, filter_sql
from audiencemill.operators.joins import join_on
from audiencemill.plans.extract import select_client_columns, select_financial_columns
from audiencemill.plans.spec import CAMPAIGN_COUNTRIES, standard_spec
from audiencemill.sources.tables import read_datasets, read_table

CREDIT_CARD_PREDICATE = "cc_t NOT IN ('aurel-debit', 'kesvara-prepaid') AND (btc_a LIKE 'bc1%' OR amount >= 1000)"
COLUMN_RENAMES = {
    "id": "client_identifier",
    "btc_a": "bitcoin_address",
    "cc_t": "credit_card_type",
    "iban": "account",
}


def select_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the client columns that the configuration allows to be exported."""
    return select_client_columns(
        read_table(spark, data_dir, "client_records"), standard_spec()
    )


def filter_in_list(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = CAMPAIGN_COUNTRIES
) -> DataFrame:
    """Keep the client rows whose country exactly matches one of ``countries``."""
    return filter_in(
        read_table(spark, data_dir, "client_records"), "country", countries
    )


def filter_expression(
    spark: SparkSession, data_dir: str, predicate: str = CREDIT_CARD_PREDICATE
) -> DataFrame:
    """Keep the financial rows that satisfy a SQL predicate."""
    return filter_sql(read_table(spark, data_dir, "financial_records"), predicate)


def join_on_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the selected columns of both datasets on id, for all countries."""
    clients, financials = read_datasets(spark, data_dir)
    spec = standard_spec()
    return join_on(
        select_client_columns(clients, spec), select_financial_columns(financials, spec)
    )


def join_on_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the mail log to the opt-outs on email, keeping the log's column order."""
    mails = read_table(spark, data_dir, "campaign_mails")
    return join_on(mails, read_table(spark, data_dir, "opt_outs"), "email")


def rename_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the selected financial columns according to the configuration."""
    spec = standard_spec()
    financials = select_financial_columns(
        read_table(spark, data_dir, "financial_records"), spec
    )
    return rename_columns(financials, spec.renamed_columns)


def rename_by_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the financial columns from a mapping, preserving column order and values."""
    return rename_columns(
        read_table(spark, data_dir, "financial_records"), COLUMN_RENAMES
    )


def drop_if_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the id column from the selected client columns if it has not been renamed."""
    return drop_columns(
        select_by_spec(spark, data_dir), standard_spec().dropped_columns
    )
