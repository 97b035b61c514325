"""Validation of the payment fields exported in the extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.cards import parse_card_number
from audiencemill.functions.wallets import classify_address
from audiencemill.sources.tables import read_table

EXPORTED_TEXT_COLUMNS = ("btc_a", "cc_t")


def validate_wallets(financials: DataFrame) -> DataFrame:
    """Return each address's ``kind`` and row count, grouping first to validate it only once."""
    address_counts = (
        financials.filter(F.col("btc_a").isNotNull()).groupBy("btc_a").count()
    )
    return address_counts.select(
        F.col("btc_a").alias("bitcoin_address"),
        classify_address("btc_a").alias("kind"),
        F.col("count").alias("row_count"),
    )


def find_card_numbers(financials: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per card number found in ``columns``, exposing only its last four digits."""
    last_four_digits = financials.select(
        "id",
        *[F.right(parse_card_number(name), F.lit(4)).alias(name) for name in columns],
    )
    unpivoted = last_four_digits.unpivot(
        "id", list(columns), "column_name", "last_four"
    )
    return unpivoted.filter(F.col("last_four").isNotNull())


def wallet_address_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format and checksum of every bitcoin address before it is exported."""
    return validate_wallets(read_table(spark, data_dir, "financial_records"))


def card_number_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card numbers that leaked into exported columns."""
    financials = read_table(spark, data_dir, "financial_records")
    return find_card_numbers(financials, EXPORTED_TEXT_COLUMNS)
