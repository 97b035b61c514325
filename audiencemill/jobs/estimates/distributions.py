"""Heavy hitters and approximate percentiles of the financial records, in bounded memory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.operators.sketches import find_frequent_values
from audiencemill.plans.audience import filter_financials_by_country
from audiencemill.plans.spec import CAMPAIGN_COUNTRIES
from audiencemill.sources.tables import read_datasets, read_table

# Accuracy for percentile_approx: the relative rank error is about 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.001
) -> DataFrame:
    """Return each column's non-null values that occur in at least ``min_share`` of all rows.

    There are no false negatives. Counts are overestimated by less than a third of that threshold.
    """
    per_column = [
        find_frequent_values(df, F.col(name), min_share)
        .filter(F.col("value").isNotNull())
        .select(
            F.lit(name).alias("column_name"),
            F.col("value").cast("string").alias("key_value"),
            F.col("rows").alias("estimated_rows"),
        )
        for name in columns
    ]
    return reduce(DataFrame.unionByName, per_column)


def estimate_amount_percentiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate amount percentiles and the exact record count for each card type."""
    # The sketch stores doubles, which represent integer cents exactly.
    cents = (F.col("amount") * 100).cast("bigint")
    quantiles = [pct / 100 for pct in percentiles]
    per_card_type = (
        records.filter(F.col("amount").isNotNull())
        .groupBy(F.col("cc_t").alias("credit_card_type"))
        .agg(
            F.count("*").alias("record_count"),
            F.percentile_approx(cents, quantiles, RANK_ACCURACY).alias("cents"),
        )
        .withColumn("pct", F.lit(list(percentiles)))
    )
    return per_card_type.select(
        "credit_card_type", "record_count", F.inline(F.arrays_zip("pct", "cents"))
    ).select(
        "credit_card_type",
        "pct",
        "record_count",
        (F.col("cents").cast("decimal(20,0)") / 100)
        .cast("decimal(14,2)")
        .alias("amount"),
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter ids and wallets in the financial data, such as pooled accounts."""
    return find_heavy_hitters(
        read_table(spark, data_dir, "financial_records"), ["id", "btc_a"]
    )


def approx_amount_percentiles(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = CAMPAIGN_COUNTRIES
) -> DataFrame:
    """Estimate the median and upper percentiles of the audience's payments, by card type."""
    clients, financials = read_datasets(spark, data_dir)
    records = financials.select("id", "cc_t", "amount")
    return estimate_amount_percentiles(
        filter_financials_by_country(records, clients, countries)
    )
