"""Client payment retention by monthly sign-up cohort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.operators.filters import filter_in
from audiencemill.plans.spec import CAMPAIGN_COUNTRIES
from audiencemill.sources.tables import read_datasets
from audiencemill.sources.workspace import materialize


def compute_cohort_activity(
    clients: DataFrame, financials: DataFrame, countries: Sequence[str]
) -> DataFrame:
    """Aggregate active clients and total amount by ``cohort`` and month offset (``month_no``).

    A client's cohort is the month of their first sign-up in one of ``countries``. Every cohort
    has a row for each month up to the latest sign-up or payment across all cohorts, including
    months with no payments. Payments before the cohort month have a negative ``month_no``.
    Rows with a null timestamp are dropped.
    """
    client_cohorts = (
        filter_in(clients, "country", countries)
        .dropna(subset=["id", "signed_up_at"])
        .groupBy("id")
        .agg(_truncate_to_month(F.min("signed_up_at")).alias("cohort"))
    )
    monthly_totals = (
        financials.dropna(subset=["id", "added_at"])
        .groupBy("id", _truncate_to_month(F.col("added_at")).alias("month"))
        .agg(F.sum("amount").alias("amount"))
    )
    activity = (
        monthly_totals.join(client_cohorts, "id")
        .groupBy(
            "cohort", F.months_between("month", "cohort").cast("int").alias("month_no")
        )
        .agg(
            F.count("*").alias("active_clients"), F.sum("amount").alias("total_amount")
        )
    )
    cohort_sizes = client_cohorts.groupBy("cohort").agg(
        F.count("*").alias("cohort_size")
    )
    # These aggregates stay small: at most one row per cohort and month, for any client count.
    cohort_stats = materialize(cohort_sizes.join(activity, "cohort", "left"), "cohorts")
    last_month = cohort_stats.select(
        F.max(F.add_months("cohort", F.greatest("month_no", F.lit(0))))
    )
    month_offsets = F.sequence(
        F.lit(0), F.months_between(last_month.scalar(), "cohort").cast("int")
    )
    calendar = (
        cohort_stats.select("cohort", "cohort_size")
        .distinct()
        .withColumn("months", month_offsets)
    )
    calendar = calendar.withColumn("month_no", F.explode("months")).drop("months")
    active_clients = F.coalesce("active_clients", F.lit(0))
    return calendar.join(
        cohort_stats.dropna(subset="month_no"), calendar.columns, "full"
    ).select(
        "cohort",
        "month_no",
        "cohort_size",
        active_clients.alias("active_clients"),
        (active_clients / F.col("cohort_size")).alias("active_share"),
        F.col("total_amount").cast("decimal(24,2)"),
    )


def _truncate_to_month(timestamp: Column) -> Column:
    return F.trunc(F.to_date(timestamp), "month")


def signup_cohorts(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = CAMPAIGN_COUNTRIES
) -> DataFrame:
    """Compute monthly payment retention for each sign-up cohort."""
    return compute_cohort_activity(*read_datasets(spark, data_dir), countries)
