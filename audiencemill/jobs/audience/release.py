"""K-anonymous client and payment aggregates for external release."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.sources.csv_files import write_csv
from audiencemill.sources.tables import read_datasets
from audiencemill.sources.workspace import materialize, resolve_output_folder

MIN_GROUP_SIZE = 10

_QUASI_IDENTIFIERS = ("country", "credit_card_type", "signed_up")


def build_quasi_identifiers(clients: DataFrame, financials: DataFrame) -> DataFrame:
    """Return the quasi-identifiers and total amount paid for each id present in both datasets.

    The quasi-identifiers are the minimum country, the most frequent card type (ties go to the
    minimum), and the month of the first sign-up. Each is null if the client has no such value.
    """
    client_attrs = clients.groupBy("id").agg(
        F.min("country").alias("country"),
        F.date_format(F.to_date(F.min("signed_up_at")), "yyyy-MM").alias("signed_up"),
    )
    card_usage = financials.groupBy("id", "cc_t")
    card_usage = card_usage.agg(
        F.count("cc_t").alias("uses"), F.sum("amount").alias("amount")
    )
    payment_attrs = card_usage.groupBy("id").agg(
        F.min(F.struct(-F.col("uses"), "cc_t"))["cc_t"].alias("credit_card_type"),
        F.sum("amount").alias("total_amount"),
    )
    return client_attrs.join(payment_attrs, "id").select(
        "id", *_QUASI_IDENTIFIERS, "total_amount"
    )


def build_k_anonymous_groups(
    client_attrs: DataFrame, k: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return groups of at least ``k`` clients, each at the lowest possible generalization level.

    ``level`` 1 groups by all quasi-identifiers. Undersized groups are regrouped by sign-up year
    (2), then without the sign-up (3), the card type (4) and the country (5). Any remaining
    clients are suppressed. The input is scanned once; later levels only re-aggregate groups.
    """
    null_string = F.lit(None).cast("string")
    generalizations: list[dict[str, Column]] = [
        {"signed_up": F.substring_index("signed_up", "-", 1)},
        *[{name: null_string} for name in reversed(_QUASI_IDENTIFIERS)],
    ]
    meets_min_size = F.col("client_count") >= k
    levels = [
        materialize(
            _merged(client_attrs.withColumn("client_count", F.lit(1))), "finest_groups"
        )
    ]
    for generalization in generalizations:
        levels.append(
            _merged(levels[-1].filter(~meets_min_size).withColumns(generalization))
        )
    numbered = [
        groups.select(F.lit(n).alias("level"), "*")
        for n, groups in enumerate(levels, 1)
    ]
    return reduce(DataFrame.union, numbered).filter(meets_min_size)


def _merged(groups: DataFrame) -> DataFrame:
    return groups.groupBy(*_QUASI_IDENTIFIERS).agg(
        F.sum("client_count").alias("client_count"),
        F.sum("total_amount").cast("decimal(24,2)").alias("total_amount"),
    )


def anonymous_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish client and payment aggregates as CSV, generalized to be k-anonymous (k = 10)."""
    groups = materialize(
        build_k_anonymous_groups(
            build_quasi_identifiers(*read_datasets(spark, data_dir))
        ),
        "groups",
    )
    # Empty strings and nulls are separate groups, so quote empty strings to keep them distinct.
    output = resolve_output_folder(spark, "anonymous_release", output)
    write_csv(groups, output, overwrite=True, emptyValue='""')
    return groups
