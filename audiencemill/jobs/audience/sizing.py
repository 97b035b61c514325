"""Audience size reports, before and after country selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.text import (
    email_domain,
    is_well_formed_email,
    normalize_email,
)
from audiencemill.operators.ordered import top_n_per_key, with_row_numbers
from audiencemill.operators.skew import lookup_join, skew_join
from audiencemill.plans.audience import filter_funded_clients
from audiencemill.sources.tables import read_datasets, read_table

# Indexed by Spark's grouping id for (country, card type).
GRAINS = ("country_card", "country", "card", "total")


def build_size_cube(clients: DataFrame, financials: DataFrame) -> DataFrame:
    """Count extract rows and clients by country and card type, with subtotals and a grand total.

    Both sides are pre-aggregated per id and their counts multiplied, which avoids the
    row-level many-to-many join.
    """
    client_counts = clients.groupBy("id", "country").agg(
        F.count("*").alias("client_rows")
    )
    card_counts = financials.groupBy("id", F.col("cc_t").alias("credit_card_type")).agg(
        F.count("*").alias("financial_rows")
    )
    cube = (
        skew_join(
            client_counts, card_counts, ["id"], left_like=clients, right_like=financials
        )
        .cube("country", "credit_card_type")
        .agg(
            F.lit(list(GRAINS))[F.grouping_id().cast("int")].alias("grain"),
            F.sum(F.col("client_rows") * F.col("financial_rows")).alias("row_count"),
            F.count_distinct("id").alias("client_count"),
        )
    )
    # A cube over empty input has no grand total row, so union in one with zero counts.
    zero_total = clients.sparkSession.range(1, numPartitions=1).select(
        F.lit("total").alias("grain"),
        F.lit(0).alias("row_count"),
        F.lit(0).alias("client_count"),
    )
    return (
        cube.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("grain", "country", "credit_card_type")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("client_count").alias("client_count"),
        )
    )


def get_top_domains(
    clients: DataFrame, financials: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each country's ``top_n`` email domains by distinct mailboxes of funded clients."""
    client_emails = clients.select("id", "country", "email").dropna()
    mailboxes = (
        filter_funded_clients(client_emails, financials)
        .select("country", normalize_email("email").alias("mailbox"))
        .filter(is_well_formed_email("mailbox"))
        .distinct()
    )
    domain_counts = mailboxes.groupBy(
        "country", email_domain("mailbox").alias("domain")
    ).agg(F.count("*").alias("mailbox_count"))
    totals = domain_counts.groupBy("country").agg(F.sum("mailbox_count").alias("total"))
    top_domains = top_n_per_key(
        domain_counts, ["country"], [F.desc("mailbox_count"), "domain"], top_n, "place"
    )
    share = F.col("mailbox_count") / F.col("total")
    return top_domains.join(totals, "country").select(
        "country", "place", "domain", "mailbox_count", share.alias("share")
    )


def compute_request_overlap(
    clients: DataFrame, financials: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the audience intersection size, union size and Jaccard index of each request pair.

    Clients with the same set of requested countries match the same requests. They are
    pre-aggregated by country set, so request pairs are generated per set instead of per client.
    """
    request_countries = requests.select(
        "request_id", F.explode("countries").alias("country")
    ).distinct()
    client_countries = lookup_join(
        clients.select("id", "country"), request_countries, ["country"], "semi"
    )
    per_id = client_countries.groupBy("id").agg(
        F.sort_array(F.collect_set("country")).alias("countries")
    )
    with_records = per_id.join(financials.select("id").distinct(), "id", "semi")
    country_sets = with_records.groupBy("countries").count()

    requests_per_set = (
        country_sets.withColumn("country", F.explode("countries"))
        .join(request_countries, "country")
        .groupBy("countries", "count")
        .agg(F.collect_set("request_id").alias("requests"))
    )
    # Keep self-pairs: a request's intersection with itself is its reach.
    intersections = (
        requests_per_set.withColumn("request_a", F.explode("requests"))
        .withColumn("request_b", F.explode("requests"))
        .filter(F.col("request_a") <= F.col("request_b"))
        .groupBy("request_a", "request_b")
        .agg(F.sum("count").alias("shared_clients"))
    )
    reach = intersections.filter(F.col("request_a") == F.col("request_b")).drop(
        "request_b"
    )

    union_size = F.col("reach_a") + F.col("reach_b") - F.col("shared_clients")
    return (
        _build_request_pairs(requests)
        .join(intersections, ["request_a", "request_b"], "left")
        .join(reach.toDF("request_a", "reach_a"), "request_a", "left")
        .join(reach.toDF("request_b", "reach_b"), "request_b", "left")
        .fillna(0)
        .select(
            "request_a",
            "request_b",
            "shared_clients",
            union_size.alias("either_clients"),
            F.try_divide("shared_clients", union_size).alias("jaccard"),
        )
    )


def _build_request_pairs(requests: DataFrame) -> DataFrame:
    """Pair each request with every preceding one, joining on row number to distribute the work."""
    numbered = with_row_numbers(requests.select("request_id"), ["request_id"], "place")
    preceding = numbered.filter(F.col("place") > 1).select(
        F.col("request_id").alias("request_b"),
        F.explode(F.sequence(F.lit(1), F.col("place") - 1)).alias("place"),
    )
    return preceding.join(numbered.toDF("request_a", "place"), "place").drop("place")


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the potential audience size by country and card type, with subtotals."""
    return build_size_cube(*read_datasets(spark, data_dir))


def top_email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five email domains in each country's audience, to plan send rates."""
    return get_top_domains(*read_datasets(spark, data_dir))


def request_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the client overlap of each pair of extract requests, to avoid duplicate emails."""
    requests = read_table(spark, data_dir, "extract_requests")
    return compute_request_overlap(*read_datasets(spark, data_dir), requests)
