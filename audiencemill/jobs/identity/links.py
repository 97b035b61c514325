"""Identity resolution for ids linked by account merges, shared wallets, emails or email typos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.text import (
    PLACEHOLDER_MAILBOX,
    PLACEHOLDER_WALLET,
    email_domain,
    email_local_part,
    fully_matches,
    normalize_email,
)
from audiencemill.operators.graphs import (
    EDGES_PER_TASK,
    resolve_chains,
    assign_groups,
    find_shared_tokens,
    build_star_edges,
)
from audiencemill.operators.similarity import find_one_edit_pairs
from audiencemill.operators.skew import (
    lookup_join,
    skew_join,
    materialize_for_broadcast,
)
from audiencemill.plans.changes import is_delete, get_latest_changes
from audiencemill.sources.tables import read_datasets, read_table


def resolve_survivor_ids(updates: DataFrame) -> DataFrame:
    """Resolve each merged ``id`` to its final ``survivor_id`` and count the ``hops`` to it.

    Both are null if the merge chain contains a cycle.
    """
    latest_changes = get_latest_changes(updates)
    merges = latest_changes.filter(is_delete() & F.col("merged_into").isNotNull())
    resolved = resolve_chains(merges.select("id", F.col("merged_into").alias("target")))
    return resolved.select(
        "id", F.col("target").alias("survivor_id"), F.col("hops").cast("int")
    )


def find_shared_wallets(clients: DataFrame, financials: DataFrame) -> DataFrame:
    """Return the bitcoin addresses used by multiple ids, with client, record and country counts."""
    records = financials.select("id", "btc_a").dropna().filter(F.col("btc_a") != "")
    holders = (
        lookup_join(records, find_shared_tokens(records, "btc_a"), ["btc_a"], "semi")
        .groupBy("btc_a", "id")
        .count()
    )
    holders = materialize_for_broadcast(holders, "holders")
    wallet_stats = holders.groupBy("btc_a").agg(
        F.count("*").alias("client_count"),
        F.min("id").alias("first_id"),
        F.sum("count").alias("record_count"),
    )
    client_countries = clients.select("id", "country").dropna().distinct()
    country_counts = (
        skew_join(holders, client_countries, ["id"], right_like=clients)
        .groupBy("btc_a")
        .agg(F.count_distinct("country").alias("country_count"))
    )
    return (
        wallet_stats.join(country_counts, "btc_a", "left")
        .fillna({"country_count": 0})
        .withColumnRenamed("btc_a", "bitcoin_address")
    )


def find_similar_mailboxes(mailboxes: DataFrame) -> DataFrame:
    """Return ``mailbox_a``/``mailbox_b`` pairs with equal domains and local parts one edit apart."""
    email_parts = mailboxes.filter(fully_matches("mailbox", "[^@]++@[^@]++")).select(
        email_local_part("mailbox").alias("name"),
        email_domain("mailbox").alias("domain"),
    )
    email_a, email_b = (
        F.concat(name, F.lit("@"), "domain") for name in ("text_a", "text_b")
    )
    return find_one_edit_pairs(email_parts, "name", within="domain").select(
        F.least(email_a, email_b).alias("mailbox_a"),
        F.greatest(email_a, email_b).alias("mailbox_b"),
    )


def find_linked_components(
    clients: DataFrame, financials: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign every id to its connected component in the graph of shared emails and wallets."""
    mailboxes = clients.select("id", normalize_email("email").alias("token")).filter(
        F.col("token") != PLACEHOLDER_MAILBOX
    )
    wallets = financials.select("id", F.col("btc_a").alias("token")).filter(
        ~F.col("token").isin("", PLACEHOLDER_WALLET)
    )
    edges = build_star_edges(mailboxes.dropna(), "token").union(
        build_star_edges(wallets.dropna(), "token")
    )
    ids = clients.select("id").union(financials.select("id")).dropna().distinct()
    return assign_groups(ids, edges, edges_per_task)


def surviving_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve account merge chains, so records of closed ids map to the surviving client."""
    return resolve_survivor_ids(read_table(spark, data_dir, "client_updates"))


def shared_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bitcoin addresses shared by multiple clients and count the countries they span."""
    return find_shared_wallets(*read_datasets(spark, data_dir))


def near_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client emails that differ by one typo, which suggests a duplicate registration."""
    clients = read_table(spark, data_dir, "client_records")
    return find_similar_mailboxes(
        clients.select(normalize_email("email").alias("mailbox"))
    )


def linked_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids connected by shared emails or wallets, so each household is contacted once."""
    return find_linked_components(*read_datasets(spark, data_dir))
