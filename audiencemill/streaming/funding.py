"""Streaming jobs over financial records: daily totals, new wallets and early funding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.times import days
from audiencemill.operators.combiners import deduplicate_within_batches
from audiencemill.operators.filters import filter_in
from audiencemill.operators.skew import (
    HotKeys,
    detect_hot_keys,
    key_hash,
    lookup_join,
    replicate_hot_rows,
    salt_hot_rows,
    materialize_for_broadcast,
)
from audiencemill.plans.audience import get_client_ids_in_countries
from audiencemill.plans.extract import (
    filter_clients,
    select_financial_columns,
    apply_output_columns,
)
from audiencemill.plans.spec import CAMPAIGN_COUNTRIES, standard_spec
from audiencemill.sources.files import ProgressCheckpoint
from audiencemill.sources.tables import read_datasets, read_table, table_path
from audiencemill.sources.workspace import resolve_output_folder
from audiencemill.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_to_table,
    merge_into_table,
    read_table_stream,
)

EARLY_FUNDING_DAYS = 7
# Any id can become a hot key after the stream starts, so every id is salted across this many tasks.
SALTS_PER_ID = 8


def aggregate_daily_totals(
    records: DataFrame,
    clients: DataFrame,
    countries: Sequence[str],
    backlog: DataFrame,
    min_salts: int = 1,
) -> DataFrame:
    """Return the record count and total amount per day and country.

    Every id is salted across ``min_salts`` tasks; hot ids in ``backlog`` get more salts.
    """
    client_countries = (
        filter_in(clients, "country", countries).select("id", "country").distinct()
    )
    dated_records = records.filter(F.col("added_at").isNotNull()).select(
        "id", F.to_date("added_at").alias("added_on"), "amount"
    )
    return (
        lookup_join(
            dated_records,
            materialize_for_broadcast(client_countries, "homes"),
            ["id"],
            like=backlog,
            least=min_salts,
        )
        .groupBy("added_on", "country")
        .agg(F.count("*").alias("record_count"), F.sum("amount").alias("total_amount"))
    )


def deduplicate_client_wallets(
    records: DataFrame,
    clients: DataFrame,
    countries: Sequence[str],
    backlog: DataFrame,
    min_salts: int = 1,
) -> DataFrame:
    """Return the distinct (client, wallet) pairs for clients in ``countries``.

    Every id is salted across ``min_salts`` tasks; hot ids in ``backlog`` get more salts.
    """
    wallets = records.filter(F.col("btc_a") != "").select("id", "btc_a")
    if min_salts > 1 or detect_hot_keys(backlog, ["id", "btc_a"]):
        # Unlike an aggregation, streaming deduplication has no map-side combine before its shuffle.
        wallets = deduplicate_within_batches(wallets)
    client_ids = materialize_for_broadcast(
        get_client_ids_in_countries(clients, countries), "chosen_ids"
    )
    client_wallets = lookup_join(
        wallets, client_ids, ["id"], like=backlog, least=min_salts
    )
    return client_wallets.dropDuplicates().toDF("client_identifier", "bitcoin_address")


def join_early_funding(
    sign_ups: DataFrame,
    records: DataFrame,
    countries: Sequence[str],
    hot_keys: HotKeys,
    min_salts: int = SALTS_PER_ID,
    first_live_week: int | None = None,
) -> DataFrame:
    """Join each sign-up to the financial records from its first week.

    The join state is keyed by id and week, and a sign-up is stored under both weeks its window
    overlaps. This spreads a hot id's records across many tasks and limits each sign-up to
    scanning two weeks of them. Live records all fall in the same week, so every id also gets
    ``min_salts`` salts, and ids in ``hot_keys`` get more.

    Each salt adds a copy of the sign-up to the state. Before ``first_live_week`` the skew is
    already known, so only ``hot_keys`` are salted. Late rows for those weeks still match.
    """
    spec = standard_spec(countries)
    clients = filter_clients(sign_ups, spec.also_keeping(clients=["signed_up_at"]))
    financials = select_financial_columns(
        records, spec.also_keeping(financials=["added_at"])
    )

    window_end = F.col("signed_up_at") + days(EARLY_FUNDING_DAYS)
    weeks = F.explode(F.sequence(_epoch_week("signed_up_at"), _epoch_week(window_end)))
    keyed_clients = clients.dropna(subset=["id", "signed_up_at"]).withColumn(
        "week", weeks
    )
    keyed_records = financials.dropna(subset=["id", "added_at"]).withColumn(
        "week", _epoch_week("added_at")
    )
    keyed_clients = replicate_hot_rows(
        keyed_clients, ["id"], hot_keys, "salt", min_salts
    )
    keyed_records = salt_hot_rows(keyed_records, ["id"], hot_keys, "salt", min_salts)
    if first_live_week is not None:
        is_salted = (F.col("week") >= first_live_week) | key_hash(["id"]).isin(
            list(hot_keys)
        )
        keyed_clients = keyed_clients.filter(is_salted | (F.col("salt") == 0))
        keyed_records = keyed_records.withColumn(
            "salt", F.when(is_salted, F.col("salt")).otherwise(0)
        )
    joined = keyed_clients.join(keyed_records, ["id", "week", "salt"]).filter(
        F.col("added_at").between(F.col("signed_up_at"), window_end)
    )
    return apply_output_columns(
        joined.select(
            "id", "email", "country", "btc_a", "cc_t", "signed_up_at", "added_at"
        ),
        spec,
    )


def _load_or_init_salt_config(
    backlog: DataFrame, output: str
) -> tuple[HotKeys, int, int | None]:
    """Return the salt config saved on the first run; salts are in the state, so it can't change."""
    checkpoint = ProgressCheckpoint(backlog.sparkSession, output)
    if checkpoint.load() is None:
        checkpoint.save(
            {
                "hot_ids": list(detect_hot_keys(backlog, ["id"]).items()),
                "salts": SALTS_PER_ID,
                "first_live_week": _get_first_live_week(backlog),
            }
        )
    salt_config = checkpoint.load()
    return (
        dict(salt_config["hot_ids"]),
        salt_config.get("salts", 1),
        salt_config.get("first_live_week"),
    )


def _get_first_live_week(backlog: DataFrame) -> int | None:
    """Return the week before the latest record's, which may still get late data, or None if empty.

    Future-dated records are ignored so that upcoming weeks are not treated as historical.
    """
    past_records = backlog.filter(F.col("added_at") <= F.localtimestamp())
    return past_records.agg(_epoch_week(F.max("added_at")) - 1).first()[0]


def _get_default_salt_count(pace: TriggerConfig) -> int:
    """Salt all ids only in long-running streams; catch-up runs detect hot ids from the backlog."""
    return SALTS_PER_ID if pace.interval else 1


def _epoch_week(timestamp: Column | str) -> Column:
    return F.floor(F.unix_date(F.to_date(timestamp)) / 7)


def stream_daily_funding(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    countries: Sequence[str] = CAMPAIGN_COUNTRIES,
) -> DataFrame:
    """Maintain daily counts and sums of financial records for the campaign countries."""
    clients, backlog = read_datasets(spark, data_dir)
    records = read_table_stream(spark, table_path(data_dir, "financial_records"), pace)
    totals = aggregate_daily_totals(
        records, clients, countries, backlog, _get_default_salt_count(pace)
    )
    output = resolve_output_folder(spark, "stream_daily_funding", output)
    return merge_into_table(totals, ["added_on", "country"], output, pace)


def stream_new_wallets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    countries: Sequence[str] = CAMPAIGN_COUNTRIES,
) -> DataFrame:
    """Emit each (client, wallet) pair in the campaign countries once, when it is first seen."""
    clients, backlog = read_datasets(spark, data_dir)
    records = read_table_stream(spark, table_path(data_dir, "financial_records"), pace)
    wallets = deduplicate_client_wallets(
        records, clients, countries, backlog, _get_default_salt_count(pace)
    )
    return append_to_table(
        wallets, resolve_output_folder(spark, "stream_new_wallets", output), pace
    )


def stream_signup_funding(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    countries: Sequence[str] = CAMPAIGN_COUNTRIES,
) -> DataFrame:
    """Join the sign-up and financial record streams to find clients who fund in their first week."""
    output = resolve_output_folder(spark, "stream_signup_funding", output)
    early_funding = join_early_funding(
        read_table_stream(spark, table_path(data_dir, "client_records"), pace),
        read_table_stream(spark, table_path(data_dir, "financial_records"), pace),
        countries,
        *_load_or_init_salt_config(
            read_table(spark, data_dir, "financial_records"), output
        ),
    )
    return append_to_table(early_funding, output, pace)
