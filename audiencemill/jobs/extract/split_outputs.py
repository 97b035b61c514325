"""Write multiple extracts from a single join, partitioned by country or by request."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from audiencemill.functions.text import null_if_empty
from audiencemill.operators.skew import lookup_join
from audiencemill.plans.extract import (
    select_client_columns,
    select_financial_columns,
    join_clients_and_financials,
)
from audiencemill.plans.spec import standard_spec
from audiencemill.sources.csv_files import (
    read_written_csv,
    replace_csv_partitions,
    write_csv,
)
from audiencemill.sources.files import exists, glob_exists, write_text
from audiencemill.sources.outputs import clear_with_spark
from audiencemill.sources.tables import read_datasets, read_table
from audiencemill.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

_EXTRACT_SCHEMA = (
    "client_identifier BIGINT, email STRING, country STRING, "
    "bitcoin_address STRING, credit_card_type STRING"
)
_LEDGER_SCHEMA = "request_id BIGINT, row_count BIGINT, client_count BIGINT"


def country_folder_name(country: Column) -> Column:
    """Return a short ASCII folder name that is unique to each spelling of a country.

    The raw value is unsafe because file systems may ignore case, trim spaces and limit length.
    """
    slug = F.left(F.regexp_replace(country, "[^A-Za-z0-9]+", "_"), F.lit(40))
    name = F.concat(slug, F.lit("-"), F.left(F.sha2(country, 256), F.lit(16)))
    return F.when(country != "", name).otherwise("no_country")


def write_by_country(clients: DataFrame, financials: DataFrame, output: str) -> None:
    """Write the extract partitioned by country, overwriting all existing partitions."""
    spec = standard_spec()
    clients_with_folder = select_client_columns(clients, spec).withColumn(
        "folder", country_folder_name(F.col("country"))
    )
    joined = join_clients_and_financials(
        clients_with_folder, select_financial_columns(financials, spec), spec
    )
    # Rebalancing writes a small partition as one file while still splitting a large one.
    write_csv(
        joined.hint("rebalance", "folder"),
        output,
        overwrite=True,
        partition_by=["folder"],
    )


def overwrite_country(
    clients: DataFrame, financials: DataFrame, country: str | None, output: str
) -> None:
    """Overwrite a single country's partition. None selects null and empty countries."""
    spark = clients.sparkSession
    spec = standard_spec()
    folder = (
        spark.range(1)
        .select(country_folder_name(F.lit(country).cast("string")))
        .first()[0]
    )
    matches_country = (
        F.col("country") == country if country else null_if_empty("country").isNull()
    )
    country_clients = select_client_columns(clients, spec).filter(matches_country)
    joined = join_clients_and_financials(
        country_clients, select_financial_columns(financials, spec), spec
    )
    write_csv(joined, f"{output}/folder={folder}", overwrite=True)


def build_country_manifest(spark: SparkSession, output: str) -> DataFrame:
    """Count rows and distinct clients per country in the files under ``output``."""
    output_df = read_written_csv(
        spark, output, _EXTRACT_SCHEMA, recursiveFileLookup=True
    )
    return output_df.groupBy("country").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("client_identifier").alias("client_count"),
    )


def process_pending_requests(
    clients: DataFrame,
    financials: DataFrame,
    requests: DataFrame,
    output: str,
    requests_per_pass: int = 200,
) -> DataFrame:
    """Write an extract for each pending request and return the ledger of completed requests.

    Each pass over the inputs handles up to ``requests_per_pass`` requests. They are added to the
    ledger only after their partitions are complete, and a pending request's partition is fully
    overwritten, so a restart does not duplicate rows.
    """
    spark = requests.sparkSession
    ledger_path = f"{output}/completed"
    while True:
        pending = requests.select("request_id", "countries")
        if exists(spark, ledger_path):
            pending = pending.join(
                _read_ledger(spark, ledger_path), "request_id", "anti"
            )
        batch_ids = (
            pending.select("request_id").orderBy("request_id").limit(requests_per_pass)
        )
        request_ids = [row.request_id for row in batch_ids.collect()]
        if request_ids:
            batch_requests = requests.filter(F.col("request_id").isin(request_ids))
            counts = _write_requests(
                clients, financials, batch_requests, request_ids, f"{output}/extracts"
            )
            counts.write.mode("append").parquet(ledger_path)
            log.info("Completed %d requests", len(request_ids))
        if len(request_ids) < requests_per_pass:
            return _read_ledger(spark, ledger_path)


def _write_requests(
    clients: DataFrame,
    financials: DataFrame,
    requests: DataFrame,
    request_ids: Sequence[int],
    folder: str,
) -> DataFrame:
    spark = requests.sparkSession
    spec = standard_spec()
    request_countries = requests.select(
        F.explode("countries").alias("country"), "request_id"
    )
    requests_by_country = request_countries.groupBy("country").agg(
        F.collect_set("request_id").alias("request_ids")
    )
    # Each client row is joined only once, no matter how many requests include its country.
    requested_clients = lookup_join(
        select_client_columns(clients, spec), requests_by_country, ["country"]
    )
    joined = join_clients_and_financials(
        requested_clients.select(*spec.clients_columns, "request_ids"),
        select_financial_columns(financials, spec),
        spec,
    )
    output_df = joined.withColumn("request_id", F.explode("request_ids")).drop(
        "request_ids"
    )
    replace_csv_partitions(output_df, folder, "request_id")

    counts = _count_pairs(requested_clients, select_financial_columns(financials, spec))
    header = ",".join(output_df.drop("request_id").columns) + "\n"
    for request_id in set(request_ids) - counts.keys():
        # Spark creates no partition for a request without rows, so write a header-only file.
        path = f"{folder}/request_id={request_id}"
        if glob_exists(spark, f"{path}/part-[0-9]*"):
            clear_with_spark(spark, path)
        write_text(spark, f"{path}/part-header.csv", header)
    ledger_rows = [
        (request_id, *counts.get(request_id, (0, 0))) for request_id in request_ids
    ]
    column_names = StructType.fromDDL(_LEDGER_SCHEMA).names
    return spark.createDataFrame(
        pa.table(list(zip(*ledger_rows)), column_names)
    ).coalesce(1)


def _count_pairs(
    requested_clients: DataFrame, financials: DataFrame
) -> dict[int, tuple[int, int]]:
    """Compute row and client counts per request from per-id counts, avoiding a row-level join."""
    client_counts = requested_clients.select(
        "id", F.explode("request_ids").alias("request_id")
    )
    client_counts = client_counts.groupBy("id", "request_id").agg(
        F.count("*").alias("client_rows")
    )
    financial_counts = financials.groupBy("id").agg(F.count("*").alias("records"))
    totals = client_counts.join(financial_counts, "id").groupBy("request_id")
    totals = totals.agg(F.sum(F.col("client_rows") * F.col("records")), F.count("*"))
    return {request_id: tuple(counts) for request_id, *counts in totals.collect()}


def _read_ledger(spark: SparkSession, path: str) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], _LEDGER_SCHEMA)
    # An append also commits files left by an interrupted append, so deduplicate the requests.
    return (
        spark.read.schema(_LEDGER_SCHEMA).parquet(path).dropDuplicates(["request_id"])
    )


def client_extract_by_country(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    countries: Sequence[str | None] | None = None,
) -> DataFrame:
    """Write one CSV folder per country and return the row and client counts for each.

    If ``countries`` is given, only those countries' folders are overwritten.
    """
    output = resolve_output_folder(spark, "client_extract_by_country", output)
    clients, financials = read_datasets(spark, data_dir)
    if countries is None:
        write_by_country(clients, financials, output)
    for country in countries or ():
        overwrite_country(clients, financials, country, output)
    return build_country_manifest(spark, output)


def client_extract_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all pending extract requests in one run, writing each to its own CSV folder."""
    return process_pending_requests(
        *read_datasets(spark, data_dir),
        read_table(spark, data_dir, "extract_requests"),
        resolve_output_folder(spark, "client_extract_requests", output),
    )
