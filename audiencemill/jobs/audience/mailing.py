"""Mailing list generation, batching and control group assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencemill.functions.text import (
    is_well_formed_email,
    hash_with_secret,
    normalize_email,
)
from audiencemill.operators.ordered import with_row_numbers
from audiencemill.plans.audience import build_audience
from audiencemill.plans.spec import CAMPAIGN_COUNTRIES
from audiencemill.sources.csv_files import publish_csv, write_csv
from audiencemill.sources.tables import read_datasets, read_table
from audiencemill.sources.workspace import resolve_output_folder

BATCH_SIZE = 1000
# Four hex digits give 65,536 buckets per country.
_BUCKET_DIGITS = 4


def get_eligible_mailboxes(audience: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Return each well-formed, non-opted-out mailbox with its lowest client id and client count."""
    per_client = (
        audience.groupBy(normalize_email("email").alias("mailbox"), "id")
        .agg(F.min("country").alias("country"))
        .filter(is_well_formed_email("mailbox"))
    )
    per_mailbox = per_client.groupBy("mailbox").agg(
        F.min("id").alias("client_identifier"),
        F.min_by("country", "id").alias("country"),
        F.count("*").alias("client_count"),
    )
    opted_out = opt_outs.select(normalize_email("email").alias("mailbox")).distinct()
    return per_mailbox.join(opted_out, "mailbox", "anti")


def assign_batches(audience: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Deduplicate mailboxes and assign ``seq_no`` and ``batch_no`` in ascending mailbox order."""
    mailboxes = (
        audience.select(normalize_email("email").alias("mailbox")).dropna().distinct()
    )
    numbered_df = with_row_numbers(mailboxes, ["mailbox"], "seq_no")
    batch_no = F.call_function(
        "div", F.col("seq_no") + (batch_size - 1), F.lit(batch_size)
    )
    return numbered_df.withColumn("batch_no", batch_no)


def write_batches(batches: DataFrame, output: str) -> None:
    """Write each batch as a single CSV file in the partition folder ``batch_no=<n>``."""
    sorted_df = batches.repartition("batch_no").sortWithinPartitions(
        "batch_no", "seq_no"
    )
    write_csv(sorted_df, output, overwrite=True, partition_by=["batch_no"])


def assign_arms(
    audience: DataFrame, holdout_every: int = 10, salt: str = "control"
) -> DataFrame:
    """Assign exactly one in ``holdout_every`` ids per country, rounded up, to ``control``.

    Ids are ranked by a salted hash, so the sample is deterministic across runs. The hash
    prefix splits each country into evenly sized buckets, and cumulative bucket counts give
    each bucket's rank offset. This avoids sorting a whole country in a single partition.
    """
    hashed_ids = (
        audience.groupBy("id")
        .agg(F.min("country").alias("country"))
        .withColumn("draw", hash_with_secret("id", salt))
        .withColumn("bucket", F.left("draw", F.lit(_BUCKET_DIGITS)))
    )
    country_window = Window.partitionBy("country")
    buckets = hashed_ids.groupBy("country", "bucket").count()
    buckets = buckets.select(
        "country",
        "bucket",
        (F.sum("count").over(country_window.orderBy("bucket")) - F.col("count")).alias(
            "ids_before"
        ),
        F.sum("count").over(country_window).alias("size"),
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("country", "bucket").orderBy("draw")
    )
    is_control = (F.col("ids_before") + rank_in_bucket - 1) * holdout_every < F.col(
        "size"
    )
    return hashed_ids.join(buckets, ["country", "bucket"]).select(
        F.col("id").alias("client_identifier"),
        "country",
        F.when(is_control, "control").otherwise("mail").alias("arm"),
    )


def _load_audience(
    spark: SparkSession, data_dir: str, countries: Sequence[str]
) -> DataFrame:
    return build_audience(*read_datasets(spark, data_dir), countries)


def mailing_list(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    countries: Sequence[str] = CAMPAIGN_COUNTRIES,
) -> DataFrame:
    """Write a deduplicated mailing list of well-formed addresses, excluding opt-outs."""
    opt_outs = read_table(spark, data_dir, "opt_outs")
    eligible_mailboxes = get_eligible_mailboxes(
        _load_audience(spark, data_dir, countries), opt_outs
    )
    return publish_csv(
        eligible_mailboxes, resolve_output_folder(spark, "mailing_list", output)
    )


def mail_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    countries: Sequence[str] = CAMPAIGN_COUNTRIES,
) -> DataFrame:
    """Number the audience's mailboxes and write them in batches of 1,000 for the mail sender."""
    batches = assign_batches(_load_audience(spark, data_dir, countries))
    write_batches(batches, resolve_output_folder(spark, "mail_batches", output))
    return batches


def control_group_sample(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = CAMPAIGN_COUNTRIES
) -> DataFrame:
    """Assign a deterministic 10% sample of each country's audience to the control group."""
    return assign_arms(_load_audience(spark, data_dir, countries))
