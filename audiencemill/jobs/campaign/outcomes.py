"""Campaign outcomes: response rates, revenue attribution and opt-out violations.

The mail log contains duplicates. Rows with the same ``mail_id`` are identical, so ``distinct``
is enough to deduplicate them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.text import normalize_email
from audiencemill.functions.times import days
from audiencemill.operators.asof import asof_join
from audiencemill.operators.skew import lookup_join
from audiencemill.plans.audience import get_country_per_id
from audiencemill.sources.tables import read_table

ATTRIBUTION_DAYS = 7


def compute_response_rates(mails: DataFrame, clients: DataFrame) -> DataFrame:
    """Return email, known-outcome and response counts and response rate by request and country."""
    unique_mails = mails.select("mail_id", "request_id", "id", "responded").distinct()
    with_country = lookup_join(
        unique_mails, get_country_per_id(clients), ["id"], "left", like=mails
    )
    counts = with_country.groupBy("request_id", "country").agg(
        F.count("*").alias("mail_count"),
        F.count("responded").alias("known_count"),
        F.count_if("responded").alias("response_count"),
    )
    return counts.withColumn(
        "response_rate", F.try_divide("response_count", "known_count")
    )


def attribute_revenue(
    mails: DataFrame, financials: DataFrame, window_days: int = ATTRIBUTION_DAYS
) -> DataFrame:
    """Aggregate financial records per request, by last-touch attribution within the window."""
    records = financials.select("id", "added_at", "amount").dropna(
        subset=["id", "added_at"]
    )
    attributed = asof_join(
        records,
        mails.select("id", "sent_at", "mail_id", "request_id"),
        key="id",
        row_time="added_at",
        event_time="sent_at",
        tie_break="mail_id",
        name="mail",
    ).filter(F.col("mail.sent_at") >= F.col("added_at") - days(window_days))
    return attributed.groupBy("mail.request_id").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("id").alias("client_count"),
        F.sum("amount").alias("total_amount"),
    )


def get_first_opt_outs(opt_outs: DataFrame) -> DataFrame:
    """Return the earliest opt-out timestamp for each ``mailbox``."""
    normalized = opt_outs.select(
        normalize_email("email").alias("mailbox"), "opted_out_at"
    ).dropna()
    return normalized.groupBy("mailbox").agg(
        F.min("opted_out_at").alias("opted_out_at")
    )


def find_mails_after_opt_out(mails: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Return the emails sent after their mailbox's first opt-out."""
    sent_mails = mails.select(
        "mail_id", normalize_email("email").alias("mailbox"), "sent_at"
    )
    return (
        lookup_join(sent_mails, get_first_opt_outs(opt_outs), ["mailbox"])
        .filter(F.col("sent_at") > F.col("opted_out_at"))
        .select("mail_id", "mailbox", "sent_at", "opted_out_at")
        .distinct()
    )


def campaign_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each extract request's email count and response rate by client country."""
    mails = read_table(spark, data_dir, "campaign_mails")
    return compute_response_rates(mails, read_table(spark, data_dir, "client_records"))


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each payment to the last email in the preceding week, and total per request."""
    mails = read_table(spark, data_dir, "campaign_mails")
    return attribute_revenue(mails, read_table(spark, data_dir, "financial_records"))


def mails_after_opt_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the campaign for emails sent after the recipient opted out."""
    mails = read_table(spark, data_dir, "campaign_mails")
    return find_mails_after_opt_out(mails, read_table(spark, data_dir, "opt_outs"))
