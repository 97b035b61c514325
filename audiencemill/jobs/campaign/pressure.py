"""Email frequency per mailbox, across all requests and all of the mailbox's client ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.text import normalize_email
from audiencemill.functions.times import days
from audiencemill.operators.ordered import with_running_aggregates, running_sum
from audiencemill.sources.tables import read_table

WINDOW_DAYS = 7
MAX_MAILS_PER_WINDOW = 1


def compute_peak_mail_frequency(
    mails: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return each mailbox's email count, peak sliding-window count and earliest peak time.

    Uses a sweep line: each email adds 1 to a running sum when sent and subtracts 1 one window
    later. This avoids a self-join, which would explode on hot keys like placeholder addresses.
    """
    sent_mails = mails.select(
        "mail_id", normalize_email("email").alias("mailbox"), "sent_at"
    ).dropna()
    step = F.col("step")
    event_time = F.when(step > 0, F.col("sent_at")).otherwise(
        F.col("sent_at") + days(window_days)
    )
    events = (
        sent_mails.distinct()
        .withColumn("step", F.explode(F.lit([1, -1])))
        .select("mailbox", event_time.alias("at"), "step")
    )
    running_counts = with_running_aggregates(
        events,
        ["mailbox"],
        ["at", "step"],
        {"earlier": running_sum(step)},
        like=sent_mails,
    )
    window_count = F.coalesce("earlier", F.lit(0)) + step
    return (
        running_counts.filter(step > 0)
        .groupBy("mailbox")
        .agg(
            F.count("*").alias("mail_count"),
            F.max(window_count).alias("peak_mails"),
            F.min_by("at", F.struct(-window_count, "at")).alias("peak_at"),
        )
    )


def mail_pressure(
    spark: SparkSession, data_dir: str, allowed: int = MAX_MAILS_PER_WINDOW
) -> DataFrame:
    """Find mailboxes that exceeded the campaign's frequency cap in any seven-day window."""
    peaks = compute_peak_mail_frequency(read_table(spark, data_dir, "campaign_mails"))
    return peaks.filter(F.col("peak_mails") > allowed)
