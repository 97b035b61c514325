"""Difference-in-differences estimate of campaign lift per request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.times import days
from audiencemill.operators.skew import lookup_join
from audiencemill.sources.tables import read_datasets, read_table

PERIOD_DAYS = 60


def compute_request_lift(
    requests: DataFrame,
    clients: DataFrame,
    mails: DataFrame,
    financials: DataFrame,
    period_days: int = PERIOD_DAYS,
) -> DataFrame:
    """Compute each request's lift in conversion rate for emailed clients over the control group.

    A client is eligible if they signed up in one of the request's countries before the request.
    Their delta is a 0/1 payment indicator for the post-request period minus the same for the
    pre-request period. ``lift`` is the mean delta of the treatment (emailed) group minus that
    of the control group (all other eligible clients), and is null if either group is empty.
    ``std_error`` requires at least two clients per group. Duplicate rows have no effect.
    """
    requested_at = F.col("requested_at")
    period = days(period_days)
    request_times = requests.select("request_id", "requested_at")
    request_countries = requests.select(
        *request_times.columns, F.explode("countries").alias("country")
    )
    signups = clients.groupBy("id", "country").agg(
        F.min("signed_up_at").alias("signed_up_at")
    )
    eligible = lookup_join(signups, request_countries, ["country"]).filter(
        F.col("signed_up_at") < requested_at
    )
    request_mails = lookup_join(
        mails.select("id", "request_id", "sent_at"), request_times, ["request_id"]
    )

    # Bin the range join by day, so a payment only matches requests whose periods touch its date.
    period_dates = F.sequence(
        F.to_date(requested_at - period), F.to_date(requested_at + period)
    )
    payments = financials.filter("amount > 0").select("id", "added_at")
    payments = payments.withColumn("day", F.to_date("added_at"))
    payments = lookup_join(
        payments, request_times.withColumn("day", F.explode(period_dates)), ["day"]
    )

    def is_in_period(time_col: str, start: Column) -> Column:
        return (F.col(time_col) >= start) & (F.col(time_col) < start + period)

    # Union the three inputs into one aggregation, so hot ids are partially aggregated map-side.
    facts = [
        eligible.select("id", "request_id", F.lit(True).alias("member")),
        request_mails.select(
            "id", "request_id", is_in_period("sent_at", requested_at).alias("mailed")
        ),
        payments.select(
            "id",
            "request_id",
            is_in_period("added_at", requested_at - period).alias("before"),
            is_in_period("added_at", requested_at).alias("after"),
        ),
    ]
    all_facts = (
        facts[0]
        .unionByName(facts[1], True)
        .unionByName(facts[2], True)
        .dropna(subset="id")
    )
    flags = [
        F.coalesce(F.max(name), F.lit(False)).alias(name)
        for name in all_facts.columns[2:]
    ]
    per_client = all_facts.groupBy("id", "request_id").agg(*flags).filter("member")

    delta = F.col("after").cast("int") - F.col("before").cast("int")
    group_deltas = [F.when(F.col("mailed"), delta), F.when(~F.col("mailed"), delta)]
    squared_std_errors = [
        F.try_divide(F.var_samp(col), F.count(col)) for col in group_deltas
    ]
    lifts = per_client.groupBy("request_id").agg(
        F.count(group_deltas[0]).alias("mailed_count"),
        F.count(group_deltas[1]).alias("other_count"),
        (F.avg(group_deltas[0]) - F.avg(group_deltas[1])).alias("lift"),
        F.sqrt(squared_std_errors[0] + squared_std_errors[1]).alias("std_error"),
    )
    all_requests = requests.select("request_id").join(lifts, "request_id", "left")
    return all_requests.fillna(0, ["mailed_count", "other_count"])


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much each request's emails increased the share of paying clients."""
    clients, financials = read_datasets(spark, data_dir)
    requests = read_table(spark, data_dir, "extract_requests")
    mails = read_table(spark, data_dir, "campaign_mails")
    return compute_request_lift(requests, clients, mails, financials)
