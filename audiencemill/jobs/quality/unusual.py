"""Outlier detection for payments far above the same client's payment history."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.times import days
from audiencemill.operators.ordered import with_running_aggregates, running_sum
from audiencemill.sources.tables import read_table

HISTORY_DAYS = 90
MIN_HISTORY_COUNT = 5
Z_SCORE_THRESHOLD = 3

_FLOAT_TOLERANCE = 1e-9


def with_rolling_stats(
    financials: DataFrame, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Return each payment in ``cents`` with its history's ``count``, ``total`` and ``squares``.

    A payment is a record with an id, a timestamp and a positive amount. Its history is the id's
    payments from ``history_days`` earlier up to, but excluding, its own timestamp. Each payment is
    added to running sums at its timestamp and subtracted when it expires. Unlike a sliding window,
    running sums take linear time and can be partitioned for a skewed key such as a pooled account.
    """
    payments = (
        financials.select("id", "added_at", "amount")
        .dropna()
        .filter(F.col("amount") > 0)
    )
    paid_at = F.col("added_at")
    event_specs = [(paid_at, 0), (paid_at, 1), (paid_at + days(history_days), -1)]
    event_array = F.array(
        *[
            F.struct(ts.alias("at"), F.lit(sign).alias("sign"))
            for ts, sign in event_specs
        ]
    )
    amount_cents = (F.col("amount") * 100).cast("decimal(15,0)").alias("cents")
    events = payments.select("*", amount_cents, F.inline(event_array))

    sign, cents = F.col("sign"), F.col("cents")
    deltas = {"count": sign, "total": sign * cents, "squares": sign * cents * cents}
    running_sums = {name: running_sum(delta) for name, delta in deltas.items()}
    # On timestamp ties, read the sums (sign 0) before any payment is added or subtracted.
    events_with_sums = with_running_aggregates(
        events, ["id"], ["at", F.abs(sign)], running_sums, like=payments
    )
    return events_with_sums.filter(sign == 0).drop("at", "sign")


def find_outlier_payments(
    financials: DataFrame,
    history_days: int = HISTORY_DAYS,
    min_history_count: int = MIN_HISTORY_COUNT,
    z_threshold: int = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Find payments more than ``z_threshold`` sample standard deviations above their rolling mean.

    A floating-point prefilter keeps the few payments near or above the threshold. To avoid rounding
    errors, those are then checked with Python integers, as the values can overflow Spark decimals.
    """
    if min_history_count < 2:
        raise ValueError(
            "A standard deviation needs a history of at least two payments"
        )

    def compute_margin(
        cents: Column, count: Column, total: Column, sum_squares: Column
    ) -> Column:
        """Return a positive value if the absolute z-score exceeds the threshold. Also takes ints."""
        scaled_deviation = count * cents - total
        scaled_variance = count * sum_squares - total * total
        return (
            scaled_deviation * scaled_deviation * (count - 1)
            - z_threshold**2 * count * scaled_variance
        )

    def compute_outlier_stddevs(*arrays: pa.Array) -> pa.Array:
        def stddev_if_outlier(
            cents: int, count: int, total: int, sum_squares: int
        ) -> float | None:
            variance = (count * sum_squares - total * total) / (count * (count - 1))
            return (
                math.sqrt(variance) / 100
                if compute_margin(cents, count, total, sum_squares) > 0
                else None
            )

        rows = zip(*[map(int, values.to_pylist()) for values in arrays])
        return pa.array([stddev_if_outlier(*row) for row in rows], pa.float64())

    stat_cols = cents, count, total, _ = [
        F.col(n) for n in ("cents", "count", "total", "squares")
    ]
    *double_cols, sum_squares = (stat_col.cast("double") for stat_col in stat_cols)
    is_candidate = (count * cents > total) & (
        compute_margin(*double_cols, sum_squares * (1 - _FLOAT_TOLERANCE)) >= 0
    )
    candidates = with_rolling_stats(financials, history_days).filter(
        (count >= min_history_count) & is_candidate
    )
    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for the filter.
    outlier_stddev_udf = F.arrow_udf(
        compute_outlier_stddevs, "double"
    ).asNondeterministic()
    return candidates.select(
        *["id", "added_at", "amount"],
        count.alias("history_count"),
        (total.cast("double") / (100 * count)).alias("history_mean"),
        outlier_stddev_udf(*stat_cols).alias("history_stddev"),
    ).filter(F.col("history_stddev").isNotNull())


def unusual_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments for review that are far above the same client's 90-day rolling mean."""
    return find_outlier_payments(read_table(spark, data_dir, "financial_records"))
