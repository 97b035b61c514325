"""Forecast each client's payments from the behaviour of similar clients six months earlier.

A single Poisson regression predicts six-month payment totals from prior history for all clients.
Features are binned on a grid, so Spark aggregates any number of clients to a bounded training set.
"""

from __future__ import annotations

import logging
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.times import days, timestamp_literal
from audiencemill.operators.ordered import with_row_numbers
from audiencemill.sources.tables import read_datasets
from audiencemill.sources.workspace import materialize

log = logging.getLogger(__name__)

# Train on features as of LEARN_AT and payments up to CUT_OFF, then forecast from CUT_OFF to HORIZON.
LEARN_AT = datetime(2024, 1, 1)
CUT_OFF = datetime(2024, 7, 1)
HORIZON = datetime(2025, 1, 1)

_FEATURE_COLUMNS = ("tenure", "records", "recency", "typical_amount", "last_period")
_GRID_STEP = 0.5
_MAX_NEWTON_STEPS = 50


def build_client_histories(
    clients: DataFrame, financials: DataFrame, cutoffs: tuple[datetime, ...]
) -> DataFrame:
    """Build per-``id`` features as of the first two cutoffs, each with its next period's total."""
    paid_at = F.col("added_at")
    amount = F.col("amount")
    boundaries = [timestamp_literal(cutoff) for cutoff in cutoffs]
    period = days((cutoffs[1] - cutoffs[0]).days)
    signups = clients.dropna(subset="id").groupBy("id")
    signups = signups.agg(F.min("signed_up_at").alias("signed_up_at"))

    def aggregate_payments(as_of: Column, until: Column) -> Column:
        return F.struct(
            F.count_if(paid_at < as_of).alias("records"),
            F.max(F.when(paid_at < as_of, paid_at)).alias("last_paid_at"),
            F.avg(F.when(paid_at < as_of, amount)).alias("typical_amount"),
            F.sum(
                F.when((paid_at >= as_of - period) & (paid_at < as_of), amount)
            ).alias("last_period"),
            F.sum(F.when((paid_at >= as_of) & (paid_at < until), amount)).alias(
                "outcome"
            ),
        )

    payments = financials.filter(amount > 0).groupBy("id")
    payments = payments.agg(
        aggregate_payments(*boundaries[:2]).alias("earlier"),
        aggregate_payments(*boundaries[1:]).alias("now"),
    )

    def build_snapshot(name: str, as_of: Column) -> Column:
        stats = F.col(name)
        last_active_at = F.coalesce(F.col(name)["last_paid_at"], "signed_up_at")
        return F.when(
            F.col("signed_up_at") < as_of,
            F.struct(
                _log1p_or_zero(F.datediff(as_of, "signed_up_at") + 7).alias("tenure"),
                _log1p_or_zero(F.datediff(as_of, last_active_at) + 7).alias("recency"),
                *[
                    _log1p_or_zero(stats[field]).alias(field)
                    for field in ("records", "typical_amount", "last_period")
                ],
                F.coalesce(stats["outcome"], F.lit(0))
                .cast("decimal(24,2)")
                .alias("outcome"),
            ),
        ).alias(name)

    joined = signups.filter(F.col("signed_up_at") < boundaries[1]).join(
        payments, "id", "left"
    )
    return joined.select(
        "id",
        build_snapshot("earlier", boundaries[0]),
        build_snapshot("now", boundaries[1]),
    )


def forecast_values(histories: DataFrame) -> DataFrame:
    """Return ``id``, ``forecast`` and ``actual`` for every row from ``build_client_histories``."""
    bin_keys = [
        F.round(F.col(name) / _GRID_STEP).alias(f"{name}_step")
        for name in _FEATURE_COLUMNS
    ]
    # Decimal sums are order-independent, which keeps training deterministic.
    term_means = [
        F.avg(term.cast("decimal(12,8)")).cast("double")
        for term in _build_regression_terms()
    ]
    training_df = histories.select("earlier.*").dropna(subset="outcome")
    bins = training_df.groupBy(*bin_keys).agg(
        F.array(*term_means), F.count("*"), F.sum("outcome")
    )
    bins = sorted(row[len(bin_keys) :] for row in bins.collect())
    weights = (
        _fit_poisson(*[np.array(column, float) for column in zip(*bins)])
        if bins
        else None
    )

    # Without usable training data, fall back to a naive forecast that repeats the last period.
    forecast = F.expm1("last_period")
    if weights is not None:
        forecast = F.exp(
            sum(
                term * weight
                for term, weight in zip(_build_regression_terms(), weights.tolist())
            )
        )
    scoring_df = histories.select("id", "now.*")
    return scoring_df.select(
        "id", forecast.alias("forecast"), F.col("outcome").alias("actual")
    )


def evaluate_forecasts(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the top forecast quintile's share of payments and the relative error of the total.

    The largest account is excluded.
    """
    largest_account = forecasts.orderBy(F.desc("actual"), "id").select("id").take(1)
    evaluation_df = forecasts.filter(
        ~F.col("id").isin([row.id for row in largest_account])
    )
    in_top_quintile = (F.col("place") - 1) * 5 < evaluation_df.count()
    actual = F.col("actual").cast("double")
    metrics = with_row_numbers(evaluation_df, [-F.col("forecast"), "id"], "place").agg(
        F.count("*").alias("ids"),
        F.try_divide(F.sum(F.when(in_top_quintile, actual)), F.sum(actual)).alias(
            "top_fifth_share"
        ),
        (F.try_divide(F.sum("forecast"), F.sum(actual)) - 1).alias("total_error"),
    )
    return metrics.first().asDict()


def _log1p_or_zero(value: Column) -> Column:
    """Return ``log(1 + value)``, or 0 for null."""
    return F.log1p(F.coalesce(value.cast("double"), F.lit(0.0)))


def _build_regression_terms() -> list[Column]:
    tenure, records, recency, amount, last_period = map(F.col, _FEATURE_COLUMNS)
    has_paid = [(feature > 0).cast("double") for feature in (amount, last_period)]
    # The average amount is more reliable when it is based on more records.
    reliability = 1 - F.exp(-records)
    base_features = [tenure, records, recency, amount, last_period]
    return [F.lit(1.0), *base_features, *has_paid, reliability, amount * reliability]


def _fit_poisson(
    design: np.ndarray, clients: np.ndarray, totals: np.ndarray
) -> np.ndarray | None:
    """Fit log-linear Poisson weights, with light L2 regularisation to keep them finite."""
    if not totals.sum():
        return None
    scale = totals.sum() / clients.sum()
    weights = np.zeros(design.shape[1])
    l2_penalty = np.eye(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        expected = clients * np.exp(design @ weights)
        gradient = design.T @ (totals / scale - expected) - weights
        step = np.linalg.solve(design.T * expected @ design + l2_penalty, gradient)
        weights += step / max(1, np.abs(design @ step).max())
    weights[0] += np.log(scale)
    return weights


def client_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each client's payments over the next six months, and log the forecast error."""
    histories = build_client_histories(
        *read_datasets(spark, data_dir), (LEARN_AT, CUT_OFF, HORIZON)
    )
    forecasts = forecast_values(materialize(histories, "histories"))
    log.info("Value forecast: %s", evaluate_forecasts(forecasts))
    return forecasts
