"""Join cardinality estimates for the extract, per country, without running the join."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.operators.sketches import find_frequent_values
from audiencemill.sources.tables import read_datasets
from audiencemill.sources.workspace import materialize_measured

log = logging.getLogger(__name__)

SKETCH_BUCKETS = 2**18
# Error tolerances, relative to the country's own estimate and to the total over all countries.
# An estimate only has to satisfy one of them.
COUNTRY_TOLERANCE = 0.10
TOTAL_TOLERANCE = 0.005
_STANDARD_ERRORS = 4
_HEAVY_HITTER_SHARE = 0.001


def estimate_row_counts(
    clients: DataFrame, financials: DataFrame, buckets: int = SKETCH_BUCKETS
) -> DataFrame:
    """Return each country's exact ``client_rows`` and the ``estimated_rows`` of its extract.

    Each side is summarized as a count sketch (Alon, Gibbons, Matias and Szegedy, 1999): ids
    are hashed to buckets and summed with a hashed sign, so collisions cancel out on average in
    the inner product. Heavy hitters get dedicated buckets and are counted exactly. The sketches
    also give the standard error; if it is too large, this falls back to exact per-id counts.
    """
    client_countries = clients.select("id", "country").dropna(subset="country")
    records = financials.select("id").dropna()
    heavy_hitter_ids = _find_heavy_hitter_ids(client_countries, records)

    second_moment = F.sum(F.when(~F.col("is_heavy"), F.pow("weight", 2)).otherwise(0))
    financial_sketch, sketch_metrics = materialize_measured(
        _build_count_sketch(records, heavy_hitter_ids, buckets).drop("rows"),
        "sketch",
        energy=second_moment,
    )
    joined_sketches = _build_count_sketch(
        client_countries, heavy_hitter_ids, buckets
    ).join(
        financial_sketch.withColumnRenamed("weight", "records"),
        ["is_heavy", "bucket"],
        "left",
    )
    estimate = F.greatest(F.sum(F.col("weight") * F.col("records")), F.lit(0))
    error_bound = _STANDARD_ERRORS * F.sqrt(
        second_moment * (sketch_metrics["energy"] or 0) / buckets
    )
    exceeds_country_tolerance = F.col("error") > COUNTRY_TOLERANCE * F.col(
        "estimated_rows"
    )
    estimates, metrics = materialize_measured(
        joined_sketches.groupBy("country").agg(
            F.sum("rows").alias("client_rows"),
            estimate.alias("estimated_rows"),
            error_bound.alias("error"),
        ),
        "estimates",
        rows=F.sum("estimated_rows"),
        worst=F.max(F.when(exceeds_country_tolerance, F.col("error"))),
    )
    if metrics["worst"] and metrics["worst"] > TOTAL_TOLERANCE * metrics["rows"]:
        log.warning(
            "The sketches are too coarse for this data; counting rows per id instead"
        )
        return compute_exact_row_counts(client_countries, records)
    return estimates.drop("error")


def compute_exact_row_counts(clients: DataFrame, financials: DataFrame) -> DataFrame:
    """Compute exact row counts by multiplying per-id counts, avoiding the row-level join."""
    client_counts = clients.groupBy("id", "country").agg(F.count("*").alias("rows"))
    record_counts = financials.groupBy("id").agg(F.count("*").alias("records"))
    join_size = F.coalesce(F.sum(F.col("rows") * F.col("records")), F.lit(0))
    return (
        client_counts.join(record_counts, "id", "left")
        .groupBy("country")
        .agg(F.sum("rows").alias("client_rows"), join_size.alias("estimated_rows"))
    )


def _find_heavy_hitter_ids(*dfs: DataFrame) -> list[int]:
    """Collect the heavy-hitter ids of both join sides, at most 2,000 from each."""
    left, right = (
        find_frequent_values(df, F.col("id"), _HEAVY_HITTER_SHARE) for df in dfs
    )
    return [row.value for row in left.union(right).collect() if row.value is not None]


def _build_count_sketch(
    df: DataFrame, heavy_hitter_ids: Sequence[int], buckets: int
) -> DataFrame:
    """Return the signed count (``weight``) and ``rows``, grouped by bucket and non-id columns."""
    # Use a SQL string, because passing thousands of literals to the JVM one by one is slow.
    is_heavy = (
        F.expr(f"id IN ({', '.join(map(str, heavy_hitter_ids))})")
        if heavy_hitter_ids
        else F.lit(False)
    )
    id_hash = F.when(F.col("id").isNotNull(), F.xxhash64("id"))
    bucketed = df.withColumn("is_heavy", is_heavy).withColumns(
        {
            "bucket": F.when(F.col("is_heavy"), F.col("id")).otherwise(
                F.pmod(id_hash, buckets)
            ),
            "sign": F.when(id_hash < 0, -1).when(id_hash >= 0, 1),
        }
    )
    return bucketed.groupBy(*bucketed.drop("id", "sign").columns).agg(
        F.sum("sign").alias("weight"), F.count("*").alias("rows")
    )


def approx_extract_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many rows each country would add to the extract, without running the join."""
    return estimate_row_counts(*read_datasets(spark, data_dir))
