"""Build the extract as a single query plan: select, filter, join, rename, drop.

Building the plan is lazy, apart from one scan of a large input's join key to detect hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencemill.operators.columns import (
    column,
    drop_columns,
    select_columns,
    rename_columns,
)
from audiencemill.operators.filters import is_in, preview, filter_in
from audiencemill.operators.joins import join_on
from audiencemill.plans.spec import ExtractSpec

STAGES = ("clients", "financials", "filtered", "joined")


def select_client_columns(clients: DataFrame, spec: ExtractSpec) -> DataFrame:
    return select_columns(clients, spec.clients_columns, "the clients dataset")


def select_financial_columns(financials: DataFrame, spec: ExtractSpec) -> DataFrame:
    return select_columns(financials, spec.financials_columns, "the financials dataset")


def filter_clients(clients: DataFrame, spec: ExtractSpec) -> DataFrame:
    """Select the configured client columns and apply the configured filter."""
    return filter_in(
        select_client_columns(clients, spec), spec.filter_column, spec.filter_values
    )


def apply_output_columns(joined: DataFrame, spec: ExtractSpec) -> DataFrame:
    return drop_columns(
        rename_columns(joined, spec.renamed_columns), spec.dropped_columns
    )


def join_clients_and_financials(
    clients: DataFrame,
    financials: DataFrame,
    spec: ExtractSpec,
    like: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Join the already projected and filtered inputs, then rename and drop output columns."""
    joined = join_on(clients, financials, spec.clients_key, spec.financials_key, like)
    return apply_output_columns(joined, spec)


def build_extract(
    clients: DataFrame, financials: DataFrame, spec: ExtractSpec
) -> DataFrame:
    """Inner join the filtered clients to the financials, returning one row per matching pair.

    Raises if the configuration does not match the input schemas, before anything is written.
    """
    return join_clients_and_financials(
        filter_clients(clients, spec), select_financial_columns(financials, spec), spec
    )


def preview_extract(
    clients: DataFrame, financials: DataFrame, spec: ExtractSpec, n: int
) -> DataFrame:
    """Return the first ``n`` rows of the extract, ordered by join key and then all other columns.

    These rows can only come from the ``n`` smallest keys present on both sides, and from each
    side's first ``n`` rows for those keys. As a result, only distinct keys are shuffled and at
    most ``n`` rows per side are joined.
    """
    sides = [
        (filter_clients(clients, spec), spec.clients_key),
        (select_financial_columns(financials, spec), spec.financials_key),
    ]
    client_keys, financial_keys = (
        side.select(column(key).alias("key")).distinct() for side, key in sides
    )
    smallest_keys = preview(client_keys.join(financial_keys, "key"), n, ["key"])
    key_values = [row.key for row in smallest_keys.collect()]
    limited_sides = [
        preview(filter_in(side, key, key_values), n, [key, *side.columns])
        for side, key in sides
    ]
    joined = join_on(*limited_sides, spec.clients_key, spec.financials_key)
    return apply_output_columns(
        preview(joined, n, [spec.clients_key, *joined.columns]), spec
    )


def validate_spec(clients: DataFrame, financials: DataFrame, spec: ExtractSpec) -> None:
    """Raise if the configuration does not match the input schemas. Reads no rows."""
    build_extract(clients.limit(0), financials.limit(0), spec)


def count_rows_by_stage(
    clients: DataFrame, financials: DataFrame, spec: ExtractSpec
) -> DataFrame:
    """Return ``stage`` and ``row_count`` for each input, the filtered clients and the join.

    Scans each input once and derives the join size from per-key counts without running the join.
    """
    matches_filter = is_in(spec.filter_column, spec.filter_values)
    client_rows = select_client_columns(clients, spec).select(
        F.when(matches_filter, column(spec.clients_key)).alias("key"),
        F.lit(1).alias("clients"),
        F.when(matches_filter, 1).alias("filtered"),
    )
    financial_rows = select_financial_columns(financials, spec).select(
        column(spec.financials_key).alias("key"), F.lit(1).alias("financials")
    )
    counts_per_key = (
        client_rows.unionByName(financial_rows, allowMissingColumns=True)
        .groupBy("key")
        .agg(*[F.count(stage).alias(stage) for stage in STAGES[:3]])
        .withColumn(
            "joined",
            F.when(F.col("key").isNotNull(), F.col("filtered") * F.col("financials")),
        )
    )
    totals = counts_per_key.agg(
        *[F.coalesce(F.sum(stage), F.lit(0)).alias(stage) for stage in STAGES]
    )
    return totals.unpivot([], list(STAGES), "stage", "row_count")
