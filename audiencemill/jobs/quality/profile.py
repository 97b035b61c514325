"""Column profiling, used to decide which columns to keep and to assess key quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.operators.columns import column
from audiencemill.sources.tables import read_table

DATASETS = ("client_records", "financial_records")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact statistics per column, computed in a single scan.

    ``empty_count``, ``padded_count`` and ``max_length`` are null for non-string columns.
    """

    def build_column_stats(name: str, is_string: bool) -> Column:
        value = column(name)
        null_bigint = F.lit(None).cast("bigint")
        null_int = F.lit(None).cast("int")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(value)).alias("null_count"),
            F.count_distinct(value).alias("distinct_count"),
            (F.count_if(value == "") if is_string else null_bigint).alias(
                "empty_count"
            ),
            (
                F.count_if(value.startswith(" ") | value.endswith(" "))
                if is_string
                else null_bigint
            ).alias("padded_count"),
            (F.max(F.length(value)) if is_string else null_int).alias("max_length"),
        )

    column_stats = F.array(
        *[build_column_stats(name, dtype == "string") for name, dtype in df.dtypes]
    )
    return df.agg(column_stats.alias("columns")).select(F.inline("columns"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, distinct, empty and padded values in every column of both datasets."""
    client_profile, financial_profile = (
        profile_columns(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("dataset"), "*"
        )
        for name in DATASETS
    )
    return client_profile.unionByName(financial_profile)
