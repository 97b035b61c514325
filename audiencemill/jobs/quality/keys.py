"""Join key checks: unmatched ids that are silently dropped, and duplicates that cause fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.sources.tables import read_datasets


def find_unmatched_ids(clients: DataFrame, financials: DataFrame) -> DataFrame:
    """Return ``side``, ``id`` and ``row_count`` for ids on one side only. Null ids never match."""
    tagged_ids = clients.select("id", F.lit(True).alias("is_client")).union(
        financials.select("id", F.lit(False))
    )
    counts_per_id = tagged_ids.groupBy("id").agg(
        F.count_if("is_client").alias("clients"),
        F.count_if(~F.col("is_client")).alias("financials"),
    )
    unmatched = counts_per_id.filter(
        F.col("id").isNull() | (F.least("clients", "financials") == 0)
    )
    return (
        unmatched.unpivot("id", ["clients", "financials"], "side", "row_count")
        .filter(F.col("row_count") > 0)
        .select("side", "id", "row_count")
    )


def find_duplicate_client_ids(clients: DataFrame, financials: DataFrame) -> DataFrame:
    """For each duplicate client id, count its distinct variants and the extra joined rows."""
    duplicates = (
        clients.filter(F.col("id").isNotNull())
        .groupBy("id", "email", "country")
        .count()
        .groupBy("id")
        .agg(F.sum("count").alias("client_rows"), F.count("*").alias("variants"))
        .filter(F.col("client_rows") > 1)
    )
    record_counts = financials.groupBy("id").agg(F.count("*").alias("financial_rows"))
    return (
        duplicates.join(record_counts, "id", "left")
        .fillna({"financial_rows": 0})
        .withColumn(
            "surplus_rows", (F.col("client_rows") - 1) * F.col("financial_rows")
        )
    )


def unmatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids that the join drops from either side."""
    return find_unmatched_ids(*read_datasets(spark, data_dir))


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate client ids, distinguish duplicates from conflicts, and count the fan-out."""
    return find_duplicate_client_ids(*read_datasets(spark, data_dir))
