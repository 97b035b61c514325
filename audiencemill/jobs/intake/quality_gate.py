"""Publish financial files that pass data quality checks, and hold back failing files entirely."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.text import null_if_empty
from audiencemill.functions.text_types import parse_as
from audiencemill.operators.ordered import with_running_aggregates, running_sum
from audiencemill.operators.skew import lookup_join
from audiencemill.sources.csv_files import DIALECT, text_schema
from audiencemill.sources.deliveries import (
    CLIENT_HEADER,
    FINANCIAL_HEADER,
    filter_data_lines,
)
from audiencemill.sources.files import ProgressCheckpoint
from audiencemill.sources.tables import publish_table, read_table
from audiencemill.sources.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
)

MAX_ORPHAN_SHARE = 0.25
MAX_CARD_DRIFT = 0.15

_LINE_CSV_OPTIONS = {
    name: str(value) for name, value in DIALECT.items() if name != "header"
}


def validate_files(
    financial_lines: DataFrame,
    client_lines: DataFrame,
    max_orphan_share: float = MAX_ORPHAN_SHARE,
    max_card_drift: float = MAX_CARD_DRIFT,
) -> DataFrame:
    """Compute ``line_count``, ``orphan_share``, ``card_drift`` and ``verdict`` per financial file.

    An orphan is a line whose id is in no client file as of its own file's delivery time. Drift is
    the total variation distance between the file's card type distribution and that of all earlier
    files. Empty files and files over either threshold are held. Later deliveries do not affect
    a file's result.
    """
    file_times = _get_delivery_times(financial_lines)
    client_file_times = _get_delivery_times(client_lines)
    client_ids = (
        _parse_records(client_lines, CLIENT_HEADER).select("file_name", "id").distinct()
    )
    first_seen = lookup_join(client_ids, client_file_times, ["file_name"]).groupBy("id")
    first_seen = first_seen.agg(F.min("time").alias("known_since"))

    id_counts = (
        _parse_records(financial_lines, FINANCIAL_HEADER)
        .groupBy("file_name", "id", "cc_t")
        .count()
    )
    id_counts = materialize(id_counts, "tally")
    id_counts = lookup_join(
        lookup_join(id_counts, file_times, ["file_name"]),
        first_seen,
        ["id"],
        "left",
        like=id_counts,
    )
    orphan_count = F.when(F.col("known_since") <= F.col("time"), 0).otherwise(
        F.col("count")
    )
    card_counts = id_counts.groupBy("file_name", "time", "cc_t")
    card_counts = card_counts.agg(
        F.sum("count").alias("lines"), F.sum(orphan_count).alias("orphans")
    )
    card_counts = materialize(card_counts, "cards")
    card_counts = _with_prior_line_counts(
        _with_prior_line_counts(card_counts, "cc_t", "earlier"), None, "all_earlier"
    )
    line_counts = card_counts.groupBy("file_name").agg(
        F.sum("lines").alias("line_count")
    )

    # Half the sum of absolute differences equals the sum of the positive differences, and only
    # card types present in the file can have a positive difference.
    share_diff = F.col("lines") / F.col("line_count") - F.try_divide(
        "earlier", "all_earlier"
    )
    metrics = lookup_join(card_counts, line_counts, ["file_name"]).groupBy(
        "file_name", "line_count"
    )
    metrics = metrics.agg(
        (F.sum("orphans") / F.col("line_count")).alias("orphan_share"),
        F.sum(F.when(share_diff < 0, 0.0).otherwise(share_diff)).alias("card_drift"),
    )
    should_hold = (
        (F.col("line_count") == 0)
        | (F.col("orphan_share") > max_orphan_share)
        # Round so floating-point error cannot push a drift exactly at the threshold over it.
        | (F.round("card_drift", 12) > max_card_drift)
    )
    file_metrics = (
        file_times.select("file_name")
        .join(metrics, "file_name", "left")
        .fillna({"line_count": 0})
    )
    return file_metrics.withColumn(
        "verdict", F.when(should_hold, "hold").otherwise("publish")
    )


class QualityGate:
    """Stores the verdicts of all validated files and the records of the published ones.

    Each run writes the verdicts and records of its new files to its own partitions, then saves
    the checkpoint. An interrupted run is overwritten, so no file is published twice or partially.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark, self.output = spark, output
        self._bookmark = ProgressCheckpoint(spark, output)

    def admit(self, financial_lines: DataFrame, verdicts: DataFrame) -> None:
        """Record the verdicts of new files, and append the records of those that passed."""
        run_no = self._runs() + 1
        if run_no > 1:
            verdicts = verdicts.join(self.verdicts(), "file_name", "anti")
        verdicts = publish_table(verdicts, f"{self.output}/verdicts/run_no={run_no}")
        if run_no > 1 and verdicts.isEmpty():
            return
        passed_files = verdicts.filter("verdict = 'publish'")
        lines = lookup_join(financial_lines, passed_files, ["file_name"], "semi")
        records = _parse_records(lines, FINANCIAL_HEADER).select(
            "id", "btc_a", "cc_t", "file_name"
        )
        publish_table(records, f"{self.output}/published/run_no={run_no}")
        self._bookmark.save({"runs": run_no})

    def verdicts(self) -> DataFrame:
        return self._read("verdicts")

    def published(self) -> DataFrame:
        return self._read("published")

    def _runs(self) -> int:
        return (self._bookmark.load() or {"runs": 0})["runs"]

    def _read(self, table: str) -> DataFrame:
        run_numbers = range(1, self._runs() + 1)
        return self.spark.read.parquet(
            *[f"{self.output}/{table}/run_no={n}" for n in run_numbers]
        )


def _get_delivery_times(lines: DataFrame) -> DataFrame:
    return materialize(
        lines.groupBy("file_name").agg(F.min("delivered_at").alias("time")), "files"
    )


def _parse_records(lines: DataFrame, header: tuple[str, ...]) -> DataFrame:
    """Return each data line's ``file_name``, parsed ``id`` and the two fields that follow it."""
    fields = F.from_csv("line_text", text_schema(header).toDDL(), _LINE_CSV_OPTIONS)
    records = filter_data_lines(lines).select("file_name", fields.alias("fields"))
    return records.select(
        "file_name",
        parse_as(F.col("fields.id"), "bigint").alias("id"),
        *[null_if_empty(F.col("fields")[name]).alias(name) for name in header[1:3]],
    )


def _with_prior_line_counts(
    card_counts: DataFrame, key_col: str | None, output_col: str
) -> DataFrame:
    """Add the running total of ``lines`` over strictly earlier times, per ``key_col`` if given."""
    keyed = card_counts.withColumn(
        "key", F.to_json(F.array(key_col)) if key_col else F.lit("")
    )
    counts_by_time = keyed.groupBy("key", "time").agg(F.sum("lines").alias("lines"))
    prior_counts = with_running_aggregates(
        counts_by_time, ["key"], ["time"], {output_col: running_sum(F.col("lines"))}
    )
    prior_counts = prior_counts.select(
        "key", "time", F.coalesce(output_col, F.lit(0)).alias(output_col)
    )
    return materialize(
        lookup_join(keyed, prior_counts, ["key", "time"]).drop("key"), "cards"
    )


def delivery_quality_gate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_orphan_share: float = MAX_ORPHAN_SHARE,
    max_card_drift: float = MAX_CARD_DRIFT,
) -> DataFrame:
    """Publish financial files that pass the orphan and card drift checks; hold back the rest."""
    gate = QualityGate(
        spark, resolve_output_folder(spark, "delivery_quality_gate", output)
    )
    financial_lines = read_table(spark, data_dir, "financial_csv_lines")
    client_lines = read_table(spark, data_dir, "client_csv_lines")
    with scratch_scope(spark):
        verdicts = validate_files(
            financial_lines, client_lines, max_orphan_share, max_card_drift
        )
        gate.admit(financial_lines, verdicts)
    return gate.verdicts()
