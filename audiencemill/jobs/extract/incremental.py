"""Incrementally append to a stored extract as both inputs grow."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.times import timestamp_literal
from audiencemill.operators.columns import select_columns
from audiencemill.operators.skew import lookup_join, materialize_for_broadcast
from audiencemill.plans.extract import build_extract
from audiencemill.plans.spec import CAMPAIGN_COUNTRIES, ExtractSpec, standard_spec
from audiencemill.sources.files import ProgressCheckpoint
from audiencemill.sources.tables import publish_table, read_datasets
from audiencemill.sources.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
)

log = logging.getLogger(__name__)

# The last run has no cut-off: it processes all remaining rows, including those with a null date.
CUT_OFFS = (datetime(2024, 1, 1), datetime(2024, 7, 1), None)

_RUN = "_run"
_CLIENT_RUN = "_client_run"
_RECORD_RUN = "_record_run"


def run_incremental_extract(
    clients: DataFrame,
    financials: DataFrame,
    spec: ExtractSpec,
    cut_offs: Sequence[datetime | None],
    output: str,
) -> int:
    """Append newly joined rows in one run per cut-off, and return the number of runs.

    Both inputs are tables that grow by adding files. A run covers rows whose ``signed_up_at`` or
    ``added_at`` is before its cut-off; None covers all rows. A manifest table lists the known input
    files, and the next run treats rows in other files as new regardless of date, so late-arriving
    rows are not lost. Cut-offs already processed are skipped, but new files always trigger a run.

    All runs in one call share the same join. Each writes its own partition before saving the
    checkpoint, so a retry overwrites the output of an interrupted run.
    """
    checkpoint = ProgressCheckpoint(clients.sparkSession, output)
    last_run = checkpoint.load() or {"run_no": 0, "cut_off": None, "ledger": None}
    manifest_path = f"_files/from_run_{last_run['run_no'] + 1}"
    new_files = _record_input_files(
        (clients, financials), output, manifest_path, last_run["ledger"]
    )
    since = (
        datetime.fromisoformat(last_run["cut_off"])
        if last_run["run_no"]
        else datetime.min
    )
    runs = dict(
        enumerate(
            _get_pending_cut_offs(cut_offs, since, new_files is not None),
            last_run["run_no"] + 1,
        )
    )
    if not runs:
        return 0

    until = max(runs.values())
    processed_clients, new_clients = _split_processed_and_new(
        clients, "signed_up_at", new_files, since, until
    )
    _, new_financials = _split_processed_and_new(
        financials, "added_at", new_files, since, until
    )
    joined = _build_extract_by_run(
        new_clients,
        financials.filter(_is_before_cut_off("added_at", until)),
        spec,
        runs,
    )
    if last_run["run_no"]:
        joined = joined.unionByName(
            _build_extract_by_run(processed_clients, new_financials, spec, runs)
        )

    with scratch_scope(clients.sparkSession):
        if len(runs) > 1:
            joined = materialize(joined, "new_pairs")
        for run_no, cut_off in runs.items():
            run_df = joined.filter(F.col(_RUN) == run_no).drop(_RUN)
            publish_table(run_df, f"{output}/run_no={run_no}")
            checkpoint.save(
                {
                    "run_no": run_no,
                    "cut_off": cut_off.isoformat(),
                    "ledger": manifest_path,
                }
            )
    return len(runs)


def read_incremental_extract(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows of all completed runs, including the ``run_no`` partition column."""
    last_run = ProgressCheckpoint(spark, output).load()
    if last_run is None:
        raise FileNotFoundError(f"No run has finished at {output}")
    run_paths = [f"{output}/run_no={n}" for n in range(1, last_run["run_no"] + 1)]
    return spark.read.option("basePath", output).parquet(*run_paths)


def _get_pending_cut_offs(
    cut_offs: Sequence[datetime | None], since: datetime, has_new_files: bool
) -> list[datetime]:
    """Return the pending cut-offs in increasing order, or ``[since]`` if only files are new."""
    pending = []
    for requested in cut_offs:
        cut_off = requested or datetime.max
        if cut_off > (pending[-1] if pending else since):
            pending.append(cut_off)
        else:
            log.info("The extract already covers the cut-off %s", requested)
    return [since] if cut_offs and has_new_files and not pending else pending


def _build_extract_by_run(
    clients: DataFrame,
    financials: DataFrame,
    spec: ExtractSpec,
    runs: Mapping[int, datetime],
) -> DataFrame:
    """Build the extract and tag each row with the first run that covers both sides of the join.

    The inputs must already be filtered to the last run's cut-off.
    """
    *earlier_runs, last_run = runs

    def get_first_run(date_column: str) -> Column:
        return F.coalesce(
            *[
                F.when(_is_before_cut_off(date_column, runs[n]), n)
                for n in earlier_runs
            ],
            F.lit(last_run),
        )

    joined = build_extract(
        clients.withColumn(_CLIENT_RUN, get_first_run("signed_up_at")),
        financials.withColumn(_RECORD_RUN, get_first_run("added_at")),
        spec.also_keeping([_CLIENT_RUN], [_RECORD_RUN]),
    )
    return joined.withColumn(_RUN, F.greatest(_CLIENT_RUN, _RECORD_RUN)).drop(
        _CLIENT_RUN, _RECORD_RUN
    )


def _record_input_files(
    inputs: tuple[DataFrame, DataFrame],
    output: str,
    manifest_path: str,
    previous_manifest_path: str | None,
) -> DataFrame | None:
    """Write a manifest of the input files and return those added since the previous one, if any.

    Files listed in the previous manifest must be unchanged.
    """
    client_files, financial_files = (
        df.select("_metadata.file_path", "_metadata.file_size") for df in inputs
    )
    files = publish_table(
        client_files.union(financial_files).distinct(), f"{output}/{manifest_path}"
    )
    if previous_manifest_path is None:
        return None
    previous_files = files.sparkSession.read.schema(files.schema).parquet(
        f"{output}/{previous_manifest_path}"
    )
    if changed_file := previous_files.join(files, files.columns, "anti").first():
        raise ValueError(
            f"{changed_file[0]} was changed or removed; build the extract in a new output"
        )
    new_files = materialize_for_broadcast(
        files.join(previous_files, files.columns, "anti"), "new_files"
    )
    return None if new_files.isEmpty() else new_files.toDF("_file", "_new_file_size")


def _split_processed_and_new(
    df: DataFrame,
    date_column: str,
    new_files: DataFrame | None,
    since: datetime,
    cut_off: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into already processed rows and new rows covered by ``cut_off``."""
    columns = df.columns
    is_processed = _is_before_cut_off(date_column, since)
    if new_files is not None:
        df = df.withColumn("_file", F.col("_metadata.file_path"))
        df = lookup_join(df, new_files, ["_file"], "left")
        is_processed &= F.col("_new_file_size").isNull()
    new_df = df.filter(~is_processed & _is_before_cut_off(date_column, cut_off))
    return select_columns(df.filter(is_processed), columns), select_columns(
        new_df, columns
    )


def _is_before_cut_off(date_column: str, cut_off: datetime) -> Column:
    """Return a never-null cut-off predicate. Null dates match only when there is no cut-off."""
    if cut_off in (datetime.min, datetime.max):
        return F.lit(cut_off == datetime.max)
    return F.col(date_column).isNotNull() & (
        F.col(date_column) < timestamp_literal(cut_off)
    )


def client_extract_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_offs: Sequence[datetime | None] = CUT_OFFS,
    countries: Sequence[str] = CAMPAIGN_COUNTRIES,
) -> DataFrame:
    """Build the stored extract incrementally, with each run appending only newly joined rows."""
    output = resolve_output_folder(spark, "client_extract_incremental", output)
    run_incremental_extract(
        *read_datasets(spark, data_dir), standard_spec(countries), cut_offs, output
    )
    return read_incremental_extract(spark, output)
