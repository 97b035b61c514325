"""Remove clients who have since opted out from an already published extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from audiencemill.functions.text import normalize_email
from audiencemill.operators.skew import lookup_join
from audiencemill.plans.extract import build_extract
from audiencemill.plans.spec import CAMPAIGN_COUNTRIES, standard_spec
from audiencemill.sources.csv_files import rewrite_csv, write_csv
from audiencemill.sources.files import exists
from audiencemill.sources.outputs import finish_pending_commit
from audiencemill.sources.tables import read_datasets, read_table
from audiencemill.sources.workspace import resolve_output_folder

_MAILBOX_COLUMN = "_mailbox"


def exclude_opt_outs(extract: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Drop rows whose normalized ``email`` matches an opt-out, regardless of the opt-out reason."""
    opt_out_emails = opt_outs.select(normalize_email("email").alias(_MAILBOX_COLUMN))
    filtered = lookup_join(
        extract.withColumn(_MAILBOX_COLUMN, normalize_email("email")),
        opt_out_emails,
        [_MAILBOX_COLUMN],
        "anti",
    )
    return filtered.drop(_MAILBOX_COLUMN)


def client_extract_scrubbed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    countries: Sequence[str] = CAMPAIGN_COUNTRIES,
) -> DataFrame:
    """Remove opted-out clients from the published CSV extract, leaving other rows unchanged.

    A running campaign must keep its audience, so the extract is built only if ``output`` has no
    complete extract. After that, its files are the only copy. They are rewritten in place, and
    remain complete if the job is interrupted at any point.
    """
    output = resolve_output_folder(spark, "client_extract_scrubbed", output)
    extract = build_extract(*read_datasets(spark, data_dir), standard_spec(countries))
    finish_pending_commit(spark, output)
    if not exists(spark, f"{output}/_SUCCESS"):
        write_csv(extract, output, overwrite=True)
    opt_outs = read_table(spark, data_dir, "opt_outs")
    return rewrite_csv(
        spark,
        output,
        extract.schema,
        lambda published: exclude_opt_outs(published, opt_outs),
    )
