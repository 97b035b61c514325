"""Fulfil data subject access requests by exporting one document of all data per person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.text import PLACEHOLDER_MAILBOX, normalize_email
from audiencemill.operators.skew import lookup_join, skew_join
from audiencemill.sources.json_documents import (
    SECTION_COLUMN,
    read_document_rows,
    write_documents,
)
from audiencemill.sources.tables import read_datasets, read_table
from audiencemill.sources.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
)

_COUNT_COLUMN_SOURCES = {
    "client_rows": "clients",
    "change_count": "changes",
    "mail_count": "mails",
    "financial_rows": "financials",
}


def export_documents(
    opt_outs: DataFrame,
    clients: DataFrame,
    updates: DataFrame,
    mails: DataFrame,
    financials: DataFrame,
    output: str,
) -> None:
    """Write one JSON document per normalized email (``mailbox``) in ``opt_outs``.

    Client rows and change events link a mailbox to its ids. The document contains the rows from
    all tables that match the mailbox or one of those ids, excluding card numbers. Changes and mails
    are deduplicated. Documents are streamed to file, so a pooled account needs no extra memory.
    """
    requests = _with_mailbox(opt_outs).filter(F.col("mailbox") != PLACEHOLDER_MAILBOX)
    subjects = materialize(requests.select("mailbox").distinct(), "asking")
    sources = {"clients": clients, "changes": updates, "mails": mails}
    sources = {name: _with_mailbox(df) for name, df in sources.items()}
    id_owners = sources["clients"].select("mailbox", "id")
    id_owners = id_owners.union(sources["changes"].select("mailbox", "id"))
    id_owners = (
        lookup_join(id_owners, subjects, ["mailbox"], "semi").dropna().distinct()
    )
    id_owners = materialize(id_owners.withColumnRenamed("mailbox", "owner"), "owners")

    sections = {"opt_outs": requests}
    for name, df in sources.items():
        matched_by_id = skew_join(df, id_owners, ["id"]).filter("NOT mailbox <=> owner")
        matched_by_id = matched_by_id.withColumn("mailbox", F.col("owner")).drop(
            "owner"
        )
        matched = lookup_join(df, subjects, ["mailbox"], "semi").unionByName(
            matched_by_id
        )
        sections[name] = matched if name == "clients" else matched.distinct()
    matched_financials = skew_join(financials.drop("cc_n"), id_owners, ["id"])
    sections["financials"] = matched_financials.withColumnRenamed("owner", "mailbox")

    subject_ids = subjects.join(
        id_owners.withColumnRenamed("owner", "mailbox"), "mailbox", "left"
    )
    headers = subject_ids.groupBy("mailbox").agg(
        F.sort_array(F.collect_list("id")).alias("client_ids")
    )
    write_documents(materialize(headers, "heads"), sections, "mailbox", output)


def summarize_documents(spark: SparkSession, output: str) -> DataFrame:
    """Return the client ids, row count per table and total amount for each exported mailbox."""
    schema = "mailbox STRING, client_ids ARRAY<BIGINT>, amount DECIMAL(24,2)"
    document_rows = read_document_rows(spark, output, schema)
    return document_rows.groupBy("mailbox").agg(
        F.max("client_ids").alias("client_ids"),
        *[
            F.count_if(F.col(SECTION_COLUMN) == section).alias(name)
            for name, section in _COUNT_COLUMN_SOURCES.items()
        ],
        F.sum("amount").cast("decimal(24,2)").alias("total_amount"),
    )


def _with_mailbox(df: DataFrame) -> DataFrame:
    return df.withColumn("mailbox", normalize_email("email"))


def subject_access_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all data on each opted-out person as a JSON document, and return a summary."""
    output = resolve_output_folder(spark, "subject_access_export", output)
    clients, financials = read_datasets(spark, data_dir)
    opt_outs = read_table(spark, data_dir, "opt_outs")
    updates = read_table(spark, data_dir, "client_updates")
    mails = read_table(spark, data_dir, "campaign_mails")
    with scratch_scope(spark):
        export_documents(opt_outs, clients, updates, mails, financials, output)
    return summarize_documents(spark, output)
