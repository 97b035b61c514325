"""Registry of jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from audiencemill.jobs.audience import cohorts, mailing, per_client, release, sizing
from audiencemill.jobs.campaign import lift, outcomes, pressure
from audiencemill.jobs.changes import delta, history, merged_accounts
from audiencemill.jobs.estimates import distributions, extract_size, reach
from audiencemill.jobs.extract import (
    editions,
    erasure,
    from_csv,
    from_tables,
    incremental,
    scrub,
    split_outputs,
    steps,
    subject_access,
    upsert,
    validated,
    variants,
)
from audiencemill.jobs.identity import links
from audiencemill.jobs.intake import (
    branches,
    csv_tables,
    delivery_audit,
    mixed_layouts,
    quality_gate,
)
from audiencemill.jobs.learning import (
    forecast,
    imputation,
    matching,
    responses,
    segments,
)
from audiencemill.jobs.quality import (
    keys,
    losses,
    payment_fields,
    profile,
    spellings,
    unusual,
)
from audiencemill.streaming import client_changes, csv_extract, csv_types, funding

Job = Callable[..., DataFrame]

_ALL_JOBS: tuple[Job, ...] = (
    from_csv.client_extract,
    from_tables.client_extract_tables,
    from_tables.client_extract_custom_spec,
    from_tables.extract_other_tables,
    from_tables.stage_row_counts,
    from_tables.preview_rows,
    steps.select_by_spec,
    steps.filter_in_list,
    steps.filter_expression,
    steps.join_on_id,
    steps.join_on_key,
    steps.rename_by_spec,
    steps.rename_by_mapping,
    steps.drop_if_present,
    erasure.client_erasure,
    incremental.client_extract_incremental,
    split_outputs.client_extract_by_country,
    split_outputs.client_extract_requests,
    upsert.client_extract_upsert,
    scrub.client_extract_scrubbed,
    validated.client_extract_validated,
    variants.client_extract_aliases,
    variants.pseudonymised_extract,
    subject_access.subject_access_export,
    editions.client_table_edition,
    editions.payment_summary_edition,
    branches.branch_intake,
    branches.csv_header_drift,
    branches.csv_column_types,
    mixed_layouts.csv_scan_mixed_layouts,
    mixed_layouts.csv_layout_report,
    csv_tables.csv_load_table,
    csv_tables.csv_scan_inferred,
    csv_tables.csv_type_census,
    csv_tables.csv_scan_columns,
    csv_tables.csv_sink_roundtrip,
    delivery_audit.csv_delivery_audit,
    quality_gate.delivery_quality_gate,
    spellings.country_spellings,
    keys.unmatched_ids,
    keys.join_fanout,
    losses.extract_losses,
    payment_fields.wallet_address_check,
    payment_fields.card_number_leaks,
    profile.column_profile,
    unusual.unusual_payments,
    mailing.mailing_list,
    mailing.mail_batches,
    mailing.control_group_sample,
    per_client.latest_payment_details,
    per_client.client_payment_summary,
    sizing.audience_cube,
    sizing.top_email_domains,
    sizing.request_overlap,
    cohorts.signup_cohorts,
    release.anonymous_release,
    delta.extract_delta,
    history.client_history,
    history.country_at_funding,
    merged_accounts.client_extract_merged,
    links.surviving_ids,
    links.shared_wallets,
    links.near_duplicate_emails,
    links.linked_clients,
    outcomes.campaign_results,
    outcomes.campaign_attribution,
    outcomes.mails_after_opt_out,
    pressure.mail_pressure,
    lift.campaign_lift,
    distributions.approx_hot_keys,
    distributions.approx_amount_percentiles,
    extract_size.approx_extract_size,
    reach.approx_request_reach,
    imputation.country_imputation,
    matching.client_match_model,
    responses.response_scores,
    segments.client_segments,
    forecast.client_value_forecast,
    client_changes.stream_client_state,
    client_changes.stream_audience_moves,
    csv_extract.stream_csv_extract,
    csv_types.stream_csv_types,
    funding.stream_daily_funding,
    funding.stream_new_wallets,
    funding.stream_signup_funding,
)
JOBS: dict[str, Job] = {job.__name__: job for job in _ALL_JOBS}


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def has_parameter(job: Job, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def writes_output(job: Job) -> bool:
    """Return whether the job writes its own files or tables, i.e. takes an ``output`` folder."""
    return has_parameter(job, "output")


def get_equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the dataset views, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
