"""Tests that each estimate is within its documented error bound of the exact result."""

import math
from collections import Counter, defaultdict

import pytest

from audiencemill.jobs.estimates.distributions import (
    approx_amount_percentiles,
    approx_hot_keys,
)
from audiencemill.jobs.estimates.extract_size import (
    approx_extract_size,
    estimate_row_counts,
)
from audiencemill.jobs.estimates.reach import approx_request_reach, estimate_reach
from audiencemill.plans.spec import CAMPAIGN_COUNTRIES
from audiencemill.sources.tables import read_datasets
from tests.brute_force import normalize_email
from tests.support import make_df, read_rows


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_exact_sizes(data_dir):
    record_counts = Counter(
        row["id"] for row in read_rows(data_dir, "financial_records")
    )
    client_counts, join_counts = Counter(), Counter()
    for client in read_rows(data_dir, "client_records"):
        if client["country"] is not None:
            client_counts[client["country"]] += 1
            join_counts[client["country"]] += (
                record_counts[client["id"]] if client["id"] is not None else 0
            )
    return client_counts, join_counts


def get_emails_by_country(data_dir):
    ids_with_financials = {
        row["id"] for row in read_rows(data_dir, "financial_records")
    } - {None}
    emails_by_country = defaultdict(set)
    for client in read_rows(data_dir, "client_records"):
        if (
            client["id"] in ids_with_financials
            and client["country"] is not None
            and normalize_email(client["email"])
        ):
            emails_by_country[client["country"]].add(normalize_email(client["email"]))
    return emails_by_country


def test_extract_size(spark, data_dir, either_size, caplog):
    client_counts, join_counts = compute_exact_sizes(data_dir)
    estimates = approx_extract_size(spark, data_dir).collect()
    assert {row.country: row.client_rows for row in estimates} == client_counts
    for country, _, estimate in estimates:
        assert abs(estimate - join_counts[country]) <= max(
            0.1 * join_counts[country], 0.005 * join_counts.total()
        )
    assert "too coarse" not in caplog.text


def test_coarse_sketch_falls_back_to_exact_counts(spark, large_sample_dir, caplog):
    estimates = estimate_row_counts(
        *read_datasets(spark, large_sample_dir), buckets=16
    ).collect()
    assert {
        row.country: row.estimated_rows for row in estimates
    } == compute_exact_sizes(large_sample_dir)[1]
    assert "too coarse" in caplog.text


def test_request_reach_and_persisted_sketches(spark, data_dir, tmp_path):
    output = str(tmp_path / "summaries")
    reach = dict(approx_request_reach(spark, data_dir, output).collect())
    requests = {
        r["request_id"]: r["countries"] for r in read_rows(data_dir, "extract_requests")
    }
    assert reach.keys() == requests.keys()

    requests[-1] = ["France", "Netherlands"]
    new_request_df = make_df(
        spark, "request_id BIGINT, countries ARRAY<STRING>", [(-1, requests[-1])]
    )
    reach.update(estimate_reach(spark.read.parquet(output), new_request_df).collect())
    emails_by_country = get_emails_by_country(data_dir)
    for request_id, countries in requests.items():
        exact_reach = len(
            set().union(*[emails_by_country[country] for country in countries or []])
        )
        assert abs(reach[request_id] - exact_reach) <= (
            max(0.05 * exact_reach, 2) if exact_reach else 0
        )


def test_hot_keys(spark, data_dir):
    records = read_rows(data_dir, "financial_records")
    exact_counts = Counter(
        (n, str(r[n])) for r in records for n in ("id", "btc_a") if r[n] is not None
    )
    rows = approx_hot_keys(spark, data_dir).collect()
    estimates = {(name, value): estimate for name, value, estimate in rows}
    assert len(estimates) == len(rows)
    assert {
        key for key, count in exact_counts.items() if count >= len(records) / 1000
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= len(records) / 2000
        assert abs(estimate - exact_counts[key]) <= math.ceil(len(records) / 2000)


def test_amount_percentiles(spark, data_dir, either_size):
    clients = read_rows(data_dir, "client_records")
    campaign_client_ids = {
        c["id"] for c in clients if c["country"] in CAMPAIGN_COUNTRIES
    } - {None}
    amounts = defaultdict(list)
    for record in read_rows(data_dir, "financial_records"):
        if record["id"] in campaign_client_ids and record["amount"] is not None:
            amounts[record["cc_t"]].append(record["amount"])

    rows = approx_amount_percentiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == {
        (t, p): 1 for t in amounts for p in (50, 90, 99)
    }
    for card_type, pct, count, amount in rows:
        group = amounts[card_type]
        assert count == len(group) and amount in group
        assert 100 * sum(other < amount for other in group) <= (pct + 1) * count
        assert 100 * sum(other <= amount for other in group) >= (pct - 1) * count
