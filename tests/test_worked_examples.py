"""Small test cases with hand-computed expected results. All rows are synthetic."""

import hashlib
import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from audiencemill.catalog import JOBS
from tests.support import as_multiset, list_part_files, write_tables

NL, UK = "Netherlands", "United Kingdom"
ONE_MICROSECOND = timedelta(microseconds=1)


def day(offset):
    return datetime(2024, 1, 1) + timedelta(days=offset)


def client(id_, country=NL, email=None, signed_up_at=None):
    return (id_, None, None, email, country, signed_up_at, None)


def record(id_, added_at=None, amount=None, wallet=None, card_number=None):
    return (id_, wallet, None, card_number, amount and Decimal(amount), added_at)


def make_change(
    change_id, id_, changed_at, country=NL, kind="update", email=None, received_at=None
):
    return (
        change_id,
        id_,
        kind,
        email,
        country,
        None,
        changed_at,
        received_at or changed_at,
    )


def make_mail(mail_id, sent_at, id_=None, request_id=None, email=None):
    return (mail_id, request_id, id_, email, sent_at, None)


@pytest.fixture
def run(spark, tmp_path, either_size):
    def run_job(job_name, options=None, **tables):
        return as_multiset(
            JOBS[job_name](
                spark, write_tables(tmp_path / "data", tables), **(options or {})
            )
        )

    return run_job


def test_history_creates_version_only_when_attributes_change(run):
    updates = [
        make_change(1, 7, day(1)),
        make_change(2, 7, day(2)),
        make_change(4, 7, day(3), "France"),
        make_change(3, 7, day(3), UK),
        make_change(5, 7, day(4), None, "delete"),
        make_change(6, 7, day(5), "France"),
        make_change(6, 7, day(5), "France"),
        make_change(7, 8, day(1), None, "delete"),
    ]
    assert run("client_history", client_updates=updates) == as_multiset(
        [
            (1, 7, None, NL, day(1), day(3)),
            (3, 7, None, UK, day(3), day(3)),
            (4, 7, None, "France", day(3), day(4)),
            (6, 7, None, "France", day(5), None),
        ]
    )


def test_country_is_resolved_as_of_funding_time(run):
    timestamps = [None, day(2) - ONE_MICROSECOND, day(2), day(5)]
    actual = run(
        "country_at_funding",
        client_records=[client(7, UK), client(7, NL), client(7, None)],
        client_updates=[
            make_change(2, 7, day(2), "Spain"),
            make_change(1, 7, day(2), "France"),
            make_change(3, 7, day(4), None, "delete"),
        ],
        financial_records=[record(7, ts) for ts in timestamps]
        + [record(n, day(3)) for n in (9, None)],
    )
    assert actual == as_multiset(
        [
            (7, None, None, NL, "snapshot"),
            (7, None, day(2) - ONE_MICROSECOND, NL, "snapshot"),
            (7, None, day(2), "Spain", "feed"),
            (7, None, day(5), None, "closed"),
            (9, None, day(3), None, "unknown"),
            (None, None, day(3), None, "unknown"),
        ]
    )


def test_payments_are_attributed_to_last_mail_within_seven_days(run):
    actual = run(
        "campaign_attribution",
        campaign_mails=[
            make_mail(1, day(0), 7, 10),
            make_mail(3, day(2), 7, 30),
            make_mail(2, day(2), 7, 20),
        ]
        * 2
        + [make_mail(4, day(0), 8)],
        financial_records=[
            record(7, day(0) - ONE_MICROSECOND, 1),
            record(7, day(0), 2),
            *[record(7, day(9), 4)] * 2,
            record(7, day(9) + ONE_MICROSECOND, 16),
            record(8, day(1)),
        ],
    )
    assert actual == as_multiset([(10, 1, 1, 2), (30, 2, 1, 8), (None, 1, 1, None)])


def test_control_group_is_ten_percent_per_country_rounded_up(run):
    def sort_by_hash(ids):
        return sorted(
            ids, key=lambda id_: hashlib.sha256(f"control:{id_}".encode()).hexdigest()
        )

    nl_ids = sort_by_hash(range(11))
    uk_ids = sort_by_hash(range(20, 23))
    actual = run(
        "control_group_sample",
        client_records=[
            *map(client, [*nl_ids, 99]),
            *(client(id_, UK) for id_ in [*uk_ids, 0]),
        ],
        financial_records=[*map(record, nl_ids + uk_ids)],
    )
    assert actual == as_multiset(
        [(id_, NL, "control" if id_ in nl_ids[:2] else "mail") for id_ in nl_ids]
        + [(id_, UK, "control" if id_ == uk_ids[0] else "mail") for id_ in uk_ids]
    )


def test_audience_moves_include_only_in_order_membership_changes(run):
    updates = [
        make_change(1, 7, day(1), UK),
        make_change(2, 7, day(3), "France"),
        make_change(3, 7, day(2), NL, received_at=day(4)),
        make_change(4, 7, day(5), NL),
        make_change(5, 7, day(6), None, "delete"),
        make_change(6, 8, day(1), "netherlands"),
        make_change(7, 8, day(2), NL, "insert"),
    ]
    actual = run(
        "stream_audience_moves", client_records=[client(7)], client_updates=updates * 2
    )
    assert actual == as_multiset(
        [
            (2, 7, day(3), "leave"),
            (4, 7, day(5), "enter"),
            (5, 7, day(6), "leave"),
            (7, 8, day(2), "enter"),
        ]
    )


def test_mail_pressure_ignores_mails_a_full_week_apart(run):
    mails = [make_mail(n, day(7 * n), email="calm@x.example") for n in range(3)]
    timestamps = [day(0), day(6), day(7) - ONE_MICROSECOND, day(13), day(30)]
    mails += [
        make_mail(10 + n, ts, email=" Busy@x.example")
        for n, ts in enumerate(timestamps)
    ]
    actual = run("mail_pressure", campaign_mails=mails * 2)
    assert actual == as_multiset([("busy@x.example", 5, 3, day(7) - ONE_MICROSECOND)])


def test_cohorts_include_months_without_payments(run):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    actual = run(
        "signup_cohorts",
        client_records=[
            client(n, signed_up_at=day(offset))
            for n, offset in [(1, 0), (2, 30), (3, 31)]
        ],
        financial_records=[
            record(1, day(-1), 1),
            record(1, day(1), 2),
            *[record(2, day(70), 4)] * 2,
        ],
    )
    assert actual == as_multiset(
        [
            (january, -1, 2, 1, 0.5, 1),
            (january, 0, 2, 1, 0.5, 2),
            (january, 1, 2, 0, 0.0, None),
            (january, 2, 2, 1, 0.5, 8),
            (february, 0, 1, 0, 0.0, None),
            (february, 1, 1, 0, 0.0, None),
        ]
    )


def test_lift_is_difference_in_differences(run):
    actual = run(
        "campaign_lift",
        extract_requests=[(1, [NL, NL, None], day(100)), (2, None, day(100))],
        client_records=[
            client(n, signed_up_at=day(100 * (n == 9))) for n in (0, 1, 2, 3, 4, 9)
        ],
        campaign_mails=[make_mail(n, day(100), n, 1) for n in (0, 1, 9)]
        + [make_mail(5, day(160), 2, 1)],
        financial_records=[
            *[record(0, day(100), 5)] * 2,
            record(1, day(160), 5),
            record(2, day(40), 5),
            record(3, day(120), -5),
            record(4, day(40) - ONE_MICROSECOND, 5),
        ],
    )
    # The before/after deltas are 1 and 0 for mailed clients, and -1, 0 and 0 for unmailed clients.
    standard_error = (0.5 / 2 + (1 / 3) / 3) ** 0.5
    assert actual == as_multiset(
        [(1, 2, 3, 0.5 + 1 / 3, standard_error), (2, 0, 0, None, None)]
    )


def test_subject_access_export_includes_all_rows_without_card_numbers(run, tmp_path):
    subject_email = "ann@x.example"
    unknown_email = "no@x.example"
    actual = run(
        "subject_access_export",
        {"output": str(tmp_path / "out")},
        opt_outs=[
            (email, "bounce", None)
            for email in (
                f" {subject_email.upper()}",
                subject_email,
                unknown_email,
                "",
                None,
            )
        ],
        client_records=[
            client(1, email=subject_email),
            client(1, email="old@x"),
            client(None, email=subject_email),
        ],
        client_updates=[make_change(1, 2, day(1), email=subject_email)] * 2,
        campaign_mails=[
            make_mail(1, day(1), 1, email=subject_email),
            make_mail(2, day(1), 3, email=subject_email),
            make_mail(3, day(1), 2),
        ],
        financial_records=[
            *[record(2, amount=5, card_number="9999000011112222")] * 2,
            record(3, amount=7),
        ],
    )
    assert actual == as_multiset(
        [(subject_email, [1, 2], 3, 1, 3, 2, 10), (unknown_email, [], 0, 0, 0, 0, None)]
    )
    lines = [
        line
        for path in list_part_files(tmp_path / "out")
        for line in path.read_text().splitlines()
    ]
    assert len(lines) == 2 and not any("9999" in line for line in lines)
    assert sum(len(json.loads(line)["opt_outs"]) for line in lines) == 3
