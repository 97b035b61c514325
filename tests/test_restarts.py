"""Jobs that persist output reach the same final state, regardless of where they were interrupted."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from audiencemill.catalog import JOBS, get_equivalent_sql, writes_output
from audiencemill.jobs.extract import erasure, incremental, split_outputs
from audiencemill.jobs.intake import quality_gate
from audiencemill.plans.extract import build_extract
from audiencemill.plans.spec import standard_spec
from audiencemill.sources.files import ProgressCheckpoint
from audiencemill.sources.keyed_table import KeyedTable
from audiencemill.sources.outputs import claim_output
from audiencemill.sources.tables import read_datasets, read_table
from tests import awkward_data
from tests.brute_force import normalize_email
from tests.support import (
    assert_matches_sql,
    as_multiset,
    counting_actions,
    append_file,
    list_part_files,
    read_rows,
    stopping_at,
)

JOBS_WITH_STORED_OUTPUT = [
    name for name, job in JOBS.items() if writes_output(job) and get_equivalent_sql(job)
]


@pytest.mark.parametrize("name", JOBS_WITH_STORED_OUTPUT)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, name):
    output = str(tmp_path / "out")
    JOBS[name](spark, awkward_dir, output)
    assert_matches_sql(JOBS[name](spark, awkward_dir, output), JOBS[name], awkward_dir)


@pytest.mark.parametrize("name", ["client_extract", "client_extract_tables"])
def test_rerun_overwrites_partial_output(spark, awkward_dir, tmp_path, name):
    claim_output(spark, str(tmp_path))
    (tmp_path / "_temporary" / "0").mkdir(parents=True)
    (tmp_path / "part-00099-half-written").write_text("1,2,3")
    assert_matches_sql(
        JOBS[name](spark, awkward_dir, str(tmp_path)), JOBS[name], awkward_dir
    )
    assert (tmp_path / "_SUCCESS").exists() and not (tmp_path / "_temporary").exists()


def test_checkpoint_recovers_from_partial_write(spark, tmp_path):
    checkpoint = ProgressCheckpoint(spark, str(tmp_path))
    assert checkpoint.load() is None
    checkpoint.save({"run": 1})
    (tmp_path / "_bookmark-1.json").write_text('{"serial": 1, "no')
    assert checkpoint.load() == {"run": 1}
    checkpoint.save({"run": 2})
    assert checkpoint.load() == {"run": 2}
    # This time the truncated file also fails checksum validation.
    (tmp_path / "_bookmark-0.json").write_text('{"serial": 2, "no')
    assert checkpoint.load() == {"run": 2}


@pytest.mark.parametrize("save", [1, 2, 3])
def test_interrupted_incremental_extract_adds_no_duplicates(
    spark, awkward_dir, tmp_path, save
):
    job = incremental.client_extract_incremental
    with stopping_at(ProgressCheckpoint, "save", save):
        job(spark, awkward_dir, str(tmp_path))
    if save > 1:
        committed_df = incremental.read_incremental_extract(spark, str(tmp_path))
        assert committed_df.agg(F.max("run_no")).first()[0] == save - 1
    assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), job, awkward_dir)


def test_completed_incremental_run_is_skipped(spark, awkward_dir, tmp_path):
    def run_extract(cut_off):
        datasets = read_datasets(spark, awkward_dir)
        return incremental.run_incremental_extract(
            *datasets, standard_spec(), [cut_off], str(tmp_path)
        )

    cut_offs = [
        datetime(2024, 1, 1),
        datetime(2024, 1, 1),
        datetime(2023, 1, 1),
        None,
        None,
    ]
    assert [run_extract(cut_off) for cut_off in cut_offs] == [1, 0, 0, 1, 0]


def test_incremental_runs_share_one_scan_of_financial_details(
    spark, awkward_dir, tmp_path
):
    job = incremental.client_extract_incremental
    with counting_actions(spark) as plans:
        extract_df = job(spark, awkward_dir, str(tmp_path))
    assert sum("btc_a" in plan for plan in plans) == 1
    assert_matches_sql(extract_df, job, awkward_dir)


def test_late_and_edge_case_rows_are_assigned_to_first_eligible_run(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    output = str(tmp_path / "out")
    before_cut_off = datetime(2023, 1, 1)
    cut_off = incremental.CUT_OFFS[0]

    def append_inputs(clients, records):
        sign_ups = [
            (n, None, None, None, "Netherlands", day, None) for n, day in clients
        ]
        payments = [(n, wallet, None, None, None, day) for n, wallet, day in records]
        append_file(data_dir, "client_records", sign_ups)
        append_file(data_dir, "financial_records", payments)

    append_inputs(
        [(1, before_cut_off), (1, before_cut_off), (2, None), (None, before_cut_off)],
        [
            (1, "old", before_cut_off),
            (1, "border", cut_off),
            (2, "undated client", before_cut_off),
            (3, "early", before_cut_off),
        ],
    )
    incremental.client_extract_incremental(spark, data_dir, output, [cut_off])
    append_inputs(
        [(3, before_cut_off)],
        [
            (1, "late", before_cut_off),
            (3, "undated", None),
            (None, "no id", before_cut_off),
        ],
    )
    extract_df = incremental.client_extract_incremental(spark, data_dir, output)
    assert as_multiset(extract_df.select("bitcoin_address", "run_no")) == as_multiset(
        [("old", 1), ("border", 2), ("late", 2)] * 2
        + [("early", 2), ("undated client", 3), ("undated", 3)]
    )


def test_incremental_extract_includes_late_and_undated_rows(
    spark, tmp_path, either_size
):
    data_dir = str(tmp_path / "data")
    output = str(tmp_path / "out")
    tables = awkward_data.generate_tables(seed=4)
    job = incremental.client_extract_incremental
    # Every batch spans the full date range and includes rows with null dates.
    for step, cut_offs in enumerate([incremental.CUT_OFFS[:n] for n in (1, 2, 3, 3)]):
        for name in ("client_records", "financial_records"):
            append_file(data_dir, name, tables[name][step::4])
        extract_df = job(spark, data_dir, output, cut_offs)
        assert extract_df.agg(F.max("run_no")).first()[0] == step + 1
        if step >= 2:
            full_extract_df = build_extract(
                *read_datasets(spark, data_dir), standard_spec()
            )
            assert as_multiset(extract_df.drop("run_no")) == as_multiset(
                full_extract_df
            )

    (tmp_path / "data" / "client_records.parquet" / "part-000.parquet").unlink()
    with pytest.raises(ValueError, match="changed or removed"):
        job(spark, data_dir, output)


def test_quality_gate_publishes_valid_files_atomically_and_exactly_once(
    spark, tmp_path
):
    def make_file_rows(name, day, *lines):
        return [
            (name, n, line, datetime(2024, 1, day))
            for n, line in enumerate(["h", *lines], 1)
        ]

    data_dir = str(tmp_path / "data")
    output = str(tmp_path / "out")
    job = quality_gate.delivery_quality_gate
    append_file(
        data_dir,
        "client_csv_lines",
        make_file_rows("c1", 1, "1,A") + make_file_rows("c2", 5, "2,B"),
    )
    append_file(
        data_dir,
        "financial_csv_lines",
        make_file_rows("sound", 1, "1,w,x", "01,w,x", "1,w,x", "9,w,x"),
    )
    job(spark, data_dir, output)
    later_files = [("early", 2, "2,w,x"), ("empty", 3, " "), ("drift", 4, "1,w,y")]
    later_files.append(("known", 5, *["2,v,x"] * 4, "2,v,y"))
    append_file(
        data_dir,
        "financial_csv_lines",
        [row for file_spec in later_files for row in make_file_rows(*file_spec)],
    )
    with stopping_at(ProgressCheckpoint, "save"):
        job(spark, data_dir, output)
    assert quality_gate.QualityGate(spark, output).published().count() == 4

    assert as_multiset(job(spark, data_dir, output)) == as_multiset(
        [
            ("sound", 4, 0.25, None, "publish"),
            ("early", 1, 1.0, 0.0, "hold"),
            ("empty", 0, None, None, "hold"),
            ("drift", 1, 0.0, 1.0, "hold"),
            ("known", 5, 0.0, 1 / 5 - 1 / 6, "publish"),
        ]
    )
    published_counts_df = (
        quality_gate.QualityGate(spark, output).published().groupBy("file_name").count()
    )
    assert as_multiset(published_counts_df) == as_multiset([("sound", 4), ("known", 5)])


def get_erased_identifiers(data_dir):
    requests = read_rows(data_dir, "opt_outs")
    emails = {
        normalize_email(r["email"]) for r in requests if r["reason"] == "erase"
    } - {None}
    clients = read_rows(data_dir, "client_records")
    return emails, {
        c["id"] for c in clients if normalize_email(c["email"]) in emails
    } - {None}


@pytest.mark.parametrize(
    "step, call",
    [("replace", 5), ("replace", 6), ("blank_old_copies", 1), ("blank_old_copies", 3)],
)
def test_rerun_completes_erasure_in_all_data_files(
    spark, awkward_dir, tmp_path, step, call
):
    with stopping_at(KeyedTable, step, call):
        erasure.client_erasure(spark, awkward_dir, str(tmp_path))
    result_df = erasure.client_erasure(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(result_df, erasure.client_erasure, awkward_dir)

    emails, ids = get_erased_identifiers(awkward_dir)
    assert ids
    for path in list_part_files(tmp_path):
        for row in pq.read_table(path).to_pylist():
            assert row.get("id", row.get("client_identifier")) not in ids
            assert normalize_email(row.get("email")) not in emails


def test_erasure_reports_deleted_row_counts(spark, awkward_dir, tmp_path, either_size):
    emails, ids = get_erased_identifiers(awkward_dir)
    store = erasure.ErasableStore(spark, str(tmp_path))
    store.store(*read_datasets(spark, awkward_dir))
    expected = {
        "extract": sum(
            row.client_identifier in ids for row in store.extract.read().collect()
        ),
        "financials": sum(row.id in ids for row in store.financials.read().collect()),
        "clients": sum(
            row.id in ids or normalize_email(row.email) in emails
            for row in store.clients.read().collect()
        ),
    }
    opt_outs_df = read_table(spark, awkward_dir, "opt_outs")
    assert store.erase(opt_outs_df) == expected
    assert store.erase(opt_outs_df) == dict.fromkeys(expected, 0)


def test_restart_processes_only_pending_requests(spark, awkward_dir, tmp_path):
    def process_requests():
        requests_df = read_table(spark, awkward_dir, "extract_requests")
        datasets = read_datasets(spark, awkward_dir)
        return split_outputs.process_pending_requests(
            *datasets, requests_df, str(tmp_path), requests_per_pass=4
        )

    with stopping_at(split_outputs, "_count_pairs", 2):
        process_requests()
    completed_files = list_part_files(tmp_path / "extracts" / "request_id=0")
    assert_matches_sql(
        process_requests(), split_outputs.client_extract_requests, awkward_dir
    )
    assert list_part_files(tmp_path / "extracts" / "request_id=0") == completed_files

    for request_id in range(len(awkward_data.REQUESTED_COUNTRIES)):
        part_files = list_part_files(tmp_path / "extracts" / f"request_id={request_id}")
        assert part_files and all(
            p.read_text().startswith("client_identifier,email,") for p in part_files
        )


@pytest.mark.parametrize("country", ["United Kingdom", None])
def test_overwriting_one_country_leaves_other_partitions_unchanged(
    spark, awkward_dir, tmp_path, country
):
    def read_data_lines(files):
        return sorted(
            line for path in files for line in path.read_text().splitlines()[1:]
        )

    clients_df, financials_df = read_datasets(spark, awkward_dir)
    split_outputs.write_by_country(clients_df, financials_df, str(tmp_path))
    files_before = list_part_files(tmp_path)
    original_lines = read_data_lines(files_before)

    job = split_outputs.client_extract_by_country
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path), [country]), job, awkward_dir
    )
    files_after = list_part_files(tmp_path)
    assert len({path.parent for path in files_before ^ files_after}) == 1
    assert read_data_lines(files_after) == original_lines

    split_outputs.overwrite_country(
        clients_df.limit(0), financials_df, country, str(tmp_path)
    )
    assert read_data_lines(list_part_files(tmp_path) - files_after) == []
    assert files_before & files_after <= list_part_files(tmp_path)
