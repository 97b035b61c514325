"""Tests for job side effects: output files, quarantined rows, counts and log messages."""

import csv
import json
import logging
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from audiencemill.jobs.audience.mailing import assign_batches, write_batches
from audiencemill.jobs.audience.release import anonymous_release
from audiencemill.jobs.extract.from_tables import publish_extract
from audiencemill.jobs.extract.subject_access import subject_access_export
from audiencemill.jobs.extract.validated import run_validated_extract
from audiencemill.jobs.extract.variants import (
    client_extract_aliases,
    pseudonymised_extract,
)
from audiencemill.jobs.intake.branches import ingest_branch_lines
from audiencemill.plans.spec import ExtractSpec, standard_spec
from audiencemill.sources.json_documents import read_document_rows, write_documents
from audiencemill.sources.workspace import materialize, scratch_scope, shared_folder
from tests.support import as_multiset, list_part_files, make_df, settings, write_tables


def make_archive_df(spark, *lines):
    rows = [("file.csv", line_no, line, None) for line_no, line in enumerate(lines, 1)]
    schema = (
        "file_name STRING, line_no BIGINT, line_text STRING, delivered_at TIMESTAMP_NTZ"
    )
    return make_df(spark, schema, rows)


def test_invalid_lines_are_quarantined_with_first_error_and_counted(spark, tmp_path):
    clients_df = make_archive_df(
        spark,
        "id,first_name,last_name,email,country,signed_up_on,notes",
        "007,A,B,a@x.example,Netherlands,,",
        "  ",
        'x,"A,B',
        "x,A,B",
        "x,A,B,no-email,Netherlands,,",
        "8,A,B,,Netherlands,,",
    )
    # The card number is synthetic test data.
    financials_df = make_archive_df(
        spark,
        "id,btc_a,cc_t,cc_n,amount,added_on",
        "7,w,t,,,",
        ",w,t,9999 0000 1111 2222,5,",
    )
    run = run_validated_extract(
        clients_df, financials_df, standard_spec(), str(tmp_path)
    )

    assert as_multiset(run.rows) == as_multiset(
        [(7, "a@x.example", "Netherlands", "w", "t")]
    )
    assert run.counts == {
        "clients": {"accepted": 1, "rejected": 4},
        "financials": {"accepted": 1, "rejected": 1},
    }
    assert as_multiset(run.quarantine.drop("file_name")) == as_multiset(
        [
            ("clients", 4, "quoting", 'x,"A,B'),
            ("clients", 5, "field_count", "x,A,B"),
            ("clients", 6, "id", "x,A,B,no-email,Netherlands,,"),
            ("clients", 7, "email", "8,A,B,,Netherlands,,"),
            ("financials", 3, "id", ",w,t,****2222,5,"),
        ]
    )


def test_branch_lines_are_routed_to_client_table_or_quarantine(spark, tmp_path):
    result = ingest_branch_lines(
        make_archive_df(spark, "Email,id,country", "a,7,", "a,x,b"), str(tmp_path)
    )
    assert as_multiset(result.clients) == as_multiset([("file.csv", 2, 7, "a", None)])
    assert as_multiset(result.quarantine) == as_multiset(
        [("file.csv", 3, "bad_id", "a,x,b")]
    )


def test_writes_one_sorted_file_per_batch(spark, tmp_path, as_if_large):
    audience_df = make_df(
        spark, "email STRING", [(f"{n:03}@x.example",) for n in range(95)]
    )
    write_batches(assign_batches(audience_df, batch_size=10), str(tmp_path))
    for batch in range(10):
        (path,) = (tmp_path / f"batch_no={batch + 1}").glob("*.csv")
        row_indices = range(batch * 10, min(batch * 10 + 10, 95))
        assert list(csv.reader(path.read_text().splitlines())) == [
            ["mailbox", "seq_no"],
            *[[f"{n:03}@x.example", str(n + 1)] for n in row_indices],
        ]


def test_logs_warning_for_unknown_country_names(spark, awkward_dir, caplog):
    with caplog.at_level(logging.WARNING):
        extract_df = client_extract_aliases(
            spark, awkward_dir, [" HOLLAND ", "Atlantis", None]
        )
    assert "Atlantis" in caplog.text and "HOLLAND" not in caplog.text
    assert {row.country for row in extract_df.collect()} == {"Netherlands"}


def test_pseudonymisation_secret_is_not_written_to_output(spark, awkward_dir, tmp_path):
    # The secret is a dummy value for this test.
    pseudonymised_extract(spark, awkward_dir, str(tmp_path), secret="correct-horse")
    assert not any(b"correct-horse" in path.read_bytes() for path in tmp_path.iterdir())


def test_invalid_spec_preserves_existing_table(spark, awkward_dir, tmp_path):
    row_count = publish_extract(
        spark, awkward_dir, standard_spec(), str(tmp_path)
    ).count()
    with pytest.raises(ValueError, match="iban"):
        publish_extract(
            spark, awkward_dir, ExtractSpec(clients_columns=("iban",)), str(tmp_path)
        )
    assert spark.read.parquet(str(tmp_path)).count() == row_count


def test_rejects_output_path_overlapping_input(spark, awkward_dir):
    clients_path = f"{awkward_dir}/client_records.parquet"
    with pytest.raises(ValueError, match="overlaps"):
        publish_extract(spark, awkward_dir, standard_spec(), clients_path)


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        materialized_df = materialize(spark.range(3), "scoped")
        assert shared_folder(spark) in materialized_df.inputFiles()[0]
    assert not list(Path(shared_folder(spark)).rglob("scoped-*"))


def test_cluster_requires_shared_folder():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=fake_context))


def read_json_records(folder):
    lines = [
        line
        for path in list_part_files(folder)
        for line in path.read_bytes().splitlines()
    ]
    return list(map(json.loads, lines))


def test_subject_access_writes_one_json_record_per_requester_without_card_numbers(
    spark, awkward_dir, tmp_path
):
    summary_df = subject_access_export(spark, awkward_dir, str(tmp_path)).drop(
        "total_amount"
    )
    records = read_json_records(tmp_path)
    sections = ("clients", "changes", "mails", "financials")
    assert as_multiset(summary_df) == as_multiset(
        (record["mailbox"], record["client_ids"], *map(len, map(record.get, sections)))
        for record in records
    )
    assert all(record["opt_outs"] for record in records) and "cc_n" not in json.dumps(
        records
    )
    assert spark.read.json(str(tmp_path), mode="FAILFAST").count() == len(records) > 0


def test_skewed_key_is_written_as_one_record_readable_in_parallel(spark, tmp_path):
    sizes = {"none": 0, "small": 3, "pool\t\n": 500_001}
    parent_df = make_df(spark, "who STRING, size INT", sizes.items())
    child_df = parent_df.selectExpr("who", "posexplode(array_repeat(0, size))").drop(
        "col"
    )
    small_file_conf = {
        "spark.sql.files.maxRecordsPerFile": "9",
        "spark.sql.files.maxPartitionBytes": "4m",
    }
    with settings(spark, small_file_conf):
        write_documents(
            parent_df,
            {"rows": child_df, "empty": child_df.limit(0)},
            "who",
            str(tmp_path),
        )
        reloaded_df = read_document_rows(spark, str(tmp_path), "who STRING, pos INT")
        assert reloaded_df.rdd.getNumPartitions() > 4
        assert dict(reloaded_df.groupBy("who").agg({"pos": "count"}).collect()) == sizes
    actual = [
        (record["who"], len(record["rows"]), len(record["empty"]))
        for record in read_json_records(tmp_path)
    ]
    assert as_multiset(actual) == as_multiset(
        (key, size, 0) for key, size in sizes.items()
    )


def test_groups_are_released_at_finest_k_anonymous_level(spark, tmp_path):
    quasi_ids = [("A", "x", 2023, 1)] * 10 + [
        ("A", "x", 2023, 2 + n % 2) for n in range(10)
    ]
    quasi_ids += [("A", "y", 2023 + n % 2, 1) for n in range(10)]
    quasi_ids += [("", card, 2023, 1) for card in ("x", None) * 5]
    quasi_ids += [(country, "x", 2023, 1) for country in (None, "B", "C") * 3]
    clients = [
        (n, *[None] * 3, c, datetime(*month, 1))
        for n, (c, _, *month) in enumerate(quasi_ids)
    ]
    financials = [(n, None, card, None, 1) for n, (_, card, *_) in enumerate(quasi_ids)]
    tables = {"client_records": clients * 2, "financial_records": financials * 2}
    anonymous_release(
        spark, write_tables(tmp_path / "data", tables), str(tmp_path / "out")
    )
    lines_per_file = [
        path.read_text().splitlines()[1:] for path in list_part_files(tmp_path / "out")
    ]
    assert sorted(sum(lines_per_file, [])) == [
        "1,A,x,2023-01,10,20.00",
        "2,A,x,2023,10,20.00",
        "3,A,y,,10,20.00",
        '4,"",,,10,20.00',
    ]
