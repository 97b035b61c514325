"""End-to-end tests for the CLI, from CSV input to CSV output."""

import re

import pytest

from audiencemill.catalog import JOBS
from audiencemill.cli import main
from audiencemill.sources.csv_editions import get_current_edition
from tests.support import assert_matches_sql, as_multiset

# The people and card numbers are synthetic test data.
CLIENTS_CSV = """id,first_name,email,country
1,Ann,ann@x.example,Netherlands
2,Bo,bo@x.example,United Kingdom
3,Cy,cy@x.example,UK
4,Di,di@x.example,Netherlands
"""
FINANCIALS_CSV = """id,btc_a,cc_t,cc_n
001,wallet-1,"gold, ""plus\"\"",9999000011112222
2,wallet-2,,9999000011113333
3,wallet-3,debit,9999000011114444
"""
HEADER = "client_identifier,email,country,bitcoin_address,credit_card_type"


@pytest.fixture
def extract(spark, tmp_path):
    (tmp_path / "clients.csv").write_text(CLIENTS_CSV)
    (tmp_path / "financials.csv").write_text(FINANCIALS_CSV)

    def run_extract(*args):
        return main(
            [
                *["extract", "--single_file", "--output", str(tmp_path / "out")],
                *["--clients_file", str(tmp_path / "clients.csv")],
                *["--financials_file", str(tmp_path / "financials.csv")],
                *args,
            ]
        )

    return run_extract


def read_output_lines(tmp_path):
    (part,) = (tmp_path / "out").glob("*.csv")
    header, *lines = part.read_text().splitlines()
    return [header, *sorted(lines)]


def test_extract_as_edition_retains_previous_editions(spark, extract, tmp_path):
    output = tmp_path / "out"
    for country, lines in [
        ("UK", ["3,cy@x.example,UK,wallet-3,debit"]),
        ("Atlantis", []),
    ]:
        assert extract("--as_edition", "--countries", country) == 0
        (part,) = max(output.iterdir()).glob("*.csv")
        assert part.read_text().splitlines() == [HEADER, *lines]
        assert get_current_edition(spark, str(output)).manifest["totals"][
            "row_count"
        ] == len(lines)
    assert len(list(output.glob("edition-*/*.csv"))) == 2


def test_extract_writes_output_logs_counts_and_prints_preview(
    extract, tmp_path, capsys
):
    log_file = tmp_path / "logs" / "run.log"
    assert (
        extract(
            "--countries", "Netherlands", "United Kingdom", "--log_file", str(log_file)
        )
        == 0
    )
    assert read_output_lines(tmp_path) == [
        HEADER,
        '1,ann@x.example,Netherlands,wallet-1,"gold, ""plus"""',
        "2,bo@x.example,United Kingdom,wallet-2,",
    ]
    for count in ("clients: 4", "financials: 3", "filtered: 3", "joined: 2"):
        assert count in log_file.read_text()
    assert "ann@x.example" in capsys.readouterr().err
    assert "ann@x.example" not in log_file.read_text()


def test_empty_country_list_overwrites_output_with_header_only(
    extract, tmp_path, capsys
):
    assert extract("--countries", "UK") == 0
    assert extract("--countries") == 0
    assert read_output_lines(tmp_path) == [HEADER]
    assert "joined: 0" in capsys.readouterr().err


def test_extract_uses_custom_config(extract, tmp_path):
    config = tmp_path / "config.yaml"
    config.write_text(
        "clients_columns: [first_name, id, country]\nfinancials_columns: [id, cc_t]"
    )
    assert extract("--countries", "UK", "--config", str(config)) == 0
    assert read_output_lines(tmp_path) == ["first_name,country,cc_t", "Cy,UK,debit"]


def test_invalid_input_reports_error_and_preserves_previous_output(
    extract, tmp_path, capsys
):
    assert extract("--countries", "UK") == 0
    assert (
        extract("--countries", "UK", "--clients_file", str(tmp_path / "absent.csv"))
        == 1
    )
    assert "No CSV input at" in capsys.readouterr().err
    (tmp_path / "clients.csv").write_text("id,country\n")
    assert extract("--countries", "UK") == 1
    assert "['email']" in capsys.readouterr().err
    assert len(read_output_lines(tmp_path)) == 2


@pytest.mark.parametrize(
    "command, option",
    [("extract", "--financials_file"), ("watch", "--financials_folder")],
)
def test_error_names_file_with_mismatched_header(
    spark, tmp_path, capsys, command, option
):
    (tmp_path / "clients.csv").write_text(CLIENTS_CSV)
    (tmp_path / "inbox").mkdir()
    columns = "cc_t,cc_n,amount,added_on"
    (tmp_path / "inbox" / "usual.csv").write_text(
        f"id,btc_a,{columns}\n" + "3,w,,,,\n" * 9
    )
    (tmp_path / "inbox" / "swapped.csv").write_text(f"btc_a,id,{columns}\nw,3,,,,\n")
    inputs = [
        "--clients_file",
        str(tmp_path / "clients.csv"),
        option,
        str(tmp_path / "inbox"),
    ]
    assert (
        main([command, *inputs, "--countries", "UK", "--output", str(tmp_path / "out")])
        == 1
    )
    assert re.search("same header; see .*swapped.csv", capsys.readouterr().err)


def test_watch_processes_each_file_exactly_once(spark, tmp_path, capsys):
    (tmp_path / "clients.csv").write_text(CLIENTS_CSV)
    (tmp_path / "inbox").mkdir()
    watch_args = [
        "watch",
        "--clients_file",
        str(tmp_path / "clients.csv"),
        "--countries",
        "UK",
    ]
    watch_args += ["--financials_folder", str(tmp_path / "inbox"), "--output"]
    for name in ("monday.csv", "tuesday.csv"):
        (tmp_path / "inbox" / name).write_text(
            "id,btc_a,cc_t,cc_n,amount,added_on\n3,w,debit,,,"
        )
        assert main([*watch_args, str(tmp_path / "out")]) == 0
    actual = spark.read.parquet(str(tmp_path / "out" / "table")).select(
        "email", "source_file"
    )
    assert as_multiset(actual) == as_multiset(
        [("cy@x.example", "monday.csv"), ("cy@x.example", "tuesday.csv")]
    )

    assert main([*watch_args, str(tmp_path / "inbox" / "out")]) == 1
    assert "overlaps the input" in capsys.readouterr().err


def test_extract_loads_incrementally_by_cutoff(spark, awkward_dir, tmp_path):
    job = "client_extract_incremental"
    for cutoffs in (["2024-01-01"], ["2024-07-01T00:00", "rest"]):
        run_args = ["run", job, "--data", awkward_dir, "--output", str(tmp_path)]
        assert main([*run_args, "--cut_offs", *cutoffs]) == 0
    assert_matches_sql(spark.read.parquet(str(tmp_path)), JOBS[job], awkward_dir)


@pytest.mark.parametrize("job", ["stage_row_counts", "client_history"])
def test_runs_job_by_name(spark, awkward_dir, tmp_path, job):
    assert main(["run", job, "--data", awkward_dir, "--output", str(tmp_path)]) == 0
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == JOBS[job](spark, awkward_dir).count()
    )


def test_run_forwards_supported_options_and_rejects_others(
    spark, awkward_dir, tmp_path, capsys
):
    # This is a dummy secret for testing.
    (tmp_path / "secret").write_text("correct-horse\n")
    options = [
        "--data",
        awkward_dir,
        "--output",
        str(tmp_path / "out"),
        "--countries",
        "France",
    ]
    secret_args = ["--secret_file", str(tmp_path / "secret")]
    assert main(["run", "pseudonymised_extract", *options, *secret_args]) == 0
    expected = JOBS["pseudonymised_extract"](
        spark, awkward_dir, secret="correct-horse", countries=["France"]
    )
    assert {row.country for row in expected.collect()} == {"France"}
    assert as_multiset(spark.read.parquet(str(tmp_path / "out"))) == as_multiset(
        expected
    )

    assert main(["run", "column_profile", *options]) == 1
    assert "does not take --countries" in capsys.readouterr().err


def test_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_staged_extract_writes_same_output(extract, tmp_path):
    assert extract("--countries", "UK", "--staged") == 0
    assert read_output_lines(tmp_path) == [HEADER, "3,cy@x.example,UK,wallet-3,debit"]


def test_normalise_writes_canonical_csv(spark, tmp_path):
    source = tmp_path / "export.csv"
    output = tmp_path / "out"
    source.write_text("n;share;at\n007;.5E-1;2024-01-01 05:30+0530\n")
    paths = ["--source", str(source), "--output", str(output)]
    assert main(["normalise", *paths, "--separator", ";", "--single_file"]) == 0
    assert read_output_lines(tmp_path) == [
        "n,share,at",
        "7,0.05,2024-01-01T00:00:00.000000Z",
    ]


def test_country_without_clients_writes_single_header_only_file(
    extract, tmp_path, capsys
):
    assert extract("--countries", "Atlantis") == 0
    assert (
        read_output_lines(tmp_path) == [HEADER]
        and "joined: 0" in capsys.readouterr().err
    )
