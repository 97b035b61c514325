"""Mixed-layout CSV parsing, checked against Python's CSV reader and hand-written expectations."""

import csv
import gzip
import os
import random
from datetime import date, datetime

import pytest

from audiencemill.cli import main
from audiencemill.jobs.intake.mixed_layouts import csv_scan_mixed_layouts
from audiencemill.sources import mixed_csv
from audiencemill.sources.csv_editions import get_current_edition
from audiencemill.sources.mixed_csv import MixedCsvParser, read_numbered_lines
from tests.support import as_multiset, counting_actions, make_df, read_rows, settings

PARSERS = {
    "string": str,
    "int": int,
    "bigint": int,
    "decimal(38,0)": int,
    "double": float,
    "date": date.fromisoformat,
    "boolean": lambda text: {"true": True, "false": False}[text.lower()],
}


def make_archive_df(spark, **files):
    rows = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    return make_df(spark, "file_name STRING, line_no BIGINT, line_text STRING", rows)


def reference_parse_records(lines):
    headers = {
        line["file_name"]: line["line_text"] for line in lines if line["line_no"] == 1
    }
    for line in lines:
        header = headers[line["file_name"]].lower().replace("email_address", "email")
        separator = max(",;", key=header.count)
        names = [name.strip(" \N{BYTE ORDER MARK}") for name in header.split(separator)]
        names = [
            name + "_2" * (name in names[:index]) for index, name in enumerate(names)
        ]
        try:
            (fields,) = csv.reader(
                [line["line_text"]], delimiter=separator, strict=True
            )
        except csv.Error:
            continue
        if line["line_no"] > 1 and len(fields) == len(names):
            yield line["file_name"], line["line_no"], dict(zip(names, fields))


def test_branch_file_parsing_matches_python_csv_reader(spark, sample_dir):
    df = csv_scan_mixed_layouts(spark, sample_dir)
    records = list(reference_parse_records(read_rows(sample_dir, "branch_csv_lines")))
    types = dict(df.dtypes[2:])
    assert types.keys() >= {name for _, _, values in records for name in values}
    assert as_multiset(df) == as_multiset(
        (
            *origin,
            *[PARSERS[types[n]](values[n]) if values.get(n) else None for n in types],
        )
        for *origin, values in records
    )


def test_unions_columns_by_name_and_infers_types_across_files(spark, either_size):
    lines_df = make_archive_df(
        spark,
        a=['\ufeff ID ,Score,"a;b;c;d"', "007,1,x;y", "", "007,1,x;y", '1,"2,x', "1,2"],
        b=["joined;points;id", '2024-02-29;"1.5E1";5000000000', ";;"],
        c=["id\tid\t\tsource_file", '1\t2\t"x\t""y"""\tz'],
        d=["active|id", "TRUE|3"],
        blank=["  ", "1"],
        broken=['"id', "1"],
        unclear=["x,x,x_2", "1,2,3"],
    )
    parser = MixedCsvParser(lines_df, {"Points": "score"})
    df = parser.rows()
    assert dict(df.dtypes[2:]) == {
        **{
            "active": "boolean",
            "id": "bigint",
            "joined": "date",
            "id_2": "int",
            "score": "double",
        },
        **dict.fromkeys(["a;b;c;d", "column_3", "source_file_2"], "string"),
    }
    actual = {
        row[:2]: {n: v for n, v in zip(df.columns[2:], row[2:]) if v is not None}
        for row in df.collect()
    }
    assert actual == {
        ("a", 2): {"id": 7, "score": 1.0, "a;b;c;d": "x;y"},
        ("a", 4): {"id": 7, "score": 1.0, "a;b;c;d": "x;y"},
        ("b", 2): {"id": 5_000_000_000, "score": 15.0, "joined": date(2024, 2, 29)},
        ("b", 3): {},
        ("c", 2): {"id": 1, "id_2": 2, "column_3": 'x\t"y"', "source_file_2": "z"},
        ("d", 2): {"id": 3, "active": True},
    }
    assert as_multiset(parser.rejected().drop("line_text")) == as_multiset(
        [("a", 5, "bad_quoting"), ("a", 6, "bad_field_count")]
        + [(name, 2, "bad_header") for name in ("blank", "broken", "unclear")]
    )


def test_selected_columns_with_declared_types_skip_inference(spark):
    parser = MixedCsvParser(
        make_archive_df(spark, a=["id,note,secret", "n/a,007,s"], b=["note,id", "8,9"])
    )
    with counting_actions(spark) as plans:
        df = parser.rows(["note", "ID"], {"id": "bigint"})
    assert len(plans) == 1 and as_multiset(df) == as_multiset(
        [("a", 2, "007", None), ("b", 2, "8", 9)]
    )
    with pytest.raises(ValueError, match="Unknown columns"):
        parser.rows(["email"])


def test_invalid_input_raises_descriptive_errors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(mixed_csv, "MOST_COLUMNS", 3)
    lines_df = make_archive_df(spark, a=["1,2"], b=["3,4"])
    with pytest.raises(ValueError, match="have a header"):
        MixedCsvParser(lines_df).rows()
    with pytest.raises(ValueError, match="one character"):
        MixedCsvParser(lines_df, separators=["::"])
    with pytest.raises(FileNotFoundError, match="No CSV input"):
        read_numbered_lines(spark, str(tmp_path / "missing"))


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, either_size):
    rng, expected = random.Random(1), []
    (tmp_path / "deeper").mkdir()
    for name, line_ending, codec in [
        ("a b+c%20é.csv", "\n", bytes),
        ("deeper/a b+c%20é.csv", "\r\n", bytes),
        ("packed.csv.gz", "\n", gzip.compress),
    ]:
        lines = [
            f"é{n}" * rng.choice([0, 1, 1, 1, 5, 5, 20, 700]) for n in range(60)
        ] + ["last"]
        (tmp_path / name).write_bytes(codec(line_ending.join(lines).encode()))
        os.utime(tmp_path / name, (86_400, 86_400))
        expected += [
            (name, n, line, datetime(1970, 1, 2)) for n, line in enumerate(lines, 1)
        ]
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, small_split_conf):
        assert spark.read.text(str(tmp_path / "deeper")).rdd.getNumPartitions() > 5
        numbered_df = read_numbered_lines(spark, str(tmp_path))
    assert as_multiset(numbered_df) == as_multiset(expected)


def test_cli_combines_plain_csv_files(spark, tmp_path):
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    source.mkdir()
    (source / "a.csv").write_text("id,mail\n1,a@x.example\n2\n")
    (source / "b.csv").write_text("Email;ID\nb@x.example;3\n")
    (source / "empty.csv").touch()
    command = [
        "combine",
        "--source",
        str(source),
        "--alias",
        "mail",
        "email",
        "--output",
    ]
    assert main([*command, str(source / "inside")]) == 1
    assert main([*command, output]) == 0
    valid_df, rejected_df = (
        get_current_edition(spark, f"{output}/{n}").rows() for n in ("rows", "rejected")
    )
    assert as_multiset(valid_df) == as_multiset(
        [("a.csv", 2, "a@x.example", 1), ("b.csv", 2, "b@x.example", 3)]
    )
    assert as_multiset(rejected_df) == as_multiset(
        [("a.csv", 3, "bad_field_count", "2")]
    )
