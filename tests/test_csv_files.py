"""Tests for reading and writing CSV files."""

import csv
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from audiencemill.functions.csv_lines import split_fields, clear_field
from audiencemill.functions.text_types import parse_as
from audiencemill.sources.csv_files import (
    ALL_TYPES,
    publish_csv,
    read_csv,
    read_csv_with_expected_types,
    write_csv,
)
from audiencemill.sources.deliveries import restore_files
from tests.support import as_multiset, make_df
from tests.support import settings as spark_settings

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, suppress_health_check=list(HealthCheck)
)
SPECIAL_CHAR_TEXT = st.text(
    st.sampled_from(list("a ,\"\\#'\t\r\n\x00é😀 ")), max_size=6
)


def read_csv_parts(directory):
    """Parse each CSV file in the directory with Python's ``csv`` module."""
    files = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            files.append(list(csv.reader(file)))
    return files


def test_infers_narrowest_type_that_fits_all_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "small,large,number,day,text,nothing\n00101,1,1,2024-02-29,1,\n-5,5000000000,2.5,,x,\n"
    )
    df = read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        "int",
        "bigint",
        "double",
        "date",
        *["string"] * 2,
    ]
    assert as_multiset(df) == as_multiset(
        [
            (101, 1, 1.0, date(2024, 2, 29), "1", None),
            (-5, 5000000000, 2.5, None, "x", None),
        ]
    )


def test_extended_type_inference_preserves_precision_and_local_time(spark, tmp_path):
    max_decimal, decimal_overflow = 10**38 - 1, 10**38
    (tmp_path / "a.csv").write_text(
        "flag,wide,too_wide,at,no_time\n"
        f"TRUE,{max_decimal},{decimal_overflow},2024-03-31 02:30:00.123456,2024-03-31 25:00:00\n"
        "false,-01,1,2024-02-29,\n"
    )
    with spark_settings(spark, {"spark.sql.session.timeZone": "Europe/Amsterdam"}):
        df = read_csv(spark, str(tmp_path), inferred=ALL_TYPES)
        assert as_multiset(df) == as_multiset(
            [
                (
                    True,
                    max_decimal,
                    1e38,
                    datetime(2024, 3, 31, 2, 30, 0, 123456),
                    "2024-03-31 25:00:00",
                ),
                (False, -1, 1.0, datetime(2024, 2, 29), None),
            ]
        )
    dtypes = [dtype for _, dtype in df.dtypes]
    assert dtypes == ["boolean", "decimal(38,0)", "double", "timestamp_ntz", "string"]


def test_clear_field_handles_valid_and_malformed_quoting(spark):
    expected = {
        "a,b,secret,d": "a,b,,d",
        '"a,""1""",b"c,"sec,ret"': '"a,""1""",b"c,',
        "a,b": "a,b",
        " ": " ",
        'a,b,c,"broken': 'a,b,,"broken',
        'a,"broken,secret': "a,,",
        'a,b,"secret,d': "a,b,,",
    }
    cleared = make_df(spark, "line STRING", zip(expected)).select(
        "line", clear_field("line", 2)
    )
    assert dict(cleared.collect()) == expected


def test_archived_tab_only_line_is_read_as_record(spark, tmp_path):
    lines = [("a", n, line) for n, line in enumerate(["x,y", "\t", "  ", "1,2"], 1)]
    archive = make_df(
        spark, "file_name STRING, line_no BIGINT, line_text STRING", lines
    )
    restore_files(archive, str(tmp_path))
    assert as_multiset(read_csv(spark, str(tmp_path), types={})) == as_multiset(
        [("\t", None), ("1", "2")]
    )


def test_header_only_file_returns_string_columns_and_no_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,email\n")
    df = read_csv(spark, str(tmp_path / "a.csv"))
    assert (df.dtypes, df.count()) == ([("id", "string"), ("email", "string")], 0)


def test_pads_short_rows_truncates_long_rows_and_skips_blank_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b,c\n00101\n\n  \n1, x ,"y ""z""",surplus\n')
    df = read_csv(spark, str(tmp_path), ["c", "A", "b"], types={})
    assert df.columns == ["c", "A", "b"]
    assert as_multiset(df) == as_multiset(
        [(None, "00101", None), ('y "z"', "1", " x ")]
    )


def test_enforces_expected_types_on_schema_drift(spark, tmp_path, caplog):
    (tmp_path / "a.csv").write_text("id,code,n\nn/a,007,1\n8,008,2\n")
    df = read_csv_with_expected_types(
        spark, str(tmp_path), {"id": "bigint", "code": "string"}
    )
    assert as_multiset(df) == as_multiset([(None, "007", 1), (8, "008", 2)])
    assert "id looks like string" in caplog.text


def test_missing_path_or_column_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_csv(spark, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text("id\n1\n")
    with pytest.raises(ValueError, match="email"):
        read_csv(spark, str(tmp_path), ["id", "email"])


def test_mismatched_headers_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,email\n1,x\n")
    (tmp_path / "b.csv").write_text("email,id\nx,1\n")
    with pytest.raises(ValueError, match="same header"):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize(
    "kind, texts, values",
    [
        ("bigint", ["007", "+7", "-0", " 7", "7\n", "7.0", "٧", str(2**63)], [7, 7, 0]),
        (
            "decimal(4,2)",
            ["1.005", "-1.005", "99.995", "1,0"],
            [Decimal("1.01"), Decimal("-1.01")],
        ),
        ("double", ["1e3", ".5", "1.5d", "NaN"], [1000.0, 0.5]),
        (
            "date",
            ["2024-02-29", "2023-02-29", "2024-2-9", "0000-01-01"],
            [date(2024, 2, 29)],
        ),
    ],
)
def test_parse_as_accepts_only_strict_formats(spark, kind, texts, values):
    parsed = make_df(spark, "t STRING", zip(texts)).select(parse_as(F.col("t"), kind))
    assert [row[0] for row in parsed.collect()] == values + [None] * (
        len(texts) - len(values)
    )


@HYPOTHESIS_SETTINGS
@given(
    rows=st.lists(
        st.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT), min_size=30, max_size=60
    )
)
def test_special_characters_round_trip_through_spark_and_python_readers(
    spark, tmp_path, rows
):
    published_df = publish_csv(
        make_df(spark, "a STRING, b STRING", rows), str(tmp_path / "out")
    )
    assert as_multiset(published_df) == as_multiset(
        [(a or None, b or None) for a, b in rows]
    )
    parts = read_csv_parts(tmp_path / "out")
    assert all(part[0] == ["a", "b"] for part in parts)
    assert as_multiset(row for part in parts for row in part[1:]) == as_multiset(rows)


def test_timestamps_keep_microsecond_precision(spark, tmp_path):
    rows = [(2**63 - 1, datetime(2024, 3, 31, 2, 30, 0, 123456)), (None, None)]
    df = make_df(spark, "id BIGINT, at TIMESTAMP_NTZ", rows)
    assert as_multiset(publish_csv(df, str(tmp_path / "out"))) == as_multiset(rows)


@pytest.mark.parametrize("rows", [0, 50])
def test_single_file_has_header_even_when_empty(spark, tmp_path, rows):
    write_csv(
        spark.range(rows, numPartitions=4), str(tmp_path / "out"), single_file=True
    )
    (part,) = read_csv_parts(tmp_path / "out")
    assert (part[0], len(part)) == (["id"], rows + 1)


def test_overwrites_only_previous_output(spark, tmp_path):
    write_csv(spark.range(3), str(tmp_path / "out"))
    with pytest.raises(Exception, match="already exists"):
        write_csv(spark.range(3), str(tmp_path / "out"))
    assert publish_csv(spark.range(2), str(tmp_path / "out")).count() == 2

    (tmp_path / "out" / "thesis.txt").write_text("years of work")
    for path in (tmp_path / "out", tmp_path / "out" / "thesis.txt"):
        with pytest.raises(FileExistsError):
            publish_csv(spark.range(2), str(path))
    assert (tmp_path / "out" / "thesis.txt").exists()


@HYPOTHESIS_SETTINGS
@given(
    lines=st.lists(st.text(st.sampled_from(list('a ,""é')), min_size=1), min_size=40)
)
def test_split_fields_matches_strict_csv_parser(spark, lines):
    def parse_strict(line):
        try:
            fields = next(csv.reader([line], strict=True))
        except csv.Error:
            return None
        # Python's reader accepts a quote inside an unquoted field; RFC 4180 does not.
        remaining = line + ","
        for field in fields:
            raw_field = (
                '"' + field.replace('"', '""') + '"' if remaining[0] == '"' else field
            )
            if remaining[0] != '"' and '"' in field:
                return None
            remaining = remaining[len(raw_field) + 1 :]
        return fields

    actual = make_df(spark, "line STRING", zip(lines)).select(
        "line", split_fields("line")
    )
    assert as_multiset(actual) == as_multiset(
        [(line, parse_strict(line)) for line in lines]
    )


def test_restore_is_idempotent_and_writes_header_to_each_chunk(spark, tmp_path):
    def make_archive_df(*names):
        rows = [
            (name, n, "h" if n == 1 else f"{name}{n}")
            for name in names
            for n in range(1, 12)
        ]
        return make_df(
            spark, "file_name STRING, line_no BIGINT, line_text STRING", rows
        )

    restore_files(make_archive_df("a"), str(tmp_path), lines_per_piece=4)
    restore_files(make_archive_df("a", "b"), str(tmp_path), lines_per_piece=4)
    for name in "ab":
        chunks = [
            p.read_text().split() for p in sorted(tmp_path.glob(f"*={name}/*/part-*"))
        ]
        assert [chunk[0] for chunk in chunks] == ["h"] * 3
        assert [line for chunk in chunks for line in chunk[1:]] == [
            f"{name}{n}" for n in range(2, 12)
        ]
