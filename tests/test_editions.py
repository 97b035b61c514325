"""Tests for CSV editions: lossless round trips, atomic publishing and corruption detection."""

import csv
import json
import shutil
import zlib
from pathlib import Path

import pytest
from hypothesis import given, strategies
from hypothesis import settings as examples
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from audiencemill.cli import main
from audiencemill.sources import csv_editions
from audiencemill.sources.csv_editions import (
    MANIFEST_FILE,
    CorruptEditionError,
    Edition,
    get_current_edition,
    publish_edition,
)
from tests.support import (
    as_multiset,
    counting_actions,
    list_part_files,
    make_df,
    settings,
    stopping_at,
)

# Each publish step, the call number to crash on, and whether the rows are written by then.
CRASH_POINTS = [
    (DataFrameWriter, "csv", 1, False),
    (csv_editions, "write_text", 1, False),
    (Edition, "verify", 1, True),
    (csv_editions, "write_text", 2, True),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t",
    '"',
    '""',
    "\\",
    "#",
    "a,b",
    "\n",
    "\r",
    "\r\n",
    "\0",
    "null",
    "確認😀",
]
LITERALS_BY_TYPE = {
    "tiny": "-128Y",
    "long": "-9223372036854775807L - 1",
    "money": "0.000000000000000000000000000001BD",
    "single": "float(1.1)",
    "double": "4.9E-324",
    "flag": "false",
    "day": "DATE'0001-01-01'",
    "local": "TIMESTAMP_NTZ'2024-03-31 02:30:00.000001'",
    "instant": "TIMESTAMP'2024-10-27 01:30:00.123456Z'",
    "wait": "INTERVAL '-1 02:03:04.000005' DAY TO SECOND",
    "bytes": "X'00FF2C0A'",
    "no_bytes": "X''",
    "nothing": "NULL",
    "a.b, c": "array('', NULL, 'x\"y\\n')",
    "no_items": "slice(array(1), 1, 0)",
    "limits": "array(double('inf'), double('-inf'), double('nan'), -0.0D, 1.7976931348623157E308)",
    "by_day": "map(DATE'2024-02-29', array(named_struct('at', TIMESTAMP'2024-01-01 00:00:00.5Z')))",
    "record": "named_struct('raw', X'01', 'inner', if(false, struct(1 AS n), NULL), 'sum', 1.50BD)",
}


def make_numbers_df(spark, count):
    return spark.range(count, numPartitions=2).withColumn(
        "square", F.col("id") * F.col("id")
    )


def make_failing_df(spark):
    return make_numbers_df(spark, 1).filter(F.raise_error("was computed").isNull())


def tamper_with_file(path, transform):
    """Modify a file and delete its CRC file, simulating storage without built-in checksums."""
    path.write_text(transform(path.read_text()))
    path.with_name(f".{path.name}.crc").unlink()


def test_all_types_round_trip_across_time_zones(spark, tmp_path):
    columns = [
        F.when(F.col("id") == 0, F.expr(sql)).alias(n)
        for n, sql in LITERALS_BY_TYPE.items()
    ]
    df = spark.range(2).select(*columns)
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Amsterdam"}):
        publish_edition(df, str(tmp_path))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        actual = get_current_edition(spark, str(tmp_path)).rows()
        assert actual.dtypes == df.dtypes
        assert sorted(map(repr, actual.collect())) == sorted(map(repr, df.collect()))


@examples(max_examples=3, deadline=None, database=None)
@given(strategies.lists(strategies.text(), min_size=30, max_size=60))
def test_arbitrary_text_round_trips_in_string_and_array_columns(
    spark, tmp_path_factory, texts
):
    rows = [(text, [text], text) for text in [*EDGE_CASE_TEXTS, r"\N", *texts]]
    df = make_df(spark, "first STRING, listed ARRAY<STRING>, last STRING", rows)
    assert as_multiset(
        publish_edition(df, str(tmp_path_factory.mktemp("out"))).rows()
    ) == as_multiset(rows)


def test_single_column_preserves_null_and_blank_rows(spark, tmp_path):
    edition = publish_edition(
        make_df(spark, "only STRING", zip(EDGE_CASE_TEXTS)), str(tmp_path)
    )
    assert as_multiset(edition.rows()) == as_multiset(zip(EDGE_CASE_TEXTS))


def test_manifest_totals_can_be_verified_without_spark(spark, tmp_path):
    rows = [(1, 'é, "x"\n'), (2, None), (2, None), (None, "y")]
    edition_dir = Path(
        publish_edition(make_df(spark, "n INT, t STRING", rows), str(tmp_path)).folder
    )
    crcs = []
    for path in list_part_files(edition_dir):
        with path.open(encoding="utf-8", newline="") as file:
            _, *lines = csv.reader(file)
        crcs += [
            [zlib.crc32(text.encode()) if text else "" for text in line]
            for line in lines
        ]
    assert json.loads((edition_dir / MANIFEST_FILE).read_text())["totals"] == {
        "row_count": 4,
        "row_checksum": sum(
            zlib.crc32(",".join(map(str, row)).encode()) for row in crcs
        ),
        "columns": [
            {
                "name": name,
                "value_count": count,
                "checksum": sum(filter(None, column_crcs)),
            }
            for name, count, column_crcs in zip("nt", (3, 2), zip(*crcs))
        ],
    }


@pytest.mark.parametrize("owner, step, call, written", CRASH_POINTS)
def test_crash_at_any_step_preserves_previous_edition_and_retry_resumes(
    spark, tmp_path, owner, step, call, written
):
    output = str(tmp_path)
    previous_df = publish_edition(make_numbers_df(spark, 3), output, "monday").rows()
    with stopping_at(owner, step, call):
        publish_edition(make_numbers_df(spark, 5), output, "tuesday")
    assert get_current_edition(spark, output).manifest["label"] == "monday"

    paths_before = set(tmp_path.rglob("*"))
    publish_edition(
        make_failing_df(spark) if written else make_numbers_df(spark, 5),
        output,
        "tuesday",
    )
    assert as_multiset(get_current_edition(spark, output).rows()) == as_multiset(
        (n, n * n) for n in range(5)
    )
    assert len(previous_df.collect()) == 3 and paths_before <= set(tmp_path.rglob("*"))
    assert (
        publish_edition(make_failing_df(spark), output, "monday").manifest["number"]
        == 1
    )


@pytest.mark.parametrize("lost", ["part-00000*", MANIFEST_FILE])
def test_interrupted_edition_with_truncated_file_is_rewritten(spark, tmp_path, lost):
    with stopping_at(Edition, "verify"):
        publish_edition(make_numbers_df(spark, 8), str(tmp_path), "monday")
    tamper_with_file(next(tmp_path.rglob(lost)), lambda text: text[:-8])
    edition = publish_edition(make_numbers_df(spark, 8), str(tmp_path), "monday")
    assert edition.manifest["number"] == 2 and len(edition.rows().collect()) == 8


def test_values_that_cannot_round_trip_are_not_published(spark, tmp_path):
    # These bytes are deliberately invalid UTF-8.
    invalid_utf8_df = make_numbers_df(spark, 2).withColumn(
        "note", F.expr("CAST(X'C328' AS STRING)")
    )
    null_marker_df = make_df(spark, "note STRING", [(r"\N",), (None,)])
    for df in (invalid_utf8_df, null_marker_df):
        with pytest.raises(CorruptEditionError, match=r"other values in \['note'\]"):
            publish_edition(df, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="No released edition"):
        get_current_edition(spark, str(tmp_path))
    assert as_multiset(
        publish_edition(null_marker_df, str(tmp_path), null_text="-").rows()
    ) == as_multiset(null_marker_df)


@pytest.mark.parametrize(
    "damage, message",
    [
        (Path.unlink, "2 rows instead of 4"),
        (
            lambda path: shutil.copy(path, path.with_name("again.csv")),
            "6 rows instead of 4",
        ),
        (
            lambda path: tamper_with_file(path, lambda t: t.replace("9", "8")),
            "other values in ['square']",
        ),
        (
            lambda path: tamper_with_file(path, lambda _: "id,square\n2,9\n3,4\n"),
            "in the wrong rows",
        ),
        (
            lambda path: tamper_with_file(path, lambda t: t.replace("square", "cube")),
            "same header",
        ),
        (lambda path: path.with_name(MANIFEST_FILE).unlink(), "no readable manifest"),
    ],
)
def test_verify_reports_corruption_after_publish(
    spark, tmp_path, capsys, damage, message
):
    publish_edition(make_numbers_df(spark, 4), str(tmp_path))
    damage(max(list_part_files(tmp_path)))
    assert main(["verify", str(tmp_path)]) == 1
    assert message in capsys.readouterr().err


def test_publishing_small_compressed_files_takes_one_write_and_one_read(
    spark, tmp_path
):
    with counting_actions(spark) as plans:
        publish_edition(
            make_numbers_df(spark, 20),
            str(tmp_path),
            rows_per_file=4,
            compression="gzip",
        )
        actual = get_current_edition(spark, str(tmp_path)).rows()
    assert len(plans) == 2 and as_multiset(actual) == as_multiset(
        (n, n * n) for n in range(20)
    )
    assert [path.suffix for path in list_part_files(tmp_path)] == [".gz"] * 6
    assert main(["verify", str(tmp_path)]) == 0


@pytest.mark.parametrize(
    "extra, message", [("id AS ID", "twice"), ("parse_json('1')", "variant")]
)
def test_unsupported_schema_is_rejected_before_writing(spark, tmp_path, extra, message):
    with pytest.raises(ValueError, match=message):
        publish_edition(spark.range(1).selectExpr("id", extra), str(tmp_path))
    assert not list(tmp_path.iterdir())
