"""CSV type inference is lossless, and inferred types round-trip through this library's CSV output."""

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from audiencemill.jobs.intake.branches import column_types
from audiencemill.jobs.intake.normalise import normalise_csv
from audiencemill.sources.csv_files import (
    ALL_TYPES,
    read_csv,
    profile_column_types,
    write_csv,
)
from tests.support import as_multiset, make_df
from tests.support import settings as spark_settings

HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, suppress_health_check=list(HealthCheck)
)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
DATETIMES = st.datetimes(datetime(1, 1, 2), datetime(9999, 12, 30))
UTC_OFFSETS = st.integers(-14 * 60, 14 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)


@pytest.fixture(autouse=True)
def away_from_utc(spark):
    with spark_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        yield


def to_epoch_micros(dt):
    return (dt - EPOCH) // timedelta(microseconds=1)


def write_columns(folder, columns):
    """Write a CSV file with one column per list of strings, padding shorter ones with empty fields."""
    num_rows = max(map(len, columns))
    rows = zip(
        *[
            [f"c{n}", *values, *[""] * (num_rows - len(values))]
            for n, values in enumerate(columns)
        ]
    )
    (folder / "a.csv").write_text("".join(",".join(row) + "\n" for row in rows))
    return str(folder / "a.csv")


def test_infers_first_lossless_type(spark, tmp_path):
    expected = {
        ("1.0E-4", ".5", "-.05000", "5.", "1e+0005", "7", "0e-999"): "double",
        ("1.5", "NaN", "-Infinity", "inf"): "double",
        ("12e345",): "string",
        ("1e-999",): "string",
        ("9" * 400,): "string",
        ("1e",): "string",
        (".",): "string",
        (
            "2024-01-01T10:00",
            "2024-01-01 10:00:00.123456000",
            "2024-01-01",
        ): "timestamp_ntz",
        ("2024-01-01T10:00:00Z", "2024-01-01 10:00", "2024-01-01"): "timestamp",
        ("2024-01-01T10:00:00.1234567Z",): "string",
        ("2024-01-01T10:00:00+25:00",): "string",
        ("2024-02-30T10:00:00Z",): "string",
        ("2024-01-01T10:00:00 CET",): "string",
        ("2024-01-01T10:00:00Z", "1.5"): "string",
    }
    df = read_csv(spark, write_columns(tmp_path, expected), inferred=ALL_TYPES)
    assert dict(zip(expected, dict(df.dtypes).values())) == expected
    assert list(df.agg(*map(F.count, df.columns)).first()) == list(map(len, expected))
    assert as_multiset(df.select("c0")) == as_multiset(
        zip([1e-4, 0.5, -0.05, 5.0, 1e5, 7.0, 0.0])
    )


def test_equivalent_timestamp_formats_parse_to_same_instant(spark, tmp_path):
    timestamps = [
        *["2024-03-10T00:00:00Z", "2024-03-10 00:00:00.0 UTC", "2024-03-10T00:00Z"],
        *[
            "2024-03-10T05:30:00+05:30",
            "2024-03-10 05:30:00 +0530",
            "2024-03-09T16:00-08",
        ],
        *["2024-03-10 00:00:00", "2024-03-10"],
    ]
    path = write_columns(tmp_path, [timestamps])
    midnight = datetime(2024, 3, 10)
    inferred_df = read_csv(spark, path, inferred=ALL_TYPES).select(F.unix_micros("c0"))
    assert as_multiset(inferred_df) == {
        (to_epoch_micros(midnight.replace(tzinfo=timezone.utc)),): len(timestamps)
    }
    assert as_multiset(read_csv(spark, path, types={"c0": "timestamp"})) == {
        (midnight,): len(timestamps)
    }


@HYPOTHESIS_SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.floats(), DATETIMES, DATETIMES), min_size=60, max_size=100
    )
)
def test_doubles_and_timestamps_round_trip_with_their_types(spark, tmp_path, rows):
    rows = [
        (x, local, to_epoch_micros(utc.replace(tzinfo=timezone.utc)))
        for x, local, utc in rows
    ]
    rows += [
        (number, *rows[0][1:]) for number in (12345678.9, 0.0001, -0.0, 5e-324, 1.7e308)
    ]
    raw_rows = [(number, local.isoformat(), instant) for number, local, instant in rows]
    df = make_df(
        spark, "number DOUBLE, local STRING, instant BIGINT", raw_rows
    ).withColumns(
        {
            "local": F.col("local").cast("timestamp_ntz"),
            "instant": F.timestamp_micros("instant"),
        }
    )
    write_csv(df, str(tmp_path / "out"), overwrite=True)

    reloaded_df = read_csv(spark, str(tmp_path / "out"), inferred=ALL_TYPES)
    assert reloaded_df.dtypes == df.dtypes
    actual = reloaded_df.withColumn("instant", F.unix_micros("instant")).collect()
    assert as_multiset(
        (repr(number), *times) for number, *times in actual
    ) == as_multiset((repr(number), *times) for number, *times in rows)


@HYPOTHESIS_SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.floats(allow_nan=False), DATETIMES, UTC_OFFSETS), min_size=40
    )
)
def test_normalise_csv_preserves_values_and_writes_utc(spark, tmp_path, rows):
    rows = [(number, time.replace(tzinfo=zone)) for number, time, zone in rows]
    columns = [
        [f"{number:.17e}" for number, _ in rows],
        [time.isoformat() for _, time in rows],
    ]
    run = normalise_csv(spark, write_columns(tmp_path, columns), str(tmp_path / "out"))

    assert run.source_types == run.written_types == {"c0": "double", "c1": "timestamp"}
    actual = run.rows.select("c0", F.unix_micros("c1")).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (number, to_epoch_micros(time)) for number, time in rows
    )
    for part_file in (tmp_path / "out").glob("*.csv"):
        assert all(
            line.endswith("Z") for line in part_file.read_text().splitlines()[1:]
        )


def test_column_profile_counts_values_per_type(spark, tmp_path):
    path = write_columns(tmp_path, [["1", "2", "5000000000", "n/a"], ["1", "1e3"], []])
    assert as_multiset(
        profile_column_types(read_csv(spark, path, types={}))
    ) == as_multiset(
        [
            (1, "c0", "string", "int", 2),
            (1, "c0", "string", "bigint", 1),
            (1, "c0", "string", "string", 1),
            (2, "c1", "double", "int", 1),
            (2, "c1", "double", "double", 1),
            (2, "c1", "double", None, 2),
            (3, "c2", "string", None, 4),
        ]
    )


def test_branch_report_infers_double_only_for_plain_decimals(spark):
    lines = [
        ("a", n, line, None) for n, line in enumerate(["a,b,c,d", "1.5,1e3,.5,NaN"], 1)
    ]
    schema = (
        "file_name STRING, line_no BIGINT, line_text STRING, delivered_at TIMESTAMP_NTZ"
    )
    actual = column_types(make_df(spark, schema, lines)).orderBy("column_no").collect()
    assert [row.inferred_type for row in actual] == [
        "double",
        "string",
        "string",
        "string",
    ]


def test_rejects_unknown_type(spark, tmp_path):
    with pytest.raises(ValueError, match="money"):
        read_csv(spark, write_columns(tmp_path, [["1"]]), inferred=["money"])
