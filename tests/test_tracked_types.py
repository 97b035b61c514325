"""Incremental, per-file schema inference matches inference over the whole folder."""

import pytest

from audiencemill.sources.csv_files import ALL_TYPES, read_csv
from audiencemill.streaming.csv_types import read_tracked_csv, track_types
from tests.support import as_multiset

HEADER = ["id", "net.amount", "paid at", "note"]


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


def write_csv_file(folder, name, *lines, header=HEADER):
    (folder / name).write_text("\n".join([",".join(header), *lines, ""]))


def test_new_file_widens_column_types(spark, folder, tmp_path):
    batches = [
        ("1,5,2024-01-31,", ["int", "int", "date", "string"]),
        (
            "3000000000,1E-4,2024-02-01T10:00+02,true",
            ["bigint", "double", "timestamp", "boolean"],
        ),
    ]
    for file_index, (line, expected_types) in enumerate(batches):
        write_csv_file(folder, f"{file_index}.csv", line)
        tracked_df = read_tracked_csv(
            spark, str(folder), str(tmp_path / "types"), ALL_TYPES
        )
        assert tracked_df.dtypes == list(zip(HEADER, expected_types))
    assert as_multiset(tracked_df) == as_multiset(
        read_csv(spark, str(folder), inferred=ALL_TYPES)
    )


def test_modified_file_is_not_rescanned_and_raises_on_type_mismatch(
    spark, folder, tmp_path
):
    output = str(tmp_path / "types")
    write_csv_file(folder, "a.csv", "1,.5,,x")
    track_types(spark, str(folder), HEADER, output)
    # The non-numeric id is synthetic test data. Rescanning it would widen the column to string.
    write_csv_file(folder, "a.csv", "C-17,.5,,x")
    write_csv_file(folder, "b.csv", "2,.5,,x")
    tracked_df = read_tracked_csv(spark, str(folder), output)
    assert tracked_df.dtypes[0] == ("id", "int")
    with pytest.raises(Exception, match="a file has changed"):
        tracked_df.collect()


def test_header_mismatch_error_includes_file_name(spark, folder, tmp_path):
    write_csv_file(folder, "turned.csv", "x,,.5,1", header=HEADER[::-1])
    with pytest.raises(ValueError, match="turned.csv"):
        track_types(spark, str(folder), HEADER, str(tmp_path / "types"))


def test_rejects_output_path_inside_input_folder(spark, folder):
    with pytest.raises(ValueError, match="overlaps"):
        track_types(spark, str(folder), HEADER, str(folder / "types"))
