"""Overwrites replace only output owned by this library, and only once the new output is complete."""

import shutil

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from audiencemill.jobs.extract.scrub import client_extract_scrubbed
from audiencemill.sources import files, outputs
from audiencemill.sources.csv_files import publish_csv, read_written_csv, write_csv
from audiencemill.sources.tables import (
    publish_table,
    read_published_table,
    rewrite_table,
)
from tests.support import (
    as_multiset,
    append_file,
    list_part_files,
    stopping_at,
    write_tables,
)

# Each commit step, the call number to crash on, and whether the new output is marked complete by then.
COMMIT_CRASH_POINTS = [
    (outputs, "_check_entries", 1, False),
    (outputs, "_check_entries", 2, False),
    (DataFrameWriter, "save", 1, False),
    (outputs, "_mark", 1, False),
    (outputs, "_check_entries", 3, True),
    (outputs, "clear_with_spark", 1, True),
    (outputs, "rename_folder", 1, True),
]
FORMATS = [
    (publish_table, read_published_table),
    (publish_csv, lambda spark, path: read_written_csv(spark, path, "id BIGINT")),
]


@pytest.mark.parametrize("folder", [".", "part=1"])
def test_detects_foreign_file_among_many_part_files(spark, tmp_path, folder):
    df = spark.range(3).withColumn("part", F.lit(1))
    write_csv(df, str(tmp_path), overwrite=True, partition_by=["part"])
    for index in range(500):
        (tmp_path / folder / f"part-{index:05}.csv").touch()
    (tmp_path / folder / "thesis.txt").write_text("years of work")
    with pytest.raises(FileExistsError, match="thesis"):
        publish_csv(spark.range(2), str(tmp_path))
    assert (tmp_path / folder / "thesis.txt").exists()


def test_refuses_to_overwrite_foreign_spark_table(spark, tmp_path):
    path = str(tmp_path / "theirs")
    spark.range(3).write.parquet(path)
    with pytest.raises(FileExistsError, match="not this library's"):
        publish_table(spark.range(2), path)
    assert spark.read.parquet(path).count() == 3


@pytest.mark.parametrize("publish", [publish_table, publish_csv])
def test_failed_write_leaves_previous_output_readable(spark, tmp_path, publish):
    previous_df = publish(spark.range(3), str(tmp_path / "out"))
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        publish(failing_df, str(tmp_path / "out"))
    assert (
        as_multiset(previous_df) == as_multiset(spark.range(3))
        and (tmp_path / "out" / "_SUCCESS").exists()
    )


def test_can_overwrite_table_being_read(spark, tmp_path):
    previous_df = publish_table(spark.range(3), str(tmp_path / "out"))
    assert as_multiset(
        publish_table(previous_df.filter("id > 0"), str(tmp_path / "out"))
    ) == as_multiset([(1,), (2,)])
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


@pytest.mark.parametrize("publish, read", FORMATS)
@pytest.mark.parametrize("owner, step, call, sealed", COMMIT_CRASH_POINTS)
def test_crash_at_any_commit_step_leaves_complete_output(
    spark, tmp_path, publish, read, owner, step, call, sealed
):
    path = str(tmp_path / "out")
    publish(spark.range(3), path)
    with stopping_at(owner, step, call):
        publish(spark.range(5), path)
    assert as_multiset(read(spark, path)) == as_multiset(zip(range(5 if sealed else 3)))

    assert as_multiset(publish(spark.range(7), path)) == as_multiset(zip(range(7)))
    assert [entry.name for entry in tmp_path.iterdir()] == ["out"]
    assert (tmp_path / "out" / "_SUCCESS").exists()


def test_in_place_rewrite_recovers_from_partially_cleared_folder(spark, tmp_path):
    path = str(tmp_path / "out")
    publish_table(spark.range(20), path)
    with stopping_at(outputs, "clear_with_spark"):
        rewrite_table(spark, path, lambda df: df.filter("id >= 5"))
    # A crash while clearing leaves only some of the files and may remove the ownership marker.
    for file_to_delete in (
        tmp_path / "out" / outputs.OWNERSHIP_MARKER,
        min(list_part_files(path)),
    ):
        file_to_delete.unlink()

    with pytest.raises(FileExistsError, match="already exists"):
        write_csv(spark.range(1), path)
    rewritten_df = rewrite_table(spark, path, lambda df: df.filter("id < 15"))
    assert as_multiset(rewritten_df) == as_multiset(zip(range(5, 15)))


def simulate_partial_rename(folder, write, moved, copied=()):
    """Simulate an interrupted file-by-file rename into ``folder``: some files moved, some only copied."""
    with stopping_at(outputs, "rename_folder"):
        write()
    staging_dir = folder.with_name(f".incoming-{folder.name}")
    for patterns, transfer in ((moved, shutil.move), (copied, shutil.copy)):
        for file in [
            file for pattern in patterns for file in staging_dir.rglob(pattern)
        ]:
            target = folder / file.relative_to(staging_dir)
            target.parent.mkdir(parents=True, exist_ok=True)
            transfer(file, target)


@pytest.mark.parametrize(
    "moved, copied",
    [
        (["*part-00000*"], ["*part-00001*"]),
        (["*_audiencemill*"], []),
        (["*_audiencemill*", "*_SUCCESS*", "*part-00000*"], []),
        (["*part-*"], []),
        (["*part-*", "*_audiencemill*"], []),
    ],
)
def test_partial_rename_loses_no_rows(spark, tmp_path, moved, copied):
    folder = tmp_path / "out"
    path = str(tmp_path / "out")
    publish_table(spark.range(100, 103, numPartitions=1), path)
    new_df = spark.range(9, numPartitions=3)
    simulate_partial_rename(folder, lambda: publish_table(new_df, path), moved, copied)

    with pytest.raises(outputs.PartialCommitError):
        read_published_table(spark, path)
    assert as_multiset(
        rewrite_table(spark, path, lambda df: df.filter("id < 8"))
    ) == as_multiset(zip(range(8)))
    assert [entry.name for entry in tmp_path.iterdir()] == ["out"]


@pytest.mark.parametrize("call", [1, 3])
def test_interrupted_recovery_of_partitioned_output_can_be_retried(
    spark, tmp_path, call
):
    folder = tmp_path / "out"
    path = str(tmp_path / "out")
    df = spark.range(12, numPartitions=2).withColumn("part", F.col("id") % 2)

    def write():
        write_csv(df, path, overwrite=True, partition_by=["part"])

    write()
    simulate_partial_rename(folder, write, ["part=0/*part-00000*"])
    with stopping_at(files, "rename_folder", call):
        outputs.finish_pending_commit(spark, path)
    assert outputs.finish_pending_commit(
        spark, path
    ) and not outputs.finish_pending_commit(spark, path)
    assert as_multiset(read_written_csv(spark, path, df.schema)) == as_multiset(df)
    assert (folder / "_SUCCESS").exists()


def test_foreign_file_added_during_interrupted_commit_is_preserved(spark, tmp_path):
    path = str(tmp_path / "out")
    publish_table(spark.range(3), path)
    with stopping_at(outputs, "rename_folder"):
        publish_table(spark.range(5), path)
    (tmp_path / "out" / "thesis.txt").write_text("years of work")
    with pytest.raises(FileExistsError, match="thesis"):
        outputs.finish_pending_commit(spark, path)
    assert (tmp_path / "out" / "thesis.txt").exists()
    assert read_published_table(spark, path).count() == 5


@pytest.mark.parametrize(
    "name", ["p", "part", "party-1", ".part", ".hidden", "_notes", "a=b.txt"]
)
def test_refuses_to_overwrite_foreign_files_with_spark_like_names(
    spark, tmp_path, name
):
    outputs.claim_output(spark, str(tmp_path))
    (tmp_path / name).touch()
    with pytest.raises(FileExistsError, match=name):
        publish_table(spark.range(2), str(tmp_path))


def test_commit_py4j_calls_do_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command

    def recording_send(command, *args, **kwargs):
        # Count only Py4J call commands; the others free objects whenever Python garbage-collects them.
        calls.extend([command] if command.startswith("c") else [])
        return original_send(command, *args, **kwargs)

    def count_overwrite_calls(num_files):
        df = spark.range(num_files, numPartitions=num_files)
        path = str(tmp_path / str(num_files))
        write_csv(df, path)
        calls.clear()
        write_csv(df, path, overwrite=True)
        assert len(list_part_files(path)) == num_files
        return len(calls)

    monkeypatch.setattr(client, "send_command", recording_send)
    assert count_overwrite_calls(2) >= count_overwrite_calls(100) > 0


def test_scrub_preserves_published_audience_after_crash(spark, tmp_path):
    # The clients are synthetic test data.
    clients = [
        (n, None, None, f"{n}@x.example", "Netherlands", None, None) for n in range(4)
    ]
    tables = {
        "client_records": clients[:3],
        "financial_records": [(n, "w", "t", None, None, None) for n in range(4)],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    output = str(tmp_path / "out")
    assert client_extract_scrubbed(spark, data_dir, output).count() == 3

    append_file(data_dir, "client_records", clients[3:])
    append_file(data_dir, "opt_outs", [(" 1@X.example", None, None)])
    with stopping_at(outputs, "rename_folder"):
        client_extract_scrubbed(spark, data_dir, output)
    scrubbed_df = client_extract_scrubbed(spark, data_dir, output)
    assert as_multiset(scrubbed_df.select("client_identifier")) == as_multiset(
        [(0,), (2,)]
    )
